"""Order-book events on a message topic: decode, encode, enrich, deduplicate, quarantine.

Topic rows carry ``key, value`` bytes and ``topic, partition, offset, timestamp``
metadata. ``value`` is UTF-8 JSON with nine typed fields; a field of the wrong JSON type
is null on its own, while text that is not a JSON object nulls all nine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.numbers import is_json_object, json_number_or_text, json_text, json_whole_number, stable_avg, whole_json
from tidemark.operators.relational import compute_once
from tidemark.schemas import ORDER_EVENT_FIELDS, ORDER_TIME_FORMAT


def decode_events(topic: DataFrame, keep_raw: bool = False) -> DataFrame:
    """``partition, offset`` and the nine decoded fields of every topic row."""
    text = F.col("value").cast("string")
    parsed = compute_once(
        topic,
        whole_json(text).alias("_d"),
    ).withColumn("_is_object", is_json_object(F.col("_d")))
    fields = []
    for name in ORDER_EVENT_FIELDS:
        member = F.try_variant_get("_d", f"$[0].{name}", "variant")
        if name in ("shares", "attribution"):
            value = json_whole_number(member, "int")
        elif name == "price":
            value = F.when(F.schema_of_variant(member) != "STRING", json_number_or_text(member))
        else:
            value = _event_time(json_text(member)) if name == "timestamp" else json_text(member)
        fields.append(F.when(F.col("_is_object"), value).alias(name))
    cols = [F.col("partition"), F.col("offset"), *fields]
    if keep_raw:
        cols += ["_is_object", F.col("timestamp").alias("_broker_ts"), F.col("value").alias("_value")]
    return parsed.select(*cols)


def _event_time(text):
    """``yyyy-MM-dd HH:mm:ss.SSS`` wall-time text as ``TIMESTAMP_NTZ``; null when it does not fit."""
    pattern = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-5][0-9]):([0-5][0-9]\.[0-9]{3})\z"
    parts = [F.regexp_extract(text, pattern, i) for i in range(1, 7)]
    value = F.try_make_timestamp_ntz(
        parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int"), parts[3].cast("int"), parts[4].cast("int"), parts[5].cast("decimal(16,6)")
    )
    return F.when(text.rlike(pattern), value)


def encode_events(events: DataFrame) -> DataFrame:
    """Keyless UTF-8 JSON messages of fully populated events, keeping ``partition, offset``."""
    complete = events
    for name in ORDER_EVENT_FIELDS:
        complete = complete.where(F.col(name).isNotNull())
    body = F.to_json(F.struct(*[F.col(n) for n in ORDER_EVENT_FIELDS]), {"timestampNTZFormat": ORDER_TIME_FORMAT})
    return complete.select("partition", "offset", F.lit(None).cast("binary").alias("key"), body.cast("binary").alias("value"))


def enrich_events(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``order_book_impact`` by exact ``message_type``; unmatched rows stay with a null impact."""
    side = lookup.select("message_type", "order_book_impact")
    return events.join(side, "message_type", "left").select(*events.columns, "order_book_impact")


def first_copies(decoded_raw: DataFrame) -> DataFrame:
    """One event per tracking number, with its ``broker_time``: earliest broker time, then smaller partition, then offset."""
    valid = decoded_raw.where(F.col("_is_object") & F.col("tracking_number").isNotNull())
    order = F.struct(F.col("_broker_ts"), F.col("partition"), F.col("offset"))
    fields = F.struct(*[F.col(c) for c in ("partition", "offset", *ORDER_EVENT_FIELDS)], F.col("_broker_ts").alias("broker_time"))
    best = valid.groupBy("tracking_number").agg(F.min_by(fields, order).alias("e"))
    return best.select("e.*")


def quarantine(decoded_raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Unusable messages with a reason: ``unparseable``, ``unknown_type`` or ``bad_field``."""
    codes = lookup.select(F.col("message_type").alias("_code")).distinct().withColumn("_known", F.lit(True))
    joined = decoded_raw.join(codes, decoded_raw["message_type"] == codes["_code"], "left")
    bad_field = F.lit(False)
    for name in ORDER_EVENT_FIELDS:
        if name != "message_type":
            bad_field = bad_field | F.col(name).isNull()
    reason = (
        F.when(~F.col("_is_object"), F.lit("unparseable"))
        .when(F.col("_known").isNull(), F.lit("unknown_type"))
        .when(bad_field, F.lit("bad_field"))
    )
    raw = F.make_valid_utf8(F.col("_value").cast("string"))
    return joined.select("partition", "offset", reason.alias("reason"), raw.alias("raw")).where(F.col("reason").isNotNull())


def impact_summary(events: DataFrame) -> DataFrame:
    """Per stock and message type: events, total shares, mean price and the book impact."""
    return events.groupBy("stock", "message_type").agg(
        F.max("order_book_impact").alias("order_book_impact"),
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum(F.col("shares").cast("bigint")), F.lit(0).cast("bigint")).alias("total_shares"),
        stable_avg(F.col("price")).alias("avg_price"),
    ).select("stock", "message_type", "order_book_impact", "events", "total_shares", "avg_price")


def validate_lookup(lookup: DataFrame) -> dict[str, int]:
    """Counts of lookup rows breaking the key rules: null, not one character, repeated, no description."""
    row = lookup.agg(
        F.count_if(F.col("message_type").isNull()).alias("null_code"),
        F.count_if(F.length("message_type") != 1).alias("bad_length"),
        (F.count(F.lit(1)) - F.countDistinct("message_type")).alias("repeats"),
        F.count_if(F.col("order_book_impact").isNull()).alias("null_impact"),
    ).first()
    return {k: int(v) for k, v in row.asDict().items()}
