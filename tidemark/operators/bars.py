"""Price bars: flattening landed 15-minute responses, market hours, incremental novelty,
constraint checks and roll-ups of stored bars.

A landed intraday response is an object whose ``Time Series (15min)`` member maps
``yyyy-MM-dd HH:mm:ss`` exchange wall times to ``1. open`` .. ``5. volume`` texts. All
symbols are flattened in one plan: decode, explode the map, cast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import parse_wall_time
from tidemark.operators.relational import compute_once
from tidemark.schemas import INTRADAY_RESPONSE, PRICE_TYPE

SERIES_KEY = "Time Series (15min)"
VALUE_KEYS = (("open", "1. open"), ("high", "2. high"), ("low", "3. low"), ("close", "4. close"))
VOLUME_KEY = "5. volume"
# Vendor error members, in the order they are reported.
ERROR_KEYS = ("Error Message", "Note", "Information")
MARKET_OPEN = "09:30:00"
MARKET_CLOSE = "16:00:00"
PRICE_FIELDS = ("open", "high", "low", "close")


def intraday_entries(payloads: DataFrame, endpoint: str = "intraday_15min") -> DataFrame:
    """One row per series entry: ``ticker, requested_at, key`` and the five value texts."""
    decoded = payloads.where(F.col("endpoint") == endpoint).select(
        F.col("symbol").alias("ticker"),
        "requested_at",
        F.from_json("payload", INTRADAY_RESPONSE).getField(SERIES_KEY).alias("_series"),
    )
    entries = decoded.select("ticker", "requested_at", F.explode("_series").alias("key", "_v"))
    return entries.select(
        "ticker",
        "requested_at",
        "key",
        *[F.col("_v").getField(src).alias(f"{name}_text") for name, src in VALUE_KEYS],
        F.col("_v").getField(VOLUME_KEY).alias("volume_text"),
    )


def typed_entries(entries: DataFrame, volume_type: str = "bigint") -> DataFrame:
    """Entries with ``datetime`` parsed and values cast; a value that is not a number is null."""
    return entries.select(
        "ticker",
        "requested_at",
        parse_wall_time(F.col("key")).alias("datetime"),
        *[F.col(f"{name}_text").try_cast(PRICE_TYPE).alias(name) for name in PRICE_FIELDS],
        F.col("volume_text").try_cast(volume_type).alias("volume"),
    )


def flatten_intraday(payloads: DataFrame) -> DataFrame:
    """Every entry of every 15-minute response as a typed bar, all hours."""
    return typed_entries(intraday_entries(payloads))


def in_market_hours(ts: Column, open_time: str = MARKET_OPEN, close_time: str = MARKET_CLOSE) -> Column:
    """Time of day from ``open_time`` to ``close_time``, both included, to the microsecond."""
    tod = F.date_format(ts, "HH:mm:ss.SSSSSS")
    return tod.between(F.lit(f"{open_time}.000000"), F.lit(f"{close_time}.000000"))


def candidate_bars(payloads: DataFrame, open_time: str = MARKET_OPEN, close_time: str = MARKET_CLOSE) -> DataFrame:
    """Market-hours bars, one per ``(ticker, datetime)``, the latest response winning.

    The repeat is resolved by a grouped ``max_by``, which combines map-side, so a ticker
    landing far more often than others does not load one task.
    """
    bars = typed_entries(intraday_entries(payloads), volume_type="int").where(in_market_hours(F.col("datetime"), open_time, close_time))
    values = F.struct(*[F.col(c) for c in (*PRICE_FIELDS, "volume")])
    latest = bars.groupBy("ticker", "datetime").agg(F.max_by(values, F.col("requested_at")).alias("_v"))
    return latest.select(
        "ticker",
        F.to_date("datetime").alias("date"),
        "datetime",
        *[F.col(f"_v.{c}").alias(c) for c in (*PRICE_FIELDS, "volume")],
    )


def stored_dates(stored: DataFrame) -> DataFrame:
    """Distinct ``(ticker, date)`` pairs already stored."""
    return stored.select("ticker", "date").distinct()


def new_dates_only(candidates: DataFrame, stored: DataFrame, keys: Sequence[str] = ("ticker", "date")) -> DataFrame:
    """Drop every candidate whose key (by default ticker and date) already has a stored row."""
    return candidates.join(stored.select(*keys).distinct(), list(keys), "left_anti")


def stamp(df: DataFrame, run_ts: dt.datetime, column: str = "inserted_at") -> DataFrame:
    """Add one load time for the whole batch."""
    return df.withColumn(column, F.lit(run_ts).cast("timestamp_ntz"))


def intraday_rejects(payloads: DataFrame, endpoint: str = "intraday_15min") -> DataFrame:
    """Responses without a series object, with the first vendor error member as the reason."""
    series_kind = F.schema_of_variant(F.try_variant_get("_v", f"$['{SERIES_KEY}']", "variant"))
    has_series = F.coalesce(series_kind.startswith("OBJECT"), F.lit(False)) & (F.schema_of_variant("_v").startswith("OBJECT"))
    keys = F.json_object_keys(F.col("_raw"))
    reason = F.lit("no_series")
    message = F.lit(None).cast("string")
    for key in reversed(ERROR_KEYS):
        present = F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False))
        member = F.try_variant_get("_v", f"$['{key}']", "variant")
        text = F.when(F.schema_of_variant(member) == "STRING", F.try_variant_get("_v", f"$['{key}']", "string"))
        reason = F.when(present, F.lit(key)).otherwise(reason)
        message = F.when(present, text).otherwise(message)
    with_raw = compute_once(
        payloads.where(F.col("endpoint") == endpoint).select("symbol", "requested_at", F.col("payload").alias("_raw")),
        F.try_parse_json("_raw").alias("_v"),
    )
    return with_raw.where(~has_series).select("symbol", "requested_at", reason.alias("reason"), message.alias("message"))


def constraint_violations(entries: DataFrame) -> DataFrame:
    """Violations per rule of the stored bar table's constraints, four rows, 0 when none.

    ``not_null``: a key or value is absent; ``ticker_length``: over 10 characters;
    ``price_precision``: a price text is not a decimal with at most 6 + 4 digits;
    ``volume_range``: volume text is not a whole number fitting a 32-bit integer.
    """
    price_ok = r"^-?[0-9]{1,6}(\.[0-9]{1,4})?\z"
    dt_col = parse_wall_time(F.col("key"))
    values = [F.col(f"{n}_text") for n in PRICE_FIELDS] + [F.col("volume_text")]
    not_null = F.col("ticker").isNull() | dt_col.isNull()
    for v in values:
        not_null = not_null | v.isNull()
    ticker_length = F.length("ticker") > 10
    bad_price = F.lit(False)
    for n in PRICE_FIELDS:
        bad_price = bad_price | ~F.coalesce(F.col(f"{n}_text").rlike(price_ok), F.lit(False))
    bad_volume = ~F.coalesce(F.col("volume_text").rlike(r"^-?[0-9]+\z") & F.col("volume_text").try_cast("int").isNotNull(), F.lit(False))
    counted = entries.agg(
        F.count_if(not_null).alias("not_null"),
        F.count_if(F.coalesce(ticker_length, F.lit(False))).alias("ticker_length"),
        F.count_if(bad_price).alias("price_precision"),
        F.count_if(bad_volume).alias("volume_range"),
    )
    return counted.select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations")) for r in ("not_null", "ticker_length", "price_precision", "volume_range")])
        ).alias("r")
    ).select("r.rule", "r.violations")


def market_hours_entries(payloads: DataFrame) -> DataFrame:
    """Raw entries whose key time of day lies within market hours."""
    entries = intraday_entries(payloads)
    return entries.where(in_market_hours(parse_wall_time(F.col("key"))))


def day_coverage(stored: DataFrame, slots: int = 27) -> DataFrame:
    """Per ticker and day: rows, distinct bar times, first and last, and completeness.

    A day is complete when its distinct times are exactly the quarter hours 09:30 to 16:00.
    """
    aligned = (F.minute("datetime") % 15 == 0) & (F.second("datetime") == 0) & (F.date_format("datetime", "SSSSSS") == "000000")
    in_day = F.to_date("datetime") == F.col("date")
    good = aligned & in_day & in_market_hours(F.col("datetime"))
    agg = stored.groupBy("ticker", "date").agg(
        F.count(F.lit(1)).alias("bar_rows"),
        F.countDistinct("datetime").alias("distinct_bars"),
        F.min("datetime").alias("first_bar"),
        F.max("datetime").alias("last_bar"),
        F.count_if(~good).alias("_bad"),
    )
    return agg.select(
        "ticker", "date", "bar_rows", "distinct_bars", "first_bar", "last_bar",
        ((F.col("distinct_bars") == slots) & (F.col("_bad") == 0)).alias("complete"),
    )


def missing_bars(stored: DataFrame, slots: int = 27, minutes: int = 15) -> DataFrame:
    """One row per stored ``(ticker, date)`` and quarter hour from the market's opening on that no row has.

    A day's bars become one number with a bit per quarter hour, so repeats and bars at other times change nothing.
    """
    opening = F.col("date").cast("timestamp_ntz") + F.expr(f"INTERVAL '{MARKET_OPEN}' HOUR TO SECOND")
    step = minutes * 60 * 1_000_000
    since = F.timestamp_diff("MICROSECOND", opening, F.col("datetime"))
    on_grid = (since % step == 0) & since.between(0, step * (slots - 1))
    bit = F.when(on_grid, F.expr(f"shiftleft(1L, CAST(since div {step} AS INT))")).otherwise(0)
    found = stored.withColumn("since", since).groupBy("ticker", "date").agg(F.bit_or(bit).alias("found"))
    slot = F.explode(F.filter(F.sequence(F.lit(0), F.lit(slots - 1)), lambda i: F.getbit("found", i) == 0))
    missing = found.select("ticker", "date", slot.alias("slot"))
    return missing.select("ticker", "date", (opening + F.make_dt_interval(mins=F.col("slot") * minutes)).alias("missing_bar"))


def repeated_keys(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Keys ``(ticker, datetime)`` that two or more rows would have once ``fetched`` is appended to ``stored``.

    With the rows on each side, and whether all of them agree in prices and volume.
    """
    values = (*PRICE_FIELDS, "volume")
    sides = [df.select("ticker", "datetime", F.struct(*values).alias("v"), F.lit(new).alias("new")) for df, new in ((stored, False), (fetched, True))]
    keys = sides[0].union(sides[1]).groupBy("ticker", "datetime").agg(
        F.count_if(~F.col("new")).alias("stored_rows"), F.count_if("new").alias("fetched_rows"), F.min("v").eqNullSafe(F.max("v")).alias("same_values")
    )
    return keys.where("stored_rows + fetched_rows > 1")


def daily_rollup(stored: DataFrame) -> DataFrame:
    """Daily OHLCV from stored bars; ties at the first or last time take the smallest value."""
    micros = F.timestamp_diff("MICROSECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col("datetime"))
    agg = stored.groupBy("ticker", "date").agg(
        F.min(F.struct(F.col("datetime"), F.col("open"))).alias("_first"),
        F.min(F.struct((-micros).alias("neg"), F.col("close"))).alias("_last"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum(F.col("volume").cast("bigint")).alias("volume"),
        F.count(F.lit(1)).alias("bar_rows"),
    )
    return agg.select("ticker", "date", F.col("_first.open").alias("open"), "high", "low", F.col("_last.close").alias("close"), "volume", "bar_rows")


def reconcile_daily(stored: DataFrame, vendor: DataFrame, tolerance: float = 0.00005) -> DataFrame:
    """Compare two sources of daily bars, each with one row per ``symbol`` and ``date``.

    ``status`` is ``match``, ``differs``, ``only_stored`` or ``only_eod``; ``differing`` names the fields that
    disagree, and is null where one side is missing. Prices may be ``tolerance`` apart; a null agrees with nothing.
    """
    agree = {c: F.abs(F.col(f"s.{c}").cast("double") - F.col(f"v.{c}")) <= tolerance for c in ("open", "high", "low", "close")}
    agree["volume"] = F.col("s.volume") == F.col("v.volume")
    differing = F.array_compact(F.array(*[F.when(~F.coalesce(same, F.lit(False)), F.lit(c)) for c, same in agree.items()]))
    sides = stored.withColumn("here", F.lit(True)).alias("s").join(vendor.withColumn("here", F.lit(True)).alias("v"), ["symbol", "date"], "full")
    missing = F.when(F.col("v.here").isNull(), "only_stored").when(F.col("s.here").isNull(), "only_eod")
    found = sides.select("symbol", "date", missing.alias("missing"), differing.alias("differing"))
    status = F.coalesce("missing", F.when(F.size("differing") == 0, "match").otherwise("differs"))
    return found.select("symbol", "date", status.alias("status"), F.when(F.col("missing").isNull(), F.col("differing")).alias("differing"))


def last_bars(stored: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` latest bars of each ticker with ``recency`` 1..n.

    The rank filter lets Spark keep only ``n`` rows per ticker in each task before the
    shuffle, so a ticker with very many bars sends only ``n`` per task.
    """
    w = Window.partitionBy("ticker").orderBy(F.col("datetime").desc(), F.col("inserted_at").desc(), F.col("close").desc())
    ranked = stored.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= n)
    return ranked.select("ticker", F.col("recency").cast("int").alias("recency"), "datetime", "open", "high", "low", "close", "volume")
