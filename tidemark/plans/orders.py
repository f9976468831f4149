"""Order-book jobs over the topic table and the message-type lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import order_book, orders, top_of_book
from tidemark.session import run_dir, spread, table_path, utc_session
from tidemark.sources import files, tables
from tidemark.sources.topic import publish

EVENT_COLUMNS = ("partition", "offset", "message_type", "tracking_number", "timestamp", "order_reference_number", "buy_sell_indicator", "stock", "shares", "price", "attribution")


class InvalidLookup(ValueError):
    """Raised when the message-type table breaks its key rules."""


def topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The topic as a table, metadata columns included."""
    return spread(files.parquet_scan(spark, table_path(sf_dir, "order_topic")))


def message_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    return files.parquet_scan(spark, table_path(sf_dir, "message_types"))


def decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every topic row decoded into the nine event fields with its partition and offset."""
    utc_session(spark)
    return orders.decode_events(topic(spark, sf_dir))


def enriched(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decoded events (JSON objects only) with their order-book impact; unknown codes kept."""
    utc_session(spark)
    raw = orders.decode_events(topic(spark, sf_dir), keep_raw=True).where(F.col("_is_object"))
    events = raw.select(*EVENT_COLUMNS)
    return orders.enrich_events(events, message_types(spark, sf_dir))


def dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Producer retries removed: the first copy of each tracking number."""
    utc_session(spark)
    return orders.first_copies(orders.decode_events(topic(spark, sf_dir), keep_raw=True)).select(*EVENT_COLUMNS)


def quarantined(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unusable messages with the reason, written to a quarantine table."""
    utc_session(spark)
    raw = orders.decode_events(topic(spark, sf_dir), keep_raw=True)
    bad = orders.quarantine(raw, message_types(spark, sf_dir))
    path = f"{run_dir(spark, 'order_quarantine')}/quarantine"
    tables.write_parquet(bad, path)
    return spark.read.parquet(path)


def impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per stock and message type: events, shares, mean price and impact, retries removed."""
    utc_session(spark)
    first = orders.first_copies(orders.decode_events(topic(spark, sf_dir), keep_raw=True)).select(*EVENT_COLUMNS)
    return orders.impact_summary(orders.enrich_events(first, message_types(spark, sf_dir)))


def book_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order book after all events: open orders and resting shares per stock, retries removed."""
    utc_session(spark)
    return order_book.book_by_stock(order_book.open_orders(orders.first_copies(orders.decode_events(topic(spark, sf_dir), keep_raw=True))))


def best_price_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Best bid and ask of every stock after each event time that changes one, retries removed."""
    utc_session(spark)
    return top_of_book.top_of_book(orders.first_copies(orders.decode_events(topic(spark, sf_dir), keep_raw=True)))


def encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fully populated events encoded back into keyless JSON messages, published to a folder."""
    utc_session(spark)
    messages = orders.encode_events(orders.decode_events(topic(spark, sf_dir)))
    path = f"{run_dir(spark, 'order_encode')}/messages"
    publish(messages, path)
    return spark.read.parquet(path)


def load_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the message-type table and store it as the lookup table keyed by code."""
    utc_session(spark)
    lookup = message_types(spark, sf_dir).select("message_type", "order_book_impact")
    broken = orders.validate_lookup(lookup)
    if any(broken.values()):
        raise InvalidLookup(f"message types break the key rules: {broken}")
    root = run_dir(spark, "message_types")
    name = "message_types_lookup"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    tables.create_table(spark, name, "message_type CHAR(1) NOT NULL, order_book_impact STRING NOT NULL", location=f"{root}/{name}")
    lookup.write.insertInto(name)
    return spark.table(name).select(F.col("message_type").cast("string").alias("message_type"), "order_book_impact")


def approx_orders(spark: SparkSession, sf_dir: str, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct order references per stock from a mergeable sketch."""
    utc_session(spark)
    raw = orders.decode_events(topic(spark, sf_dir), keep_raw=True).where(F.col("_is_object"))
    return raw.groupBy("stock").agg(F.approx_count_distinct("order_reference_number", relative_sd).alias("approx_orders"))


# DuckDB statements stating what the order jobs return, over views named like the inputs.
_DECODED_SQL = r"""
texts AS (SELECT partition, "offset", timestamp AS broker_ts, decode(value) AS txt FROM order_topic),
parsed AS (SELECT *, CASE WHEN json_valid(txt) AND json_type(CAST(txt AS JSON)) = 'OBJECT' THEN CAST(txt AS JSON) END AS j FROM texts),
decoded AS (
  SELECT partition, "offset", broker_ts, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.message_type') = 'VARCHAR' THEN j->>'$.message_type' END AS message_type,
    CASE WHEN json_type(j, '$.tracking_number') = 'VARCHAR' THEN j->>'$.tracking_number' END AS tracking_number,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(j->>'$.timestamp', '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9]\.[0-9]{3}')
         THEN try_strptime(j->>'$.timestamp', '%Y-%m-%d %H:%M:%S.%g') END AS "timestamp",
    CASE WHEN json_type(j, '$.order_reference_number') = 'VARCHAR' THEN j->>'$.order_reference_number' END AS order_reference_number,
    CASE WHEN json_type(j, '$.buy_sell_indicator') = 'VARCHAR' THEN j->>'$.buy_sell_indicator' END AS buy_sell_indicator,
    CASE WHEN json_type(j, '$.stock') = 'VARCHAR' THEN j->>'$.stock' END AS stock,
    CASE WHEN json_type(j, '$.shares') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.shares' AS INTEGER) END AS shares,
    CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(j->>'$.price' AS DOUBLE) END AS price,
    CASE WHEN json_type(j, '$.attribution') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.attribution' AS INTEGER) END AS attribution
  FROM parsed
)"""
_EVENT_COLUMNS_SQL = 'partition, "offset", message_type, tracking_number, "timestamp", order_reference_number, buy_sell_indicator, stock, shares, price, attribution'

DECODE_SQL = "WITH " + _DECODED_SQL + "\nSELECT " + _EVENT_COLUMNS_SQL + " FROM decoded\n"

ENRICHED_SQL = (
    "WITH " + _DECODED_SQL + "\nSELECT " + ", ".join("d." + c.strip() for c in _EVENT_COLUMNS_SQL.split(",")) + ", m.order_book_impact\n"
    "FROM decoded d LEFT JOIN message_types m ON d.message_type = m.message_type WHERE d.is_object\n"
)

DEDUP_SQL = (
    "WITH " + _DECODED_SQL + ",\nranked AS (SELECT *, row_number() OVER (PARTITION BY tracking_number ORDER BY broker_ts, partition, \"offset\") AS r\n"
    "  FROM decoded WHERE is_object AND tracking_number IS NOT NULL)\nSELECT " + _EVENT_COLUMNS_SQL + " FROM ranked WHERE r = 1\n"
)

QUARANTINE_SQL = (
    "WITH " + _DECODED_SQL + ",\nreasons AS (SELECT d.partition, d.\"offset\",\n"
    "  CASE WHEN NOT d.is_object THEN 'unparseable' WHEN m.message_type IS NULL THEN 'unknown_type'\n"
    "       WHEN d.tracking_number IS NULL OR d.\"timestamp\" IS NULL OR d.order_reference_number IS NULL OR d.buy_sell_indicator IS NULL\n"
    "         OR d.stock IS NULL OR d.shares IS NULL OR d.price IS NULL OR d.attribution IS NULL THEN 'bad_field' END AS reason\n"
    "  FROM decoded d LEFT JOIN message_types m ON d.message_type = m.message_type)\n"
    "SELECT r.partition, r.\"offset\", r.reason, decode(t.value) AS raw FROM reasons r JOIN order_topic t ON t.partition = r.partition AND t.\"offset\" = r.\"offset\"\n"
    "WHERE r.reason IS NOT NULL\n"
)

IMPACT_SQL = (
    "WITH " + _DECODED_SQL + ",\nranked AS (SELECT *, row_number() OVER (PARTITION BY tracking_number ORDER BY broker_ts, partition, \"offset\") AS r\n"
    "  FROM decoded WHERE is_object AND tracking_number IS NOT NULL)\n"
    "SELECT d.stock, d.message_type, any_value(m.order_book_impact) AS order_book_impact, count(*) AS events,\n"
    "  CAST(coalesce(sum(d.shares), 0) AS BIGINT) AS total_shares, avg(d.price) AS avg_price\n"
    "FROM ranked d LEFT JOIN message_types m ON d.message_type = m.message_type WHERE d.r = 1 GROUP BY d.stock, d.message_type\n"
)

# The lookup loads unchanged.
LOOKUP_SQL = "SELECT message_type, order_book_impact FROM message_types"
