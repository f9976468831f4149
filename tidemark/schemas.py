"""Schemas of the stored and landed datasets."""

from __future__ import annotations

from pyspark.sql import types as T

BALANCE_COLUMNS = ("AS_OF_DATE", "COMPANY_CODE", "ACCOUNT_NAME", "ACCOUNT_NUMBER", "BALANCE", "CURRENCY_CODE")
BALANCES_SCHEMA = T.StructType(
    [
        T.StructField("AS_OF_DATE", T.TimestampNTZType()),
        T.StructField("COMPANY_CODE", T.StringType()),
        T.StructField("ACCOUNT_NAME", T.StringType()),
        T.StructField("ACCOUNT_NUMBER", T.StringType()),
        T.StructField("BALANCE", T.FloatType()),
        T.StructField("CURRENCY_CODE", T.StringType()),
    ]
)

TRANSACTION_COLUMNS = ("transaction_id", "user_id", "product_name", "transaction_date", "amount_gbp")

# Empty warehouse table created by the setup job.
WAREHOUSE_TABLE_DDL = "FIELD_1 BIGINT, FIELD_2 VARCHAR(50), FIELD_3 DATE, FIELD_4 DOUBLE, FIELD_5 TIMESTAMP"

BAR_COLUMNS = ("ticker", "date", "datetime", "open", "high", "low", "close", "volume", "inserted_at")
PRICE_TYPE = "decimal(10,4)"
STORED_BARS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("datetime", T.TimestampNTZType(), False),
        T.StructField("open", T.DecimalType(10, 4), False),
        T.StructField("high", T.DecimalType(10, 4), False),
        T.StructField("low", T.DecimalType(10, 4), False),
        T.StructField("close", T.DecimalType(10, 4), False),
        T.StructField("volume", T.IntegerType(), False),
        T.StructField("inserted_at", T.TimestampNTZType(), False),
    ]
)

# One 15-minute entry of an intraday response, every value as text.
INTRADAY_ENTRY = "struct<`1. open`: string, `2. high`: string, `3. low`: string, `4. close`: string, `5. volume`: string>"
INTRADAY_RESPONSE = f"struct<`Time Series (15min)`: map<string, {INTRADAY_ENTRY}>>"

# Daily and 5-minute bar arrays; values as text, cast afterwards.
EOD_BARS = "array<struct<date: string, timestamp: string, open: string, high: string, low: string, close: string, adjusted_close: string, volume: string>>"
INTRADAY_5M_BARS = "array<struct<timestamp: string, gmtoffset: string, datetime: string, open: string, high: string, low: string, close: string, volume: string>>"
LIVE_QUOTES = (
    "array<struct<code: string, timestamp: string, gmtoffset: string, open: string, high: string, low: string, close: string, "
    "volume: string, previousClose: string, change: string, change_p: string>>"
)

# Order-book event as published on the topic.
ORDER_EVENT_FIELDS = (
    "message_type",
    "tracking_number",
    "timestamp",
    "order_reference_number",
    "buy_sell_indicator",
    "stock",
    "shares",
    "price",
    "attribution",
)
ORDER_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("message_type", T.StringType()),
        T.StructField("tracking_number", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("order_reference_number", T.StringType()),
        T.StructField("buy_sell_indicator", T.StringType()),
        T.StructField("stock", T.StringType()),
        T.StructField("shares", T.IntegerType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("attribution", T.IntegerType()),
    ]
)
ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

TICK_FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("feed", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("message", T.StringType()),
    ]
)
