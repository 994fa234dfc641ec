"""Schemas of the input logs and of the published records.

Money is DECIMAL(18,6) on input.  Holding cost and ledger entries carry 12
decimals (DECIMAL(28,12)); sums widen to DECIMAL(38, scale).  Levels and unit
sums are 64-bit.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)
COST = T.DecimalType(28, 12)
REVENUE = T.DecimalType(38, 6)
PROFIT_SUM = T.DecimalType(38, 12)

SALE_LOG_SCHEMA = T.StructType([
    T.StructField("offer_id", T.LongType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("price", MONEY),
    T.StructField("http_code", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RESTOCK_LOG_SCHEMA = T.StructType([
    T.StructField("billing_amount", MONEY),
    T.StructField("product_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("unit_price", MONEY),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("merchant_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

RATE_LOG_SCHEMA = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("rate", MONEY),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TOPIC_MESSAGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("log_time", T.TimestampType()),
])

# Arrival order of a record that came as a message: its place in the message log, in this order.
MESSAGE_PLACE = T.StructType([
    T.StructField("log_time", T.TimestampType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
])

LOG_SCHEMAS = {
    "sale_log": SALE_LOG_SCHEMA,
    "restock_log": RESTOCK_LOG_SCHEMA,
    "rate_log": RATE_LOG_SCHEMA,
    "topic_messages": TOPIC_MESSAGES_SCHEMA,
}

# Columns that carry bookkeeping rather than payload; a null anywhere else
# makes a log row invalid.
BOOKKEEPING = ("seq", "ingested_at")


def payload_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if f.name not in BOOKKEEPING]


# Event kinds of the per-merchant timeline, in the order they apply when
# they share a timestamp: a rate change first, then a restock, then a sale.
KIND_RATE, KIND_ORDER, KIND_SALE = 0, 1, 2
# Opening state carried into an incremental run; sorts before any event at its time.
KIND_SEED = -1
KIND_NAMES = {KIND_RATE: "rate", KIND_ORDER: "order", KIND_SALE: "sale"}

# Published record types (the columns of each output topic).
INVENTORY_LEVEL = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("level", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
HOLDING_COST = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("cost", COST),
    T.StructField("timestamp", T.TimestampType()),
])
REVENUE_ENTRY = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("revenue", REVENUE),
    T.StructField("timestamp", T.TimestampType()),
])
PROFIT_ENTRY = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("profit", PROFIT_SUM),
    T.StructField("timestamp", T.TimestampType()),
])
MARKETSHARE_ENTRY = T.StructType([
    T.StructField("merchant_id", T.StringType()),
    T.StructField("marketshare", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
])
