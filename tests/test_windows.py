"""Sliding sums against plain Python, with gaps, nulls and negative values, and what outputs take to shuffle and store."""

import os
from datetime import datetime, timedelta, timezone

from pyarrow import parquet
from pyspark.sql import functions as F

from merchscope.functions.time import interval_micros, slice_of
from merchscope.operators.timeline import DEFAULT_SLICE
from merchscope.operators.windows import cumulative_snapshots, sliding_sum
from merchscope.plans import queries as q
from merchscope.session import prepare
from tests.fixtures import logs_of, sale

START = datetime(2025, 11, 3, tzinfo=timezone.utc)


def test_panes_are_shuffled_before_they_are_expanded(spark):
    rows = spark.range(100).selectExpr("'a' AS merchant_id", "timestamp_seconds(id * 7) AS timestamp", "id AS revenue")
    plan = sliding_sum(rows, "revenue", "1 minute", "10 seconds")._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("Exchange")[0].count("Generate") == 2  # changes and windows


def test_repeated_totals_take_little_space(spark, scratch):
    prepare(spark)
    rows = spark.createDataFrame([(m, START + timedelta(days=d), d + 1) for m in "abcd" for d in (0, 9, 20)],
                                 "merchant_id string, timestamp timestamp, revenue int")
    rows = rows.withColumn("revenue", F.col("revenue").cast("decimal(38,6)"))
    snapshots = cumulative_snapshots(rows, "revenue", "1 minute")
    snapshots.write.parquet(f"{scratch}/totals")
    size = sum(os.path.getsize(f"{scratch}/totals/{f}") for f in os.listdir(f"{scratch}/totals") if f.endswith(".parquet"))
    written = spark.read.parquet(f"{scratch}/totals")
    assert size < written.count() / 2  # bytes
    assert written.exceptAll(snapshots).isEmpty() and snapshots.exceptAll(written).isEmpty()


def test_results_of_batch_queries_take_little_space(spark, scratch):
    logs = logs_of(spark, [sale("A", hour * 7200, 1, hour + 1, seq=hour) for hour in range(200)])
    for name, log in (("sale_log", logs.sales), ("restock_log", logs.orders), ("rate_log", logs.rates)):
        log.write.parquet(f"{scratch}/{name}.parquet")
    prepare(spark)
    spark.conf.unset("parquet.writer.version")
    q.revenue_per_hour(spark, scratch).write.parquet(f"{scratch}/windows")
    size = sum(os.path.getsize(f"{scratch}/windows/{f}") for f in os.listdir(f"{scratch}/windows") if f.endswith(".parquet"))
    assert size < spark.read.parquet(f"{scratch}/windows").count()  # bytes; 200 sales are in 60 windows each


def test_batch_queries_store_timestamps_as_numbers(spark, scratch):
    logs = logs_of(spark, [sale("A", 60 * minute, 1, minute + 1, seq=minute) for minute in range(20)])
    for name, log in (("sale_log", logs.sales), ("restock_log", logs.orders), ("rate_log", logs.rates)):
        log.write.parquet(f"{scratch}/{name}.parquet")
    spark.conf.unset("spark.sql.parquet.outputTimestampType")
    shares = q.revenue_share_minutely(spark, scratch)
    shares.coalesce(1).write.parquet(f"{scratch}/shares")
    file = next(f for f in os.listdir(f"{scratch}/shares") if f.endswith(".parquet"))
    schema = parquet.ParquetFile(f"{scratch}/shares/{file}").schema
    assert schema.column(schema.names.index("timestamp")).physical_type == "INT64"
    written = spark.read.parquet(f"{scratch}/shares")
    assert written.exceptAll(shares).isEmpty() and shares.exceptAll(written).isEmpty()


def test_slices_of_the_timeline_are_far_fewer_than_events(spark):
    events = spark.range(288).select(F.timestamp_seconds(F.col("id") * 300).alias("timestamp"))
    assert events.select(slice_of("timestamp", interval_micros(DEFAULT_SLICE))).distinct().count() <= 288 / 10
