"""Streams over tables stored as folders, micro-batches without events, and whole-message checks."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from merchscope.operators.windows import sliding_sum
from merchscope.plans import jobs
from merchscope.plans import queries as q
from merchscope.sources import messages as msg


def _as_folders(spark, source, target):
    for name in ("sale_log", "restock_log", "rate_log", "topic_messages"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")


def test_text_after_a_json_value_is_refused(spark):
    # values made up for this test
    good = ['{"a":1}', ' {"a":{"b":[1,2]}} ', '[1]']
    bad = ['{"a":1} trailing', '{"a":1}{"a":2}', '{"a":1}}', '{"a":1},"more":2', '', None]
    df = spark.createDataFrame([(v,) for v in good + bad], "value string")
    got = [r[0] for r in df.select(msg.parse_value(F.col("value")).isNotNull()).collect()]
    assert got == [True] * len(good) + [False] * len(bad)


def test_arrival_order_keeps_rows_without_arrival_time(spark, data_root):
    from merchscope.operators.timeline import ARRIVAL_ORDER, merchant_timeline, timeline_events
    from merchscope.sources.logs import read_log, valid_rows
    logs = [valid_rows(read_log(spark, os.path.join(data_root, "sf0.001", f"{n}.parquet"), n), n)
            .withColumn("ingested_at", F.lit(None).cast("timestamp")) for n in ("sale_log", "restock_log", "rate_log")]
    events = timeline_events(*logs, with_arrival=True)
    assert merchant_timeline(events, ARRIVAL_ORDER).count() == events.count() > 0


def test_shares_at_ticks_under_a_minute(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    paths = jobs.LogPaths(*(os.path.join(folder, f"{n}.parquet") for n in ("sale_log", "restock_log", "rate_log")))
    settings = jobs.Settings(share_cadences={"": "30 seconds"})
    got = jobs.market_share_job(spark, paths, os.path.join(scratch, "out"), "ignore", settings)
    first = q.successful_sales(spark, folder).agg(F.min(F.ceil(F.unix_micros("timestamp") / 30e6) * 30)).first()[0]
    assert got.agg(F.min(F.unix_seconds("timestamp"))).first()[0] == first


def test_hourly_windows_against_direct_sums(spark):
    rows = [("m", m * 60 + s, Decimal(m + 1)) for m in (0, 1, 59, 60, 61, 200) for s in (0, 59)]
    df = spark.createDataFrame(rows, "merchant_id string, at long, v decimal(18,6)") \
        .select("merchant_id", F.timestamp_seconds("at").alias("timestamp"), "v")
    got = {r[0]: r[1] for r in sliding_sum(df, "v", "1 hour", "1 minute").select(
        F.unix_seconds("timestamp"), "v").collect()}
    want = {}
    for end in range(60, 300 * 60, 60):
        inside = [v for _, at, v in rows if end - 3600 <= at < end]
        if inside:
            want[end] = sum(inside)
    assert got == want
