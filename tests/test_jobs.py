"""Batch jobs: error policy, quarantine accounting, written tables and the command line."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from merchscope.plans import jobs
from merchscope.plans import queries as q
from merchscope.sources.logs import InvalidInputError, Logs
from merchscope.sources.messages import ingest_metrics
from tests.fixtures import at, logs_of, order, rate, sale


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_invalid_rows_fail_by_default(spark, odd, tmp_path):
    with pytest.raises(InvalidInputError):
        jobs.holding_cost_job(spark, jobs.LogPaths.in_dir(odd), str(tmp_path))


def test_quarantine_keeps_every_invalid_row(spark, odd, tmp_path):
    out = str(tmp_path)
    costs = jobs.holding_cost_job(spark, jobs.LogPaths.in_dir(odd), out, on_error="quarantine")
    raw = Logs.from_dir(spark, odd)
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    per_log = {r["log"]: r["count"] for r in quarantined.groupBy("log").count().collect()}
    valid = Logs.from_dir(spark, odd).valid()
    assert per_log["sale_log"] + valid.sales.count() == raw.sales.count()
    assert per_log["restock_log"] + valid.orders.count() == raw.orders.count()
    assert quarantined.where(~F.col("reason").startswith("missing_field:")).count() == 0
    assert bag(costs) == bag(q.holding_cost(spark, odd))
    assert bag(spark.read.parquet(os.path.join(out, "inventory_level"))) == bag(q.inventory_level(spark, odd))


def test_arrival_order_option(spark, odd, tmp_path):
    settings = jobs.Settings(order="arrival")
    costs = jobs.holding_cost_job(spark, jobs.LogPaths.in_dir(odd), str(tmp_path), "quarantine", settings)
    want = q.holding_cost_arrival_order(spark, odd)
    assert bag(costs) == bag(want.select("merchant_id", "cost", "timestamp"))


def test_log_ingest_job_counts_and_tables(spark, odd, tmp_path):
    out = str(tmp_path)
    counts = {r["topic"]: (r["valid"], r["invalid"]) for r in
              jobs.log_ingest_job(spark, os.path.join(odd, "topic_messages.parquet"), out, "quarantine").collect()}
    messages = q.topic_messages(spark, odd)
    per_topic = {r["topic"]: r["count"] for r in messages.groupBy("topic").count().collect()}
    for topic, (valid, invalid) in counts.items():
        assert valid + invalid == per_topic[topic]
    assert bag(spark.read.parquet(os.path.join(out, "sales"))) == bag(q.ingest_sales(spark, odd))
    assert bag(spark.read.parquet(os.path.join(out, "quarantine"))) == bag(q.quarantine_bad_messages(spark, odd))
    with pytest.raises(InvalidInputError):
        jobs.log_ingest_job(spark, os.path.join(odd, "topic_messages.parquet"), str(tmp_path / "strict"))


def test_incremental_state_corrects_earlier_rows(spark, tmp_path):
    # a late order in the second slice changes the cost of a sale already published
    first = logs_of(spark, sales=[sale("M", 120, 1, 5, seq=2, ingested=120)],
                    orders=[order("M", 0, 10, 10, seq=1, ingested=0)], rates=[rate("M", 0, 1, seq=1, ingested=0)])
    second = logs_of(spark, orders=[order("M", 60, 5, 5, seq=3, ingested=200)],
                     sales=[sale("M", 180, 2, 5, seq=4, ingested=200)])
    got = jobs.holding_cost_incremental_job(spark, first, second, str(tmp_path))
    union = Logs(first.sales.unionByName(second.sales), first.orders.unionByName(second.orders),
                 first.rates.unionByName(second.rates))
    from merchscope.operators.inventory import holding_cost
    assert bag(got) == bag(holding_cost(union.sales, union.orders, union.rates))
    # the sale at 120 was charged 10 units x 2 min = 20 after the first slice; now 15 units x 1 min
    assert any(r["timestamp"] == at(120) and float(r["cost"]) == 15.0 for r in got.collect())


def test_command_line_runs_a_job(spark, data_root, tmp_path):
    from merchscope.__main__ import main
    out = str(tmp_path / "cli")
    main(["market-share", "--logs", os.path.join(data_root, "sf0.001"), "--out", out, "--on-error", "quarantine"])
    written = spark.read.parquet(os.path.join(out, "cumulativeRevenueBasedMarketshareHourly"))
    assert bag(written) == bag(q.revenue_share_hourly(spark, os.path.join(data_root, "sf0.001")))


def test_raw_messages_feed_the_metrics_jobs_without_loss(spark, odd, tmp_path):
    messages = os.path.join(odd, "topic_messages.parquet")
    paths = jobs.logs_from_messages(spark, messages, str(tmp_path / "decoded"), "quarantine")
    decoded = paths.read(spark)
    assert decoded.sales.where("seq IS NULL OR ingested_at IS NULL").count() == 0
    assert decoded.sales.count() == q.ingest_sales(spark, odd).count()
    rows = [jobs.holding_cost_job(spark, paths, str(tmp_path / o), settings=jobs.Settings(order=o)).count()
            for o in ("event", "arrival")]
    assert rows[0] == rows[1] > 0


def test_command_line_takes_messages_and_share_ticks(spark, odd, tmp_path):
    from merchscope.__main__ import main
    main(["market-share", "--messages", os.path.join(odd, "topic_messages.parquet"), "--out", str(tmp_path),
          "--on-error", "quarantine", "--share-ticks", "SixHours=6 hours"])
    assert spark.read.parquet(str(tmp_path / "cumulativeAmountBasedMarketshareSixHours")).count() > 0
    assert not (tmp_path / "cumulativeAmountBasedMarketshareHourly").exists()


def test_published_metrics_are_read_back(spark):
    records = {"profitPerHour": ("profit", "-1.500000000000"), "revenuePerHour": ("revenue", "2.250000"),
               "inventory_level": ("level", "7"), "cumulativeRevenueBasedMarketshare": ("marketshare", "0.25"),
               "holding_cost": ("cost", "0.000000000001")}
    rows = [(topic, 0, i, '{"merchant_id": "M", "%s": %s, "timestamp": "2025-11-03T00:00:00Z"}' % record, None)
            for i, (topic, record) in enumerate(records.items())]
    rows.append(("profitPerHour", 0, 9, '{"merchant_id": "M"}', None))
    log = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string, "
                                      "log_time timestamp")
    got = {r["topic"]: r.asDict() for r in ingest_metrics(log).collect()}
    assert got.keys() == records.keys()
    for topic, (field, value) in records.items():
        assert float(got[topic][field]) == float(value)
        assert all(got[topic][other] is None for other, _ in records.values() if other != field)
