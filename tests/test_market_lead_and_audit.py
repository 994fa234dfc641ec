"""Leaders of the market and the audit of published costs, on small invented markets."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from merchscope.operators.share import market_lead
from merchscope.plans import jobs
from merchscope.sources import messages as msg
from tests.fixtures import D, at, logs_of, order, rate, sale

SCHEMA = "topic string, kafka_partition int, kafka_offset long, value string, log_time timestamp"


def test_lead_changes_hands_and_ties_go_to_the_least_name(spark):
    rows = [("b", at(0), 5), ("a", at(70), 5), ("c", at(130), 9), ("b", at(300), 4), ("b", at(365), 1), ("a", at(600), -3)]
    got = sorted(map(tuple, market_lead(spark.createDataFrame(rows, "merchant_id string, timestamp timestamp, n long"), "n").collect()),
                 key=lambda r: r[1])
    assert got == [("b", at(60), at(60), 5, None), ("a", at(120), at(120), 5, 0), ("c", at(180), at(300), 9, 4),
                   ("b", at(360), at(660), 10, 1)]


def test_lead_without_sales(spark):
    assert market_lead(spark.createDataFrame([], "merchant_id string, timestamp timestamp, n long"), "n").collect() == []


def _messages(spark, lg):
    """Invented events as messages of the topic log, one partition each."""
    out = None
    for topic, df in (("buyOffer", lg.sales), ("producer", lg.orders), ("holding_cost_rate", lg.rates)):
        part = df.select(F.lit(topic).alias("topic"), F.lit(0).alias("kafka_partition"), F.col("seq").alias("kafka_offset"),
                         msg.to_message(df, msg.INPUT_TOPICS[topic]).alias("value"), F.col("ingested_at").alias("log_time"))
        out = part if out is None else out.unionByName(part)
    return out


@pytest.fixture()
def market(spark):
    day = 86_400
    return logs_of(spark, [sale("A", 60, 2, 9, seq=1), sale("A", day + 60, 1, 9, seq=2), sale("B", 90, 1, 9, seq=3)],
                   [order("A", 0, 10, 40, seq=1), order("B", 5, 3, 12, seq=2)], [rate("A", 0, 0.6, seq=1), rate("B", 0, 1, seq=2)])


def _costs(spark, costs):
    rows = [("holding_cost", 0, i, m, Decimal(c), t) for i, (m, c, t) in enumerate(costs)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, merchant_id string, "
                                     "cost decimal(28,12), timestamp timestamp")
    return df.select("topic", "kafka_partition", "kafka_offset",
                     msg.to_message(df, msg.INPUT_TOPICS["holding_cost"]).alias("value"), F.col("timestamp").alias("log_time"))


def test_audit_finds_lost_repeated_and_wrong_costs(spark, market, tmp_path):
    events = _messages(spark, market)
    first = str(tmp_path / "first.parquet")
    events.unionByName(events.where("topic = 'buyOffer'")).write.parquet(first)  # a replay of all sales
    none = jobs.published_cost_audit_job(spark, first, str(tmp_path / "none")).collect()
    assert {(r.merchant_id, r.published, r.matched) for r in none} == {("A", 0, 0), ("B", 0, 0)} and len(none) == 3
    expected = [(r.merchant_id, r.cost, r.timestamp) for r in
                spark.read.parquet(str(tmp_path / "none" / "unmatched")).where("side = 'expected'").collect()]
    assert Counter(expected)[("A", D("6"), at(60))] == 1 and len(expected) == 7

    good = str(tmp_path / "good.parquet")
    events.unionByName(_costs(spark, expected)).write.parquet(good)
    for r in jobs.published_cost_audit_job(spark, good, str(tmp_path / "right")).collect():
        assert r.published == r.expected == r.matched > 0 and r.difference == 0
    assert spark.read.parquet(str(tmp_path / "right" / "unmatched")).count() == 0

    later = next(c for c in expected if c[2] > at(86_400))
    paid = ("A", D("6"), at(60))
    faulty = [c for c in expected if c != later] + [paid, paid, ("B", D("0.5"), at(7) + timedelta(days=1))]
    bad = str(tmp_path / "bad.parquet")
    events.unionByName(_costs(spark, faulty)).write.parquet(bad)
    days = {(r.merchant_id, r.day.day): (r.published, r.expected, r.matched, r.difference) for r in
            jobs.published_cost_audit_job(spark, bad, str(tmp_path / "wrong")).collect()}
    assert days[("A", 1)] == (5, 3, 3, D(12)) and days[("A", 2)] == (0, 1, 0, -later[1])
    assert days[("B", 2)] == (1, 0, 0, D("0.5")) and days[("B", 1)][3] == 0
    left = Counter(map(tuple, spark.read.parquet(str(tmp_path / "wrong" / "unmatched")).collect()))
    assert left == Counter({("published", *paid): 2, ("expected", *later): 1, ("published", *faulty[-1]): 1})
