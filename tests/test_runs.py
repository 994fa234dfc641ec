"""Simulation runs are evaluated as if each had logs of its own."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from merchscope.operators.share import market_share
from merchscope.plans import jobs, runs
from merchscope.plans import queries as q
from tests.fixtures import at, logs_of, order, rate, sale


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def compared(spark, tmp_path_factory):
    """An invented merchant in two runs, the second starting within an hour that the first sold in."""
    lg = logs_of(spark, sales=[sale("A", 100, 2, 5, seq=1), sale("B", 200, 2, 15, seq=2), sale("A", 1900, 1, 7, seq=3)],
                 orders=[order("A", 50, 10, 20, seq=1), order("A", -5, 10, 20, seq=2)], rates=[rate("A", 60, 3, seq=1)])
    base = str(tmp_path_factory.mktemp("runs"))
    for name, df in (("sale_log", lg.sales), ("restock_log", lg.orders), ("rate_log", lg.rates)):
        df.write.parquet(os.path.join(base, f"{name}.parquet"))
    rows = runs.run_comparison_job(spark, jobs.LogPaths.in_dir(base), os.path.join(base, "out"), [at(1800), at(0)])
    return lg, rows, os.path.join(base, "out")


def test_runs_start_afresh(compared):
    _, rows, _ = compared
    got = {(r["run"], r["merchant_id"]): (r["units_sold"], r["level"], r["amount_share"]) for r in rows.collect()}
    assert got == {(at(0), "A"): (2, 8, 0.5), (at(0), "B"): (2, -2, 0.5), (at(1800), "A"): (1, -1, 1.0)}


def test_shares_and_totals_equal_those_of_separate_logs(spark, compared):
    lg, _, out = compared
    for run, end in ((at(0), at(1800)), (at(1800), at(9999))):
        own = lg.where((F.col("timestamp") >= run) & (F.col("timestamp") < end))
        hourly = spark.read.parquet(f"{out}/cumulativeRevenueBasedMarketshareHourly").where(F.col("run") == run)
        assert bag(hourly.drop("run")) == bag(q.revenue_share_of(own, "1 hour"))
        assert bag(hourly.drop("run")) == bag(market_share(own.sales, F.col("amount") * F.col("price"), "1 hour"))
        profit = spark.read.parquet(f"{out}/profit").where(F.col("run") == run).drop("run")
        assert bag(profit) == bag(q.cumulative_profit_of(own))


def test_a_run_needs_a_start(spark, tmp_path):
    with pytest.raises(ValueError):
        runs.run_comparison_job(spark, jobs.LogPaths.in_dir(str(tmp_path)), str(tmp_path), [])
