"""Simulation runs side by side: each starts with no stock, no storage rate and no totals.

A log can hold several runs, told apart by their start times.  A merchant of one
run has nothing to do with the same merchant in another, so the run becomes part
of the merchant's key, and the operators of this library then keep the runs
apart by themselves.  The logs are read once for all runs.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchscope.functions.money import share
from merchscope.functions.time import interval_micros, micros
from merchscope.operators import ledger as led
from merchscope.operators.inventory import holding_cost
from merchscope.operators.reports import merchant_totals
from merchscope.operators.share import market_share
from merchscope.operators.windows import cumulative_snapshots
from merchscope.plans.jobs import LogPaths, Settings, read_checked_logs
from merchscope.schemas import PROFIT_SUM, REVENUE
from merchscope.session import prepare
from merchscope.sources.logs import Logs

_M, _RUN = "merchant_id", "merchant_id.run"


def run_of(timestamp: Column, starts: list[datetime]) -> Column:
    """The latest start not after ``timestamp``; null before the first."""
    run = F.lit(None).cast("timestamp")
    for start in sorted(starts):
        run = F.when(timestamp >= F.lit(start), F.lit(start)).otherwise(run)
    return run


def by_run(logs: Logs, starts: list[datetime]) -> Logs:
    """The logs with (run, merchant_id) in place of merchant_id, without rows from before the first run."""
    def keyed(df: DataFrame) -> DataFrame:
        run = run_of(F.col("timestamp"), starts)
        return df.where(F.col("timestamp") >= F.lit(min(starts))).withColumn(_M, F.struct(run.alias("run"), F.col(_M)))

    return Logs(keyed(logs.sales), keyed(logs.orders), keyed(logs.rates))


def _last_ticks(df: DataFrame, every: str) -> Column:
    """The tick at which each run's snapshots end, the first after its last row; one number for each run."""
    width = interval_micros(every)
    last = df.groupBy(F.col(_RUN).alias("run")).agg(F.max(micros("timestamp")).alias("us")).collect()
    tick = F.lit(None).cast("long")
    for row in last:
        tick = F.when(F.col(_RUN) == F.lit(row["run"]), F.lit((row["us"] // width + 1) * width)).otherwise(tick)
    return tick


def run_comparison_job(spark: SparkSession, paths: LogPaths, out_dir: str, starts: list[datetime],
                       on_error: str = "fail", settings: Settings = Settings()) -> DataFrame:
    """The final standing of every merchant in every run, by that run's rows alone.

    Also writes, under ``out_dir``, cumulative revenue and profit and the market
    shares of :func:`merchscope.plans.jobs.market_share_job`, all with a column
    ``run`` and starting afresh in each.  Returns run and the columns of the
    merchant scoreboard; merchants without an event in a run have no row for it.
    """
    if not starts:
        raise ValueError("name the start of at least one run")
    prepare(spark)

    def write(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(out_dir, name)
        df.select(F.col(_RUN).alias("run"), f"{_M}.{_M}", *(c for c in df.columns if c != _M)).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def again(table: DataFrame) -> DataFrame:
        return table.withColumn(_M, F.struct("run", _M)).drop("run")

    logs = by_run(read_checked_logs(spark, paths, out_dir, on_error), starts)
    costs = again(write(holding_cost(logs.sales, logs.orders, logs.rates, settings.order, settings.slice_width),
                        "holding_cost"))
    revenue, every = led.sale_revenue(logs.sales), settings.cumulative_every
    profit = led.profit_ledger(logs.sales, logs.orders, costs)
    for name, rows, value, kind in (("cumulativeRevenue", revenue, "revenue", REVENUE), ("profit", profit, "profit", PROFIT_SUM)):
        snapshots = cumulative_snapshots(rows, value, every, _last_ticks(revenue if value == "revenue" else costs, every))
        write(snapshots.withColumn(value, F.col(value).cast(kind)), name)
    sold = led.successful_sales(logs.sales).select(_M, "timestamp", F.col("amount").cast("long").alias("Amount"),
                                                   (F.col("amount") * F.col("price")).cast(REVENUE).alias("Revenue"))
    everyone = F.struct(F.col(_RUN).alias("run"), F.lit("").alias(_M))  # of a run
    for suffix, tick in settings.share_cadences.items():
        last = _last_ticks(revenue, tick)
        for weight in ("Amount", "Revenue"):
            write(market_share(sold, weight, tick, last, everyone), f"cumulative{weight}BasedMarketshare{suffix}")

    standings = write(merchant_totals(logs.sales, logs.orders, costs), "totals")
    totals = standings.groupBy("run").agg(F.sum("units_sold").alias("all_units"), F.sum("revenue").alias("all_revenue"))
    return standings.join(F.broadcast(totals), "run").select(  # one row for each run
        "run", _M, "units_sold", "revenue", "profit", (F.col("units_ordered") - F.col("units_sold")).alias("level"),
        share(F.col("units_sold"), F.col("all_units")).alias("amount_share"),
        share(F.col("revenue"), F.col("all_revenue")).alias("revenue_share"))
