"""Market share: each merchant's all-time total as a fraction of all merchants' totals.

The generic share accumulates any caller-supplied weight per merchant and
normalises it on every tick.  Totals are exact (integer or decimal) and
only the final ratio is taken in double; a tick whose total is zero gives
null.  Raw rows are first reduced per (merchant, tick).  The denominator is the
all-time total of all merchants together, one row per tick, so the shares of
all merchants at all ticks are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchscope.functions.money import share
from merchscope.functions.time import from_micros
from merchscope.operators.windows import cumulative_snapshots, every_tick, horizon_of, tick_totals

_M = "merchant_id"


def market_share(weights: DataFrame, weight: str | Column, every: str, horizon: Column | None = None,
                 everyone: Column | None = None) -> DataFrame:
    """Share of every merchant at every tick from its first through the horizon.

    ``weights`` has merchant_id and timestamp; ``weight`` is a column name
    or expression (units, revenue, signed profit, ...).  With ``everyone``,
    a key of the same type as merchant_id, shares are taken among the merchants
    that agree in it.
    """
    w = weights.select(_M, "timestamp", (F.col(weight) if isinstance(weight, str) else weight).alias("_weight"))
    per_tick = tick_totals(w, "_weight", every)
    return tick_shares(per_tick, every, horizon_of(per_tick) if horizon is None else horizon, everyone)


def tick_shares(per_tick: DataFrame, every: str, horizon: Column, everyone: Column | None = None) -> DataFrame:
    """Market shares from each merchant's sums per tick (merchant_id, _tick, _sum)."""
    group = F.lit("") if everyone is None else everyone
    whole = every_tick(per_tick.groupBy(group.alias(_M), "_tick").agg(F.sum("_sum").alias("_sum")), every, horizon)
    whole = whole.select(F.col(_M).alias("_everyone"), F.col("_total").alias("_whole"), F.col("_t").alias("_at"))
    same = F.col("_t") == F.col("_at")
    if everyone is not None:
        same = same & (everyone == F.col("_everyone"))
    return every_tick(per_tick, every, horizon).join(F.broadcast(whole), same).select(  # one row for each tick
        _M, share(F.col("_total"), F.col("_whole")).alias("marketshare"), from_micros(F.col("_t")).alias("timestamp"))


def market_lead(weights: DataFrame, weight: str | Column, every: str = "1 minute") -> DataFrame:
    """Who had the largest all-time total, from when until when, and by how much.

    One row per longest run of ticks with the same leader: merchant_id,
    lead_from, lead_to, total (the leader's at lead_to) and ahead (total minus
    the largest of any other merchant there, null without one).  Among equals
    the least merchant_id leads.

    Totals of all merchants at all ticks are reduced to a row per tick before
    they are shuffled.  Only rows per tick are joined as broadcasts and ordered
    in one task: half a million a year for ticks of a minute, whatever the
    number of merchants and sales.
    """
    w = weights.select(_M, "timestamp", (F.col(weight) if isinstance(weight, str) else weight).alias("_weight"))
    snaps = cumulative_snapshots(w, "_weight", every)
    # numbers are reduced without sorting the rows, names are not, so leaders are named among the largest totals only
    largest = snaps.groupBy("timestamp").agg(F.max("_weight").alias("total"))
    leaders = (snaps.join(F.broadcast(largest), "timestamp").where("_weight = total")
               .groupBy("timestamp", "total").agg(F.min(_M).alias(_M)))
    line = Window.orderBy("timestamp")
    taken = leaders.withColumn("_new", F.coalesce(F.lag(_M).over(line) != F.col(_M), F.lit(True)).cast("int"))
    runs = taken.withColumn("_run", F.sum("_new").over(line)).groupBy("_run", _M).agg(
        F.min("timestamp").alias("lead_from"), F.max("timestamp").alias("lead_to"),
        F.max_by("total", "timestamp").alias("total"))
    ends = runs.select(F.col(_M).alias("_leader"), F.col("lead_to").alias("timestamp"))
    others = (snaps.join(F.broadcast(ends), "timestamp").where(F.col(_M) != F.col("_leader"))
              .groupBy(F.col("timestamp").alias("lead_to")).agg(F.max("_weight").alias("_other")))
    return runs.join(others, "lead_to", "left").select(
        _M, "lead_from", "lead_to", "total", (F.col("total") - F.col("_other")).alias("ahead"))
