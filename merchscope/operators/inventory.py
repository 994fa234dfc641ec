"""Inventory level, holding cost and storage-rate history per merchant.

All functions take *valid* log rows (see :mod:`merchscope.sources.logs`).
Merchant ids are compared exactly; every repeated row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchscope.functions.time import interval_micros, slice_of
from merchscope.operators.stock import stock_movements
from merchscope.operators.timeline import (
    ARRIVAL_ORDER,
    DEFAULT_SLICE,
    EVENT_ORDER,
    kind_name,
    merchant_timeline,
    timeline_events,
)
from merchscope.operators.windows import cumulative_snapshots
from merchscope.schemas import KIND_RATE, MONEY

_M = "merchant_id"


def inventory_level(sales: DataFrame, orders: DataFrame, slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """Running stock level after every restock order and successful sale (event-time order)."""
    tl = merchant_timeline(timeline_events(sales, orders, None), EVENT_ORDER, slice_width)
    return tl.select(_M, "level", "timestamp")


def inventory_rate_asof(sales: DataFrame, orders: DataFrame, rates: DataFrame,
                        slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """For every rate change, order and successful sale: level, rate and event time in force just before it."""
    tl = merchant_timeline(timeline_events(sales, orders, rates), EVENT_ORDER, slice_width)
    return tl.select(_M, kind_name(F.col("kind")).alias("kind"), "timestamp", "seq", "prev_level",
                     "prev_rate", F.col("prev_stamp").alias("prev_timestamp"))


def holding_cost(sales: DataFrame, orders: DataFrame, rates: DataFrame, order: str = EVENT_ORDER,
                 slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """Storage cost booked at every event: previous stock x previous rate x elapsed minutes."""
    tl = merchant_timeline(timeline_events(sales, orders, rates, with_arrival=order == ARRIVAL_ORDER),
                           order, slice_width)
    return tl.select(_M, "cost", F.col("stamp").alias("timestamp"))


def holding_cost_arrival_order(sales: DataFrame, orders: DataFrame, rates: DataFrame,
                               slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """Holding cost and level replayed in arrival order, as a live system that never reorders computes them.

    A movement is stamped with the largest timestamp of it and earlier
    movements; elapsed time (and so cost) may be negative.
    """
    tl = merchant_timeline(timeline_events(sales, orders, rates, with_arrival=True), ARRIVAL_ORDER, slice_width)
    return tl.select(_M, kind_name(F.col("kind")).alias("kind"),
                     F.when(F.col("kind") != KIND_RATE, F.col("level")).alias("level"),
                     "cost", F.col("stamp").alias("timestamp"))


def inventory_levels_and_costs(sales: DataFrame, orders: DataFrame, rates: DataFrame, order: str = EVENT_ORDER,
                               slice_width: str = DEFAULT_SLICE) -> tuple[DataFrame, DataFrame]:
    """Both outputs of the holding-cost job from one timeline: (inventory_level, holding_cost)."""
    tl = merchant_timeline(timeline_events(sales, orders, rates, with_arrival=order == ARRIVAL_ORDER),
                           order, slice_width)
    levels = tl.where(F.col("kind") != KIND_RATE).select(_M, "level", F.col("stamp").alias("timestamp"))
    costs = tl.select(_M, "cost", F.col("stamp").alias("timestamp"))
    return levels, costs


def closing_inventory(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Final stock level and time of the last movement of every merchant with a movement."""
    return stock_movements(sales, orders).groupBy(_M).agg(
        F.sum("delta").alias("level"), F.max("timestamp").alias("timestamp"))


def inventory_snapshots(sales: DataFrame, orders: DataFrame, every: str = "1 hour") -> DataFrame:
    """Stock level of every merchant at each tick from its first through the horizon, idle ticks included."""
    snaps = cumulative_snapshots(stock_movements(sales, orders), "delta", every)
    return snaps.select(_M, F.col("delta").cast("long").alias("level"), "timestamp")


def _neighbours_across_slices(df: DataFrame, value: str, width_us: int) -> DataFrame:
    """Add ``_prev`` and ``_next`` (the neighbouring rows' ``value`` per merchant in time order).

    Expects at most one row per (merchant, timestamp).  Works per time slice
    with a bounded per-slice summary carrying the boundary values, so no
    task holds a whole merchant.
    """
    d = df.withColumn("_sl", slice_of("timestamp", width_us))
    summary = d.groupBy(_M, "_sl").agg(F.max_by(value, "timestamp").alias("_last"),
                                       F.min_by(value, "timestamp").alias("_first"))
    ws = Window.partitionBy(_M).orderBy("_sl")
    edges = summary.select(_M, "_sl", F.lag("_last").over(ws).alias("_in_prev"),
                           F.lead("_first").over(ws).alias("_in_next"))
    w = Window.partitionBy(_M, "_sl").orderBy("timestamp")
    return (d.join(edges, [_M, "_sl"], "inner")
            .withColumn("_prev", F.coalesce(F.lag(value).over(w), F.col("_in_prev")))
            .withColumn("_next", F.coalesce(F.lead(value).over(w), F.col("_in_next")))
            .drop("_sl", "_in_prev", "_in_next"))


def rate_intervals(rates: DataFrame, slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """Storage-rate history as validity intervals [valid_from, valid_to); the last stays open (null).

    Among rate rows with one timestamp only the last (by seq) matters; a row
    that repeats the rate in force starts no new interval.
    """
    width = interval_micros(slice_width)
    per_instant = rates.groupBy(_M, "timestamp").agg(F.max_by("rate", "seq").cast(MONEY).alias("rate"))
    with_prev = _neighbours_across_slices(per_instant, "rate", width)
    starts = with_prev.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("rate"))).select(
        _M, "rate", "timestamp", F.col("timestamp").alias("_t"))
    bounded = _neighbours_across_slices(starts, "_t", width)
    return bounded.select(_M, "rate", F.col("timestamp").alias("valid_from"), F.col("_next").alias("valid_to"))


def _next_across_slices(df: DataFrame, order: list[str], value: str, width_us: int) -> DataFrame:
    """Add ``_next``: ``value`` of the following row per merchant in ``order`` (null for the last).

    Works per time slice of ``timestamp``: each slice's first value is
    summarised once and handed back to the slice before it, so no task holds
    a whole merchant.
    """
    d = df.withColumn("_sl", slice_of("timestamp", width_us))
    position = F.struct(*[F.col(c) for c in order])
    firsts = d.groupBy(_M, "_sl").agg(F.min_by(value, position).alias("_first"))
    edges = firsts.select(_M, "_sl", F.lead("_first").over(Window.partitionBy(_M).orderBy("_sl")).alias("_in_next"))
    w = Window.partitionBy(_M, "_sl").orderBy(*order)
    return (d.join(edges, [_M, "_sl"], "inner")
            .withColumn("_next", F.coalesce(F.lead(value).over(w), F.col("_in_next")))
            .drop("_sl", "_in_next"))


def stock_out_periods(sales: DataFrame, orders: DataFrame, slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """Stretches during which a merchant's stock level is zero or negative.

    Movements are taken in event order.  A stretch starts at the movement
    that leaves the level at or below zero (from above zero, or at the
    merchant's first movement) and ends at the first later movement that
    lifts it above zero; an open stretch has no end.  Stretches of zero
    length are left out.  Returns merchant_id, started, ended and minutes
    (ended - started, null while open).
    """
    tl = merchant_timeline(timeline_events(sales, orders, None), EVENT_ORDER, slice_width)
    is_out = F.col("level") <= 0
    was_out = F.col("prev_stamp").isNotNull() & (F.col("prev_level") <= 0)
    flips = tl.select(_M, "timestamp", "kind", "seq", "step", is_out.alias("_out"), was_out.alias("_was")) \
        .where(F.col("_out") != F.col("_was"))
    paired = _next_across_slices(flips, ["timestamp", "kind", "seq", "step"], "timestamp",
                                 interval_micros(slice_width))
    starts = paired.where(F.col("_out") & (F.col("_next").isNull() | (F.col("_next") > F.col("timestamp"))))
    minutes = (F.unix_micros("_next") - F.unix_micros("timestamp")) / F.lit(60_000_000.0)
    return starts.select(_M, F.col("timestamp").alias("started"), F.col("_next").alias("ended"),
                         minutes.alias("minutes"))


def _carry_across_slices(df: DataFrame, order: list[str], value: str, width_us: int) -> DataFrame:
    """Add ``_carried``: the last non-null ``value`` per merchant up to each row in ``order``.

    The last value of every time slice is summarised once and the slices
    before a row's slice supply its opening value, so no task holds a whole
    merchant.
    """
    d = df.withColumn("_sl", slice_of("timestamp", width_us))
    position = F.struct(*[F.col(c) for c in order])
    lasts = d.groupBy(_M, "_sl").agg(F.max_by(value, F.when(F.col(value).isNotNull(), position)).alias("_last"))
    ws = Window.partitionBy(_M).orderBy("_sl").rowsBetween(Window.unboundedPreceding, -1)
    opening = lasts.select(_M, "_sl", F.last("_last", ignorenulls=True).over(ws).alias("_open"))
    w = Window.partitionBy(_M, "_sl").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (d.join(opening, [_M, "_sl"], "inner")
            .withColumn("_carried", F.coalesce(F.last(value, ignorenulls=True).over(w), F.col("_open")))
            .drop("_sl", "_open"))


def rate_change_impact(sales: DataFrame, orders: DataFrame, rates: DataFrame,
                       slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """Per merchant and storage-rate interval: holding cost accrued and unit-minutes held at that rate.

    Every holding-cost row accrues over [previous event, event) at the rate
    in force at the previous event, so it belongs to the rate interval that
    holds the previous event.  Time before a merchant's first rate accrues
    nothing and belongs to no interval.  Returns the intervals of
    :func:`rate_intervals` with ``holding_cost`` and ``unit_minutes`` (0 for
    an interval without events).
    """
    width = interval_micros(slice_width)
    intervals = rate_intervals(rates, slice_width)
    tl = merchant_timeline(timeline_events(sales, orders, rates), EVENT_ORDER, slice_width)
    accruals = tl.where(F.col("prev_stamp").isNotNull()).select(
        _M, F.col("prev_stamp").alias("timestamp"), F.lit(1).alias("_k"), "cost",
        (F.col("prev_level").cast("decimal(20,0)")
         * (F.unix_micros("stamp") - F.unix_micros("prev_stamp")).cast("decimal(20,0)")).alias("_unit_us"),
        F.lit(None).cast("timestamp").alias("_from"))
    marks = intervals.select(_M, F.col("valid_from").alias("timestamp"), F.lit(0).alias("_k"),
                             F.lit(None).cast("decimal(28,12)").alias("cost"),
                             F.lit(None).cast("decimal(38,0)").alias("_unit_us"), F.col("valid_from").alias("_from"))
    placed = _carry_across_slices(marks.unionByName(accruals), ["timestamp", "_k"], "_from", width)
    per_interval = (placed.where((F.col("_k") == 1) & F.col("_carried").isNotNull())
                    .groupBy(_M, F.col("_carried").alias("valid_from"))
                    .agg(F.sum("cost").alias("_cost"), F.sum("_unit_us").alias("_unit_us")))
    return intervals.join(per_interval, [_M, "valid_from"], "left").select(
        _M, "rate", "valid_from", "valid_to",
        F.coalesce(F.col("_cost"), F.lit(0)).cast("decimal(38,12)").alias("holding_cost"),
        (F.coalesce(F.col("_unit_us"), F.lit(0)).cast("decimal(38,0)") / F.lit(60_000_000).cast("decimal(8,0)"))
        .cast("decimal(38,6)").alias("unit_minutes"))
