"""Time-windowed sums per merchant: sliding windows and cumulative snapshots.

Sliding windows are epoch-aligned and half-open: a row at t falls in every
window with ``end - size <= t < end``; empty windows give no row.  They are
computed with panes (Li et al., "No Pane, No Gain", SIGMOD Record 2005):
rows are first summed per (merchant, slide-wide pane) with map-side partial
aggregation, and a window's sum follows from the pane sums that come in and go
out.  Spark's ``window()`` would instead expand every
raw row size/slide times (60x for hourly windows every minute).

Cumulative snapshots publish an all-time total at every tick, idle ticks
included, from each merchant's first tick through a horizon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchscope.functions.time import closing_tick, from_micros, interval_micros, slice_of

_M = "merchant_id"


def sliding_sum(df: DataFrame, value: str, size: str, slide: str, time_col: str = "timestamp",
                key: str = _M, out: str | None = None) -> DataFrame:
    """Sum ``value`` per ``key`` over sliding windows of ``size`` every ``slide``.

    Returns (key, out, timestamp) with ``timestamp`` the window end.  A
    tumbling window is ``size == slide``.
    """
    out = out or value
    size_us, slide_us = interval_micros(size), interval_micros(slide)
    if size_us % slide_us:
        win = F.window(F.col(time_col), size, slide)
        return (df.groupBy(key, win.alias("_w")).agg(F.sum(value).alias(out))
                .select(key, out, F.col("_w.end").alias("timestamp")))
    k = size_us // slide_us
    panes = df.groupBy(key, slice_of(time_col, slide_us).alias("_pane")).agg(F.sum(value).alias("_v"))
    if k == 1:
        return panes.select(key, F.col("_v").alias(out),
                            from_micros((F.col("_pane") + 1) * F.lit(slide_us)).alias("timestamp"))
    return window_sums(panes, k, key).select(key, F.col("_v").alias(out),
                                             from_micros(F.col("_end") * F.lit(slide_us)).alias("timestamp"))


def window_sums(panes: DataFrame, k: int, key: str = _M, after: int | None = None, through: int | None = None) -> DataFrame:
    """Sum of ``_v`` over every window of ``k`` panes that holds one: (key, _end, _v), with _end in panes.

    A pane's sum comes in at its first window and goes out after its last, and
    between two such changes all windows have the same sum.  So only the panes are
    shuffled, the two changes of each are made and sorted where they arrive, and
    the windows are made last.  Windows that end at or before ``after``, or beyond
    ``through``, are left out.  Sums are exact for whole and decimal numbers.
    """
    filled = F.col("_v").isNotNull().cast("int")
    change = F.explode(F.array(
        F.struct((F.col("_pane") + 1).alias("end"), F.col("_v").alias("v"), F.lit(1).alias("panes"), filled.alias("filled")),
        F.struct((F.col("_pane") + 1 + k).alias("end"), (-F.col("_v")).alias("v"), F.lit(-1).alias("panes"),
                 (-filled).alias("filled"))))
    line = Window.partitionBy(key).orderBy("_c.end")
    upto = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = panes.repartition(key).select(key, change.alias("_c")).select(
        key, F.col("_c.end").alias("_from"), (F.lead("_c.end").over(line) - 1).alias("_to"),
        F.sum("_c.v").over(upto).alias("_v"), F.sum("_c.panes").over(upto).alias("_panes"),
        F.sum("_c.filled").over(upto).alias("_filled"))
    first = F.col("_from") if after is None else F.greatest("_from", F.lit(after + 1))
    last = F.col("_to") if through is None else F.least("_to", F.lit(through))
    return running.where((F.col("_panes") > 0) & (first <= last)).select(
        key, F.explode(F.sequence(first, last)).alias("_end"), F.when(F.col("_filled") > 0, F.col("_v")).alias("_v"))


def tick_totals(df: DataFrame, value: str, every: str, key: str = _M, time_col: str = "timestamp") -> DataFrame:
    """Sum of ``value`` per (key, closing tick); ``_tick`` in microseconds."""
    every_us = interval_micros(every)
    return df.groupBy(key, closing_tick(time_col, every_us).alias("_tick")).agg(F.sum(value).alias("_sum"))


def horizon_of(ticks: DataFrame) -> Column:
    """Largest tick of ``ticks`` as a scalar subquery (one value, no join)."""
    return ticks.select(F.max("_tick")).scalar()


def cumulative_snapshots(df: DataFrame, value: str, every: str, horizon: Column | None = None,
                         key: str = _M, time_col: str = "timestamp") -> DataFrame:
    """All-time sum of ``value`` per key at every tick, idle ticks repeated.

    A tick T covers rows with timestamp < T.  Ticks run from the key's first
    tick through ``horizon`` (default: the largest tick of any input row),
    so an idle merchant stays in every later tick.  The per-key window runs
    over per-tick sums, whose count per key is bounded by the number of
    ticks in the span, not by the rows.
    """
    per_tick = tick_totals(df, value, every, key, time_col)
    dense = every_tick(per_tick, every, horizon_of(per_tick) if horizon is None else horizon, key)
    return dense.select(key, F.col("_total").alias(value), from_micros(F.col("_t")).alias("timestamp"))


def every_tick(per_tick: DataFrame, every: str, horizon: Column, key: str = _M) -> DataFrame:
    """All-time totals (key, _total, _t) at every tick from the sums of :func:`tick_totals`, none of them beyond ``horizon``."""
    every_us = interval_micros(every)
    w = Window.partitionBy(key).orderBy("_tick")
    running = per_tick.select(
        key, "_tick",
        F.sum("_sum").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_total"),
        F.lead("_tick").over(w).alias("_next"),
    )
    last = F.coalesce(F.col("_next") - F.lit(every_us), horizon)
    return running.select(key, "_total", F.explode(F.sequence(F.col("_tick"), last, F.lit(every_us))).alias("_t"))
