"""Per-merchant event timeline: the as-of state before every event.

Inventory level, holding cost and the as-of view of rate and stock are all
running computations over one merchant's events in a fixed order.  A plain
``Window.partitionBy(merchant)`` would sort a merchant's whole history in a
single task, which does not survive a merchant holding a large share of the
rows.  The timeline therefore runs in two levels:

1. The time line is cut into slices (one hour by default).  A grouped
   aggregate reduces each (merchant, slice) to a one-row summary: the sum of
   stock deltas, the last rate set, the last movement time and the last
   event.  Its size is bounded by merchants x slices, not by the rows.
2. A window over the summaries (partitioned by merchant) carries the state
   into each slice: the opening level, rate and previous stamp.
3. The events join their slice's opening state (a broadcast when AQE sees it
   is small, a co-partitioned sort-merge join otherwise) and a window
   partitioned by (merchant, slice) finishes the running values.

The join and the final window share the (merchant, slice) partitioning, so
the events are shuffled once.  Narrower slices bound the largest task at
the price of a larger summary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchscope.functions.money import storage_cost
from merchscope.functions.time import elapsed_millis, interval_micros, micros, slice_of
from merchscope.operators.ledger import successful_sales
from merchscope.schemas import COST, KIND_NAMES, KIND_ORDER, KIND_RATE, KIND_SALE, MONEY

#: A merchant has far fewer hours with events than events, so summaries of an hour take little room next to these.
DEFAULT_SLICE = "1 hour"
EVENT_ORDER, ARRIVAL_ORDER = "event", "arrival"

_M = "merchant_id"


def timeline_events(sales: DataFrame | None, orders: DataFrame | None, rates: DataFrame | None,
                    with_arrival: bool = False) -> DataFrame:
    """Union of rate changes, restock orders and successful sales as timeline events.

    Columns: merchant_id, timestamp, kind (0 rate, 1 order, 2 sale), seq,
    delta (stock change), rate (the new rate, rate events only) and, with
    ``with_arrival``, ingested_at.
    """
    extra = ["ingested_at"] if with_arrival else []
    parts = []
    if rates is not None:
        parts.append(rates.select(_M, "timestamp", F.lit(KIND_RATE).alias("kind"), "seq",
                                  F.lit(0).cast("long").alias("delta"), F.col("rate").cast(MONEY), *extra))
    if orders is not None:
        parts.append(orders.select(_M, "timestamp", F.lit(KIND_ORDER).alias("kind"), "seq",
                                   F.col("quantity").cast("long").alias("delta"),
                                   F.lit(None).cast(MONEY).alias("rate"), *extra))
    if sales is not None:
        parts.append(successful_sales(sales).select(
            _M, "timestamp", F.lit(KIND_SALE).alias("kind"), "seq",
            (-F.col("amount").cast("long")).alias("delta"), F.lit(None).cast(MONEY).alias("rate"), *extra))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cash_events(sales: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Timeline events with the cash each one moves: a sale's revenue, minus an order's bill, null for a rate."""
    none_money = F.lit(None).cast(MONEY)
    return (
        rates.select(_M, "timestamp", F.lit(KIND_RATE).alias("kind"), "seq", F.lit(0).cast("long").alias("delta"),
                     F.col("rate").cast(MONEY).alias("rate"), F.lit(None).cast(COST).alias("cash"))
        .unionByName(orders.select(_M, "timestamp", F.lit(KIND_ORDER).alias("kind"), "seq",
                                   F.col("quantity").cast("long").alias("delta"), none_money.alias("rate"),
                                   (-F.col("billing_amount")).cast(COST).alias("cash")))
        .unionByName(successful_sales(sales).select(
            _M, "timestamp", F.lit(KIND_SALE).alias("kind"), "seq", (-F.col("amount").cast("long")).alias("delta"),
            none_money.alias("rate"), (F.col("price") * F.col("amount")).cast(COST).alias("cash")))
    )


def kind_name(kind: Column) -> Column:
    expr = None
    for code, name in KIND_NAMES.items():
        expr = F.when(kind == code, F.lit(name)) if expr is None else expr.when(kind == code, F.lit(name))
    return expr


def balanced_slice_micros(events: DataFrame, time_col: str = "timestamp") -> int:
    """Slice width that balances the timeline's two levels for the busiest merchant.

    With N events of the busiest merchant over a span S, slices of S / sqrt(N)
    give about sqrt(N) events per slice and sqrt(N) slices per merchant, so
    neither the per-slice window nor the per-merchant summary window grows
    like N.  Runs one small aggregate (partial counts per merchant).
    """
    stats = events.groupBy(_M).agg(F.count(F.lit(1)).alias("n"), F.min(time_col).alias("lo"),
                                   F.max(time_col).alias("hi")) \
        .agg(F.max("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect()[0]
    if not stats["n"]:
        return interval_micros(DEFAULT_SLICE)
    span_us = max(int((stats["hi"] - stats["lo"]).total_seconds() * 1_000_000), 1)
    return max(1_000, int(span_us / max(stats["n"], 1) ** 0.5))

_NO_SLICE = -(1 << 62)


def merchant_timeline(events: DataFrame, order: str = EVENT_ORDER, slice_width: str = DEFAULT_SLICE,
                      also: tuple[str, ...] = ()) -> DataFrame:
    """Annotate every event with the merchant's state just before it.

    ``order="event"`` orders each merchant's events by (timestamp, kind,
    seq); ``order="arrival"`` by (ingested_at, kind, seq), which replays
    how a live system that never reorders would see them.

    Added columns:

    - ``prev_level``: stock before the event (sum of earlier deltas, from 0)
    - ``level``: stock after the event
    - ``prev_rate``: rate set by the latest earlier rate event, 0 if none
    - ``stamp``: the event's time on the timeline.  A rate keeps its own
      timestamp; a movement gets the largest timestamp of it and all
      earlier movements (equal to its own timestamp in event order).
    - ``prev_stamp``: stamp of the preceding event, null for the first
    - ``cost``: prev_level x prev_rate x whole elapsed ms / 60000, rounded
      half away from zero to 12 decimals; 0 for the first event
    - ``step``: the event's place in its slice, which orders exact copies
      (equal timestamp, kind and seq) the way their running values were taken

    ``also`` names further whole-number columns; ``prev_<name>`` is the sum of
    each over the earlier events, so that one pass can carry several stocks.

    ``slice_width="auto"`` sizes slices from the data (see
    :func:`balanced_slice_micros`); use it when one merchant is very hot.

    An event with kind -1 (a seed) carries a merchant's opening state into
    an incremental run: its delta is the opening level and its rate the
    rate in force; it sorts before every event at its timestamp.
    """
    if order not in (EVENT_ORDER, ARRIVAL_ORDER):
        raise ValueError(f"order must be {EVENT_ORDER!r} or {ARRIVAL_ORDER!r}")
    o = "timestamp" if order == EVENT_ORDER else "ingested_at"
    width = balanced_slice_micros(events, o) if slice_width == "auto" else interval_micros(slice_width)
    # rows without an arrival time sort first, in a slice of their own
    ev = events.withColumn("_slice", slice_of(o, width) if order == EVENT_ORDER
                           else F.coalesce(slice_of(o, width), F.lit(_NO_SLICE)))
    is_rate = F.col("kind") == KIND_RATE
    position = F.struct(F.col(o), F.col("kind"), F.col("seq"))

    # 1. one summary row per (merchant, slice)
    summary = ev.groupBy(_M, "_slice").agg(
        F.sum("delta").alias("_s_delta"),
        F.max_by("rate", F.when(F.col("rate").isNotNull(), position)).alias("_s_rate"),
        F.max(F.when(~is_rate, F.col("timestamp"))).alias("_s_move_max"),
        F.max_by(F.struct(F.col("kind").alias("k"), F.col("timestamp").alias("t")), position).alias("_s_last"),
        *(F.sum(c).alias(f"_s_{c}") for c in also),
    )

    # 2. opening state of each slice from the slices before it
    ws = Window.partitionBy(_M).orderBy("_slice")
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    through = ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summary = summary.withColumn("_cum_move_max", F.max("_s_move_max").over(through))
    last_stamp = F.when(F.col("_s_last.k") == KIND_RATE, F.col("_s_last.t")).otherwise(F.col("_cum_move_max"))
    opening = summary.select(
        _M, "_slice",
        F.coalesce(F.sum("_s_delta").over(before), F.lit(0).cast("long")).alias("_open_level"),
        F.last("_s_rate", ignorenulls=True).over(before).alias("_open_rate"),
        F.max("_s_move_max").over(before).alias("_open_move_max"),
        F.lag(last_stamp).over(ws).alias("_open_stamp"),
        *(F.sum(f"_s_{c}").over(before).alias(f"_open_{c}") for c in also),
    )

    # 3. running state inside each slice
    w = Window.partitionBy(_M, "_slice").orderBy(F.col(o), F.col("kind"), F.col("seq"))
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = ev.join(opening, [_M, "_slice"], "inner")
    if order == EVENT_ORDER:
        stamp = F.col("timestamp")
    else:
        running_move_max = F.max(F.when(~is_rate, F.col("timestamp"))).over(upto)
        stamp = F.when(is_rate, F.col("timestamp")).otherwise(F.greatest(F.col("_open_move_max"), running_move_max))
    step = joined.select(
        *[c for c in events.columns],
        "_slice", "_open_stamp",
        (F.col("_open_level") + F.coalesce(F.sum("delta").over(prior), F.lit(0).cast("long"))).alias("prev_level"),
        F.coalesce(F.last("rate", ignorenulls=True).over(prior), F.col("_open_rate"),
                   F.lit(0).cast(MONEY)).alias("prev_rate"),
        stamp.alias("stamp"),
        *((F.coalesce(f"_open_{c}", F.lit(0)) + F.coalesce(F.sum(c).over(prior), F.lit(0))).alias(f"prev_{c}")
          for c in also),
    )
    step = step.withColumn("prev_stamp", F.coalesce(F.lag("stamp").over(w), F.col("_open_stamp"))) \
        .withColumn("step", F.row_number().over(w))
    millis = elapsed_millis(micros("stamp"), micros("prev_stamp"))
    return step.select(
        *[c for c in events.columns],
        "prev_level",
        (F.col("prev_level") + F.col("delta")).alias("level"),
        "prev_rate", "stamp", "prev_stamp", "step",
        F.when(F.col("prev_stamp").isNull(), F.lit(0).cast("decimal(28,12)"))
        .otherwise(storage_cost(F.col("prev_level"), F.col("prev_rate"), millis)).alias("cost"),
        *(f"prev_{c}" for c in also),
    )
