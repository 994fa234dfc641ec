"""Merchant reports and log-health diagnostics built on the core operators.

Reports reduce with grouped aggregates (partial aggregation before every
shuffle) and only window over per-merchant-per-day rows, whose count is
bounded by the span of the log, never by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from merchscope.functions.money import negate, share, storage_cost
from merchscope.functions.time import elapsed_millis, interval_micros, micros, slice_of, utc_day
from merchscope.operators.ledger import SUCCESS, successful_sales
from merchscope.operators.timeline import DEFAULT_SLICE, EVENT_ORDER, cash_events, merchant_timeline, timeline_events
from merchscope.schemas import COST, KIND_SALE, MONEY, PROFIT_SUM, REVENUE

_M = "merchant_id"


def _zero_long():
    return F.lit(0).cast("long")


def _activity(sales: DataFrame, orders: DataFrame, costs: DataFrame) -> DataFrame:
    """One row per successful sale, order and holding-cost row with the figures it contributes."""
    z_rev, z_cost = F.lit(0).cast(REVENUE), F.lit(0).cast(COST)
    s = successful_sales(sales).select(
        _M, "timestamp", F.col("amount").cast("long").alias("units_sold"),
        (F.col("price") * F.col("amount")).cast(REVENUE).alias("revenue"),
        _zero_long().alias("units_ordered"), z_rev.alias("bills"), z_cost.alias("holding_cost"),
        (F.col("price") * F.col("amount")).cast(COST).alias("profit"))
    o = orders.select(
        _M, "timestamp", _zero_long().alias("units_sold"), z_rev.alias("revenue"),
        F.col("quantity").cast("long").alias("units_ordered"), F.col("billing_amount").cast(REVENUE).alias("bills"),
        z_cost.alias("holding_cost"), negate(F.col("billing_amount")).cast(COST).alias("profit"))
    c = costs.select(
        _M, "timestamp", _zero_long().alias("units_sold"), z_rev.alias("revenue"), _zero_long().alias("units_ordered"),
        z_rev.alias("bills"), F.col("cost").cast(COST).alias("holding_cost"),
        negate(F.col("cost")).cast(COST).alias("profit"))
    return s.unionByName(o).unionByName(c)


def _totals():
    return [
        F.sum("units_sold").alias("units_sold"), F.sum("revenue").cast(REVENUE).alias("revenue"),
        F.sum("units_ordered").alias("units_ordered"), F.sum("bills").cast(REVENUE).alias("bills"),
        F.sum("holding_cost").cast(PROFIT_SUM).alias("holding_cost"),
        F.sum("profit").cast(PROFIT_SUM).alias("profit"),
    ]


def merchant_totals(sales: DataFrame, orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Sums over everything a merchant did: units, revenue, bills, holding cost and profit."""
    return _activity(sales, orders, costs).groupBy(_M).agg(*_totals())


def merchant_daily_statement(sales: DataFrame, orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Per merchant and UTC day with any event: units, revenue, bills, holding cost, profit, closing stock.

    ``costs`` are the holding-cost rows, one per event, so every active day
    has at least one row.  Closing stock is the running sum of the daily
    net movement over the merchant's days.
    """
    daily = _activity(sales, orders, costs).groupBy(_M, utc_day("timestamp").alias("day")).agg(*_totals())
    w = Window.partitionBy(_M).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        _M, "day", "units_sold", "revenue", "units_ordered", "bills", "holding_cost", "profit",
        F.sum(F.col("units_ordered") - F.col("units_sold")).over(w).alias("closing_level"))


def merchant_scoreboard(sales: DataFrame, orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Final standing of every merchant: totals, closing stock and final market shares."""
    per = merchant_totals(sales, orders, costs)
    # market totals straight from the sales: one scalar subquery that does not rerun the timeline
    ok = successful_sales(sales)
    grand = ok.select(F.struct(F.sum(F.col("amount").cast("long")).alias("u"),
                               F.sum((F.col("price") * F.col("amount")).cast(REVENUE)).alias("r"))).scalar()
    all_units, all_revenue = grand["u"], grand["r"]
    return per.select(
        _M, "units_sold", "revenue", "profit",
        (F.col("units_ordered") - F.col("units_sold")).alias("level"),
        share(F.col("units_sold"), all_units).alias("amount_share"),
        share(F.col("revenue"), all_revenue).alias("revenue_share"))


def ledger_balance_check(sales: DataFrame, orders: DataFrame, costs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Audit per merchant: ledger profit minus (revenue - bills - holding cost) must be zero.

    The profit side sums the ledger independently of the other three sums.
    """
    parts = merchant_totals(sales, orders, costs).drop("profit")
    profit = ledger.groupBy(_M).agg(F.sum("profit").cast(PROFIT_SUM).alias("profit"))
    d = "decimal(32,12)"
    expected = (F.col("revenue").cast(d) - F.col("bills").cast(d)) - F.col("holding_cost").cast(d)
    return profit.join(parts, _M, "left").select(
        _M, F.coalesce("revenue", F.lit(0).cast(REVENUE)).alias("revenue"),
        F.coalesce("bills", F.lit(0).cast(REVENUE)).alias("bills"),
        F.coalesce("holding_cost", F.lit(0).cast(PROFIT_SUM)).alias("holding_cost"), "profit",
        (F.col("profit").cast(d) - F.coalesce(expected, F.lit(0).cast(d))).cast(PROFIT_SUM).alias("residual"))


def late_rows(log: DataFrame, name: str, delay: str = "10 minutes", slice_width: str = "1 second",
              block_width: str = "1 hour") -> DataFrame:
    """Rows a stream with watermark delay ``delay`` would drop as too late.

    Rows are taken in arrival order (ingested_at, seq); a row's watermark is
    the largest event time among strictly earlier rows minus ``delay``.  The
    running maximum is built in three levels so no task holds the whole log:
    per-block maxima (one small window over the blocks of the span), per-slice
    maxima within each block, then rows within each slice.
    """
    d_us = interval_micros(delay)
    slice_us, block_us = interval_micros(slice_width), interval_micros(block_width)
    if block_us % slice_us:
        raise ValueError("block_width must be a multiple of slice_width")
    rows = log.where(F.col("timestamp").isNotNull()).select(
        "seq", "merchant_id", "timestamp", "ingested_at", slice_of("ingested_at", slice_us).alias("_sl"))
    slices = rows.groupBy("_sl").agg(F.max("timestamp").alias("_smax")) \
        .withColumn("_blk", F.call_function("div", F.col("_sl") - F.pmod("_sl", F.lit(block_us // slice_us)),
                                            F.lit(block_us // slice_us)))
    blocks = slices.groupBy("_blk").agg(F.max("_smax").alias("_bmax"))
    block_open = blocks.select("_blk", F.max("_bmax").over(
        Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_bopen"))
    in_block = Window.partitionBy("_blk").orderBy("_sl").rowsBetween(Window.unboundedPreceding, -1)
    opening = slices.join(block_open, "_blk", "inner").select(
        "_sl", F.greatest(F.max("_smax").over(in_block), F.col("_bopen")).alias("_open"))
    w = Window.partitionBy("_sl").orderBy("ingested_at", "seq").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.greatest(F.max("timestamp").over(w), F.col("_open"))
    judged = rows.join(opening, "_sl", "inner").select("*", (micros(seen) - F.lit(d_us) - micros("timestamp"))
                                                       .alias("behind"))
    return judged.where(F.col("behind") > 0).select(
        F.lit(name).alias("log"), "seq", "merchant_id", "timestamp", "ingested_at", "behind")


def ingest_lag_quantiles(logs: dict[str, DataFrame], accuracy: int = 10_000) -> DataFrame:
    """Approximate arrival-lag percentiles (p50, p90, p99, seconds) per log and UTC day of arrival.

    ``percentile_approx`` keeps a mergeable sketch per group, so this is one
    partially aggregated shuffle; ``accuracy`` bounds the rank error at
    rows / accuracy.
    """
    out = None
    for name, df in logs.items():
        lag = ((micros("ingested_at") - micros("timestamp")) / F.lit(1_000_000.0)).alias("lag")
        q = (df.where(F.col("timestamp").isNotNull())
             .select(utc_day("ingested_at").alias("day"), lag)
             .groupBy("day").agg(F.count(F.lit(1)).alias("rows"),
                                 F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("_q"))
             .select(F.lit(name).alias("log"), "day", "rows", F.col("_q")[0].alias("p50"),
                     F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
        out = q if out is None else out.unionByName(q)
    return out


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, kafka_partition, kafka_offset); copies of a position are identical."""
    return messages.dropDuplicates(["topic", "kafka_partition", "kafka_offset"]).select(
        "topic", "kafka_partition", "kafka_offset", "value", "log_time")


def drop_replayed(log: DataFrame) -> DataFrame:
    """One row per arrival sequence number; re-sends under a new seq stay."""
    return log.dropDuplicates(["seq"])


def merchant_skew_report(sales: DataFrame, orders: DataFrame, rates: DataFrame, slice_width: str) -> DataFrame:
    """How each merchant loads the per-merchant timeline, to choose its slice width.

    Per merchant: its timeline events by kind (successful sales, orders,
    rate changes), its share of all events, the number of time slices it
    occupies and the events in its busiest slice -- the largest group one
    window task must hold.  Two grouped aggregates; the grand total is a
    scalar subquery.
    """
    ev = timeline_events(sales, orders, rates).select(
        _M, "kind", slice_of("timestamp", interval_micros(slice_width)).alias("_sl"))
    per_slice = ev.groupBy(_M, "_sl").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("kind") == 2, 1)).alias("_s"),
        F.count(F.when(F.col("kind") == 1, 1)).alias("_o"), F.count(F.when(F.col("kind") == 0, 1)).alias("_r"))
    total = ev.select(F.count(F.lit(1))).scalar()
    per = per_slice.groupBy(_M).agg(
        F.sum("_s").alias("sales"), F.sum("_o").alias("orders"), F.sum("_r").alias("rate_changes"),
        F.sum("_n").alias("events"), F.count(F.lit(1)).alias("slices"), F.max("_n").alias("busiest_slice_events"))
    return per.select(_M, "sales", "orders", "rate_changes", "events", share(F.col("events"), total).alias("event_share"),
                      "slices", "busiest_slice_events")


def lost_sales_report(sales: DataFrame, orders: DataFrame, slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """What failed purchases cost each merchant, by the marketplace's answer, and how many lacked stock.

    Failed purchases stand on the merchant's timeline as events that read the
    stock but leave it as it is, placed among its sales by (timestamp, seq).
    Returns merchant_id, http_code, purchases, units, lost_revenue, unserved
    (purchases of more units than were in stock) and unserved_revenue.
    """
    failed = sales.where(F.col("http_code") != SUCCESS).select(
        "merchant_id", "timestamp", F.lit(KIND_SALE).alias("kind"), "seq", _zero_long().alias("delta"),
        F.lit(None).cast(MONEY).alias("rate"), "http_code", F.col("amount").cast("long").alias("units"),
        (F.col("price") * F.col("amount")).cast(REVENUE).alias("value"))
    events = timeline_events(sales, orders, None).unionByName(failed, allowMissingColumns=True)
    asked = merchant_timeline(events, EVENT_ORDER, slice_width).where(F.col("http_code").isNotNull())
    unserved = F.col("prev_level") < F.col("units")
    nothing = F.lit(0).cast(REVENUE)
    return asked.groupBy(_M, "http_code").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("units").alias("units"),
        F.sum("value").cast(REVENUE).alias("lost_revenue"), F.count_if(unserved).alias("unserved"),
        F.sum(F.when(unserved, F.col("value")).otherwise(nothing)).cast(REVENUE).alias("unserved_revenue"))


def replay_impact_report(sales: DataFrame, orders: DataFrame, rates: DataFrame,
                         slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """How far replayed rows distort each merchant's revenue, profit and stock.

    Rows of one log with the same ``seq`` are copies, and become one event with
    their number.  One timeline carries both stocks, with and without copies.  A
    copy has its original's time, so it costs nothing itself and changes neither
    the rate in force nor the time between other events; each event's holding
    cost without copies follows from the second stock.  Returns merchant_id,
    copies, and the excess of revenue, profit and level over what they are
    without copies; merchants without copies have zeros.
    """
    events = cash_events(sales, orders, rates).groupBy(_M, "timestamp", "kind", "seq").agg(
        (F.count(F.lit(1)) - 1).alias("copies"), F.first("delta").alias("once"), F.first("rate").alias("rate"),
        F.first("cash").alias("cash"))
    extra = F.col("once") * F.col("copies")
    events = events.withColumn("delta", F.col("once") + extra).withColumn("extra", extra)
    tl = merchant_timeline(events, EVENT_ORDER, slice_width, also=("extra",))
    millis = elapsed_millis(micros("stamp"), micros("prev_stamp"))
    cost_once = storage_cost(F.col("prev_level") - F.col("prev_extra"), F.col("prev_rate"), millis)
    more_cost = F.when(F.col("prev_stamp").isNull(), F.lit(0)).otherwise(F.col("cost") - cost_once).cast(COST)
    more_cash = F.coalesce(F.col("cash") * F.col("copies"), F.lit(0)).cast(COST)
    return tl.groupBy(_M).agg(
        F.sum("copies").alias("copies"),
        F.sum(F.when(F.col("kind") == KIND_SALE, more_cash).otherwise(F.lit(0).cast(COST))).cast(REVENUE).alias("revenue_excess"),
        F.sum((more_cash - more_cost).cast(COST)).cast(PROFIT_SUM).alias("profit_excess"),
        F.sum("extra").alias("level_excess"))
