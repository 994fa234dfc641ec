"""Batch jobs: read the logs, apply the error policy, compute and write outputs.

Each job takes input paths, an output folder and its window or tick
settings.  Invalid input rows fail the job by default (``on_error="fail"``)
or go to ``<out>/quarantine`` with their reason (``"quarantine"``).  A job
that feeds several outputs from one intermediate result writes that result
once under its output folder and reads it back, which cuts the lineage and
keeps every output from recomputing it.

Output names follow the published topics: ``inventory_level``,
``holding_cost``, ``profitPerMinute``, ``profitPerHour``,
``revenuePerMinute``, ``revenuePerHour``, ``cumulativeRevenue``,
``profit`` and the six ``cumulative{Amount,Revenue}BasedMarketshare``
outputs with suffixes ``""``, ``Hourly`` and ``Daily``.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from merchscope.functions.time import MICROS_PER_SECOND, from_micros, interval_micros, slice_of
from merchscope.operators import ledger as led
from merchscope.operators.audit import daily_cost_audit, matched_costs, unmatched_costs
from merchscope.operators.inventory import holding_cost_arrival_order
from merchscope.operators.margin import realised_margin
from merchscope.operators.share import market_share
from merchscope.operators.timeline import DEFAULT_SLICE, EVENT_ORDER, merchant_timeline, timeline_events
from merchscope.operators.windows import cumulative_snapshots, sliding_sum
from merchscope.schemas import COST, HOLDING_COST, KIND_RATE, KIND_SEED, MESSAGE_PLACE, MONEY, PROFIT_SUM, REVENUE
from merchscope.session import prepare
from merchscope.sources import messages as msg
from merchscope.sources.logs import (
    RATE_LOG,
    RESTOCK_LOG,
    SALE_LOG,
    TOPIC_MESSAGES,
    InvalidInputError,
    Logs,
    check_or_quarantine,
    read_log,
)
from merchscope.sources.repair import repair

_M = "merchant_id"


@dataclass(frozen=True)
class LogPaths:
    """Locations of the three input logs (Parquet)."""

    sales: str
    orders: str
    rates: str
    seq_type: DataType | None = None  # if their ``seq`` is not a number

    @staticmethod
    def in_dir(data_dir: str, seq_type: DataType | None = None) -> "LogPaths":
        return LogPaths(*(os.path.join(data_dir, f"{n}.parquet") for n in (SALE_LOG, RESTOCK_LOG, RATE_LOG)), seq_type)

    def read(self, spark: SparkSession) -> Logs:
        return Logs.read(spark, self.sales, self.orders, self.rates, self.seq_type)


@dataclass(frozen=True)
class Settings:
    """Window sizes, cadences and tuning of the jobs."""

    minute_window: tuple[str, str] = ("1 minute", "10 seconds")
    hour_window: tuple[str, str] = ("1 hour", "1 minute")
    cumulative_every: str = "1 minute"
    share_cadences: dict[str, str] = field(default_factory=lambda: {"": "1 minute", "Hourly": "1 hour",
                                                                    "Daily": "1 day"})
    order: str = EVENT_ORDER
    slice_width: str = DEFAULT_SLICE


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_checked_logs(spark: SparkSession, paths: LogPaths, out_dir: str, on_error: str,
                      needed=(SALE_LOG, RESTOCK_LOG, RATE_LOG)) -> Logs:
    """Read the logs and apply the error policy; unused logs stay empty-free (read but untouched)."""
    raw = paths.read(spark)
    q = os.path.join(out_dir, "quarantine")
    return Logs(
        check_or_quarantine(raw.sales, SALE_LOG, on_error, q) if SALE_LOG in needed else raw.sales,
        check_or_quarantine(raw.orders, RESTOCK_LOG, on_error, q) if RESTOCK_LOG in needed else raw.orders,
        check_or_quarantine(raw.rates, RATE_LOG, on_error, q) if RATE_LOG in needed else raw.rates,
    )


# ------------------------------------------------------------------ holding cost

def holding_cost_job(spark: SparkSession, paths: LogPaths, out_dir: str, on_error: str = "fail",
                     settings: Settings = Settings()) -> DataFrame:
    """Inventory level and holding-cost increments of every merchant.

    Writes ``inventory_level`` and ``holding_cost`` under ``out_dir`` and
    returns the holding-cost table.  ``settings.order="arrival"`` replays
    events in arrival order instead of event-time order.
    """
    prepare(spark)
    lg = read_checked_logs(spark, paths, out_dir, on_error)
    events = timeline_events(lg.sales, lg.orders, lg.rates, with_arrival=settings.order != EVENT_ORDER)
    tl = _write(merchant_timeline(events, settings.order, settings.slice_width)
                .select(_M, "kind", "level", "cost", F.col("stamp").alias("timestamp")),
                os.path.join(out_dir, "_timeline"))
    tl.where(F.col("kind") != KIND_RATE).select(_M, "level", "timestamp").write.mode("overwrite").parquet(
        os.path.join(out_dir, "inventory_level"))
    return _write(tl.select(_M, "cost", "timestamp"), os.path.join(out_dir, "holding_cost"))


def _holding_costs(spark: SparkSession, lg: Logs, out_dir: str, holding_cost_path: str | None,
                   settings: Settings) -> DataFrame:
    if holding_cost_path:
        return spark.read.schema(HOLDING_COST).parquet(holding_cost_path)
    events = timeline_events(lg.sales, lg.orders, lg.rates)
    return _write(merchant_timeline(events, EVENT_ORDER, settings.slice_width)
                  .select(_M, "cost", F.col("stamp").alias("timestamp")), os.path.join(out_dir, "holding_cost"))


# ------------------------------------------------------------------ sliding windows

SLIDING_OUTPUTS = ("profitPerMinute", "profitPerHour", "revenuePerMinute", "revenuePerHour")


def sliding_metrics_job(spark: SparkSession, paths: LogPaths, out_dir: str, on_error: str = "fail",
                        settings: Settings = Settings(), holding_cost_path: str | None = None) -> DataFrame:
    """Sliding profit and revenue per merchant at minute and hour sizes; four outputs.

    Returns their union tagged by output: (output, merchant_id, value, timestamp).
    """
    prepare(spark)
    lg = read_checked_logs(spark, paths, out_dir, on_error)
    costs = _holding_costs(spark, lg, out_dir, holding_cost_path, settings)
    ledger = _write(led.profit_ledger(lg.sales, lg.orders, costs), os.path.join(out_dir, "_ledger"))
    revenue = led.sale_revenue(lg.sales)
    specs = {
        "profitPerMinute": (ledger, "profit", settings.minute_window),
        "profitPerHour": (ledger, "profit", settings.hour_window),
        "revenuePerMinute": (revenue, "revenue", settings.minute_window),
        "revenuePerHour": (revenue, "revenue", settings.hour_window),
    }
    out = None
    for name, (rows, value, (size, slide)) in specs.items():
        typ = PROFIT_SUM if value == "profit" else REVENUE
        df = sliding_sum(rows, value, size, slide).select(_M, F.col(value).cast(typ).alias(value), "timestamp")
        df = _write(df, os.path.join(out_dir, name))
        part = df.select(F.lit(name).alias("output"), _M, F.col(value).cast(PROFIT_SUM).alias("value"), "timestamp")
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------ cumulative snapshots

def cumulative_metrics_job(spark: SparkSession, paths: LogPaths, out_dir: str, on_error: str = "fail",
                           settings: Settings = Settings(), holding_cost_path: str | None = None) -> DataFrame:
    """All-time revenue (``cumulativeRevenue``) and profit (``profit``) of every merchant at every tick."""
    prepare(spark)
    lg = read_checked_logs(spark, paths, out_dir, on_error)
    costs = _holding_costs(spark, lg, out_dir, holding_cost_path, settings)
    every = settings.cumulative_every
    revenue = cumulative_snapshots(led.sale_revenue(lg.sales), "revenue", every).select(
        _M, F.col("revenue").cast(REVENUE).alias("revenue"), "timestamp")
    profit = cumulative_snapshots(led.profit_ledger(lg.sales, lg.orders, costs), "profit", every).select(
        _M, F.col("profit").cast(PROFIT_SUM).alias("profit"), "timestamp")
    revenue = _write(revenue, os.path.join(out_dir, "cumulativeRevenue"))
    profit = _write(profit, os.path.join(out_dir, "profit"))
    return (revenue.select(F.lit("cumulativeRevenue").alias("output"), _M,
                           F.col("revenue").cast(PROFIT_SUM).alias("value"), "timestamp")
            .unionByName(profit.select(F.lit("profit").alias("output"), _M, F.col("profit").alias("value"),
                                       "timestamp")))


# ------------------------------------------------------------------ realised margin

def realised_margin_job(spark: SparkSession, paths: LogPaths, out_dir: str, on_error: str = "fail",
                        settings: Settings = Settings()) -> DataFrame:
    """Selling price minus purchase price of the units sold, for every successful sale.

    Writes ``margin`` (one row per sale), ``marginPerMinute`` and
    ``marginPerHour`` (sliding windows) and ``cumulativeMargin`` (all-time
    margin at every tick) under ``out_dir``; returns the margin table.
    """
    prepare(spark)
    lg = read_checked_logs(spark, paths, out_dir, on_error, needed=(SALE_LOG, RESTOCK_LOG))
    rows = _write(realised_margin(lg.sales, lg.orders), os.path.join(out_dir, "margin"))
    outputs = {"marginPerMinute": sliding_sum(rows, "margin", *settings.minute_window),
               "marginPerHour": sliding_sum(rows, "margin", *settings.hour_window),
               "cumulativeMargin": cumulative_snapshots(rows, "margin", settings.cumulative_every)}
    for name, df in outputs.items():
        df.select(_M, F.col("margin").cast(REVENUE).alias("margin"), "timestamp").write.mode("overwrite").parquet(
            os.path.join(out_dir, name))
    return rows


# ------------------------------------------------------------------ market share

def market_share_job(spark: SparkSession, paths: LogPaths, out_dir: str, on_error: str = "fail",
                     settings: Settings = Settings()) -> DataFrame:
    """All-time unit and revenue shares at every cadence; six outputs.

    Successful sales are reduced once to unit and revenue sums per merchant
    and minute, or a shorter step that divides every cadence (written), and
    every cadence reads that small table: a row at t lands on the same tick
    whether it is placed at t or at the start of its step.
    """
    prepare(spark)
    lg = read_checked_logs(spark, paths, out_dir, on_error, needed=(SALE_LOG,))
    minute = math.gcd(60 * MICROS_PER_SECOND, *map(interval_micros, settings.share_cadences.values()))
    per_minute = _write(
        led.successful_sales(lg.sales)
        .groupBy(_M, slice_of("timestamp", minute).alias("_min"))
        .agg(F.sum(F.col("amount").cast("long")).alias("units"),
             F.sum((F.col("amount") * F.col("price")).cast(REVENUE)).cast(REVENUE).alias("revenue"))
        .select(_M, from_micros(F.col("_min") * F.lit(minute)).alias("timestamp"), "units", "revenue"),
        os.path.join(out_dir, "_per_minute"))
    out = None
    for weight, base in (("units", "cumulativeAmountBasedMarketshare"), ("revenue", "cumulativeRevenueBasedMarketshare")):
        for suffix, every in settings.share_cadences.items():
            name = base + suffix
            df = _write(market_share(per_minute, weight, every), os.path.join(out_dir, name))
            part = df.select(F.lit(name).alias("output"), _M, "marketshare", "timestamp")
            out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------ message log ingestion

INGEST_TABLES = {"buyOffer": "sales", "producer": "orders", "holding_cost_rate": "rates",
                 "holding_cost": "holding_costs"}


def log_ingest_job(spark: SparkSession, messages_path: str, out_dir: str, on_error: str = "fail") -> DataFrame:
    """Decode the raw topic log into four typed tables and a quarantine; returns valid/invalid counts per topic.

    Every message is parsed once: a staging table holds each message with
    its reason and every declared field typed, partitioned by topic, and the
    four typed tables and the quarantine are cheap projections of it.
    """
    prepare(spark)
    messages = read_log(spark, messages_path, TOPIC_MESSAGES)
    staged = _write(msg.staged(messages), os.path.join(out_dir, "_staged"))
    known = spark.createDataFrame([(t,) for t in INGEST_TABLES], "topic string")
    counts = known.join(staged.groupBy("topic").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("invalid")), "topic", "left").na.fill(0)
    if on_error == "fail":
        bad = staged.where(F.col("reason").isNotNull()).select("topic", "kafka_partition", "kafka_offset",
                                                                "reason").limit(1).collect()
        if bad:
            b = bad[0]
            raise InvalidInputError(f"{b['topic']} partition {b['kafka_partition']} offset {b['kafka_offset']}: "
                                    f"{b['reason']}")
    for topic, table in INGEST_TABLES.items():
        fields = [name for name, _ in msg.INPUT_TOPICS[topic]]
        (staged.where((F.col("topic") == topic) & F.col("reason").isNull())
         .select(*fields, "kafka_partition", "kafka_offset")
         .write.mode("overwrite").parquet(os.path.join(out_dir, table)))
    (staged.where(F.col("reason").isNotNull()).select("topic", "kafka_partition", "kafka_offset", "value", "reason")
     .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine")))
    return _write(counts, os.path.join(out_dir, "_counts"))


def logs_from_messages(spark: SparkSession, messages_path: str, out_dir: str, on_error: str = "fail") -> LogPaths:
    """Decode the raw topic log into the sale, restock and rate logs that the metrics jobs read.

    Runs :func:`log_ingest_job` and writes its valid rows with their arrival
    (``seq``, ``ingested_at``), so ties and arrival order are settled by the
    messages' places in the topic log.
    """
    log_ingest_job(spark, messages_path, out_dir, on_error)
    staged = spark.read.parquet(os.path.join(out_dir, "_staged")).where(F.col("reason").isNull())
    folder = os.path.join(out_dir, "_logs")
    for topic, name in (("buyOffer", SALE_LOG), ("producer", RESTOCK_LOG), ("holding_cost_rate", RATE_LOG)):
        fields = [field_name for field_name, _ in msg.INPUT_TOPICS[topic]]
        (staged.where(F.col("topic") == topic).select(*fields, "seq", "ingested_at")
         .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet")))
    return LogPaths.in_dir(folder, MESSAGE_PLACE)


def message_repair_job(spark: SparkSession, messages_path: str, out_dir: str) -> DataFrame:
    """Decode the raw topic log, mending messages whose meaning is clear, and return every message that was bad.

    Writes the tables of :func:`log_ingest_job` and adds the mended messages to
    them; the quarantine keeps those that stay bad, whole and with their reason.
    The tables are written anew before anything is added, so a second run, also
    one after a failure, adds no message twice.
    """
    log_ingest_job(spark, messages_path, out_dir, "quarantine")
    quarantine = os.path.join(out_dir, "quarantine")
    bad = _write(repair(spark.read.parquet(quarantine)), os.path.join(out_dir, "_repairs"))
    for topic, table in INGEST_TABLES.items():
        fields = [name for name, _ in msg.INPUT_TOPICS[topic]]
        (bad.where((F.col("topic") == topic) & F.col("repaired").isNotNull()).select(*fields, "kafka_partition", "kafka_offset")
         .write.mode("append").parquet(os.path.join(out_dir, table)))
    (bad.where("repaired IS NULL").select("topic", "kafka_partition", "kafka_offset", "value", "reason")
     .write.mode("overwrite").parquet(quarantine))
    valid = F.col("repaired").isNotNull()
    return bad.select("topic", "kafka_partition", "kafka_offset", "reason", "repaired",
                      F.when(valid, F.col(_M)).alias(_M), F.when(valid, F.col("timestamp")).alias("timestamp"))


# ------------------------------------------------------------------ audit of published costs

def published_cost_audit_job(spark: SparkSession, messages_path: str, out_dir: str, on_error: str = "fail",
                             slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """Find lost, repeated and wrong holding costs among those that a live service published to the topic log.

    The costs are computed again from the sale, order and rate messages in the
    order of their arrival, as a live service sees them; a message that the log
    repeats counts once.  Writes ``unmatched`` (every published cost that was
    not expected, and the reverse) and ``audit`` (numbers and sums per merchant
    and day) under ``out_dir``; returns the latter.
    """
    decoded = os.path.join(out_dir, "decoded")
    lg = logs_from_messages(spark, messages_path, decoded, on_error).read(spark)
    once = [df.dropDuplicates(["seq"]) for df in (lg.sales, lg.orders, lg.rates)]
    expected = holding_cost_arrival_order(*once, slice_width)
    published = spark.read.parquet(os.path.join(decoded, INGEST_TABLES["holding_cost"])).dropDuplicates(
        ["kafka_partition", "kafka_offset"])
    matches = _write(matched_costs(published, expected), os.path.join(out_dir, "_matches"))
    unmatched_costs(matches).write.mode("overwrite").parquet(os.path.join(out_dir, "unmatched"))
    return _write(daily_cost_audit(matches), os.path.join(out_dir, "audit"))


# ------------------------------------------------------------------ all outputs

def full_backfill_job(spark: SparkSession, paths: LogPaths, out_dir: str, on_error: str = "fail",
                      settings: Settings = Settings()) -> DataFrame:
    """Recompute all fourteen outputs of the four jobs from the historical logs in one run.

    Holding cost is computed once and feeds the profit outputs.  Returns
    (output, rows) for every written output.
    """
    holding_cost_job(spark, paths, out_dir, on_error, settings)
    hc = os.path.join(out_dir, "holding_cost")
    sliding_metrics_job(spark, paths, out_dir, "ignore", settings, holding_cost_path=hc)
    cumulative_metrics_job(spark, paths, out_dir, "ignore", settings, holding_cost_path=hc)
    market_share_job(spark, paths, out_dir, "ignore", settings)
    return output_counts(spark, out_dir, settings)


def output_names(settings: Settings = Settings()) -> list[str]:
    shares = [b + s for b in ("cumulativeAmountBasedMarketshare", "cumulativeRevenueBasedMarketshare")
              for s in settings.share_cadences]
    return ["inventory_level", "holding_cost", *SLIDING_OUTPUTS, "cumulativeRevenue", "profit", *shares]


def output_counts(spark: SparkSession, out_dir: str, settings: Settings = Settings()) -> DataFrame:
    out = None
    for name in output_names(settings):
        part = spark.read.parquet(os.path.join(out_dir, name)).groupBy().count().select(
            F.lit(name).alias("output"), F.col("count").alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def metrics_export_job(spark: SparkSession, paths: LogPaths, out_dir: str, on_error: str = "fail",
                       settings: Settings = Settings()) -> DataFrame:
    """Write every published result as one JSON message per row into a folder per output topic.

    Computes the fourteen outputs (as :func:`full_backfill_job`) and
    exports each to ``<out>/messages/<topic>`` as gzipped JSON lines.  Returns
    (topic, messages) counts read back from the written folders.
    """
    tables = os.path.join(out_dir, "tables")
    full_backfill_job(spark, paths, tables, on_error, settings)
    out = None
    for name in output_names(settings):
        df = spark.read.parquet(os.path.join(tables, name))
        target = os.path.join(out_dir, "messages", name)
        df.select(msg.message_of(df, name).alias("value")).write.mode("overwrite").text(target, compression="gzip")
        part = spark.read.text(target).groupBy().count().select(F.lit(name).alias("topic"),
                                                                 F.col("count").alias("messages"))
        out = part if out is None else out.unionByName(part)
    return out


def control_totals(outputs: dict[str, DataFrame]) -> DataFrame:
    """What each merchant has in each published output, to compare runs and systems.

    One row per output and merchant: its number of ``messages``, the ``total``
    of their values (exact until it becomes a double; null if all are null) and
    the first and last timestamp.
    """
    out = None
    for name, df in outputs.items():
        value = next(c for c in df.columns if c not in (_M, "timestamp"))
        part = df.groupBy(_M).agg(F.count(F.lit(1)).alias("messages"), F.sum(value).cast("double").alias("total"),
                                  F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))
        part = part.select(F.lit(name).alias("output"), *part.columns)
        out = part if out is None else out.unionByName(part)
    return out


def message_metrics_job(spark: SparkSession, messages_path: str, out_dir: str, on_error: str = "fail",
                        settings: Settings = Settings()) -> DataFrame:
    """From the raw topic log to all fourteen published outputs; returns their control totals.

    Decodes the messages, computes the outputs and writes each as JSON messages
    to ``<out>/messages/<topic>``.  An invalid message fails the job by default,
    or goes to the quarantine with its reason.  Holding-cost messages in the
    log are an earlier run's output and are not used.
    """
    paths = logs_from_messages(spark, messages_path, os.path.join(out_dir, "decoded"), on_error)
    metrics_export_job(spark, paths, out_dir, "ignore", settings)
    return control_totals({name: spark.read.parquet(os.path.join(out_dir, "tables", name))
                           for name in output_names(settings)})


# ------------------------------------------------------------------ incremental holding cost

def _position(prefix: str = "") -> F.Column:
    return F.struct(F.col(prefix + "timestamp"), F.col(prefix + "kind"), F.col(prefix + "seq"))


def _last_position() -> F.Column:
    """Order of timeline rows, exact copies included (by their step in the timeline)."""
    return F.struct(F.col("timestamp"), F.col("kind"), F.col("seq"), F.col("step"))


def incremental_holding_cost(spark: SparkSession, new_logs: Logs, state_in: str | None, state_out: str,
                             slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """Fold a new slice of the logs into a saved timeline state and return the updated state.

    The state is the written timeline: every event with its stock delta, the
    level and rate after it, and its cost.  Per merchant, new rows can only
    change events from the earliest new event position on; events before it
    are kept as they are, and the affected suffix is recomputed from a seed
    holding the state just before it.  Late rows thus correct earlier
    results without re-reading the old slice of the logs.
    """
    new = timeline_events(new_logs.sales, new_logs.orders, new_logs.rates)
    if state_in is None:
        recomputed = merchant_timeline(new, EVENT_ORDER, slice_width)
        kept = None
    else:
        old = spark.read.parquet(state_in)
        first_new = new.groupBy(_M).agg(F.min(_position()).alias("_from"))
        tagged = old.join(first_new, _M, "left").withColumn(
            "_affected", F.col("_from").isNotNull() & (_position() >= F.col("_from")))
        kept = tagged.where(~F.col("_affected")).drop("_from", "_affected")
        seeds = (tagged.where(F.col("_from").isNotNull() & ~F.col("_affected"))
                 .groupBy(_M).agg(F.max_by(F.struct("timestamp", "level", "rate_after"), _last_position())
                                  .alias("_s"))
                 .select(_M, F.col("_s.timestamp").alias("timestamp"), F.lit(KIND_SEED).alias("kind"),
                         F.lit(None).cast(new.schema["seq"].dataType).alias("seq"), F.col("_s.level").alias("delta"),
                         F.col("_s.rate_after").cast(MONEY).alias("rate")))
        redo = tagged.where(F.col("_affected")).select(*new.columns)
        kept = kept.select(_M, "timestamp", "kind", "seq", "delta", "rate", "level", "step", "rate_after", "cost")
        recomputed = merchant_timeline(seeds.unionByName(redo).unionByName(new), EVENT_ORDER, slice_width).where(
            F.col("kind") != KIND_SEED)
    recomputed = recomputed.select(
        _M, "timestamp", "kind", "seq", "delta", "rate", "level", "step",
        F.coalesce(F.col("rate"), F.col("prev_rate")).alias("rate_after"), F.col("cost").cast(COST).alias("cost"))
    state = recomputed if kept is None else kept.unionByName(recomputed)
    return _write(state, state_out)


def holding_cost_incremental_job(spark: SparkSession, first: Logs, second: Logs, out_dir: str,
                                 slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """Run the holding-cost job over two slices of the logs, the second resuming from saved state.

    Writes the state after each run and the final ``holding_cost`` and
    ``inventory_level`` tables; returns the holding-cost table.
    """
    prepare(spark)
    s1 = os.path.join(out_dir, "state-1")
    s2 = os.path.join(out_dir, "state-2")
    incremental_holding_cost(spark, first, None, s1, slice_width)
    state = incremental_holding_cost(spark, second, s1, s2, slice_width)
    state.where(F.col("kind") != KIND_RATE).select(_M, "level", "timestamp").write.mode("overwrite").parquet(
        os.path.join(out_dir, "inventory_level"))
    return _write(state.select(_M, "cost", "timestamp"), os.path.join(out_dir, "holding_cost"))


def merge_merchant_state(state: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert per-merchant sums: existing merchants are updated, new ones inserted.

    ``state`` and ``update`` both have merchant_id, revenue and bills; the
    merge adds the sums of merchants present in both.
    """
    return (state.unionByName(update).groupBy(_M)
            .agg(F.sum("revenue").cast(REVENUE).alias("revenue"), F.sum("bills").cast(REVENUE).alias("bills")))


def merchant_state_merge_job(spark: SparkSession, first: Logs, second: Logs, out_dir: str,
                             slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """Build the per-merchant state table from a first slice of the logs and merge a second into it.

    Stock level, rate and holding cost come from the incremental timeline
    state; revenue and bills are additive sums upserted per merchant.  The
    second slice is read without re-reading the first.
    """
    prepare(spark)
    s1, s2 = os.path.join(out_dir, "timeline-1"), os.path.join(out_dir, "timeline-2")

    def sums(lg: Logs) -> DataFrame:
        return (led.successful_sales(lg.sales).select(_M, (F.col("price") * F.col("amount")).cast(REVENUE)
                                                      .alias("revenue"), F.lit(0).cast(REVENUE).alias("bills"))
                .unionByName(lg.orders.select(_M, F.lit(0).cast(REVENUE).alias("revenue"),
                                              F.col("billing_amount").cast(REVENUE).alias("bills")))
                .groupBy(_M).agg(F.sum("revenue").cast(REVENUE).alias("revenue"),
                                 F.sum("bills").cast(REVENUE).alias("bills")))

    incremental_holding_cost(spark, first, None, s1, slice_width)
    money1 = _write(sums(first), os.path.join(out_dir, "money-1"))
    timeline = incremental_holding_cost(spark, second, s1, s2, slice_width)
    money = _write(merge_merchant_state(money1, sums(second)), os.path.join(out_dir, "money-2"))
    tl = timeline.groupBy(_M).agg(
        F.sum("delta").alias("level"),
        F.max_by("rate", F.when(F.col("rate").isNotNull(), _position())).cast(MONEY).alias("rate"),
        F.max("timestamp").alias("last_event"), F.sum("cost").alias("_hc"))
    d = "decimal(32,12)"
    rev = F.coalesce(F.col("revenue"), F.lit(0).cast(REVENUE))
    bills = F.coalesce(F.col("bills"), F.lit(0).cast(REVENUE))
    merged = tl.join(money, _M, "left").select(
        _M, "level", "rate", "last_event", rev.cast(REVENUE).alias("revenue"),
        ((rev.cast(d) - bills.cast(d)) - F.col("_hc").cast(d)).cast(PROFIT_SUM).alias("profit"))
    return _write(merged, os.path.join(out_dir, "merchant_state"))
