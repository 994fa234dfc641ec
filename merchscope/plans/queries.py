"""Named analytics over a folder of log tables.

Each function takes a SparkSession and a folder holding ``sale_log``,
``restock_log``, ``rate_log`` and ``topic_messages`` as Parquet tables
(``<name>.parquet``) and returns a lazy DataFrame; nothing runs until the
caller acts on it.  Log rows with a null payload column are ignored here;
the batch jobs in :mod:`merchscope.plans.jobs` can fail on them or
quarantine them instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchscope.functions.time import closing_tick, interval_micros
from merchscope.operators import inventory as inv
from merchscope.operators import ledger, margin, offers, reports, stock
from merchscope.operators.share import market_lead, market_share
from merchscope.operators.windows import cumulative_snapshots, sliding_sum
from merchscope.schemas import PROFIT_SUM, REVENUE
from merchscope.session import prepare, store_compactly
from merchscope.sources import messages as msg
from merchscope.sources.logs import (
    RATE_LOG,
    RESTOCK_LOG,
    SALE_LOG,
    TOPIC_MESSAGES,
    Logs,
    read_log,
    table_path,
)


def logs(spark: SparkSession, data_dir: str) -> Logs:
    """The three logs of ``data_dir``, valid rows only; results are stored compactly."""
    store_compactly(spark)
    return Logs.from_dir(spark, data_dir).valid()


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw message log of ``data_dir``; prepares the session for decoding it."""
    prepare(spark)
    return read_log(spark, table_path(data_dir, TOPIC_MESSAGES), TOPIC_MESSAGES)


# ---------------------------------------------------------------- ingestion

def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of every raw message with a timestamp member, null where unreadable."""
    return msg.parse_event_times(topic_messages(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages of the four input topics that cannot be decoded, with the reason."""
    return msg.quarantine(topic_messages(spark, data_dir))


def ingest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid 'buyOffer' messages decoded into typed sale rows with their partition and offset."""
    return msg.ingest_sales(topic_messages(spark, data_dir))


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid 'producer' messages decoded into typed restock-order rows with their partition and offset."""
    return msg.ingest_orders(topic_messages(spark, data_dir))


def ingest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid 'holding_cost_rate' messages decoded into typed rate-change rows."""
    return msg.ingest_rates(topic_messages(spark, data_dir))


def ingest_holding_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid 'holding_cost' messages decoded into typed holding-cost rows (cost at 12 decimals)."""
    return msg.ingest_holding_costs(topic_messages(spark, data_dir))


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published metric messages found in the message log, decoded into typed rows."""
    return msg.ingest_metrics(topic_messages(spark, data_dir))


def export_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding-cost rows with the JSON message the profit jobs read back."""
    lg = logs(spark, data_dir)
    return msg.export_holding_costs(inv.holding_cost(lg.sales, lg.orders, lg.rates))


def export_ingest_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding costs exported as messages and decoded again; equal to the original rows."""
    exported = export_metrics(spark, data_dir)
    as_log = exported.select(F.lit("holding_cost").alias("topic"), F.lit(0).alias("kafka_partition"),
                             F.monotonically_increasing_id().alias("kafka_offset"), "value")
    return msg.ingest_holding_costs(as_log).select("merchant_id", "cost", "timestamp")


def dedupe_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log with replayed copies removed: one row per topic, partition and offset."""
    return reports.dedupe_messages(topic_messages(spark, data_dir))


def drop_replayed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale log with verbatim replays removed: one row per arrival sequence number."""
    return reports.drop_replayed(read_log(spark, table_path(data_dir, SALE_LOG), SALE_LOG))


# ---------------------------------------------------------------- ledger and stock

def successful_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sales the marketplace accepted (http_code exactly 200), every copy kept."""
    return ledger.successful_sales(logs(spark, data_dir).sales)


def sale_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One revenue entry per successful sale: units x unit price, exact."""
    return ledger.sale_revenue(logs(spark, data_dir).sales)


def profit_from_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger credits: the revenue of each successful sale."""
    return ledger.profit_from_sales(logs(spark, data_dir).sales)


def profit_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger debits: the whole bill of each valid restock order."""
    return ledger.profit_from_orders(logs(spark, data_dir).orders)


def holding_costs_of(lg: Logs) -> DataFrame:
    """Holding-cost rows of already-validated logs."""
    return inv.holding_cost(lg.sales, lg.orders, lg.rates)


def profit_from_holding_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger debits: each holding-cost increment, zero-cost rows included."""
    return ledger.profit_from_holding_costs(holding_costs_of(logs(spark, data_dir)))


def profit_ledger_of(lg: Logs) -> DataFrame:
    """The cash-flow ledger of already-validated logs."""
    return ledger.profit_ledger(lg.sales, lg.orders, holding_costs_of(lg))


def profit_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant cash-flow ledger: sale credits, order debits and holding-cost debits, tagged by source."""
    return profit_ledger_of(logs(spark, data_dir))


def stock_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """One positive stock movement per valid restock order."""
    return stock.stock_inflow(logs(spark, data_dir).orders)


def stock_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """One negative stock movement per successful sale."""
    return stock.stock_outflow(logs(spark, data_dir).sales)


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stock movements: order inflows and sale outflows, tagged by kind."""
    lg = logs(spark, data_dir)
    return stock.stock_movements(lg.sales, lg.orders)


def share_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share weights: units of successful sales and of restock orders, tagged by source."""
    lg = logs(spark, data_dir)
    return ledger.share_inputs(lg.sales, lg.orders)


# ---------------------------------------------------------------- inventory and holding cost

def inventory_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running stock level of each merchant after every restock order and successful sale."""
    lg = logs(spark, data_dir)
    return inv.inventory_level(lg.sales, lg.orders)


def inventory_rate_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every rate change, order and successful sale: the level, rate and time in force just before it."""
    lg = logs(spark, data_dir)
    return inv.inventory_rate_asof(lg.sales, lg.orders, lg.rates)


def holding_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding cost booked at every event: previous stock x previous rate x elapsed minutes."""
    return holding_costs_of(logs(spark, data_dir))


def holding_cost_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding cost and level replayed in arrival order, as a system that never reorders computes them."""
    lg = logs(spark, data_dir)
    return inv.holding_cost_arrival_order(lg.sales, lg.orders, lg.rates)


def closing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final stock level of each merchant and the time of its last movement."""
    lg = logs(spark, data_dir)
    return inv.closing_inventory(lg.sales, lg.orders)


def inventory_snapshots_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock level of every merchant at each whole hour, idle hours included."""
    lg = logs(spark, data_dir)
    return inv.inventory_snapshots(lg.sales, lg.orders, every="1 hour")


def rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage-rate history as validity intervals; the last one stays open."""
    return inv.rate_intervals(logs(spark, data_dir).rates)


# ---------------------------------------------------------------- windows

def revenue_rows(lg: Logs) -> DataFrame:
    """Revenue rows (one per successful sale) of already-validated logs."""
    return ledger.sale_revenue(lg.sales)


def windowed_revenue(lg: Logs, size: str, slide: str) -> DataFrame:
    """Revenue summed per merchant over sliding windows of ``size`` every ``slide``."""
    out = sliding_sum(revenue_rows(lg), "revenue", size, slide)
    return out.select("merchant_id", F.col("revenue").cast(REVENUE).alias("revenue"), "timestamp")


def windowed_profit(lg: Logs, size: str, slide: str) -> DataFrame:
    """Cash-flow profit summed per merchant over sliding windows of ``size`` every ``slide``."""
    out = sliding_sum(profit_ledger_of(lg), "profit", size, slide)
    return out.select("merchant_id", F.col("profit").cast(PROFIT_SUM).alias("profit"), "timestamp")


def profit_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per merchant over one-minute windows every 10 seconds."""
    return windowed_profit(logs(spark, data_dir), "1 minute", "10 seconds")


def profit_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per merchant over one-hour windows every minute."""
    return windowed_profit(logs(spark, data_dir), "1 hour", "1 minute")


def profit_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit per merchant per UTC day."""
    return windowed_profit(logs(spark, data_dir), "1 day", "1 day")


def revenue_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per merchant over one-minute windows every 10 seconds."""
    return windowed_revenue(logs(spark, data_dir), "1 minute", "10 seconds")


def revenue_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per merchant over one-hour windows every minute."""
    return windowed_revenue(logs(spark, data_dir), "1 hour", "1 minute")


def revenue_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per merchant per UTC day."""
    return windowed_revenue(logs(spark, data_dir), "1 day", "1 day")


def cumulative_revenue_of(lg: Logs, every: str = "1 minute") -> DataFrame:
    """All-time revenue per merchant at every tick of already-validated logs."""
    out = cumulative_snapshots(revenue_rows(lg), "revenue", every)
    return out.select("merchant_id", F.col("revenue").cast(REVENUE).alias("revenue"), "timestamp")


def event_horizon(lg: Logs, every: str) -> Column:
    """Largest tick of any event (rate change, order, successful sale) as a scalar subquery.

    Every ledger row carries the timestamp of one of these events, so this is
    the ledger's horizon without recomputing the ledger.
    """
    stamps = (lg.rates.select("timestamp").unionByName(lg.orders.select("timestamp"))
              .unionByName(ledger.successful_sales(lg.sales).select("timestamp")))
    return stamps.select(F.max(closing_tick("timestamp", interval_micros(every)))).scalar()


def cumulative_profit_of(lg: Logs, every: str = "1 minute") -> DataFrame:
    """All-time profit per merchant at every tick of already-validated logs."""
    out = cumulative_snapshots(profit_ledger_of(lg), "profit", every, horizon=event_horizon(lg, every))
    return out.select("merchant_id", F.col("profit").cast(PROFIT_SUM).alias("profit"), "timestamp")


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time revenue of every merchant at every whole minute, idle merchants repeated."""
    return cumulative_revenue_of(logs(spark, data_dir))


def cumulative_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time cash-flow profit of every merchant at every whole minute, idle merchants repeated."""
    return cumulative_profit_of(logs(spark, data_dir))


# ---------------------------------------------------------------- market share

def amount_share_of(lg: Logs, every: str) -> DataFrame:
    """Share of units sold per merchant at every tick of ``every``."""
    return market_share(ledger.successful_sales(lg.sales), F.col("amount").cast("long"), every)


def revenue_share_of(lg: Logs, every: str) -> DataFrame:
    """Share of revenue per merchant at every tick of ``every``."""
    return market_share(ledger.successful_sales(lg.sales), (F.col("amount") * F.col("price")).cast(REVENUE), every)


def amount_share_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time share of units sold, every minute."""
    return amount_share_of(logs(spark, data_dir), "1 minute")


def amount_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time share of units sold, every hour."""
    return amount_share_of(logs(spark, data_dir), "1 hour")


def amount_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time share of units sold, every day."""
    return amount_share_of(logs(spark, data_dir), "1 day")


def revenue_share_minutely(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time share of revenue, every minute."""
    return revenue_share_of(logs(spark, data_dir), "1 minute")


def revenue_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time share of revenue, every hour."""
    return revenue_share_of(logs(spark, data_dir), "1 hour")


def revenue_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time share of revenue, every day."""
    return revenue_share_of(logs(spark, data_dir), "1 day")


def ordered_units_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time share of units bought from the producer, every day."""
    return market_share(logs(spark, data_dir).orders, F.col("quantity").cast("long"), "1 day")


def profit_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time share of cash-flow profit, every hour; may be negative or above one."""
    lg = logs(spark, data_dir)
    return market_share(profit_ledger_of(lg), "profit", "1 hour", horizon=event_horizon(lg, "1 hour"))


# ---------------------------------------------------------------- reports and log health

def merchant_daily_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and UTC day: units, revenue, bills, holding cost, profit and closing stock."""
    lg = logs(spark, data_dir)
    return reports.merchant_daily_statement(lg.sales, lg.orders, holding_costs_of(lg))


def merchant_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final standing of every merchant: totals, closing stock and final market shares."""
    lg = logs(spark, data_dir)
    return reports.merchant_scoreboard(lg.sales, lg.orders, holding_costs_of(lg))


def ledger_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit per merchant that ledger profit equals revenue - bills - holding cost (residual 0)."""
    lg = logs(spark, data_dir)
    costs = holding_costs_of(lg)
    return reports.ledger_balance_check(lg.sales, lg.orders, costs, ledger.profit_ledger(lg.sales, lg.orders, costs))


def raw_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three logs as read, invalid rows included."""
    return {name: read_log(spark, table_path(data_dir, name), name) for name in (SALE_LOG, RESTOCK_LOG, RATE_LOG)}


def late_arrivals(spark: SparkSession, data_dir: str, delay: str = "10 minutes") -> DataFrame:
    """Rows a stream with watermark delay ``delay`` would drop as too late, per log."""
    out = None
    for name, df in raw_logs(spark, data_dir).items():
        part = reports.late_rows(df, name, delay)
        out = part if out is None else out.unionByName(part)
    return out


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-lag percentiles per log and UTC arrival day, to choose watermark delays."""
    return reports.ingest_lag_quantiles(raw_logs(spark, data_dir))


# ---------------------------------------------------------------- batch jobs over a folder

def _job_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job under the session's shared folder."""
    from merchscope.session import run_dir
    return run_dir(spark, name)


def holding_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holding-cost job over the folder's logs, quarantining invalid rows."""
    from merchscope.plans import jobs
    return jobs.holding_cost_job(spark, jobs.LogPaths.in_dir(data_dir), _job_dir(spark, "holding_cost_job"),
                                 on_error="quarantine")


def sliding_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sliding-window job over the folder's logs: four window outputs, tagged."""
    from merchscope.plans import jobs
    return jobs.sliding_metrics_job(spark, jobs.LogPaths.in_dir(data_dir), _job_dir(spark, "sliding_metrics_job"),
                                    on_error="quarantine")


def cumulative_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cumulative job over the folder's logs: revenue and profit at every minute, tagged."""
    from merchscope.plans import jobs
    return jobs.cumulative_metrics_job(spark, jobs.LogPaths.in_dir(data_dir),
                                       _job_dir(spark, "cumulative_metrics_job"), on_error="quarantine")


def market_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market-share job over the folder's sale log: six share outputs, tagged."""
    from merchscope.plans import jobs
    return jobs.market_share_job(spark, jobs.LogPaths.in_dir(data_dir), _job_dir(spark, "market_share_job"),
                                 on_error="quarantine")


def log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message-log ingest job over the folder: valid and invalid counts per topic."""
    from merchscope.plans import jobs
    return jobs.log_ingest_job(spark, table_path(data_dir, TOPIC_MESSAGES), _job_dir(spark, "log_ingest_job"),
                               on_error="quarantine")


def full_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fourteen outputs recomputed from the folder's logs; rows per output."""
    from merchscope.plans import jobs
    return jobs.full_backfill_job(spark, jobs.LogPaths.in_dir(data_dir), _job_dir(spark, "full_backfill_job"),
                                  on_error="quarantine")


def metrics_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every output exported as JSON messages, a folder per topic; messages per topic."""
    from merchscope.plans import jobs
    return jobs.metrics_export_job(spark, jobs.LogPaths.in_dir(data_dir), _job_dir(spark, "metrics_export_job"),
                                   on_error="quarantine")


def message_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fourteen outputs computed from the folder's raw message log and published; their control totals."""
    from merchscope.plans import jobs
    return jobs.message_metrics_job(spark, table_path(data_dir, TOPIC_MESSAGES), _job_dir(spark, "message_metrics_job"),
                                    on_error="quarantine")


def message_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bad message of the folder's message log, with its mended form where its meaning is clear."""
    from merchscope.plans import jobs
    return jobs.message_repair_job(spark, table_path(data_dir, TOPIC_MESSAGES), _job_dir(spark, "message_repair_job"))


def published_cost_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding costs published in the folder's message log against those its other messages imply, by merchant and day."""
    from merchscope.plans import jobs
    return jobs.published_cost_audit_job(spark, table_path(data_dir, TOPIC_MESSAGES),
                                         _job_dir(spark, "published_cost_audit_job"), on_error="quarantine")


# The instant at which the incremental jobs split the logs by arrival time.
SPLIT_AT = "2025-11-17T00:00:00Z"


def split_by_arrival(lg: Logs, split_at: str) -> tuple[Logs, Logs]:
    """The logs split into rows that arrived before ``split_at`` and the rest."""
    k = F.to_timestamp(F.lit(split_at))
    return lg.where(F.col("ingested_at") < k), lg.where(F.col("ingested_at") >= k)


def holding_cost_incremental(spark: SparkSession, data_dir: str, split_at: str = SPLIT_AT) -> DataFrame:
    """Holding cost computed in two arrival slices, the second resuming from the first's saved state."""
    from merchscope.plans import jobs
    first, second = split_by_arrival(logs(spark, data_dir), split_at)
    return jobs.holding_cost_incremental_job(spark, first, second, _job_dir(spark, "holding_cost_incremental"))


def merchant_state_merge(spark: SparkSession, data_dir: str, split_at: str = SPLIT_AT) -> DataFrame:
    """Per-merchant state built from the first arrival slice and upserted with the second."""
    from merchscope.plans import jobs
    first, second = split_by_arrival(logs(spark, data_dir), split_at)
    return jobs.merchant_state_merge_job(spark, first, second, _job_dir(spark, "merchant_state_merge"))


def stock_out_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of time during which each merchant's stock was zero or negative, with their length."""
    lg = logs(spark, data_dir)
    return inv.stock_out_periods(lg.sales, lg.orders)


def rate_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holding cost accrued and unit-minutes held under each storage-rate interval of each merchant."""
    lg = logs(spark, data_dir)
    return inv.rate_change_impact(lg.sales, lg.orders, lg.rates)


def merchant_skew_report(spark: SparkSession, data_dir: str, slice_width: str = "10 seconds") -> DataFrame:
    """Per merchant: timeline events by kind, share of all events, occupied slices and busiest slice."""
    lg = logs(spark, data_dir)
    return reports.merchant_skew_report(lg.sales, lg.orders, lg.rates, slice_width)


def market_lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who led the market by all-time revenue, from when until when, and how far ahead at the end."""
    lead = market_lead(revenue_rows(logs(spark, data_dir)), "revenue")
    return lead.select("merchant_id", "lead_from", "lead_to", F.col("total").cast(REVENUE).alias("revenue"),
                       F.col("ahead").cast(REVENUE).alias("ahead"))


def price_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each offer sold in the hour before and the hour after every change of its price."""
    return offers.price_change_effect(logs(spark, data_dir).sales)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each merchant's unit sales respond to its prices, over all its offers."""
    return offers.price_elasticity(logs(spark, data_dir).sales)


def lost_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed purchases by merchant and answer: their worth, and how many the stock could not have served."""
    lg = logs(spark, data_dir)
    return reports.lost_sales_report(lg.sales, lg.orders)


def replay_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far replayed log rows distort each merchant's revenue, profit and stock."""
    lg = logs(spark, data_dir)
    return reports.replay_impact_report(lg.sales, lg.orders, lg.rates)


def realised_margin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The margin job over the folder's logs: each sale's purchase cost and realised margin."""
    from merchscope.plans import jobs
    return jobs.realised_margin_job(spark, jobs.LogPaths.in_dir(data_dir), _job_dir(spark, "realised_margin_job"),
                                    on_error="quarantine")


def statement_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statements kept night by night over the folder's logs: every version that late rows bring about."""
    from merchscope.plans import history, jobs
    return history.statement_history_job(spark, jobs.LogPaths.in_dir(data_dir), _job_dir(spark, "statement_history_job"))


# The start times of the simulation runs that the logs hold.
RUN_STARTS = ("2025-11-03T00:00Z", "2025-11-10T09:30Z", "2025-11-17T18:00Z", "2025-11-26T12:00Z")


def run_comparison_job(spark: SparkSession, data_dir: str, starts: tuple[str, ...] = RUN_STARTS) -> DataFrame:
    """Final standing of every merchant in each simulation run of the folder's logs."""
    from merchscope.plans import jobs, runs
    return runs.run_comparison_job(spark, jobs.LogPaths.in_dir(data_dir), _job_dir(spark, "run_comparison_job"),
                                   [datetime.fromisoformat(s) for s in starts], on_error="quarantine")
