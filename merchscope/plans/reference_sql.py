"""Reference SQL (DuckDB dialect) for the named queries, used to test them.

Each constant states in plain SQL what one query returns, over views named
after the tables (sale_log, restock_log, rate_log, topic_messages).  The SQL
is written independently of the Spark plans: single-pass window functions
over whole merchants, integer arithmetic for holding cost and generated
grids for snapshots, so an agreement between the two is meaningful.

Holding cost in integers: with n = level x (rate x 10^6) x elapsed ms x 10^6,
the cost in units of 10^-12 is sign(n) x ((|n| + 30000) // 60000), which is
the exact value rounded half away from zero.
"""

from __future__ import annotations

# ----------------------------------------------------------------- shared fragments

VALID_SALES = """
valid_sales AS (
  SELECT * FROM sale_log
  WHERE offer_id IS NOT NULL AND merchant_id IS NOT NULL AND amount IS NOT NULL AND price IS NOT NULL
    AND http_code IS NOT NULL AND "timestamp" IS NOT NULL
),
ok_sales AS (SELECT * FROM valid_sales WHERE http_code = 200)"""

VALID_ORDERS = """
valid_orders AS (
  SELECT * FROM restock_log
  WHERE billing_amount IS NOT NULL AND product_id IS NOT NULL AND name IS NOT NULL AND unit_price IS NOT NULL
    AND quantity IS NOT NULL AND merchant_id IS NOT NULL AND "timestamp" IS NOT NULL
)"""

VALID_RATES = """
valid_rates AS (
  SELECT * FROM rate_log WHERE merchant_id IS NOT NULL AND rate IS NOT NULL AND "timestamp" IS NOT NULL
)"""

LOGS = f"WITH {VALID_SALES.strip()},\n{VALID_ORDERS.strip()},\n{VALID_RATES.strip()}"

EVENTS = """
events AS (
  SELECT merchant_id, "timestamp" AS ts, ingested_at, 0 AS kind, seq, CAST(0 AS BIGINT) AS delta, rate
  FROM valid_rates
  UNION ALL
  SELECT merchant_id, "timestamp", ingested_at, 1, seq, CAST(quantity AS BIGINT), NULL FROM valid_orders
  UNION ALL
  SELECT merchant_id, "timestamp", ingested_at, 2, seq, -CAST(amount AS BIGINT), NULL FROM ok_sales
)"""


def _ts(us: str) -> str:
    """Timestamp from epoch microseconds, independent of the session zone."""
    return f"(to_timestamp(0) + to_microseconds({us}))"


def _cost(level: str, rate: str, ms: str) -> str:
    n = f"(CAST({level} AS HUGEINT) * CAST(round({rate} * 1000000) AS HUGEINT) * CAST({ms} AS HUGEINT) * 1000000)"
    units = f"(sign({n}) * ((abs({n}) + 30000) // 60000))"
    return f"CAST(CAST({units} AS DECIMAL(38,0)) * CAST(0.000000000001 AS DECIMAL(13,12)) AS DECIMAL(28,12))"


TIMELINE = """
timeline AS (
  SELECT *,
    coalesce(sum(delta) OVER prior, 0) AS prev_level,
    coalesce(last_value(rate IGNORE NULLS) OVER prior, 0) AS prev_rate,
    lag(ts) OVER w AS prev_ts
  FROM events
  WINDOW w AS (PARTITION BY merchant_id ORDER BY ts, kind, seq),
         prior AS (PARTITION BY merchant_id ORDER BY ts, kind, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
costs AS (
  SELECT merchant_id, ts AS "timestamp",
    CASE WHEN prev_ts IS NULL THEN CAST(0 AS DECIMAL(28,12))
         ELSE """ + _cost("prev_level", "prev_rate", "(epoch_us(ts) - epoch_us(prev_ts)) // 1000") + """ END AS cost
  FROM timeline
)"""

LEDGER = """
ledger AS (
  SELECT 'sale' AS source, merchant_id, CAST(price * amount AS DECIMAL(28,12)) AS profit, "timestamp" FROM ok_sales
  UNION ALL
  SELECT 'order', merchant_id, CAST(-billing_amount AS DECIMAL(28,12)), "timestamp" FROM valid_orders
  UNION ALL
  SELECT 'holding_cost', merchant_id, CAST(-cost AS DECIMAL(28,12)), "timestamp" FROM costs
)"""

WITH_COSTS = f"{LOGS},\n{EVENTS.strip()},\n{TIMELINE.strip()}"
WITH_LEDGER = f"{WITH_COSTS},\n{LEDGER.strip()}"

# ----------------------------------------------------------------- ledger and stock

SUCCESSFUL_SALES = f"{LOGS}\nSELECT * FROM ok_sales"

SALE_REVENUE = f"""{LOGS}
SELECT merchant_id, CAST(price * amount AS DECIMAL(38,6)) AS revenue, "timestamp", seq FROM ok_sales"""

PROFIT_FROM_SALES = f"""{LOGS}
SELECT merchant_id, CAST(price * amount AS DECIMAL(28,12)) AS profit, "timestamp" FROM ok_sales"""

PROFIT_FROM_ORDERS = f"""{LOGS}
SELECT merchant_id, CAST(-billing_amount AS DECIMAL(28,12)) AS profit, "timestamp" FROM valid_orders"""

STOCK_INFLOW = f"""{LOGS}
SELECT merchant_id, CAST(quantity AS BIGINT) AS delta, "timestamp", seq FROM valid_orders"""

STOCK_OUTFLOW = f"""{LOGS}
SELECT merchant_id, -CAST(amount AS BIGINT) AS delta, "timestamp", seq FROM ok_sales"""

STOCK_MOVEMENTS = f"""{LOGS}
SELECT 'order' AS kind, merchant_id, CAST(quantity AS BIGINT) AS delta, "timestamp", seq FROM valid_orders
UNION ALL
SELECT 'sale', merchant_id, -CAST(amount AS BIGINT), "timestamp", seq FROM ok_sales"""

SHARE_INPUTS = f"""{LOGS}
SELECT 'sale' AS source, merchant_id, CAST(amount AS BIGINT) AS amount, "timestamp" FROM ok_sales
UNION ALL
SELECT 'order', merchant_id, CAST(quantity AS BIGINT), "timestamp" FROM valid_orders"""

HOLDING_COST = f"{WITH_COSTS}\nSELECT merchant_id, cost, \"timestamp\" FROM costs"

PROFIT_FROM_HOLDING_COSTS = f"""{WITH_COSTS}
SELECT merchant_id, CAST(-cost AS DECIMAL(28,12)) AS profit, "timestamp" FROM costs"""

PROFIT_LEDGER = f"{WITH_LEDGER}\nSELECT source, merchant_id, profit, \"timestamp\" FROM ledger"

# ----------------------------------------------------------------- inventory

INVENTORY_LEVEL = f"""{LOGS},
{EVENTS.strip()}
SELECT merchant_id,
  sum(delta) OVER (PARTITION BY merchant_id ORDER BY ts, kind, seq ROWS UNBOUNDED PRECEDING) AS level,
  ts AS "timestamp"
FROM events WHERE kind <> 0"""

INVENTORY_RATE_ASOF = f"""{WITH_COSTS}
SELECT merchant_id, CASE kind WHEN 0 THEN 'rate' WHEN 1 THEN 'order' ELSE 'sale' END AS kind, ts AS "timestamp",
  seq, prev_level, CAST(prev_rate AS DECIMAL(18,6)) AS prev_rate, prev_ts AS prev_timestamp
FROM timeline"""

HOLDING_COST_ARRIVAL_ORDER = f"""{LOGS},
{EVENTS.strip()},
ordered AS (
  SELECT *,
    coalesce(sum(delta) OVER prior, 0) AS prev_level,
    sum(delta) OVER upto AS run_level,
    coalesce(last_value(rate IGNORE NULLS) OVER prior, 0) AS prev_rate,
    CASE WHEN kind = 0 THEN ts ELSE max(CASE WHEN kind <> 0 THEN ts END) OVER upto END AS stamp
  FROM events
  WINDOW prior AS (PARTITION BY merchant_id ORDER BY ingested_at, kind, seq
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         upto AS (PARTITION BY merchant_id ORDER BY ingested_at, kind, seq ROWS UNBOUNDED PRECEDING)
),
stamped AS (
  SELECT *, lag(stamp) OVER (PARTITION BY merchant_id ORDER BY ingested_at, kind, seq) AS prev_stamp,
    epoch_us(stamp) - epoch_us(lag(stamp) OVER (PARTITION BY merchant_id ORDER BY ingested_at, kind, seq)) AS d_us
  FROM ordered
)
SELECT merchant_id, CASE kind WHEN 0 THEN 'rate' WHEN 1 THEN 'order' ELSE 'sale' END AS kind,
  CASE WHEN kind <> 0 THEN run_level END AS level,
  CASE WHEN prev_stamp IS NULL THEN CAST(0 AS DECIMAL(28,12))
       ELSE {_cost("prev_level", "prev_rate", "(d_us - (((d_us % 1000) + 1000) % 1000)) // 1000")} END AS cost,
  stamp AS "timestamp"
FROM stamped"""

CLOSING_INVENTORY = f"""{LOGS},
{EVENTS.strip()}
SELECT merchant_id, sum(delta) AS level, max(ts) AS "timestamp" FROM events WHERE kind <> 0 GROUP BY merchant_id"""

RATE_INTERVALS = f"""{LOGS},
per_instant AS (
  SELECT merchant_id, "timestamp", arg_max(rate, seq) AS rate FROM valid_rates GROUP BY merchant_id, "timestamp"
),
flagged AS (
  SELECT *, lag(rate) OVER (PARTITION BY merchant_id ORDER BY "timestamp") AS prev FROM per_instant
),
starts AS (SELECT * FROM flagged WHERE prev IS NULL OR prev <> rate)
SELECT merchant_id, CAST(rate AS DECIMAL(18,6)) AS rate, "timestamp" AS valid_from,
  lead("timestamp") OVER (PARTITION BY merchant_id ORDER BY "timestamp") AS valid_to
FROM starts"""

# ----------------------------------------------------------------- windows


def _sliding(rows_sql: str, value: str, out_type: str, size_us: int, slide_us: int) -> str:
    k = size_us // slide_us
    return f"""{rows_sql},
fanned AS (
  SELECT merchant_id, {value} AS v, (epoch_us("timestamp") // {slide_us} + i) * {slide_us} AS end_us
  FROM vals, range(1, {k + 1}) AS r(i)
)
SELECT merchant_id, CAST(sum(v) AS {out_type}) AS {value}, {_ts("end_us")} AS "timestamp"
FROM fanned GROUP BY merchant_id, end_us"""


_REVENUE_ROWS = f"{LOGS},\nvals AS (SELECT merchant_id, price * amount AS revenue, \"timestamp\" FROM ok_sales)"
_PROFIT_ROWS = f"{WITH_LEDGER},\nvals AS (SELECT merchant_id, profit, \"timestamp\" FROM ledger)"
_SEC = 1_000_000

REVENUE_PER_MINUTE = _sliding(_REVENUE_ROWS, "revenue", "DECIMAL(38,6)", 60 * _SEC, 10 * _SEC)
REVENUE_PER_HOUR = _sliding(_REVENUE_ROWS, "revenue", "DECIMAL(38,6)", 3600 * _SEC, 60 * _SEC)
REVENUE_PER_DAY = _sliding(_REVENUE_ROWS, "revenue", "DECIMAL(38,6)", 86400 * _SEC, 86400 * _SEC)
PROFIT_PER_MINUTE = _sliding(_PROFIT_ROWS, "profit", "DECIMAL(38,12)", 60 * _SEC, 10 * _SEC)
PROFIT_PER_HOUR = _sliding(_PROFIT_ROWS, "profit", "DECIMAL(38,12)", 3600 * _SEC, 60 * _SEC)
PROFIT_PER_DAY = _sliding(_PROFIT_ROWS, "profit", "DECIMAL(38,12)", 86400 * _SEC, 86400 * _SEC)


def _snapshots(rows_sql: str, every_us: int) -> str:
    """Dense per-merchant running totals of ``vals.w`` at every tick through the horizon."""
    return f"""{rows_sql},
per_tick AS (
  SELECT merchant_id, (epoch_us("timestamp") // {every_us} + 1) * {every_us} AS tick, sum(w) AS s
  FROM vals GROUP BY 1, 2
),
horizon AS (SELECT max(tick) AS hz FROM per_tick),
grid AS (
  SELECT merchant_id, unnest(generate_series(min(tick), (SELECT hz FROM horizon), {every_us})) AS tick
  FROM per_tick GROUP BY merchant_id
),
snap AS (
  SELECT g.merchant_id, g.tick,
    sum(coalesce(p.s, 0)) OVER (PARTITION BY g.merchant_id ORDER BY g.tick ROWS UNBOUNDED PRECEDING) AS total
  FROM grid g LEFT JOIN per_tick p ON p.merchant_id = g.merchant_id AND p.tick = g.tick
)"""


_MIN, _HOUR, _DAY = 60 * _SEC, 3600 * _SEC, 86400 * _SEC

CUMULATIVE_REVENUE = _snapshots(
    f"{LOGS},\nvals AS (SELECT merchant_id, price * amount AS w, \"timestamp\" FROM ok_sales)", _MIN) + f"""
SELECT merchant_id, CAST(total AS DECIMAL(38,6)) AS revenue, {_ts("tick")} AS "timestamp" FROM snap"""

CUMULATIVE_PROFIT = _snapshots(
    f"{WITH_LEDGER},\nvals AS (SELECT merchant_id, profit AS w, \"timestamp\" FROM ledger)", _MIN) + f"""
SELECT merchant_id, CAST(total AS DECIMAL(38,12)) AS profit, {_ts("tick")} AS "timestamp" FROM snap"""

INVENTORY_SNAPSHOTS_HOURLY = _snapshots(
    f"{LOGS},\n{EVENTS.strip()},\nvals AS (SELECT merchant_id, delta AS w, ts AS \"timestamp\" FROM events "
    f"WHERE kind <> 0)", _HOUR) + f"""
SELECT merchant_id, CAST(total AS BIGINT) AS level, {_ts("tick")} AS "timestamp" FROM snap"""


def _share(rows_sql: str, every_us: int) -> str:
    return _snapshots(rows_sql, every_us) + f"""
SELECT merchant_id,
  CASE WHEN sum(total) OVER (PARTITION BY tick) = 0 THEN NULL
       ELSE CAST(total AS DOUBLE) / CAST(sum(total) OVER (PARTITION BY tick) AS DOUBLE) END AS marketshare,
  {_ts("tick")} AS "timestamp"
FROM snap"""


_UNITS = f"{LOGS},\nvals AS (SELECT merchant_id, CAST(amount AS BIGINT) AS w, \"timestamp\" FROM ok_sales)"
_REVENUE_W = f"{LOGS},\nvals AS (SELECT merchant_id, price * amount AS w, \"timestamp\" FROM ok_sales)"

AMOUNT_SHARE_MINUTELY = _share(_UNITS, _MIN)
AMOUNT_SHARE_HOURLY = _share(_UNITS, _HOUR)
AMOUNT_SHARE_DAILY = _share(_UNITS, _DAY)
REVENUE_SHARE_MINUTELY = _share(_REVENUE_W, _MIN)
REVENUE_SHARE_HOURLY = _share(_REVENUE_W, _HOUR)
REVENUE_SHARE_DAILY = _share(_REVENUE_W, _DAY)
ORDERED_UNITS_SHARE_DAILY = _share(
    f"{LOGS},\nvals AS (SELECT merchant_id, CAST(quantity AS BIGINT) AS w, \"timestamp\" FROM valid_orders)", _DAY)
PROFIT_SHARE_HOURLY = _share(
    f"{WITH_LEDGER},\nvals AS (SELECT merchant_id, profit AS w, \"timestamp\" FROM ledger)", _HOUR)

# ----------------------------------------------------------------- reports

_ACTIVITY = f"""{WITH_COSTS},
activity AS (
  SELECT merchant_id, "timestamp", CAST(amount AS BIGINT) AS units_sold, price * amount AS revenue,
    CAST(0 AS BIGINT) AS units_ordered, CAST(0 AS DECIMAL(18,6)) AS bills, CAST(0 AS DECIMAL(28,12)) AS hc
  FROM ok_sales
  UNION ALL
  SELECT merchant_id, "timestamp", 0, 0, CAST(quantity AS BIGINT), billing_amount, 0 FROM valid_orders
  UNION ALL
  SELECT merchant_id, "timestamp", 0, 0, 0, 0, cost FROM costs
)"""

MERCHANT_DAILY_STATEMENT = _ACTIVITY + """,
daily AS (
  SELECT merchant_id, CAST(DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS DATE) AS day,
    sum(units_sold) AS units_sold, sum(revenue) AS revenue, sum(units_ordered) AS units_ordered,
    sum(bills) AS bills, sum(hc) AS holding_cost
  FROM activity GROUP BY 1, 2
)
SELECT merchant_id, day, CAST(units_sold AS BIGINT) AS units_sold, CAST(revenue AS DECIMAL(38,6)) AS revenue,
  CAST(units_ordered AS BIGINT) AS units_ordered, CAST(bills AS DECIMAL(38,6)) AS bills,
  CAST(holding_cost AS DECIMAL(38,12)) AS holding_cost,
  CAST(CAST(revenue AS DECIMAL(38,12)) - CAST(bills AS DECIMAL(38,12)) - holding_cost AS DECIMAL(38,12)) AS profit,
  CAST(sum(units_ordered - units_sold) OVER (PARTITION BY merchant_id ORDER BY day ROWS UNBOUNDED PRECEDING)
       AS BIGINT) AS closing_level
FROM daily"""

MERCHANT_SCOREBOARD = _ACTIVITY + """,
per AS (
  SELECT merchant_id, sum(units_sold) AS units_sold, sum(revenue) AS revenue, sum(units_ordered) AS units_ordered,
    sum(bills) AS bills, sum(hc) AS hc
  FROM activity GROUP BY 1
)
SELECT merchant_id, CAST(units_sold AS BIGINT) AS units_sold, CAST(revenue AS DECIMAL(38,6)) AS revenue,
  CAST(CAST(revenue AS DECIMAL(38,12)) - CAST(bills AS DECIMAL(38,12)) - hc AS DECIMAL(38,12)) AS profit,
  CAST(units_ordered - units_sold AS BIGINT) AS level,
  CASE WHEN sum(units_sold) OVER () = 0 THEN NULL
       ELSE CAST(units_sold AS DOUBLE) / CAST(sum(units_sold) OVER () AS DOUBLE) END AS amount_share,
  CASE WHEN sum(revenue) OVER () = 0 THEN NULL
       ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS revenue_share
FROM per"""

LEDGER_BALANCE_CHECK = _ACTIVITY + """,
per AS (
  SELECT merchant_id, sum(revenue) AS revenue, sum(bills) AS bills, sum(hc) AS hc FROM activity GROUP BY 1
)
SELECT merchant_id, CAST(revenue AS DECIMAL(38,6)) AS revenue, CAST(bills AS DECIMAL(38,6)) AS bills,
  CAST(hc AS DECIMAL(38,12)) AS holding_cost,
  CAST(CAST(revenue AS DECIMAL(38,12)) - CAST(bills AS DECIMAL(38,12)) - hc AS DECIMAL(38,12)) AS profit,
  CAST(0 AS DECIMAL(38,12)) AS residual
FROM per"""


def _late(log: str) -> str:
    return f"""SELECT '{log}' AS log, seq, merchant_id, "timestamp", ingested_at,
  epoch_us(wm) - 600000000 - epoch_us("timestamp") AS behind
FROM (
  SELECT *, max("timestamp") OVER (ORDER BY ingested_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
  FROM {log} WHERE "timestamp" IS NOT NULL
) WHERE epoch_us(wm) - 600000000 - epoch_us("timestamp") > 0"""


LATE_ARRIVALS = "\nUNION ALL\n".join(_late(n) for n in ("sale_log", "restock_log", "rate_log"))

DEDUPE_MESSAGE_LOG = """SELECT topic, kafka_partition, kafka_offset, any_value(value) AS value, any_value(log_time) AS log_time
FROM topic_messages GROUP BY topic, kafka_partition, kafka_offset"""

DROP_REPLAYED_SALES = """SELECT any_value(offer_id) AS offer_id, any_value(merchant_id) AS merchant_id,
  any_value(amount) AS amount, any_value(price) AS price, any_value(http_code) AS http_code,
  any_value("timestamp") AS "timestamp", seq, any_value(ingested_at) AS ingested_at
FROM sale_log GROUP BY seq"""

# Query name -> reference SQL.
BY_QUERY = {
    "successful_sales": SUCCESSFUL_SALES,
    "sale_revenue": SALE_REVENUE,
    "profit_from_sales": PROFIT_FROM_SALES,
    "profit_from_orders": PROFIT_FROM_ORDERS,
    "profit_from_holding_costs": PROFIT_FROM_HOLDING_COSTS,
    "stock_inflow": STOCK_INFLOW,
    "stock_outflow": STOCK_OUTFLOW,
    "stock_movements": STOCK_MOVEMENTS,
    "share_inputs": SHARE_INPUTS,
    "profit_ledger": PROFIT_LEDGER,
    "holding_cost": HOLDING_COST,
    "holding_cost_arrival_order": HOLDING_COST_ARRIVAL_ORDER,
    "inventory_level": INVENTORY_LEVEL,
    "inventory_rate_asof": INVENTORY_RATE_ASOF,
    "closing_inventory": CLOSING_INVENTORY,
    "rate_intervals": RATE_INTERVALS,
    "inventory_snapshots_hourly": INVENTORY_SNAPSHOTS_HOURLY,
    "revenue_per_minute": REVENUE_PER_MINUTE,
    "revenue_per_hour": REVENUE_PER_HOUR,
    "revenue_per_day": REVENUE_PER_DAY,
    "profit_per_minute": PROFIT_PER_MINUTE,
    "profit_per_hour": PROFIT_PER_HOUR,
    "profit_per_day": PROFIT_PER_DAY,
    "cumulative_revenue": CUMULATIVE_REVENUE,
    "cumulative_profit": CUMULATIVE_PROFIT,
    "amount_share_minutely": AMOUNT_SHARE_MINUTELY,
    "amount_share_hourly": AMOUNT_SHARE_HOURLY,
    "amount_share_daily": AMOUNT_SHARE_DAILY,
    "revenue_share_minutely": REVENUE_SHARE_MINUTELY,
    "revenue_share_hourly": REVENUE_SHARE_HOURLY,
    "revenue_share_daily": REVENUE_SHARE_DAILY,
    "ordered_units_share_daily": ORDERED_UNITS_SHARE_DAILY,
    "profit_share_hourly": PROFIT_SHARE_HOURLY,
    "merchant_daily_statement": MERCHANT_DAILY_STATEMENT,
    "merchant_scoreboard": MERCHANT_SCOREBOARD,
    "ledger_balance_check": LEDGER_BALANCE_CHECK,
    "late_arrivals": LATE_ARRIVALS,
    "dedupe_message_log": DEDUPE_MESSAGE_LOG,
    "drop_replayed_sales": DROP_REPLAYED_SALES,
}


def _tagged(parts: dict[str, tuple[str, str, str]]) -> str:
    """Union of several outputs' SQL tagged by output name: (output, merchant_id, <value>, timestamp)."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS output, merchant_id, CAST({col} AS {typ}) AS {alias}, \"timestamp\" FROM ({sql})"
        for name, (sql, col, typ, alias) in ((n, (*v[:3], v[3] if len(v) > 3 else "value"))
                                             for n, v in parts.items()))


SLIDING_METRICS_JOB = _tagged({
    "profitPerMinute": (PROFIT_PER_MINUTE, "profit", "DECIMAL(38,12)"),
    "profitPerHour": (PROFIT_PER_HOUR, "profit", "DECIMAL(38,12)"),
    "revenuePerMinute": (REVENUE_PER_MINUTE, "revenue", "DECIMAL(38,12)"),
    "revenuePerHour": (REVENUE_PER_HOUR, "revenue", "DECIMAL(38,12)"),
})

CUMULATIVE_METRICS_JOB = _tagged({
    "cumulativeRevenue": (CUMULATIVE_REVENUE, "revenue", "DECIMAL(38,12)"),
    "profit": (CUMULATIVE_PROFIT, "profit", "DECIMAL(38,12)"),
})

MARKET_SHARE_JOB = _tagged({
    "cumulativeAmountBasedMarketshare": (AMOUNT_SHARE_MINUTELY, "marketshare", "DOUBLE", "marketshare"),
    "cumulativeAmountBasedMarketshareHourly": (AMOUNT_SHARE_HOURLY, "marketshare", "DOUBLE", "marketshare"),
    "cumulativeAmountBasedMarketshareDaily": (AMOUNT_SHARE_DAILY, "marketshare", "DOUBLE", "marketshare"),
    "cumulativeRevenueBasedMarketshare": (REVENUE_SHARE_MINUTELY, "marketshare", "DOUBLE", "marketshare"),
    "cumulativeRevenueBasedMarketshareHourly": (REVENUE_SHARE_HOURLY, "marketshare", "DOUBLE", "marketshare"),
    "cumulativeRevenueBasedMarketshareDaily": (REVENUE_SHARE_DAILY, "marketshare", "DOUBLE", "marketshare"),
})

MERCHANT_STATE = f"""{WITH_COSTS},
per AS (
  SELECT merchant_id, CAST(sum(delta) AS BIGINT) AS level, max(ts) AS last_event FROM events GROUP BY 1
),
last_rate AS (
  SELECT merchant_id, CAST(arg_max(rate, (epoch_us("timestamp"), seq)) AS DECIMAL(18,6)) AS rate
  FROM valid_rates GROUP BY 1
),
money AS (
  SELECT merchant_id, sum(rev) AS revenue, sum(bill) AS bills FROM (
    SELECT merchant_id, price * amount AS rev, CAST(0 AS DECIMAL(18,6)) AS bill FROM ok_sales
    UNION ALL SELECT merchant_id, 0, billing_amount FROM valid_orders) GROUP BY 1
),
hc AS (SELECT merchant_id, sum(cost) AS hc FROM costs GROUP BY 1)
SELECT p.merchant_id, p.level, r.rate, p.last_event,
  CAST(coalesce(m.revenue, 0) AS DECIMAL(38,6)) AS revenue,
  CAST(CAST(coalesce(m.revenue, 0) AS DECIMAL(38,12)) - CAST(coalesce(m.bills, 0) AS DECIMAL(38,12)) - h.hc
       AS DECIMAL(38,12)) AS profit
FROM per p LEFT JOIN last_rate r USING (merchant_id) LEFT JOIN money m USING (merchant_id)
  LEFT JOIN hc h USING (merchant_id)"""

BY_QUERY.update({
    "holding_cost_job": HOLDING_COST,
    "holding_cost_incremental": HOLDING_COST,
    "sliding_metrics_job": SLIDING_METRICS_JOB,
    "cumulative_metrics_job": CUMULATIVE_METRICS_JOB,
    "market_share_job": MARKET_SHARE_JOB,
    "merchant_state_merge": MERCHANT_STATE,
})


def _settled(sql: str, op: str, logs: tuple[str, ...], delay_hours: int = 48) -> str:
    """Rows of ``sql`` a stream with the given watermark delay has settled after draining the logs.

    C = largest timestamp of the input - delay; holding-cost rows settle
    when strictly before C, window ends and ticks when at or before C.
    """
    latest = " UNION ALL ".join(f'SELECT max("timestamp") AS t FROM {log}' for log in logs)
    return (f'SELECT * FROM ({sql}) WHERE "timestamp" {op} '
            f"(SELECT max(t) - INTERVAL {delay_hours} HOUR FROM ({latest}))")


_THREE = ("sale_log", "restock_log", "rate_log")

BY_QUERY.update({
})

STOCK_OUT_PERIODS = f"""{LOGS},
{EVENTS.strip()},
levels AS (
  SELECT *, sum(delta) OVER w AS level, row_number() OVER w AS rn
  FROM events WHERE kind <> 0
  WINDOW w AS (PARTITION BY merchant_id ORDER BY ts, kind, seq ROWS UNBOUNDED PRECEDING)
),
flips AS (
  SELECT *, level <= 0 AS is_out, rn > 1 AND level - delta <= 0 AS was_out FROM levels
),
paired AS (
  SELECT *, lead(ts) OVER (PARTITION BY merchant_id ORDER BY ts, kind, seq, rn) AS next_ts
  FROM flips WHERE is_out <> was_out
)
SELECT merchant_id, ts AS started, next_ts AS ended,
  (epoch_us(next_ts) - epoch_us(ts)) / 60000000.0 AS minutes
FROM paired WHERE is_out AND (next_ts IS NULL OR next_ts > ts)"""

BY_QUERY["stock_out_periods"] = STOCK_OUT_PERIODS

RATE_CHANGE_IMPACT = f"""{WITH_COSTS},
per_instant AS (
  SELECT merchant_id, "timestamp", arg_max(rate, seq) AS rate FROM valid_rates GROUP BY merchant_id, "timestamp"
),
flagged AS (
  SELECT *, lag(rate) OVER (PARTITION BY merchant_id ORDER BY "timestamp") AS prev FROM per_instant
),
starts AS (SELECT * FROM flagged WHERE prev IS NULL OR prev <> rate),
intervals AS (
  SELECT merchant_id, rate, "timestamp" AS valid_from,
    lead("timestamp") OVER (PARTITION BY merchant_id ORDER BY "timestamp") AS valid_to
  FROM starts
),
accrued AS (
  SELECT t.merchant_id, t.prev_ts,
    CASE WHEN t.prev_ts IS NULL THEN 0 ELSE {_cost("t.prev_level", "t.prev_rate", "(epoch_us(t.ts) - epoch_us(t.prev_ts)) // 1000")} END AS cost,
    CAST(t.prev_level AS HUGEINT) * (epoch_us(t.ts) - epoch_us(t.prev_ts)) AS unit_us
  FROM timeline t WHERE t.prev_ts IS NOT NULL
),
sums AS (
  SELECT i.merchant_id, i.valid_from, sum(a.cost) AS hc, sum(a.unit_us) AS unit_us
  FROM intervals i JOIN accrued a ON a.merchant_id = i.merchant_id AND a.prev_ts >= i.valid_from
    AND (i.valid_to IS NULL OR a.prev_ts < i.valid_to)
  GROUP BY 1, 2
)
SELECT i.merchant_id, CAST(i.rate AS DECIMAL(18,6)) AS rate, i.valid_from, i.valid_to,
  CAST(coalesce(s.hc, 0) AS DECIMAL(38,12)) AS holding_cost,
  CAST(CAST(sign(coalesce(s.unit_us, 0)) * ((abs(coalesce(s.unit_us, 0)) + 30) // 60) AS DECIMAL(38,0))
       * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(38,6)) AS unit_minutes
FROM intervals i LEFT JOIN sums s USING (merchant_id, valid_from)"""

BY_QUERY["rate_change_impact"] = RATE_CHANGE_IMPACT

MERCHANT_SKEW_REPORT = f"""{LOGS},
{EVENTS.strip()},
per_slice AS (
  SELECT merchant_id, epoch_us(ts) // 10000000 AS sl, count(*) AS n,
    count(*) FILTER (WHERE kind = 2) AS s, count(*) FILTER (WHERE kind = 1) AS o, count(*) FILTER (WHERE kind = 0) AS r
  FROM events GROUP BY 1, 2
),
per AS (
  SELECT merchant_id, sum(s) AS sales, sum(o) AS orders, sum(r) AS rate_changes, sum(n) AS events,
    count(*) AS slices, max(n) AS busiest_slice_events
  FROM per_slice GROUP BY 1
)
SELECT merchant_id, CAST(sales AS BIGINT) AS sales, CAST(orders AS BIGINT) AS orders,
  CAST(rate_changes AS BIGINT) AS rate_changes, CAST(events AS BIGINT) AS events,
  CAST(events AS DOUBLE) / CAST((SELECT count(*) FROM events) AS DOUBLE) AS event_share,
  CAST(slices AS BIGINT) AS slices, CAST(busiest_slice_events AS BIGINT) AS busiest_slice_events
FROM per"""

BY_QUERY["merchant_skew_report"] = MERCHANT_SKEW_REPORT

REALISED_MARGIN = f"""{LOGS},
bought AS (
  SELECT merchant_id, unit_price, quantity AS units, sum(quantity) OVER w AS upto
  FROM valid_orders WHERE quantity > 0
  WINDOW w AS (PARTITION BY merchant_id ORDER BY "timestamp", seq ROWS UNBOUNDED PRECEDING)
),
sold AS (
  SELECT merchant_id, seq, "timestamp", price, greatest(amount, 0) AS units, sum(greatest(amount, 0)) OVER w AS upto,
    row_number() OVER w AS row
  FROM ok_sales WINDOW w AS (PARTITION BY merchant_id ORDER BY "timestamp", seq ROWS UNBOUNDED PRECEDING)
),
matched AS (
  SELECT s.merchant_id, s.seq, s."timestamp", s.price, s.row, b.unit_price,
    CASE WHEN b.units IS NULL THEN 0
         ELSE greatest(least(s.upto, b.upto) - greatest(s.upto - s.units, b.upto - b.units), 0) END AS n
  FROM sold s LEFT JOIN bought b
    ON s.merchant_id = b.merchant_id AND b.upto > s.upto - s.units AND b.upto - b.units < s.upto
)
SELECT merchant_id, seq, "timestamp", CAST(coalesce(sum(n), 0) AS BIGINT) AS covered,
  CAST(coalesce(sum(CAST(n AS DECIMAL(18,0)) * unit_price), 0) AS DECIMAL(38,6)) AS purchase_cost,
  CAST(coalesce(sum(CAST(n AS DECIMAL(18,0)) * (price - unit_price)), 0) AS DECIMAL(38,6)) AS margin
FROM matched GROUP BY merchant_id, seq, "timestamp", row"""

PRICE_CHANGE_EFFECT = f"""{LOGS},
priced AS (
  SELECT *, lag(price) OVER (PARTITION BY offer_id ORDER BY "timestamp", seq) AS old_price,
    sum(amount) OVER (PARTITION BY offer_id ORDER BY epoch_us("timestamp")
                      RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING) AS before,
    sum(amount) OVER (PARTITION BY offer_id ORDER BY epoch_us("timestamp")
                      RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS after
  FROM ok_sales
)
SELECT offer_id, seq, "timestamp", old_price, price AS new_price, CAST(coalesce(before, 0) AS BIGINT) AS units_before,
  CAST(after AS BIGINT) AS units_after
FROM priced WHERE old_price <> price"""

LOST_SALES_REPORT = f"""{LOGS},
events AS (
  SELECT merchant_id, "timestamp" AS ts, 1 AS kind, seq, CAST(quantity AS BIGINT) AS delta, NULL AS http_code,
    NULL AS amount, NULL AS price FROM valid_orders
  UNION ALL
  SELECT merchant_id, "timestamp", 2, seq, CASE WHEN http_code = 200 THEN -amount ELSE 0 END,
    CASE WHEN http_code <> 200 THEN http_code END, amount, price FROM valid_sales
),
levels AS (
  SELECT *, coalesce(sum(delta) OVER (PARTITION BY merchant_id ORDER BY ts, kind, seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stock
  FROM events
)
SELECT merchant_id, http_code, count(*) AS purchases, CAST(sum(amount) AS BIGINT) AS units,
  CAST(sum(amount * price) AS DECIMAL(38,6)) AS lost_revenue, count(*) FILTER (stock < amount) AS unserved,
  CAST(coalesce(sum(amount * price) FILTER (stock < amount), 0) AS DECIMAL(38,6)) AS unserved_revenue
FROM levels WHERE http_code IS NOT NULL GROUP BY ALL"""


def _once(sql: str) -> str:
    """The same SQL over logs without copies: one row per seq."""
    for log in ("sale_log", "restock_log", "rate_log"):
        sql = sql.replace(f"FROM {log}", f"FROM (SELECT DISTINCT ON (seq) * FROM {log})")
    return sql


REPLAY_IMPACT_REPORT = f"""WITH every AS ({MERCHANT_SCOREBOARD}), once AS ({_once(MERCHANT_SCOREBOARD)}),
copies AS (
  SELECT merchant_id, count(*) - count(DISTINCT (kind, seq)) AS n FROM ({WITH_COSTS} SELECT * FROM events) GROUP BY 1
)
SELECT merchant_id, n AS copies, CAST(every.revenue - once.revenue AS DECIMAL(38,6)) AS revenue_excess,
  CAST(every.profit - once.profit AS DECIMAL(38,12)) AS profit_excess,
  CAST(every.level - once.level AS BIGINT) AS level_excess
FROM every JOIN once USING (merchant_id) JOIN copies USING (merchant_id)"""

STATEMENT_HISTORY = f"""{LOGS},
{EVENTS.strip()},
arrived AS (
  SELECT ingested_at FROM sale_log UNION ALL SELECT ingested_at FROM restock_log UNION ALL SELECT ingested_at FROM rate_log
),
nights AS (
  SELECT unnest(range(min(epoch_us(ingested_at)) // 86400000000 + 1, max(epoch_us(ingested_at)) // 86400000000 + 2))
    * 86400000000 AS night FROM arrived
),
cash AS (
  SELECT merchant_id, "timestamp" AS ts, ingested_at, 2 AS kind, seq, price * amount AS cash FROM ok_sales
  UNION ALL
  SELECT merchant_id, "timestamp", ingested_at, 1, seq, -billing_amount FROM valid_orders
),
moneys AS (
  SELECT night, merchant_id, epoch_us(ts) // 86400000000 AS d, sum(cash) FILTER (kind = 2) AS revenue,
    -sum(cash) FILTER (kind = 1) AS bills
  FROM cash JOIN nights ON epoch_us(ingested_at) < night GROUP BY ALL
),
known AS (SELECT night, events.* FROM events JOIN nights ON epoch_us(ingested_at) < night),
placed AS (
  SELECT *, sum(delta) OVER w - delta AS before, epoch_us(ts) AS us, lag(epoch_us(ts)) OVER w AS prev_us,
    coalesce(last_value(rate IGNORE NULLS) OVER (PARTITION BY night, merchant_id ORDER BY ts, kind, seq
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS r
  FROM known WINDOW w AS (PARTITION BY night, merchant_id ORDER BY ts, kind, seq ROWS UNBOUNDED PRECEDING)
),
costed AS (
  SELECT *, CAST(before AS HUGEINT) * CAST(r * 1000000 AS HUGEINT) * ((us - coalesce(prev_us, us)) // 1000) * 1000000 AS n
  FROM placed
),
daily AS (
  SELECT night, merchant_id, us // 86400000000 AS d, CAST(coalesce(-sum(delta) FILTER (kind = 2), 0) AS BIGINT) AS units_sold,
    CAST(coalesce(sum(delta) FILTER (kind = 1), 0) AS BIGINT) AS units_ordered,
    CAST(sum(sign(n) * ((abs(n) + 30000) // 60000)) AS HUGEINT) AS cost
  FROM costed GROUP BY ALL
),
statements AS (
  SELECT night, merchant_id, d, units_sold, CAST(coalesce(revenue, 0) AS DECIMAL(38,6)) AS revenue, units_ordered,
    CAST(coalesce(bills, 0) AS DECIMAL(38,6)) AS bills, cost,
    CAST(sum(units_ordered - units_sold) OVER (PARTITION BY night, merchant_id ORDER BY d) AS BIGINT) AS closing_level
  FROM daily LEFT JOIN moneys USING (night, merchant_id, d)
),
versions AS (
  SELECT *, lag((units_sold, revenue, units_ordered, bills, cost, closing_level))
    OVER (PARTITION BY merchant_id, d ORDER BY night) AS old
  FROM statements
)
SELECT make_timestamptz(night) AS as_of, merchant_id, CAST(DATE '1970-01-01' + CAST(d AS INTEGER) AS DATE) AS day, units_sold,
  revenue, units_ordered, bills, CAST(CAST(cost AS DECIMAL(38,0)) * 0.000000000001 AS DECIMAL(38,12)) AS holding_cost,
  CAST(CAST(revenue - bills AS DECIMAL(38,12)) - CAST(CAST(cost AS DECIMAL(38,0)) * 0.000000000001 AS DECIMAL(38,12))
       AS DECIMAL(38,12)) AS profit, closing_level
FROM versions
WHERE old IS NULL OR old <> (units_sold, revenue, units_ordered, bills, cost, closing_level)"""

def _between(sql: str, start: str, end: str) -> str:
    """The same SQL over the rows of one stretch of time."""
    for log in ("sale_log", "restock_log", "rate_log"):
        sql = sql.replace(f"FROM {log}", f"FROM (SELECT * FROM {log} WHERE \"timestamp\" >= '{start}' AND \"timestamp\" < '{end}')")
    return sql


_RUNS = ("2025-11-03 00:00+00", "2025-11-10 09:30+00", "2025-11-17 18:00+00", "2025-11-26 12:00+00", "infinity")
RUN_COMPARISON = "\nUNION ALL\n".join(
    f"SELECT TIMESTAMPTZ '{start}' AS run, * FROM ({_between(MERCHANT_SCOREBOARD, start, end)})"
    for start, end in zip(_RUNS, _RUNS[1:]))

MARKET_LEAD_HISTORY = f"""WITH totals AS ({CUMULATIVE_REVENUE}),
ranked AS (
  SELECT *, row_number() OVER w AS place, revenue - lead(revenue) OVER w AS ahead
  FROM totals WINDOW w AS (PARTITION BY "timestamp" ORDER BY revenue DESC, merchant_id)
),
leaders AS (
  SELECT *, row_number() OVER (ORDER BY "timestamp") - row_number() OVER (PARTITION BY merchant_id ORDER BY "timestamp") AS run
  FROM ranked WHERE place = 1
)
SELECT merchant_id, min("timestamp") AS lead_from, max("timestamp") AS lead_to, arg_max(revenue, "timestamp") AS revenue,
  arg_max(CAST(ahead AS DECIMAL(38,6)), "timestamp") AS ahead
FROM leaders GROUP BY merchant_id, run"""

PRICE_ELASTICITY = f"""{LOGS},
days AS (
  SELECT merchant_id, offer_id, epoch_us("timestamp") // 86400000000 AS d, CAST(sum(amount) AS HUGEINT) AS units,
    CAST(sum(amount * price) * 1000000 AS HUGEINT) AS micros
  FROM ok_sales GROUP BY ALL
),
seen AS (
  SELECT merchant_id, offer_id, units, (2 * micros + units) // (2 * units) AS price FROM days WHERE units > 0 AND micros > 0
),
around AS (
  SELECT merchant_id, ln(price) - avg(ln(price)) OVER o AS x, ln(units) - avg(ln(units)) OVER o AS y,
    min(price) OVER o < max(price) OVER o AS varies
  FROM seen WHERE price > 0 WINDOW o AS (PARTITION BY merchant_id, offer_id)
)
SELECT merchant_id, count(*) AS offer_days, round(sum(x * y) FILTER (varies) / sum(x * x) FILTER (varies), 6) AS elasticity
FROM around GROUP BY merchant_id"""

BY_QUERY |= {
    "price_elasticity": PRICE_ELASTICITY,
    "market_lead_history": MARKET_LEAD_HISTORY,
    "run_comparison_job": RUN_COMPARISON,
    "statement_history_job": STATEMENT_HISTORY,
    "realised_margin_job": REALISED_MARGIN,
    "price_change_effect": PRICE_CHANGE_EFFECT,
    "lost_sales_report": LOST_SALES_REPORT,
    "replay_impact_report": REPLAY_IMPACT_REPORT,
}
