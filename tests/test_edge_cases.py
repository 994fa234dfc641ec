"""Edge cases and laws over small made-up markets."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from merchscope.operators import inventory as inv
from merchscope.operators import ledger, reports
from merchscope.operators.share import market_share
from merchscope.operators.windows import cumulative_snapshots, sliding_sum
from tests.fixtures import D, logs_of, order, rate, sale


def test_empty_inputs_give_empty_outputs(spark):
    lg = logs_of(spark)
    costs = inv.holding_cost(lg.sales, lg.orders, lg.rates)
    assert costs.count() == 0 and costs.columns == ["merchant_id", "cost", "timestamp"]
    assert inv.inventory_level(lg.sales, lg.orders).count() == 0
    assert sliding_sum(ledger.sale_revenue(lg.sales), "revenue", "1 minute", "10 seconds").count() == 0
    assert cumulative_snapshots(ledger.sale_revenue(lg.sales), "revenue", "1 minute").count() == 0
    assert market_share(lg.sales, "amount", "1 hour").count() == 0
    assert inv.rate_intervals(lg.rates).count() == 0


def test_codes_copies_zero_prices_and_huge_orders(spark):
    lg = logs_of(
        spark,
        sales=[sale("A", 10, 1, 0, seq=1), sale("A", 10, 1, 0, seq=1), sale("A", 20, 2, 0, code=201, seq=2),
               sale("A", 30, 3, 0, code=204, seq=3), sale("B", 40, 1, 0, seq=4)],
        orders=[order("C", 0, 2_000_000_000, 1, seq=1), order("C", 5, 2_000_000_000, 1, seq=2)],
        rates=[rate("R", 0, 0.5, seq=1)],
    )
    units = {r["merchant_id"]: r["units"] for r in ledger.successful_sales(lg.sales).groupBy("merchant_id")
             .agg(F.sum("amount").alias("units")).collect()}
    assert units == {"A": 2, "B": 1}  # both copies count, 201 and 204 do not
    assert {r["merchant_id"]: r["level"] for r in inv.closing_inventory(lg.sales, lg.orders).collect()}["C"] \
        == 4_000_000_000
    shares = market_share(ledger.successful_sales(lg.sales), (F.col("amount") * F.col("price")), "1 minute")
    assert {r["marketshare"] for r in shares.collect()} == {None}  # all prices 0: revenue share undefined
    costs = inv.holding_cost(lg.sales, lg.orders, lg.rates)
    assert [(r["cost"]) for r in costs.where(F.col("merchant_id") == "R").collect()] == [Decimal(0)]
    board = {r["merchant_id"]: r for r in reports.merchant_scoreboard(lg.sales, lg.orders, costs).collect()}
    assert board["R"]["profit"] == 0 and board["R"]["units_sold"] == 0


events = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 900), st.sampled_from(["sale", "order", "rate"]),
              st.integers(0, 5), st.integers(0, 400)),
    min_size=1, max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events)
def test_laws_on_random_markets(spark, evs):
    sales, orders, rates = [], [], []
    for i, (m, t, kind, units, cents) in enumerate(evs):
        if kind == "sale":
            sales.append(sale(m, t, units, Decimal(cents) / 100, seq=i))
        elif kind == "order":
            orders.append(order(m, t, units, Decimal(cents) / 100 + 1, unit=1, seq=i))
        else:
            rates.append(rate(m, t, Decimal(cents) / 10000, seq=i))
    lg = logs_of(spark, sales, orders, rates)
    costs = inv.holding_cost(lg.sales, lg.orders, lg.rates)
    led = ledger.profit_ledger(lg.sales, lg.orders, costs)
    totals = {r["merchant_id"]: r["p"] for r in led.groupBy("merchant_id").agg(F.sum("profit").alias("p")).collect()}
    # every row lands in size/slide sliding windows
    win = sliding_sum(led, "profit", "1 minute", "10 seconds").groupBy("merchant_id").agg(F.sum("profit").alias("s"))
    assert {r["merchant_id"]: r["s"] for r in win.collect()} == {m: 6 * p for m, p in totals.items()}
    # shares at every tick with a non-zero total add to one
    shares = market_share(ledger.successful_sales(lg.sales), F.col("amount").cast("long"), "1 minute")
    for r in shares.groupBy("timestamp").agg(F.sum("marketshare").alias("s")).collect():
        assert r["s"] is None or abs(r["s"] - 1) < 1e-9
    # final stock is ordered minus sold; the audit balances
    closing = {r["merchant_id"]: r["level"] for r in inv.closing_inventory(lg.sales, lg.orders).collect()}
    want = {}
    for m, t, kind, units, cents in evs:
        if kind != "rate":
            want[m] = want.get(m, 0) + (units if kind == "order" else -units)
    assert closing == want
    audit = reports.ledger_balance_check(lg.sales, lg.orders, costs, led)
    assert {r["residual"] for r in audit.collect()} <= {D(0)}
    # results do not depend on the timeline's slicing
    other = inv.holding_cost(lg.sales, lg.orders, lg.rates, slice_width="3 seconds")
    assert sorted(map(tuple, costs.collect())) == sorted(map(tuple, other.collect()))
