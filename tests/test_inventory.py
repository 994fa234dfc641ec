from decimal import Decimal

from merchscope.operators import inventory as inv
from tests.fixtures import D, at, logs_of, order, rate, sale, small_market


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_holding_cost_small_market(spark):
    logs = small_market(spark)
    got = rows(inv.holding_cost(logs.sales, logs.orders, logs.rates), "merchant_id", "timestamp", "cost")
    want = sorted([
        ("A", at(0), D(0)), ("A", at(5), D(0)), ("A", at(35), D(3)), ("A", at(60), D(2)), ("A", at(90), D(1.5)),
        ("A", at(150), D(6)), ("B", at(10), D(0)), ("B", at(40), D(0)), ("B", at(80), D(0)), ("B", at(100), D(0)),
        ("B", at(130), D(-0.3)), ("C", at(50), D(0)),
    ])
    assert [(m, t) for m, t, _ in got] == [(m, t) for m, t, _ in want]
    assert all(Decimal(g[2]) == w[2] for g, w in zip(got, want))


def test_inventory_level_small_market(spark):
    logs = small_market(spark)
    got = rows(inv.inventory_level(logs.sales, logs.orders), "merchant_id", "timestamp", "level")
    assert got == sorted([("A", at(5), 10), ("A", at(35), 8), ("A", at(60), 5), ("A", at(150), 0),
                          ("B", at(10), 5), ("B", at(40), 4), ("B", at(80), -2), ("C", at(50), 2)])


def test_slices_do_not_change_results(spark):
    logs = small_market(spark)
    a = rows(inv.holding_cost(logs.sales, logs.orders, logs.rates, slice_width="1 hour"),
             "merchant_id", "timestamp", "cost")
    for width in ("7 seconds", "30 seconds", "1 second"):
        b = rows(inv.holding_cost(logs.sales, logs.orders, logs.rates, slice_width=width),
                 "merchant_id", "timestamp", "cost")
        assert a == b, width


def test_arrival_order_replay(spark):
    # one merchant, rows listed in arrival order (seq = arrival position)
    logs = logs_of(
        spark,
        sales=[sale("M", 30, 4, 1, seq=3, ingested=3), sale("M", 120, 1, 1, seq=5, ingested=5)],
        orders=[order("M", 60, 10, 10, seq=2, ingested=2)],
        rates=[rate("M", 0, 0.6, seq=1, ingested=1), rate("M", 40, 1.2, seq=4, ingested=4)],
    )
    got = rows(inv.holding_cost_arrival_order(logs.sales, logs.orders, logs.rates),
               "timestamp", "kind", "level", "cost")
    want = sorted([(at(0), "rate", None, D(0)), (at(60), "order", 10, D(0)), (at(60), "sale", 6, D(0)),
                   (at(40), "rate", None, D(-1.2)), (at(120), "sale", 5, D(9.6))])
    assert got == want
    # event-time order of the same rows
    ev = rows(inv.holding_cost(logs.sales, logs.orders, logs.rates), "timestamp", "cost")
    assert ev == sorted([(at(0), D(0)), (at(30), D(0)), (at(40), D(-0.4)), (at(60), D(-1.6)), (at(120), D(7.2))])


def test_ties_apply_rate_then_order_then_sale(spark):
    logs = logs_of(spark, sales=[sale("M", 10, 1, 1, seq=1)], orders=[order("M", 10, 3, 3, seq=1)],
                   rates=[rate("M", 0, 1, seq=1), rate("M", 10, 2, seq=2)])
    got = rows(inv.inventory_rate_asof(logs.sales, logs.orders, logs.rates),
               "kind", "prev_level", "prev_rate", "prev_timestamp")
    assert got == sorted([("rate", 0, D("0.000000"), None), ("rate", 0, D("1.000000"), at(0)),
                          ("order", 0, D("2.000000"), at(10)), ("sale", 3, D("2.000000"), at(10))])


def test_elapsed_time_truncates_to_whole_milliseconds(spark):
    from datetime import timedelta
    base = at(0)
    logs = logs_of(spark, orders=[order("M", 0, 60000, 1, seq=1)], rates=[rate("M", 0, 1, seq=1)])
    # sale at 0.9 ms and another at 2.1 ms after the restock: 1 ms elapsed between them
    sales = [(1, "M", 1, D(1), 200, base + timedelta(microseconds=900), 2, base),
             (1, "M", 1, D(1), 200, base + timedelta(microseconds=2100), 3, base)]
    s = spark.createDataFrame(sales, logs.sales.schema)
    got = rows(inv.holding_cost(s, logs.orders, logs.rates), "timestamp", "cost")
    assert got[-1][1] == D("0.999983333333")  # 59999 units x 1 ms / 60000, rounded half away


def test_rate_intervals(spark):
    logs = logs_of(spark, rates=[rate("M", 0, 1, seq=1), rate("M", 10, 1, seq=2), rate("M", 20, 2, seq=3),
                                 rate("M", 20, 3, seq=4), rate("M", 30, 3, seq=5), rate("N", 5, 0, seq=6)])
    got = rows(inv.rate_intervals(logs.rates, slice_width="7 seconds"), "merchant_id", "rate", "valid_from",
               "valid_to")
    assert got == sorted([("M", D(1), at(0), at(20)), ("M", D(3), at(20), None), ("N", D(0), at(5), None)])


def test_closing_inventory_and_snapshots(spark):
    logs = small_market(spark)
    got = rows(inv.closing_inventory(logs.sales, logs.orders), "merchant_id", "level", "timestamp")
    assert got == [("A", 0, at(150)), ("B", -2, at(80)), ("C", 2, at(50))]
    snaps = rows(inv.inventory_snapshots(logs.sales, logs.orders, every="1 minute"), "merchant_id", "timestamp",
                 "level")
    assert snaps == sorted([("A", at(60), 8), ("A", at(120), 5), ("A", at(180), 0), ("B", at(60), 4),
                            ("B", at(120), -2), ("B", at(180), -2), ("C", at(60), 2), ("C", at(120), 2),
                            ("C", at(180), 2)])


def test_stock_out_periods(spark):
    logs = small_market(spark)
    got = rows(inv.stock_out_periods(logs.sales, logs.orders), "merchant_id", "started", "ended", "minutes")
    # B is oversold at 80 and never restocks; A sells out exactly at 150
    assert got == [("A", at(150), None, None), ("B", at(80), None, None)]
    # out from the first sale, back at 60 (restock), out again at 90; at 120 the restock applies
    # before the sale, so that stretch ends and a new one opens at the same instant
    logs = logs_of(spark, sales=[sale("M", 0, 1, 1, seq=1), sale("M", 90, 5, 1, seq=3), sale("M", 120, 1, 1, seq=5)],
                   orders=[order("M", 60, 3, 3, seq=2), order("M", 120, 4, 4, seq=4)])
    got = rows(inv.stock_out_periods(logs.sales, logs.orders, slice_width="7 seconds"), "started", "ended", "minutes")
    assert got == [(at(0), at(60), 1.0), (at(90), at(120), 0.5), (at(120), None, None)]


def test_rate_change_impact(spark):
    logs = small_market(spark)
    got = rows(inv.rate_change_impact(logs.sales, logs.orders, logs.rates, slice_width="7 seconds"),
               "merchant_id", "valid_from", "holding_cost", "unit_minutes")
    # A held 10 units for 30 s, 8 for 25 s and 5 for 30 s at 0.6, then 5 units for a minute at 1.2;
    # B held -2 units for 30 s at 0.3 and nothing after its last rate change
    assert got == [("A", at(0), D("6.5"), D("10.833333")), ("A", at(90), D(6), D(5)),
                   ("B", at(100), D("-0.3"), D(-1)), ("B", at(130), D(0), D(0))]


def test_balanced_slices_give_the_same_costs(spark):
    logs = small_market(spark)
    a = rows(inv.holding_cost(logs.sales, logs.orders, logs.rates), "merchant_id", "timestamp", "cost")
    b = rows(inv.holding_cost(logs.sales, logs.orders, logs.rates, slice_width="auto"),
             "merchant_id", "timestamp", "cost")
    assert a == b
