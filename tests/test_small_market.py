"""Every value of a small market that was worked out by hand: two merchants that trade and one that only restocks.

Times are seconds after the start, and a tick or window is named by its end.
"""

from fractions import Fraction

import pytest

from merchscope.operators import inventory
from merchscope.plans import queries as q
from tests.fixtures import T0, D, small_market


@pytest.fixture(scope="module")
def market(spark):
    return small_market(spark)


def values(df, value):
    """{(merchant, seconds): value} of a result with one row for each."""
    rows = df.collect()
    out = {(r["merchant_id"], (r["timestamp"] - T0).total_seconds()): r[value] for r in rows}
    assert len(out) == len(rows)
    return out


def ends(merchant, *runs):
    """Window ends every ten seconds from a to b, all with the same value."""
    return {(merchant, t): D(v) for a, b, v in runs for t in range(a, b + 1, 10)}


def test_levels_and_costs(market):
    assert values(inventory.inventory_level(market.sales, market.orders), "level") == {
        ("A", 5): 10, ("B", 10): 5, ("A", 35): 8, ("B", 40): 4, ("C", 50): 2, ("A", 60): 5, ("B", 80): -2, ("A", 150): 0}
    costs = values(q.holding_costs_of(market), "cost")
    assert len(costs) == 12
    assert {k: v for k, v in costs.items() if v} == {("A", 35): 3, ("A", 60): 2, ("A", 90): D(1.5), ("B", 130): D(-0.3),
                                                     ("A", 150): 6}


def test_all_time_totals(market):
    assert values(q.cumulative_revenue_of(market), "revenue") == {
        ("A", 60): 20, ("A", 120): 56, ("A", 180): 96, ("B", 60): 30, ("B", 120): 54, ("B", 180): 54}
    assert values(q.cumulative_profit_of(market), "profit") == {
        ("A", 60): -28, ("A", 120): D(4.5), ("A", 180): D(38.5), ("B", 60): 0, ("B", 120): 24, ("B", 180): D(24.3),
        ("C", 60): -6, ("C", 120): -6, ("C", 180): -6}


def test_shares_keep_merchants_that_stopped_selling(market):
    units = {("A", 60): (2, 3), ("B", 60): (1, 3), ("A", 120): (5, 12), ("B", 120): (7, 12), ("A", 180): (10, 17), ("B", 180): (7, 17)}
    money = {("A", 60): (20, 50), ("B", 60): (30, 50), ("A", 120): (56, 110), ("B", 120): (54, 110), ("A", 180): (96, 150),
             ("B", 180): (54, 150)}
    for share, want in ((q.amount_share_of, units), (q.revenue_share_of, money)):
        assert values(share(market, "1 minute"), "marketshare") == pytest.approx({k: float(Fraction(*v)) for k, v in want.items()})


def test_sliding_windows(market):
    assert values(q.windowed_revenue(market, "1 minute", "10 seconds"), "revenue") == {
        **ends("A", (40, 60, 20), (70, 90, 56), (100, 120, 36), (160, 210, 40)),
        **ends("B", (50, 80, 30), (90, 100, 54), (110, 140, 24))}
    assert values(q.windowed_profit(market, "1 minute", "10 seconds"), "profit") == {
        **ends("A", (10, 30, -45), (40, 60, -28), (70, 90, 51), (100, 120, 32.5), (130, 150, -1.5), (160, 210, 34)),
        **ends("B", (20, 40, -30), (50, 70, 0), (80, 80, 30), (90, 100, 54), (110, 130, 24), (140, 140, 24.3), (150, 190, 0.3)),
        **ends("C", (60, 110, -6))}
