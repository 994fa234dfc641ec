"""Realised margin, price changes, lost sales and replays on small invented markets."""

import inspect
import os

import pytest
from pyspark.sql import functions as F

from merchscope.functions.time import interval_micros, slice_of
from merchscope.operators.margin import realised_margin
from merchscope.operators.offers import price_change_effect, price_elasticity
from merchscope.operators.reports import lost_sales_report, replay_impact_report
from merchscope.plans import jobs
from merchscope.plans import queries as q
from tests.fixtures import D, at, logs_of, order, sale


def test_units_are_matched_in_order_across_slices(spark):
    """Two billion units a time, far more than could become rows, and a sale that spans three orders."""
    big = 2_000_000_000
    lg = logs_of(spark, orders=[order("M", 10 * i, big, 1, unit=i + 1, seq=i) for i in range(3)] + [order("M", 5, 0, 1, seq=9)],
                 sales=[sale("M", 1, big - 1, 5, seq=1), sale("M", 2, 2, 5, seq=2), sale("M", 3, big, 5, seq=3),
                        sale("M", 3, 0, 5, seq=4), sale("M", 4, big, 5, seq=5), sale("M", 5, 10, 5, seq=6),
                        sale("M", 6, 1, 5, code=409, seq=7), sale("N", 6, 1, 5, seq=8)])
    for width in (7, 10_000, 3 * big):
        got = {r["seq"]: (r["covered"], r["purchase_cost"]) for r in
               realised_margin(lg.sales, lg.orders, "2 seconds", width).collect()}
        assert got == {1: (big - 1, D(big - 1)), 2: (2, D(3)), 3: (big, D(2 * (big - 1) + 3)), 4: (0, 0),
                       5: (big - 1, D(3 * (big - 1))), 6: (0, 0), 8: (0, 0)}


def test_margin_job_writes_windows_and_totals(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.realised_margin_job(spark, jobs.LogPaths.in_dir(folder), str(tmp_path), "quarantine")
    total = rows.groupBy().sum("margin").collect()[0][0]
    read = {n: spark.read.parquet(str(tmp_path / n)) for n in ("marginPerMinute", "marginPerHour", "cumulativeMargin")}
    assert read["marginPerMinute"].groupBy().sum("margin").collect()[0][0] == 6 * total
    assert read["marginPerHour"].groupBy().sum("margin").collect()[0][0] == 60 * total
    last = read["cumulativeMargin"].orderBy("timestamp", ascending=False).first()["timestamp"]
    assert read["cumulativeMargin"].where(f"timestamp = '{last}'").groupBy().sum("margin").collect()[0][0] == total
    units = q.closing_inventory(spark, folder)
    assert rows.groupBy().sum("covered").collect()[0][0] > 0 and units.count() > 0


@pytest.mark.parametrize("slice_width", ["1 second", "10 minutes", "10 days"])
def test_price_changes_count_units_around_them(spark, slice_width):
    sales = [sale("M", 0, 1, 10, seq=1, offer=7), sale("M", 3600, 2, 11, seq=2, offer=7), sale("M", 3600, 4, 11, seq=3, offer=7),
             sale("M", 3600, 4, 11, seq=3, offer=7), sale("M", 7199, 8, 11, seq=4, offer=7), sale("M", 7200, 16, 9, seq=5, offer=7),
             sale("M", 7000, 32, 5, seq=6, offer=8), sale("M", 7100, 64, 5, code=500, seq=7, offer=7)]
    got = sorted(map(tuple, price_change_effect(logs_of(spark, sales).sales, slice_width=slice_width).collect()))
    assert got == [(7, 2, at(3600), 10, 11, 1, 18), (7, 5, at(7200), 11, 9, 18, 16)]


def test_slices_of_an_offer_are_far_fewer_than_its_sales(spark):
    width = interval_micros(inspect.signature(price_change_effect).parameters["slice_width"].default)
    sales = spark.range(120).select(F.timestamp_seconds(F.col("id") * 7200).alias("timestamp"))  # twelve a day
    assert sales.select(slice_of("timestamp", width)).distinct().count() <= 120 / 10


def test_failed_purchases_see_the_stock_just_before_them(spark):
    lg = logs_of(spark, orders=[order("M", 10, 5, 5, seq=1)],
                 sales=[sale("M", 5, 1, 2, code=409, seq=1), sale("M", 10, 5, 2, code=409, seq=2), sale("M", 10, 1, 2, seq=3),
                        sale("M", 10, 5, 2, code=409, seq=4), sale("M", 11, 4, 2, code=500, seq=5)])
    got = {r["http_code"]: tuple(r)[2:] for r in lost_sales_report(lg.sales, lg.orders).collect()}
    assert got == {409: (3, 11, 22, 2, 12), 500: (1, 4, 8, 0, 0)}


def test_logs_without_copies_have_no_excess(spark, data_root):
    lg = q.logs(spark, os.path.join(data_root, "sf0.001"))
    once = [df.dropDuplicates(["seq"]) for df in (lg.sales, lg.orders, lg.rates)]
    rows = replay_impact_report(*once).collect()
    assert rows and all(not any(r[1:]) for r in rows)


def test_elasticity_compares_offers_with_themselves(spark):
    day = 86_400
    # halving the price doubles the units of both offers, though the dearer one sells more; N never changes its price
    sales = [sale("M", 0, 1, 8, seq=1, offer=1), sale("M", day, 2, 4, seq=2, offer=1), sale("M", 0, 100, 80, seq=3, offer=2),
             sale("M", day, 150, 40, seq=4, offer=2), sale("M", day + 9, 50, 40, seq=5, offer=2), sale("M", day, 9, 0, seq=6, offer=3),
             sale("M", 0, 0, 5, seq=7, offer=4), sale("N", 0, 3, 5, seq=8, offer=5), sale("N", day, 4, 5, seq=9, offer=5),
             sale("O", 0, 3, 5, code=409, seq=10, offer=6)]
    assert sorted(map(tuple, price_elasticity(logs_of(spark, sales).sales).collect())) == [("M", 4, -1.0), ("N", 2, None)]
