"""Realised margin: the selling price of units sold minus what these very units were bought for.

Each merchant's units bought and units sold are numbered in the order of their
logs, and the k-th unit sold is the k-th unit bought.  No unit becomes a row:
an order stands for a range of numbers, and so does a sale.  What the first k
units cost follows from the order that k falls in, so a sale's purchase cost is
the difference between that sum at its end and at its start.  Finding the order
for each end is a lookup along the line of unit numbers, which is cut into
slices, so a merchant with very many units is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchscope.functions.time import floor_div, interval_micros, slice_of
from merchscope.operators.ledger import successful_sales
from merchscope.operators.running import with_earlier
from merchscope.schemas import REVENUE

_M = "merchant_id"


def realised_margin(sales: DataFrame, orders: DataFrame, slice_width: str = "10 minutes",
                    slice_units: int = 10_000) -> DataFrame:
    """One row per successful sale: merchant_id, seq, timestamp, covered, purchase_cost and margin.

    ``covered`` counts the sale's units that have a bought unit, before or
    after the sale; ``purchase_cost`` is what those were bought for and
    ``margin`` their selling price minus that.  A sale without such units has
    zeros.  ``slice_width`` and ``slice_units`` cut time and unit numbers.
    """
    time_slice, in_order = slice_of("timestamp", interval_micros(slice_width)), ["timestamp", "seq"]
    bought = orders.where("quantity > 0").select(_M, "timestamp", "seq", "unit_price",
                                                 F.col("quantity").cast("long").alias("units"))
    bought = with_earlier(bought, [_M], time_slice, in_order,
                          {"first": F.col("units"), "paid": (F.col("unit_price") * F.col("units")).cast(REVENUE)})
    sold = successful_sales(sales).select(_M, "timestamp", "seq", "price",
                                          F.greatest("amount", F.lit(0)).cast("long").alias("units"))
    sold = with_earlier(sold, [_M], time_slice, in_order, {"first": F.col("units")})

    # along the line of unit numbers: where sales begin (their sign is -1) and end (1), and where orders begin
    ends = F.explode(F.array(F.struct(F.col("first").alias("at"), F.lit(-1).alias("sign")),
                             F.struct((F.col("first") + F.col("units")).alias("at"), F.lit(1).alias("sign"))))
    points = sold.where("units > 0").select(
        _M, F.struct("timestamp", "seq", "price", "first").alias("sale"), ends.alias("end")).select(
        _M, "end.at", F.lit(1).alias("is_sale"), "end.sign", "sale")
    starts = bought.select(_M, F.col("first").alias("at"), F.lit(0).alias("is_sale"), F.struct(
        F.col("first").alias("from"), "units", "unit_price", F.col("paid").cast(REVENUE).alias("paid")).alias("order"))
    line = points.unionByName(starts, allowMissingColumns=True)
    found = with_earlier(line, [_M], floor_div(F.col("at"), slice_units), ["at", "is_sale"],
                         lasts={"bought": F.col("order")}).where("is_sale = 1")

    within = F.least(F.col("at") - F.col("bought.from"), F.col("bought.units"))
    sign = F.col("sign")
    totals = found.groupBy(_M, "sale").agg(
        F.coalesce(F.sum(sign * (F.col("bought.from") + within)), F.lit(0)).alias("covered"),
        F.coalesce(F.sum((sign * (F.col("bought.paid") + F.col("bought.unit_price") * within)).cast(REVENUE)), F.lit(0))
        .cast(REVENUE).alias("purchase_cost"))
    with_units = totals.select(_M, "sale.seq", "sale.timestamp", "covered", "purchase_cost",
                               (F.col("covered") * F.col("sale.price") - F.col("purchase_cost")).cast(REVENUE).alias("margin"))
    nothing = F.lit(0).cast(REVENUE)
    return with_units.unionByName(sold.where("units = 0").select(
        _M, "seq", "timestamp", F.lit(0).cast("long").alias("covered"), nothing.alias("purchase_cost"),
        nothing.alias("margin")))
