"""How the sales of an offer respond to its price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchscope.functions.time import interval_micros, slice_of, utc_day
from merchscope.operators.ledger import successful_sales
from merchscope.operators.running import with_earlier
from merchscope.schemas import REVENUE

#: Each slice of an offer's time is summarised in one row.  Most offers have few sales a day, so narrower slices
#: would be nearly as many as the sales.
DEFAULT_SLICE = "1 day"


def price_change_effect(sales: DataFrame, around: str = "1 hour", slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """For every price change of an offer, the units it sold in the time before and after.

    An offer's successful sales are taken in the order of (timestamp, seq).  A
    sale at another price than the one before it is a price change, so copies of
    a sale make no further one, but their units count.  Returns offer_id, seq,
    timestamp, old_price, new_price, units_before (from ``around`` before the
    change to just before it) and units_after (from the change to just before
    ``around`` after it).

    Units of a time range are the difference of two running totals.  Each change
    asks for the totals at three instants, and these questions are answered in
    one pass over the offer's sales.  Time is cut into slices, so an offer with
    very many sales is spread over many tasks.
    """
    slice_ = slice_of("timestamp", interval_micros(slice_width))
    sold = successful_sales(sales).select("offer_id", "timestamp", "seq", "price", F.col("amount").cast("long").alias("units"))
    priced = with_earlier(sold, ["offer_id"], slice_, ["timestamp", "seq"], lasts={"old_price": F.col("price")})
    changes = priced.where("old_price != price")

    span = F.expr(f"INTERVAL {interval_micros(around)} MICROSECONDS")
    asked = F.explode(F.array(
        F.struct((F.col("timestamp") - span).alias("at"), F.lit(-1).alias("before"), F.lit(0).alias("after")),
        F.struct(F.col("timestamp").alias("at"), F.lit(1).alias("before"), F.lit(-1).alias("after")),
        F.struct((F.col("timestamp") + span).alias("at"), F.lit(0).alias("before"), F.lit(1).alias("after"))))
    questions = changes.select("offer_id", F.struct("seq", "timestamp", "old_price", "price").alias("change"),
                               asked.alias("asked")).select(
        "offer_id", F.col("asked.at").alias("timestamp"), F.lit(0).alias("is_sale"), "asked.before", "asked.after", "change")
    line = questions.unionByName(sold.select("offer_id", "timestamp", F.lit(1).alias("is_sale"), "units"),
                                 allowMissingColumns=True)
    totals = with_earlier(line, ["offer_id"], slice_, ["timestamp", "is_sale"], {"total": F.col("units")})
    return totals.where("is_sale = 0").groupBy("offer_id", "change").agg(
        F.sum(F.col("before") * F.col("total")).alias("units_before"),
        F.sum(F.col("after") * F.col("total")).alias("units_after")).select(
        "offer_id", "change.seq", "change.timestamp", "change.old_price", F.col("change.price").alias("new_price"),
        "units_before", "units_after")


def price_elasticity(sales: DataFrame) -> DataFrame:
    """How strongly a merchant's unit sales respond to its prices: the percentage more for a price of one percent more.

    Each day of an offer is one observation of its units and its mean price.
    The logarithm of the units is fitted to that of the price with one slope per
    merchant and a level of its own for every offer, so that popular and
    expensive offers are compared with themselves only.  Days without units or
    at no price say nothing about this and are left out.  Returns merchant_id,
    offer_days (the number of observations) and elasticity, which is null if no
    offer ever had two different mean prices.

    The slope needs only each offer's sums of squares and products around its
    means, so observations are added up where they are and never meet in one task.
    """
    offer = ["merchant_id", "offer_id"]
    days = successful_sales(sales).groupBy(*offer, utc_day("timestamp").alias("day")).agg(
        F.sum(F.col("amount").cast("long")).alias("units"),
        F.sum((F.col("amount") * F.col("price")).cast(REVENUE)).cast(REVENUE).alias("revenue"))
    seen = days.where("units > 0").select(*offer, "units", F.round(F.col("revenue") / F.col("units"), 6).alias("price"))
    x, y = F.log("price"), F.log("units")
    per_offer = seen.where("price > 0").groupBy(*offer).agg(
        F.count(F.lit(1)).alias("n"), (F.min("price") < F.max("price")).alias("varies"),
        F.covar_pop(x, y).alias("xy"), F.var_pop(x).alias("xx"))

    def total(of: str) -> F.Column:
        return F.sum(F.when(F.col("varies"), F.col("n") * F.col(of)))

    return per_offer.groupBy("merchant_id").agg(F.sum("n").alias("offer_days"),
                                                F.round(total("xy") / total("xx"), 6).alias("elasticity"))
