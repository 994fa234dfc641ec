"""Sales, revenue and the profit ledger.

Profit is cash flow: every successful sale credits units x unit price,
every restock order debits its whole bill (fees and discounts included),
and every holding-cost increment debits its cost.  All inputs are expected
to be valid rows (see :mod:`merchscope.sources.logs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchscope.functions.money import negate
from merchscope.schemas import COST, REVENUE

SUCCESS = 200


def successful_sales(sales: DataFrame) -> DataFrame:
    """Sales the marketplace accepted: ``http_code`` exactly 200 (201 and 204 are dropped too)."""
    return sales.where(F.col("http_code") == SUCCESS)


def sale_revenue(sales: DataFrame) -> DataFrame:
    """One revenue entry per successful sale: amount x price, exact."""
    return successful_sales(sales).select(
        "merchant_id",
        (F.col("price") * F.col("amount")).cast(REVENUE).alias("revenue"),
        "timestamp",
        "seq",
    )


def profit_from_sales(sales: DataFrame) -> DataFrame:
    """Ledger credit of each successful sale (its revenue)."""
    return successful_sales(sales).select(
        "merchant_id", (F.col("price") * F.col("amount")).cast(COST).alias("profit"), "timestamp")


def profit_from_orders(orders: DataFrame) -> DataFrame:
    """Ledger debit of each restock order: the whole bill, not quantity x unit price."""
    return orders.select("merchant_id", negate(F.col("billing_amount")).cast(COST).alias("profit"), "timestamp")


def profit_from_holding_costs(costs: DataFrame) -> DataFrame:
    """Ledger debit of each holding-cost increment; zero-cost rows stay."""
    return costs.select("merchant_id", negate(F.col("cost")).cast(COST).alias("profit"), "timestamp")


def profit_ledger(sales: DataFrame, orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Bag union of sale credits, order debits and holding-cost debits, tagged with their source."""
    return (
        profit_from_sales(sales).select(F.lit("sale").alias("source"), "*")
        .unionByName(profit_from_orders(orders).select(F.lit("order").alias("source"), "*"))
        .unionByName(profit_from_holding_costs(costs).select(F.lit("holding_cost").alias("source"), "*"))
    )


def share_inputs(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Share weights: units of each successful sale and units of each restock order."""
    return (
        successful_sales(sales).select(F.lit("sale").alias("source"), "merchant_id",
                                       F.col("amount").cast("long").alias("amount"), "timestamp")
        .unionByName(orders.select(F.lit("order").alias("source"), "merchant_id",
                                   F.col("quantity").cast("long").alias("amount"), "timestamp"))
    )
