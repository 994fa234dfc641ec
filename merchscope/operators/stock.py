"""Stock movements: restock orders add units, successful sales remove them.

Stock is not checked against sales, so a merchant may go negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchscope.operators.ledger import successful_sales


def stock_inflow(orders: DataFrame) -> DataFrame:
    """One positive movement per restock order (quantity 0 included)."""
    return orders.select("merchant_id", F.col("quantity").cast("long").alias("delta"), "timestamp", "seq")


def stock_outflow(sales: DataFrame) -> DataFrame:
    """One negative movement per successful sale."""
    return successful_sales(sales).select(
        "merchant_id", (-F.col("amount").cast("long")).alias("delta"), "timestamp", "seq")


def stock_movements(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Bag union of inflows (kind ``order``) and outflows (kind ``sale``)."""
    return (
        stock_inflow(orders).select(F.lit("order").alias("kind"), "*")
        .unionByName(stock_outflow(sales).select(F.lit("sale").alias("kind"), "*"))
    )
