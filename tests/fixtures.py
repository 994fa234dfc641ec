"""Small hand-built markets with known results.

Times are seconds after 2024-01-01T00:00:00Z.  All rows are made up for the
tests.
"""

from datetime import datetime, timedelta
from decimal import Decimal

from merchscope.schemas import RATE_LOG_SCHEMA, RESTOCK_LOG_SCHEMA, SALE_LOG_SCHEMA
from merchscope.sources.logs import Logs

T0 = datetime(2024, 1, 1)  # naive UTC: the test session runs in UTC


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def D(x) -> Decimal:
    return Decimal(str(x))


def sale(m, t, amount, price, code=200, seq=0, offer=1, ingested=None):
    return (offer, m, amount, D(price), code, at(t), seq, at(ingested if ingested is not None else t))


def order(m, t, qty, bill, unit=None, seq=0, ingested=None):
    unit = unit if unit is not None else bill / max(qty, 1)
    return (D(bill), 1, "widget", D(round(unit, 6)), qty, m, at(t), seq, at(ingested if ingested is not None else t))


def rate(m, t, r, seq=0, ingested=None):
    return (m, D(r), at(t), seq, at(ingested if ingested is not None else t))


def small_market(spark) -> Logs:
    """The small three-merchant market: A and B trade, C only restocks."""
    sales = [
        sale("A", 35, 2, 10, seq=1), sale("B", 40, 1, 30, seq=2), sale("B", 45, 3, 30, code=410, seq=3),
        sale("A", 60, 3, 12, seq=4), sale("B", 80, 6, 4, seq=5), sale("A", 150, 5, 8, seq=6),
    ]
    orders = [order("A", 5, 10, 45, unit=4, seq=1), order("B", 10, 5, 30, seq=2), order("C", 50, 2, 6, seq=3)]
    rates = [rate("A", 0, 0.6, seq=1), rate("A", 90, 1.2, seq=2), rate("B", 100, 0.3, seq=3),
             rate("B", 130, 0.6, seq=4)]
    return Logs(spark.createDataFrame(sales, SALE_LOG_SCHEMA), spark.createDataFrame(orders, RESTOCK_LOG_SCHEMA),
                spark.createDataFrame(rates, RATE_LOG_SCHEMA))


def logs_of(spark, sales=(), orders=(), rates=()) -> Logs:
    return Logs(spark.createDataFrame(list(sales), SALE_LOG_SCHEMA), spark.createDataFrame(list(orders), RESTOCK_LOG_SCHEMA),
                spark.createDataFrame(list(rates), RATE_LOG_SCHEMA))
