"""Exact money arithmetic.

Spark's decimal division rounds half up (away from zero) and its result
type depends on the operand precisions, so the holding-cost formula fixes
the precision of each step: the product level x rate x milliseconds is
exact at 6 decimals, and dividing a DECIMAL(28,6) by DECIMAL(5,0) yields
scale 12 without precision loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from merchscope.schemas import COST

MILLIS_PER_MINUTE = 60_000


def storage_cost(level: Column, rate: Column, millis: Column) -> Column:
    """Cost of holding ``level`` units for ``millis`` ms at ``rate`` per unit per minute.

    Rounded half away from zero to 12 decimals, as DECIMAL(28,12).
    """
    numerator = (level.cast("decimal(20,0)") * rate * millis.cast("decimal(20,0)")).cast("decimal(28,6)")
    return (numerator / F.lit(MILLIS_PER_MINUTE).cast("decimal(5,0)")).cast(COST)


def negate(c: Column) -> Column:
    """Unary minus; unlike ``-1 * c`` it keeps the decimal type unchanged."""
    return -c


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` in double from exact totals; null when the whole is zero."""
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))
