"""Running sums and last values over an ordered history that no single task has to hold.

The history of a key is cut into slices.  Each slice is reduced to one row, a
window over these rows carries sums and values from slice to slice, and a window
inside each slice does the rest.  Slices should be narrow enough for a task and
wide enough to be far fewer than the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_earlier(df: DataFrame, key: list[str], slice_: Column, order: list[str],
                 sums: dict[str, Column] | None = None, lasts: dict[str, Column] | None = None) -> DataFrame:
    """Add what precedes each row of its key: sums (0 at first) and last non-null values (null at first).

    ``slice_`` must not decrease along ``order``.  Sums of decimals keep up to six decimals.
    """
    sums, lasts = sums or {}, lasts or {}
    place = F.struct(*order)
    rows = df.withColumn("_slice", slice_)
    slices = rows.groupBy(*key, "_slice").agg(
        *(F.sum(c).alias(f"_{n}") for n, c in sums.items()),
        *(F.max_by(c, F.when(c.isNotNull(), place)).alias(f"_{n}") for n, c in lasts.items()))
    ahead = Window.partitionBy(*key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = slices.select(*key, "_slice", *(F.sum(f"_{n}").over(ahead).alias(f"_{n}") for n in sums),
                            *(F.last(f"_{n}", ignorenulls=True).over(ahead).alias(f"_{n}") for n in lasts))
    inside = Window.partitionBy(*key, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return rows.join(opening, [*key, "_slice"]).select(
        *df.columns,
        *((F.coalesce(f"_{n}", zero) + F.coalesce(F.sum(c).over(inside), zero)).alias(n) for n, c in sums.items()),
        *(F.coalesce(F.last(c, ignorenulls=True).over(inside), f"_{n}").alias(n) for n, c in lasts.items()))
