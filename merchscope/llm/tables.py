"""Tables between steps, and running totals that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchscope.session import run_dir

_WHILE_STORING = {
    # the files replace what was shuffled for them
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # a table that grows with the input passes through the driver only while it is small
    "spark.sql.autoBroadcastJoinThreshold": "1m",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps then reread the files instead of computing ``df`` again, also
    after an executor is lost.
    """
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    before = {key: spark.conf.get(key, None) for key in _WHILE_STORING}
    try:
        for key, value in _WHILE_STORING.items():
            spark.conf.set(key, value)
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def running_totals(df: DataFrame, keys: list[str], block: Column, order: list[Column],
                   totals: dict[str, Column]) -> DataFrame:
    """Add, for each entry of ``totals``, its sum over the rows of the same keys that come earlier.

    Rows are ordered by ``block`` and then by ``order``.  Sums are taken per
    block first and carried from block to block, so a task sorts the rows of
    one block only; a second pass runs over one row per block.
    """
    df = df.withColumn("_block", block)
    parts = df.groupBy(*keys, "_block").agg(*(F.sum(c).alias(f"_sum_{n}") for n, c in totals.items()))
    ahead = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(*keys, "_block", *(
        F.coalesce(F.sum(f"_sum_{n}").over(ahead), F.lit(0)).alias(f"_carried_{n}") for n in totals))
    inside = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.select("*", *(F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_inside_{n}")
                              for n, c in totals.items()))
    joined = summed.join(carried, [*keys, "_block"])
    out = [c for c in df.columns if c != "_block"]
    return joined.select(*out, *((F.col(f"_carried_{n}") + F.col(f"_inside_{n}")).alias(n) for n in totals))
