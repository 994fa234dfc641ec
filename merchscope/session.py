"""Session helpers: where jobs keep state and intermediate tables.

Jobs write intermediate tables and streaming checkpoints under the shared
folder the cluster names in ``spark.checkpoint.dir``, so they survive the
loss of an executor and cut long lineages.  Only when the setting is
absent (a local run, a test) is a private folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, created locally only if none is set."""
    d = spark.conf.get(_KEY, None) or spark.sparkContext.getConf().get(_KEY, None)
    if not d:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(f"set {_KEY} to a folder that the driver and all executors share")
        d = tempfile.mkdtemp(prefix="merchscope-")
        spark.conf.set(_KEY, d)
        spark.sparkContext.setCheckpointDir(d)
    return d


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def store_compactly(spark: SparkSession) -> None:
    """Settings for compact Parquet files.

    Most output rows repeat a merchant's total or window at the next tick.
    Version 2 of Parquet's pages stores evenly spaced timestamps and repeated
    values as differences, which take nearly no space.  It does so for numbers
    only, so timestamps are written as microseconds, not as Spark's default of
    twelve bytes each.
    """
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    spark.conf.set("parquet.writer.version", "v2")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def prepare(spark: SparkSession) -> None:
    """Settings the jobs rely on: UTC session time, adaptive execution with skew handling and compact Parquet files.

    JSON objects may repeat a member; its last value counts.
    Whole-stage code generation is also limited to functions the JVM's JIT
    still compiles (8000 bytes of bytecode): the message decoder checks many
    fields per row, and a larger fused function would run interpreted.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    store_compactly(spark)
