"""Readers for the decoded marketplace logs and their validity rules.

The three logs (sales, restock orders, storage-rate changes) arrive as
tables with bookkeeping columns ``seq`` (arrival sequence number) and
``ingested_at`` (arrival time).  A row with a null in any payload column is
invalid: the analytics ignore it, and the jobs either fail on it (the
default) or divert it to a quarantine table with the offending column.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from merchscope.schemas import LOG_SCHEMAS, payload_columns

SALE_LOG, RESTOCK_LOG, RATE_LOG, TOPIC_MESSAGES = "sale_log", "restock_log", "rate_log", "topic_messages"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store Spark can read."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def create(spark: SparkSession, path: str) -> None:
    """Make an empty file, in any store Spark can write."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).create(where, True).close()


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of a folder as a stream, be it a single Parquet file or a folder of part files."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if where.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def read_log(spark: SparkSession, path: str, name: str, seq_type: DataType | None = None) -> DataFrame:
    """Read one log from Parquet with its declared schema (no inference).

    ``seq_type`` is the type of ``seq`` if that is not a number, as in logs decoded from messages.
    """
    schema = LOG_SCHEMAS[name]
    if seq_type is not None:
        schema = StructType([StructField("seq", seq_type) if f.name == "seq" else f for f in schema.fields])
    return spark.read.schema(schema).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return os.path.join(data_dir, f"{name}.parquet")


@dataclass(frozen=True)
class Logs:
    """The three decoded input logs of the analytics."""

    sales: DataFrame
    orders: DataFrame
    rates: DataFrame

    @staticmethod
    def read(spark: SparkSession, sale_path: str, restock_path: str, rate_path: str,
             seq_type: DataType | None = None) -> "Logs":
        return Logs(read_log(spark, sale_path, SALE_LOG, seq_type),
                    read_log(spark, restock_path, RESTOCK_LOG, seq_type),
                    read_log(spark, rate_path, RATE_LOG, seq_type))

    @staticmethod
    def from_dir(spark: SparkSession, data_dir: str) -> "Logs":
        return Logs.read(spark, table_path(data_dir, SALE_LOG), table_path(data_dir, RESTOCK_LOG),
                         table_path(data_dir, RATE_LOG))

    def valid(self) -> "Logs":
        return Logs(valid_rows(self.sales, SALE_LOG), valid_rows(self.orders, RESTOCK_LOG),
                    valid_rows(self.rates, RATE_LOG))

    def where(self, condition: Column) -> "Logs":
        return Logs(self.sales.where(condition), self.orders.where(condition), self.rates.where(condition))


def _is_valid(name: str) -> Column:
    cond = F.lit(True)
    for c in payload_columns(LOG_SCHEMAS[name]):
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows of log ``name`` whose payload columns are all non-null."""
    return df.where(_is_valid(name))


def invalid_rows(df: DataFrame, name: str) -> DataFrame:
    """Rows of log ``name`` with a null payload column, tagged with the reason.

    ``reason`` is ``missing_field:<column>`` for the first null column in
    schema order.
    """
    cols = payload_columns(LOG_SCHEMAS[name])
    reason = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(f"missing_field:{c}")) for c in cols])
    return df.where(~_is_valid(name)).withColumn("reason", reason)


class InvalidInputError(ValueError):
    """Raised by a job running with ``on_error="fail"`` when a log holds an invalid row."""


def check_or_quarantine(df: DataFrame, name: str, on_error: str, quarantine_path: str | None) -> DataFrame:
    """Apply a job's error policy to one log and return its valid rows.

    ``on_error="fail"`` raises :class:`InvalidInputError` if any row is
    invalid (one cheap existence probe, pushed down to the scan);
    ``"quarantine"`` writes the invalid rows with their reason to
    ``quarantine_path/log=<name>``; ``"ignore"`` just drops them.
    """
    if on_error == "fail":
        bad = invalid_rows(df, name).select("seq", "reason").limit(1).collect()
        if bad:
            raise InvalidInputError(f"{name}: row seq={bad[0]['seq']} is invalid ({bad[0]['reason']})")
    elif on_error == "quarantine":
        if quarantine_path is None:
            raise ValueError("on_error='quarantine' needs a quarantine path")
        # one partition per log, overwritten on a rerun rather than appended to
        invalid_rows(df, name).write.mode("overwrite").parquet(os.path.join(quarantine_path, f"log={name}"))
    elif on_error != "ignore":
        raise ValueError(f"unknown on_error policy {on_error!r}")
    return valid_rows(df, name)
