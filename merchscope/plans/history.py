"""Daily statements kept current night by night, with every version that late rows bring about.

A nightly run reads the log rows that arrived since the last one, and saved
state.  A merchant's statements before its earliest new event stay as they are.
From that day on they are computed again, from the saved events of these days
and the merchant's closing state of the day before, so a late row also corrects
the closing stock and holding cost of later days.

State is kept by day.  A run writes its new events by day, and anew only those
days of the statement table that change; a list of parts names the run that
holds each day.  Nothing is overwritten but what a failed attempt of the same
run has left, so a run can be repeated.
"""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchscope.functions.time import MICROS_PER_DAY, from_micros, utc_day
from merchscope.operators.timeline import DEFAULT_SLICE, EVENT_ORDER, cash_events, merchant_timeline
from merchscope.plans.jobs import LogPaths
from merchscope.schemas import COST, KIND_ORDER, KIND_SALE, KIND_SEED, MONEY, PROFIT_SUM, REVENUE
from merchscope.session import prepare
from merchscope.sources.logs import Logs
from merchscope.streaming.state import VersionedState

_M = "merchant_id"
STATEMENT = [_M, "day", "units_sold", "revenue", "units_ordered", "bills", "holding_cost", "profit", "closing_level"]
#: What the next day starts from, beside the closing level.
_CLOSING = ["closing_rate", "closing_time"]
_STATEMENTS = ("merchant_id string, day date, units_sold long, revenue decimal(38,6), units_ordered long, "
               "bills decimal(38,6), holding_cost decimal(38,12), profit decimal(38,12), closing_level long, "
               "closing_rate decimal(18,6), closing_time timestamp")


def daily_statements(timeline: DataFrame) -> DataFrame:
    """Statement and closing state per merchant and UTC day, from a timeline of :func:`cash_events`."""
    sale, order = F.col("kind") == KIND_SALE, F.col("kind") == KIND_ORDER
    none = F.lit(0).cast(COST)
    last = F.max_by(F.struct("level", F.coalesce("rate", "prev_rate").alias("rate"), "timestamp"),
                    F.struct("timestamp", "kind", "seq", "step"))
    daily = timeline.groupBy(_M, utc_day("timestamp").alias("day")).agg(
        F.sum(F.when(sale, -F.col("delta")).otherwise(0)).alias("units_sold"),
        F.sum(F.when(sale, F.col("cash")).otherwise(none)).cast(REVENUE).alias("revenue"),
        F.sum(F.when(order, F.col("delta")).otherwise(0)).alias("units_ordered"),
        F.sum(F.when(order, -F.col("cash")).otherwise(none)).cast(REVENUE).alias("bills"),
        F.sum("cost").cast(PROFIT_SUM).alias("holding_cost"),
        F.sum((F.coalesce("cash", none) - F.col("cost")).cast(COST)).cast(PROFIT_SUM).alias("profit"), last.alias("_last"))
    return daily.select(*STATEMENT[:-1], F.col("_last.level").alias("closing_level"),
                        F.col("_last.rate").cast(MONEY).alias("closing_rate"), F.col("_last.timestamp").alias("closing_time"))


class StatementHistory:
    """Statements and their history in a folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str, slice_width: str = DEFAULT_SLICE):
        self.spark, self.slice_width = spark, slice_width
        self.state = VersionedState(spark, os.path.join(folder, "state"))
        self.history = os.path.join(folder, "history")

    def _read(self, parts: set[tuple[str, date, int]], table: str, schema) -> DataFrame:
        """The parts of a table, as (table, day, run)."""
        paths = [f"{self.state.path(run, table)}/part={day}" for name, day, run in sorted(parts) if name == table]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, run: int, table: str, rows: DataFrame) -> None:
        """Write rows by day."""
        rows.withColumn("part", F.col("day")).repartition("part", F.pmod(F.xxhash64(_M), F.lit(8))).write.mode(
            "overwrite").partitionBy("part").parquet(self.state.path(run, table))

    def current(self, run: int | None = None) -> DataFrame:
        """The statement of every merchant and day after the last run, or after a given one."""
        run = self.state.previous(1 << 39) if run is None else run
        return self._read(self._parts(run), "statements", _STATEMENTS).select(STATEMENT)

    def _parts(self, run: int | None) -> set[tuple[str, date, int]]:
        parts = self.state.read(run, "parts")
        return set() if parts is None else {tuple(r) for r in parts.collect()}  # a row for each day and run at most

    def run(self, arrived: Logs, as_of: datetime) -> DataFrame:
        """Add the rows that arrived since the last run; returns the statements that are new or have changed.

        Runs are told apart by ``as_of``, in whole seconds, and must come in order.
        """
        run = int(as_of.replace(tzinfo=as_of.tzinfo or timezone.utc).timestamp())
        before = self._parts(self.state.previous(run))
        valid = arrived.valid()
        new = cash_events(valid.sales, valid.orders, valid.rates).withColumn("day", utc_day("timestamp"))
        self._write(run, "events", new)
        written = self.spark.read.schema("part date").parquet(self.state.path(run, "events"))
        new_parts = {("events", r["part"], run) for r in written.distinct().collect()}
        version = f"{self.history}/as_of={run}"
        if not new_parts:
            self.spark.createDataFrame([], _STATEMENTS).select(STATEMENT).write.mode("overwrite").parquet(version)
            return self._finish(run, before, version)

        new = self._read(new_parts, "events", new.schema)
        affected = self.state.write(run, "affected", new.groupBy(_M).agg(F.min("day").alias("from_day")))
        first = min(day for _, day, _ in new_parts)
        is_open = F.col("day") >= F.col("from_day")
        known = self._read(before, "statements", _STATEMENTS).join(affected, _M)
        opening = known.where(~is_open).groupBy(_M).agg(F.max_by(
            F.struct("closing_time", "closing_level", "closing_rate"), "day").alias("_o")).select(
            _M, F.col("_o.closing_time").alias("timestamp"), F.lit(KIND_SEED).alias("kind"),
            F.col("_o.closing_level").alias("delta"), F.col("_o.closing_rate").alias("rate"))
        saved = self._read({p for p in before if p[1] >= first}, "events", new.schema).join(affected, _M).where(is_open)
        events = new.unionByName(saved.drop("from_day")).drop("day").unionByName(opening, allowMissingColumns=True)
        timeline = merchant_timeline(events, EVENT_ORDER, self.slice_width).where(F.col("kind") != KIND_SEED)
        again = self.state.write(run, "computed", daily_statements(timeline))

        old = known.where(is_open).select(_M, "day", F.struct(*STATEMENT, *_CLOSING).alias("_old"))
        compared = again.join(old, [_M, "day"], "left")

        def differs(columns: list[str]):
            return ~F.struct(*columns).eqNullSafe(F.when(F.col("_old").isNotNull(), F.struct(*(
                F.col(f"_old.{c}").alias(c) for c in columns))))

        changed = compared.where(differs([*STATEMENT, *_CLOSING])).select(
            *again.columns, differs(STATEMENT).alias("_new_version"))
        changed = self.state.write(run, "changed", changed)
        changed.where("_new_version").select(STATEMENT).write.mode("overwrite").parquet(version)
        days = {r["day"] for r in changed.select("day").distinct().collect()}
        rest = self._read({p for p in before if p[1] in days}, "statements", _STATEMENTS).join(
            changed.select(_M, "day"), [_M, "day"], "left_anti")
        self._write(run, "statements", rest.unionByName(changed.drop("_new_version")))
        rewritten = {("statements", day, run) for day in days}
        kept = {p for p in before if p[0] == "events" or p[1] not in days}
        return self._finish(run, kept | new_parts | rewritten, version)

    def _finish(self, run: int, parts: set[tuple[str, date, int]], version: str) -> DataFrame:
        self.state.write(run, "parts", self.spark.createDataFrame(
            sorted(parts), "table string, day date, run long").coalesce(1))
        self.state.commit(run)
        return self.spark.read.schema(_STATEMENTS).parquet(version).select(STATEMENT)

    def versions(self) -> DataFrame:
        """Every version of every statement, with the time of the run that made it."""
        rows = self.spark.read.schema(f"{_STATEMENTS}, as_of long").parquet(self.history)
        return rows.select(F.timestamp_seconds("as_of").alias("as_of"), *STATEMENT)


def midnights(logs: Logs) -> list[datetime]:
    """The UTC midnights after which some row has arrived, through the first after the last arrival."""
    arrivals = None
    for log in (logs.sales, logs.orders, logs.rates):
        part = log.select(utc_day("ingested_at").alias("day"))
        arrivals = part if arrivals is None else arrivals.unionByName(part)
    first, last = arrivals.agg(F.min("day"), F.max("day")).collect()[0]
    if first is None:
        return []
    start = datetime(first.year, first.month, first.day, tzinfo=timezone.utc)
    return [start + timedelta(days=i + 1) for i in range((last - first).days + 1)]


def statement_history_job(spark: SparkSession, paths: LogPaths, out_dir: str,
                          slice_width: str = DEFAULT_SLICE) -> DataFrame:
    """A run for every night of the logs; returns all versions of the statements (see :class:`StatementHistory`)."""
    prepare(spark)
    logs = paths.read(spark)
    book = StatementHistory(spark, out_dir, slice_width)
    nights = midnights(logs)
    for night in nights:
        until = int(night.timestamp()) * 1_000_000
        # compared as timestamps, so that Parquet skips what arrived on other days
        book.run(logs.where((F.col("ingested_at") >= from_micros(F.lit(until - MICROS_PER_DAY)))
                            & (F.col("ingested_at") < from_micros(F.lit(until)))), night)
    if not nights:
        return spark.createDataFrame([], f"as_of timestamp, {_STATEMENTS}").select("as_of", *STATEMENT)
    return book.versions()
