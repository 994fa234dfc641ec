"""Nightly statements: every version equals what all rows known that night give."""

import os
from datetime import timedelta, timezone

import pytest
from pyspark.sql import functions as F

from merchscope.plans import history
from merchscope.plans import queries as q
from merchscope.plans.jobs import LogPaths
from merchscope.plans.reference_sql import MERCHANT_DAILY_STATEMENT, STATEMENT_HISTORY
from merchscope.session import prepare
from tests.compare import duckdb_connection, mismatches
from tests.fixtures import T0, logs_of, order, rate, sale

HOUR, DAY = 3600, 86400


def made_up_logs(spark):
    """Three invented merchants over four days; one rests for a day, and some rows come a day late or twice."""
    sales = [sale(m, DAY * d + HOUR * h, 1 + h % 3, 2 + d, code=410 if h == 7 else 200, seq=100 * d + h,
                  ingested=DAY * d + HOUR * h + (DAY if h == 5 else 1))
             for d in range(4) for h in range(0, 24, 5) for m in "AB" if (m, d) != ("B", 2)]
    orders = [order("A", HOUR, 50, 100, seq=1), order("A", DAY + HOUR, 9, 20, seq=2, ingested=2 * DAY + HOUR),
              order("C", 3 * DAY + 5, 1, 1, seq=3), order("C", 3 * DAY + 5, 1, 1, seq=3)]
    rates = [rate("A", 0, 0.5, seq=1), rate("B", 9, 0.25, seq=2), rate("A", DAY - 1, 0.125, seq=3, ingested=2 * DAY),
             rate("C", 0, 1, seq=4)]
    return logs_of(spark, sales, orders, rates)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    prepare(spark)
    path = str(tmp_path_factory.mktemp("logs"))
    logs = made_up_logs(spark)
    for name, df in (("sale_log", logs.sales), ("restock_log", logs.orders), ("rate_log", logs.rates)):
        df.coalesce(1).write.parquet(os.path.join(path, "all", name))
        files = [f for f in os.listdir(os.path.join(path, "all", name)) if f.endswith(".parquet")]
        os.link(os.path.join(path, "all", name, files[0]), os.path.join(path, f"{name}.parquet"))
    q.topic_messages(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001").limit(0).coalesce(1).write.parquet(
        os.path.join(path, "messages"))
    os.link(next(os.path.join(path, "messages", f) for f in os.listdir(os.path.join(path, "messages"))
                 if f.endswith(".parquet")), os.path.join(path, "topic_messages.parquet"))
    return path


def test_every_night_equals_its_known_rows(spark, folder, tmp_path):
    con = duckdb_connection(folder)
    versions = history.statement_history_job(spark, LogPaths.in_dir(folder), str(tmp_path / "book"))
    assert mismatches(versions, con, STATEMENT_HISTORY, str(tmp_path / "a")) == (0, 0)
    assert versions.groupBy("merchant_id", "day").count().where("count > 1").count() > 0
    book = history.StatementHistory(spark, str(tmp_path / "book"))
    assert mismatches(book.current(), con, MERCHANT_DAILY_STATEMENT, str(tmp_path / "b")) == (0, 0)


def test_a_repeated_run_gives_the_same_versions(spark, folder, tmp_path):
    logs = LogPaths.in_dir(folder).read(spark)
    book = history.StatementHistory(spark, str(tmp_path))
    nights = [T0.replace(tzinfo=timezone.utc) + timedelta(days=d) for d in (1, 2)]
    parts = [logs.where(F.col("ingested_at") < nights[0]),
             logs.where((F.col("ingested_at") >= nights[0]) & (F.col("ingested_at") < nights[1]))]
    book.run(parts[0], nights[0])
    first = sorted(map(tuple, book.run(parts[1], nights[1]).collect()))
    assert first and sorted(map(tuple, book.run(parts[1], nights[1]).collect())) == first
    assert book.run(logs.where(F.lit(False)), nights[1] + timedelta(days=1)).count() == 0
    assert book.current().count() == spark.read.schema(history._STATEMENTS).parquet(book.history).select(
        "merchant_id", "day").distinct().count()


def test_no_rows_give_no_statements(spark, tmp_path):
    assert history.midnights(logs_of(spark)) == []
