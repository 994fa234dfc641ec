"""Multiset comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("sale_log", "restock_log", "rate_log", "topic_messages")
EPOCH = dt.datetime(1970, 1, 1)


def duckdb_connection(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        d = v - EPOCH
        return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def spark_rows(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    cols = list(rel.columns)
    idx = [cols.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(a: Counter, b: Counter, limit: int = 5):
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b


def _select(columns, types):
    out = []
    for c in columns:
        q = f'"{c}"'
        out.append(f"round({q}, 10) AS {q}" if types.get(c) in ("DOUBLE", "FLOAT") else q)
    return ", ".join(out)


def mismatches(df, con, sql: str, scratch: str) -> tuple[int, int]:
    """Rows only in the Spark result and rows only in the SQL result (bag semantics, in DuckDB)."""
    path = os.path.join(scratch, "result")
    df.write.mode("overwrite").parquet(path)
    con.execute(f"CREATE OR REPLACE TEMP VIEW got AS SELECT * FROM read_parquet('{path}/*.parquet')")
    types = {r[0]: r[1] for r in con.sql("DESCRIBE got").fetchall()}
    cols = _select(df.columns, types)
    want = f"SELECT {cols} FROM ({sql})"
    have = f"SELECT {cols} FROM got"
    a = con.sql(f"SELECT count(*) FROM ({have} EXCEPT ALL {want})").fetchall()[0][0]
    b = con.sql(f"SELECT count(*) FROM ({want} EXCEPT ALL {have})").fetchall()[0][0]
    return a, b
