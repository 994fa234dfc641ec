"""Resharding of tables with odd rows, compared with what plain Python says of the same rows."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from merchscope.llm import sharding
from merchscope.llm.tables import stored
from merchscope.session import run_dir

#: Invented rows: two texts under one id, a repeated row, rows that differ in one column only, nulls and a long text.
ROWS = [(1, "one", 3, 0), (1, "two", 3, 0), (2, "same", 1, 0), (2, "same", 1, 0), (2, "same", None, 1), (None, "x", 1, 0),
        (None, None, 1, 0), (4, "", 1, 0), (4, None, 1, 0), (5, "ñ" * 300_000, 1, 0),
        *((i, f"text {i} " * (i % 7), i, i % 3) for i in range(10, 300))]
SCHEMA = "doc_id long, text string, shard int, `Slot` int"


def test_every_row_reaches_one_file_with_all_its_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    placed = stored(sharding.reshard(docs, F.col("Slot"), 4), "placed")
    path = run_dir(spark, "written")
    used = {r.shard for r in placed.select("shard").distinct().collect()}  # the long text leaves one of four without rows
    assert set(sharding.write_shards(docs, placed, path)) == used
    assert sharding.place_names(docs) == ("_shard", "_slot")
    written = spark.read.parquet(path)
    assert Counter(map(tuple, written.select("doc_id", "text", "shard", "Slot").collect())) == Counter(ROWS)
    places = Counter((r[0], r[1]) for r in written.select("_shard", "_slot").collect())
    sizes = Counter(s for s, _ in places)
    assert set(places) == {(s, n) for s, count in sizes.items() for n in range(count)}


def test_report_of_shards_with_near_equal_bytes(spark):
    rows = [r for r in ROWS if r[0] != 5]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sharding.shard_report(docs, F.col("Slot"), 4).collect()
    want = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == want
    total, largest = sum(r["size"] for r in got), max(r["size"] for r in got)
    for shard in range(4):
        assert abs(sum(r["size"] for r in got if r.shard == shard) - total / 4) <= largest


def test_shards_that_keep_their_documents_are_not_written(spark):
    docs = spark.createDataFrame([(i, "abc", i % 2) for i in range(40)], "doc_id long, text string, shard int")
    placed = stored(sharding.reshard(docs, F.col("shard"), 2), "placed")
    assert sharding.write_shards(docs, placed, run_dir(spark, "written")) == []
    assert sharding.shard_report(docs, F.col("shard"), 2).count() == 40


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert sharding.shard_report(docs, F.col("Slot"), 4).collect() == []
