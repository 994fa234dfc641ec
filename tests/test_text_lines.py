"""Text logs: places and decoded rows do not depend on how files are cut, nor on reading them as a stream."""

import json
import os
import re
from collections import Counter

import pytest

from merchscope.session import prepare
from merchscope.sources import text_lines as tl


def _message(i, **more):
    """An invented rate change."""
    return json.dumps({"merchant_id": f"M{i}", "rate": 0.5, "timestamp": 1704067200 + i} | more)


FILES = {
    "holding_cost_rate/0/2024-01-01.jsonl": "".join(
        _message(i) + ("\n", "\r\n", "\r")[i % 3] + ("\n" if i % 5 == 0 else " \t\n" if i % 7 == 0 else "") for i in range(200)),
    "holding_cost_rate/1/2024-01-01.jsonl": "\n\n" + _message(1, rate="1") + "\n" + _message(2)[:-1] + "\n" + _message(3),
    "holding_cost_rate/1/empty.jsonl": "",
    "other/0/2024-01-01.jsonl": _message(4),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    base = tmp_path_factory.mktemp("text")
    for name, text in FILES.items():
        (base / name).parent.mkdir(parents=True, exist_ok=True)
        (base / name).write_bytes(text.encode())
    return str(base)


def brute_force():
    want = Counter()
    for name, text in FILES.items():
        for i, line in enumerate(re.split("\r\n|\n|\r", text)):
            if line.strip(" \t") and name.startswith("holding_cost_rate"):
                try:
                    row = json.loads(line)
                    reason = "bad_type" if isinstance(row["rate"], str) else None
                except ValueError:
                    reason = "not_json"
                want[(name, i + 1, reason, None if reason else row["merchant_id"])] += 1
    return want


def bag(rows):
    return Counter((r["file"], r["line"], r["reason"], r["merchant_id"]) for r in rows.collect())


@pytest.mark.parametrize("block_bytes", [3001, 1 << 20])
def test_lines_keep_their_numbers_however_files_are_cut(spark, folder, tmp_path, block_bytes):
    prepare(spark)
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        got = bag(tl.text_log_ingest_job(spark, folder, str(tmp_path)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == brute_force()
    bad = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert {(r["line"], r["text"]) for r in bad} == {(3, _message(1, rate="1")), (4, _message(2)[:-1])}


def test_a_stream_that_was_stopped_gives_the_same_rows(spark, folder, tmp_path):
    prepare(spark)
    live = tmp_path / "live"
    for name in FILES:  # a file a time, with a new start for each
        (live / name).parent.mkdir(parents=True, exist_ok=True)
        os.link(os.path.join(folder, name), live / name)
        job = tl.TextLogIngest(str(tmp_path / "out"))
        job.start(tl.stream_text_log(spark, str(live), 1), str(tmp_path / "checkpoint")).awaitTermination()
    assert bag(job.lines(spark)) == brute_force()
