"""Mended messages against the brute-force decoder, and the tables that take them in."""

import json
import os
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from merchscope.plans import jobs
from merchscope.sources import messages as msg
from tests.test_messages import decode, parse

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
LOCAL = re.compile(r"\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?", re.ASCII)


def mend(value, fields):
    """Merchant and time of a message after repair, or two nulls."""
    sent = parse(value)
    if sent is None:
        return None, None
    for name, kind in fields:
        v = sent.get(name)
        if kind != "string" and isinstance(v, str):
            if NUMBER.fullmatch(v.strip()):
                sent[name] = json.loads(v.strip(), parse_float=Decimal)
            elif kind == "timestamp" and LOCAL.fullmatch(v):
                sent[name] = v + "Z"
    text = json.dumps({k: v for k, v in sent.items() if not isinstance(v, Decimal)})
    numbers = "".join(f', {json.dumps(k)}: {v}' for k, v in sent.items() if isinstance(v, Decimal))
    reason, row = decode((text[:-1] + numbers + "}").replace("{, ", "{"), fields)
    return (None, None) if reason else (row["merchant_id"], row["timestamp"])


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_repairs_match_brute_force_and_reach_the_tables_once(spark, data_root, tmp_path, name):
    path, out = os.path.join(data_root, name, "topic_messages.parquet"), str(tmp_path)
    want, kept = Counter(), 0
    for r in pq.read_table(path).to_pylist():
        fields = msg.INPUT_TOPICS.get(r["topic"])
        reason = decode(r["value"], fields)[0] if fields else None
        if reason:
            want[(r["topic"], r["kafka_partition"], r["kafka_offset"], reason, *mend(r["value"], fields))] += 1
        kept += fields is not None
    for _ in range(2):
        rows = jobs.message_repair_job(spark, path, out).collect()
        assert Counter((*r[:4], r.merchant_id, r.timestamp) for r in rows) == want
        tables = sum(spark.read.parquet(os.path.join(out, t)).count() for t in jobs.INGEST_TABLES.values())
        bad = spark.read.parquet(os.path.join(out, "quarantine"))
        assert bad.count() == sum(r.repaired is None for r in rows) == kept - tables
        assert bad.columns == ["topic", "kafka_partition", "kafka_offset", "value", "reason"]
    assert any(r.repaired for r in rows)
    for r in rows:
        assert not r.repaired or decode(r.repaired, msg.INPUT_TOPICS[r.topic])[0] is None
