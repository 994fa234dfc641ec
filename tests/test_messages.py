"""Message decoding against an independent brute-force decoder, hand-made cases and the export round trip."""

import json
import os
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from merchscope.plans import queries as q
from merchscope.session import prepare
from merchscope.sources import messages as msg
from merchscope.sources.logs import TOPIC_MESSAGES

TS = re.compile(r"^(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?$")
EPOCH = datetime(1970, 1, 1)


def _reject_constant(name):
    raise ValueError(name)


def parse(value):
    """The message as a dict, or None when it is not a complete JSON object."""
    if value is None or not value.strip(" \t\r\n"):
        return None
    try:
        obj = json.loads(value.strip(" \t\r\n"), parse_float=Decimal, parse_constant=_reject_constant)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def event_time(v):
    """Naive UTC datetime of an accepted timestamp value, else None."""
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return EPOCH + timedelta(seconds=v) if -62135596800 <= v <= 253402300799 else None
    if not isinstance(v, str):
        return None
    m = TS.match(v)
    if not m:
        return None
    date, hh, mm, ss, frac, off = m.groups()
    try:
        local = datetime.strptime(f"{date}T{hh}:{mm}:{ss or '00'}", "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    micro = int((frac or "").ljust(6, "0")[:6])
    if off == "Z":
        delta = timedelta(0)
    else:
        oh, om = int(off[1:3]), int(off[4:6])
        if oh > 18 or om > 59:
            return None
        delta = timedelta(hours=oh, minutes=om) * (1 if off[0] == "+" else -1)
    return local + timedelta(microseconds=micro) - delta


def typed(v, kind):
    if kind == "string":
        return v if isinstance(v, str) else None
    if isinstance(v, bool):
        return None
    if kind in ("id", "int"):
        lo, hi = (-(2 ** 63), 2 ** 63 - 1) if kind == "id" else (-(2 ** 31), 2 ** 31 - 1)
        return v if isinstance(v, int) and lo <= v <= hi else None
    if kind in ("money", "cost"):
        if not isinstance(v, (int, Decimal)):
            return None
        scale = 6 if kind == "money" else 12
        d = Decimal(v).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
        return d if abs(d) < Decimal(10) ** (12 if kind == "money" else 16) else None
    raise ValueError(kind)


def decode(value, fields):
    """(reason, row): reason None for a valid message, with its typed row."""
    obj = parse(value)
    if obj is None:
        return "not_json", None
    if any(obj.get(name) is None for name, _ in fields):
        return "missing_field", None
    row = {}
    for name, kind in fields:
        if kind == "timestamp":
            continue
        row[name] = typed(obj[name], kind)
        if row[name] is None:
            return "bad_type", None
    for name, kind in fields:
        if kind == "timestamp":
            row[name] = event_time(obj[name])
            if row[name] is None:
                return "bad_timestamp", None
    return None, row


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v != 0 else Decimal(0)
    return v


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_quarantine_and_ingest_match_brute_force(spark, folder):
    rows = pq.read_table(os.path.join(folder, f"{TOPIC_MESSAGES}.parquet")).to_pylist()
    want_bad, want_ok = Counter(), {t: Counter() for t in msg.INPUT_TOPICS}
    for r in rows:
        fields = msg.INPUT_TOPICS.get(r["topic"])
        if fields is None:
            continue
        reason, row = decode(r["value"], fields)
        if reason:
            want_bad[(r["topic"], r["kafka_partition"], r["kafka_offset"], reason)] += 1
        else:
            want_ok[r["topic"]][tuple(norm(row[n]) for n, _ in fields) + (r["kafka_partition"], r["kafka_offset"])] += 1

    got_bad = Counter(tuple(x) for x in q.quarantine_bad_messages(spark, folder)
                      .select("topic", "kafka_partition", "kafka_offset", "reason").collect())
    assert got_bad == want_bad
    for topic in msg.INPUT_TOPICS:
        got = Counter(tuple(norm(v) for v in r) for r in msg.decode_topic(q.topic_messages(spark, folder), topic)
                      .collect())
        assert got == want_ok[topic], topic


# Timestamp forms; all messages here are made up for the test.
CASES = [
    ('"2024-01-01T00:00:05Z"', datetime(2024, 1, 1, 0, 0, 5)),
    ('"2024-01-01T01:00:05+01:00"', datetime(2024, 1, 1, 0, 0, 5)),
    ('"2024-01-01T01:00:05+01:00[Europe/Berlin]"', datetime(2024, 1, 1, 0, 0, 5)),
    ('"2024-01-01T00:00Z"', datetime(2024, 1, 1)),
    ('"2024-01-01T00:00:05.123456789Z"', datetime(2024, 1, 1, 0, 0, 5, 123456)),
    ("1704067205", datetime(2024, 1, 1, 0, 0, 5)),
    ('"1704067205"', None),
    ('"2024-01-01T00:00:05"', None),
    ('"2024-01-01"', None),
    ("1704067205.5", None),
    ("null", None),
]


def test_event_time_forms(spark):
    data = [("buyOffer", 0, i, '{"timestamp":' + text + "}") for i, (text, _) in enumerate(CASES)]
    df = spark.createDataFrame(data, "topic string, kafka_partition int, kafka_offset long, value string")
    got = {r["kafka_offset"]: r["event_time"] for r in msg.parse_event_times(df).collect()}
    assert got == {i: want for i, (_, want) in enumerate(CASES)}


def test_reasons_in_order(spark):
    prepare(spark)
    base = {"offer_id": 1, "merchant_id": "A", "amount": 2, "price": 10.5, "http_code": 200,
            "timestamp": "2024-01-01T00:00:35Z"}

    def with_(**kw):
        d = dict(base)
        for k, v in kw.items():
            if v is KeyError:
                d.pop(k)
            else:
                d[k] = v
        return json.dumps(d)

    # made-up messages, one per rule
    values = {
        "ok": with_(extra="ignored"),
        "trunc": with_()[:-3],
        "missing": with_(amount=KeyError),
        "null": with_(price=None),
        "quoted_price": with_(price="10.5"),
        "fraction_amount": with_(amount=2.0),
        "big_amount": with_(amount=2 ** 31),
        "numeric_merchant": with_(merchant_id=7),
        "bad_ts": with_(timestamp="2024-01-01"),
        "missing_and_bad_type": with_(amount=KeyError, price="x"),
        "more_text": with_() + " more",
        "more_members": with_() + ',"last":0} more',
        "more_elements": with_() + ",1] more",
        "two_objects": with_() + "," + with_(),
        "repeated_member": with_()[:-1] + ', "amount": 3}',
        "padded": " \t\r\n" + with_() + "\n",
    }
    data = [("buyOffer", 0, i, v) for i, v in enumerate(values.values())] + [("buyOffer", 0, 99, None),
                                                                             ("buyOffer", 0, 98, "  ")]
    df = spark.createDataFrame(data, "topic string, kafka_partition int, kafka_offset long, value string")
    got = {r["kafka_offset"]: r["reason"] for r in msg.quarantine(df).collect()}
    names = list(values)
    assert {names[k] if k < len(names) else k: v for k, v in got.items()} == {
        "trunc": "not_json", "missing": "missing_field", "null": "missing_field", "quoted_price": "bad_type",
        "fraction_amount": "bad_type", "big_amount": "bad_type", "numeric_merchant": "bad_type",
        "bad_ts": "bad_timestamp", "missing_and_bad_type": "missing_field",
        "more_text": "not_json", "more_members": "not_json", "more_elements": "not_json", "two_objects": "not_json", 99: "not_json", 98: "not_json"}


def test_money_rounds_half_away_from_zero(spark):
    data = [("holding_cost_rate", 0, i, '{"merchant_id":"A","rate":' + r + ',"timestamp":0}')
            for i, r in enumerate(["1.0000005", "-1.0000005", "0.00000049", "2.5e-6"])]
    df = spark.createDataFrame(data, "topic string, kafka_partition int, kafka_offset long, value string")
    got = {r["kafka_offset"]: r["rate"] for r in msg.ingest_rates(df).collect()}
    assert got == {0: Decimal("1.000001"), 1: Decimal("-1.000001"), 2: Decimal("0.000000"), 3: Decimal("0.000003")}


def test_export_then_ingest_gives_the_rows_back(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    original = Counter(tuple(r) for r in q.holding_cost(spark, folder).collect())
    exported = q.export_metrics(spark, folder)
    for r in exported.limit(50).collect():
        obj = json.loads(r["value"], parse_float=Decimal)
        assert set(obj) == {"merchant_id", "cost", "timestamp"}
        assert obj["merchant_id"] == r["merchant_id"] and Decimal(obj["cost"]) == r["cost"]
        assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3}|\.\d{6})?Z", obj["timestamp"])
    assert Counter(tuple(r) for r in q.export_ingest_roundtrip(spark, folder).collect()) == original


def test_instant_format_uses_fewest_exact_digits(spark):
    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([(base,), (base + timedelta(milliseconds=5),), (base + timedelta(microseconds=7),)],
                               "t timestamp")
    from merchscope.functions.time import format_instant
    got = [r[0] for r in df.select(format_instant("t")).collect()]
    assert got == ["2024-01-01T00:00:00Z", "2024-01-01T00:00:00.005Z", "2024-01-01T00:00:00.000007Z"]
