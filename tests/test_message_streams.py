"""Streams of raw messages: published outputs equal the batch job's, whatever the batches, restarts and repeats."""

import json
from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest

from merchscope.plans import jobs
from tests.fixtures import T0, order, rate

DELAY_HOURS, SPAN_HOURS, FILES = 6, 30, 5


def bag(df):
    return Counter(tuple(v.normalize() if isinstance(v, Decimal) and v else (0 if isinstance(v, Decimal) else v)
                         for v in r) for r in df.collect())


def made_up_messages(n=240):
    """Messages of three invented merchants, some late, tied, repeated or broken; the third file has only broken ones."""
    random = np.random.default_rng(11)
    rows = []
    for i in range(n):
        at = T0 + timedelta(hours=SPAN_HOURS * i / n)
        event = at - timedelta(minutes=int(random.integers(0, 60 * DELAY_HOURS - 30)) if i % 7 == 0 else 0)
        fields = {"merchant_id": "ABC"[int(random.integers(3))], "timestamp": event.replace(microsecond=0).isoformat() + "Z"}
        topic = ["buyOffer", "buyOffer", "producer", "holding_cost_rate", "holding_cost"][i % 5]
        fields |= {"buyOffer": {"offer_id": 1, "amount": int(random.integers(5)), "price": i / 8, "http_code": 200 + i % 3 // 2},
                   "producer": {"billing_amount": i, "product_id": 1, "name": "n", "unit_price": 1, "quantity": i % 9},
                   "holding_cost_rate": {"rate": i / 1000}, "holding_cost": {"cost": 5}}[topic]
        value = json.dumps(fields)[:-1 if i % 11 == 0 else None]
        rows += [(topic, i % 4, i, value, at)] * (2 if i % 13 == 0 else 1)
    files = [rows[i * len(rows) // (FILES - 1):(i + 1) * len(rows) // (FILES - 1)] for i in range(FILES - 1)]
    late = files[1][-1][4]
    return files[:2] + [[("buyOffer", 0, 10_000, "{", late), ("producer", 0, 10_001, None, late)]] + files[2:]


def test_totals_of_an_output_without_rows(spark):
    rows = spark.createDataFrame([], "merchant_id string, level long, timestamp timestamp")
    assert jobs.control_totals({"inventory_level": rows}).collect() == []
    share = spark.createDataFrame([("A", None, T0)], "merchant_id string, marketshare double, timestamp timestamp")
    assert tuple(jobs.control_totals({"x": share}).collect()[0]) == ("x", "A", 1, None, T0, T0)
