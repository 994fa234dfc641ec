"""Importance resampling against plain Python over small texts built here."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from merchscope.llm import resampling as rs

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_RANDOM = np.random.default_rng(2)


def _text(n, topic):
    return " ".join(_RANDOM.choice([f"{topic}{i}" for i in range(30)], n))


#: Null, empty, without words, ties, mixed case, beyond ASCII, a separator within and a long text.
TEXTS = [None, "", " \n.,", "one", "Ünï ÀB-cd漢字 😀x 7A", "a\x00b a b", _text(19, "a"), _text(20, "a"), _text(5000, "b"),
         *[_text(40, "ab"[i % 2]) for i in range(40)]]
TARGET = [None, "", _text(200, "b"), _text(30, "B")]


def _runs(text, max_words):
    words = _WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, max_words + 1) for i in range(len(words) - n + 1)]


def brute_force(rows, target, max_words, buckets, percent, least=20):
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    corpus = Counter(bucket(r) for _, t in rows for r in _runs(t, max_words)[1])
    wanted = Counter(bucket(r) for t in target for r in _runs(t, max_words)[1])
    all_corpus, all_wanted = sum(corpus.values()) + buckets, sum(wanted.values()) + buckets
    out = []
    for doc_id, text in rows:
        words, runs = _runs(text, max_words)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_corpus / ((corpus[b] + 1) * all_wanted)))
                 for b in map(bucket, runs)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(words), len(runs), weight, score, None])
    drawn = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[4], r[0]))
    for i, r in enumerate(drawn[:len(drawn) * percent // 100]):
        r[5] = i + 1
    return sorted(map(tuple, out))


@pytest.mark.parametrize("max_words, buckets", [(1, 10000), (3, 50)])
def test_resampling_equals_brute_force(spark, max_words, buckets):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, score int, rank string")
    target = spark.createDataFrame([(t, 1) for t in TARGET], "text string, doc_id int")
    got = rs.resample(docs.repartition(4), target, max_words=max_words, buckets=buckets, percent=30)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, TARGET, max_words, buckets, 30)


@pytest.mark.parametrize("joined_bytes", [1, 7, 64, 1 << 20])
def test_cutting_long_texts_changes_nothing(joined_bytes):
    found = Counter((int(t), int(b), n) for texts, runs, n in rs.word_runs(TEXTS, 3, 1 << 32, joined_bytes)
                    for t, b in zip(texts, runs))
    assert found == Counter((i, zlib.crc32(run.encode()), len(run.split(" ")))
                            for i, t in enumerate(TEXTS) for run in _runs(t, 3)[1])


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, _text(30, "a"))] * 10, "doc_id long, text string")
    assert rs.resample(docs.limit(0), docs).collect() == []
    rows = rs.resample(docs, docs.limit(0)).collect()
    assert len(rows) == 10 and sorted(r["rank"] or 0 for r in rows) == [0] * 9 + [1]


def test_drawn_documents_resemble_the_target(spark):
    docs = spark.createDataFrame([(i, _text(40, "ab"[i % 2])) for i in range(400)], "doc_id long, text string")
    drawn = rs.resample(docs, spark.createDataFrame([(_text(500, "b"),)], "text string")).where("rank is not null")
    assert drawn.count() == 40 and drawn.where("doc_id % 2 = 1").count() >= 36
