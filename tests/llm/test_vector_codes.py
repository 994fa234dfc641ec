"""Vector codes against plain Python over small vectors, odd ones included."""

import hashlib
import math

import numpy as np
import pytest

from merchscope.llm import vector_codes as vc

_SCHEMA = "vec_id long, embedding array<float>, label int, code string, part int"


def _vectors(n, dims, seed=3):
    """Vectors in a few clusters, with copies and points that lie between entries."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(5, dims))
    out = [(centres[i % 5] + random.normal(size=dims) / 8).astype(np.float32).tolist() for i in range(n)]
    return [out[i % 7] if i % 3 == 0 else v for i, v in enumerate(out)]


def brute_force(rows, parts, entries, rounds):
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label, *_ in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    step = len(kept[0][1]) // parts
    cut = [[v[p * step:(p + 1) * step] for _, v, _ in kept] for p in range(parts)]
    books = [[list(x) for x in part[:entries]] for part in cut]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), j) for j, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for x in cut[p]:
                groups.setdefault(nearest(x, book)[1], []).append(x)
            books[p] = [[sum(c) // len(c) for c in zip(*groups[j])] if j in groups else e for j, e in enumerate(book)]
    found = [[nearest(cut[p][i], books[p]) for p in range(parts)] for i in range(len(kept))]
    errors = [sum(d for d, _ in f) for f in found]
    by_label = {}
    for (_, _, label), error in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted((i, "".join(f"{j:02x}" for _, j in f), error, by_label[label], digest)
                  for (i, _, label), f, error in zip(kept, found, errors))


@pytest.mark.parametrize("n, parts, entries", [(90, 2, 16), (60, 4, 40), (9, 8, 16)])
def test_codes_equal_brute_force(spark, n, parts, entries):
    rows = [(i, v, None if i % 4 == 0 else i % 3, "x", 1) for i, v in enumerate(_vectors(n, 8))]
    odd = [(1000, None, 1, "x", 1), (1001, [], 1, "x", 1), (1002, [None] + [0.0] * 7, 1, "x", 1),
           (-5, [float("nan")] * 8, None, "x", 1), (-4, [float("-inf")] * 8, None, "x", 1)]
    df = spark.createDataFrame(rows + odd, _SCHEMA).repartition(5)
    got = sorted(map(tuple, vc.vector_codes(df, parts=parts, entries=entries, rounds=3).collect()))
    assert got == brute_force(rows + odd, parts, entries, 3)


def test_search_rules_out_entries_only_if_farther():
    random = np.random.default_rng(1)
    for spread in (2, 50, 2 ** 27):
        entries = random.integers(-spread, spread, (256, 3))
        parts = random.integers(-spread, spread, (2000, 3))
        number, distance = vc.EntryTree(entries).nearest(parts)
        exact = vc.squared(parts, entries)
        assert (number == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()


def test_equal_entries_and_repeated_rows(spark):
    same = spark.createDataFrame([(1, [0.5] * 8, None, "x", 1)] * 20, _SCHEMA)
    rows = vc.vector_codes(same).collect()
    assert len(rows) == 20 and {r["code"] for r in rows} == {"00" * 8} and {r["label_error"] for r in rows} == {0}


def test_empty_table_and_other_lengths(spark):
    rows = [(2, [0.5] * 8, 1, "x", 1), (3, [0.5] * 9, 1, "x", 1)]
    df = spark.createDataFrame(rows, _SCHEMA)
    assert vc.vector_codes(df.limit(0)).collect() == []
    assert [r["vec_id"] for r in vc.vector_codes(df).collect()] == [2]


def test_decoded_vectors_are_near(spark):
    df = spark.createDataFrame([(i, v, 1, "x", 1) for i, v in enumerate(_vectors(80, 8))], _SCHEMA)
    whole = vc.whole_vectors(df)
    books = vc.learn_codebooks(whole, parts=4)
    rows = vc.decode(vc.encode(whole, books), books).join(df.select("vec_id", "embedding"), "vec_id").collect()
    for r in rows:
        error = sum((a - b) ** 2 for a, b in zip(r["decoded"], r["embedding"]))
        assert len(r["decoded"]) == 8 and abs(error ** 0.5 - r["error"] ** 0.5 / 4096) < 0.001
