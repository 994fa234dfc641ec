"""Texts of a merged corpus, in which different documents can have the same doc_id."""

import hashlib

import numpy as np
import pytest

from merchscope.llm import passage_dedup, suffix_dedup


def _text(seed):
    """A text of invented words that has nothing in common with those of other seeds."""
    return " ".join(f"w{seed}x{n}" for n in np.random.default_rng(seed).permutation(250))


@pytest.fixture(scope="module")
def docs(spark):
    shared, alone = _text(1), _text(2)
    rows = [(1, shared), (5, shared), (5, alone), (5, alone), (7, shared + " " + _text(3)), (None, shared), (None, alone)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3), shared, alone


def test_bytes_of_another_text_with_the_same_id_stay(docs):
    df, shared, alone = docs
    got = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in suffix_dedup.repeat_report(df).collect())
    a, b, c = len(shared), len(alone), len(shared) + 1 + len(_text(3))
    assert got == sorted([(0, a, 0), (0, b, 0), (1, a, 0), (5, a, a), (5, b, 0), (5, b, 0), (7, c, got[-1][2])])
    assert a <= got[-1][2] <= a + 3  # what follows the shared text begins with the same letters by chance


def test_words_of_another_text_with_the_same_id_stay(docs):
    df, shared, alone = docs
    got = sorted((r["doc_id"] or 0, r["n_removed"], hashlib.sha256(r["kept"].encode()).hexdigest()[:8])
                 for r in passage_dedup.remove_passages(df).collect())

    def kept(text):
        return hashlib.sha256(text.encode()).hexdigest()[:8]

    assert got == sorted([(0, 0, kept(shared)), (0, 0, kept(alone)), (1, 0, kept(shared)), (5, 250, kept("")),
                          (5, 0, kept(alone)), (5, 0, kept(alone)), (7, 250, kept(_text(3)))])
