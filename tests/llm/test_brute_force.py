"""Secrets and near duplicates against plain Python over all strings and all pairs, on invented texts."""

import hashlib
import itertools
import math
import re
from collections import Counter

import numpy as np

from merchscope.llm import secret_scan

FORMS = {"assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                              re.IGNORECASE | re.ASCII),
         "access": re.compile(r"AKIA[A-Z0-9]+"), "hex": re.compile(r"[0-9a-f]+")}
LEAST = {"assign": 6, "access": 20, "hex": 24}


def _spans(text):
    """Base spans of a text, by start and then kind."""
    out = []
    for order, (kind, form) in enumerate(FORMS.items()):
        for m in form.finditer(text):
            if len(m.group(2) if kind == "assign" else m.group()) >= LEAST[kind]:
                out.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(out)]


def test_secrets_match_brute_force(spark, scratch):
    random = np.random.default_rng(3)
    # parts of credentials, all made up for this test, that meet in any order
    parts = ["password", "PassWd", "api_key", "APIKEY", "token", "secret", '"', "'", ": ", "=", "  ", "\n", "AKIA", "0123456789ABCDEF",
             "ABCDEFGH", "deadbeef", "0123456789abcdef", "😀", "é", "x", "hunter2", "a/b+c=", "ſecret", "-", "the", " "]
    texts = ["".join(random.choice(parts, random.integers(1, 60))) for _ in range(600)] + [None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = secret_scan.document_secrets(spark, scratch).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        want = _spans(texts[r.doc_id] or "")
        kinds = Counter(s.partition(":")[0] for s in want)
        assert (r.n_assign, r.n_access, r.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"]), texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(r.spans.split(","))
