"""Very long texts: whole results, in time and memory that grow with the text."""

import re

import numpy as np

from merchscope.llm import secret_scan
from merchscope.llm.decontamination import SORTED, TestItems
from merchscope.llm.fingerprints import Chunk


def test_thousands_of_secrets_in_one_text(spark):
    # the hexadecimal strings and tokens are made up for this test
    random = np.random.default_rng(3)
    text = " ".join(random.bytes(16).hex() if i % 3 else f"ñ Zx81kPq0LmN72vBw9RtYc{i}" for i in range(6000))
    row = secret_scan.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [(s.start, s.end) for s in row.base] == [m.span() for m in re.finditer("[0-9a-f]{24,}", text)]
    assert sorted(s.start for s in row.added) == [m.start() for m in re.finditer("Zx81", text)]


def test_matches_longer_than_the_sorted_depth():
    word = lambda i: f"w{i}"
    item = [word(i) for i in range(700)]
    other = [word(i) for i in range(1000, 1300)]
    items = TestItems([("a", " ".join(item)), ("b", " ".join(other)), ("c", " ".join(item[300:420]))])
    filler = [f"f{i % 977}" for i in range(2 * SORTED)]
    texts = {" ".join([*filler, *item[100:555], "x", *other[:80]]): (455 + 80, 455, ["a", "b", "c"]),
             " ".join([*other[:64], "x"]): (64, 64, ["b"]),
             " ".join([*other[:65], *other]): (365, 300, ["b"]),
             " ".join(item * 100): (70_000, 700, ["a", "c"]),
             "": (0, 0, [])}
    found = items.search(Chunk([t.encode() for t in texts]))
    for (text, (hit, longest, names)), (n, starts, ends, own, length) in zip(texts.items(), found):
        assert (n, sum(ends) - sum(starts), length, own) == (len(text.split()), hit, longest, names)
