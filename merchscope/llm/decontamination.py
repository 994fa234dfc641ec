"""Benchmark passages in a training corpus, found through suffix arrays.

Each piece of the corpus gets a suffix array over its words: the places where a
test passage could begin, sorted by the words that follow.  Every suffix of
every test item is binary-searched in it, which yields the longest verbatim
match and all places of the item's ten-word windows.  The corpus is neither
shuffled nor collected; the test items travel to it in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchscope.llm.fingerprints import LETTER_WORD, Chunk, merged, mix, rolling, text_chunks
from merchscope.llm.tables import table

#: Consecutive words that count as contamination; a shorter item counts as a whole.
WINDOW = 10
#: Words by which suffixes are sorted; how far a match goes on beyond them is found afterwards.
DEPTH = 64
#: Positions of a text that are sorted at once, which bounds the memory for their keys.
SORTED = 1 << 15
#: UTF-8 bytes of test items that are sent to the tasks at once.
BLOCK_BYTES = 16 << 20

_FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("starts", T.ArrayType(T.LongType())),
    T.StructField("ends", T.ArrayType(T.LongType())),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("longest", T.LongType())])


def _keys(ranks: np.ndarray, first: np.ndarray, depth: int) -> np.ndarray:
    """Sort keys of suffixes: the ranks of up to ``depth`` words, as bytes that compare in the same order."""
    at = first[:, None] + np.arange(depth)
    words = ranks[np.minimum(at, len(ranks) - 1)]
    words[at >= len(ranks)] = 0
    words[np.cumsum(words == 0, axis=1) > 0] = 0
    # an odd last byte keeps a key's end apart from padding
    return np.where(words, words * 2 + 1, 0).astype(">u4").view(f"S{4 * depth}").ravel()


def _longest_common(text: np.ndarray, items: np.ndarray, length: int) -> int:
    """Length of the longest run of words in both, at least ``length``; a rank of zero equals nothing."""
    # zeros get a name of their own on each side
    text, items = (mix(np.where(x, x, -i).astype(np.uint64)) for i, x in ((1, text), (2, items)))
    beyond = min(len(text), len(items)) + 1
    step = length
    while length + 1 < beyond:
        tried = min(length + step, beyond - 1)
        if np.isin(rolling(items, tried), rolling(text, tried)).any():
            length, step = tried, 2 * step
        else:
            beyond, step = tried, max((tried - length) // 2, 1)
    return length


class TestItems:
    """A block of test items, ready to be searched for."""

    __test__ = False

    def __init__(self, items: list[tuple[str, str]]):
        chunk = Chunk([(text or "").encode() for _, text in items])
        words = chunk.words(LETTER_WORD, lower=True)
        self.vocabulary = np.unique(words.names)
        ranks = []
        starts, lengths, owner, at = [], [], [], 0
        for i, (a, b) in enumerate(zip(words.first, words.last)):
            n = b - a
            ranks += [np.searchsorted(self.vocabulary, words.names[a:b]) + 1, [0]]
            if n:
                m = min(n, WINDOW)
                starts.append(np.arange(at, at + n - m + 1))
                lengths.append(np.full(n - m + 1, m))
                owner.append(np.full(n - m + 1, i))
            at += n + 1
        self.names = np.array([str(i) for i, _ in items])
        self.windows: dict[int, tuple] = {}
        if not starts:
            return
        self.begins = words.first + np.arange(len(items))
        self.ranks = ranks = np.concatenate(ranks).astype(np.int64)
        starts, lengths, owner = map(np.concatenate, (starts, lengths, owner))
        for m in np.unique(lengths):
            mine = lengths == m
            whole, which = np.unique(_keys(ranks, starts[mine], m), return_inverse=True)
            order = np.argsort(which, kind="stable")
            suffixes = np.unique(_keys(ranks, starts[mine], DEPTH if m == WINDOW else m))
            # distinct windows, the items of each, and the suffixes that begin with them
            self.windows[int(m)] = (whole, np.searchsorted(which[order], np.arange(len(whole) + 1)),
                                    owner[mine][order], suffixes)

    def search(self, chunk: Chunk) -> list[tuple]:
        """For each text: number of words, hit ranges of words, items found and the longest match in words."""
        words = chunk.words(LETTER_WORD, lower=True)
        at = np.minimum(np.searchsorted(self.vocabulary, words.names), max(len(self.vocabulary) - 1, 0))
        ranks = np.where(self.vocabulary[at] == words.names, at + 1, 0) if len(self.vocabulary) else at * 0
        # a zero between texts ends every suffix at the end of its text
        text = np.repeat(np.arange(len(chunk.texts)), words.last - words.first)
        ranks = np.insert(ranks, words.last, 0)
        text = np.insert(text, words.last, np.arange(len(chunk.texts)))
        first = words.first + np.arange(len(chunk.texts))
        found = [[int(b - a), [], [], [], 0] for a, b in zip(words.first, words.last)]
        known = np.append(0, np.cumsum(ranks > 0))
        for m, (_, bounds, owner, _) in self.windows.items():
            places = np.flatnonzero(known[m:] - known[:-m] == m)
            for i in range(0, len(places), SORTED):
                for d, hits, windows, longest in self._found(ranks, places[i:i + SORTED], m, text):
                    here, f = hits - first[d], found[d]
                    items = np.unique(np.concatenate([owner[bounds[w]:bounds[w + 1]] for w in np.unique(windows)]))
                    f[1], f[2] = (x.tolist() for x in merged(np.append(f[1], here).astype(np.int64),
                                                             np.append(f[2], here + m).astype(np.int64)))
                    f[3] = sorted({*f[3], *self.names[items].tolist()})
                    f[4] = max(f[4], longest)
        for d, f in enumerate(found):
            if f[4] == DEPTH:
                ends = np.append(self.begins[1:], len(self.ranks))
                mine = np.concatenate([self.ranks[self.begins[i]:ends[i]]
                                       for i in np.flatnonzero(np.isin(self.names, f[3]))])
                f[4] = _longest_common(ranks[first[d]:first[d] + f[0]], mine, DEPTH)
        return found

    def _found(self, ranks: np.ndarray, places: np.ndarray, m: int, text: np.ndarray) -> Iterator[tuple]:
        """For each text with hits among some places: its number, the hits, their windows and the longest match."""
        whole, _, _, suffixes = self.windows[m]
        keys = _keys(ranks, places, DEPTH if m == WINDOW else m)
        order = np.argsort(keys, kind="stable")
        array, places = keys[order], places[order]
        low = np.searchsorted(array, whole)
        count = np.searchsorted(array, np.char.add(whole, b"\xff")) - low
        if not count.any():
            return
        window = np.repeat(np.arange(len(whole)), count)
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        order = np.argsort(text[places[at]], kind="stable")
        at, window = at[order], window[order]
        hit, longest = places[at], self._longest(array[at], suffixes)
        docs, begin = np.unique(text[hit], return_index=True)
        for d, a, b in zip(docs, begin, np.append(begin[1:], len(hit))):
            yield d, hit[a:b], window[a:b], int(longest[a:b].max())

    @staticmethod
    def _longest(keys: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        """Longest match of each key with any test suffix: it is with a neighbour in sorted order."""
        rows = lambda x: np.ascontiguousarray(x).view(np.uint8).reshape(len(x), -1, 4)
        at = np.searchsorted(suffixes, keys)
        best = np.zeros(len(keys), np.int64)
        for side in (np.maximum(at - 1, 0), np.minimum(at, len(suffixes) - 1)):
            a, b = rows(keys), rows(suffixes[side].astype(keys.dtype))
            same = (a == b).all(axis=2) & (a != 0).any(axis=2)
            best = np.maximum(best, np.cumprod(same, axis=1).sum(axis=1))
        return best


def find_passages(docs: DataFrame, tests: DataFrame, text: str = "text") -> DataFrame:
    """Search every test item in every document.

    ``tests`` has columns item_id and text.  The result has column ``row``, a
    struct of all columns of ``docs``, and column ``found``: number of words,
    ranges of hit words (``starts``, ``ends``), the ``items`` that have a
    window in the text and the ``longest`` match in words.  Null texts have no
    words; items without words are never found; items that share an item_id
    count once.
    """
    spark = docs.sparkSession
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    schema = T.StructType([T.StructField("row", docs.schema), T.StructField("found", _FOUND)])
    out = docs.select(F.struct("*").alias("row"), F.lit(None).cast(_FOUND).alias("found"))
    for b in range(blocks):
        part = tests.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        sent = spark.sparkContext.broadcast([(r[0], r[1]) for r in part.select("item_id", "text").collect()])

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            items = TestItems(sent.value)
            for batch in batches:
                flat = pa.RecordBatch.from_arrays([batch.column("row").field(text), *batch.columns],
                                                  ["text", *batch.schema.names])
                for piece, texts in text_chunks(iter([flat])):
                    found = items.search(Chunk(texts))
                    for f, old in zip(found, piece.column("found").to_pylist()):
                        if old:
                            f[1], f[2] = (x.tolist() for x in merged(
                                np.array(old["starts"] + f[1], np.int64), np.array(old["ends"] + f[2], np.int64)))
                            f[3], f[4] = sorted({*f[3], *old["items"]}), max(f[4], old["longest"])
                    result = pa.array([dict(zip(_FOUND.names, f)) for f in found], batch.schema.field("found").type)
                    yield pa.RecordBatch.from_arrays([piece.column("row"), result], ["row", "found"])

        out = out.mapInArrow(search, schema)
    return out


def without_passages(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """The documents in which no test item has a window, with all their columns."""
    return find_passages(docs, tests).where(F.size("found.items") == 0).select("row.*")


def contamination(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """Per document: its words, those inside test windows, and the items they belong to."""
    hit = F.aggregate(F.arrays_zip("found.starts", "found.ends"), F.lit(0).cast("long"),
                      lambda n, r: n + r["ends"] - r["starts"])
    found = find_passages(docs.select("doc_id", "text"), tests)
    return found.select(
        "row.doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        "found.longest")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Search the benchmark table's items in the documents table."""
    return contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
