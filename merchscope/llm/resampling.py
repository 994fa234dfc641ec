"""Draws the documents of a corpus that resemble a target collection, by importance resampling.

Runs of words are hashed into buckets, and both collections are counted.  A
bucket's gain is the logarithm of how much more frequent it is in the target.  A
document's weight is the mean gain of its runs.  With Gumbel noise added, the
highest scores are a sample without replacement in which a document's chance
grows with its likeness to the target.

Tasks handle texts in bulk.  The texts of a batch are joined with a separator,
one regular expression finds all words, and a binary search among the texts'
offsets tells which text each word is from, so that runs across two texts are
left out before counting.  Long texts are cut between words, which bounds the
memory of a task, and each piece repeats the words that runs can reach back to.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchscope.llm.tables import stored, table

#: Longest runs of words that count, number of buckets, shortest documents that are drawn, percentage drawn, seed.
MAX_WORDS, BUCKETS, LEAST_WORDS, PERCENT, SEED = 1, 10000, 20, 10, 2024

#: Lower-cases A-Z; a space for every byte that is not a digit, a letter or part of a character beyond ASCII.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile(rb"[^ ]+")
_JOINED_BYTES = 1 << 20


def _pieces(text: bytes, repeated: int, size: int) -> Iterator[tuple[bytes, int]]:
    """A text in pieces of about ``size`` bytes, and where in each the new words begin."""
    ahead, start = b"", 0
    while True:
        cut = text.find(b" ", start + size)
        piece = ahead + text[start:cut if cut >= 0 else None]
        yield piece, len(ahead)
        if cut < 0:
            return
        if repeated:
            ahead = b" ".join(piece.rsplit(None, repeated)[-repeated:])
        start = cut


def word_runs(texts: Iterable[str | None], max_words: int = MAX_WORDS, buckets: int = BUCKETS,
              joined_bytes: int = _JOINED_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Text number and bucket of every run of up to ``max_words`` words; in bulk, with the length of the runs."""
    waiting: list[tuple[int, bytes, int]] = []
    held = 0
    for number, text in enumerate(texts):
        for piece, new in _pieces((text or "").encode().translate(_PLAIN), max_words - 1, joined_bytes):
            waiting.append((number, piece, new))
            held += len(piece)
            if held >= joined_bytes:
                yield from _joined_runs(waiting, max_words, buckets)
                waiting, held = [], 0
    if waiting:
        yield from _joined_runs(waiting, max_words, buckets)


def _joined_runs(pieces: list[tuple[int, bytes, int]], max_words: int,
                 buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    joined = b" " + b" ".join(piece for _, piece, _ in pieces)
    words = _WORD.findall(joined)
    if not words:
        return
    inside = np.frombuffer(joined, np.uint8) != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    offsets = np.cumsum([1] + [len(piece) + 1 for _, piece, _ in pieces[:-1]])
    piece = np.searchsorted(offsets, starts, "right") - 1
    is_new = starts >= offsets[piece] + np.array([new for _, _, new in pieces])[piece]
    text = np.array([number for number, _, _ in pieces])[piece]
    hashes: Iterable[int] = map(zlib.crc32, words)
    for length in range(1, max_words + 1):
        if length > 1:  # a run's checksum goes on from that of the run without its last word
            hashes = map(zlib.crc32, (b" " + word for word in words[length - 1:]), hashes.tolist())
        hashes = np.fromiter(hashes, np.int64)
        ends = slice(length - 1, None)
        whole = (piece[:len(hashes)] == piece[ends]) & is_new[ends]
        yield text[ends][whole], hashes[whole] % buckets, length


def bucket_counts(texts: DataFrame, text: str = "text", max_words: int = MAX_WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found, _ in word_runs(_strings(batch.column("text")), max_words, buckets):
                counts += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    partial = texts.select(F.col(text).alias("text")).mapInArrow(task, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row a bucket at most
        counts[row["bucket"]] = row["n"]
    return counts


def _strings(column: pa.Array) -> Iterator[str | None]:
    return (value.as_py() for value in column)


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's frequency in the target over that in the corpus, one added to each count."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((float(target[i]) + 1) * all_corpus / ((float(corpus[i]) + 1) * all_target)))
                     for i in range(n)], np.int64)


def _noise(seed: int, doc_id) -> int:
    """Thousandths of Gumbel noise, the same for an identifier in every run."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def scores(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text", max_words: int = MAX_WORDS,
           seed: int = SEED) -> DataFrame:
    """Per document: doc_id, n_words, n_features (its runs of words), weight and score."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, runs, total = np.zeros((3, batch.num_rows), np.int64)
            for document, found, length in word_runs(_strings(batch.column("text")), max_words, len(gains)):
                counts = np.bincount(document, minlength=batch.num_rows)
                runs += counts
                words += counts if length == 1 else 0
                np.add.at(total, document, gains[found])
            weight = total // np.maximum(runs, 1)
            noise = np.array([_noise(seed, i.as_py()) for i in batch.column("doc_id")], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (words, runs, weight, weight + noise))],
                ["doc_id", "n_words", "n_features", "weight", "score"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(task, f"doc_id {dict(rows.dtypes)['doc_id']}, n_words long, n_features long, weight long, score long")


def ranked(scored: DataFrame, least_words: int = LEAST_WORDS, percent: int = PERCENT) -> DataFrame:
    """Add ``rank`` to the highest scores among documents of at least ``least_words`` words, null for all others.

    ``percent`` of these documents are drawn, rounded down.  Rows are sorted
    across partitions, and a partition's first rank follows from the sizes of
    those before it, so no task holds them all.
    """
    long_enough = F.col("n_words") >= least_words
    placed = stored(scored.orderBy(long_enough.desc(), F.desc("score"), "doc_id")
                    .withColumn("_place", F.monotonically_increasing_id()), "ranked-scores")
    part = F.shiftright("_place", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # over one row a partition
    sizes = sizes.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    drawn = placed.where(long_enough).count() * percent // 100
    place = F.col("_before") + F.col("_place") - F.col("_first") + 1
    return (placed.withColumn("_part", part).join(F.broadcast(sizes), "_part")
            .withColumn("rank", F.when(place <= drawn, place)).drop("_part", "_place", "_first", "_before"))


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
             max_words: int = MAX_WORDS, buckets: int = BUCKETS, least_words: int = LEAST_WORDS, percent: int = PERCENT,
             seed: int = SEED) -> DataFrame:
    """Every document with its n_words, n_features, weight, score and rank; those with a rank are drawn.

    A null or empty text has no words, weight 0 and no rank.  Equal scores go
    by doc_id; rows that repeat one are documents of their own with the same
    noise.  Either table can be empty, and other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, text, max_words, buckets),
                         bucket_counts(target, target_text, max_words, buckets))
    scored = stored(scores(docs, gains, doc_id, text, max_words, seed), "scores")  # sorting reads it twice
    return ranked(scored, least_words, percent)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents table, drawn for likeness to the texts of the benchmark table."""
    drawn = resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
