"""Removal of repeated passages of words, found by fixed blocks.

Each text is cut into blocks of half a passage, none overlapping, and these are
indexed.  The index is probed with every rolling window of a block's length, in
all texts.  A passage always holds a whole block of its own text, so it can only
repeat if that block also occurs elsewhere, at whatever place.

Such hits are then extended to the exact repeats: neighbouring passages are
compared as a whole, with all they cover, and only those at the ends of repeats
one by one (see ``anchors``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchscope.llm import anchors
from merchscope.llm.fingerprints import SPACED_WORD, Chunk, merged, rolling, text_chunks
from merchscope.llm.tables import stored, table

#: Consecutive words that count as a repeated passage.
PASSAGE = 20
#: Words of an anchor; shorter ones are common by chance, longer ones change more often along a text.
ANCHOR = 8

#: Names of rolling windows that a task gathers before it sends them off, and bytes of text for each bucket of them.
_HELD, _BUCKET = 4 << 20, 8 << 20
_IN_INDEX = np.uint64(1)


def _rolling_blocks(texts: list[bytes], block: int, passage: int) -> tuple[np.ndarray, ...]:
    """Every window of ``block`` words in texts that hold a passage: text number, place in it, name, and words.

    The lowest bit of a name tells whether the window is one of the text's own blocks.
    """
    words = Chunk(texts).words(SPACED_WORD)
    length = words.last - words.first
    count = np.where(length >= passage, length - block + 1, 0)
    text = np.repeat(np.arange(len(texts)), count)
    place = anchors.expand(np.zeros(len(texts), np.int64), count)
    names = rolling(words.names, block)[place + words.first[text]] if len(text) else np.zeros(0, np.uint64)
    return text, place, names & ~_IN_INDEX | (place % block == 0).astype(np.uint64), length[text]


def _probes(batches: Iterator[pa.RecordBatch], block: int, passage: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Names of all rolling windows, packed by bucket.  Of equal ones only two are sent, an indexed one among them."""
    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        names = np.sort(np.concatenate(held))
        same = names[1:] >> _IN_INDEX == names[:-1] >> _IN_INDEX
        names = names[~(np.append(False, same) & np.append(same, False))]
        bucket = (names >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        begin = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[begin].astype(np.int64)), pa.array([n.tobytes() for n in np.split(names, begin[1:])])],
            ["bucket", "names"])

    held, size = [], 0
    for _, texts in text_chunks(batches):
        names = _rolling_blocks(texts, block, passage)[2]
        if len(names):
            held.append(names)
            size += len(names)
        if size > _HELD:
            yield packed(held)
            held, size = [], 0
    if held:
        yield packed(held)


def _repeated_names(bucket: pa.Table) -> pa.Table:
    """Names of a bucket that occur more than once and are in the index."""
    names = np.sort(np.frombuffer(b"".join(bucket.column("names").to_pylist()), np.uint64))
    last = np.append(names[1:] >> _IN_INDEX != names[:-1] >> _IN_INDEX, True)
    several = ~np.append(True, last[:-1])
    return pa.table({"name": names[last & several & (names & _IN_INDEX > 0)].view(np.int64)})


def _index(batches: Iterator[pa.RecordBatch], block: int, passage: int) -> Iterator[pa.RecordBatch]:
    """The blocks of each text, each with the range of passages whose first whole block it is."""
    for piece, texts in text_chunks(batches):
        text, place, names, length = _rolling_blocks(texts, block, passage)
        start = np.maximum(place - block + 1, 0)
        count = np.minimum(place, length - passage) - start + 1
        own = (names & _IN_INDEX > 0) & (count > 0)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id").take(pa.array(text[own])), pa.array(start[own]), pa.array(count[own]),
             pa.array(names[own].view(np.int64))], ["doc_id", "start", "count", "name"])


def passages_in_question(texts: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Per document, the list ``open`` of passages (start, count) whose block occurs more than once."""
    block = (passage + 1) // 2
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    probes = texts.mapInArrow(lambda b: _probes(b, block, passage, 1 + size // _BUCKET), "bucket long, names binary")
    repeated = stored(probes.groupBy("bucket").applyInArrow(_repeated_names, "name long"), "repeated-blocks")
    index = texts.mapInArrow(lambda b: _index(b, block, passage), f"doc_id {anchors.KEY}, start long, count long, name long")
    return stored(index.join(repeated, "name", "left_semi").groupBy("doc_id")
                  .agg(F.collect_set(F.struct("start", "count")).alias("open")), "open-passages")


def _runs(batches: Iterator[pa.RecordBatch], gram: int, passage: int) -> Iterator[pa.RecordBatch]:
    for piece, texts in text_chunks(batches):
        words = Chunk(texts).words(SPACED_WORD)
        windows = anchors.listed_windows(piece.column("open"), words.first)
        start, *columns = anchors.runs(words.names, rolling(words.names, gram), windows, passage)
        text = np.searchsorted(words.last, start, side="right")
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id").take(pa.array(text)), pa.array(start - words.first[text]),
             *map(pa.array, columns)], ["doc_id", "start", "count", "anchor", "context"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, texts in text_chunks(batches):
        words = Chunk(texts).words(SPACED_WORD)
        data = b" ".join(texts) + b" "
        counts, removed, kept = [], [], []
        for first, last, ranges in zip(words.first, words.last, piece.column("ranges")):
            stays = np.ones(last - first, bool)
            values = ranges.values
            if values is not None and len(values):
                for a, b in zip(*merged(values.field(0).to_numpy(), values.field(1).to_numpy())):
                    stays[a:b] = False
            here = first + np.flatnonzero(stays)
            counts.append(last - first)
            removed.append(last - first - len(here))
            kept.append(b" ".join([data[a:b] for a, b in zip(words.starts[here].tolist(), words.ends[here].tolist())]))
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def repeated_passages(texts: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Word ranges (doc_id, start, end) covered by passages of ``passage`` words that also start earlier.

    ``texts`` comes from :func:`merchscope.llm.anchors.told_apart`.
    """
    rounds = (min(ANCHOR, passage), passage)
    return anchors.repeated(texts, lambda b, gram: _runs(b, gram, passage), rounds, passage,
                            passages_in_question(texts, passage))


def remove_passages(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Each document without the words of passages that occur earlier.

    Columns: doc_id, n_words, n_removed and ``kept`` (the other words, joined
    by single spaces).  Words end at ASCII white space.  Null texts have none,
    shorter texts than a passage lose none.  Different texts under one doc_id
    are documents of their own.  Rows that repeat a doc_id with its text are no
    copies of each other, and rows without a doc_id stay whole.
    """
    texts = anchors.told_apart(docs)
    ranges = (repeated_passages(texts.where("doc_id.id IS NOT NULL"), passage).groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))
    return texts.join(ranges, "doc_id", "left").select(F.col("doc_id.id").alias("doc_id"), "text", "ranges").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, kept string")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated passages of 20 words from the documents table; gives a digest of what is left."""
    return remove_passages(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
