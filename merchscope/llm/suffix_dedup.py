"""Removal of repeated byte strings by distributed prefix doubling.

Positions are ranked by the bytes that follow them, over growing lengths: first
half of the threshold, then most of it, at last all.  In each round Spark sorts
positions by rank.  Those alone in their rank are unique and leave, and the
others are ranked anew by a longer stretch, whose name joins the names of its
two halves.

Until the last round, one position stands for a run of neighbours (see
``anchors``), and a run that repeats as a whole is settled at once.  Only
windows at the edges of repeats reach the last round one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchscope.llm import anchors
from merchscope.llm.fingerprints import BYTE_NAMES, Chunk, merged, rolling_bytes, text_chunks
from merchscope.llm.tables import table

#: Bytes of a string that counts as repeated.
THRESHOLD = 100

_CHUNK = 128 << 10


def _runs(batches: Iterator[pa.RecordBatch], gram: int, threshold: int) -> Iterator[pa.RecordBatch]:
    for piece, texts in text_chunks(batches, limit=_CHUNK):
        chunk = Chunk(texts)
        windows = (anchors.listed_windows(piece.column("open"), chunk.starts) if "open" in piece.schema.names
                   else anchors.all_windows(chunk.starts, chunk.ends, threshold))
        start, *columns = anchors.runs(BYTE_NAMES[chunk.data], rolling_bytes(chunk.data, gram), windows, threshold)
        text = np.searchsorted(chunk.ends, start)
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id").take(pa.array(text)), pa.array(start - chunk.starts[text]),
             *map(pa.array, columns)], ["doc_id", "start", "count", "anchor", "context"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the repeated ranges out of each text."""
    for piece, texts in text_chunks(batches, limit=_CHUNK):
        spans, kept = [], []
        for text, ranges in zip(texts, piece.column("ranges")):
            values = ranges.values
            if values is None or not len(values):
                spans.append([])
                kept.append(text)
                continue
            start, end = merged(values.field(0).to_numpy(), values.field(1).to_numpy())
            spans.append([{"start": a, "end": b} for a, b in zip(start.tolist(), end.tolist())])
            kept.append(b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(text)])))
        yield pa.RecordBatch.from_arrays(
            [piece.column("doc_id"), pa.array(map(len, texts), pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def repeated_ranges(texts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Byte ranges (doc_id, start, end) covered by strings of ``threshold`` bytes that also start earlier.

    Earlier means a smaller doc_id, or the same document and an earlier byte.
    Ranges may overlap.  ``texts`` comes from :func:`merchscope.llm.anchors.told_apart`.
    """
    rounds = (threshold // 2, threshold * 9 // 10, threshold)
    return anchors.repeated(texts, lambda b, gram: _runs(b, gram, threshold), rounds, threshold)


def remove_repeats(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Each document without the bytes that repeat earlier ones.

    Columns: doc_id, n_bytes, ``removed`` (the removed ranges of bytes, in
    order) and ``kept`` (the other bytes, binary since a cut may part a
    character).  Null texts are empty, texts shorter than the threshold stay
    whole.  Different texts under one doc_id are documents of their own.  Rows
    that repeat a doc_id with its text do not count as copies of each other, and
    rows without one stay whole.
    """
    texts = anchors.told_apart(docs)
    ranges = (repeated_ranges(texts.where("doc_id.id IS NOT NULL"), threshold).groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "end")).alias("ranges")))
    return texts.join(ranges, "doc_id", "left").select(F.col("doc_id.id").alias("doc_id"), "text", "ranges").mapInArrow(
        _cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, removed bytes, removed stretches and a digest of what is left."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return remove_repeats(docs).select("doc_id", "n_bytes", removed.alias("n_removed"),
                                       F.size("removed").cast("long").alias("n_spans"),
                                       F.sha2("kept", 256).alias("kept_sha256"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated strings of 100 bytes from the documents table."""
    return repeat_report(table(spark, folder, "documents"))
