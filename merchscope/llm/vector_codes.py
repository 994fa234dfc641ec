"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are turned into integers first, so that codes and errors are exact
and do not depend on how Spark splits the rows.  Codebooks are learnt in rounds
over all vectors: each task assigns its parts and sums them by entry, and only
these sums are shuffled.

The entries of a codebook are held in a geometric near-neighbour access tree.
A node has a few split points, and for each of them the range of its distances
to the entries below each split point.  By the triangle inequality, a part's
distance to one split point can rule out all entries below another.  Ranges are
widened by more than the rounding of a square root, and an entry is ruled out
only if it must be farther away.  Entries that remain are compared by integer
distance, so equally near ones go to the lower number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchscope.llm.tables import stored, table

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Components beyond this would give squared distances that 64 bits cannot hold.
LARGEST = 32768
#: More than the relative error of a sum of square roots in doubles.
_ROUNDING = 2.0 ** -45
_LEAF = 4


def squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each part to each entry."""
    out = np.zeros((len(parts), len(entries)), np.int64)
    for i in range(parts.shape[1]):
        apart = parts[:, i, None] - entries[None, :, i]
        out += apart * apart
    return out


class EntryTree:
    """Finds the nearest of some entries, given as rows of integers."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        self.entries = entries
        self.numbers = np.arange(len(entries)) if numbers is None else numbers
        self.children: list[EntryTree | None] = []
        self.splits = np.arange(len(entries))
        if len(entries) > _LEAF:
            self._divide()

    def _divide(self) -> None:
        """Take split points far from one another, and put every other entry below the nearest of them."""
        chosen = [0]
        nearest = squared(self.entries, self.entries[:1])[:, 0]
        while len(chosen) < max(2, int(len(self.entries) ** 0.5)):
            chosen.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, squared(self.entries, self.entries[chosen[-1:]])[:, 0])
        if not nearest.any():  # all entries equal a split point
            return
        self.splits = np.array(chosen)
        distances = np.sqrt(squared(self.entries, self.entries[self.splits]))
        below = distances.argmin(axis=1)
        below[self.splits] = -1
        self.low, self.high = np.zeros((2, len(chosen), len(chosen)))
        for child in range(len(chosen)):
            members = np.flatnonzero(below == child)
            self.children.append(EntryTree(self.entries[members], self.numbers[members]) if len(members) else None)
            if len(members):
                self.low[:, child] = distances[members].min(axis=0)
                self.high[:, child] = distances[members].max(axis=0)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the entry nearest to each part."""
        number = np.full(len(parts), np.iinfo(np.int64).max)
        distance = np.full(len(parts), np.iinfo(np.int64).max)
        self._search(parts, np.arange(len(parts)), number, distance)
        return number, distance

    def _search(self, parts: np.ndarray, rows: np.ndarray, number: np.ndarray, distance: np.ndarray) -> None:
        to_splits = squared(parts[rows], self.entries[self.splits])
        for i, split in enumerate(self.numbers[self.splits]):
            new, old = to_splits[:, i], distance[rows]
            better = (new < old) | ((new == old) & (split < number[rows]))
            distance[rows[better]], number[rows[better]] = new[better], split
        split_distance = np.sqrt(to_splits)
        for i, child in enumerate(self.children):
            if child is None:
                continue
            reach = np.sqrt(distance[rows])[:, None]  # nearer ones may have been found below an earlier split point
            slack = _ROUNDING * (split_distance + reach + self.high[:, i])
            possible = ((split_distance - reach <= self.high[:, i] + slack)
                        & (split_distance + reach >= self.low[:, i] - slack)).all(axis=1)
            if possible.any():
                child._search(parts, rows[possible], number, distance)


def whole_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                  label: str = "label") -> DataFrame:
    """Identifier, label and integer components of each usable vector.

    A vector is left out if it is null or empty, or if a component is null, not
    finite or beyond ``LARGEST``.
    """
    fits = F.forall(embedding, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False)))  # NaN is the largest number
    return vectors.where((F.size(embedding) > 0) & fits).select(
        F.col(vec_id).alias("vec_id"), F.col(label).alias("label"),
        F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("vector"))


def _cut(batch: pa.RecordBatch, parts: int) -> list[np.ndarray]:
    """The parts of a batch's vectors, as equal in length as can be."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return np.array_split(values.reshape(batch.num_rows, -1), parts, axis=1)


def _entry_sums(vectors: DataFrame, books: list[np.ndarray]) -> dict[tuple[int, int], tuple[int, list[int]]]:
    """Count and componentwise sum of the parts nearest to each entry, by part and entry."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        counts = [np.zeros(len(book), np.int64) for book in books]
        sums = [np.zeros(book.shape, np.int64) for book in books]
        for batch in batches:
            for i, parts in enumerate(_cut(batch, len(books)) if batch.num_rows else ()):
                number, _ = trees[i].nearest(parts)
                np.add.at(sums[i], number, parts)
                counts[i] += np.bincount(number, minlength=len(books[i]))
        rows = [(i, j, int(n), sums[i][j].tolist()) for i, c in enumerate(counts) for j, n in enumerate(c) if n]
        yield pa.RecordBatch.from_pylist([dict(zip(("part", "entry", "n", "sums"), r)) for r in rows], schema=pa.schema(
            {"part": pa.int32(), "entry": pa.int32(), "n": pa.int64(), "sums": pa.list_(pa.int64())}))

    wide = "decimal(38,0)"
    partial = vectors.select("vector").mapInArrow(task, "part int, entry int, n long, sums array<long>")
    totals = (partial.select("part", "entry", "n", F.posexplode("sums").alias("at", "x"))
              .groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum(F.col("x").cast(wide)).alias("x")))
    out: dict[tuple[int, int], tuple[int, list[int]]] = {}
    for row in totals.orderBy("part", "entry", "at").collect():  # a number for each component of the codebooks
        out.setdefault((row["part"], row["entry"]), (row["n"], []))[1].append(int(row["x"]))
    return out


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> list[np.ndarray]:
    """A codebook for each part, learnt from all of :func:`whole_vectors`.

    They start as the parts of the vectors with the smallest identifiers.  Each
    round replaces every entry by the mean of the parts nearest to it, rounded
    down; one that is nearest to none stays.  With fewer vectors than entries,
    codebooks are that much shorter.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries, so that a number fits in a byte")
    first = np.array([r["vector"] for r in vectors.orderBy("vec_id", "vector").limit(entries).collect()], np.int64)
    if not len(first):
        return []
    books = np.array_split(first, parts, axis=1)
    for _ in range(rounds):
        books = [book.copy() for book in books]
        for (part, entry), (n, sums) in _entry_sums(vectors, books).items():
            books[part][entry] = [x // n for x in sums]
    return books


def encode(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Code and squared error of each of :func:`whole_vectors`: vec_id, label, code (two hex digits a part), error."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(book) for book in books]
        for batch in batches:
            if not batch.num_rows:
                continue
            found = [tree.nearest(parts) for tree, parts in zip(trees, _cut(batch, len(books)))]
            digits = np.stack([number for number, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            width = 2 * len(books)
            codes = [digits[i:i + width] for i in range(0, len(digits), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()),
                 pa.array(sum(distance for _, distance in found))], ["vec_id", "label", "code", "error"])

    kinds = dict(vectors.dtypes)
    return vectors.mapInArrow(task, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def decode(codes: DataFrame, books: list[np.ndarray], code: str = "code") -> DataFrame:
    """Add ``decoded``, the vector that a code stands for, in the units of the original components."""
    entries = F.array(*(F.array(*(F.array(*(F.lit(int(x) / SCALE) for x in e)) for e in book)) for book in books))
    number = F.transform(F.sequence(F.lit(0), F.lit(len(books) - 1)), lambda i: F.conv(
        F.substring(F.col(code), i * 2 + 1, F.lit(2)), 16, 10).cast("int"))
    return codes.withColumn("decoded", F.flatten(F.zip_with(entries, number, lambda book, n: F.get(book, n))))


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def with_label_errors(encoded: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all vectors of the same label; those without one count together."""
    totals = encoded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return encoded.join(totals, F.col("label").eqNullSafe(F.col("_label"))).drop("_label")


def vector_codes(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                 parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Learn codebooks from all vectors and encode them: vec_id, code, error, label_error, codebooks_sha256.

    Unusable vectors (see :func:`whole_vectors`) and those whose length differs
    from that of the first usable one have no row.  Rows that repeat an
    identifier are vectors of their own.  An empty table gives no rows, and
    other columns are not read.
    """
    whole = stored(whole_vectors(vectors, vec_id, embedding, label), "vectors")
    first = whole.orderBy("vec_id", "vector").select(F.size("vector").alias("n")).limit(1).collect()
    if first:
        whole = whole.where(F.size("vector") == first[0]["n"])
    books = learn_codebooks(whole, parts, entries, rounds)
    encoded = stored(encode(whole, books), "vector-codes")
    return with_label_errors(encoded).select("vec_id", "code", "error", "label_error",
                                             F.lit(codebook_digest(books)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the embeddings table: 8 parts, 16 entries each, learnt in 6 rounds."""
    return vector_codes(table(spark, folder, "embeddings"))
