"""Vectorised fingerprints of text, shared by the operators that look for repeats.

Texts are handled as chunks of UTF-8 bytes.  A *name* is a 64-bit fingerprint:
equal strings have equal names, and different ones differ but for a chance of
about 2**-64 a pair.  Everything here is NumPy over whole chunks, so no Python
loop runs per byte or word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: UTF-8 bytes a chunk holds at most, unless one text alone is longer.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of each value, so that near values get unrelated results."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_NAMES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def follow(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Names of the pairs (first, second)."""
    x = first * _STEP + second
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


def rolling(names: np.ndarray, length: int) -> np.ndarray:
    """Name of every run of ``length`` consecutive items, by doubling the length of named runs."""
    whole, n = names, 1
    while 2 * n <= length and len(whole) > n:
        whole = follow(whole[:-n], whole[n:])
        n *= 2
    rest = length - n
    if len(whole) <= rest:
        return whole[:0]
    return follow(whole[: len(whole) - rest], whole[rest:]) if rest else whole


def rolling_bytes(data: np.ndarray, length: int) -> np.ndarray:
    """Name of every run of ``length`` (8 or more) bytes; eight bytes are their own first name."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    whole = np.ndarray((len(data) - 7,), np.uint64, np.ascontiguousarray(data), strides=(1,)).copy()
    n = 8
    while 2 * n <= length:
        whole = follow(whole[:-n], whole[n:])
        n *= 2
    rest = length - n
    return follow(whole[: len(whole) - rest], whole[rest:]) if rest else mix(whole) if n == 8 else whole


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class Spans:
    """Names of stretches of any length over one sequence of item names."""

    def __init__(self, names: np.ndarray):
        power, self._inverse = _power_tables(len(names) + 1)
        self._sums = np.zeros(len(names) + 1, np.uint64)
        np.cumsum(names * power[: len(names)], out=self._sums[1:])

    def names(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        return mix(total + (ends - starts).astype(np.uint64) * _STEP)


def byte_class(members: bytes) -> np.ndarray:
    """Table over the 256 byte values: true for those in ``members``."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


#: Bytes of words that end only at ASCII white space.
SPACED_WORD = ~byte_class(b" \t\n\x0b\x0c\r")
#: Bytes of words made of digits, letters and all characters beyond ASCII (after lower-casing).
LETTER_WORD = byte_class(bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))
#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Chunk:
    """Some texts joined by spaces, with the place of each."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(lengths + 1) - 1
        self.starts = self.ends - lengths

    def words(self, members: np.ndarray, lower: bool = False) -> Words:
        return Words(self, LOWER[self.data] if lower else self.data, members)


class Words:
    """The words of a chunk: byte range and name of each, and each text's range of words."""

    def __init__(self, chunk: Chunk, data: np.ndarray, members: np.ndarray):
        edge = np.flatnonzero(np.diff(members[data], prepend=False))
        if len(edge) % 2:
            edge = np.append(edge, len(data))
        self.starts, self.ends = edge[::2], edge[1::2]
        self.names = Spans(BYTE_NAMES[data]).names(self.starts, self.ends)
        self.first = np.searchsorted(self.starts, chunk.starts)
        self.last = np.searchsorted(self.starts, chunk.ends)


def windows_inside(first: np.ndarray, last: np.ndarray, length: int, total: int) -> np.ndarray:
    """For each of ``total`` starts, whether ``length`` items from there lie in one range [first, last)."""
    step = np.zeros(total + 1, np.int64)
    fits = last - first >= length
    np.add.at(step, first[fits], 1)
    np.add.at(step, last[fits] - length + 1, -1)
    return np.cumsum(step[:total]) > 0


def text_chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches so that the texts of each piece take ``limit`` bytes or are a single text; null is empty."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(text).cast(pa.binary()).to_pylist()]
        start = size = 0
        for i, t in enumerate(texts):
            if i > start and size + len(t) > limit:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(t)
        if start < len(texts):
            yield batch.slice(start), texts[start:]


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as sorted ranges that neither overlap nor touch."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    return starts[new], reach[np.append(new[1:] - 1, len(reach) - 1)]
