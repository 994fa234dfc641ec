"""Byte-pair encoding and decoding of whole texts.

Each distinct word is encoded once per task: a greedy longest match proposes
its tokens, every adjacent pair of proposed tokens is checked in bulk against
the merge rules, and only words with a failing pair are merged step by step.
A split into tokens is what merging yields exactly when no merge rule would
have joined two tokens across their border, which makes the pair check exact.

Token ids travel as packed binary, four little-endian bytes an id: the form in
which training jobs read token files.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchscope.llm.tables import table

VOCABULARY = "byte_bpe_50k.json"

_WORD = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Blocks whose characters all Unicode versions in use class alike; texts with others are split by the tokenizer file.
_SETTLED = regex.compile("[\\x00-՗ऀ-௿‐-⁯₠-₿　-鿿"
                         "가-힣＀-￯\U0001f300-\U0001f64f]*")
#: The same split for texts of common Latin characters only, where the faster standard module agrees on every class.
_PLAIN = re.compile("[\\t\\n\\r -~\\xa0-\\xb1\\xb4-\\xb8\\xba\\xbb\\xbf-\\u024f]*")
_PLAIN_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Words a task remembers; beyond that, those not met lately are forgotten.
_CACHED_WORDS = 150_000
#: Bytes by which tokens are looked up before their whole length is tried.
_PREFIX = 4
_CHUNK_CHARS = 1 << 18


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encoder and decoder for one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        raw = {t: bytes(letters[c] for c in t) for t in spec["model"]["vocab"]}
        self.ids = {raw[t]: i for t, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*self.ids.values(), *self.special.values()])
        self.bytes = [b""] * size
        for b, i in self.ids.items():
            self.bytes[i] = b
        for s, i in self.special.items():
            self.bytes[i] = s.encode()
        self._splitter = None
        self._path = path
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None
        self._learn_merges([m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]], raw, size)
        lengths: dict[bytes, set[int]] = {}
        for b in self.ids:
            lengths.setdefault(b[:_PREFIX], set()).add(len(b))
        #: Lengths of the tokens that begin with the same few bytes, longest first.
        self._lengths = {start: sorted(n, reverse=True) for start, n in lengths.items()}
        self._words: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}

    def _learn_merges(self, merges: list[list[str]], raw: dict[str, bytes], size: int) -> None:
        self.rank: dict[tuple[int, int], int] = {}
        never = len(merges)
        #: Token that the rule of each rank makes.
        self.joined: list[int] = []
        left, right = np.full(size, -1), np.full(size, -1)
        made = np.full(size, never)
        for r, (a, b) in enumerate(merges):
            x, y = self.ids[raw[a]], self.ids[raw[b]]
            whole = self.ids[raw[a] + raw[b]]
            self.rank[x, y] = r
            self.joined.append(whole)
            left[whole], right[whole], made[whole] = x, y, r
        self._letters = [self.ids[bytes([b])] for b in range(256)]
        keys = np.array([a * size + b for a, b in self.rank], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], np.array(list(self.rank.values()))[order]
        self._size, self._never = size, never
        self._last = self._border_parts(right, made)
        self._first = self._border_parts(left, made)

    def _border_parts(self, part: np.ndarray, made: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token, the parts that lay at one of its borders while it grew, and the rank at which each ended."""
        now, until = np.arange(len(part)), np.full(len(part), self._never)
        parts, ends = [], []
        while (now >= 0).any():
            parts.append(now)
            ends.append(until)
            until = np.where(now >= 0, made[now], 0)
            now = np.where(now >= 0, part[now], -1)
        return np.stack(parts, 1), np.stack(ends, 1)

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of adjacent tokens, whether merging their joined bytes keeps the border between them.

        A rule breaks the border if both its parts touch the border at the
        time of its rank.  Of equal rules the leftmost applies first, hence
        ``<`` on the left and ``<=`` on the right.
        """
        ok = np.ones(len(a), bool)
        left = np.arange(len(a))
        for x_all, x_ends in zip(self._last[0].T, self._last[1].T):
            left = left[(x_all[a[left]] >= 0) & ok[left]]
            at = left
            for y_all, y_ends in zip(self._first[0].T, self._first[1].T):
                at = at[(y_all[b[at]] >= 0) & ok[at]]
                if not len(at):
                    break
                key = x_all[a[at]] * self._size + y_all[b[at]]
                rule = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
                rank = self._ranks[rule]
                ok[at] = ~((self._keys[rule] == key) & (rank < x_ends[a[at]]) & (rank <= y_ends[b[at]]))
        return ok

    def propose(self, word: bytes) -> list[int]:
        """Tokens of a word by greedy longest match."""
        out, i, ids, lengths = [], 0, self.ids.get, self._lengths.get
        while start := word[i:i + _PREFIX]:
            token = None
            for size in lengths(start, ()):
                part = word[i:i + size]
                if len(part) == size and (token := ids(part)) is not None:
                    break
            while token is None:  # no token is as long as the prefix
                start = start[:-1]
                token, size = ids(start), len(start)
            out.append(token)
            i += size
        return out

    def merge(self, word: bytes) -> list[int]:
        """Tokens of a word by applying the merge rules in order of rank, leftmost first."""
        tokens = list(map(self._letters.__getitem__, word))
        return self._merge_short(tokens) if len(word) < 100 else self._merge_long(tokens)

    def _merge_short(self, tokens: list[int]) -> list[int]:
        """Finds each best rule by a look at all ranks, which is fastest for common words."""
        rank, never, joined = self.rank.get, self._never, self.joined
        ranks = list(map(rank, zip(tokens, tokens[1:]), repeat(never)))
        ranks.append(never)
        while (best := min(ranks)) < never:
            i = ranks.index(best)
            tokens[i] = token = joined[best]
            del tokens[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((tokens[i - 1], token), never)
            if i + 1 < len(tokens):
                ranks[i] = rank((token, tokens[i + 1]), never)
        return tokens

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Keeps the rules that apply in a queue, for words of any length."""
        after = [*range(1, len(tokens)), -1]
        before = [*range(-1, len(tokens) - 1)]
        queue = [(self.rank[p], i, p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in self.rank]
        heapq.heapify(queue)
        while queue:
            rank, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < 0 or (tokens[i], tokens[j]) != pair:
                continue
            tokens[i], tokens[j] = self.joined[rank], -1
            after[i], after[j] = after[j], -1
            if after[i] >= 0:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (p := (tokens[left], tokens[right])) in self.rank:
                    heapq.heappush(queue, (self.rank[p], left, p))
        return [t for t in tokens if t >= 0]

    def _learn_words(self, words: set[str]) -> None:
        words = list(words)
        raw = [w.encode() for w in words]
        tokens = [self.propose(w) for w in raw]
        flat = np.fromiter(chain.from_iterable(tokens), np.int64)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, tokens), np.int64))
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(flat[inner] * self._size + flat[inner + 1], return_inverse=True)
        fails = ~self.compatible(pairs // self._size, pairs % self._size)
        for i in np.unique(word[inner[fails[which]]]).tolist():
            tokens[i] = self.merge(raw[i])
        packed = np.fromiter(chain.from_iterable(tokens), "<u4").tobytes()
        ends = [4 * n for n in accumulate(map(len, tokens))]
        self._words.update((w, packed[a:b]) for w, a, b in zip(words, [0, *ends], ends))

    def _split(self, text: str) -> list[str]:
        """Words of a text; special tokens stay whole."""
        out = []
        for i, part in enumerate(self._special_split.split(text) if self._special_split else [text]):
            if i % 2:
                out.append(part)
            elif _PLAIN.fullmatch(part):
                out += _PLAIN_WORD.findall(part)
            elif _SETTLED.fullmatch(part):
                out += _WORD.findall(part)
            else:
                if self._splitter is None:
                    from tokenizers import Tokenizer
                    self._splitter = Tokenizer.from_file(self._path).pre_tokenizer
                out += [part[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(part)]
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        split = [self._split(t) for t in texts]
        if len(self._words) > _CACHED_WORDS:
            self._words, self._earlier = {}, self._words
        if new := set().union(*split) - self._words.keys():
            earlier = self._earlier
            self._words.update((w, earlier[w]) for w in new & earlier.keys())
            self._learn_words(new - earlier.keys() - self.special.keys())
            self._words.update((s, np.array([i], "<u4").tobytes()) for s, i in self.special.items())
        return [b"".join(map(self._words.__getitem__, words)) for words in split]

    def decode(self, packed: bytes) -> str:
        """Text of packed token ids; bytes that are no valid UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@cache
def codec(path: str) -> Codec:
    """The codec of a vocabulary file, loaded once per Python process."""
    return Codec(path)


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the default vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _chunks(column: pa.Array) -> Iterator[list[str]]:
    """Texts of a column, a few at a time; null is empty."""
    texts, size = [], 0
    for x in column:
        texts.append(x.as_py() or "")
        size += len(texts[-1])
        if size > _CHUNK_CHARS:
            yield texts
            texts, size = [], 0
    yield texts


def encode(df: DataFrame, text: str = "text", tokens: str = "tokens", vocabulary: str | None = None) -> DataFrame:
    """Add column ``tokens``: the packed token ids of column ``text``.

    A null or empty text has no tokens (empty binary).  An existing column of
    the same name is replaced; all others stay.
    """
    @F.arrow_udf("binary")
    def packed(column: pa.Array) -> pa.Array:
        c = codec(vocabulary or vocabulary_path())
        return pa.array([x for part in _chunks(column) for x in c.encode(part)], pa.binary())

    # declared nondeterministic so that no plan evaluates it twice when several columns use the ids
    return df.withColumn(tokens, packed.asNondeterministic()(F.col(text)))


def decode(df: DataFrame, tokens: str = "tokens", text: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """Add column ``text``: the text that the packed token ids in column ``tokens`` stand for; null ids give ''."""
    @F.arrow_udf("string")
    def unpacked(column: pa.Array) -> pa.Array:
        c = codec(vocabulary or vocabulary_path())
        return pa.array([c.decode(x.as_py() or b"") for x in column], pa.string())

    return df.withColumn(text, unpacked(F.col(tokens)))


def encode_and_decode(df: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Add column ``encoded``, a struct of the ``tokens`` and the text ``decoded`` from them.

    Gives what :func:`encode` and :func:`decode` give, in one pass: the tasks
    then need one Python worker each, not two with a vocabulary of their own.
    """
    @F.arrow_udf("tokens binary, decoded string")
    def both(column: pa.Array) -> pa.Array:
        c = codec(vocabulary or vocabulary_path())
        tokens = [x for part in _chunks(column) for x in c.encode(part)]
        return pa.StructArray.from_arrays(
            [pa.array(tokens, pa.binary()), pa.array(map(c.decode, tokens), pa.string())], ["tokens", "decoded"])

    return df.withColumn("encoded", both.asNondeterministic()(F.col(text)))


def count(tokens: str = "tokens"):
    """Number of ids in a packed column."""
    return (F.octet_length(tokens) / 4).cast("long")


def encoding_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and of the decoded text."""
    both = encode_and_decode(docs.select("doc_id", "text"), vocabulary=vocabulary).select("doc_id", "encoded.*")
    return both.select("doc_id", count().alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the documents table of a folder."""
    return encoding_digests(table(spark, folder, "documents"))
