"""Quality and toxicity of documents, judged by their text and by where they come from.

The text evidence is a logistic model over what occurs in a document: its words
and their beginnings, its runs of symbols, and coarse measures of its shape.
Only features that are clearly more frequent in labelled bad documents count.

The prior comes from the site, by hierarchical empirical Bayes.  The mean of
all documents is the prior for hosts, each host's mean for its paths, and both
are shrunk towards the level above by as much as hosts and paths resemble each
other.  A path with few documents is thus judged like its host, and a host with
few documents like the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from merchscope.llm.fingerprints import LOWER, BYTE_NAMES, Chunk, Spans, byte_class, mix, text_chunks
from merchscope.llm.tables import stored, table

#: Labelled documents that the text evidence is learned from, at most.
TRAINING_ROWS = 20_000
#: Standard errors by which a feature's log odds of being bad must exceed zero.
CLEAR = 3.0
#: Bytes of the word beginnings that are features beside the words themselves, to catch inflected forms.
BEGINNINGS = (5, 6, 7, 8, 9)
#: Passes over the sample in training, and the pull of all weights towards zero.
PASSES, RIDGE = 200, 0.1
#: Probability of being low-quality or toxic from which a document is rejected.
REJECT = 0.4
TARGETS = ("low_quality", "toxic")

_CHUNK = 256 << 10
_SPACE = byte_class(bytes(range(33)))
_WORD = byte_class(bytes(range(0x30, 0x3A)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))
_KIND = np.where(_SPACE, 0, np.where(_WORD, 1, 2)).astype(np.int8)


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The features of each text, repeats included, as pairs of text number and feature name."""
    chunk = Chunk(texts)
    data = LOWER[chunk.data]
    kind = _KIND[data]
    start = np.flatnonzero(np.diff(kind, prepend=-1))
    end = np.append(start[1:], len(data))
    real = kind[start] > 0
    start, end = start[real], end[real]
    spans = Spans(BYTE_NAMES[data])
    names = spans.names(start, end)
    text = np.searchsorted(chunk.ends, start)
    n = len(texts)
    word = kind[start] == 1
    size = np.maximum(np.bincount(text, minlength=n), 1)
    words = names[word]
    again = np.append(False, words[1:] == words[:-1])[: len(words)]
    length = np.floor(np.log2(size))
    shape = np.stack([np.ceil(8 * np.bincount(text[word], again, n) / size),  # words said twice in a row
                      np.ceil(8 * np.bincount(text[~word], minlength=n) / size),  # symbols
                      np.minimum(np.bincount(text, end - start, n) // size, 15),  # length of words
                      length])
    ids = mix((np.arange(4)[:, None] * 64 + shape + 1).astype(np.uint64))
    owners, features = [text, np.tile(np.arange(n), 4)], [names, ids.ravel()]
    for k in BEGINNINGS:
        longer = word & (end - start > k)
        owners.append(text[longer])
        features.append(spans.names(start[longer], start[longer] + k) + np.uint64(k))
    return np.concatenate(owners), np.concatenate(features).view(np.int64)


def _distinct(text: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs without repeats, sorted by text."""
    order = np.lexsort((feature, text))
    text, feature = text[order], feature[order]
    new = np.append(True, (text[1:] != text[:-1]) | (feature[1:] != feature[:-1]))[: len(text)]
    return text[new], feature[new]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, texts in text_chunks(batches, limit=_CHUNK):
        text, feature = _distinct(*_features(texts))
        names, at = np.unique(feature, return_inverse=True)
        labels = [np.array(piece.column(t).to_pylist(), np.float64)[text] for t in TARGETS]
        yield pa.RecordBatch.from_arrays(
            [pa.array(names), pa.array(np.bincount(at)),
             *(pa.array(np.bincount(at, x).astype(np.int64)) for x in labels)], ["feature", "n", *TARGETS])


def _fit(text: np.ndarray, feature: np.ndarray, width: int, bad: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic model over the features present, by accelerated gradient descent."""
    share = (bad.sum() + 0.5) / (len(bad) + 1)
    offset = math.log(share / (1 - share))
    weights, ahead = np.zeros(width), np.zeros(width)
    # a step that fits each feature's own frequency keeps rare ones from lagging behind
    step = 1 / (RIDGE + np.bincount(feature, minlength=width) * np.bincount(text).max() ** 0.5 / 4)
    for k in range(PASSES):
        miss = 1 / (1 + np.exp(-(np.bincount(text, ahead[feature], len(bad)) + offset))) - bad
        new = ahead - step * (np.bincount(feature, miss[text], width) + RIDGE * ahead)
        offset -= 4 * miss.mean()
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights, offset


class TextEvidence:
    """Log odds that a text's features give for each target."""

    def __init__(self, docs: DataFrame, labels: DataFrame):
        """Learn from labelled documents; labels has doc_id, quality (1 is good) and toxic (1 is toxic).

        Missing values count as good and not toxic.  Without labels, no feature
        counts and every document stays.
        """
        sample = (labels.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"))
                  .limit(TRAINING_ROWS)
                  .select("doc_id", (F.coalesce("quality", F.lit(1)) == 0).cast("long").alias("low_quality"),
                          (F.coalesce("toxic", F.lit(0)) == 1).cast("long").alias("toxic")))
        # at most TRAINING_ROWS rows of three numbers
        known = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                       .select("text", *TARGETS), "labelled-texts")
        counts = (known.mapInArrow(_count_features, "feature long, n long, low_quality long, toxic long")
                  .groupBy("feature").agg(*(F.sum(c).alias(c) for c in ("n", *TARGETS))).where("n >= 5"))
        total = known.agg(F.count(F.lit(1)), *(F.coalesce(F.sum(t), F.lit(0)) for t in TARGETS)).first()
        clear = F.lit(False)
        for bad, target in zip(total[1:], TARGETS):
            if 0 < bad < total[0]:
                share = bad / total[0]
                with_bad, with_good = F.col(target) + share, F.col("n") - F.col(target) + 1 - share
                odds = F.log(with_bad / (bad + 1)) - F.log(with_good / (total[0] - bad + 1))
                clear |= odds > CLEAR * F.sqrt(1 / with_bad + 1 / with_good)
                clear |= (F.col("n") == F.col(target)) & (F.col("n") * (1 - share) > CLEAR)
        # each occurs in five or more of the sampled documents, which bounds their number
        self.names = np.array(sorted(r[0] for r in counts.where(clear).select("feature").collect()), np.int64)
        self.odds = np.zeros((len(self.names) + 1, len(TARGETS)))
        self.offsets, self.rates = [0.0] * len(TARGETS), [(b + 0.5) / (total[0] + 10) for b in total[1:]]
        if not len(self.names):
            return
        rows = known.mapInArrow(self._present, "features binary, low_quality long, toxic long").collect()
        present = [np.frombuffer(r[0], np.int32) for r in rows]
        text, feature = np.repeat(np.arange(len(rows)), [len(p) for p in present]), np.concatenate(present)
        for i in range(len(TARGETS)):
            bad = np.array([r[i + 1] for r in rows], np.float64)
            if 0 < bad.sum() < len(bad):
                self.odds[:-1, i], offset = _fit(text, feature, len(self.names), bad)
                self.offsets[i] = offset - math.log(self.rates[i] / (1 - self.rates[i]))

    def _known(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        text, feature = _features(texts)
        if not len(self.names):
            return text[:0], feature[:0]
        low = np.zeros(1 << 16, bool)  # most features are told apart by their last bits
        low[self.names & 0xFFFF] = True
        likely = low[feature & 0xFFFF]
        text, feature = text[likely], feature[likely]
        at = np.minimum(np.searchsorted(self.names, feature), len(self.names) - 1)
        found = self.names[at] == feature
        return _distinct(text[found], at[found])

    def _present(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in text_chunks(batches, limit=_CHUNK):
            text, at = self._known(texts)
            parts = np.split(at.astype(np.int32), np.searchsorted(text, np.arange(1, len(texts))))
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes() for p in parts], pa.binary()),
                                              *(piece.column(t) for t in TARGETS)], ["features", *TARGETS])

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in text_chunks(batches, limit=_CHUNK):
            text, at = self._known(texts)
            scores = [pa.array(np.bincount(text, self.odds[at, i], len(texts)) + self.offsets[i])
                      for i in range(len(TARGETS))]
            carried = [c for c in piece.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([piece.column(c) for c in carried] + scores, [*carried, *TARGETS])

    def score_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """As ``score``, for batches whose column row holds the text among all other columns."""
        texts = (pa.RecordBatch.from_arrays([b.column("row").field("text"), *b.columns], ["text", *b.schema.names])
                 for b in batches)
        return self.score(texts)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _chance(evidence: Column, prior: Column) -> Column:
    return 1 / (1 + F.exp(-(evidence + _logit(prior))))


def _strength(sites: DataFrame, target: str, mean: Column) -> float:
    """How many documents the level above is worth: from the spread of site means beyond chance."""
    n, p = F.col("n"), F.col(target) / F.col("n")
    row = sites.where("n > 1").agg(F.sum(n * (p - mean) ** 2), F.sum(mean * (1 - mean)),
                                   F.sum(n), F.sum(n * mean * (1 - mean))).first()
    if not row[2] or not row[3]:
        return 100.0
    spread = max((row[0] - row[1]) / row[2], 0.0)
    return min(max(row[3] / row[2] / spread - 1, 1.0), 1e6) if spread > 0 else 1e6


def site_priors(scores: DataFrame, rates: list[float]) -> DataFrame:
    """For each host and path, the shrunken share of documents that are bad, by target."""
    chance = [_chance(F.col(t), F.lit(min(max(r, 1e-4), 1 - 1e-4))).alias(t) for t, r in zip(TARGETS, rates)]
    sums = [F.sum(t).alias(t) for t in TARGETS]
    paths = stored(scores.select("host", "path", *chance).groupBy("host", "path")
                   .agg(F.count(F.lit(1)).alias("n"), *sums), "paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), *sums)
    whole = hosts.agg(F.sum("n"), *(F.sum(t) for t in TARGETS)).first()
    for i, t in enumerate(TARGETS):
        mean = F.lit((whole[i + 1] or 0.0) / (whole[0] or 1))
        m = _strength(hosts, t, mean)
        hosts = hosts.withColumn(f"host_{t}", (F.col(t) + m * mean) / (F.col("n") + m))
    above = hosts.select(F.col("host").alias("_host"), *(f"host_{t}" for t in TARGETS))
    paths = paths.join(above, paths["host"].eqNullSafe(above["_host"])).drop("_host")
    for t in TARGETS:
        mean = F.col(f"host_{t}")
        m = _strength(paths, t, mean)
        prior = (F.col(t) + m * mean) / (F.col("n") + m)
        paths = paths.withColumn(f"prior_{t}", F.least(F.greatest(prior, F.lit(1e-4)), F.lit(1 - 1e-4)))
    return paths.select("host", "path", *(f"prior_{t}" for t in TARGETS))


def _decided(scores: DataFrame, priors: DataFrame) -> DataFrame:
    """Probabilities and decisions from scores and the priors of their sites; other columns stay."""
    priors = priors.withColumnsRenamed({"host": "_host", "path": "_path"})
    same = F.col("host").eqNullSafe(F.col("_host")) & F.col("path").eqNullSafe(F.col("_path"))
    judged = scores.join(priors, same, "left").select(
        *(c for c in scores.columns if c not in TARGETS),
        *(_chance(F.col(t), F.col(f"prior_{t}")).alias(f"p_{t}") for t in TARGETS))
    return judged.withColumn("kept", F.greatest(*(f"p_{t}" for t in TARGETS)) < REJECT)


def judge(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """One row per document: probabilities of low quality and of toxicity, and whether it stays.

    Null and empty texts have only the evidence of their shape.  A null host or
    path is a site of its own.  Repeated rows are judged alike, each by itself.
    """
    evidence = TextEvidence(docs, labels)
    sited = docs.select("doc_id", "text", F.col(host).cast("string").alias("host"),
                        F.col(path).cast("string").alias("path"))
    scores = stored(sited.mapInArrow(evidence.score, "doc_id long, host string, path string, "
                                     "low_quality double, toxic double"), "scores")
    return _decided(scores, site_priors(scores, evidence.rates))


def accepted(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns.

    Texts are scored twice, for the sites' priors and for the decisions, so
    that none is written or shuffled in between.
    """
    evidence = TextEvidence(docs, labels)
    site = F.col(host).cast("string").alias("host"), F.col(path).cast("string").alias("path")
    scores = docs.select("text", *site).mapInArrow(
        evidence.score, "host string, path string, low_quality double, toxic double")
    priors = site_priors(scores, evidence.rates)
    row = T.StructType([T.StructField("row", docs.schema)])
    for name, kind in (("host", "string"), ("path", "string"), *((t, "double") for t in TARGETS)):
        row = row.add(name, kind)
    rows = docs.select(F.struct("*").alias("row"), *site).mapInArrow(evidence.score_rows, row)
    return _decided(rows, priors).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the documents table, learning from the labels table."""
    return judge(table(spark, folder, "documents"), table(spark, folder, "labels"))
