"""Exact duplicates by merging runs of digests, built-in functions only.

Documents are dealt into runs.  Each run is reduced to one entry per digest,
holding the identifier that stays and the number of copies.  In each round,
groups of neighbouring runs merge into one, until a single run is left.  A text
shared by a third of all rows is thus reduced in every run before its entries
meet, and no task ever receives all of its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchscope.llm.tables import stored, table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Runs at the start, and how many of them merge into one in a round, both as powers of two.
RUNS, MERGED = 6, 3

_KEY = ["text_sha256", "text_bytes", "text_check"]


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and all else unchanged; null is empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)  # only ASCII, where lower() changes A-Z alone
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Identifier and digest of each text; length and a second hash verify the digest."""
    norm = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("_text"))
    return norm.select("doc_id", F.sha2("_text", 256).alias("text_sha256"),
                       F.octet_length("_text").alias("text_bytes"), F.xxhash64("_text").alias("text_check"))


def merged_runs(entries: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per digest with the identifier that stays and the group's size, by rounds of merging."""
    best = {"smallest": F.min, "largest": F.max}[keep]
    run = F.pmod(F.xxhash64("doc_id"), F.lit(1 << RUNS))
    level = (entries.groupBy(run.alias("run"), *_KEY)
             .agg(best("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    for _ in range(0, RUNS, MERGED):
        level = (level.groupBy(F.shiftright("run", MERGED).alias("run"), *_KEY)
                 .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return level.drop("run")


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document: which document of its group of equal texts stays, and the group's size.

    Null and empty texts are equal.  A null identifier stays only in a group
    that has no other.  Rows that repeat an identifier and its text count as
    members each and share one decision.  No other column is read.
    """
    entries = stored(digests(docs, doc_id, text), "digests")
    groups = merged_runs(entries, keep)
    return entries.join(groups, _KEY).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates in the documents table; the largest doc_id of equal texts stays."""
    return exact_groups(table(spark, folder, "documents"), keep="largest")
