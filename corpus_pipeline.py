"""Turns a table of documents into token ids for training, in five stages.

Each stage works on what the one before has kept.  Its result is written to the
cluster's shared folder, so a lost executor costs one stage at most.  The first
stage gives every row a key of its own, by which the next ones follow it, since
a doc_id can be missing or stand for several texts in a merged corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchscope.llm.bpe import count, encode_and_decode
from merchscope.llm.decontamination import without_passages
from merchscope.llm.exact_dedup import exact_groups
from merchscope.llm.near_dedup import near_groups
from merchscope.llm.quality import accepted
from merchscope.llm.tables import stored, table


def _kept(docs: DataFrame, decisions: DataFrame, row: str = "doc_id") -> DataFrame:
    """The documents that stay, by decisions whose column ``row`` is the row's key."""
    kept = decisions.where("kept").select(F.col(row).alias("row"))
    return docs.join(kept, "row", "left_semi").select(docs.columns)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are neither of low quality nor toxic, each with a key of its own."""
    return accepted(docs, table(spark, folder, "labels")).withColumn("row", F.monotonically_increasing_id())


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest doc_id."""
    both = docs.select(F.struct("doc_id", "row").alias("id"), "text")
    return _kept(docs, exact_groups(both, doc_id="id", keep="largest"), "doc_id.row")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return _kept(docs, near_groups(docs.select(F.col("row").alias("doc_id"), "text")))


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_passages(docs, table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether decoding them restores its text."""
    both = encode_and_decode(docs.select("doc_id", "source", "lang", "text")).select("*", "encoded.*")
    restored = F.col("decoded") == F.coalesce("text", F.lit(""))
    return both.select("doc_id", "source", "lang", count().alias("n_tokens"), "tokens", restored.alias("restored"))


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", distinct_documents),
    ("near dedup", dissimilar_documents),
    ("benchmark decontamination", clean_documents),
    ("bpe encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
