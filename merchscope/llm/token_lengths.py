"""Token counts of a corpus for every context limit, from one exact histogram.

Documents are counted by encoded length.  Running sums over that histogram
then answer, for each limit: how many documents fit, how many tokens are left
when longer documents are cut, and which quantile the limit is.  The histogram
has one row per distinct length, however many documents there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchscope.llm.bpe import count, encode
from merchscope.llm.tables import running_totals, stored, table

_BLOCK = 1024


def length_histogram(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """One row per encoded length with its number of documents; null texts count as length 0."""
    encoded = encode(docs.select(F.col(text).alias("text")), vocabulary=vocabulary)
    return encoded.groupBy(count().alias("n_tokens")).agg(F.count(F.lit(1)).alias("documents"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit.

    ``fitting`` documents and ``fitting_tokens`` are no longer than the limit,
    ``quantile`` is their share of all documents, ``truncated_total`` counts
    the tokens left when longer documents are cut at the limit, and
    ``suffix_tokens`` those of the documents at least that long.  An empty
    histogram gives no rows.
    """
    totals = {"shorter": F.col("documents"), "shorter_tokens": F.col("documents") * F.col("n_tokens")}
    sums = running_totals(histogram, [], F.floor(F.col("n_tokens") / _BLOCK), [F.col("n_tokens")], totals)
    whole = histogram.agg(F.sum("documents").alias("all_documents"),
                          F.sum(F.col("documents") * F.col("n_tokens")).alias("all_tokens"))
    own = F.col("documents") * F.col("n_tokens")
    longer = F.col("all_documents") - F.col("shorter") - F.col("documents")
    return sums.join(F.broadcast(whole)).select(  # ``whole`` is one row
        "n_tokens", "documents",
        (F.col("shorter") + F.col("documents")).alias("fitting"),
        (F.col("shorter_tokens") + own).alias("fitting_tokens"),
        ((F.col("shorter") + F.col("documents")) / F.col("all_documents")).alias("quantile"),
        (F.col("all_documents") - F.col("shorter")).alias("suffix_documents"),
        (F.col("all_tokens") - F.col("shorter_tokens")).alias("suffix_tokens"),
        (F.col("shorter_tokens") + own + longer * F.col("n_tokens")).alias("truncated_total"))


def truncated_total(limits: DataFrame, limit: int) -> DataFrame:
    """Tokens left when every document is cut at ``limit``, which need not be a length that occurs."""
    cut = F.coalesce(F.sum(F.when(F.col("n_tokens") <= limit, F.col("documents") * F.col("n_tokens"))
                           .otherwise(F.col("documents") * limit)), F.lit(0))
    return limits.agg(cut.alias("tokens"))


def quantile(limits: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents do not exceed; null without documents."""
    return limits.where(F.col("quantile") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Token statistics of the documents table for every context limit."""
    return context_limits(stored(length_histogram(table(spark, folder, "documents")), "token-lengths"))
