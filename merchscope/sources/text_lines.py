"""Message logs kept as text files, one message per line.

A log folder has a file for each stretch of a topic's partition, named
``TOPIC/PARTITION/NAME``.  A line's place is its file and its number there, from
1.  Spark may read a long file in blocks, in any order and by several tasks, so
lines are numbered within their block first, and then by the number of lines in
the blocks before it.  The numbers do not depend on how files are cut.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from merchscope.sources import messages as msg

#: Table of each input topic.
TABLES = {"buyOffer": "sales", "producer": "orders", "holding_cost_rate": "rates", "holding_cost": "holding_costs"}


def _placed(lines: DataFrame) -> DataFrame:
    file = F.regexp_extract("_metadata.file_path", "[^/]+/[^/]+/[^/]+$", 0)
    return lines.select(file.alias("file"), F.substring_index(file, "/", 1).alias("topic"), "value",
                        F.col("_metadata.file_block_start").alias("block"))


def read_text_log(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all files of a log folder, with their place in it.  Lines end with LF, CR LF or CR."""
    return _placed(spark.read.option("recursiveFileLookup", "true").text(folder))


def stream_text_log(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same as a stream, in which a file counts as complete when it appears."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _placed(reader.text(folder))


def numbered(lines: DataFrame) -> DataFrame:
    """Replace ``block`` and ``row`` of stored lines by ``line``, the number within the file.

    ``row`` must grow along the lines of a block without gaps.
    """
    blocks = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("row").alias("_first"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file", "block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    columns = [c for c in lines.columns if c not in ("file", "block", "row")]
    return lines.join(blocks, ["file", "block"]).select(
        "file", (F.col("_before") + F.col("row") - F.col("_first") + 1).alias("line"), *columns)


class TextLogIngest:
    """Decodes text logs into four typed tables and a quarantine, each row with its file and line.

    A batch overwrites what an earlier attempt of it has written, so a stream
    that is stopped and started again loses and repeats nothing.  A whole folder
    can be processed as one batch.
    """

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def _path(self, table: str, batch_id: int) -> str:
        return os.path.join(self.out_dir, table, f"batch_id={batch_id}")

    def process(self, lines: DataFrame, batch_id: int = 0) -> None:
        """Decode one batch.  Lines that are empty or only spaces and tabs hold no message but are counted."""
        rows = msg.classify(lines.withColumn("row", F.monotonically_increasing_id()))
        path = self._path("_decoded", batch_id)
        rows.select("file", "block", "row", "topic", "value", "reason", *msg.typed_columns()).write.mode("overwrite").parquet(path)
        decoded = numbered(lines.sparkSession.read.parquet(path)).where(~F.col("value").rlike(r"\A[ \t]*\z"))
        for topic, table in TABLES.items():
            fields = [name for name, _ in msg.INPUT_TOPICS[topic]]
            decoded.where((F.col("topic") == topic) & F.col("reason").isNull()).select("file", "line", *fields).write.mode(
                "overwrite").parquet(self._path(table, batch_id))
        decoded.where(F.col("reason").isNotNull()).select(
            "file", "line", "topic", F.col("value").alias("text"), "reason").write.mode("overwrite").parquet(
            self._path("quarantine", batch_id))

    def start(self, lines: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Start on a stream of lines; by default, drain what is available and stop."""
        writer = lines.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        return writer.trigger(**(trigger or {"availableNow": True})).start()

    def lines(self, spark: SparkSession) -> DataFrame:
        """Every message decoded so far: file, line, topic, reason (null if valid), merchant_id and timestamp."""
        own = "file string, line long, "
        bad = spark.read.schema(own + "topic string, reason string").parquet(os.path.join(self.out_dir, "quarantine"))
        out = bad.select("file", "line", "topic", "reason", F.lit(None).cast("string").alias("merchant_id"),
                         F.lit(None).cast("timestamp").alias("timestamp"))
        for topic, table in TABLES.items():
            valid = spark.read.schema(own + "merchant_id string, timestamp timestamp").parquet(os.path.join(self.out_dir, table))
            out = out.unionByName(valid.select("file", "line", F.lit(topic).alias("topic"), F.lit(None).cast("string")
                                               .alias("reason"), "merchant_id", "timestamp"))
        return out


def text_log_ingest_job(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Ingest a folder of text logs; returns :meth:`TextLogIngest.lines`."""
    job = TextLogIngest(out_dir)
    job.process(read_text_log(spark, folder))
    return job.lines(spark)
