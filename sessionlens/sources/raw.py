"""Raw JSON Lines feeds as tables of text lines.

A lines table has one row per delivered line: ``line_id`` (unique delivery id), ``feed_file``,
``line_no`` (1-based within the file), ``received_at`` and ``line`` (the exact text).  Feeds
staged as Parquet already have that shape; :func:`read_jsonl_folder` builds it from a folder
of ``.jsonl`` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.columns import COLLECTIONS_FEED, PREDICTIONS_FEED
from sessionlens.staging import stage

LINE_COLUMNS = ("line_id", "feed_file", "line_no", "received_at", "line")


def read_jsonl_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the file ``path``, or of every file under it, with its file, 1-based line number and file time.

    A line ends at a line feed, a carriage return, or both in this order; a last line end starts no further line.  Files of any
    size are read in parallel: each of Spark's splits of a file is read by one task, its lines are counted, and the counts of the
    splits before it are added to the places of its lines.  The lines are stored once in between, so that both steps see the same
    splits.  ``received_at`` is the file's modification time and ``line_id`` a 64-bit hash of file and line number.
    """
    read = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("feed_file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),  # without gaps within a split, in the order of its lines
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )
    lines = stage(read, "lines")
    splits = lines.groupBy("feed_file", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("count"))
    before = F.sum("count").over(Window.partitionBy("feed_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    offsets = stage(splits.select("feed_file", "split", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("offset")), "line-offsets")
    numbered = lines.join(offsets, ["feed_file", "split"]).withColumn("line_no", F.col("place") + F.col("offset"))
    return numbered.select(F.xxhash64("feed_file", "line_no").alias("line_id"), "feed_file", "line_no", "received_at", "line")


def scan_raw_jsonl(collection_lines: DataFrame, prediction_lines: DataFrame) -> DataFrame:
    """Both feeds' lines in one table tagged with ``feed``; nothing is dropped or merged."""
    cols = ["line_id", "feed_file", "line_no", "line"]
    return collection_lines.select(F.lit(COLLECTIONS_FEED).alias("feed"), *cols).unionByName(
        prediction_lines.select(F.lit(PREDICTIONS_FEED).alias("feed"), *cols)
    )
