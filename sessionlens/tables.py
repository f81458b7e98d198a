"""Loading the staged and raw tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BEHAVIOUR_EVENTS = "behaviour_events"
SCORE_RECORDS = "score_records"
COLLECTION_LINES = "collection_lines"
PREDICTION_LINES = "prediction_lines"
METRICS_PUBLISHED = "metrics_published"
METRICS_RERUN = "metrics_rerun"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections applied later reach the scan."""
    return spark.read.parquet(table_path(root, name))


def behaviour_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BEHAVIOUR_EVENTS)


def score_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SCORE_RECORDS)


def collection_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, COLLECTION_LINES)


def prediction_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PREDICTION_LINES)
