"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A staged table cuts the lineage: executors lost later cost a re-read, not a recomputation, and
rows that were numbered or sampled once stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.storage import file_system, scratch_folder

# Rows can hold whole blocks of texts, so Arrow takes few of them at a time; shuffle files go as soon as a write has ended.
_WHILE_WRITING = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new shared folder name, removed together with its content when the session's JVM ends."""
    path = scratch_folder(spark, purpose)
    system, hadoop_path = file_system(spark, path)
    system.mkdirs(hadoop_path)
    system.deleteOnExit(hadoop_path)
    return path


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return it as read back.

    The shuffle files of the write are removed as soon as it has ended.
    """
    spark = df.sparkSession
    path = f"{new_folder(spark, purpose)}/table"
    before = {name: spark.conf.get(name) for name in _WHILE_WRITING}
    for name, value in _WHILE_WRITING.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def discard(staged: DataFrame) -> None:
    """Remove the files of a table that ``stage`` returned, once nothing reads it any more."""
    spark = staged.sparkSession
    for folder in {name.rsplit("/", 1)[0] for name in staged.inputFiles()}:
        system, hadoop_path = file_system(spark, folder)
        system.delete(hadoop_path, True)
