"""Streaming jobs end where the batch jobs do, whatever the batch boundaries and restarts."""

from __future__ import annotations

import shutil

import pyspark.sql.functions as F
import pytest

from sessionlens import tables
from sessionlens.plans import by_folder
from tests.compare import assert_same_rows


def _split(spark, frame, folder, parts, order=None):
    """Write ``frame`` as ``parts`` Parquet files named in arrival order under ``folder``."""
    ordered = frame.orderBy(*order) if order else frame
    rows = ordered.collect()
    size = max(1, -(-len(rows) // parts))
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        spark.createDataFrame(chunk, frame.schema).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return [f"{folder}/part-{i:03d}" for i in range(parts)]


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(folder)


def _rows(frame):
    return [tuple(r) for r in frame.collect()]


@pytest.mark.parametrize("query", [
    "streaming_flatten_collections", "streaming_flatten_predictions", "streaming_quality_counters", "streaming_session_metrics", "streaming_reject_monitor",
])
def test_tables_stored_as_folders_are_streamed_whole(spark, data_dir, tmp_path, query):
    folder = f"{data_dir}/sf0.001"
    for name in (tables.BEHAVIOUR_EVENTS, tables.SCORE_RECORDS, tables.COLLECTION_LINES, tables.PREDICTION_LINES):
        tables.read_table(spark, folder, name).repartition(3).write.parquet(tables.table_path(str(tmp_path), name))
    run = getattr(by_folder, query)
    got, expected = run(spark, str(tmp_path)), run(spark, folder)
    assert_same_rows(got.columns, _rows(got), expected.columns, _rows(expected), rel=1e-9)
