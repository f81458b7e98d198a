"""The three steps as batch jobs over paths, and the run that chains them.

Step one flattens the raw feeds (quarantining bad lines) and exports the flat feeds by
profile; step two computes the session metrics and publishes them; step three runs the
data-quality reports.  Every output is written with overwrite semantics, and each completed step
is recorded with a fingerprint of the input, so a rerun replaces everything and a resumed run
skips only the steps that are complete for the same input.

Output layout under ``out_root``::

    flat/collections/        flat collections, JSON Lines, explicit nulls
    flat/predictions/        flat predictions, JSON Lines, explicit nulls
    quarantine/collections/  rejected lines with reason (Parquet)
    quarantine/predictions/
    labels/profile-id=<id>/       collections exported by profile (JSON Lines)
    predictions/profile-id=<id>/  predictions exported by profile (JSON Lines)
    aggregated/              session metrics, JSON Lines, NULL fields left out
    aggregated-single/       session metrics, exactly one JSON Lines file, explicit nulls
    aggregated-result/       session metrics, Parquet
    quality-report/          the four quality reports in one table (Parquet)
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sessionlens.columns import COLLECTIONS_FEED, PREDICTIONS_FEED
from sessionlens.operators import ingest
from sessionlens.operators.metrics import session_metrics
from sessionlens.operators.quality import quality_report, register_views
from sessionlens.sinks.files import (
    export_by_profile,
    export_inventory,
    read_profile_export,
    write_jsonl,
    write_parquet,
    write_single_jsonl,
)
from sessionlens.sources.flat import METRICS_SCHEMA
from sessionlens.staging import stage
from sessionlens.storage import path_exists

FLAT_DIR = "flat"
QUARANTINE_DIR = "quarantine"
COLLECTIONS_EXPORT = "labels"
PREDICTIONS_EXPORT = "predictions"
METRICS_JSON = "aggregated"
METRICS_SINGLE = "aggregated-single"
METRICS_PARQUET = "aggregated-result"
QUALITY_REPORT = "quality-report"

QUARANTINE_COLUMNS = ("feed", "line_id", "feed_file", "line_no", "received_at", "reason", "line")


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a job output at ``path`` was committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, _path(path, "_SUCCESS"))


# ---- step one ----------------------------------------------------------------------------

def flatten_job(
    spark: SparkSession,
    lines: DataFrame,
    feed: str,
    out_root: str,
    *,
    extra_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Judge every line of one feed, write the rejects to the quarantine table and the flat
    rows as JSON Lines with explicit nulls; return the flat feed as read back.

    The judged lines are kept (memory, then disk) for the two writes so the JSON check and
    the parse run once; a lost block is recomputed from the input.
    """
    classified = ingest.classify_lines(lines, feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
        write_parquet(rejects, _path(out_root, QUARANTINE_DIR, feed))
        if feed == COLLECTIONS_FEED:
            flat = ingest.flatten_collections(lines, extra_fields=extra_fields, classified=classified)
        else:
            flat = ingest.flatten_predictions(lines, extra_fields=extra_fields, classified=classified)
        flat_path = _path(out_root, FLAT_DIR, feed)
        write_jsonl(flat, flat_path, explicit_nulls=True)
        schema = flat.schema
    finally:
        classified.unpersist()
    return spark.read.schema(schema).json(flat_path)


def flatten_collections_job(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Step one for the collections feed; see :func:`flatten_job`."""
    return flatten_job(spark, lines, COLLECTIONS_FEED, out_root)


def flatten_predictions_job(spark: SparkSession, lines: DataFrame, out_root: str) -> DataFrame:
    """Step one for the predictions feed; see :func:`flatten_job`."""
    return flatten_job(spark, lines, PREDICTIONS_FEED, out_root)


def _of_same_profiles(exported: DataFrame, frame: DataFrame) -> DataFrame:
    """Exported rows of the profiles in ``frame``; folders of earlier exports stay but don't count."""
    mine = frame.select(F.col("profile_id").alias("mine")).distinct()
    return exported.join(mine, exported["profile_id"].eqNullSafe(F.col("mine")), "left_semi")


def profile_partition_export(
    spark: SparkSession,
    events: DataFrame,
    predictions: DataFrame,
    out_root: str,
    *,
    full_refresh: bool = False,
) -> DataFrame:
    """Export both flat feeds by profile and count what reads back per (feed, profile_id)."""
    exports = ((COLLECTIONS_FEED, events, COLLECTIONS_EXPORT), (PREDICTIONS_FEED, predictions, PREDICTIONS_EXPORT))
    counts = []
    for feed, frame, folder in exports:
        root = _path(out_root, folder)
        export_by_profile(frame, root, full_refresh=full_refresh)
        back = _of_same_profiles(read_profile_export(spark, root, frame.schema), frame)
        counts.append(
            back.groupBy("profile_id").agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(feed).alias("feed"), "profile_id", "row_count"
            )
        )
    return counts[0].unionByName(counts[1])


def profile_export_manifest(
    spark: SparkSession, events: DataFrame, predictions: DataFrame, out_root: str
) -> DataFrame:
    """Export both flat feeds by profile to roots that hold earlier exports, and list what that changed.

    One row per feed and folder: its profile (NULL for the folder that NULL and empty ids share), its data files, its rows before and
    now, and whether it was 'added', 'replaced' or 'kept'.  Files and rows are taken from the folders, before and after.
    """
    found = []
    for feed, frame, folder in ((COLLECTIONS_FEED, events, COLLECTIONS_EXPORT), (PREDICTIONS_FEED, predictions, PREDICTIONS_EXPORT)):
        root = _path(out_root, folder)
        before = stage(export_inventory(spark, root), "export-inventory")
        export_by_profile(frame, root)
        now = export_inventory(spark, root)
        both = now.join(before.select("folder", F.col("files").alias("old_files"), F.col("row_count").alias("old_rows")), "folder", "left")
        change = F.when(F.col("old_files").isNull(), "added").when(F.col("old_files") == F.col("files"), "kept").otherwise("replaced")
        found.append(both.select(
            F.lit(feed).alias("feed"), "profile_id", "files", F.coalesce("old_rows", F.lit(0)).alias("rows_before"), "row_count", change.alias("change")
        ))
    return found[0].unionByName(found[1])


def export_feed_by_profile(spark: SparkSession, frame: DataFrame, root: str) -> DataFrame:
    """Export one flat feed by profile under ``root``; rows read back per profile_id."""
    export_by_profile(frame, root)
    back = _of_same_profiles(read_profile_export(spark, root, frame.schema), frame)
    return back.groupBy("profile_id").agg(F.count(F.lit(1)).alias("row_count"))


# ---- step two ----------------------------------------------------------------------------

def publish_metrics(spark: SparkSession, metrics: DataFrame, out_root: str) -> DataFrame:
    """Write Parquet first, then both JSON outputs from the written Parquet, so the metrics
    are computed once; return the Parquet as read back."""
    parquet_path = _path(out_root, METRICS_PARQUET)
    write_parquet(metrics.select(*METRICS_SCHEMA.fieldNames()), parquet_path)
    published = spark.read.parquet(parquet_path)
    write_jsonl(published, _path(out_root, METRICS_JSON), explicit_nulls=False)
    write_single_jsonl(published, _path(out_root, METRICS_SINGLE))
    return spark.read.parquet(parquet_path)


def session_metrics_job(
    spark: SparkSession, events: DataFrame, predictions: DataFrame, out_root: str
) -> DataFrame:
    """Step two: session metrics of the flat feeds, published as Parquet and JSON Lines."""
    return publish_metrics(spark, session_metrics(events, predictions), out_root)


# ---- step three --------------------------------------------------------------------------

def quality_checks_job(
    spark: SparkSession, events: DataFrame, predictions: DataFrame, out_root: str
) -> DataFrame:
    """Step three: expose the feeds as SQL views, run the four reports, store them as one
    table and return it as read back.  Violations are reported, never raised."""
    register_views(events, predictions)
    report = quality_report(spark.table(COLLECTIONS_FEED), spark.table(PREDICTIONS_FEED))
    path = _path(out_root, QUALITY_REPORT)
    write_parquet(report, path)
    return spark.read.parquet(path)


# ---- the whole run -----------------------------------------------------------------------

def _fingerprint(collection_lines: DataFrame, prediction_lines: DataFrame) -> str:
    """Identifies the raw lines of a run by their number and an order-free sum of hashes."""
    parts = []
    for lines in (collection_lines, prediction_lines):
        total = F.sum(F.xxhash64("line_id", "feed_file", "line_no", "line").cast("decimal(38,0)"))
        parts += lines.agg(F.count("*"), total).first()
    return ":".join(map(str, parts))


STEPS = (f"flatten-{COLLECTIONS_FEED}", f"flatten-{PREDICTIONS_FEED}", "export", "metrics", "quality")


class _Steps:
    """Which steps are complete for the given input; a step's record also keeps its result's schema."""

    def __init__(self, spark: SparkSession, out_root: str, run: str, resume: bool) -> None:
        self.spark, self.root, self.run, self.resume = spark, _path(out_root, "_steps"), run, resume

    def finished(self, step: str) -> StructType | None:
        """The schema of a complete step's result.  If the step must run, its record and those of all later steps are voided first:
        from now on their outputs can be those of another input."""
        path = _path(self.root, step)
        if self.resume and is_complete(self.spark, path):
            record = self.spark.read.parquet(path).first()
            if record["run"] == self.run:
                return StructType.fromJson(json.loads(record["schema"]))
        for later in STEPS[STEPS.index(step) :]:
            if path_exists(self.spark, _path(self.root, later)):
                self._write(later, "", "")
        return None

    def _write(self, step: str, run: str, schema: str) -> None:
        row = self.spark.range(1).select(F.lit(run).alias("run"), F.lit(schema).alias("schema"))
        write_parquet(row, _path(self.root, step))

    def record(self, step: str, result: DataFrame) -> DataFrame:
        self._write(step, self.run, result.schema.json())
        return result


def end_to_end_run(
    spark: SparkSession,
    collection_lines: DataFrame,
    prediction_lines: DataFrame,
    out_root: str,
    *,
    resume: bool = False,
) -> DataFrame:
    """All three steps from the raw feeds; returns the session metrics as published.

    With ``resume`` a step that was completed for the very same input lines is not run again, so a
    run restarted after a stop continues where it ended; outputs of other input are rebuilt.
    Each step writes with overwrite, so neither way leaves a duplicate or a partial output.
    """
    steps = _Steps(spark, out_root, _fingerprint(collection_lines, prediction_lines), resume)
    flat = {}
    for feed, lines in ((COLLECTIONS_FEED, collection_lines), (PREDICTIONS_FEED, prediction_lines)):
        if schema := steps.finished(f"flatten-{feed}"):
            flat[feed] = spark.read.schema(schema).json(_path(out_root, FLAT_DIR, feed))
        else:
            flat[feed] = steps.record(f"flatten-{feed}", flatten_job(spark, lines, feed, out_root))
    events, predictions = flat[COLLECTIONS_FEED], flat[PREDICTIONS_FEED]
    if not steps.finished("export"):
        steps.record("export", profile_partition_export(spark, events, predictions, out_root))
    if steps.finished("metrics"):
        metrics = spark.read.parquet(_path(out_root, METRICS_PARQUET))
    else:
        metrics = steps.record("metrics", session_metrics_job(spark, events, predictions, out_root))
    if not steps.finished("quality"):
        steps.record("quality", quality_checks_job(spark, events, predictions, out_root))
    return metrics
