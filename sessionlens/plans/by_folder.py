"""Every job as a function of (spark, folder): read the tables under the folder, run the job,
return its result as a DataFrame.

The folder holds the four tables as ``<name>.parquet``: the staged flat feeds
``behaviour_events`` and ``score_records`` and the raw feeds ``collection_lines`` and
``prediction_lines``.  Jobs that publish files write them to a fresh folder under the
session's checkpoint directory and return what reads back from there.
"""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from sessionlens import tables
from sessionlens.columns import COLLECTIONS_FEED, PREDICTIONS_FEED
from sessionlens.functions.jsonl import JsonRules
from sessionlens.operators import audits, ingest, metrics, profiles, quality, reports, sessions
from sessionlens.plans import erasure, incremental, steps
from sessionlens.sinks import files
from sessionlens.sources import raw
from sessionlens.sources.flat import EVENTS_SCHEMA, METRICS_SCHEMA
from sessionlens.staging import stage
from sessionlens.storage import scratch_folder
from sessionlens.streaming import jobs as streams

# Delay used by the late-arrival report when the caller gives none: one hour.
DEFAULT_LATE_DELAY_MS = 3_600_000
# The profile with the most rows in the staged feeds.
LARGEST_PROFILE = "usr_0c1d5e7a93b24f68"


def _events(spark: SparkSession, root: str) -> DataFrame:
    return tables.behaviour_events(spark, root)


def _predictions(spark: SparkSession, root: str) -> DataFrame:
    return tables.score_records(spark, root)


def _lines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tables.collection_lines(spark, root), tables.prediction_lines(spark, root)


# ---- session metrics ------------------------------------------------------------------------

def session_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.session_metrics(_events(spark, root), _predictions(spark, root))


def collections_per_session(spark: SparkSession, root: str) -> DataFrame:
    return metrics.collections_per_session(_events(spark, root))


def weighted_mean_score(spark: SparkSession, root: str) -> DataFrame:
    return metrics.weighted_mean_score(_events(spark, root), _predictions(spark, root))


def weighted_mean_scored_only(spark: SparkSession, root: str) -> DataFrame:
    return metrics.weighted_mean_score(_events(spark, root), _predictions(spark, root), scored_weights_only=True)


def mean_swipe_score(spark: SparkSession, root: str) -> DataFrame:
    return metrics.mean_model_score(_events(spark, root), _predictions(spark, root))


def failed_predictions(spark: SparkSession, root: str) -> DataFrame:
    return metrics.failed_predictions(_predictions(spark, root))


def failed_keystroke_count(spark: SparkSession, root: str) -> DataFrame:
    return metrics.failed_prediction_count(_events(spark, root), _predictions(spark, root))


def failed_keystroke_count_per_prediction(spark: SparkSession, root: str) -> DataFrame:
    return metrics.failed_prediction_count(_events(spark, root), _predictions(spark, root), unit="prediction")


def assemble_metrics(spark: SparkSession, root: str) -> DataFrame:
    ev, pr = _events(spark, root), _predictions(spark, root)
    return metrics.assemble_metrics(
        metrics.collections_per_session(ev),
        metrics.weighted_mean_score(ev, pr),
        metrics.mean_model_score(ev, pr),
        metrics.failed_prediction_count(ev, pr),
    )


def prefix_collection_columns(spark: SparkSession, root: str) -> DataFrame:
    return metrics.prefix_collection_columns(_events(spark, root))


def join_events_predictions(spark: SparkSession, root: str) -> DataFrame:
    return metrics.join_events_predictions(_events(spark, root), _predictions(spark, root))


def approx_collections_per_session(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_collections_per_session(_events(spark, root))


# ---- quality --------------------------------------------------------------------------------

def dq_missing_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_ids(_events(spark, root), _predictions(spark, root))


def dq_missing_ids_with_blank(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_ids(_events(spark, root), _predictions(spark, root), include_blank=True)


def session_profile_pairs(spark: SparkSession, root: str) -> DataFrame:
    return quality.session_profile_pairs(_events(spark, root), _predictions(spark, root))


def dq_session_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.session_conflicts(_events(spark, root), _predictions(spark, root))


def events_without_predictions(spark: SparkSession, root: str) -> DataFrame:
    return quality.events_without_predictions(_events(spark, root), _predictions(spark, root))


def predictions_without_events(spark: SparkSession, root: str) -> DataFrame:
    return quality.predictions_without_events(_events(spark, root), _predictions(spark, root))


def dq_orphan_sessions(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_sessions(_events(spark, root), _predictions(spark, root))


def dq_orphan_sessions_distinct(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_sessions(_events(spark, root), _predictions(spark, root), distinct=True, null_aware=False)


def dq_orphan_rows_ignoring_nulls(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_sessions(_events(spark, root), _predictions(spark, root), null_aware=False)


def dq_missing_categories(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_categories(_events(spark, root), _predictions(spark, root))


def sql_views(spark: SparkSession, root: str) -> DataFrame:
    quality.register_views(_events(spark, root), _predictions(spark, root))
    return quality.view_summary(spark)


def quality_checks_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "quality-checks")
    return steps.quality_checks_job(spark, _events(spark, root), _predictions(spark, root), out)


# ---- profiles -------------------------------------------------------------------------------

def all_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles.all_profiles(_events(spark, root), _predictions(spark, root))


def profile_slice(spark: SparkSession, root: str, profile_id: str = LARGEST_PROFILE) -> DataFrame:
    """One profile's behaviour rows; by default the largest profile of the staged feeds."""
    return profiles.profile_slice(_events(spark, root), profile_id)


def profile_partition_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiles.profile_partition_counts(_events(spark, root), _predictions(spark, root))


def profile_metrics_rollup(spark: SparkSession, root: str) -> DataFrame:
    return profiles.profile_metrics_rollup(_events(spark, root))


def top_profiles_by_events(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return profiles.top_profiles_by_events(_events(spark, root), k)


def profile_linkage_components(spark: SparkSession, root: str) -> DataFrame:
    return profiles.profile_linkage_components(_events(spark, root), _predictions(spark, root))


def export_collections_by_profile(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "export-collections")
    return steps.export_feed_by_profile(spark, _events(spark, root), f"{out}/{steps.COLLECTIONS_EXPORT}")


def export_predictions_by_profile(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "export-predictions")
    return steps.export_feed_by_profile(spark, _predictions(spark, root), f"{out}/{steps.PREDICTIONS_EXPORT}")


def profile_partition_export(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "profile-export")
    return steps.profile_partition_export(spark, _events(spark, root), _predictions(spark, root), out)


# ---- monitoring reports ---------------------------------------------------------------------

def model_score_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.model_score_summary(_predictions(spark, root))


def behaviour_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.behaviour_type_counts(_events(spark, root))


def collection_event_span(spark: SparkSession, root: str) -> DataFrame:
    return reports.collection_event_span(_events(spark, root))


def predictions_without_collection(spark: SparkSession, root: str) -> DataFrame:
    return reports.predictions_without_collection(_events(spark, root), _predictions(spark, root))


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.duplicate_row_report(
        {tables.BEHAVIOUR_EVENTS: _events(spark, root), tables.SCORE_RECORDS: _predictions(spark, root)}
    )


def session_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.session_coverage_report(_events(spark, root), _predictions(spark, root))


def approx_score_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_score_quantiles(_predictions(spark, root))


def session_metrics_drift(spark: SparkSession, root: str) -> DataFrame:
    return audits.metrics_drift(*(tables.read_table(spark, root, t) for t in (tables.METRICS_PUBLISHED, tables.METRICS_RERUN)))


def rescoring_worklist(spark: SparkSession, root: str) -> DataFrame:
    return audits.rescoring_worklist(_events(spark, root), _predictions(spark, root))


def metrics_join_gaps(spark: SparkSession, root: str) -> DataFrame:
    return audits.join_gaps(_events(spark, root), _predictions(spark, root))


def profile_session_concurrency(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_concurrency(_events(spark, root))


def session_behaviour_rhythm(spark: SparkSession, root: str) -> DataFrame:
    return sessions.behaviour_rhythm(_events(spark, root))


def session_score_baseline(spark: SparkSession, root: str) -> DataFrame:
    return sessions.score_baseline(_events(spark, root), _predictions(spark, root))


# ---- raw feeds ------------------------------------------------------------------------------

def scan_raw_jsonl(spark: SparkSession, root: str) -> DataFrame:
    return raw.scan_raw_jsonl(*_lines(spark, root))


def parse_jsonl(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_jsonl(*_lines(spark, root))


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_rejects(*_lines(spark, root))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return ingest.reject_reason_counts(*_lines(spark, root))


def file_ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    return ingest.file_ingest_summary(*_lines(spark, root))


def flatten_collections(spark: SparkSession, root: str) -> DataFrame:
    return ingest.flatten_collections(tables.collection_lines(spark, root))


def flatten_predictions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.flatten_predictions(tables.prediction_lines(spark, root))


def explode_behaviour_types(spark: SparkSession, root: str) -> DataFrame:
    return ingest.explode_behaviour_types(tables.collection_lines(spark, root))


def merge_precedence(spark: SparkSession, root: str) -> DataFrame:
    return ingest.merge_precedence(tables.prediction_lines(spark, root))


def discover_fields(spark: SparkSession, root: str) -> DataFrame:
    return ingest.discover_fields(*_lines(spark, root))


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return ingest.normalize_timestamps(tables.collection_lines(spark, root))


def late_collection_arrivals(spark: SparkSession, root: str, delay_ms: int = DEFAULT_LATE_DELAY_MS) -> DataFrame:
    return ingest.late_collection_arrivals(tables.collection_lines(spark, root), delay_ms)


def dedupe_redelivered_lines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.dedupe_redelivered_lines(*_lines(spark, root))


def model_score_by_day(spark: SparkSession, root: str) -> DataFrame:
    return ingest.model_score_by_day(tables.prediction_lines(spark, root))


# ---- jobs and sinks -------------------------------------------------------------------------

def flatten_collections_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "flatten-collections")
    return steps.flatten_collections_job(spark, tables.collection_lines(spark, root), out)


def flatten_predictions_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "flatten-predictions")
    return steps.flatten_predictions_job(spark, tables.prediction_lines(spark, root), out)


def session_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "session-metrics")
    return steps.session_metrics_job(spark, _events(spark, root), _predictions(spark, root), out)


def end_to_end_run(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "end-to-end")
    return steps.end_to_end_run(spark, *_lines(spark, root), out)


def flat_jsonl_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Staged collections written as JSON Lines with explicit nulls and read back with
    inferred types (a column of integers reads back as BIGINT, of decimals as DOUBLE)."""
    out = scratch_folder(spark, "flat-roundtrip")
    events = _events(spark, root)
    files.write_jsonl(events, out, explicit_nulls=True)
    back = spark.read.json(out)
    return back.select(*[back[c].cast(events.schema[c].dataType).alias(c) for c in events.columns])


def _metrics_back(spark: SparkSession, root: str, write) -> DataFrame:
    out = scratch_folder(spark, "metrics-sink")
    write(session_metrics(spark, root), out)
    return spark.read.schema(METRICS_SCHEMA).json(out)


def metrics_json_sink(spark: SparkSession, root: str) -> DataFrame:
    return _metrics_back(spark, root, lambda m, out: files.write_jsonl(m, out, explicit_nulls=False))


def metrics_single_jsonl_sink(spark: SparkSession, root: str) -> DataFrame:
    # The one task that writes the file reads finished metrics, not the rows that they are made from.
    return _metrics_back(spark, root, lambda m, out: files.write_single_jsonl(stage(m, "session-metrics"), out))


def metrics_parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "metrics-parquet")
    files.write_parquet(session_metrics(spark, root), f"{out}/{steps.METRICS_PARQUET}")
    return spark.read.parquet(f"{out}/{steps.METRICS_PARQUET}")


def upsert_flat_collections(spark: SparkSession, root: str) -> DataFrame:
    """The staged feeds stored, then the raw collection feed merged in."""
    out = scratch_folder(spark, "upsert")
    incremental.start_tables(spark, out, _events(spark, root), _predictions(spark, root))
    collection_lines, prediction_lines = _lines(spark, root)
    return incremental.apply_delivery(spark, out, collection_lines, prediction_lines.limit(0)).read(incremental.EVENTS, EVENTS_SCHEMA)


def incremental_session_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics of the staged feeds stored, then both raw feeds applied as one delivery."""
    out = scratch_folder(spark, "incremental")
    incremental.start_tables(spark, out, _events(spark, root), _predictions(spark, root))
    return incremental.apply_delivery(spark, out, *_lines(spark, root)).read(incremental.METRICS, METRICS_SCHEMA)


def daily_delivery_job(spark: SparkSession, root: str) -> DataFrame:
    """The staged feeds stored and published, then both raw feeds applied as one delivery and all outputs renewed."""
    out = scratch_folder(spark, "delivery")
    stored, published = f"{out}/tables", f"{out}/published"
    incremental.start_tables(spark, stored, _events(spark, root), _predictions(spark, root))
    incremental.publish(spark, stored, published)
    return incremental.daily_delivery_job(spark, stored, published, *_lines(spark, root))


def profile_export_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Both staged feeds exported by profile, then the flattened raw feeds to the same roots."""
    out = scratch_folder(spark, "manifest")
    steps.profile_partition_export(spark, _events(spark, root), _predictions(spark, root), out)
    return steps.profile_export_manifest(spark, flatten_collections(spark, root), flatten_predictions(spark, root), out)


def _store_quarantine(spark: SparkSession, root: str, path: str) -> None:
    rejects = ingest.classify_both(*_lines(spark, root)).where("reason IS NOT NULL")
    files.write_parquet(rejects.select(*steps.QUARANTINE_COLUMNS), path)


def ingest_quarantine_replay(spark: SparkSession, root: str, rules: JsonRules = JsonRules(constants=True, repeated_keys=True)) -> DataFrame:
    """The rejected lines of both feeds stored, then judged under other rules; by default those of Python's json module."""
    path = scratch_folder(spark, "quarantine")
    _store_quarantine(spark, root, path)
    return ingest.replay_quarantine(spark.read.parquet(path), rules)


def erase_profile_job(spark: SparkSession, root: str, profile_ids: tuple[str, ...] = (LARGEST_PROFILE,)) -> DataFrame:
    """All tables, the metrics, the quarantine and both exports stored, then the profiles erased; by default the largest one."""
    out = scratch_folder(spark, "erasure")
    stores = erasure.Stores(*(f"{out}/{field.name}" for field in fields(erasure.Stores)))
    for name in (tables.BEHAVIOUR_EVENTS, tables.SCORE_RECORDS, tables.COLLECTION_LINES, tables.PREDICTION_LINES):
        files.write_parquet(tables.read_table(spark, root, name), getattr(stores, name))
    files.write_parquet(session_metrics(spark, root), stores.session_metrics)
    _store_quarantine(spark, root, stores.quarantine)
    steps.profile_partition_export(spark, _events(spark, root), _predictions(spark, root), stores.exports)
    return erasure.erase_profiles(spark, profile_ids, stores, f"{out}/journal")


# ---- streaming ------------------------------------------------------------------------------

def _table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table under ``root``, one file or a folder of files, read as a file stream; a first batch takes all that is there.

    File streams take single files only by a pattern, so the path is written as one.
    """
    path = tables.table_path(root, name)
    schema = tables.read_table(spark, root, name).schema
    return spark.readStream.schema(schema).parquet(path.removesuffix(".parquet") + "[.]parquet")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _stream_flatten(spark: SparkSession, root: str, name: str, feed: str) -> DataFrame:
    out = scratch_folder(spark, f"stream-{feed}")
    columns = ingest.FLAT_COLLECTION_TYPES if feed == COLLECTIONS_FEED else ingest.FLAT_PREDICTION_TYPES
    _run(streams.flatten_stream(_table_stream(spark, root, name), feed, out, f"{out}/_checkpoint"))
    back = streams.read_batches(spark, f"{out}/flat")
    return back.select(*columns, *(c for c in back.columns if c not in columns))


def streaming_flatten_collections(spark: SparkSession, root: str) -> DataFrame:
    return _stream_flatten(spark, root, tables.COLLECTION_LINES, COLLECTIONS_FEED)


def streaming_flatten_predictions(spark: SparkSession, root: str) -> DataFrame:
    return _stream_flatten(spark, root, tables.PREDICTION_LINES, PREDICTIONS_FEED)


def streaming_session_metrics(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "stream-metrics")
    ev = _table_stream(spark, root, tables.BEHAVIOUR_EVENTS)
    pr = _table_stream(spark, root, tables.SCORE_RECORDS)
    _run(streams.session_metrics_stream(ev, pr, out, f"{out}/_checkpoint"))
    return streams.read_stream_metrics(spark, out)


def streaming_reject_monitor(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "stream-rejects")
    cl = _table_stream(spark, root, tables.COLLECTION_LINES)
    pl = _table_stream(spark, root, tables.PREDICTION_LINES)
    _run(streams.reject_monitor_stream(cl, pl, f"{out}/counts", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/counts")


def streaming_quality_counters(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_folder(spark, "stream-quality")
    ev = _table_stream(spark, root, tables.BEHAVIOUR_EVENTS)
    pr = _table_stream(spark, root, tables.SCORE_RECORDS)
    _run(streams.quality_counter_stream(ev, pr, f"{out}/counts", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/counts")

