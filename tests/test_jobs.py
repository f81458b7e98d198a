"""Jobs that publish files, incremental merges, approximate reports and profile linkage."""

from __future__ import annotations

import math
import os
from collections import Counter

import pyspark.sql.functions as F
import pytest

from sessionlens import tables
from sessionlens.columns import COLLECTIONS_FEED
from sessionlens.operators import ingest, metrics, profiles, reports
from sessionlens.plans import by_folder, steps
from sessionlens.sinks import files
from tests.compare import assert_same_rows


def _rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_export_keeps_odd_ids_and_reruns_replace(spark, tmp_path):
    # Made-up rows with ids that are hard to use as folder names.
    ids = ["usr/a", "Usr_é", "", None, " usr_b", "007"]
    rows = [(pid, f"s{i}", f"c{i}", "swipe_model", 0.5, 1.0) for i, pid in enumerate(ids)] * 2
    frame = spark.createDataFrame(rows, "profile_id string, session_id string, collection_id string, "
                                        "model_name string, score double, confidence double")
    root = str(tmp_path / "predictions")
    got = steps.export_feed_by_profile(spark, frame, root)
    assert sorted(_rows(got), key=str) == sorted([(pid, 2) for pid in ids], key=str)
    # A rerun with one profile replaces that profile's folder and keeps the others.
    steps.export_feed_by_profile(spark, frame.where(F.col("profile_id") == "007").limit(1), root)
    back = files.read_profile_export(spark, root, frame.schema)
    counts = dict(Counter(r["profile_id"] for r in back.collect()))
    assert counts["007"] == 1 and counts["usr/a"] == 2
    folders = [d for d in os.listdir(root) if d.startswith("profile-id=")]
    assert len(folders) == 5


def test_profile_export_counts_match_inputs(spark, tables_dir):
    got = by_folder.export_collections_by_profile(spark, tables_dir)
    expected = tables.behaviour_events(spark, tables_dir).groupBy("profile_id").agg(F.count(F.lit(1)).alias("row_count"))
    assert_same_rows(got.columns, _rows(got), expected.columns, _rows(expected))


def test_jobs_rerun_leave_one_copy(spark, tables_dir, tmp_path):
    ev = tables.behaviour_events(spark, tables_dir)
    pr = tables.score_records(spark, tables_dir)
    out = str(tmp_path / "out")
    first = _rows(steps.session_metrics_job(spark, ev, pr, out))
    second = steps.session_metrics_job(spark, ev, pr, out)
    assert len(_rows(second)) == len(first)
    single = [f for f in os.listdir(f"{out}/{steps.METRICS_SINGLE}") if f.startswith("part-")]
    assert len(single) == 1
    with open(f"{out}/{steps.METRICS_SINGLE}/{single[0]}") as fh:
        first_line = fh.readline()
    assert '"mean_swipe_score":' in first_line and '"number_failed_keystroke_predictions":' in first_line


def test_end_to_end_equals_metrics_of_flattened_feeds(spark, tables_dir, tmp_path):
    cl, pl = tables.collection_lines(spark, tables_dir), tables.prediction_lines(spark, tables_dir)
    out = str(tmp_path / "run")
    got = steps.end_to_end_run(spark, cl, pl, out)
    ev = ingest.flatten_collections(cl, extra_fields={})
    pr = ingest.flatten_predictions(pl, extra_fields={})
    expected = metrics.session_metrics(ev, pr)
    assert_same_rows(got.columns, _rows(got), expected.columns, _rows(expected))
    resumed = steps.end_to_end_run(spark, cl, pl, out, resume=True)
    assert resumed.count() == expected.count()
    report = spark.read.parquet(f"{out}/{steps.QUALITY_REPORT}")
    assert report.where("test = 'missing_ids'").count() == 6


def test_resumed_run_ignores_outputs_of_other_input(spark, data_dir, tmp_path, monkeypatch):
    folders = [f"{data_dir}/{name}" for name in ("sf0.001", "odd")]
    first, second = ((tables.collection_lines(spark, f).where("line_id % 7 = 0"), tables.prediction_lines(spark, f)) for f in folders)
    out = str(tmp_path / "run")
    expected = _rows(steps.end_to_end_run(spark, *first, out))
    with monkeypatch.context() as patch:  # the other input's metrics are published, but not yet recorded
        record = steps._Steps.record
        patch.setattr(steps._Steps, "record", lambda self, step, result: 1 / 0 if step == "metrics" else record(self, step, result))
        with pytest.raises(ZeroDivisionError):
            steps.end_to_end_run(spark, *second, out, resume=True)
    got = steps.end_to_end_run(spark, *first, out, resume=True)
    assert_same_rows(got.columns, _rows(got), got.columns, expected)


def test_profile_without_rows_leaves_an_empty_export(spark, tmp_path):
    frame = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "profile_id string, n int")
    root = str(tmp_path / "export")
    files.export_by_profile(frame, root)
    files.refresh_profile_export(frame.where("n = 2"), frame.where("n < 3"), root)
    assert sorted(_rows(files.read_profile_export(spark, root, frame.schema)), key=str) == [("b", 2), (None, 3)]


def test_approx_distinct_within_bounds(spark, tables_dir):
    ev = tables.behaviour_events(spark, tables_dir)
    approx = {(r[0], r[1]): r[2] for r in reports.approx_collections_per_session(ev).collect()}
    exact = {(r[0], r[1]): r[2] for r in metrics.collections_per_session(ev).collect()}
    assert approx.keys() == exact.keys()
    errs = []
    for key, n in exact.items():
        est = approx[key]
        if n == 0:
            assert est == 0
            continue
        assert abs(est - n) <= max(0.25 * n, 1)
        errs.append(((est - n) / n) ** 2)
    assert math.sqrt(sum(errs) / max(len(errs), 1)) <= 0.05


def test_score_quantiles_within_rank_bound(spark, tables_dir):
    pr = tables.score_records(spark, tables_dir)
    scores = {}
    for r in pr.collect():
        s = r["score"]
        if s is not None and not math.isnan(s):
            scores.setdefault(r["model_name"], []).append(s)
    got = {r["model_name"]: r for r in reports.approx_score_quantiles(pr).collect()}
    assert got.keys() == scores.keys()
    for model, values in scores.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            est = got[model][col]
            assert est in values
            lo = values.index(est)
            hi = n - 1 - values[::-1].index(est)
            target = q * n
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi + 1 else n) <= 0.01 * n + 1


def test_linkage_components_match_union_find(spark, tables_dir):
    ev = tables.behaviour_events(spark, tables_dir)
    pr = tables.score_records(spark, tables_dir)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_session = {}
    for frame in (ev, pr):
        for r in frame.select("session_id", "profile_id").collect():
            if r["profile_id"] is None:
                continue
            parent.setdefault(r["profile_id"], r["profile_id"])
            if r["session_id"] is not None:
                by_session.setdefault(r["session_id"], set()).add(r["profile_id"])
    for members in by_session.values():
        first, *rest = sorted(members)
        for m in rest:
            a, b = find(first), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for p in parent:
        comps.setdefault(find(p), []).append(p)
    expected = []
    for members in comps.values():
        label = min(members)
        expected += [(p, label, len(members)) for p in members]
    got = profiles.profile_linkage_components(ev, pr)
    assert_same_rows(got.columns, _rows(got), ["profile_id", "component_id", "component_size"], expected)


def test_flat_roundtrip_is_exact(spark, tables_dir):
    got = by_folder.flat_jsonl_roundtrip(spark, tables_dir)
    expected = tables.behaviour_events(spark, tables_dir)
    assert_same_rows(got.columns, _rows(got), expected.columns, _rows(expected), rel=0.0)


def test_reject_reasons_cover_classification(spark, tables_dir):
    counts = {(r["feed"], r["reason"]): r["lines"] for r in by_folder.reject_reason_counts(spark, tables_dir).collect()}
    classified = ingest.classify_lines(tables.collection_lines(spark, tables_dir), COLLECTIONS_FEED)
    direct = Counter(r["reason"] for r in classified.where("reason IS NOT NULL").collect())
    assert {k[1]: v for k, v in counts.items() if k[0] == COLLECTIONS_FEED} == dict(direct)
