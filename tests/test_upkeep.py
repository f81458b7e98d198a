"""Erasing profiles, judging the quarantine again, and the manifest of a repeated export."""

from __future__ import annotations

import os

import pytest
from sessionlens.functions.jsonl import STRICT
from sessionlens.operators.metrics import session_metrics
from sessionlens.plans import by_folder, steps
from sessionlens.sinks import files
from tests import raw_oracle

PROFILE = by_folder.LARGEST_PROFILE


def _rows(frame):
    return [tuple(r) for r in frame.collect()]


def _belongs(line: str, feed: str) -> bool:
    if raw_oracle.reason(line, feed) is not None:
        return PROFILE in line
    value = raw_oracle.strict_load(line)
    parts = [value.get("metadata") or {}, value.get("prediction") or {} if feed == "predictions" else {}]
    if feed == "collections":
        parts += [e for entries in ((value.get("behaviour") or {}).get("mobile") or {}).values() for e in entries]
    return any(part.get("profile_id") == PROFILE for part in parts)


def test_quarantine_replay(spark, tables_dir):
    rejects = {(r.feed, r.line_id): r.reason for r in by_folder.ingest_rejects(spark, tables_dir).collect()}
    same = by_folder.ingest_quarantine_replay(spark, tables_dir, STRICT).collect()
    assert {(r.feed, r.line_id): r.new_reason for r in same} == rejects
    changed = by_folder.ingest_quarantine_replay(spark, tables_dir).collect()
    assert {(r.feed, r.line_id): r.old_reason for r in changed} == rejects
    assert all(r.accepted == (r.new_reason is None) for r in changed)
    assert {r.old_reason for r in changed if r.accepted} == {"malformed"}


def test_manifest_of_a_repeated_export(spark, tmp_path):
    schema, out = "profile_id string, n int", str(tmp_path)
    first = spark.createDataFrame([("a+b %/é", 1), ("a+b %/é", 2), ("kept", 3), (None, 4), ("", 5)], schema)
    second = spark.createDataFrame([("a+b %/é", 6), ("new", 7), ("", 8)], schema)
    steps.profile_partition_export(spark, first, first, out)
    found = steps.profile_export_manifest(spark, second, first.limit(0), out).collect()
    assert {(r.profile_id, r.rows_before, r.row_count, r.change) for r in found if r.feed == "collections"} == {
        ("a+b %/é", 2, 1, "replaced"), ("kept", 1, 1, "kept"), (None, 2, 1, "replaced"), ("new", 0, 1, "added"),
    }
    assert {(r.profile_id, r.change) for r in found if r.feed == "predictions"} == {("a+b %/é", "kept"), ("kept", "kept"), (None, "kept")}
    for row in found:
        folder = steps.COLLECTIONS_EXPORT if row.feed == "collections" else steps.PREDICTIONS_EXPORT
        assert row.files and all(os.path.isfile(f"{out}/{folder}/{name}") for name in row.files)
