"""Small inputs with results worked out by hand.  All lines and ids are made up for the tests."""

from __future__ import annotations

import json

import pytest

from sessionlens.columns import COLLECTIONS_FEED
from sessionlens.operators import ingest, profiles
from sessionlens.plans import steps

EVENTS = "profile_id string, session_id string, collection_id string, behaviour_type string"
PREDICTIONS = "profile_id string, session_id string, collection_id string, model_name string"


def _lines(spark, texts, first=1):
    rows = [(first + i, "collections/a.jsonl", i + 1, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id long, feed_file string, line_no long, line string").selectExpr(
        "line_id", "feed_file", "line_no", "timestamp_millis(1709600000000) AS received_at", "line"
    )


def _collection(timestamp="1709596800000", entry='"x": 1, "y": 2', profile="p"):
    ids = f'"profile_id": "{profile}", "session_id": "s-{profile}", "collection_id": "c"'
    return f'{{"metadata": {{{ids}, "timestamp": {timestamp}}}, "behaviour": {{"mobile": {{"swipe": [{{"timestamp": 1, {entry}}}]}}}}}}'


def test_long_chain_of_linked_profiles(spark):
    order = ["p000", *(f"p{i:03}" for i in range(149, 0, -1))]
    pairs = [(p, f"s{i + k}", "c", "swipe") for i, p in enumerate(order) for k in (0, 1)]
    events = spark.createDataFrame(pairs, EVENTS)
    found = profiles.profile_linkage_components(events, spark.createDataFrame([("alone", "x", "c", "m")], PREDICTIONS)).collect()
    assert {(r.component_id, r.component_size) for r in found if r.profile_id != "alone"} == {("p000", 150)}
    assert len(found) == 151


def test_extra_fields_keep_their_values(spark):
    entries = ['"ratio": 1.0', '"ratio": 2.0, "Device": "x"', '"big": 123456789012345678901234567890', '"n": 7']
    flat = ingest.flatten_collections(_lines(spark, [_collection(entry=e) for e in entries]))
    assert {r.ratio for r in flat.collect()} == {1.0, 2.0, None}
    assert {r.n for r in flat.collect()} == {7, None}
    assert {r["Device_2"] for r in flat.collect()} == {"x", None}
    assert flat.where("big is not null").count() == 1


@pytest.mark.parametrize("zone", ["America/New_York", "UTC"])
def test_timestamps(spark, zone):
    cases = {
        '"2024-03-05"': 1709596800, '"2024-03-05T01:00:00"': 1709600400, '"2024-03-05T01:00:00+01:00"': 1709596800,
        "1709596800000": 1709596800, "1709596800000000000": None, "-1709596800000000000": None, "1709596800000.0": None,
    }
    lines = _lines(spark, [_collection(timestamp=t) for t in cases])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = ingest.normalize_timestamps(lines).selectExpr("line_id", "unix_seconds(col_time) AS seconds").collect()
        late = ingest.late_collection_arrivals(lines, 0).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.seconds for r in sorted(found)] == list(cases.values())
    assert late == 1


def test_resumed_run_never_uses_outputs_of_other_input(spark, tmp_path):
    def predictions(profile):
        ids = {"profile_id": profile, "session_id": f"s-{profile}", "collection_id": "c"}
        return _lines(spark, [json.dumps({"metadata": ids, "prediction": {"model_name": "swipe_model", "score": 0.5, "confidence": 1.0}})])

    out = str(tmp_path / "out")
    steps.end_to_end_run(spark, _lines(spark, [_collection(profile="a")]), predictions("a"), out)
    second = _lines(spark, [_collection(profile="b")], first=50)
    steps.flatten_job(spark, second, COLLECTIONS_FEED, out)  # a second run that stopped after its first step
    metrics = steps.end_to_end_run(spark, second, predictions("b"), out, resume=True)
    assert [r.col_profile_id for r in metrics.collect()] == ["b"]
    again = steps.end_to_end_run(spark, second, predictions("b"), out, resume=True)
    assert again.collect() == metrics.collect()


def test_export_reports_only_its_own_profiles(spark, tmp_path):
    for profile in ("a", "b"):
        frame = spark.createDataFrame([(profile, "s", "c", "swipe")], EVENTS)
        report = steps.export_feed_by_profile(spark, frame, str(tmp_path / "export")).collect()
        assert [(r.profile_id, r.row_count) for r in report] == [(profile, 1)]


def test_numbers_stay_as_written(spark):
    fields = ["1.50", "1e-5", "1.0", "12", '"1.0"', "null"]
    lines = [f'{{"metadata": {{"session_id": "s", "n": {n}}}, "prediction": {{"model_name": "m", "n": {n}, "m": {n}}}}}' for n in fields]
    found = ingest.merge_precedence(_lines(spark, lines)).collect()
    assert [(r.metadata_value, r.merged_value) for r in sorted(found)] == [(n, n) for n in ("1.50", "1e-5", "1.0", "12", "1.0", None)]
    for texts, kind in ((lines[2:3], "double"), (lines[3:4], "bigint"), (lines[2:4], "double"), (lines[2:5], "mixed")):
        fields = ingest.discover_fields(_lines(spark, []), _lines(spark, texts)).where("field = 'm'").collect()
        assert [r.value_type for r in fields] == [kind]
