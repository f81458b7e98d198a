"""The raw-line ingest checked against the line-at-a-time rules of tests/raw_oracle.py."""

from __future__ import annotations

import datetime as dt

import pytest

from sessionlens import tables
from sessionlens.operators import ingest
from sessionlens.plans import by_folder
from tests import raw_oracle
from tests.compare import assert_same_rows

# Made-up raw lines covering every dirty case the feeds can deliver.
MADE_UP_COLLECTION_LINES = [
    "",
    "   \t ",
    '{"metadata":{"profile_id":"p1","session_id":"s1","collection_id":"c1","timestamp":1709251200000},'
    '"behaviour":{"mobile":{"swipe":[{"timestamp":1709251200100,"x":1,"y":2.5,"pressure":0.3}],'
    '"keystrokes":[{"timestamp":1709251200200,"key_hash":"ab"}]}}}',
    '{"metadata":{"profile_id":"p1","session_id":"s1","collection_id":"c1","timestamp":1709251200000}',
    "{'metadata': {}}",
    '{"metadata":{"timestamp":1}} trailing',
    '{"metadata":{"timestamp":1}}{"metadata":{"timestamp":2}}',
    "NaN",
    '{"metadata":{"timestamp":1},"metadata":{"timestamp":2}}',
    "null",
    "7",
    "[1,2]",
    '{"metadata":{"timestamp":1},"behaviour":null}',
    '{"metadata":{"timestamp":1},"behaviour":{"mobile":{"swipe":null}}}',
    '{"metadata":{"profile_id":"p2","session_id":"s2","collection_id":"c2"},"behaviour":{"mobile":{}}}',
    '{"behaviour":{"mobile":{"swipe":[{"x":1}]}}}',
    '{"metadata":{"profile_id":"p2","session_id":"s2","collection_id":"c2","timestamp":null},'
    '"behaviour":{"mobile":{"swipe":[],"click":[{}]}}}',
    '{"metadata":{"profile_id":"P2 ","session_id":"s2","collection_id":"c3","timestamp":"2024-03-01T10:00:00Z",'
    '"device":"pixel"},"behaviour":{"mobile":{"click":[{"timestamp":5,"x":3,"y":4,"session_id":"other"}]},'
    '"desktop":{"click":[{"x":9}]}}}',
    '{"metadata":{"profile_id":"p3/é","session_id":"s3","collection_id":"c4","timestamp":1709251200},'
    '"behaviour":{"desktop":{"click":[{"x":1}]}}}',
    '{"metadata":{"profile_id":"p4","session_id":"s4","collection_id":"c5","timestamp":1},'
    '"behaviour":{"mobile":{"swipe":[{"x":"1.5"}]}}}',
    '{"metadata":{"profile_id":7,"session_id":"s4","collection_id":"c5","timestamp":1},"behaviour":{}}',
    '{"metadata":{"profile_id":"p5","session_id":"s5","collection_id":"c6","timestamp":1},'
    '"behaviour":{"mobile":{"swipe":[1]}}}',
    '{"metadata":{"profile_id":"p5","session_id":"s5","collection_id":"c6","timestamp":1},'
    '"behaviour":{"mobile":{"swipe":{"x":1}}}}',
    '{"behaviour":{"mobile":{"Swipe":[{"x":1.0,"y":null}]}},"metadata":{"timestamp":"2024-03-01T10:00:00",'
    '"session_id":"s6","collection_id":null,"profile_id":""}}',
]

MADE_UP_PREDICTION_LINES = [
    "",
    "not json",
    '{"metadata":{"profile_id":"p1","session_id":"s1","collection_id":"c1"},'
    '"prediction":{"model_name":"swipe_model","score":0.5,"confidence":1}}',
    '{"metadata":{"profile_id":"p1","session_id":"s1","collection_id":"c1"},'
    '"prediction":{"model_name":"keystrokes_model","score":null,"confidence":0,"model_version":"v2"}}',
    '{"metadata":{"profile_id":"p1","session_id":"s1","collection_id":"c1"},'
    '"prediction":{"model_name":"keystroke_model","confidence":0.4,"session_id":"s9"}}',
    '{"metadata":{"profile_id":"p1","session_id":"s1","collection_id":"c1"}}',
    '{"metadata":{"profile_id":"p1","session_id":"s1"},"prediction":null}',
    '{"metadata":{"profile_id":"p1"},"prediction":{"model_name":"swipe_model","score":"0.5"}}',
    '{"metadata":{"profile_id":"p1"},"prediction":{"model_name":"swipe_model","score":NaN}}',
    '{"metadata":{"profile_id":null,"session_id":"s1"},"prediction":{"model_name":"Swipe_Model","score":1}}',
    "[]",
    "42",
    "null",
    '{"prediction":{"model_name":"swipe_model","score":0.25,"confidence":0.5}} {"x":1}',
]


def _lines_frame(spark, lines, prefix):
    base = dt.datetime(2024, 3, 1, 10, 0, 0)
    rows = [
        (i + 1, f"{prefix}/2024-03-01/10/batch-a.jsonl", i + 1, base + dt.timedelta(minutes=i), text)
        for i, text in enumerate(lines)
    ]
    return spark.createDataFrame(rows, "line_id bigint, feed_file string, line_no bigint, received_at timestamp_ntz, line string")


def _check_feed(spark, lines_df, feed):
    rows = lines_df.select("line_id", "line").collect()
    expected = [(r["line_id"], raw_oracle.reason(r["line"], feed)) for r in rows]
    got = ingest.classify_lines(lines_df, feed).select("line_id", "reason").collect()
    assert_same_rows(["line_id", "reason"], [tuple(r) for r in got], ["line_id", "reason"], expected)
    texts = [r["line"] for r in rows]
    if feed == "collections":
        flat = ingest.flatten_collections(lines_df, extra_fields={})
        exp = raw_oracle.flat_collections(texts)
        cols = list(raw_oracle.COLLECTION_COLUMNS)
    else:
        flat = ingest.flatten_predictions(lines_df, extra_fields={})
        exp = raw_oracle.flat_predictions(texts)
        cols = list(raw_oracle.PREDICTION_COLUMNS)
    assert_same_rows(flat.columns, [tuple(r) for r in flat.collect()], cols, exp)


def test_made_up_collection_lines(spark):
    _check_feed(spark, _lines_frame(spark, MADE_UP_COLLECTION_LINES, "collections"), "collections")


def test_made_up_prediction_lines(spark):
    _check_feed(spark, _lines_frame(spark, MADE_UP_PREDICTION_LINES, "predictions"), "predictions")


def test_made_up_reasons_are_the_expected_ones(spark):
    got = dict(
        ingest.classify_lines(_lines_frame(spark, MADE_UP_COLLECTION_LINES, "collections"), "collections")
        .select("line_id", "reason")
        .collect()
    )
    assert got[1] == "blank" and got[2] == "blank"
    assert got[3] is None
    assert [got[i] for i in (4, 5, 6, 7, 8, 9)] == ["malformed"] * 6
    assert got[10] == "bad_shape" and got[11] == "bad_shape" and got[12] == "bad_shape"
    assert got[15] == "missing_timestamp" and got[16] == "missing_timestamp"
    assert got[20] == "bad_shape" and got[21] == "bad_shape"


@pytest.mark.parametrize("feed", ["collections", "predictions"])
def test_table_lines_match_rules(spark, tables_dir, feed):
    if feed == "collections":
        lines = tables.collection_lines(spark, tables_dir)
    else:
        lines = tables.prediction_lines(spark, tables_dir)
    _check_feed(spark, lines, feed)


def test_accepted_plus_rejected_is_everything(spark, tables_dir):
    scan = by_folder.scan_raw_jsonl(spark, tables_dir).count()
    rejected = by_folder.ingest_rejects(spark, tables_dir).count()
    summary = by_folder.file_ingest_summary(spark, tables_dir)
    totals = summary.agg({"lines": "sum", "accepted": "sum", "rejected": "sum"}).collect()[0]
    assert totals["sum(lines)"] == scan
    assert totals["sum(rejected)"] == rejected
    assert totals["sum(accepted)"] + totals["sum(rejected)"] == scan


def test_parse_kinds(spark, tables_dir):
    rows = by_folder.parse_jsonl(spark, tables_dir).collect()
    lines = {
        ("collections", r["line_id"]): r["line"]
        for r in tables.collection_lines(spark, tables_dir).collect()
    }
    lines.update({("predictions", r["line_id"]): r["line"] for r in tables.prediction_lines(spark, tables_dir).collect()})
    kinds = {"dict": "object", "list": "array", "str": "string", "int": "number", "float": "number",
             "bool": "boolean", "NoneType": "null"}
    expected = []
    for key, text in lines.items():
        if raw_oracle.reason(text, "collections") in ("blank", "malformed"):
            continue
        expected.append((key[0], key[1], kinds[type(raw_oracle.strict_load(text)).__name__]))
    assert_same_rows(["feed", "line_id", "value_type"], [tuple(r) for r in rows], ["feed", "line_id", "value_type"], expected)
