"""Raw lines judged by Spark expressions, compared with the line-at-a-time rules of tests/raw_oracle.py."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sessionlens.functions.strict_lines import with_verdicts
from sessionlens.plans import by_folder
from tests import raw_oracle

# Made-up texts at the edges of strict JSON: ends of values, second values, early brackets, numbers, white space, escapes.
EDGES = [
    '{"a":1} x', '{"a":1}{"b":2}', "1,2", "1],[2", "1,", ",1", "[1,]", '{"a":1,}', "NaN", '{"a":NaN}', "-Infinity", "{'a':1}", "[[[", '"abc',
    '{"a":1,"a":2}', '{"b":{"a":1,"a":2}}', '{"a":1,"A":2}', '{"a.b":1,"":2}', " \t\n", "\x0b", "\x0b1", "\x1f1", " 1", "﻿{}", "\n{}\r",
    "1", "-0", "01", "1.", ".5", "+1", "1e400", "1e5", '"\\ud800"', '"a\tb"', "tru", "nulll", "true", "[]//", "/*c*/1", '{"a":1}\x00',
]
METADATA = ["null", "[1]", "{}", '{"timestamp":null}', '{"timestamp":1,"x":"3"}', '{"timestamp":1,"x":1e400}', '{"timestamp":1,"x":true}', '{"timestamp":1,"session_id":3}',
            '{"timestamp":1,"score":123456789012345678901234567890123456789012345}', '{"timestamp":1,"key_hash":{}}', '{"timestamp":1,"Session_id":3}']
BEHAVIOUR = ["null", "[]", "{}", '{"mobile":null}', '{"mobile":3}', '{"mobile":{"s":null}}', '{"mobile":{"s":{}}}', '{"mobile":{"s":[1]}}', '{"mobile":{"s":[{},null]}}',
             '{"mobile":{"s":[{}],"t":[]}}', '{"mobile":{"s":[{"x":1},{"x":[1]}]}}', '{"desktop":{"s":3}}']
PREDICTION = ["null", "3", "{}", '{"score":"0.5"}', '{"score":0.5,"model_name":true}', '{"score":null,"confidence":1}']
LINES = [
    *EDGES,
    *(f'{{"metadata":{m}}}' for m in METADATA),
    *(f'{{"metadata":{{"timestamp":1}},"behaviour":{b}}}' for b in BEHAVIOUR),
    *(f'{{"metadata":{{"timestamp":1}},"prediction":{p}}}' for p in PREDICTION),
]


@pytest.mark.parametrize("feed", ["collections", "predictions"])
def test_verdicts_equal_the_rules(spark, feed):
    lines = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "line_id int, line string")
    found = {LINES[r.line_id]: r.reason for r in with_verdicts(lines, feed).select("line_id", "reason").collect()}
    assert found == {line: raw_oracle.reason(line, feed) for line in LINES}


def test_a_line_without_text_is_blank(spark):
    lines = spark.createDataFrame([(None,)], "line string")
    assert with_verdicts(lines, "collections").select("kind", "reason").first() == ("blank", "blank")


def test_values_are_kept_for_valid_lines_only(spark):
    lines = spark.createDataFrame([('{"a":[1,"x"]}',), ("1 2",)], "line string")
    assert [r[0] for r in with_verdicts(lines, "predictions").select(F.to_json("_value")).collect()] == ['{"a":[1,"x"]}', None]


@pytest.mark.parametrize("query", ["ingest_rejects", "parse_jsonl", "flatten_collections", "flatten_predictions", "discover_fields"])
def test_raw_lines_are_judged_without_python_workers(spark, data_dir, query):
    plan = getattr(by_folder, query)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
