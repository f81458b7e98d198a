"""No task gets a share of the work that grows faster than the tables."""

from __future__ import annotations

import glob
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sessionlens import tables
from sessionlens.plans import by_folder
from sessionlens.sinks import files


def _plan(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def test_tiny_profiles_are_exported_by_all_tasks(spark, tmp_path):
    # Made-up ids: 300 that stand together in their order have one row each, 300 others have 50.
    tiny = spark.range(300).select(F.format_string("a%03d", "id").alias("profile_id"), F.lit(0).alias("n"))
    others = spark.range(15_000).select(F.format_string("b%03d", F.col("id") % 300).alias("profile_id"), F.col("id").cast("int").alias("n"))
    files.export_by_profile(tiny.unionByName(others), str(tmp_path / "export"))
    folders = defaultdict(set)
    for path in glob.glob(f"{tmp_path}/export/profile-id=*/part-*"):
        folder, name = path.split("/")[-2:]
        folders[name.split("-")[1]].add(folder)
    assert len(set().union(*folders.values())) == 600
    assert max(map(len, folders.values())) < 200


@pytest.mark.parametrize("query", ["duplicate_row_report", "session_behaviour_rhythm"])
def test_rows_are_dealt_out_before_equal_ones_are_sought(spark, data_dir, query):
    # Below the last exchange of each branch stands what a task does with its own part of the input.
    for branch in _plan(getattr(by_folder, query)(spark, f"{data_dir}/sf0.001")).split("FileScan")[:-1]:
        assert "Aggregate" not in branch.rsplit("Exchange", 1)[1]


def test_the_task_that_writes_the_single_file_reads_finished_metrics(spark, data_dir, monkeypatch):
    plans, write = [], files.write_single_jsonl

    def noted(frame, path):
        plans.append(_plan(frame))
        write(frame, path)

    monkeypatch.setattr(files, "write_single_jsonl", noted)
    assert by_folder.metrics_single_jsonl_sink(spark, f"{data_dir}/sf0.001").count() > 0
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_new_exports_make_no_files_but_those_of_the_profiles(spark, tmp_path):
    # Made-up ids with every character that folder names escape.
    ids = ["plain", "a b", "ü+é", *(f"x{chr(c)}y" for c in range(1, 128)), "", None]
    rows = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "profile_id string, n int")
    root = tmp_path / "export"
    files.export_by_profile(rows, str(root))
    assert not [name for _, _, names in os.walk(root) for name in names if not name.startswith("part-")]
    folders = set(os.listdir(root))
    files.export_by_profile(rows, str(root))  # replaces the files that are there
    assert not [name for _, _, names in os.walk(root) for name in names if not name.startswith("part-")]
    assert {name for name in os.listdir(root) if name.startswith("profile-id=")} == folders
    files.export_by_profile(rows.where("n < 3"), str(root), full_refresh=True)
    back = files.read_profile_export(spark, str(root), rows.schema)
    assert sorted(map(tuple, back.collect())) == sorted(zip(ids[:3], range(3), strict=True))


def test_repeated_exports_put_new_files_in_the_place_of_old_ones(spark, tmp_path):
    schema, root = "profile_id string, n int", tmp_path / "export"
    rows = spark.createDataFrame([("split", n) for n in range(500)] + [("small", 500), ("kept", 501)], schema)
    by_spark = rows.withColumn("profile-id", F.col("profile_id")).repartition(3)
    by_spark.write.partitionBy("profile-id").json(str(root))  # these files have checksums
    for least in (0, 499, 0, 499):
        files.export_by_profile(rows.where(f"n between {least} and 500"), str(root))
        back = files.read_profile_export(spark, str(root), schema)
        assert sorted(r.n for r in back.collect()) == list(range(least, 502))
    assert len(list(root.glob("profile-id=small/part-*"))) == 2
    assert os.listdir(tmp_path) == ["export"]
