"""Stages of the corpus pipeline on rows with repeated and missing ids."""

from __future__ import annotations

import corpus_pipeline

LONG = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"other{i}" for i in range(60))


def test_similar_rows_with_shared_and_missing_ids(spark):
    rows = [(1, LONG), (1, LONG), (None, f"{LONG} more"), (2, OTHER), (2, LONG), (None, "alone among all")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = corpus_pipeline.drop_similar(spark, documents, "").collect()
    assert sorted(map(tuple, found), key=str) == [(1, LONG), (2, OTHER), (None, "alone among all")]


def test_benchmark_text_in_rows_with_shared_and_missing_ids(spark, tmp_path):
    spark.createDataFrame([(7, LONG)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents = spark.createDataFrame([(None, LONG), (None, OTHER), (1, LONG), (1, OTHER)], "doc_id long, text string")
    found = corpus_pipeline.drop_contaminated(spark, documents, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, OTHER), (None, OTHER)]
