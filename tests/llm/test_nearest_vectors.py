"""Nearest neighbours against all inner products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sessionlens.llm import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def _found(rows, count=5):
    result = nearest_vectors.nearest_neighbours(rows, F.col("vec_id") % 4 == 0, count=count).collect()
    lists = {}
    for row in sorted(result):
        assert row.rank == len(lists.setdefault(row.query_id, [])) + 1
        lists[row.query_id].append((row.vec_id, row.score))
    return lists


def test_equals_all_products(spark, monkeypatch):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(400, 12)).astype(np.float32) * rng.choice([1e-3, 1, 50], (400, 1)).astype(np.float32)
    vectors[50:130] = vectors[50]
    vectors[200:230] = np.round(vectors[200:230])
    exact = vectors.astype(float)
    scores = (exact[:, None] * exact[None]).sum(axis=2)
    usable = np.flatnonzero(exact.any(axis=1))
    expected = {
        int(q): [(int(i), scores[q, i]) for i in sorted((i for i in usable if i != q), key=lambda i: (-scores[q, i], i))[:5]]
        for q in usable if q % 4 == 0
    }
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [(400, None, None), (404, [], ""), (408, [0.0] * 12, None), (412, [float("nan")] * 12, None), (416, [None, 1.0], None), (None, [9.0] * 12, None)]
    documents = spark.createDataFrame(rows + odd + rows[:30], SCHEMA).repartition(3)
    assert _found(documents) == expected
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", 90)  # several blocks of queries and candidates
    monkeypatch.setattr(nearest_vectors, "_TILE", (16, 32))
    assert _found(documents) == expected


def test_few_vectors_and_other_lengths(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [2.0, 1.0], ""), (3, [1.0, 1.0, 1.0], ""), (4, [5.0], "")], SCHEMA)
    assert _found(rows) == {0: [(1, 2.0)]}
    assert _found(rows.limit(0)) == {}
