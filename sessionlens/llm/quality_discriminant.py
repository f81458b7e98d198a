"""Quality scores from a regularised quadratic discriminant over document statistics.

Each class, good and bad, is a normal density over transformed statistics of the text.  Its covariance is
shrunk towards a diagonal, factored once, and the score is the logistic of the difference of the two
log densities (Mahalanobis distance, volume and class share).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from sessionlens.llm.hashing import text_blocks, words_of

STATISTICS = (
    "log words", "word length", "distinct words", "repeated neighbours", "capitals", "digits", "symbols", "marks", "letters", "line ends",
)
_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "symbols": b"#*$%&|<>{}[]~^=_@\\+/",
    "marks": b"!?",
    "line ends": b"\n",
}


def _table(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_TABLES = {name: _table(characters) for name, characters in _CLASSES.items()}
_TABLES["letters"] = _table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))


def statistics_of(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; shares enter as logarithms, empty texts as no words."""
    parts = []
    for block in text_blocks(texts):
        words = words_of(block, fold_case=True)
        per_row = np.diff(words.offsets)
        row = np.repeat(np.arange(block.rows), per_row)
        n, size = np.maximum(per_row, 1), np.maximum(np.diff(block.offsets), 1)
        order = np.lexsort((words.hashes, row))
        new = np.ones(len(row), bool)
        new[1:] = (np.diff(row[order]) != 0) | (np.diff(words.hashes[order]) != 0)
        same = np.zeros(len(row), bool)
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1])

        def total(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            return sums[offsets[1:]] - sums[offsets[:-1]]

        shares = {
            "distinct words": np.bincount(row[order][new], minlength=block.rows) / n,
            "repeated neighbours": total(same, words.offsets) / n,
            **{name: total(table[block.bytes], block.offsets) / size for name, table in _TABLES.items()},
        }
        columns = {
            "log words": np.log1p(per_row),
            "word length": np.log1p(total(words.ends - words.starts, words.offsets) / n),
            **{name: np.log(share + 0.01) for name, share in shares.items()},
        }
        parts.append(np.column_stack([columns[name] for name in STATISTICS]))
    return np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))


def with_statistics(documents: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """``columns`` of every document and its ``statistics`` array, read from the whole text."""
    schema = documents.select(*columns).schema.add("statistics", ArrayType(DoubleType()))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = statistics_of(batch.column(len(columns)))
            offsets = np.arange(len(values) + 1, dtype=np.int32) * len(STATISTICS)
            arrays = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], arrays], names=[*columns, "statistics"])

    return documents.select(*columns, F.col(text)).mapInArrow(compute, schema)


@dataclass
class Discriminant:
    """For class 0 and 1: means, inverse Cholesky factors of the covariances, and constants of the log densities."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray
    sharpness: float

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        densities = [
            constant - 0.5 * (((statistics - mean) @ whitener.T) ** 2).sum(axis=1)
            for mean, whitener, constant in zip(self.means, self.whiteners, self.constants, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(self.sharpness * (densities[0] - densities[1]), -700, 700)))


def fit(labelled: DataFrame, label: str, shrinkage: float = 0.1, sharpness: float = 0.5) -> Discriminant:
    """Fit both densities to all rows of ``statistics`` whose ``label`` is 0 or 1, in one aggregation.

    ``shrinkage`` is the weight of the diagonal target (the class's own variances and a small floor);
    ``sharpness`` tempers the log ratio, as the statistics aren't independent of each other.  A class without rows
    gets the other's density, so that the score is then the share of the classes.
    """
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    x = F.col("statistics")
    sums = (
        labelled.where(F.col(label).isin(0, 1))
        .groupBy(F.col(label).cast("int").alias("class"))
        .agg(F.count("*").alias("n"), F.array(*[F.sum(x[i]) for i in range(size)]).alias("x"), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("xx"))
        .collect()  # two rows
    )
    found = {}
    for row in sums:
        mean = np.array(row["x"]) / row["n"]
        covariance = np.zeros((size, size))
        covariance[tuple(zip(*pairs, strict=True))] = np.array(row["xx"]) / row["n"]
        covariance = np.triu(covariance) + np.triu(covariance, 1).T - np.outer(mean, mean)
        target = np.diag(np.maximum(np.diag(covariance), 0) + 0.01)
        found[row["class"]] = row["n"], mean, (1 - shrinkage) * covariance + shrinkage * target
    known = next(iter(found.values()), (0, np.zeros(size), np.eye(size)))
    classes = [found.get(c, (0, *known[1:])) for c in (0, 1)]
    total = sum(n for n, *_ in classes)
    factors = [np.linalg.cholesky(covariance) for *_, covariance in classes]
    return Discriminant(
        np.array([mean for _, mean, _ in classes]),
        np.array([np.linalg.inv(factor) for factor in factors]),
        np.array([np.log((n + 1) / (total + 2)) - np.log(np.diag(f)).sum() for (n, *_), f in zip(classes, factors, strict=True)]),
        sharpness,
    )


def with_scores(rows: DataFrame, model: Discriminant) -> DataFrame:
    """``rows`` with their ``statistics`` turned into ``score``."""

    @F.pandas_udf("double")
    def score(statistics: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(statistics)) if len(statistics) else [], dtype=float)

    return rows.withColumn("score", score("statistics")).drop("statistics")
