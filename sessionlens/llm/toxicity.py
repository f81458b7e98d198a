"""Toxicity scores from a support vector machine with a gap-weighted subsequence string kernel.

Two strings are alike if they share letter subsequences; each gap inside one lowers its weight.  So
``id-iot``, ``idxiot`` and ``i d i o t`` stay close to the insult that they hide.  The kernel is approximated by
landmark words (Nyström's method), and as it is a scalar product of subsequence weights, the trained machine
folds into one weight for each subsequence.  A document is as toxic as its most toxic word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LETTERS = 32
LENGTH = 4
"""Letters in a subsequence."""
DECAY = 0.6
_STEPS = [steps for steps in product((1, 2, 3), repeat=LENGTH - 1) if sum(steps) <= LENGTH + 1]
"""Distances between its letters: at most two other letters in between altogether."""
_SPELLED = re.compile(r"(?<!\S)\S(?:\s\S){3,}(?!\S)")
_KEPT_WORDS = 400_000
NO_WORD = -3.0
"""The margin of a text without words."""

# a-z in either case are themselves, other letters share four codes by their UTF-8 bytes, and the two ends of a word
# have one each; digits and punctuation are skipped.
_CODE = np.full(256, -1)
_CODE[97:123] = _CODE[65:91] = range(26)
_CODE[128:] = 26 + np.arange(128) % 4
_CODE[[2, 3]] = 30, 31


def units(text: str) -> set[str]:
    """The distinct lower-case words of a text; single characters in a row count as one spelled-out word too."""
    words = set(text.lower().split())
    words.update("".join(match[0].split()).lower() for match in _SPELLED.finditer(text))
    return words


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word's number, subsequence, weight) of all letter subsequences; each word's weights have length 1."""
    data = np.frombuffer("\x02{}\x03".format("\x03\0\x02".join(words)).encode("utf-8", "replace"), np.uint8)
    owner = np.cumsum(data == 0)
    codes = _CODE[data]
    owner, codes = owner[codes >= 0], codes[codes >= 0]
    found = []
    for steps in _STEPS:
        span = sum(steps)
        if len(codes) <= span:
            continue
        index, at = codes[: len(codes) - span].copy(), 0
        for step in steps:
            at += step
            index = index * LETTERS + codes[at : len(codes) - span + at]
        same = owner[:-span] == owner[span:]
        found.append((owner[:-span][same], index[same], np.full(same.sum(), DECAY ** (span - LENGTH + 1))))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    rows, index, weights = map(np.concatenate, zip(*found, strict=True))
    norms = np.sqrt(np.bincount(rows, weights**2, len(words)))
    return rows, index, weights / norms[rows]


@dataclass
class SubsequenceMachine:
    """A trained machine: the weight of every subsequence, and the bias."""

    weights: np.ndarray
    bias: float

    def margins(self, words: list[str]) -> np.ndarray:
        """Signed distance of each word; positive is toxic."""
        rows, index, weights = subsequences(words)
        return np.bincount(rows, weights * self.weights[index], len(words)) + self.bias


def _kernel(words: list[str], known: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Kernel of each word with each landmark; ``landmarks`` has a row of weights for each subsequence in ``known``."""
    rows, index, weights = subsequences(words)
    at = np.minimum(np.searchsorted(known, index), len(known) - 1)
    shared = known[at] == index
    rows, at, weights = rows[shared], at[shared], weights[shared]
    order = np.argsort(rows, kind="stable")
    rows, at, weights = rows[order], at[order], weights[order]
    bounds = np.searchsorted(rows, np.arange(len(words) + 1))
    result = np.zeros((len(words), landmarks.shape[1]))
    for word in np.unique(rows):
        part = slice(bounds[word], bounds[word + 1])
        result[word] = weights[part] @ landmarks[at[part]]
    return result


def _fit(words: list[str], y: np.ndarray, importance: np.ndarray, landmarks: list[str]) -> SubsequenceMachine:
    rows, index, weights = subsequences(landmarks)
    known, at = np.unique(index, return_inverse=True)
    columns = np.zeros((len(known), len(landmarks)))
    np.add.at(columns, (at, rows), weights)
    values, vectors = np.linalg.eigh(columns.T @ columns)
    usable = values > 1e-6 * values.max()
    projection = vectors[:, usable] / np.sqrt(values[usable])
    x = np.column_stack([_kernel(words, known, columns) @ projection, np.ones(len(words))])
    ridge = np.diag([*np.ones(x.shape[1] - 1), 1e-3])
    w, active = np.zeros(x.shape[1]), np.ones(len(y), bool)
    for _ in range(50):  # Newton steps on the squared hinge loss end when the support vectors stay the same
        part = x[active] * importance[active, None]
        w = np.linalg.solve(ridge + part.T @ x[active], part.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    folded = np.zeros(LETTERS**LENGTH, np.float32)
    folded[known] = columns @ (projection @ w[:-1])
    return SubsequenceMachine(folded, float(w[-1]))


def train(toxic: dict[str, int], clean: dict[str, int], n_landmarks: int = 240, cost: float = 1.0) -> SubsequenceMachine:
    """Fit the machine to toxic and clean words, given with the number of texts that hold them.

    A third of the landmarks are toxic words and a third clean ones; the last third are the clean words that a
    first machine takes for toxic.  An error costs as much as there are texts with the word.  Toxic words with one
    letter inserted are learned too.  Without words of both kinds nothing is toxic.
    """
    if not toxic or not clean:
        return SubsequenceMachine(np.zeros(LETTERS**LENGTH, np.float32), -1.0)
    letters = "abcdefghijklmnopqrstuvwxyz"
    disguised = {
        word[:i] + letters[(i * 7 + k) % 26] + word[i:]: max(n / 10, 1) for k, (word, n) in enumerate([*toxic.items()][:300]) for i in range(1, len(word))
    }
    toxic = toxic | {word: n for word, n in disguised.items() if word not in clean}
    words = [*toxic, *clean]
    y = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    importance = cost * np.array([*toxic.values(), *clean.values()])
    third = n_landmarks // 3
    landmarks = words[:third] + [*clean][:third]
    first = _fit(words, y, importance, landmarks)
    hardest = np.argsort(-first.margins([*clean]), kind="stable")[:third]
    return _fit(words, y, importance, list(dict.fromkeys([*landmarks, *([*clean][i] for i in hardest)])))


def training_words(
    labelled: DataFrame, label: str, text: str = "text", max_documents: int = 20_000, max_clean_words: int = 20_000
) -> tuple[dict[str, int], dict[str, int]]:
    """Toxic and clean words from labelled texts, each with the number of texts that hold it.

    At most about ``max_documents`` labelled rows are used, chosen by a hash.  A word is toxic if most texts that hold it are, and
    more than chance explains at the overall share of toxic texts; it counts with its toxic texts.  Words that are mostly in toxic texts
    but too rare to tell belong to neither side.  All others count as clean, with their clean texts: the commonest half
    of ``max_clean_words`` and as many others.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("toxic"))
    n, n_toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return {}, {}
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, max_documents / n))
    distinct = F.udf(lambda value: list(units(value or "")), "array<string>")
    counts = (
        rows.where(part)
        .select("toxic", F.explode(distinct("text")).alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
        .persist()
    )
    try:
        base = n_toxic / n
        common = counts.where("n > 1").count()
        harmless = F.col("n") - F.col("toxic")
        # Chernoff's bound: exp(-evidence) is at least the chance of so many toxic texts at the overall share.
        evidence = F.col("toxic") * F.log(F.col("toxic") / (F.col("n") * base)) + F.when(
            harmless > 0, harmless * F.log(harmless / (F.col("n") * (1 - base)))
        ).otherwise(0.0)
        share = (F.col("toxic") + base) / (F.col("n") + 1)
        mostly_toxic = share > max(base, 0.5)
        proven = (F.col("n") > 1) & (evidence >= float(np.log(max(common, 2) * 10)))
        toxic = counts.where(mostly_toxic & proven).select("word", F.col("toxic").alias("n")).orderBy(F.desc("n"), "word").limit(2000)
        clean = counts.where(~mostly_toxic & (harmless > 0)).select("word", harmless.alias("n"))
        half = max_clean_words // 2
        commonest = clean.orderBy(F.desc("n"), "word").limit(half)
        others = clean.orderBy(F.xxhash64("word"), "word").limit(half)
        return tuple(
            {row["word"]: row["n"] for part in parts for row in part.collect()} for parts in ((toxic,), (commonest, others))
        )
    finally:
        counts.unpersist()


def with_margins(documents: DataFrame, machine: SubsequenceMachine, columns: list[str], text: str = "text") -> DataFrame:
    """``columns`` of every document and ``margin``, that of the most toxic word of its whole text."""
    schema = documents.select(*columns).schema.add("margin", "double")

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}  # only saves work: each worker scores a word once
        for batch in batches:
            margins = []
            for text in batch.column(len(columns)).to_pylist():
                words = units(text or "")
                new = [word for word in words if word not in known]
                if new:
                    if len(known) + len(new) > _KEPT_WORDS:
                        known, new = {}, list(words)
                    known.update(zip(new, machine.margins(new).tolist(), strict=True))
                margins.append(max(map(known.__getitem__, words), default=NO_WORD))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], pa.array(margins, pa.float64())], names=[*columns, "margin"])

    return documents.select(*columns, F.col(text)).mapInArrow(compute, schema)


def calibrate(margins: DataFrame, label: str) -> tuple[float, float]:
    """Slope and offset of the logistic that turns margins into probabilities, from all labelled rows."""
    step = 20.0
    rows = (
        margins.where(F.col(label).isin(0, 1))
        .groupBy(F.round(F.greatest(F.least("margin", F.lit(5.0)), F.lit(-5.0)) * step).alias("at"))
        .agg(F.sum(F.col(label)).alias("toxic"), F.count("*").alias("n"))
        .collect()  # at most 201 rows
    )
    data = np.array([(r["at"] / step, r["toxic"], r["n"]) for r in rows], float).reshape(-1, 3)
    x, toxic, n = np.column_stack([data[:, 0], np.ones(len(data))]), data[:, 1], data[:, 2]
    w = np.array([1.0, -1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - n * p) - 0.1 * (w - [1.0, 0.0])
        w = w + np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope).clip(-2, 2)
    return max(float(w[0]), 0.0), float(w[1])


def with_scores(margins: DataFrame, slope: float, offset: float) -> DataFrame:
    """``margin`` turned into ``score``, the probability that the text is toxic."""
    return margins.withColumn("score", 1 / (1 + F.exp(-(F.col("margin") * slope + offset)))).drop("margin")
