"""Secret scanning: fixed patterns, plus strings that look random to two character Markov models.

One model has the character pairs of known secrets, the other those of ordinary text and
identifiers.  A long unbroken string whose log-likelihood ratio speaks clearly for the first is
reported as kind ``random``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.hashing import text_blocks

KINDS = ("assign", "access", "hex", "random")
SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN = re.compile(
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_LEAN = 30
_SYMBOL = np.full(256, len(SYMBOLS))
_SYMBOL[list(SYMBOLS)] = range(len(SYMBOLS))
_STATES = len(SYMBOLS) + 1  # the last one stands for every other byte


Found = tuple[int, int, int, str]
"""Start, kind's number, end and value of a match; positions are code points."""


def pattern_spans(text: str) -> tuple[list[Found], list[re.Match]]:
    """Every match of the fixed patterns, and the long unbroken strings that they were sought in."""
    found = []
    if ":" in text or "=" in text:
        found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    strings = list(_LONG_STRING.finditer(text))
    for string in strings:  # access keys and hex runs can stand nowhere else
        for kind, pattern in ((1, _ACCESS), (2, _HEX)):
            found += [(m.start(), kind, m.end(), m[0]) for m in pattern.finditer(text, *string.span())]
    return sorted(found), strings


def _pairs(data: np.ndarray) -> np.ndarray:
    states = _SYMBOL[data]
    return states[:-1] * _STATES + states[1:]


def _value_pairs(value: str) -> np.ndarray:
    return _pairs(np.frombuffer(value.encode(), np.uint8))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ordinary, secret = np.zeros((2, _STATES**2), np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            for *_, value in pattern_spans(text or "")[0]:
                np.add.at(secret, _value_pairs(value), 1)
        for block in text_blocks(batch.column(0)):
            ordinary += np.bincount(_pairs(block.bytes), minlength=_STATES**2)
    ordinary = np.maximum(ordinary - secret, 0)
    for is_secret, counts in ((False, ordinary), (True, secret)):
        pairs = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([is_secret] * len(pairs), pa.bool_()), pa.array(pairs, pa.int32()), pa.array(counts[pairs], pa.int64())],
            names=["is_secret", "pair", "n"],
        )


def learn_ratios(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Log-likelihood ratio of each character pair, random string against ordinary text.

    The labelled samples are the documents' own: values that the fixed patterns find are secrets,
    everything else is ordinary.  All documents count.  Half of the
    random strings' model is uniform, for alphabets that no known secret here uses.
    """
    counted = documents.select(F.col(text)).mapInArrow(_count, "is_secret boolean, pair int, n long")
    rows = counted.groupBy("is_secret", "pair").agg(F.sum("n").alias("n")).collect()  # at most 2 * 68 ** 2 rows
    counts = np.zeros((2, _STATES, _STATES))
    for is_secret, pair, n in rows:
        counts[int(is_secret), pair // _STATES, pair % _STATES] += n
    # Rare pairs lean on how frequent the second character is.
    single = counts.sum(axis=1, keepdims=True) + 1
    counts += _LEAN * single / single.sum(axis=2, keepdims=True)
    likelihood = np.log(counts / counts.sum(axis=2, keepdims=True))
    random = np.logaddexp(likelihood[1], -np.log(_STATES)) - np.log(2)
    return (random - likelihood[0]).ravel()


def find_spans(text: str, ratios: np.ndarray, threshold: float) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of the fixed patterns' matches and of random strings that these don't cover whole."""
    found, strings = pattern_spans(text)
    spans = [(start, kind, end) for start, kind, end, _ in found]
    for string in strings:
        covered = string.start()
        for start, _, end, _ in found:
            if start <= covered:
                covered = max(covered, end)
        if covered < string.end():
            if ratios[_value_pairs(string[0])].sum() >= threshold:
                spans.append((string.start(), 3, string.end()))
    return sorted(spans)


def with_secret_spans(documents: DataFrame, ratios: np.ndarray, threshold: float = 12.0, text: str = "text") -> DataFrame:
    """Each document's columns in ``row``, and ``spans``: kind, start and end (exclusive) in code points.

    Spans are ordered by start, then kind.  NULL and empty texts have none.  ``threshold`` is the total
    log-likelihood ratio (natural logarithm) from which a string of 16 or more characters counts as random.
    """

    @F.pandas_udf(SPANS_TYPE)
    def spans(texts):
        return texts.map(
            lambda value: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(value or "", ratios, threshold)]
        )

    return documents.select(F.struct(*documents.columns).alias("row"), spans(F.col(text)).alias("spans"))


def redact(documents: DataFrame, ratios: np.ndarray, threshold: float = 12.0, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mark``; overlapping spans become one mark."""

    @F.pandas_udf("string")
    def cleaned(texts):
        def clean(value):
            if not value:
                return value
            parts, end = [], 0
            for start, _, stop in find_spans(value, ratios, threshold):
                if start >= end:
                    parts += [value[end:start], mark]
                end = max(end, stop)
            return "".join([*parts, value[end:]])

        return texts.map(clean)

    return documents.withColumn(text, cleaned(F.col(text)))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
