"""Packing tokenised documents into training sequences of fixed capacity, with little padding.

Only the histogram of piece lengths decides the layout.  Patterns of two or three lengths that fill a
sequence exactly get repeat counts by non-negative least squares; what rounding leaves over is packed best fit
first.  Every piece then finds its place from its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sessionlens.staging import stage

_KEPT_WORDS = 400_000
_PUNCTUATED = re.compile(r"([.,!?;:*%&$#|](?<=[^\W_].)[.,!?;:*%&$#|]*)(?!\S)")
PIECE_FIELDS = ("piece", "start", "length", "ids_crc32", "task", "nth")


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordEncoder:
    """Token ids of whole texts as little-endian 32-bit bytes, for lower-casing tokenizers that never join words.

    White space only separates words for these, and punctuation after a word is encoded apart from it.  So each distinct
    word is encoded once and looked up afterwards.  When too many are kept, those not seen lately go.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer, self.known, self.older = _tokenizer(path), {}, {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        # Words of a-z alone pass normalisation and splitting unchanged, so the model can take them directly.
        plain = [text.isascii() and text.isalpha() and text.islower() for text in texts]
        others = iter(self.tokenizer.encode_batch_fast([t for t, p in zip(texts, plain, strict=True) if not p], add_special_tokens=False))
        direct = self.tokenizer.model.tokenize
        return [
            array("I", [token.id for token in direct(text)] if is_plain else next(others).ids).tobytes()
            for text, is_plain in zip(texts, plain, strict=True)
        ]

    def _learn(self, words: set[str]) -> None:
        """Make all ``words`` known."""
        if len(self.known) > _KEPT_WORDS:
            self.known, self.older = {}, self.known
        new = []
        for word in words:
            if word not in self.known:
                if word in self.older:
                    self.known[word] = self.older[word]
                else:
                    new.append(word)
        if new:
            self.known.update(zip(new, self._encode(new), strict=True))

    def __call__(self, text: str) -> bytes:
        # Some control characters are white space to Python only, and a capital sigma's lower case depends on its place.
        if any(c in text for c in "\x1c\x1d\x1e\x1f\u03a3"):
            return self._encode([text])[0]
        parts = _PUNCTUATED.sub(r" \1 ", text.lower()).split()
        try:
            return b"".join(map(self.known.__getitem__, parts))
        except KeyError:
            self._learn(set(parts))
            return b"".join(map(self.known.__getitem__, parts))


def cut(documents: DataFrame, tokenizer_path: str, columns: list[str], capacity: int, end_id: int, text: str = "text") -> DataFrame:
    """``columns`` and one row for each piece of a document's token ids, which end with ``end_id``.

    Only documents longer than ``capacity`` are cut.  ``task`` and ``nth`` number the pieces of equal length:
    stage the result before using them, as a repeated task may see its rows in another order.
    """
    schema = documents.select(*columns).schema
    for field in PIECE_FIELDS:
        schema = schema.add(field, LongType())
    end = np.array([end_id], "<u4").tobytes()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, task = WordEncoder(tokenizer_path), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows, pieces = [], []
            for row, value in enumerate(batch.column(len(columns))):
                ids = encode(value.as_py() or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append(row)
                    pieces.append((piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            kept = batch.select(range(len(columns))).take(pa.array(rows, pa.int64()))
            numbers = np.array(pieces, np.int64).reshape(-1, len(PIECE_FIELDS))
            yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(c) for c in numbers.T)], names=[*columns, *PIECE_FIELDS])

    return documents.select(*columns, F.col(text)).mapInArrow(compute, schema)


def exact_patterns(counts: np.ndarray, capacity: int, partners: int = 12) -> list[tuple[int, ...]]:
    """Lengths, two or three, that fill a sequence exactly; of three, one is among the commonest ``partners``."""
    present = {int(length) for length in np.flatnonzero(counts)}
    common = sorted(present, key=lambda length: (-counts[length], length))[:partners]
    found = {tuple(sorted((a, capacity - a))) for a in present if capacity - a in present}
    found |= {tuple(sorted((a, b, capacity - a - b))) for a in present for b in common if capacity - a - b in present}
    return sorted(found)


def repeat_counts(patterns: list[tuple[int, ...]], counts: np.ndarray, sweeps: int = 40) -> list[float]:
    """Non-negative repeats whose use of each length is closest to ``counts`` in least squares (coordinate descent)."""
    left, repeats = counts.astype(float).tolist(), [0.0] * len(patterns)
    uses = [tuple(Counter(pattern).items()) for pattern in patterns]
    for _ in range(sweeps):
        for i, use in enumerate(uses):
            step = sum(n * left[length] for length, n in use) / sum(n * n for _, n in use)
            step = max(step, -repeats[i])
            if step:
                repeats[i] += step
                for length, n in use:
                    left[length] -= n * step
    return repeats


def plan(counts: np.ndarray, capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(repeats, pieces of each length) of every pattern of the layout; ``counts[n]`` pieces have length n.

    Together they use up the counts exactly.  The size of the plan depends on ``capacity``, not on the number of pieces.
    """
    left, layout = counts.astype(np.int64).copy(), []

    def use(repeats: int, pattern: dict[int, int]) -> None:
        if repeats:
            layout.append((int(repeats), pattern))
            for length, n in pattern.items():
                left[length] -= repeats * n

    use(left[capacity], {capacity: 1})
    patterns = exact_patterns(left, capacity)
    for pattern, repeats in zip(patterns, repeat_counts(patterns, left), strict=True):
        lengths = dict(Counter(pattern))
        use(min(int(repeats), *(left[length] // n for length, n in lengths.items())), lengths)
    while len(present := np.flatnonzero(left)):
        pattern, room = {}, capacity
        while len(present) and (fits := np.searchsorted(present, room, "right")):
            length = int(present[fits - 1])  # the largest that still fits
            pattern[length] = int(min(room // length, left[length]))
            room -= length * pattern[length]
            present = present[: fits - 1]
        use(min(left[length] // n for length, n in pattern.items()), pattern)
    return layout


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Staged pieces with the ``sequence_id`` and ``offset`` of each; offsets leave no gaps within a sequence."""
    groups = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in groups.groupBy("length").agg(F.sum("n")).collect():  # at most ``capacity`` rows
        counts[length] = n
    slots, used, sequences = [], np.zeros(capacity + 1, np.int64), 0
    for repeats, pattern in plan(counts, capacity):
        offset = 0
        for length, n in pattern.items():
            slots.append((length, used[length], n, sequences, offset))
            used[length] += repeats * n
            offset += n * length
        sequences += repeats
    slots.sort()
    length, first, n, sequence, offset = np.array(slots, np.int64).reshape(-1, 5).T
    keys = (length << 48) + first

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            slot = np.searchsorted(keys, (lengths << 48) + ranks, "right") - 1
            nth = ranks - first[slot]
            places = [sequence[slot] + nth // n[slot], offset[slot] + nth % n[slot] * lengths]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, places)], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = groups.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    kept = [c for c in pieces.columns if c not in ("task", "nth")]
    ranked = pieces.join(bases, ["length", "task"]).select(*kept, (F.col("base") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(place, pieces.select(*kept).schema.add("sequence_id", LongType()).add("offset", LongType()))


def pack_documents(documents: DataFrame, tokenizer_path: str, columns: list[str], capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenise, cut and pack whole documents: one row per piece, with ``columns`` of its document.

    NULL and empty texts are the end token alone.  Repeated rows are packed as often as they come.
    """
    return pack(stage(cut(documents, tokenizer_path, columns, capacity, end_id), "pieces"), capacity)
