"""Perplexity from an interpolated Kneser-Ney trigram model that grows with the corpus.

Every word gets a number.  Spark deals the runs of three tokens out by their middle token, so that all that follows a pair and all that
comes before one meet in the same place.  The model is stored there as compact tables, and workers memory-map them: only the pages they
look at are read.

With modified Kneser-Ney discounts, P(w|uv) = (c(uvw) - D(c)) / c(uv) + g(uv) * P(w|v), and P(w|v) and P(w) likewise, but
from the number of different words before vw and before w instead of their counts.  Nothing comes before the start of a
text, so pairs there keep their counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from sessionlens.llm.exchange import pack_numbers, unpack_numbers
from sessionlens.llm.hashing import TextBlock, mix, text_blocks, words_of
from sessionlens.llm.repeats import changes, packed_by
from sessionlens.staging import discard, new_folder, stage

START, END = np.uint64(1), np.uint64(2)
UNKNOWN = np.uint32(0xFFFFFFFF)
_TOKENS_AT_ONCE = 3_000_000
_SCORED_AT_ONCE = 1_000_000
_BUCKET_TOKENS = 1_000_000
_PARTS = 64
"""What follows a very common token is dealt out in this many parts."""


def tokens_of(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words and an end token of every text, and where each text's begin."""
    words = words_of(block, fold_case=True)
    offsets = words.offsets + np.arange(len(words.offsets))
    tokens = np.full(offsets[-1], END, np.uint64)
    is_word = np.ones(len(tokens), bool)
    is_word[offsets[1:] - 1] = False
    tokens[is_word] = words.hashes
    return tokens, offsets[:-1]


def _chunks(columns: Iterator[pa.Array], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tokens of at least ``size`` at once, but for the last, and where each text's begin."""
    held, count = [], 0
    for column in columns:
        for block in text_blocks(column):
            tokens, first = tokens_of(block)
            held.append((tokens, first + count))
            count += len(tokens)
            if count >= size:
                yield tuple(map(np.concatenate, zip(*held, strict=True)))
                held, count = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def _split(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct group and the places where it stands."""
    if len(groups) and groups.max() < 1 << 16:  # short numbers are sorted much faster
        groups = groups.astype(np.uint16)
    order = np.argsort(groups, kind="stable")
    starts = np.flatnonzero(changes(groups[order]))
    for start, places in zip(starts, np.split(order, starts[1:]), strict=True) if len(order) else ():
        yield int(groups[order[start]]), places


def _save(path: str, *arrays: np.ndarray) -> None:
    with open(part := f"{path}.{os.getpid()}", "wb") as file:
        for array in arrays:
            np.save(file, array)
    os.replace(part, path)  # a repeated task replaces the file by an equal one


def _open(path: str) -> list[np.ndarray]:
    """The arrays of a file, mapped for as long as they are used; none if there is no file."""
    arrays = []
    if os.path.exists(path):
        with open(path, "rb") as file:
            size = os.fstat(file.fileno()).st_size
            while file.tell() < size:
                np.lib.format.read_magic(file)
                shape, _, kind = np.lib.format.read_array_header_1_0(file)
                at = file.tell()
                arrays.append(np.memmap(file, kind, "r", at, shape) if 0 not in shape else np.zeros(shape, kind))
                file.seek(at + arrays[-1].nbytes)
    return arrays


def _save_table(path: str, hashes: np.ndarray, values: np.ndarray) -> None:
    """A table from distinct hashes to rows of values.

    Entries stand in slots by their hashes' high bits, so only the low half of each hash is stored, and equal rows of values are stored once.
    """
    bits = max(len(hashes) // 4, 1).bit_length()
    order = np.argsort(hashes)
    slots = np.searchsorted(hashes[order] >> np.uint64(64 - bits), np.arange(2**bits + 1, dtype=np.uint64))
    keys = values[:, 0]
    for column in values.T[1:]:
        keys = _run_hashes(keys.astype(np.uint64), column.astype(np.uint64))
    _, first, codes = np.unique(keys.astype(np.min_scalar_type(keys.max())) if len(keys) else keys, return_index=True, return_inverse=True)
    _save(path, values[first], slots.astype(np.uint32), hashes[order].astype(np.uint32), codes[order].astype(np.min_scalar_type(len(first))))


def _find(path: str, hashes: np.ndarray, width: int) -> np.ndarray:
    """The values stored for each hash, or zeros."""
    result = np.zeros((len(hashes), width), np.int64)
    if not (table := _open(path)):
        return result
    rows, slots, halves, codes = table
    slot = (hashes >> np.uint64(64 - (len(slots) - 1).bit_length() + 1)).astype(np.int64)
    at, end, low, left = slots[slot].astype(np.int64), slots[slot + 1], hashes.astype(np.uint32), np.arange(len(hashes))
    while len(left := left[at[left] < end[left]]):
        same = halves[at[left]] == low[left]
        result[left[same]] = rows[codes[at[left[same]]]]
        left = left[~same]
        at[left] += 1
    return result


def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a.astype(np.uint64) << np.uint64(32)) | b


def _run_hashes(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(mix(context) + token)


def _bucket(middle: np.ndarray, other: np.ndarray, buckets: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (mix(middle.astype(np.uint64) * np.uint64(_PARTS) + other % np.uint32(_PARTS)) % np.uint64(buckets)).astype(np.int64)


def _kinds(values: np.ndarray) -> list[int]:
    """How many values are 1, 2, 3 and 4."""
    return np.bincount(np.minimum(values, 5), minlength=6)[1:5].tolist()


def _followers(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group of sorted rows begins; the sum of its values, and how many are 1, 2 and more."""
    first = np.flatnonzero(changes(groups))
    return first, np.stack([np.add.reduceat(x.astype(np.int64), first) for x in (values, values == 1, values == 2, values > 2)], axis=1)


def _distinct(context: np.ndarray, token: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs in order, each once with the sum of its counts."""
    order = np.argsort(context)
    place = np.cumsum(changes(context[order]))
    order = order[np.argsort(_key(place, token[order]))]
    context, token = context[order], token[order]
    first = np.flatnonzero(changes(context, token))
    return context[first], token[first], np.add.reduceat(counts[order].astype(np.int64), first)


def count_words(documents: DataFrame, text: str, folder: str, shards: int) -> tuple[int, int]:
    """Store each word's hash and count, cut into ``shards``; returns how many tokens there are, and how many distinct ones.

    A word's number is its place in its shard, times the number of shards, plus the shard's.  The start of a text counts as a word that never occurs.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _chunks((b.column(0) for b in batches), _TOKENS_AT_ONCE):
            hashes, counts = np.unique(tokens, return_counts=True)
            hashes, counts = np.append(hashes, START), np.append(counts, 0)
            numbers, packed = packed_by((hashes % np.uint64(shards)).astype(np.int64), [hashes, counts])
            yield pa.RecordBatch.from_arrays([pa.array(numbers), *packed], names=["shard", "hashes", "n"])

    def write(key: tuple, group: pa.Table) -> pa.Table:
        hashes, counts = (np.frombuffer(b"".join(group.column(c).to_pylist()), kind) for c, kind in (("hashes", np.uint64), ("n", np.int64)))
        distinct, place = np.unique(hashes, return_inverse=True)
        counts = np.bincount(place, counts).astype(np.int64)
        _save(f"{folder}/words-{key[0].as_py()}", distinct, counts)
        return pa.table({"n": [counts.sum()], "words": [np.count_nonzero(counts)]})

    counted = documents.select(text).mapInArrow(compute, "shard long, hashes binary, n binary")
    sums = stage(counted.groupBy("shard").applyInArrow(write, "n long, words long"), "word-counts")
    return sums.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()


def _numbers(tokens: np.ndarray, folder: str, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers of the distinct tokens and the start of a text, how often they occur in training, and which each token is; the start comes last."""
    distinct, place = np.unique(np.append(tokens, START), return_inverse=True)
    numbers, counts = np.full(len(distinct), UNKNOWN), np.zeros(len(distinct), np.int64)
    for shard, mine in _split(distinct % np.uint64(shards)):
        if stored := _open(f"{folder}/words-{shard}"):
            at = np.minimum(np.searchsorted(stored[0], distinct[mine]), len(stored[0]) - 1)
            known = stored[0][at] == distinct[mine]
            numbers[mine[known]] = at[known] * shards + shard
            counts[mine[known]] = stored[1][at[known]]
    return numbers, counts, place


def _with_two_before(place: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The second token before each token, the one before, and the token itself; ``place`` ends with the start of a text."""
    start, own = place[-1], place[:-1]
    before = np.append(start, own[:-1])
    before[first] = start
    second = np.append(start, before[:-1])
    second[first] = start
    return second, before, own


def count_runs(documents: DataFrame, text: str, folder: str, shards: int, buckets: int) -> DataFrame:
    """Store how often each run of three tokens occurs, and what follows each pair.

    Returns packed pairs with the number of different tokens before them, in buckets, and rows of how many runs have the counts 1 to 4.
    """

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, first in _chunks((b.column(0) for b in batches), _TOKENS_AT_ONCE):
            numbers, _, place = _numbers(tokens, folder, shards)
            second, before, own = _with_two_before(numbers[place], first)
            context, own, counts = _distinct(_key(before, second), own, np.ones(len(own), np.uint32))
            before, second = (context >> np.uint64(32)).astype(np.uint32), context.astype(np.uint32)
            for bucket, mine in _split(_bucket(before, second, buckets)):
                packed = [pa.array([pack_numbers(x[mine])], pa.binary()) for x in (before, second, own, counts)]
                yield pa.RecordBatch.from_arrays([pa.array([bucket]), *packed], names=["bucket", "before", "second", "own", "n"])

    def write(key: tuple, group: pa.Table) -> pa.Table:
        before, second, own, counts = (np.concatenate([unpack_numbers(x) for x in group.column(c).to_pylist()]) for c in ("before", "second", "own", "n"))
        context, own, counts = _distinct(_key(before, second), own, counts)
        _save_table(f"{folder}/runs-{key[0].as_py()}", _run_hashes(context, own), counts[:, None])
        start = _start(folder, shards)
        at, follow = _followers(context, counts)
        # A pair that occurs once is followed by one token; the table of pairs tells that it occurs.
        kept = (follow[:, 0] > 1) | (context[at] >> np.uint64(32) == start)
        _save_table(f"{folder}/contexts-{key[0].as_py()}", mix(context[at[kept]]), follow[kept])
        before = (context >> np.uint64(32)).astype(np.uint32)
        pairs, own, values = _distinct(before, own, np.where(before == start, counts, 1))
        rows = [{"bucket": None, "before": None, "own": None, "n": None, "kinds": _kinds(counts)}]
        for bucket, mine in _split(_bucket(pairs, own, buckets)):
            rows.append({"bucket": bucket, **{c: pack_numbers(x[mine]) for c, x in (("before", pairs), ("own", own), ("n", values))}, "kinds": None})
        return pa.Table.from_pylist(rows, pa.schema([("bucket", pa.int64()), *((c, pa.binary()) for c in ("before", "own", "n")), ("kinds", pa.list_(pa.int64()))]))

    counted = documents.select(text).mapInArrow(compute, "bucket long, before binary, second binary, own binary, n binary")
    return stage(counted.groupBy("bucket").applyInArrow(write, "bucket long, before binary, own binary, n binary, kinds array<long>"), "token-pairs")


def _start(folder: str, shards: int) -> np.uint32:
    """The number of the start of a text."""
    shard = int(START) % shards
    return np.uint32(np.searchsorted(_open(f"{folder}/words-{shard}")[0], START) * shards + shard)


def count_pairs(parts: DataFrame, folder: str, shards: int) -> DataFrame:
    """Store how many different tokens come before each pair.

    Returns packed words with what is before and after them, by shards, and rows of how many pairs have the counts 1 to 4.
    """

    def write(key: tuple, group: pa.Table) -> pa.Table:
        before, own, values = (np.concatenate([unpack_numbers(x) for x in group.column(c).to_pylist()]) for c in ("before", "own", "n"))
        before, own, values = _distinct(before, own, values)
        _save_table(f"{folder}/pairs-{key[0].as_py()}", mix(_key(before, own)), values[:, None])
        at, follow = _followers(before, values)
        words, types = np.unique(own, return_counts=True)
        numbers = np.concatenate([words, before[at]])
        columns = np.concatenate([np.pad(types[:, None], ((0, 0), (0, 4))), np.pad(follow, ((0, 0), (1, 0)))])
        rows = [{"shard": None, "words": None, "known": None, "kinds": _kinds(values)}]
        for shard, mine in _split(numbers % np.uint32(shards)):
            rows.append({"shard": shard, "words": pack_numbers(numbers[mine]), "known": pack_numbers(columns[mine].T.ravel()), "kinds": None})
        return pa.Table.from_pylist(rows, pa.schema([("shard", pa.int64()), ("words", pa.binary()), ("known", pa.binary()), ("kinds", pa.list_(pa.int64()))]))

    return stage(parts.where("bucket is not null").groupBy("bucket").applyInArrow(write, "shard long, words binary, known binary, kinds array<long>"), "token-neighbours")


def count_neighbours(parts: DataFrame, folder: str, shards: int) -> DataFrame:
    """Store for each word how many different ones come before it, and what follows it; returns how many words have the counts 1 to 4, and the sum."""

    def write(key: tuple, group: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        known = np.zeros((5, len(_open(f"{folder}/words-{shard}")[0])), np.int64)
        for row in group.select(["words", "known"]).to_pylist():
            places = unpack_numbers(row["words"]) // np.uint32(shards)
            for total, values in zip(known, unpack_numbers(row["known"]).reshape(5, -1), strict=True):
                total += np.bincount(places, values, len(total)).astype(np.int64)
        _save(f"{folder}/neighbours-{shard}", known.astype(np.min_scalar_type(known.max())))
        return pa.table({"kinds": pa.array([_kinds(known[0])], pa.list_(pa.int64())), "types": [known[0].sum()]})

    return stage(parts.where("shard is not null").groupBy("shard").applyInArrow(write, "kinds array<long>, types long"), "word-neighbours")


def _discounts(kinds: dict[int, int]) -> list[float]:
    """Discounts for counts of 1, 2 and 3 or more, from how many entries have counts of 1 to 4."""
    n1, n2, n3, n4 = (max(kinds.get(k, 0), 1) for k in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    return [min(max(k - (k + 1) * y * b / a, 0.1), k - 0.1) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def _discounts_of(rows: DataFrame) -> list[float]:
    return _discounts({r["at"] + 1: r["n"] for r in rows.select(F.posexplode("kinds").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()})


def _local(path: str) -> str:
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"workers can only map a shared folder that is mounted on every machine, not {path}")
    return url.path


def _less(counts: np.ndarray, discounts: list[float]) -> np.ndarray:
    return counts - np.array([0.0, *discounts])[np.minimum(counts, 3)]


def _share(counts: np.ndarray, follow: np.ndarray, discounts: list[float], lower: np.ndarray) -> np.ndarray:
    """Probability after a context, of which ``follow`` has the sum of counts and how many are 1, 2 and more."""
    total = np.maximum(follow[:, 0], 1)
    spare = np.where(follow[:, 0] > 0, follow[:, 1:] @ np.array(discounts), 1.0)
    return (_less(counts, discounts) + spare * lower) / total


@dataclass
class Model:
    """Where the tables are, the corpus totals, and the discounts for words, pairs and runs."""

    folder: str
    shards: int
    buckets: int
    train_tokens: int
    vocabulary: int
    types: int
    discounts: list[list[float]]
    unknown: float

    def _neighbours(self, numbers: np.ndarray) -> np.ndarray:
        """How many different words come before each, and what follows it."""
        result, known = np.zeros((len(numbers), 5), np.int64), np.flatnonzero(numbers != UNKNOWN)
        for shard, mine in _split(numbers[known] % np.uint32(self.shards)):
            result[known[mine]] = _open(f"{self.folder}/neighbours-{shard}")[0][:, numbers[known[mine]] // np.uint32(self.shards)].T
        return result

    def _table(self, name: str, buckets: np.ndarray, hashes: np.ndarray, width: int) -> np.ndarray:
        result = np.zeros((len(hashes), width), np.int64)
        for bucket, mine in _split(buckets):
            result[mine] = _find(f"{self.folder}/{name}-{bucket}", hashes[mine], width)
        return result

    def probabilities(self, tokens: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each token occurs in training, and its probability after the two before it."""
        numbers, counts, place = _numbers(tokens, self.folder, self.shards)
        neighbours = self._neighbours(numbers)
        single = _less(neighbours[:, 0], self.discounts[0]) / max(self.types, 1) + self.unknown
        places = _with_two_before(place, first)
        second, before, own = (numbers[p] for p in places)
        pairs = self._table("pairs", _bucket(before, own, self.buckets), mix(_key(before, own)), 1)[:, 0]
        after_one = _share(pairs, neighbours[places[1], 1:], self.discounts[1], single[places[2]])
        context, bucket = _key(before, second), _bucket(before, second, self.buckets)
        follow = self._table("contexts", bucket, mix(context), 4)
        seen = np.append(False, pairs[:-1] > 0)
        seen[first] = False
        follow[seen & (follow[:, 0] == 0)] = [1, 1, 0, 0]
        runs = self._table("runs", bucket, _run_hashes(context, own), 1)[:, 0]
        return counts[places[2]], _share(runs, follow, self.discounts[2], after_one)


def train(documents: DataFrame, text: str = "text") -> Model:
    """Count all ``documents`` and store the model in the shared folder for as long as the session lasts."""
    spark = documents.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = _local(new_folder(spark, "language-model"))
    n, vocabulary = count_words(documents, text, folder, shards)
    buckets = -(-n // _BUCKET_TOKENS) or 1
    pairs = count_runs(documents, text, folder, shards, buckets)
    neighbours = count_pairs(pairs, folder, shards)
    words = count_neighbours(neighbours, folder, shards)
    discounts = [_discounts_of(rows) for rows in (words, neighbours, pairs)]
    discard(pairs)
    ones, twos, types = words.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in (F.col("kinds")[0], F.col("kinds")[1], F.col("types")))).first()
    spare = np.dot([ones, twos, vocabulary - ones - twos], discounts[0])
    return Model(folder, shards, buckets, n, vocabulary, types, discounts, float(spare / types / (vocabulary + 1)) if types else 1.0)


def with_scores(documents: DataFrame, model: Model, columns: list[str], text: str = "text") -> DataFrame:
    """``columns`` of every document, its token counts, and log10 probabilities of its whole text.

    ``base_score`` is that of single words with 0.1 added to every count, ``score`` the model's.  NULL and empty texts are
    the end token alone.  Perplexity is ``10 ** (-score / n_tokens)``.
    """
    schema = documents.select(*columns).schema
    for name, kind in (("n_tokens", LongType()), ("n_known", LongType()), ("base_score", DoubleType()), ("score", DoubleType())):
        schema = schema.add(name, kind)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_tokens = np.log10(model.train_tokens + 0.1 * (model.vocabulary + 1))
        for batch in batches:
            results = [np.zeros((4, 0))]
            for tokens, first in _chunks(iter([batch.column(len(columns))]), _SCORED_AT_ONCE):
                counts, probabilities = model.probabilities(tokens, first)
                values = np.stack([np.ones(len(tokens)), counts > 0, np.log10(counts + 0.1) - all_tokens, np.log10(probabilities)])
                results.append(np.add.reduceat(values, first, axis=1))
            n_tokens, n_known, base, score = np.concatenate(results, axis=1)
            arrays = [pa.array(n_tokens.astype(np.int64)), pa.array(n_known.astype(np.int64)), pa.array(base), pa.array(score)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], *arrays], names=schema.names)

    return documents.select(*columns, F.col(text)).mapInArrow(compute, schema)
