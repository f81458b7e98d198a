"""Finding every repeated window of a corpus without moving all of its windows.

Of each window of ``window`` items (words or bytes), the run of ``run`` items with the smallest hash is its anchor.
Equal windows have equal anchors, and neighbouring windows mostly share one.  So three steps suffice: find the anchors that occur more
than once, cut the texts around those into segments of windows with one anchor, and compare
windows only among segments with equal anchors.

Each task first settles what repeats within itself, so a passage found in a large part of all documents
reaches the next step at most once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.hashing import TextBlock, text_blocks, window_minima
from sessionlens.staging import stage

_AT_ONCE = 2_000_000


@dataclass
class Items:
    """What a block's texts consist of: ``hashes`` of runs by their first item, and where each text's items begin."""

    runs: np.ndarray
    offsets: np.ndarray


@dataclass
class Segments:
    """Runs of windows with one anchor: the text's key, first and number of windows, anchor, and content."""

    keys: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray
    payloads: list[bytes]

    @staticmethod
    def concat(parts: list[Segments]) -> Segments:
        arrays = [np.concatenate([getattr(p, f) for p in parts]) for f in ("keys", "starts", "counts", "anchors", "contents")]
        return Segments(*arrays, [payload for p in parts for payload in p.payloads])


@dataclass(frozen=True)
class Method:
    """How texts are read and compared.

    ``settle`` takes the segments of some anchors, all that there are, and returns (key, start, end) of every item range that repeats
    an earlier one.  ``within`` says whether a repeat inside one text counts.
    """

    window: int
    run: int
    within: bool
    items: Callable[[TextBlock], Items]
    cut: Callable[[TextBlock, np.ndarray, np.ndarray], tuple[np.ndarray, list[bytes]]]
    settle: Callable[[Segments], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _anchored(items: Items, method: Method) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first window's item, anchor's item) of every full window of the block."""
    at = window_minima(items.runs, method.window - method.run + 1)
    sizes = np.maximum(np.diff(items.offsets) - method.window + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    first = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + items.offsets[text]
    return text, first, at[first]


def changes(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before."""
    result = np.ones(len(columns[0]), bool)
    result[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return result


def after_first(groups: np.ndarray, keys: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For rows sorted by group, key and start: whether a row's key or start is larger than that of its group's first.

    A text delivered twice has rows with one key and start; none of them is later.
    """
    leader = np.maximum.accumulate(np.where(changes(groups), np.arange(len(groups)), 0)) if len(groups) else np.zeros(0, np.int64)
    return (keys != keys[leader]) | (starts != starts[leader])


def packed_by(buckets: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[pa.Array]]:
    """The distinct buckets, and for each column the bytes of its values in every bucket."""
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(changes(buckets[order])) if len(order) else order
    ends = np.append(starts[1:], len(order))
    return buckets[order][starts], [pa.array([c[order[a:b]].tobytes() for a, b in zip(starts, ends, strict=False)], pa.binary()) for c in columns]


def with_order(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and ``text`` with a number ``_order`` that rises with the key and tells different texts of one key apart.

    It is the key itself, unless some key has several texts.
    """
    rows = documents.select(key, text)
    texts = rows.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("_key"), F.xxhash64(text).alias("_content")).distinct()
    if texts.groupBy("_key").count().where("count > 1").isEmpty():
        return rows.withColumn("_order", F.col(key).cast("long"))
    sorted_texts = texts.repartitionByRange("_key", "_content").sortWithinPartitions("_key", "_content")
    numbers = stage(sorted_texts.withColumn("_order", F.monotonically_increasing_id()), "text-order")
    same = (F.col(key).cast("long") == F.col("_key")) & (F.xxhash64(text) == F.col("_content"))
    return rows.join(numbers, same, "left").select(key, text, "_order")


def _repeated_anchors(documents: DataFrame, key: str, text: str, method: Method, buckets: int) -> DataFrame:
    """``key`` and ``anchors``: the hashes of its anchors that occur more than once in the corpus."""

    def known(keys: np.ndarray, anchors: np.ndarray) -> pa.RecordBatch:
        numbers, packed = packed_by(keys, [anchors])
        n = len(numbers)
        return pa.RecordBatch.from_arrays(
            [pa.array(numbers % buckets), pa.array(numbers), packed[0], pa.nulls(n, pa.binary())], names=["bucket", "key", "anchors", "keys"]
        )

    def flush(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys, anchors, often = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(anchors, kind="stable")
        keys, anchors, often = keys[order], anchors[order], often[order]
        first = changes(anchors)
        repeated = np.bincount(np.cumsum(first) - 1, np.where(often, 2, 1))[np.cumsum(first) - 1] > 1
        yield known(keys[repeated], anchors[repeated])
        numbers, packed = packed_by((anchors[first] >> np.uint64(33)).astype(np.int64) % buckets, [anchors[first], keys[first]])
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.nulls(len(numbers), pa.int64()), *packed], names=["bucket", "key", "anchors", "keys"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            all_keys = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for block in text_blocks(batch.column(1)):
                items = method.items(block)
                row, _, at = _anchored(items, method)
                places = changes(row, at)
                row, anchors = row[places], items.runs[at[places]]
                order = np.lexsort((anchors, row))
                row, anchors = row[order], anchors[order]
                once = np.flatnonzero(changes(row, anchors))
                often = np.diff(np.append(once, len(row))) > 1
                held.append((all_keys[block.first_row + row[once]], anchors[once], often & method.within))
                size += len(once)
                if size > _AT_ONCE:
                    yield from flush(held)
                    held, size = [], 0
        if size:
            yield from flush(held)

    def compare(group: pa.Table) -> pa.Table:
        done = group.filter(pc.is_valid(group.column("key")))
        rest = group.filter(pc.is_null(group.column("key")))
        anchors, keys = (np.frombuffer(b"".join(rest.column(c).to_pylist()), kind) for c, kind in (("anchors", np.uint64), ("keys", np.int64)))
        order = np.argsort(anchors, kind="stable")
        anchors, keys = anchors[order], keys[order]
        first = changes(anchors)
        repeated = ~first | ~np.append(first[1:], True)
        numbers, packed = packed_by(keys[repeated], [anchors[repeated]])
        return pa.concat_tables([done.select(["key", "anchors"]), pa.table({"key": numbers, "anchors": packed[0]})])

    found = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text).mapInArrow(find, "bucket long, key long, anchors binary, keys binary")
    return found.groupBy("bucket").applyInArrow(compare, "key long, anchors binary").groupBy("key").agg(F.collect_list("anchors").alias("anchors"))


def _ranges(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """The ranges with those that touch or overlap joined."""
    order = np.lexsort((starts, keys))
    keys, starts, ends = keys[order], starts[order], ends[order]
    if len(keys):
        # Raising each key's positions above all of the one before lets one running maximum serve all of them.
        lift = np.cumsum(changes(keys)) * (int(ends.max()) + 1)
        reach = np.maximum.accumulate(ends + lift)
        first = np.flatnonzero(np.append(True, starts[1:] + lift[1:] > reach[:-1]))
        last = np.append(first[1:], len(keys)) - 1
        keys, starts, ends = keys[first], starts[first], (reach - lift)[last]
    return pa.table({"key": keys.astype(np.int64), "start": starts.astype(np.int64), "end": ends.astype(np.int64)})


def repeated_ranges(documents: DataFrame, key: str, text: str, method: Method) -> DataFrame:
    """``key`` and ``ranges``: the sorted item ranges [start, end) of the text that repeat an earlier window.

    ``key`` must be an integer; a smaller one is earlier.  Rows with a NULL key neither repeat nor are repeated.
    """
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchors = stage(_repeated_anchors(documents, key, text, method, buckets), "repeated-anchors")
    names = ["bucket", "keys", "starts", "counts", "anchors", "contents", "sizes", "payloads"]

    def flush(held: list[Segments]) -> Iterator[pa.RecordBatch]:
        segments = Segments.concat(held)
        order = np.lexsort((segments.starts, segments.keys, segments.contents))
        if len(order):
            order = order[changes(segments.contents[order], segments.keys[order], segments.starts[order])]
        contents, keys, starts = segments.contents[order], segments.keys[order], segments.starts[order]
        settled = after_first(contents, keys, starts if method.within else np.zeros_like(starts))
        copies, rest = order[settled], order[~settled]
        ends = segments.starts + segments.counts + method.window - 1
        done = _ranges(segments.keys[copies], segments.starts[copies], ends[copies])
        nulls = pa.nulls(1, pa.binary())
        packed = [pa.array([done.column(c).to_numpy().tobytes()], pa.binary()) for c in ("key", "start", "end")]
        yield pa.RecordBatch.from_arrays([pa.array([int(copies.sum() % buckets)]), *packed, nulls, nulls, nulls, nulls], names=names)
        bucket = (segments.anchors[rest] >> np.uint64(33)).astype(np.int64) % buckets
        order = np.argsort(bucket, kind="stable")
        rest, bucket = rest[order], bucket[order]
        begins = np.flatnonzero(changes(bucket)) if len(bucket) else order
        for a, b in zip(begins, np.append(begins[1:], len(bucket)), strict=False):
            mine = rest[a:b]
            payloads = [segments.payloads[i] for i in mine]
            columns = [getattr(segments, c)[mine].tobytes() for c in names[1:6]]
            sizes = np.array([len(p) for p in payloads], np.int64).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([int(bucket[a])]), *(pa.array([c], pa.binary()) for c in (*columns, sizes, b"".join(payloads)))], names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            keys, lists = batch.column(0).to_numpy(), batch.column(2)
            for block in text_blocks(batch.column(1)):
                items = method.items(block)
                row, first, at = _anchored(items, method)
                begins = np.flatnonzero(changes(row, at))
                row, first, anchors = row[begins], first[begins], items.runs[at[begins]]
                counts = np.diff(np.append(begins, len(at)))
                wanted = np.zeros(len(begins), bool)
                bounds = np.searchsorted(row, np.arange(block.rows + 1))
                for text_row in range(block.rows):
                    part = slice(bounds[text_row], bounds[text_row + 1])
                    repeated = np.frombuffer(b"".join(lists[block.first_row + text_row].as_py()), np.uint64)
                    wanted[part] = np.isin(anchors[part], repeated)
                row, first, anchors, counts = row[wanted], first[wanted], anchors[wanted], counts[wanted].astype(np.int64)
                contents, payloads = method.cut(block, first, counts)
                held.append(Segments(keys[block.first_row + row], first - items.offsets[row], counts, anchors, contents, payloads))
                size += sum(map(len, payloads))
                if size > 8 * _AT_ONCE:
                    yield from flush(held)
                    held, size = [], 0
        if held:
            yield from flush(held)

    def settle(group: pa.Table) -> pa.Table:
        parts, done = [], [np.zeros((3, 0), np.int64)]
        for row in group.select(names[1:]).to_pylist():
            numbers = [np.frombuffer(row[c], np.int64) for c in names[1:4]]
            if row["payloads"] is None:
                done.append(np.array(numbers))
                continue
            ends = np.cumsum(np.frombuffer(row["sizes"], np.int64))
            payloads = [row["payloads"][a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
            parts.append(Segments(*numbers, *(np.frombuffer(row[c], np.uint64) for c in names[4:6]), payloads))
        if parts:
            done.append(np.array(method.settle(Segments.concat(parts)), np.int64).reshape(3, -1))
        return _ranges(*np.concatenate(done, axis=1))

    texts = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).join(anchors, "key")
    rows = texts.mapInArrow(cut, "bucket long, " + ", ".join(f"{c} binary" for c in names[1:]))
    found = rows.groupBy("bucket").applyInArrow(settle, "key long, start long, end long")
    return found.groupBy(F.col("key").alias(key)).agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("ranges"))

