"""Similar documents: exact join on the Jaccard similarity of word shingles, and its connected groups.

First, signatures split the documents into families so that no link leaves a family.  With all shingles in one order, the
rarest first, two similar sets have a common shingle among the first few of each; documents that share one of those
share a family.  Within a family a token-group matrix finds the links: similar documents form
groups, each group stores the union of its shingles, a document's overlap with that union bounds its overlap
with every member, and only groups that can reach the threshold are opened and compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sessionlens.llm.exchange import answers_in_order, ask
from sessionlens.llm.hashing import mix, run_hashes, text_blocks, words_of
from sessionlens.llm.repeats import changes, packed_by
from sessionlens.operators.components import connected_components
from sessionlens.staging import discard, stage

CELL_TOKENS = 1_000_000
"""Families with more shingles are compared in pairs of parts of about this size."""
SIGNATURES_AT_ONCE = 1_000_000


def shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, distinct sorted shingle hashes of all rows, where each row's begin) for blocks of texts.

    Shingles are runs of ``size`` words, A-Z taken as a-z; a text with fewer words is one shingle as a whole.
    """
    for block in text_blocks(texts):
        words = words_of(block, fold_case=True)
        count = np.diff(words.offsets)
        row = np.repeat(np.arange(block.rows), count)
        hashes = run_hashes(words.hashes, size)
        whole = row[: len(hashes)] == row[size - 1 :][: len(hashes)]
        rows, found = row[: len(hashes)][whole], hashes[whole]
        for short in np.flatnonzero((count > 0) & (count < size)):
            part = words.hashes[words.offsets[short] : words.offsets[short + 1]]
            rows, found = np.append(rows, short), np.append(found, run_hashes(part, len(part)))
        order = np.lexsort((found, rows))
        rows, found = rows[order], found[order]
        new = np.ones(len(rows), bool)
        new[1:] = (np.diff(rows) != 0) | (np.diff(found) != 0)
        yield block.first_row, found[new], np.searchsorted(rows[new], np.arange(block.rows + 1))


def _needed(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles of each set, in any order that all sets share, must hold one of every similar set.

    Similar sets share at least ``percent`` of either set, so the first shingle that they share cannot come after the
    others of a set: it is among the first ``100 - percent`` % and one more.
    """
    return sizes - (percent * sizes + 99) // 100 + 1


def _classes(hashes: np.ndarray, percent: int) -> np.ndarray:
    """The highest bits of each hash; of most sets, each class has over twice the needed shingles."""
    bits = int(np.log2(max(40 / max(100 - percent, 1), 1)))
    return (hashes >> np.uint64(63 - bits)) >> np.uint64(1)


def _in_first_classes(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """Which shingles can be among the needed ones, if all are put in order by class first."""
    classes, sizes = _classes(hashes, percent), np.diff(offsets)
    last = np.zeros(len(sizes), np.uint64)
    last[sizes > 0] = classes[(offsets[:-1] + _needed(sizes, percent) - 1)[sizes > 0]]
    return classes <= np.repeat(last, sizes)


def signatures(hashes: np.ndarray, frequencies: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, signature): two sets with a similarity of ``percent`` or more share at least one signature.

    ``hashes`` are the shingles of the sets' first classes, in order.  Within a class, shingles that few documents have come first, and one that
    no other document has is no signature.  Signatures differ by the size of the set: similar sets are of one size band or of neighbouring ones.
    """
    row = np.repeat(np.arange(len(sizes)), np.diff(offsets))
    order = np.lexsort((hashes, frequencies, _classes(hashes, percent), row))
    early = (np.arange(len(hashes)) - offsets[row] < _needed(sizes, percent)[row]) & (frequencies[order] > 1)
    row, found = row[early], hashes[order][early]
    band = np.floor(np.log(np.maximum(sizes, 1)) / np.log(100 / max(min(percent, 99), 1)) / (1 + 1e-9)).astype(np.uint64)[row]
    with np.errstate(over="ignore"):
        return np.tile(row, 2), np.concatenate([mix(found + mix(band + np.uint64(i))) for i in (1, 2)])


def describe(documents: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """``key``, the number of shingles and a fingerprint of the whole set."""
    schema = documents.select(key).schema.add("n_shingles", LongType()).add("fingerprint", LongType())

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, offsets in shingle_sets(batch.column(1), size):
                sizes = np.diff(offsets)
                with np.errstate(over="ignore"):
                    sums = np.concatenate([[0], np.cumsum(mix(hashes), dtype=np.uint64)]).astype(np.uint64)
                    prints = mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), pa.array(sizes.astype(np.int64)), pa.array(prints.view(np.int64))], names=schema.names
                )

    return documents.select(key, text).mapInArrow(compute, schema)


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few edges as connect what the edges between ``a`` and ``b`` connect: each node's to the smallest one that it reaches."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    ends, label = place.reshape(2, -1), np.arange(len(nodes))
    while True:
        roots = label[ends]
        apart = roots[0] != roots[1]
        if not apart.any():
            break
        np.minimum.at(label, roots.max(axis=0)[apart], roots.min(axis=0)[apart])
        while (label[label] != label).any():
            label = label[label]
    linked = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[linked], nodes[label[linked]]


def _by_signature(signs: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Edges that connect all nodes with a common signature, and each signature with its smallest node."""
    order = np.lexsort((nodes, signs))
    signs, nodes = signs[order], nodes[order]
    first = changes(signs)
    least = nodes[np.maximum.accumulate(np.where(first, np.arange(len(nodes)), 0))]
    return *_spanning(nodes, least), signs[first], nodes[first]


def _questions(hashes: bytes) -> tuple[np.ndarray, list[np.ndarray]]:
    """The low half of a hash is enough within its bucket: shingles that share it only seem more common."""
    distinct, counts = np.unique(np.frombuffer(hashes, np.uint64), return_counts=True)
    return distinct, [distinct.astype(np.uint32), counts.astype(np.uint32)]


def _frequencies(sent: list[list[bytes]]) -> list[np.ndarray]:
    """How many documents have each shingle, up to 255."""
    _, place = np.unique(np.frombuffer(b"".join(sent[0]), np.uint32), return_inverse=True)
    counts = np.minimum(np.bincount(place, np.frombuffer(b"".join(sent[1]), np.uint32)), 255).astype(np.uint8)
    return np.split(counts[place], np.cumsum([len(p) // 4 for p in sent[0]])[:-1])


def shared_signatures(documents: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all documents with a common signature.

    Each task connects its own documents first and passes on one for each signature, so no signature is
    ever held more often than there are tasks.
    """
    buckets = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["bucket", "a", "b", "signs", "nodes"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, hashes, offsets in shingle_sets(batch.column(1), size):
                wanted = _in_first_classes(hashes, offsets, percent)
                bounds = np.concatenate([[0], np.cumsum(wanted)])[offsets]
                arrays = [keys[first : first + len(offsets) - 1], hashes[wanted], bounds, np.diff(offsets)]
                yield pa.RecordBatch.from_arrays([pa.array([number]), *(pa.array([x.tobytes()], pa.binary()) for x in arrays)], names=["block", "keys", "hashes", "bounds", "sizes"])
                number += 1

    def flush(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        a, b, signs, nodes = _by_signature(*map(np.concatenate, zip(*held, strict=True)))
        for bucket, columns, nulls in ((a % buckets, [a, b], 0), ((signs >> np.uint64(33)).astype(np.int64) % buckets, [signs, nodes], 1)):
            numbers, packed = packed_by(bucket, columns)
            empty = [pa.nulls(len(numbers), pa.binary())] * 2
            yield pa.RecordBatch.from_arrays([pa.array(numbers), *(empty + packed if nulls else packed + empty)], names=names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                keys, bounds, sizes = (np.frombuffer(row[c], np.int64) for c in ("keys", "bounds", "sizes"))
                hashes = np.frombuffer(row["hashes"], np.uint64)
                distinct, place = np.unique(hashes, return_inverse=True)
                frequencies = answers_in_order(distinct, row["answers"], row["buckets"], np.uint8)[place]
                rows, found = signatures(hashes, frequencies, bounds, sizes, percent)
                held.append((found, keys[rows]))
                count += len(rows)
                if count > SIGNATURES_AT_ONCE:
                    yield from flush(held)
                    held, count = [], 0
        if count:
            yield from flush(held)

    def connect(group: pa.Table) -> pa.Table:
        a, b, signs, nodes = (np.frombuffer(b"".join(x for x in group.column(c).to_pylist() if x), np.uint64 if c == "signs" else np.int64) for c in names[1:])
        more_a, more_b, _, _ = _by_signature(signs, nodes)
        a, b = _spanning(np.concatenate([a, more_a]), np.concatenate([b, more_b]))
        return pa.table({"a": a, "b": b})

    keyed = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text)
    blocks = stage(keyed.mapInArrow(read, "block long, keys binary, hashes binary, bounds binary, sizes binary"), "shingles")
    found = ask(blocks, ["hashes"], _questions, _frequencies).mapInArrow(find, "bucket long, a binary, b binary, signs binary, nodes binary")
    edges = stage(found.groupBy("bucket").applyInArrow(connect, "a long, b long"), "signature-edges")
    discard(blocks)
    return edges


def link_sets(hashes: np.ndarray, offsets: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first set that it is linked to, directly or through others, by a token-group matrix."""
    count, sizes = len(offsets) - 1, np.diff(offsets)
    tokens, local = np.unique(hashes, return_inverse=True)
    # Similar sets have the same smallest hash more often than not, and so get into one group.
    order = np.lexsort((sizes, hashes[np.minimum(offsets[:-1], len(hashes) - 1)]))
    groups = np.array_split(order, max(1, round(count**0.5 / 4)))
    members = [np.concatenate([local[offsets[i] : offsets[i + 1]] for i in group]) for group in groups]
    starts = [np.concatenate([[0], np.cumsum(sizes[group])[:-1]]) for group in groups]
    matrix = np.zeros((len(groups), len(tokens)), bool)
    for row, own in zip(matrix, members, strict=True):
        row[own] = True
    smallest = np.array([sizes[group].min() for group in groups])
    label, held = np.arange(count), {i: [i] for i in range(count)}
    present = np.zeros(len(tokens), bool)
    for query in range(count):
        own = local[offsets[query] : offsets[query + 1]]
        bound = matrix[:, own].sum(axis=1)
        present[own] = True
        for g in np.flatnonzero((100 + percent) * bound >= percent * (len(own) + np.maximum(smallest, (percent * len(own)) // 100))):
            group = groups[g]
            if (label[group] == label[query]).all():
                continue
            overlap = np.add.reduceat(present[members[g]], starts[g], dtype=np.int64)
            for other in group[100 * overlap >= percent * (sizes[group] + len(own) - overlap)]:
                a, b = sorted((label[query], label[other]))
                if a != b:
                    label[held[b]] = a
                    held[a] += held.pop(b)
        present[own] = False
    return label


def _links(families: DataFrame, documents: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Edges that connect the similar documents of each family, at most one for each document and cell."""
    parts = families.groupBy("family").agg(F.ceil(F.sum("n_shingles") / CELL_TOKENS).alias("parts"))
    mine = F.pmod(F.xxhash64("node"), F.col("parts"))
    cells = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(mine, other).alias("low"), F.greatest(mine, other).alias("high")))
    placed = families.join(parts, "family").select("node", "family", F.explode(cells).alias("cell"))
    # Texts are shuffled to their families at every size; there can be too many families to send to all executors.
    rows = placed.hint("merge").join(documents.select(F.col(key).alias("node"), F.col(text).alias("text")), "node").select(
        "node", "family", "cell.low", "cell.high", "text"
    )

    def connect(group: pa.Table) -> pa.Table:
        nodes = group.column("node")
        hashes, offsets = [], [np.zeros(1, np.int64)]
        for _, found, bounds in shingle_sets(group.column("text"), size):
            offsets.append(bounds[1:] + offsets[-1][-1])
            hashes.append(found)
        label = link_sets(np.concatenate(hashes), np.concatenate(offsets), percent)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": nodes.take(pa.array(linked)), "b": nodes.take(pa.array(label[linked]))})

    schema = rows.select(F.col("node").alias("a"), F.col("node").alias("b")).schema
    return rows.groupBy("family", "low", "high").applyInArrow(connect, schema)


def similar_groups(documents: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links, for every document.

    Keys are integers.  Two documents link if the Jaccard similarity of their shingle sets is ``percent`` or more.  Texts without words link
    with nothing.  Rows that share a key count as one document; a row with a NULL key takes the group of its copies.
    """
    sets = stage(describe(documents, key, text, size), "shingle-sets")
    classes = sets.where(f"n_shingles > 0 and {key} is not null").groupBy("fingerprint", "n_shingles").agg(F.min(key).alias("first"))
    families = connected_components(shared_signatures(documents, key, text, size, percent)).withColumnRenamed("component", "family")
    distinct = families.join(classes.select(F.col("first").alias("node"), "n_shingles"), "node")
    sized = stage(distinct, "families")
    components = connected_components(_links(sized, documents, key, text, size, percent))
    grouped = classes.join(components, F.col("first") == F.col("node"), "left").select(
        "fingerprint", "n_shingles", F.coalesce("component", "first").alias("component")
    )
    return sets.join(grouped, ["fingerprint", "n_shingles"], "left").select(
        key, "n_shingles", F.coalesce("component", key).alias("component_id")
    )
