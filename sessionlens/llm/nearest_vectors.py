"""Nearest neighbours by largest inner product, as a join of blocks of query and candidate vectors.

Every vector is rounded to whole numbers of one byte.  The products of a tile of such codes, with a bound on what rounding can have
changed, tell which pairs can still be among a query's nearest.  Only those are computed from the original vectors, so the
result is exact.  Each block gives its nearest in order, and heaps merge the blocks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.repeats import changes

BLOCK_ROWS = 65_536
"""Blocks hold about this many vectors at most, and in small tables not under a sixteenth of it."""
_TILE = 1024, 8192
_VALUES_AT_ONCE = 8_000_000


class Codes:
    """Vectors as whole numbers from -127 to 127 times a scale, with the lengths of both forms and of their difference."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.scale = np.maximum(np.abs(vectors).max(axis=1), np.finfo(float).tiny * 127) / 127
        codes = np.rint(vectors / self.scale[:, None])
        self.codes = codes.astype(np.int8)
        rounded = codes * self.scale[:, None]
        self.length, self.rounded, self.error = (np.linalg.norm(x, axis=1) * (1 + 1e-12) for x in (vectors, rounded, vectors - rounded))


def tile_products(queries: Codes, candidates: Codes, rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of a tile's codes, and how far those of the original vectors can be from them."""
    exact_in = np.float32 if 127 * 127 * queries.codes.shape[1] < 1 << 24 else np.float64  # sums of whole numbers stay exact
    product = (queries.codes[rows].astype(exact_in) @ candidates.codes[columns].astype(exact_in).T).astype(np.float64)
    product *= queries.scale[rows, None]
    product *= candidates.scale[columns]
    bound = queries.error[rows, None] * candidates.length[columns]
    bound += queries.rounded[rows, None] * (candidates.error[columns] + 1e-12 * candidates.length[columns])
    return product, bound


def _exact(queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Inner products of pairs, added up in the same order for every pair, so that equal vectors tie."""
    step = max(_VALUES_AT_ONCE // queries.shape[1], 1)
    parts = [slice(i, i + step) for i in range(0, len(rows), step)]
    return np.concatenate([np.zeros(0), *((queries[rows[p]] * candidates[columns[p]]).sum(axis=1) for p in parts)])


def _leading(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """The places of each row's first ``count`` pairs: highest score first, then smallest id."""
    order = np.lexsort((ids, -scores, rows))
    begins = np.flatnonzero(changes(rows[order]))
    nth = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[nth < count]


def _few_copies(ids: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """Places of all vectors but those with ``count`` equal ones of smaller id or more, which no query can have among its nearest."""
    _, copy = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_inverse=True)
    return _leading(copy, ids, np.zeros(len(ids)), count)


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """(place of the query, id, score) of each query's ``count`` nearest candidates with another id, nearest first."""
    kept = _few_copies(ids, vectors, count + 1)
    ids, vectors = ids[kept], vectors[kept]
    query_codes, codes = Codes(queries), Codes(vectors)
    found = []
    for top in range(0, len(queries), _TILE[0]):
        rows = slice(top, min(top + _TILE[0], len(queries)))
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        least = np.full(rows.stop - top, -np.inf)
        for left in range(0, len(vectors), _TILE[1]):
            columns = slice(left, min(left + _TILE[1], len(vectors)))
            product, bound = tile_products(query_codes, codes, rows, columns)
            if columns.stop - left > count + 1:  # one of them may be the query itself
                sure = np.partition(product - bound, -count - 1, axis=1)[:, -count - 1]
                least = np.fmax(least, sure)
            product += bound
            row, column = np.nonzero(~(product < least[:, None]))  # what overflowed is computed as well
            other = ids[left + column] != query_ids[top + row]
            row, column = row[other], left + column[other]
            pairs = np.append(best[0], row), np.append(best[1], ids[column]), np.append(best[2], _exact(queries, vectors, top + row, column))
            leading = _leading(*pairs, count)
            best = tuple(x[leading] for x in pairs)
            full = np.bincount(best[0], minlength=len(least)) == count
            last = np.zeros(len(least))
            last[best[0]] = best[2]  # rows are in order, so the last of each row stays
            least[full] = np.fmax(least[full], last[full])
        found.append((top + best[0], *best[1:]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", count: int = 20) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``key`` and ``score`` of the ``count`` vectors with the largest inner product with each query.

    Queries are the rows that meet ``is_query``; candidates are all rows with another key.  Ties go to the smaller key, an integer.
    Rows without key and vectors that are NULL, empty, zero, or hold a NULL or a number that isn't finite take no part.  Only vectors
    of equal length are compared.  Of rows with one key, the one with the shortest and smallest vector counts.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col(key).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    rows = usable.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    total, queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(-(-total // BLOCK_ROWS), min(tasks, -(-total // (BLOCK_ROWS // 16))), 1)
    query_blocks = max(-(-queries // BLOCK_ROWS), 1)

    def cells(query_block: Column, block: Column, as_query: bool) -> DataFrame:
        part = rows.where("is_query") if as_query else rows
        return part.select("id", "vector", F.lit(as_query).alias("as_query"), query_block.alias("query_block"), block.alias("block"))

    def own(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))

    def compare(group: pa.Table) -> pa.Table:
        lengths = np.asarray(pc.list_value_length(group.column("vector")))
        values, begins = group.column("vector").combine_chunks().flatten().to_numpy(), np.cumsum(lengths) - lengths
        ids, as_query = group.column("id").to_numpy(), np.asarray(group.column("as_query"))
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]

        def once(chosen: np.ndarray) -> np.ndarray:
            """The rows of ``chosen``, in order of their ids, with the shortest vector of each id."""
            chosen = chosen[np.lexsort((lengths[chosen], ids[chosen]))]
            first = changes(ids[chosen])
            return chosen[lengths[chosen] == lengths[chosen][first][np.cumsum(first) - 1]]

        def take(chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
            chosen = chosen[lengths[chosen] == length]
            vectors = values[begins[chosen][:, None] + np.arange(length)]
            if not changes(ids[chosen]).all():
                order = np.lexsort((*vectors.T[::-1], ids[chosen]))
                order = order[changes(ids[chosen][order])]
                chosen, vectors = chosen[order], vectors[order]
            return ids[chosen], vectors

        queries, candidates = once(np.flatnonzero(as_query)), once(np.flatnonzero(~as_query))
        for length in np.intersect1d(lengths[queries], lengths[candidates]):
            query_ids, query_vectors = take(queries, length)
            place, near, scores = nearest_in_block(query_ids, query_vectors, *take(candidates, length), count)
            results.append((query_ids[place], near, scores))
        query_ids, near, scores = map(np.concatenate, zip(*results, strict=True))
        begins = np.flatnonzero(changes(query_ids))
        bounds = pa.array(np.append(begins, len(query_ids)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x)) for x in (near, scores)]
        return pa.table([pa.array(query_ids[begins]), *lists], names=["query_id", "ids", "scores"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], []]
            for query, lists in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                blocks_in_order = [zip((-s for s in block["scores"]), block["ids"], strict=True) for block in lists]
                for rank, (score, near) in enumerate(islice(heapq.merge(*blocks_in_order), count), 1):
                    for column, value in zip(columns, (query, rank, near, -score), strict=True):
                        column.append(value)
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()), strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["query_id", "rank", key, "score"])

    tiles = cells(own(query_blocks), every(blocks), True).unionByName(cells(every(query_blocks), own(blocks), False))
    nearest = tiles.groupBy("query_block", "block").applyInArrow(compare, "query_id long, ids array<long>, scores array<double>")
    lists = nearest.groupBy("query_id").agg(F.collect_list(F.struct("ids", "scores")).alias("lists"))
    return lists.mapInArrow(merge, f"query_id long, rank int, `{key}` long, score double")
