"""Telling every block of a corpus what the whole corpus knows about the block's own items.

Each block of texts sends a question for each of its distinct items to the bucket that the item's hash belongs to.  There all
blocks' questions about an item meet, and every block gets its answers back.  So no task ever holds more than its share of all
items, and an item found everywhere costs one question for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.repeats import packed_by


def pack_numbers(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed byte by byte: their high bytes are mostly equal."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpack_numbers(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _buckets(hashes: np.ndarray, count: int) -> np.ndarray:
    return (hashes >> np.uint64(33)).astype(np.int64) % count


def ask(
    blocks: DataFrame,
    columns: list[str],
    questions: Callable[..., tuple[np.ndarray, list[np.ndarray]]],
    answer: Callable[[list[list[np.ndarray]]], list[np.ndarray]],
) -> DataFrame:
    """``blocks``, a stored table with a number ``block`` for each row, with a column ``answers`` for :func:`answers_in_order`.

    ``questions`` takes the values of ``columns`` and gives each item's hash and the arrays to send.  ``answer`` takes the arrays that some
    blocks sent about the items of a bucket, and gives each of these blocks an array of answers in the same order.
    """
    count = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kinds = ["items", "values"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, *values in ([c[i].as_py() for c in batch.columns] for i in range(len(batch))):
                hashes, arrays = questions(*values)
                numbers, packed = packed_by(_buckets(hashes, count), [a.view(np.uint8).reshape(len(a), -1) for a in arrays])
                yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(np.full(len(numbers), block)), *packed], names=["bucket", "block", *kinds])

    def reply(group: pa.Table) -> pa.Table:
        answers = answer([group.column(k).to_pylist() for k in kinds])
        return pa.table({"block": group.column("block"), "bucket": group.column("bucket"), "answer": pa.array([a.tobytes() for a in answers], pa.binary())})

    sent = blocks.select("block", *columns).mapInArrow(send, "bucket long, block long, " + ", ".join(f"{k} binary" for k in kinds))
    replies = sent.groupBy("bucket").applyInArrow(reply, "block long, bucket long, answer binary")
    return blocks.join(replies.groupBy("block").agg(F.collect_list(F.struct("bucket", "answer")).alias("answers")), "block", "left").withColumn("buckets", F.lit(count))


def answers_in_order(hashes: np.ndarray, answers: list[dict] | None, buckets: int, kind: type) -> np.ndarray:
    """A block's answers in the order of the items with these ``hashes``."""
    received = sorted(answers or [], key=lambda a: a["bucket"])
    result = np.zeros(len(hashes), kind)
    result[np.argsort(_buckets(hashes, buckets), kind="stable")] = np.frombuffer(b"".join(a["answer"] for a in received), kind)
    return result
