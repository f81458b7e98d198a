"""Removing passages that repeat, word for word, what an earlier document says.

The corpus is a de Bruijn graph: every run of 13 words is an edge.  Runs of edges between two anchors, which depend on content only,
are compacted to one path; equal paths are settled at once, and only paths that share an anchor but differ are
compared edge by edge.  The coordinates of each edge in its document tell which words go.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.hashing import TextBlock, mix, run_hashes, words_of
from sessionlens.llm.repeats import Items, Method, Segments, repeated_ranges, with_order

_ANCHOR = 5
_SPACES = str.maketrans(dict.fromkeys("\t\n\x0b\x0c\r", " "))


def _method(window: int) -> Method:
    run = min(_ANCHOR, window)

    def items(block: TextBlock) -> Items:
        words = words_of(block, fold_case=False)
        return Items(run_hashes(words.hashes, run), words.offsets)

    def cut(block: TextBlock, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        edges = run_hashes(words_of(block, fold_case=False).hashes, window)
        with np.errstate(over="ignore"):
            sums = np.concatenate([[0], np.cumsum(mix(edges ^ np.uint64(window)), dtype=np.uint64)]).astype(np.uint64)
            contents = mix(sums[first + counts] - sums[first] + counts.astype(np.uint64))
        return contents, [edges[a : a + n].tobytes() for a, n in zip(first, counts, strict=True)]

    def settle(paths: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        edges = np.frombuffer(b"".join(paths.payloads), np.uint64)
        keys = np.repeat(paths.keys, paths.counts)
        starts = np.arange(len(edges)) - np.repeat(np.cumsum(paths.counts) - paths.counts, paths.counts) + np.repeat(paths.starts, paths.counts)
        order = np.lexsort((keys, edges))
        first = np.append(True, np.diff(edges[order]) != 0)
        earliest = keys[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
        later = order[keys[order] > earliest]
        return keys[later], starts[later], starts[later] + window

    return Method(window, run, False, items, cut, settle)


def without_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """``key``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined by one space, of every document.

    A word goes if a run of ``window`` words around it also starts in a document with a smaller key.  All runs are judged on the
    texts as given.  NULL texts have no words; rows with a NULL key stay whole, and equal rows are compared with other keys only.
    Different texts of one key count as documents of their own.
    """
    ordered = with_order(documents, key, text)
    ranges = repeated_ranges(ordered, "_order", text, _method(window))

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def keep(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for value, spans in zip(texts, removed, strict=True):
            words = [word for word in (value or "").translate(_SPACES).split(" ") if word]
            kept, end = [], 0
            for span in spans if spans is not None else ():
                kept += words[end : max(span["start"], end)]
                end = max(end, span["end"])
            kept += words[end:]
            rows.append((len(words), len(words) - len(kept), " ".join(kept)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return ordered.join(ranges, "_order", "left").select(key, keep(text, "ranges").alias("result")).select(key, "result.*")
