"""Removing every byte that belongs to a long string seen earlier in the corpus, by suffix sorting.

Segments of text that may repeat are gathered by their anchors and sorted in two stages.  Only suffixes smaller
than their successor are sorted directly; one scan over the buckets of first bytes then puts each remaining suffix in place from the
suffix that follows it in the text.  Neighbours whose common prefix is long enough are repeats.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.hashing import TextBlock, byte_window_hashes, mix
from sessionlens.llm.repeats import Items, Method, Segments, after_first, repeated_ranges, with_order

_ANCHOR = 28


def _eights(text: np.ndarray, depth: int) -> np.ndarray:
    """The eight bytes from each position as one number that sorts alike; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)]).astype(np.uint64)
    width = 1
    while width < 8:
        padded = (padded[:-width] << np.uint64(8 * width)) | padded[width:]
        width *= 2
    return padded


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """For each position, whether its suffix is smaller than the one after it."""
    rises = np.zeros(len(text), bool)
    changes = np.flatnonzero(text[1:] != text[:-1])
    following = np.searchsorted(changes, np.arange(len(text)))
    known = following < len(changes)
    at = changes[following[known]]
    rises[known] = text[at + 1] > text[at]
    return rises


def _tied(values: np.ndarray) -> np.ndarray:
    """True for values equal to the one before or after."""
    same, result = values[1:] == values[:-1], np.zeros(len(values), bool)
    result[1:] |= same
    result[:-1] |= same
    return result


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """All suffixes in the order of their first ``depth`` bytes (at least)."""
    eights, rises = _eights(text, depth), smaller_than_next(text)
    direct = np.flatnonzero(rises)
    direct = direct[np.argsort(eights[direct], kind="stable")]
    group = np.cumsum(np.append(True, np.diff(eights[direct]) != 0)) if len(direct) else direct
    open_ = np.arange(len(direct))
    for at in range(8, depth, 8):
        open_ = open_[_tied(group[open_])]
        if not len(open_):
            break
        values = eights[direct[open_] + at]
        order = np.lexsort((values, group[open_]))
        direct[open_], values = direct[open_][order], values[order]
        new = np.append(True, (np.diff(group[open_]) != 0) | (np.diff(values) != 0))
        group[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))] + len(text)
    bounds = np.searchsorted(text[direct], np.arange(257))
    arrived: list[list[np.ndarray]] = [[] for _ in range(256)]
    result = []

    def induce(suffixes: np.ndarray) -> None:
        """Put the suffixes one byte longer at the next free places of their buckets."""
        before = suffixes[suffixes > 0] - 1
        before = before[~rises[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        starts = np.flatnonzero(np.append(True, np.diff(first) != 0)) if len(first) else order
        for a, b in zip(starts, np.append(starts[1:], len(first)), strict=False):
            arrived[first[a]].append(before[a:b])

    induce(np.array([len(text)]))
    for byte in range(256):
        done = 0
        while done < len(arrived[byte]):  # a run of one byte induces into its own bucket
            news = np.concatenate(arrived[byte][done:])
            done = len(arrived[byte])
            result.append(news)
            induce(news)
        own = direct[bounds[byte] : bounds[byte + 1]]
        result.append(own)
        induce(own)
    return np.concatenate(result)


def equal_to_previous(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in order, whether it has ``length`` bytes or more in common with the one before it."""
    eights = _eights(text, length)
    equal = np.zeros(len(order), bool)
    open_ = np.arange(1, len(order))
    for at in [*range(0, length - 8, 8), max(length - 8, 0)]:
        difference = eights[order[open_] + at] ^ eights[order[open_ - 1] + at]
        open_ = open_[(difference >> np.uint64(8 * max(8 - length, 0))) == 0]
    equal[open_] = True
    return equal


def _method(window: int) -> Method:
    run = min(_ANCHOR, window)

    def items(block: TextBlock) -> Items:
        return Items(byte_window_hashes(block, run), block.offsets)

    def cut(block: TextBlock, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        hashes = byte_window_hashes(block, window)
        with np.errstate(over="ignore"):
            contents = mix(hashes[first] + mix(hashes[first + counts - 1] + counts.astype(np.uint64)))
        data = block.bytes.tobytes()
        return contents, [data[a : a + n + window - 1] for a, n in zip(first.tolist(), counts.tolist(), strict=True)]

    def settle(segments: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Equal segments: all but the earliest are repeats as a whole.
        order = np.lexsort((segments.starts, segments.keys, segments.contents))
        first = np.append(True, np.diff(segments.contents[order]) != 0)
        copies, mine = order[after_first(segments.contents[order], segments.keys[order], segments.starts[order])], order[first]
        ends = segments.starts + segments.counts + window - 1
        text = np.frombuffer(b"".join([segments.payloads[i] for i in mine]), np.uint8)
        sizes = segments.counts[mine] + window - 1
        begins = np.cumsum(sizes) - sizes
        suffixes = suffix_order(text, window)
        group = np.cumsum(~equal_to_previous(text, suffixes, window))
        owner = np.repeat(np.arange(len(mine)), sizes)[suffixes]
        inside = suffixes - begins[owner]
        full = inside < segments.counts[mine][owner]
        suffixes, group, owner, inside = suffixes[full], group[full], owner[full], inside[full]
        several = _tied(group)
        group, keys, starts = group[several], segments.keys[mine][owner[several]], (segments.starts[mine][owner] + inside)[several]
        order = np.lexsort((starts, keys, group))
        later = order[after_first(group[order], keys[order], starts[order])]
        return (
            np.concatenate([segments.keys[copies], keys[later]]),
            np.concatenate([segments.starts[copies], starts[later]]),
            np.concatenate([ends[copies], starts[later] + window]),
        )

    return Method(window, run, True, items, cut, settle)


def without_repeated_bytes(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes, of every document.

    A byte goes if a string of ``length`` bytes around it also starts earlier: in a document with a smaller key, or further to the
    front of the same one.  Strings are judged on the texts as given.  NULL texts are empty; rows with a NULL key stay whole.
    Equal rows are treated alike; different texts of one key count as documents of their own.
    """
    ordered = with_order(documents, key, text)
    ranges = repeated_ranges(ordered, "_order", text, _method(length))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def keep(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for value, spans in zip(texts, removed, strict=True):
            data, kept, end, n_spans = (value or "").encode(), [], 0, 0
            for span in spans if spans is not None else ():
                if span["start"] > end or not n_spans:
                    kept.append(data[end : span["start"]])
                    n_spans += 1
                end = max(end, span["end"])
            kept = b"".join([*kept, data[end:]])
            rows.append((len(data), len(data) - len(kept), n_spans, kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return ordered.join(ranges, "_order", "left").select(key, keep(text, "ranges").alias("result")).select(key, "result.*")
