"""Aligning two tokenizers on the same texts, and counting which of their tokens meet.

Both cut a text into tokens.  Where tokens of both end at one byte, a group of tokens ends that covers the same bytes in either.  The
shorter list of ends is sought in the longer one by galloping: from a likely place, in doubling steps, then by halving.

Texts are encoded once, in blocks.  For counts over the whole corpus, each block asks for the token pairs that it holds; the
answers come back to the block, so no task needs the counts of all pairs.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.exchange import answers_in_order, ask
from sessionlens.llm.hashing import mix, text_blocks
from sessionlens.llm.repeats import changes

BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""What byte-level tokenizers split texts into before they merge bytes."""
COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class Vocabulary:
    """The bytes of every token of a tokenizer, and how often it puts which tokens into a text."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        numbers = [str(i).encode() for i in range(len(tokens))]
        width = len(numbers[-1]) + 1
        # Each id as text with the mark that can follow it: a comma, a bar, or a semicolon.
        self.written = np.array([[n + mark for n in numbers] for mark in (b",", b"|", b";")], f"S{width}")

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in a row."""
        sizes = self.lengths[ids]
        skipped = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.bytes[np.arange(sizes.sum()) + np.repeat(skipped, sizes)]


def _shown_as() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the rest as the characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def byte_level(path: str):
    """(encode, vocabulary) of a byte-level tokenizer's JSON file; texts get a space in front.

    Its merges must be listed in the order of the tokens that they make.  Special tokens in texts are plain text.
    """
    from tiktoken import Encoding

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    shown_as, tokens, ranks = _shown_as(), [b""] * len(vocabulary), {}
    for token, i in vocabulary.items():
        if token.startswith("<|") and token.endswith("|>"):
            tokens[i] = token.encode()
        else:
            ranks[bytes(shown_as[c] for c in token)] = i
    for token, i in ranks.items():
        tokens[i] = token
    encode = Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return (lambda texts: [encode(" " + text) for text in texts]), Vocabulary(tokens)


@lru_cache(maxsize=2)
def sentence_piece(path: str):
    """(encode, vocabulary) of a model file that puts a space in front of texts itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return (lambda texts: model.encode(texts, num_threads=1)), Vocabulary(tokens)


def gallop(values: np.ndarray, keys: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For each key, the place of the first of the rising ``values`` that is not smaller; they are sought from ``guess`` on.

    Steps away from the guess double until they pass the place, which is then found by halving.  All keys go on together.
    """
    low, high = guess.copy(), guess.copy()
    left, step = np.arange(len(keys)), 1
    while len(left):
        below = (low[left] > 0) & (values[np.maximum(low[left] - 1, 0)] >= keys[left])
        above = (high[left] < len(values)) & (values[np.minimum(high[left], len(values) - 1)] < keys[left])
        down, up = left[below], left[above]
        high[down] = low[down] - 1
        low[down] = np.maximum(low[down] - step, 0)
        low[up] = high[up] + 1
        high[up] = np.minimum(high[up] + step, len(values))
        left, step = left[below | above], step * 2
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) // 2
        smaller = values[middle] < keys[left]
        low[left[smaller]] = middle[smaller] + 1
        high[left[~smaller]] = middle[~smaller]
        left = left[low[left] < high[left]]
    return low


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, offsets_a: np.ndarray, offsets_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in both lists of the ends that they share; ``offsets`` say where each text's begin."""
    if len(ends_a) > len(ends_b):
        return common_ends(ends_b, ends_a, offsets_b, offsets_a)[::-1]
    sizes = np.diff(offsets_a)
    text = np.repeat(np.arange(len(sizes)), sizes)
    rank = np.arange(len(ends_a)) - offsets_a[text]
    found = gallop(ends_b, ends_a, offsets_b[text] + rank * np.diff(offsets_b)[text] // np.maximum(sizes[text], 1))
    common = np.flatnonzero(ends_b[np.minimum(found, len(ends_b) - 1)] == ends_a) if len(ends_b) else found
    return common, found[common]


def _multiset(groups: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct (group, id) in order, and how often each occurs."""
    keys, counts = np.unique(groups * size + ids, return_counts=True)
    return keys // size, keys % size, counts


class AlignedTexts:
    """The tokens of some texts and their groups; only texts that both tokenizers keep byte by byte have tokens."""

    def __init__(self, texts: list[str | None], expected: np.ndarray, offsets: np.ndarray, a, b) -> None:
        sizes, self.ids, self.offsets = np.diff(offsets), [], []
        same = sizes > 0
        spaced = np.insert(expected, offsets[:-1], 0x20)
        starts = offsets[:-1] + np.arange(len(sizes))
        encoded = []
        for encode, vocabulary in (a, b):
            lists = encode([t or "" for t in texts])
            counts = np.array([len(ids) for ids in lists], np.int64)
            ids = np.fromiter((i for own in lists for i in own), np.int64, counts.sum())
            data, bounds = vocabulary.joined(ids), np.concatenate([[0], np.cumsum(vocabulary.lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
            for i in np.flatnonzero(same):
                own = data[bounds[i] : bounds[i + 1]]
                same[i] = len(own) == sizes[i] + 1 and np.array_equal(own, spaced[starts[i] : starts[i] + len(own)])
            encoded.append((ids, counts))
        for ids, counts in encoded:
            self.ids.append(ids[np.repeat(same, counts)])
            self.offsets.append(np.concatenate([[0], np.cumsum(np.where(same, counts, 0))]))
        self.vocabularies = a[1], b[1]
        ends = [np.cumsum(v.lengths[ids]) for v, ids in zip(self.vocabularies, self.ids, strict=True)]
        last = common_ends(*ends, *self.offsets)
        self.sizes = [np.diff(places, prepend=-1) for places in last]
        self.groups = np.searchsorted(last[0], self.offsets[0])  # where each text's groups begin

    def written(self) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2``: ids of the first tokenizer, then of the second; '' without tokens."""
        (ids_a, ids_b), (in_a, in_b) = self.ids, self.sizes
        group_a, group_b = (np.repeat(np.arange(len(n)), n) for n in (in_a, in_b))
        place_a = np.arange(len(ids_a)) + (np.cumsum(in_b) - in_b)[group_a]
        place_b = np.arange(len(ids_b)) + np.cumsum(in_a)[group_b]
        width = max(v.written.itemsize for v in self.vocabularies)
        tokens = np.zeros(len(ids_a) + len(ids_b), f"S{width}")
        for ids, place, sizes, vocabulary, mark in ((ids_a, place_a, in_a, self.vocabularies[0], 1), (ids_b, place_b, in_b, self.vocabularies[1], 2)):
            marks = np.zeros(len(ids), np.int64)
            marks[np.cumsum(sizes) - 1] = mark
            tokens[place] = vocabulary.written[marks, ids]
        bounds = self.offsets[0] + self.offsets[1]
        return [tokens[a:b].tobytes().replace(b"\0", b"")[:-1].decode() for a, b in zip(bounds, bounds[1:], strict=False)]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, pair, links) for the distinct token pairs of each text; a pair is its first id times 2 ** 32 plus its second."""
        sides = [_multiset(np.repeat(np.arange(len(n)), n), ids, len(v.lengths)) for n, ids, v in zip(self.sizes, self.ids, self.vocabularies, strict=True)]
        (groups_a, ids_a, times_a), (groups_b, ids_b, times_b) = sides
        begins = np.searchsorted(groups_b, groups_a)
        partners = np.searchsorted(groups_b, groups_a, "right") - begins
        mine = np.repeat(np.arange(len(ids_a)), partners)
        other = np.arange(len(mine)) - np.repeat(np.cumsum(partners) - partners - begins, partners)
        text = np.searchsorted(self.groups, groups_a[mine], "right") - 1
        pair, times = (ids_a[mine] << 32) + ids_b[other], times_a[mine] * times_b[other]
        order = np.lexsort((pair, text))
        text, pair, times = text[order], pair[order], times[order]
        first = np.flatnonzero(changes(text, pair)) if len(pair) else order
        return text[first], pair[first], np.add.reduceat(times, first) if len(first) else times


def align(documents: DataFrame, byte_level_path: str, sentence_piece_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of aligned texts: arrays with one entry for each text, and what :func:`with_link_counts` needs to count links.

    The arrays are ``key`` (an integer), ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens in one group) and ``groups``
    (their ids, as ``a1,a2|b1;a3|b2``).  Texts that are NULL or empty, or that a tokenizer changes, have no tokens.
    """
    kinds = {key: pa.int64(), **dict.fromkeys(COUNTS, pa.int64()), "groups": pa.string()}
    packed = ["pairs", "holders", "text_pairs", "text_links", "text_bounds"]
    schema = f"block long, `{key}` array<long>, " + ", ".join(f"{c} array<long>" for c in COUNTS) + ", groups array<string>, " + ", ".join(f"{c} binary" for c in packed)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(byte_level_path), sentence_piece(sentence_piece_path)
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in text_blocks(batch.column(1)):
                part = batch.slice(block.first_row, block.rows)
                aligned = AlignedTexts(part.column(1).to_pylist(), block.bytes, block.offsets, a, b)
                of_text, pair, links = aligned.links()
                pairs, place, holders = np.unique(pair, return_inverse=True, return_counts=True)
                bounds = np.searchsorted(of_text, np.arange(block.rows + 1))
                sums = np.concatenate([[0], np.cumsum(aligned.sizes[0] * aligned.sizes[1])])
                columns = [part.column(0), *map(np.diff, (*aligned.offsets, aligned.groups, sums[aligned.groups])), aligned.written()]
                arrays = [pa.array([column.to_pylist() if name == key else column], pa.list_(kinds[name])) for name, column in zip(kinds, columns, strict=True)]
                binaries = [pairs, holders.astype(np.uint32), place.astype(np.uint32), links.astype(np.int64), bounds.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array([number]), *arrays, *(pa.array([x.tobytes()], pa.binary()) for x in binaries)], names=["block", *kinds, *packed])
                number += 1

    return documents.select(F.col(key).cast("long"), text).mapInArrow(compute, schema)


def _first_tokens(pairs: np.ndarray) -> np.ndarray:
    """A hash of each pair's first token: all its pairs are counted in one place."""
    return mix((pairs >> 32).astype(np.uint64))


def _questions(pairs: bytes, holders: bytes) -> tuple[np.ndarray, list[np.ndarray]]:
    pairs = np.frombuffer(pairs, np.int64)
    return _first_tokens(pairs), [pairs, np.frombuffer(holders, np.uint32)]


def _count_pairs(sent: list[list[bytes]]) -> list[np.ndarray]:
    """How many texts of the corpus hold each pair, doubled, and one more for the commonest pairs of a first token."""
    asked = [np.frombuffer(p, np.int64) for p in sent[0]]
    pairs, place = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(place, np.frombuffer(b"".join(sent[1]), np.uint32)).astype(np.int64)
    first = np.flatnonzero(changes(pairs >> 32))
    highest = np.repeat(np.maximum.reduceat(counts, first), np.diff(np.append(first, len(pairs))))
    return np.split((2 * counts + (counts == highest))[place], np.cumsum([len(p) for p in asked])[:-1])


def with_link_counts(blocks: DataFrame) -> DataFrame:
    """One row for each text of a stored table of :func:`align`'s blocks: all its arrays' entries, ``n_best`` and ``count_sum``.

    A link's count is how many texts hold its token pair linked.  ``n_best`` are the text's links whose count no other pair with
    the same first token exceeds, ``count_sum`` is the sum of their counts over all links.
    """
    lists = [(f.name, f.dataType.elementType.simpleString()) for f in blocks.schema if f.dataType.typeName() == "array"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in [*lists, ("n_best", "long"), ("count_sum", "long")])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].as_py() for name in ("pairs", "text_pairs", "text_links", "text_bounds", "answers", "buckets")}
                counts = answers_in_order(_first_tokens(np.frombuffer(row["pairs"], np.int64)), row["answers"], row["buckets"], np.int64)
                counts, links = counts[np.frombuffer(row["text_pairs"], np.uint32)], np.frombuffer(row["text_links"], np.int64)
                sums = [np.concatenate([[0], np.cumsum(x)])[np.frombuffer(row["text_bounds"], np.int64)] for x in (links * (counts & 1), links * (counts >> 1))]
                arrays = [batch.column(name)[i].values for name, _ in lists]
                yield pa.RecordBatch.from_arrays([*arrays, *(pa.array(np.diff(x)) for x in sums)], names=[*(name for name, _ in lists), "n_best", "count_sum"])

    return ask(blocks, ["pairs", "holders"], _questions, _count_pairs).mapInArrow(finish, schema)
