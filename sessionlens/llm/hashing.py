"""Hashing the words and byte windows of many texts at once, with numpy over Arrow buffers.

All hashes are 64 bits wide and depend only on content, so equal pieces of text get equal hashes
in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
"""Texts are taken in blocks of about this many bytes; one longer text is a block of its own."""

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C17)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)
_POSITION = np.uint64((1 << 31) - 1)  # no Spark string is longer than 2 ** 31 bytes
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """base ** 0 .. base ** (size - 1), modulo 2 ** 64; kept for the next block."""
    known = _powers.get(int(base))
    if known is None or len(known) < size:
        steps = np.full(max(size, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if size <= 4 * BLOCK_BYTES:
            _powers[int(base)] = known
    return known[:size]


@dataclass
class TextBlock:
    """Some consecutive rows' texts as one byte array; row i has bytes[offsets[i]:offsets[i + 1]]."""

    first_row: int
    bytes: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_blocks(texts: pa.Array | pa.ChunkedArray) -> Iterator[TextBlock]:
    """The UTF-8 bytes of a string column in blocks of whole texts; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if pa.types.is_string(texts.type):
        texts = texts.cast(pa.binary())
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield TextBlock(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """The words of a block of texts: hashes, byte ranges, and where each row's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def _prefix_sums(data: np.ndarray, fold_case: bool) -> np.ndarray:
    values = _BYTE_VALUES[_LOWER] if fold_case else _BYTE_VALUES
    sums = np.zeros(len(data) + 1, np.uint64)
    with np.errstate(over="ignore"):
        np.cumsum(values[data] * _power_table(_BASE, len(data)), out=sums[1:])
    return sums


def words_of(block: TextBlock, fold_case: bool, between: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes other than those marked in ``between``, ASCII white space by default, never across two texts.

    With ``fold_case``, A-Z and a-z hash alike; other letters stay as they are.
    """
    space = between[block.bytes]
    inside = np.zeros(len(space) + 2, bool)
    inside[1:-1] = ~space
    edge = inside[1:] != inside[:-1]
    # A text that starts right after another one's last word still starts a new word.
    joints = block.offsets[1:-1]
    joints = np.unique(joints[inside[joints] & inside[joints + 1]])
    starts = np.flatnonzero(edge & inside[1:])
    ends = np.flatnonzero(edge & inside[:-1])
    if len(joints):
        starts, ends = np.sort(np.concatenate([starts, joints])), np.sort(np.concatenate([ends, joints]))
    sums = _prefix_sums(block.bytes, fold_case)
    with np.errstate(over="ignore"):
        hashes = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(space) + 1)[starts]
        hashes = mix(hashes + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, block.offsets))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive items, by its first item."""
    count = max(len(hashes) - length + 1, 0)
    total = np.full(count, length, np.uint64)
    with np.errstate(over="ignore"):
        for i in range(length):
            total = total * _BASE + hashes[i : i + count]
    return mix(total)


def byte_window_hashes(block: TextBlock, length: int) -> np.ndarray:
    """The hash of every window of ``length`` bytes of the block, by its first byte."""
    count = max(len(block.bytes) - length + 1, 0)
    sums = _prefix_sums(block.bytes, False)
    with np.errstate(over="ignore"):
        return mix((sums[length:][:count] - sums[:count]) * _power_table(_BASE_INVERSE, count))


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` consecutive hashes, the position of its smallest (the first of equals)."""
    count = max(len(hashes) - width + 1, 0)
    if not count:
        return np.zeros(0, np.int64)
    # The low bits hold the position, so that of equal hashes the first one wins wherever the text stands.
    keys = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
    size = 1
    while size * 2 <= width:
        keys = np.minimum(keys[: len(keys) - size], keys[size:])
        size *= 2
    rest = width - size
    keys = np.minimum(keys[:count], keys[rest : rest + count])
    return (keys & _POSITION).astype(np.int64)
