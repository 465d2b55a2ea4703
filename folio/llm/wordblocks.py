"""Texts of an Arrow batch as blocks of bytes and word positions.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.  The operators that compare word sequences work on
whole blocks with numpy instead of on one string at a time.  A block holds a
few megabytes of text, or a single longer text, so memory does not grow with
the batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2_000_000

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[ord("A"):ord("Z") + 1] += 32

#: Odd multiplier of the positional hashes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: One random value per byte, so that hashes do not depend on byte order codes.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256).astype(np.uint64)
_POWERS: dict[int, np.ndarray] = {}


def give_back() -> None:
    """Return freed memory to the system.

    Spark keeps Python workers for later tasks; without this each holds the
    most that it ever needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)      # of the GNU C library
    if trim:
        trim(0)


class WordBlock(NamedTuple):
    """Consecutive texts of a batch; words are numbered through the block."""

    top: int            # position of the block's first text in the batch
    data: np.ndarray    # the texts' bytes, each white-space run as one blank
    start: np.ndarray   # where each word starts in data
    end: np.ndarray     # and where it ends
    first: np.ndarray   # each text's first word; one more entry closes the last text

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array, and the offsets of its texts (null: empty)."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def byte_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(position of the first text, bytes, offsets) of blocks of about ``limit`` bytes."""
    if not len(texts):
        return
    data, offsets = text_bytes(texts)
    top = 0
    while top < len(texts):
        stop = max(top + 1, int(np.searchsorted(offsets, offsets[top] + limit, "right")) - 1)
        yield top, data[offsets[top]:offsets[stop]], offsets[top:stop + 1] - offsets[top]
        top = stop


def word_blocks(texts: pa.Array, fold: np.ndarray = AS_IS, limit: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Word positions of ``texts``; ``fold`` maps each byte, as ``LOWER`` does for A-Z."""
    for top, data, offsets in byte_blocks(texts, limit):
        space = SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        after = np.r_[True, space[:-1]] if len(data) else space
        before = np.r_[space[1:], True] if len(data) else space
        start = np.flatnonzero(~space & (after | edge[:-1]))
        end = np.flatnonzero(~space & (before | edge[1:])) + 1
        first = np.searchsorted(start, offsets)
        keep = ~space | ~after
        moved = np.cumsum(keep) - 1
        tidy = np.where(space, np.uint8(0x20), fold[data])[keep]
        yield WordBlock(top, tidy, moved[start], moved[end - 1] + 1, first)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64, kept for the next call.

    The table is hardly longer than was ever asked for, as every worker has its own.
    """
    if base not in _POWERS or len(_POWERS[base]) < n:
        size = max(1, n * 5 // 4)
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        table = np.cumprod(steps, dtype=np.uint64)
        if size > 4 * BLOCK_BYTES:
            return table  # of one very long text; not kept
        _POWERS[base] = table
    return _POWERS[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of every bit of a 64-bit hash over all of them."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of values[start:end] for every span, from one running sum.

    Equal sequences have equal hashes wherever they stand.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=total[1:])
    return mix((total[end] - total[start]) * powers(INVERSE, len(values) + 1)[start]
               + (end - start).astype(np.uint64))


def word_hashes(block: WordBlock) -> np.ndarray:
    """A 64-bit hash of every word of the block."""
    return span_hashes(BYTE_VALUES[block.data], block.start, block.end)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive word hashes (empty if there are fewer)."""
    start = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, start, start + size)


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each run hashes[first[i]:first[i+1]], the 64 bits that over half of it set.

    Eight bits a byte apart are counted at a time in one 64-bit sum; a sum
    covers 255 hashes at most, so that no count runs over.  An empty run gives 0.
    """
    counts = np.diff(first)
    out = np.zeros(len(counts), np.uint64)
    rows = np.flatnonzero(counts)
    if not len(rows):
        return out
    pieces = -(-counts[rows] // 255)
    top = np.cumsum(pieces) - pieces
    start = np.repeat(first[rows], pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(top, pieces))
    ones = np.zeros((len(rows), 64), np.int64)
    lane = np.uint64(0x0101010101010101)
    for k in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(k)) & lane, start)
        ones[:, k::8] = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), top, axis=0)
    over = ones * 2 > counts[rows][:, None]
    out[rows] = np.packbits(over, axis=1, bitorder="little").view(np.uint64).ravel()
    return out
