"""Text columns as flat UTF-8 byte arrays, and word, line and window hashes over them.

The jobs that look at every byte of every text do so in numpy, on the buffers that Arrow already
holds. No Python string is made per text or per word. Work goes in slices of a few megabytes, so
the memory of a task doesn't depend on how many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

# Bytes that separate words: space and 0x09-0x0D.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = np.asarray(x, np.uint64).copy()
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> np.ndarray:
    """_MULTIPLIER to the powers 0 .. n-1 (at least)."""
    global _POWERS
    if len(_POWERS) < n:
        p = np.full(max(n, 4096), _MULTIPLIER, np.uint64)
        p[0] = 1
        _POWERS = np.multiply.accumulate(p)
    return _POWERS


@dataclass
class Texts:
    """A run of texts: all bytes in one array, and where each text starts and ends."""

    data: np.ndarray      # uint8
    starts: np.ndarray    # int64, per text
    ends: np.ndarray      # int64, per text

    def __len__(self) -> int:
        return len(self.starts)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """(first row, row after the last, texts) of a string or binary column, about ``limit`` bytes at a time.

    A null is an empty text. A text longer than the limit is a slice of its own, never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if not n:
        return
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    starts, ends = offsets[:-1], offsets[1:].copy()
    if column.null_count:
        ends = np.where(column.is_null().to_numpy(zero_copy_only=False), starts, ends)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        lo, hi = offsets[at], offsets[to]
        yield at, to, Texts(data[lo:hi], starts[at:to] - lo, ends[at:to] - lo)
        at = to


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans ascend, don't overlap and aren't empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    inside = np.arange(int(lengths.sum()), dtype=np.int64)
    firsts = np.cumsum(lengths) - lengths
    inside -= np.repeat(firsts, lengths)
    powers = _powers(int(lengths.max()))[inside]
    inside += np.repeat(starts, lengths)
    powers *= data[inside].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(powers, firsts) ^ (lengths.astype(np.uint64) * _MULTIPLIER))


@dataclass
class Words:
    """The words of a run of texts, in order."""

    starts: np.ndarray    # int64, byte positions
    ends: np.ndarray
    text: np.ndarray      # int64, which text
    counts: np.ndarray    # int64, words per text
    space: np.ndarray     # bool per byte


def words_of(texts: Texts) -> Words:
    """Words are runs of anything but white space (0x20, 0x09-0x0D); they end with their text."""
    space = IS_SPACE[texts.data]
    first = ~space
    first[1:] &= space[:-1]
    last = ~space
    last[:-1] &= space[1:]
    filled = texts.starts[texts.ends > texts.starts]
    first[filled] = ~space[filled]
    until = texts.ends[texts.ends > texts.starts] - 1
    last[until] = ~space[until]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(texts.starts, starts, "right") - 1
    return Words(starts, ends, text, np.bincount(text, minlength=len(texts)), space)


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, position of the first word) of every run of ``size`` words inside one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(text[:n] == text[size - 1:])
    out = hashes[at].copy()
    for k in range(1, size):
        out *= _MULTIPLIER
        out += hashes[at + k]
    return mix(out), at


def repeated(values: np.ndarray, text: np.ndarray, first_too: bool) -> np.ndarray:
    """Which values occur more than once in their text; the first occurrence only if ``first_too``."""
    key = mix(values + text.astype(np.uint64) * _MULTIPLIER)
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    out = np.zeros(len(key), bool)
    out[order[1:][same]] = True
    if first_too:
        out[order[:-1][same]] = True
    return out
