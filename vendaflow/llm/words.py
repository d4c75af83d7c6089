"""Words of many texts at once: Arrow string columns to NumPy word hashes.

A word is a run of bytes other than ASCII white space; A to Z are lower-cased.
Texts are taken in blocks of bounded size, so memory does not depend on how
many rows a batch holds; only a single text longer than a block exceeds it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters, for words without punctuation and digits.
NOT_LETTERS = np.arange(256) < 128
NOT_LETTERS[[*range(65, 91), *range(97, 123)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# A word's hash is a polynomial in _BASE over random byte values, modulo 2^64.
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grown(values: np.ndarray, base: int, length: int) -> np.ndarray:
    if len(values) >= length:
        return values
    steps = np.full(max(length, BLOCK_BYTES + 1), base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


@dataclass
class Block:
    """Texts ``first`` to ``last`` (exclusive) of a column, end to end."""

    first: int
    last: int
    data: np.ndarray     # uint8, all bytes
    bounds: np.ndarray   # last - first + 1 offsets into data

    def words(self, separators: np.ndarray = _SPACE, breaks: np.ndarray | None = None) -> Words:
        """Hash every word of the block; words also end at the offsets ``breaks``."""
        global _powers, _inverse_powers
        n = len(self.data)
        inside = np.empty(n + 2, bool)
        inside[0] = inside[-1] = False
        inside[1:-1] = ~separators[self.data]
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        edges = self.bounds[1:-1] if breaks is None else np.concatenate([self.bounds[1:-1], breaks])
        edges = edges[(edges > 0) & (edges < n)]
        opens[edges] |= inside[1:-1][edges]
        closes[edges - 1] |= inside[1:-1][edges - 1]
        starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        _powers = _grown(_powers, _BASE, n + 1)
        _inverse_powers = _grown(_inverse_powers, pow(_BASE, -1, 2**64), n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[_LOWER[self.data]] * _powers[:n], out=sums[1:])
        hashes = mix((sums[stops] - sums[starts]) * _inverse_powers[starts])
        return Words(hashes, starts, stops, np.searchsorted(starts, self.bounds))


@dataclass
class Words:
    hashes: np.ndarray   # uint64, one per word
    starts: np.ndarray   # byte offsets in the block
    stops: np.ndarray
    bounds: np.ndarray   # text i has words bounds[i] to bounds[i + 1]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; null is an empty text."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, last, data[offsets[first]:offsets[last]],
                    offsets[first:last + 1] - offsets[first])
        first = last


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of every ``size`` neighbouring words of one text.

    With fewer words the whole sequence counts as one shingle; without words
    there is none."""
    if not len(hashes):
        return hashes
    width = min(size, len(hashes))
    joined = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + hashes[k:len(hashes) - width + 1 + k]
    return np.unique(mix(joined))


def list_array(parts: list[np.ndarray], kind: pa.DataType = pa.int64()) -> pa.Array:
    """One Arrow list per array."""
    bounds = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=bounds[1:])
    flat = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    if flat.dtype == np.uint64:
        flat = flat.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat, kind))
