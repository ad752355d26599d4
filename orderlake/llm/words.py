"""Vectorised word and shingle hashes over batches of texts.

A word is a maximal run of characters other than space and ``\\t\\n\\v\\f\\r``;
A-Z count as a-z unless the caller keeps case. Hashes are 64 bits wide and depend only on the words, so
they agree between batches, tasks and tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # text handled at once; one longer text is a chunk of its own
SHINGLE = 5

_rng = np.random.default_rng(20240501)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODE.copy()
_FOLDED[65:91] = _CODE[97:123]  # A-Z as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_up, _down = _powers(_BASE, CHUNK_BYTES), _powers(_INVERSE, CHUNK_BYTES)


@dataclass
class Words:
    """The words of a run of consecutive texts."""

    first: int  # index of the first text in its batch
    data: np.ndarray  # UTF-8 bytes of the texts, one after the other
    offsets: np.ndarray  # where each text starts in data, and the end
    starts: np.ndarray  # of each word in data
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray  # index of each text's first word, and the number of words

    def shingles(self, text: int, n: int = SHINGLE) -> np.ndarray:
        """Hashes of a text's n-word shingles, in order. A text of one to
        n - 1 words has its whole sequence as its only shingle."""
        h = self.hashes[self.bounds[text] : self.bounds[text + 1]]
        return sequence_hashes(h, min(n, len(h))) if len(h) else h


def sequence_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of n words."""
    total = np.full(len(h) - n + 1, n, np.uint64)
    for j in range(n):
        total += h[j : len(h) - n + 1 + j] * _PLACE[j]
    return mix(total)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and offsets of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), at


def words_of(column: pa.Array, fold_case: bool = True, space: np.ndarray = _SPACE) -> Iterator[Words]:
    """Hash all words of a string column, about CHUNK_BYTES of text at a time.
    space says for each byte value whether it separates words."""
    data, at = text_bytes(column)
    low = 0
    while low < len(at) - 1:
        high = max(low + 1, int(np.searchsorted(at, at[low] + CHUNK_BYTES, "right")) - 1)
        yield _hash(low, data[at[low] : at[high]], at[low : high + 1] - at[low], _FOLDED if fold_case else _CODE, space)
        low = high


def _hash(first: int, data: np.ndarray, offsets: np.ndarray, code: np.ndarray, space: np.ndarray) -> Words:
    n = len(data)
    inside = ~space[data]
    edge = np.zeros(n + 1, bool)  # a text's end also ends its last word
    edge[offsets] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:n]))
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    up, down = (_up, _down) if n <= CHUNK_BYTES else (_powers(_BASE, n), _powers(_INVERSE, n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(code[data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(first, data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))
