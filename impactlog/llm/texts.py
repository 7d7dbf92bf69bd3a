"""Vectorised access to the text columns of Arrow batches.

Executors see texts as one byte array plus offsets, cut into slices of a few
megabytes so that a batch of long documents never multiplies in memory.  Words
are found and hashed for a whole slice at once.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000
SLICE_ROWS = 4_000

#: Bytes of words when only ASCII white space separates them.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of words made of letters: ASCII letters and everything outside ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_CODES = _BYTE_CODES.copy()
_LOWER_CODES[65:91] = _BYTE_CODES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambler, so that sums and products of hashes stay independent."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, base: np.uint64 = _PRIME) -> np.ndarray:
    """1, base, base**2, ... (n of them) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """Hashes of any substrings of ``data``, each in constant time; without ``codes``, ``data`` holds hashes itself."""

    def __init__(self, data: np.ndarray, codes: np.ndarray | None = _BYTE_CODES):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data if codes is None else codes[data]) * powers(len(data)), out=self.sums[1:])
        self.back = powers(len(data) + 1, _INVERSE)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


@dataclass
class Slice:
    """Some rows of a batch; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def column(self, name: str) -> pa.Array:
        return self.rows.column(name)


def lower_hash(part: Slice) -> RollingHash:
    """Hashes of substrings of a slice with A to Z in lower case."""
    return RollingHash(part.data, _LOWER_CODES)


@dataclass
class Words:
    """The words of a slice: byte spans, 64-bit hashes, and the row each belongs to.

    Words of text ``i`` are numbers ``first[i]`` to ``first[i + 1] - 1``.
    """

    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    row: np.ndarray
    first: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut Arrow batches into slices of about ``limit`` text bytes; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(column)
        texts = pc.fill_null(batch.column(at).cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        begin = 0
        while begin < len(texts):
            end = int(np.searchsorted(offsets, offsets[begin] + limit, side="right")) - 1
            end = min(max(end, begin + 1), begin + SLICE_ROWS, len(texts))
            yield Slice(
                batch.slice(begin, end - begin),
                data[offsets[begin] : offsets[end]],
                offsets[begin : end + 1] - offsets[begin],
            )
            begin = end


def words(part: Slice, inside: np.ndarray = NOT_SPACE, lower: bool = True) -> Words:
    """Find and hash the maximal runs of ``inside`` bytes; a run never crosses texts."""
    return words_of(part, inside[part.data], lower)


def words_of(part: Slice, keep: np.ndarray, lower: bool = True) -> Words:
    """As ``words``, for a mask over the slice's bytes."""
    n = len(part.data)
    cut = np.zeros(n + 1, bool)
    cut[part.offsets] = True
    before = np.concatenate(([False], keep[:-1])) if n else keep
    after = np.concatenate((keep[1:], [False])) if n else keep
    start = np.flatnonzero(keep & (~before | cut[:-1]))
    end = np.flatnonzero(keep & (~after | cut[1:])) + 1
    hashes = RollingHash(part.data, _LOWER_CODES if lower else _BYTE_CODES).of(start, end)
    first = np.searchsorted(start, part.offsets)
    row = np.repeat(np.arange(len(part)), np.diff(first))
    return Words(start, end, hashes, row, first)


def sum_by_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values[first[i]:first[i + 1]]`` for every row, 0 for empty ones."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]), np.float64)
    np.cumsum(values, axis=0, dtype=np.float64, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]
