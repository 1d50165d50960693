"""Words of whole Arrow text columns as NumPy arrays.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return; in UTF-8 these bytes never occur inside another
character.  A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RUN_BYTES = 2_000_000  # texts worked on together; a longer text is worked on alone
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_RANDOM = np.random.Generator(np.random.PCG64(20_011))
BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


def as_strings(column: pa.Array | pa.ChunkedArray) -> pa.LargeStringArray:
    """One contiguous array with nulls read as empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.fill_null("").cast(pa.large_string())


def runs(column: pa.LargeStringArray, limit: int = MAX_RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about `limit` bytes, so that memory does not follow the batch size."""
    ends = offsets_of(column)[1:]
    row, start = 0, 0 if len(ends) == 0 else offsets_of(column)[0]
    while row < len(ends):
        stop = max(row + 1, int(np.searchsorted(ends, start + limit, side="right")))
        yield row, stop
        row, start = stop, ends[stop - 1]


def offsets_of(column: pa.LargeStringArray) -> np.ndarray:
    raw = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1 + column.offset) if len(column) else np.zeros(1, np.int64)
    return raw[column.offset:] if len(column) else raw


class Words(NamedTuple):
    data: np.ndarray    # bytes of all texts of the run
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray    # byte after each word
    first: np.ndarray   # index of each row's first word, and the number of words at the end


def words_of(column: pa.LargeStringArray, row: int, stop: int, lower: bool = False, cuts: np.ndarray | None = None) -> Words:
    """The words of rows row to stop, in order.

    cuts[a, b] (256 x 256 booleans) tells whether to end a word between bytes a and b too.
    """
    offsets = offsets_of(column)[row:stop + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
    if lower:
        data = LOWER[data]
    offsets = offsets - offsets[0]
    solid = ~BLANK[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[inner] = solid[inner]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    closes[inner - 1] = solid[inner - 1]
    if cuts is not None and len(data):
        cut = cuts.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
        begins[1:] |= cut
        closes[:-1] |= cut
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def hash_share(text: str) -> Column:
    """A number from 0 to 1 for every text, the same for equal ones, evenly spread over different ones."""
    return (F.xxhash64(text).cast("double") + 2.0**63) / 2.0**64


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base to the power 0, 1, .. n - 1 modulo 2**64, kept for texts run after run."""
    kept = _POWERS.get(int(base), np.ones(0, np.uint64))
    if len(kept) < n:
        kept = np.full(max(n, MAX_RUN_BYTES // 4), base, np.uint64)
        kept[0] = 1
        kept = np.multiply.accumulate(kept)
        if n <= 2 * MAX_RUN_BYTES:
            _POWERS[int(base)] = kept
    return kept[:n]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, from running sums over the bytes."""
    sums = np.zeros(len(words.data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[words.data] * powers(BASE, len(words.data)), out=sums[1:])
    back = powers(BASE_INVERSE, len(words.data) + 1)
    return mixed((sums[words.ends] - sums[words.starts]) * back[words.starts])


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size` consecutive words of a row, and the index of each row's first shingle."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    begin = np.concatenate(([0], np.cumsum(counts)))
    at = np.repeat(first[:-1] - begin[:-1], counts) + np.arange(begin[-1])
    total = np.zeros(len(at), np.uint64)
    for i in range(size):
        total = (total + hashes[at + i]) * BASE
    return mixed(total), begin
