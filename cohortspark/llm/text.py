"""Words of many texts at once: byte-wise splitting and 64-bit word hashes.

Texts stay in their Arrow buffers.  Splitting, lower-casing (A to Z only) and
hashing are numpy operations over a few megabytes of text, so no Python
object is made per word.  Two different words share a hash with a chance of
about 2**-60.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time; one longer text is handled alone.
CHUNK_BYTES = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return _LOWER[data]


def delimiter_table(delimiters: bytes) -> np.ndarray:
    """Maps each byte to its lower-case form and each delimiter to 0."""
    table = _LOWER.copy()
    table[0] = 65  # a NUL byte may stand in a word; no lower-case text holds an A
    table[np.frombuffer(delimiters, np.uint8)] = 0
    return table


# Words of digits, letters and everything beyond ASCII.
ALPHANUMERIC = delimiter_table(bytes(c for c in range(128) if not chr(c).isalnum()))
# Words between white space.
SPACED = delimiter_table(b" \t\n\v\f\r")


_trim = getattr(ctypes.CDLL(None), "malloc_trim", lambda keep: None)  # GNU's C library has it


def give_back_memory() -> None:
    """Returns freed memory to the system.  Spark keeps its Python workers, and
    each would otherwise hold on to the most that it ever needed."""
    pa.default_memory_pool().release_unused()
    _trim(0)


class Chunk(NamedTuple):
    """Some texts: the index of the first, their bytes and where each starts."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


class Words(NamedTuple):
    """Words of a chunk: start and end byte, hash, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Splits a string column into chunks of about ``limit`` bytes; nulls are
    empty texts."""
    column = column.fill_null("").cast(pa.large_string())
    rows = len(column)
    if not rows:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + rows + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(rows, max(last, first + 1))
        yield Chunk(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last
    give_back_memory()


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(20240229).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


_RADIX = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = []


def _radix_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the radix and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        made = []
        for base in (_RADIX, pow(_RADIX, -1, 1 << 64)):
            row = np.full(max(n, 2 * CHUNK_BYTES), base, np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        if n > 2 * CHUNK_BYTES:  # one very long text: not worth keeping
            return made[0][:n], made[1][:n]
        _powers[:] = made
    return _powers[0][:n], _powers[1][:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def split_words(chunk: Chunk, table: np.ndarray) -> Words:
    """All words of the chunk's texts; no word spans two texts."""
    letters = table[chunk.data]
    inside = letters != 0
    first_byte = np.zeros(len(letters) + 1, bool)
    first_byte[chunk.offsets] = True
    begins, closes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | first_byte[1:-1]
    closes[:-1] &= ~inside[1:] | first_byte[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    powers, inverses = _radix_powers(len(letters) + 1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(_byte_values()[letters] * powers[:-1], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, chunk.offsets))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words; of the whole
    sequence where it is shorter (and of nothing where it is empty)."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(_RADIX) + hashes[k:k + n]
    return mixed(out + np.uint64(size))
