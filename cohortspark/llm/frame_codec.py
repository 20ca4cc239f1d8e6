"""Patched frame-of-reference coding of unsigned 32-bit numbers.

Numbers come in blocks of 256.  A block stores its smallest number and packs
the differences to it at the width that a given share of them needs; the few
larger ones follow in a list of exceptions.  Layout of a block, little-endian:
smallest number (4 bytes), width in bits (1), number of exceptions (1), the
packed differences (32 bytes per bit of width), the exceptions' places (1 byte
each) and their differences (4 bytes each).  Four lanes of 64 numbers are
packed into 64-bit words.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
LANES, DEPTH = 4, 64
HEAD = 6
SHARE = 0.9


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """(blocks, 256) numbers below 2**width as (blocks, 32 * width) bytes."""
    columns = np.ascontiguousarray(values.reshape(-1, DEPTH).T.astype(np.uint64))
    words = np.zeros((width, columns.shape[1]), np.uint64)
    for i in range(DEPTH):
        word, shift = divmod(i * width, 64)
        words[word] |= columns[i] << np.uint64(shift)
        if shift + width > 64:
            words[word + 1] |= columns[i] >> np.uint64(64 - shift)
    return np.ascontiguousarray(words.T).astype("<u8").view(np.uint8).reshape(len(values), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(packed.reshape(-1, 8 * width)).view("<u8").T
    mask = np.uint64((1 << width) - 1)
    columns = np.empty((DEPTH, words.shape[1]), np.uint64)
    for i in range(DEPTH):
        word, shift = divmod(i * width, 64)
        columns[i] = words[word] >> np.uint64(shift)
        if shift + width > 64:
            columns[i] |= words[word + 1] << np.uint64(64 - shift)
    return (columns & mask).T.reshape(-1, BLOCK)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all blocks, and where each starts.  The last block is filled
    up with its last number."""
    blocks = -(-len(values) // BLOCK)
    values = np.pad(values.astype(np.uint32), (0, blocks * BLOCK - len(values)), "edge" if len(values) else "constant").reshape(-1, BLOCK)
    low = values.min(axis=1, initial=2**32 - 1)
    over = values - low[:, None]
    rank = int(SHARE * (BLOCK - 1))
    width = np.frexp(np.partition(over, rank, axis=1)[:, rank].astype(float))[1].astype(np.uint8)
    patched = (over.astype(np.uint64) >> width[:, None].astype(np.uint64)) != 0
    exceptions = patched.sum(axis=1)
    sizes = HEAD + 32 * width.astype(np.int64) + 5 * exceptions
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(sizes.sum(), np.uint8)
    head = np.column_stack([low.astype("<u4").view(np.uint8).reshape(-1, 4), width, exceptions.astype(np.uint8)])
    out[starts[:, None] + np.arange(HEAD)] = head
    for w in np.unique(width[width > 0]).tolist():
        chosen = np.flatnonzero(width == w)
        out[starts[chosen, None] + HEAD + np.arange(32 * w)] = _pack(over[chosen] & np.uint32((1 << w) - 1), w)
    block, place = np.nonzero(patched)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    first = starts[block] + HEAD + 32 * width[block].astype(np.int64)
    out[first + nth] = place
    out[(first + exceptions[block] + 4 * nth)[:, None] + np.arange(4)] = over[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    return out, starts


def decode(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The numbers of the blocks that start at ``starts`` in ``data``."""
    head = data[starts[:, None] + np.arange(HEAD)]
    low = np.ascontiguousarray(head[:, :4]).view("<u4")[:, 0]
    width, exceptions = head[:, 4].astype(np.int64), head[:, 5].astype(np.int64)
    over = np.zeros((len(starts), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        chosen = np.flatnonzero(width == w)
        over[chosen] = _unpack(data[starts[chosen, None] + HEAD + np.arange(32 * w)], w)
    block = np.repeat(np.arange(len(starts)), exceptions)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(exceptions) - exceptions, exceptions)
    first = starts[block] + HEAD + 32 * width[block]
    values = data[(first + exceptions[block] + 4 * nth)[:, None] + np.arange(4)]
    over[block, data[first + nth]] = np.ascontiguousarray(values).view("<u4").reshape(-1)
    return (over + low[:, None]).reshape(-1)
