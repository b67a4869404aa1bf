"""Vectorised text kernels over Arrow string columns.

Tasks hash words straight from the column's UTF-8 buffer, a few megabytes of
whole documents at a time, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of whole documents that one kernel call handles (a longer document is a chunk of its own).
CHUNK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

#: Separators of plain white-space words, and of words made of letters, digits and non-ASCII characters.
WHITESPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Finalise 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's offsets into them; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null(column.type == pa.binary() and b"" or "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), ends.astype(np.int64)


def chunks(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; every row is whole."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@lru_cache(maxsize=4)
def _byte_values(separators: bytes, fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if fold:
        values[65:91] = values[97:123]
    values[np.frombuffer(separators, bool)] = 0
    return values


def word_hashes(
    data: np.ndarray,
    offsets: np.ndarray,
    separators: np.ndarray = WHITESPACE,
    fold: bool = True,
    kinds: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of some rows.

    Returns the 64-bit word hashes of all rows in order, the offsets of each
    row's words in them, and each word's first byte (counted from
    ``offsets[0]``).  A-Z count as a-z when ``fold`` is set.  With ``kinds``, a
    word also ends where a byte of kind 1 meets one of kind 2.
    """
    base, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    if not size:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), np.zeros(len(offsets), np.int64), none
    piece = data[base : base + size]
    inside = ~separators[piece]
    starting = inside.copy()
    starting[1:] &= ~inside[:-1]
    if kinds is not None:
        kind = kinds[piece]
        starting[1:] |= (kind[1:] | kind[:-1]) == 3
    rows = (offsets - base)[:-1]
    rows = rows[rows < size]
    starting[rows] = inside[rows]  # a word never spans two rows
    starts = np.flatnonzero(starting)
    bounds = np.searchsorted(starts, offsets - base)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds, starts
    up, down = _powers(1 << max(19, int(size).bit_length()))
    hashed = np.add.reduceat(_byte_values(separators.tobytes(), fold)[piece] * up[:size], starts)
    return mix(hashed * down[starts]), bounds, starts


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of each row, and each row's offsets in them.

    A row of fewer words, but not none, has its whole sequence as one shingle.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    ends = np.concatenate([[0], np.cumsum(made)])
    factors = _powers(64)[0][1 : width + 1]
    out = np.zeros(ends[-1], np.uint64)
    if not len(out):
        return out, ends
    position = np.arange(ends[-1]) - np.repeat(ends[:-1] - bounds[:-1], made)
    length = np.repeat(np.minimum(counts, width), made)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for i in range(width):
        term = padded[position + i] * factors[i]
        if counts.min() < width:
            term[length <= i] = 0
        out += term
    return mix(out + length.astype(np.uint64)), ends
