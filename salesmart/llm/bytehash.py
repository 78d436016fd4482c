"""Hashing the words and lines of Arrow text columns with numpy, without making Python strings.

White space means the ASCII characters 9 to 13 and 32; letters A to Z hash
like their lower-case forms. A segment's hash is a sum of random multiples of
its bytes by position, modulo 2**64, then scrambled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at a time; a longer text is handled alone.
SLICE_BYTES = 1 << 21
_POSITIONS = 1 << 16

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles unsigned 64-bit integers; different inputs stay different."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(seed: int) -> np.ndarray:
    values = mix(np.arange(256, dtype=np.uint64) + np.uint64(seed << 20))
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


_VALUES = [_byte_values(seed) for seed in (1, 2)]
_FACTORS = mix(np.arange(_POSITIONS, dtype=np.uint64)) | np.uint64(1)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and row bounds of consecutive runs of rows; nulls count as empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_binary())
    _, bounds, data = column.buffers()
    offsets = np.frombuffer(bounds, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words in each row."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds) - 1, np.int64)
    white = WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate(([True], white[:-1])) | edge[:-1]
    after = np.concatenate((white[1:], [True])) | edge[1:]
    starts = np.flatnonzero(~white & before)
    ends = np.flatnonzero(~white & after) + 1
    return starts, ends, np.diff(np.searchsorted(starts, bounds))


def segment_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, which: int = 0) -> np.ndarray:
    """An unsigned 64-bit hash of each segment; segments must be in order and not overlap."""
    lengths = ends - starts
    out = np.zeros(len(starts), np.uint64)
    full = np.flatnonzero(lengths > 0)
    if len(full):
        n = lengths[full]
        first = np.cumsum(n) - n
        place = np.arange(int(n.sum())) - np.repeat(first, n)
        at = place + np.repeat(starts[full], n)
        factors = _FACTORS[place] if n.max() <= _POSITIONS else mix(place.astype(np.uint64)) | np.uint64(1)
        out[full] = np.add.reduceat(_VALUES[which][data[at]] * factors, first)
    return mix(out + lengths.astype(np.uint64))
