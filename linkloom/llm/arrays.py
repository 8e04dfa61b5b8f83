"""NumPy and Arrow helpers for ragged arrays: variable-length runs stored in one flat array.

Run ``i`` of a flat array is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to 64-bit hashes with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the top bits of each 64-bit hash as an index into a table of size ``2 ** n_bits``."""
    return (hashes >> (64 - n_bits)).view(np.int64)


def lengths_to_bounds(lengths) -> np.ndarray:
    """Return the bounds of consecutive runs with the given lengths."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def bounds_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the run index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs in which every column is constant."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each run of integers. An empty run sums to 0."""
    return np.diff(lengths_to_bounds(values)[bounds])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    has_gap = starts[1:] > max_ends[:-1]
    return starts[np.append(True, has_gap)], max_ends[np.append(has_gap, True)]


def sliding_extreme(ufunc: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Apply ``np.minimum`` or ``np.maximum`` to every full sliding window in log(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = ufunc(values[:-step], values[step:])
        current_width += step
    return values


def find_sorted(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the keys found in a sorted table, and their positions in that table."""
    positions = np.searchsorted(table, keys)
    matched = np.flatnonzero(positions < len(table))
    matched = matched[table[positions[matched]] == keys[matched]]
    return matched, positions[matched]


def unpack_binary(
    blobs: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View a binary column without nulls as flat values of ``dtype`` and their bounds."""
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return flat.view(dtype), (offsets - offsets[0]) // np.dtype(dtype).itemsize


def to_bytes_list(blobs: pa.Array) -> list[bytes]:
    """Convert a binary column to a list of bytes, several times faster than ``to_pylist``."""
    return blobs.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def pack_binary(flat: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column with one value per run."""
    buffers = [
        None,
        pa.py_buffer(bounds * flat.itemsize),
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def build_struct_lists(bounds: np.ndarray, **fields) -> pa.Array:
    """Build a list-of-structs column with one list per run."""
    structs = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)
