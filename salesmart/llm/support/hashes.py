"""Helpers for sorting arrays of unsigned 64-bit hashes and range-partitioning them into rows."""

import numpy as np
import pyarrow as pa

from salesmart.llm.support.arrays import run_starts


def sort(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and their original indices.

    Sorting values is much faster than ``argsort``, so the indices are packed into the low bits. The
    few hashes that differ only in those bits are reordered by a merge sort, which skips sorted runs.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    sort_keys = hashes & ~index_mask
    sort_keys |= np.arange(len(hashes), dtype=np.uint64)
    sort_keys.sort()
    sort_keys &= index_mask
    indices = sort_keys.view(np.int64)
    ordered = hashes.take(indices)
    if (ordered[1:] < ordered[:-1]).any():
        corrected_order = np.argsort(ordered, kind="stable")
        return ordered.take(corrected_order), indices.take(corrected_order)
    return ordered, indices


def rank(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the zero-based dense rank of each input hash."""
    ordered, indices = sort(hashes)
    is_first = run_starts(ordered)
    ranks = np.empty(len(hashes), np.uint32)
    ranks[indices] = np.cumsum(is_first, dtype=np.uint32) - 1
    return np.extract(is_first, ordered), ranks


def within(hashes: np.ndarray, count: int, numbers: range) -> np.ndarray:
    """Return a flat array of the hashes in ranges ``numbers``, out of ``count`` equal ranges."""
    start, end = (
        _range_start_high_bits(range_idx, count) << 32
        for range_idx in (numbers.start, numbers.stop)
    )
    return np.extract(
        (hashes >= np.uint64(start)) & (hashes <= np.uint64(end - 1)), hashes
    )


def offsets(ordered: np.ndarray, count: int, numbers: np.ndarray) -> np.ndarray:
    """Return the start offset of each hash range in ``numbers``, followed by the final end offset.

    ``ordered`` must be sorted and contain only hashes from those ranges.
    """
    lower_bounds = _range_start_high_bits(numbers, count).astype(
        np.uint64
    ) << np.uint64(32)
    return np.append(np.searchsorted(ordered, lower_bounds), len(ordered))


def to_binary_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy view of array slices as Arrow binary values, with no per-slice calls."""
    offset_buffer = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(values.view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offset_buffer, data_buffer]
    )


def from_binary_rows(rows: pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Concatenate binary values produced by ``to_binary_rows`` into one array."""
    combined = rows.cast(pa.large_binary()).combine_chunks()
    _, offset_buffer, data_buffer = combined.buffers()
    bounds = np.frombuffer(
        offset_buffer, np.int64, len(combined) + 1, 8 * combined.offset
    )
    return np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]].view(dtype)


def _range_start_high_bits(range_idx: int | np.ndarray, count: int) -> int | np.ndarray:
    """Return the upper 32 bits of the smallest hash ``arrays.hash_range_index`` maps to a range."""
    return -(-range_idx * 2**32 // count)
