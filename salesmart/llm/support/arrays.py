"""Numpy helpers for the work inside tasks."""

import io
from itertools import pairwise

import numpy as np
import zstandard


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Give the start of each of some consecutive runs, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each pair."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the rows that differ from the row before them, the first row included."""
    flags = np.zeros(len(columns[0]), bool)
    flags[:1] = True
    for column in columns:
        flags[1:] |= column[1:] != column[:-1]
    return flags


def find_sorted(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Give the place of each wanted value in an ordered array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[places] == wanted, places, -1)


def hash_range_index(hashes: np.ndarray, count: int) -> np.ndarray:
    """Tell in which of ``count`` equal ranges each unsigned 64-bit hash lies."""
    return ((hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).view(
        np.int64
    )


def split_by_hash_range(
    ordered_hashes: np.ndarray, count: int
) -> list[tuple[int, slice]]:
    """Cut ordered hashes into ``count`` equal ranges; give each occupied one's number and slice."""
    return run_slices(hash_range_index(ordered_hashes, count))


def run_slices(values: np.ndarray) -> list[tuple[int, slice]]:
    """Give the value and the slice of each run of equal whole numbers."""
    bounds = [*np.flatnonzero(run_starts(values)).tolist(), len(values)]
    return [(int(values[start]), slice(start, end)) for start, end in pairwise(bounds)]


def pack(*arrays: np.ndarray) -> bytes:
    """Compress flat arrays into one value, which costs a shuffle far less than a row per number.

    Bytes of equal significance are stored together, so the unused high ones take no room.
    """
    buffer = io.BytesIO()
    for array in arrays:
        buffer.write(array.dtype.str.encode() + len(array).to_bytes(5, "little"))
        planes = (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        )
        buffer.write(planes.ravel())
    return zstandard.compress(buffer.getvalue(), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Restore the arrays given to ``pack``."""
    buffer = io.BytesIO(zstandard.decompress(packed))
    arrays = []
    while header := buffer.read(8):
        kind = np.dtype(header[:3].decode())
        size = int.from_bytes(header[3:], "little")
        planes = np.frombuffer(buffer.read(size * kind.itemsize), np.uint8)
        joined = np.empty((size, kind.itemsize), np.uint8)
        for significance, plane in enumerate(planes.reshape(kind.itemsize, size)):
            joined[:, significance] = plane
        arrays.append(joined.ravel().view(kind))
    return arrays
