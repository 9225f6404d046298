"""Small NumPy helpers for ragged arrays and sorted keys."""

from collections.abc import Iterator
from functools import reduce

import numpy as np

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def runs(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of total weight at most ``limit``. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. Sorting is faster than the hashing ``np.unique`` may use."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    positions = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[positions] == targets, positions, -1)


def chain(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the updated 64-bit hashes after appending one value to each sequence."""
    mixed = (
        hashes + values.astype(np.uint64, copy=False) + np.uint64(1)
    ) * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_rows(columns: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash for each row of a table given as an array of columns."""
    return reduce(chain, columns, np.zeros(columns.shape[1:], np.uint64))
