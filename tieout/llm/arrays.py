"""Index arithmetic for ragged arrays, stored as flat NumPy arrays of variable-length runs."""

from collections.abc import Iterator

import numpy as np


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` of all runs."""
    offsets = run_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive runs whose total size is at most ``limit``. An oversized run gets its own slice."""
    offsets, start = run_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For integers, sorting is several times faster than ``np.unique``."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(targets.shape, -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each pair of 64-bit hashes into one order-sensitive 64-bit hash."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    return mixed


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
