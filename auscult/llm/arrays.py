"""NumPy utilities for sorted keys and ragged arrays."""

import numpy as np
import pyarrow as pa


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, end)`` ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def cumsum_by_key(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of integer ``values`` within each run of equal keys."""
    totals = lengths_to_offsets(values)
    starts = find_run_starts(sorted_keys)
    return totals[1:] - np.repeat(
        totals[starts], np.diff(starts, append=len(sorted_keys))
    )


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions in any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas)[:size] > 0


def pack_by_bucket(
    buckets: np.ndarray, records: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return the distinct buckets and their records, packed into one binary value per bucket."""
    order = np.argsort(buckets)
    buckets, records = buckets[order], records[order]
    starts = find_run_starts(buckets)
    offsets = (np.append(starts, len(records)) * records[:1].nbytes).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.tobytes())]
    packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.array(buckets[starts], pa.int64()), packed
