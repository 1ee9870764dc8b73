"""Vectorised 64-bit hashing and related array utilities."""

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
"""2**64 divided by the golden ratio."""

# The shifts and multipliers of the SplitMix64 finaliser.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixer, so every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in _MIX_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(_LAST_SHIFT)
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays element-wise into order-sensitive hashes."""
    return mix64(mix64(first) ^ second.astype(np.uint64, copy=False))


def unsigned(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Reinterpret a Spark ``long`` column of hashes as ``uint64``."""
    return np.asarray(column).astype(np.int64, copy=False).view(np.uint64)


def to_signed(hashes: np.ndarray) -> np.ndarray:
    """Reinterpret unsigned hashes as ``int64`` for a Spark ``long`` column."""
    return hashes.view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def positions_in_segment(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each element within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions covered by at least one ``[start, end)`` range."""
    coverage_deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(coverage_deltas[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class SortedHashIndex:
    """Lookup index over an array of hashes sorted in ascending order.

    Hashes are uniformly distributed, so their leading bits locate them to within an entry or two. A lookup costs
    a few memory reads, compared with O(log n) for binary search.
    """

    def __init__(self, hashes: np.ndarray):
        prefix_bits = max(len(hashes).bit_length(), 1)
        self._shift = np.uint64(64 - prefix_bits)
        self._hashes = np.append(hashes, np.uint64(np.iinfo(np.uint64).max))
        self._first = np.searchsorted(
            hashes, np.arange(1 << prefix_bits, dtype=np.uint64) << self._shift
        ).astype(np.int32)

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the position of each query hash, or the length of the indexed array if it is not found."""
        positions = self._first[(queries >> self._shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self._hashes[positions] < queries)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < queries[pending]]
        return np.where(
            self._hashes[positions] == queries, positions, len(self._hashes) - 1
        )
