"""A vectorized cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) that operates on arrays of hashes."""

import numpy as np

from tenderloom.llm.hashing import mix64

NUM_BUCKETS = 1 << 12

_SLOTS, _MAX_LOAD, _MAX_KICKS = 4, 0.9, 500
_FINGERPRINT_DTYPE = np.dtype("<u2")


class CuckooFilter:
    """An approximate set of 64-bit hashes that supports deletion and uses about two bytes per entry.

    It has no false negatives and a false positive rate of about 1 in 8,000. When the filter is full, each bucket
    gains more slots, which raises that rate proportionally.
    """

    def __init__(
        self, content: bytes = bytes(NUM_BUCKETS * _SLOTS * _FINGERPRINT_DTYPE.itemsize)
    ):
        self._slots = (
            np.frombuffer(content, _FINGERPRINT_DTYPE).reshape(NUM_BUCKETS, -1).copy()
        )

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __len__(self) -> int:
        return np.count_nonzero(self._slots)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        fingerprints, buckets = _fingerprints_and_buckets(hashes)
        return (
            np.hstack(
                [
                    self._slots[buckets],
                    self._slots[_alternate_buckets(buckets, fingerprints)],
                ]
            )
            == fingerprints[:, None]
        ).any(axis=1)

    def add(self, hashes: np.ndarray) -> None:
        """Insert hashes not already in the filter. If a bucket is full, an entry is evicted to its alternate bucket."""
        (fingerprints, buckets), rng, kicks = (
            _fingerprints_and_buckets(np.sort(hashes)),
            np.random.default_rng(0),
            0,
        )
        while len(self) + len(fingerprints) > _MAX_LOAD * self._slots.size:
            self._widen()
        while len(fingerprints):
            target_buckets, insert_idx = np.unique(buckets, return_index=True)
            is_free = self._slots[target_buckets] == 0
            slot_idx = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(is_free.shape[1], size=len(is_free)),
            )
            self._slots[target_buckets, slot_idx], fingerprints[insert_idx] = (
                fingerprints[insert_idx],
                self._slots[target_buckets, slot_idx],
            )
            buckets[insert_idx] = _alternate_buckets(
                target_buckets, fingerprints[insert_idx]
            )
            fingerprints, buckets, kicks = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
                kicks + 1,
            )
            if kicks % _MAX_KICKS == 0:
                self._widen()

    def remove(self, hashes: np.ndarray) -> None:
        """Remove hashes, all of which must be in the filter."""
        fingerprints, buckets = _fingerprints_and_buckets(hashes)
        while len(fingerprints):
            in_primary = (self._slots[buckets] == fingerprints[:, None]).any(axis=1)
            target_buckets, remove_idx = np.unique(
                np.where(
                    in_primary, buckets, _alternate_buckets(buckets, fingerprints)
                ),
                return_index=True,
            )
            is_match = self._slots[target_buckets] == fingerprints[remove_idx, None]
            if not is_match.any(axis=1).all():
                raise KeyError("A hash to be removed is not in the filter")
            self._slots[target_buckets, is_match.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, remove_idx)
            buckets = np.delete(buckets, remove_idx)

    def _widen(self) -> None:
        self._slots = np.pad(self._slots, ((0, 0), (0, _SLOTS)))


def _fingerprints_and_buckets(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's fingerprint and primary bucket. Fingerprints are never 0, which marks an empty slot."""
    fingerprints = np.maximum(
        hashes >> np.uint64(64 - 8 * _FINGERPRINT_DTYPE.itemsize), 1
    ).astype(_FINGERPRINT_DTYPE)
    return fingerprints, (hashes % np.uint64(NUM_BUCKETS)).astype(np.int64)


def _alternate_buckets(buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    return buckets ^ (mix64(fingerprints) % np.uint64(NUM_BUCKETS)).astype(np.int64)
