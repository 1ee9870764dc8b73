"""Vectorized word splitting and hashing over flat arrays, which avoids per-word Python loops in tasks."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tenderloom.llm.hashing import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    segment_ids,
    positions_in_segment,
    segment_sums,
)

WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = string.punctuation.encode()

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)


def flatten_utf8(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and each text's byte offsets."""
    _, offset_buffer, data = (large_texts := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        large_texts.offset : large_texts.offset + len(large_texts) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def byte_membership_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes of ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(value in byte_set for value in range(256))), bool
    )


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    chunk_view = np.ndarray(
        len(data) + 1, "<u8", data + bytes(_CHUNK_BYTES), strides=(1,)
    )

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = (
            chunk_view[positions] & _CHUNK_MASKS[np.minimum(remaining, _CHUNK_BYTES)]
        )
        return mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_ranges = np.flatnonzero(lengths > _CHUNK_BYTES)
    offsets = lengths_to_offsets((lengths[long_ranges] - 1) // _CHUNK_BYTES)
    range_ids = long_ranges[segment_ids(offsets)]
    consumed = (positions_in_segment(offsets) + 1) * _CHUNK_BYTES
    hashes[long_ranges] += segment_sums(
        mix64(hash_chunks(starts[range_ids] + consumed, lengths[range_ids] - consumed)),
        offsets,
        np.uint64,
    )
    return hashes


class Words:
    """The words in a batch of texts, split on ASCII ``separators``.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``owners[i]``. Text ``t`` spans words
    ``bounds[t]:bounds[t + 1]`` and bytes ``text_bounds[t]:text_bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        self.data, self.text_bounds = flatten_utf8(texts)
        self.in_word = ~byte_membership_mask(self.data, separators)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self.in_word[1:] & self.in_word[:-1]
        continues_word[self.text_bounds] = False
        self.starts = np.flatnonzero(self.in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = segment_ids(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_ranges(self.data, self.starts, self.ends)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that lies within a single text."""
        end_text_indices = self.owners[length - 1 :]
        return np.flatnonzero(self.owners[: len(end_text_indices)] == end_text_indices)


def hash_windows(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at the given ascending ``offsets`` from every position where a full window fits."""
    window_hashes = np.zeros(max(len(word_hashes) - offsets[-1], 0), np.uint64)
    for offset in offsets:
        window_hashes += word_hashes[offset : offset + len(window_hashes)]
        window_hashes *= GOLDEN_GAMMA
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes
