"""Byte-level BPE merge rules: computing their lookahead bound and applying them to batches of pre-tokenized pieces."""

import heapq
import json
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderloom.llm.hashing import (
    GOLDEN_GAMMA,
    SortedHashIndex,
    lengths_to_offsets,
    to_list_array,
)

MergeRule = tuple[int, int, int]
"""The left, right and merged token ids of a merge rule."""

# Byte-level models map printable Latin-1 bytes to themselves, and all other bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_TO_UNICODE = [
    chr(256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
]

_TOMBSTONE = -1
_LONG_PIECE_THRESHOLD = 128


def compute_lookahead_bytes(
    rules: Sequence[MergeRule], token_lengths: Sequence[int]
) -> int:
    """Return the number of bytes that must follow a token to guarantee that further input cannot change it.

    Before any merge, the tokenizations of a text and of its extension differ only past the end of the text. A rule
    moves that difference left by the length of its left token, and only if its right token is unstable (Berglund and
    van der Merwe, 2023). One pass in rank order therefore finds how far from the end an unstable token can start.
    """
    lookaheads = [0] * len(token_lengths)
    for left, right, merged in rules:
        lookaheads[merged] = lookaheads[left] = max(
            lookaheads[left], lookaheads[right] + token_lengths[left]
        )
    return max(lookaheads, default=0)


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``data`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a binary array. Inverse of :func:`to_binary_array`."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


class MergeList:
    """A byte-level BPE model, parsed from the JSON that the ``tokenizers`` library saves.

    ``token_bytes`` and ``lengths`` are indexed by token id, ``added`` maps added tokens (matched as whole strings) to
    their ids, and ``lookahead`` is the bound from :func:`compute_lookahead_bytes`. Models that normalize text, or
    whose rules use a token before it is created, have no such bound and are rejected.
    """

    def __init__(self, tokenizer_json: str):
        settings = _validate_settings(json.loads(tokenizer_json))
        vocab = settings["model"]["vocab"]
        unicode_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}
        self.added = {
            token["content"].encode(): token["id"] for token in settings["added_tokens"]
        }
        bytes_by_id = {
            token_id: token.translate(unicode_to_byte).encode("latin-1", "ignore")
            for token, token_id in vocab.items()
        }
        bytes_by_id |= {token_id: content for content, token_id in self.added.items()}
        self.token_bytes = pa.array(
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            pa.large_binary(),
        )
        self.lengths = np.asarray(pc.binary_length(self.token_bytes))

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in settings["model"]["merges"]
        ]
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._byte_ids = np.array([vocab[char] for char in BYTE_TO_UNICODE], np.int32)
        _validate_merge_rules(rules, self._byte_ids.tolist())
        self.lookahead = compute_lookahead_bytes(rules, self.lengths.tolist())

        self._lefts, self._rights, self._results = (
            np.array(rules, np.int32).reshape(-1, 3).T.copy()
        )
        order = np.argsort(hashes := _hash_pairs(self._lefts, self._rights))
        self._pairs = SortedHashIndex(hashes[order])
        self._pair_ranks = np.append(order, len(rules))

    @classmethod
    def load(cls, path: str) -> "MergeList":
        """Load a model from a file accessible to the driver."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode_pieces(
        self, data: bytes, offsets: np.ndarray, match_added: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty pieces delimited by ``offsets`` independently, returning token ids and their offsets.

        With ``match_added``, a piece equal to an added token maps to that token. Duplicate pieces are encoded once.
        """
        dict_encoded = to_binary_array(data, offsets).dictionary_encode()
        unique_data, unique_offsets = flatten_binary_array(dict_encoded.dictionary)
        byte_values = np.frombuffer(unique_data, np.uint8)
        tokens = np.append(self._byte_ids[byte_values], np.int32(_TOMBSTONE))
        is_long = np.diff(unique_offsets) > _LONG_PIECE_THRESHOLD
        spans = np.column_stack([unique_offsets[:-1], unique_offsets[1:]])
        self._merge_in_step(tokens, byte_values, spans[~is_long])
        for start, end in spans[is_long].tolist():
            tokens[start:end] = self._merge_by_heap(tokens[start:end].tolist())
        for content, token_id in self.added.items() if match_added else ():
            if (idx := pc.index(dict_encoded.dictionary, content).as_py()) >= 0:
                tokens[unique_offsets[idx] : unique_offsets[idx + 1]] = [token_id] + [
                    _TOMBSTONE
                ] * (len(content) - 1)

        live_idx = np.flatnonzero(tokens != _TOMBSTONE)
        id_lists = to_list_array(
            tokens[live_idx], np.searchsorted(live_idx, unique_offsets)
        ).take(dict_encoded.indices)
        return np.asarray(id_lists.flatten()), lengths_to_offsets(
            np.asarray(id_lists.value_lengths())
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the number of rules if no rule matches."""
        return self._pair_ranks[self._pairs.find(_hash_pairs(left_ids, right_ids))]

    @cached_property
    def _byte_pair_ranks(self) -> np.ndarray:
        return self._ranks(np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256))

    @cached_property
    def _rank_of(self) -> dict[tuple[int, int], int]:
        return {
            pair: rank
            for rank, pair in enumerate(
                zip(self._lefts.tolist(), self._rights.tolist())
            )
        }

    def _merge_in_step(
        self, tokens: np.ndarray, byte_values: np.ndarray, spans: np.ndarray
    ) -> None:
        """Merge all spans in place, applying each span's lowest-ranked rule per vectorized step until none applies.

        A token is stored at the position of its first byte. A position's priority packs the rank of the rule that
        merges it with the next token into the high 32 bits, and the position itself into the low 32 bits.
        """
        sentinel = len(byte_values)
        no_merge = len(self._results) << 32
        positions, next_pos, prev_pos = (
            np.arange(shift, sentinel + 1 + shift, dtype=np.int32)
            for shift in (0, 1, -1)
        )
        priorities = np.full(sentinel + 1, no_merge)
        priorities[:-2] = (
            self._byte_pair_ranks[
                byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
            ]
            << 32
            | positions[:-2]
        )
        prev_pos[spans[:, 0]] = next_pos[spans[:, 1] - 1] = sentinel
        priorities[spans[:, 1] - 1] = no_merge
        while len(spans):
            best = np.minimum.reduceat(priorities[: spans[-1, 1] + 1], spans.ravel())[
                ::2
            ]
            spans = spans[best < no_merge]
            best = best[best < no_merge]
            left = best & 0xFFFFFFFF
            right, before = next_pos[left], prev_pos[left]
            after = next_pos[left] = next_pos[right]
            merged = tokens[left] = self._results[best >> 32]
            prev_pos[after], tokens[right], priorities[right] = (
                left,
                _TOMBSTONE,
                no_merge,
            )
            priorities[left] = self._ranks(merged, tokens[after]) << 32 | left
            priorities[before] = self._ranks(tokens[before], merged) << 32 | before

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        """Merge one long piece using a heap, since the vectorized path would need a block-wide step per merge."""
        rank_by_pair, size = self._rank_of, len(tokens)
        heap = sorted(
            (rank_by_pair[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in rank_by_pair
        )
        tokens, next_pos, prev_pos = (
            [*tokens, _TOMBSTONE],
            list(range(1, size + 2)),
            list(range(-1, size)),
        )
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_pos[left]
            if rank_by_pair.get((tokens[left], tokens[right])) != rank:
                continue
            after = next_pos[left] = next_pos[right]
            tokens[left], tokens[right], prev_pos[after] = (
                int(self._results[rank]),
                _TOMBSTONE,
                left,
            )
            for first, second in ((prev_pos[left], left), (left, after)):
                if (pair := (tokens[first], tokens[second])) in rank_by_pair:
                    heapq.heappush(heap, (rank_by_pair[pair], first))
        return tokens[:size]


def _hash_pairs(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
    """Hash token id pairs. The multiplier is odd, so there are no collisions."""
    return (left_ids.astype(np.int64) << 32 | right_ids).view(np.uint64) * GOLDEN_GAMMA


def _validate_settings(settings: dict) -> dict:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    unsupported = [settings["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    unsupported += [
        token[option]
        for token in settings["added_tokens"]
        for option in ("lstrip", "rstrip", "single_word")
    ]
    if (
        model.get("type") != "BPE"
        or not is_byte_level
        or any(unsupported)
        or not model["vocab"].keys() >= set(BYTE_TO_UNICODE)
    ):
        raise ValueError(
            "Only plain byte-level BPE models, which leave their text unchanged, can be streamed"
        )
    return settings


def _validate_merge_rules(rules: Sequence[MergeRule], byte_ids: Sequence[int]) -> None:
    defined_ids = set(byte_ids)
    for rank, (left, right, merged) in enumerate(rules):
        if left not in defined_ids or right not in defined_ids or merged in defined_ids:
            raise ValueError(
                f"Merge {rank} uses a token before it is made, or makes one a second time"
            )
        defined_ids.add(merged)
