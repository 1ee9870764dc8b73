"""Streaming BPE encoder and decoder with bounded state.

Both take input in chunks that may end anywhere, even inside a word or character, along with the offsets in the
chunk at which a text ends. The output is independent of chunk boundaries.
"""

import codecs
import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tenderloom.llm.bpe_merges import MergeList, flatten_binary_array

# Contraction suffixes that the byte-level pre-tokenizer splits off after an apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# One sample per character class: letter, number and symbol. The fourth class is whitespace.
_CHAR_CLASS_SAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CHAR_CLASS_SAMPLES)

# Whether a piece starts at a character depends on that character and the next two, which fit in this many bytes.
_SPLIT_LOOKAHEAD = 16


class StreamEncoder:
    """Encode UTF-8 into the same ids as the ``tokenizers`` library, emitting each token as soon as it is stable.

    Merges apply within *pieces*: runs of letters, numbers, symbols or whitespace. A token is stable once its piece
    has ended or the merge list's lookahead follows it, so even an arbitrarily long word needs constant memory.
    With ``added_tokens``, strings such as the end-of-text marker map to their token ids; otherwise they are plain text.
    """

    def __init__(self, merges: MergeList, added_tokens: bool = True):
        added = sorted(merges.added if added_tokens else (), key=len, reverse=True)
        self._merges = merges
        self._added = re.compile(b"|".join(map(re.escape, added))) if added else None
        self._undecided = _SPLIT_LOOKAHEAD + max(map(len, added), default=0)
        self._lookahead = max(merges.lookahead, self._undecided)
        self._splitter = ByteLevel(add_prefix_space=False)
        self._known_kinds = {}
        self._ascii_kinds = bytes(map(self._kind, range(128))).ljust(256)
        self.pending = b""
        self.most_pending = (
            self._undecided + self._lookahead + int(merges.lengths.max())
        )

    def feed(
        self, chunk: bytes, ends: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume a chunk and return the newly stable ids and how many precede each of the ascending ``ends``."""
        data = self.pending + chunk
        ends = np.asarray(ends, np.int64) + len(self.pending)
        safe_end = max(len(data) - self._undecided, *ends[-1:], 0)
        piece_offsets = np.flatnonzero(self._piece_starts(data, ends)[: safe_end + 1])
        ids, id_offsets = self._merges.encode_pieces(
            data, piece_offsets, bool(self._added)
        )
        consumed = piece_offsets[-1]
        if safe_end - consumed > self._lookahead:
            tentative_ids, _ = self._merges.encode_pieces(
                data, np.array([consumed, safe_end])
            )
            stable_ids = tentative_ids[
                consumed + np.cumsum(self._merges.lengths[tentative_ids])
                <= safe_end - self._lookahead
            ]
            ids = np.concatenate([ids, stable_ids])
            consumed = consumed + self._merges.lengths[stable_ids].sum()
        self.pending = data[consumed:]
        return ids, id_offsets[np.searchsorted(piece_offsets, ends)]

    def _piece_starts(self, data: bytes, ends: np.ndarray) -> np.ndarray:
        """Return a mask of piece starts, with one entry per byte plus one for the end of the data.

        Splitting rules never look across the boundary of a text or an added token.
        """
        byte_values = np.frombuffer(data + bytes(3), np.uint8)
        char_classes = self._kinds(data)
        added_spans = self._added_spans(data, ends)
        is_boundary = np.zeros(len(byte_values), bool)
        is_boundary[0] = is_boundary[ends] = is_boundary[added_spans] = True

        is_start = is_boundary.copy()
        is_space = char_classes == _WHITESPACE_CLASS
        is_start[1 : len(data)] |= (char_classes[1:] != char_classes[:-1]) & (
            byte_values[: len(data)][:-1] != ord(" ")
        )
        last_space_pos = 1 + np.flatnonzero(
            is_space[:-2] & is_space[1:-1] & ~is_space[2:] & ~is_boundary[2 : len(data)]
        )
        for _ in range(2):
            last_space_pos -= byte_values[last_space_pos] & 0xC0 == 0x80
        is_start[last_space_pos[last_space_pos > 0]] = True

        apostrophes = np.flatnonzero(is_start & (byte_values == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[
                    (byte_values[matches + offset] == letter)
                    & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        for start, end in added_spans.tolist():
            is_start[start + 1 : end] = False
        return is_start[: len(data) + 1]

    def _added_spans(self, data: bytes, ends: np.ndarray) -> np.ndarray:
        text_spans = (
            pairwise([0, *ends.tolist(), len(data)])
            if self._added and self._added.search(data)
            else ()
        )
        spans = [
            match.span()
            for start, end in text_spans
            for match in self._added.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds(self, data: bytes) -> np.ndarray:
        """Return the character class of each byte.

        Leading continuation bytes from a partially emitted character take the class of the next character.
        """
        char_classes = np.frombuffer(data.translate(self._ascii_kinds), np.uint8).copy()
        byte_values = np.frombuffer(data + bytes(3), np.uint8)
        lead_pos = np.flatnonzero(byte_values >= 0xC0)
        lead_byte, *trail_bytes = (
            byte_values[lead_pos + offset].astype(np.int32) for offset in range(4)
        )
        widths = 2 + (lead_byte >= 0xE0) + (lead_byte >= 0xF0)
        code_points = lead_byte & 0x7F >> widths
        for trail_byte in trail_bytes:
            code_points = code_points << 6 | trail_byte & 0x3F
        unique_code_points, inverse = np.unique(
            code_points >> 6 * (4 - widths), return_inverse=True
        )
        multibyte_classes = np.array(
            list(map(self._kind, unique_code_points.tolist())), np.uint8
        )[inverse]
        for offset in range(4):
            in_char = (offset < widths) & (lead_pos + offset < len(data))
            char_classes[lead_pos[in_char] + offset] = multibyte_classes[in_char]
        if first_char_pos := int(np.argmax(byte_values[:4] & 0xC0 != 0x80)):
            char_classes[:first_char_pos] = char_classes[first_char_pos]
        return char_classes

    def _kind(self, code_point: int) -> int:
        """Classify a code point by probing the library's pre-tokenizer, whose Unicode version differs from Python's."""
        if code_point not in self._known_kinds:
            in_class = [
                len(self._splitter.pre_tokenize_str(sample + chr(code_point))) == 1
                for sample in _CHAR_CLASS_SAMPLES
            ]
            self._known_kinds[code_point] = [*in_class, True].index(True)
        return self._known_kinds[code_point]


class StreamDecoder:
    """Decode token ids into text, buffering up to three bytes of an incomplete character in ``pending``.

    Pending bytes become U+FFFD on an invalid continuation byte or at the end of the text. Unknown ids are skipped.
    """

    def __init__(self, merges: MergeList):
        self._token_bytes = merges.token_bytes
        self.pending = b""

    def feed(self, ids: Sequence[int], ends: Sequence[int] = ()) -> list[str]:
        """Return the newly decoded string for each text ending at an offset in ``ends``, then for the unfinished text."""
        ids = np.asarray(ids, np.int64)
        valid_idx = np.flatnonzero((ids >= 0) & (ids < len(self._token_bytes)))
        data, token_offsets = flatten_binary_array(
            self._token_bytes.take(ids[valid_idx])
        )
        text_offsets = [0, *token_offsets[np.searchsorted(valid_idx, ends)].tolist()]
        finished = [
            self._advance(data[start:end], is_end=True)
            for start, end in pairwise(text_offsets)
        ]
        return [*finished, self._advance(data[text_offsets[-1] :], is_end=False)]

    def _advance(self, chunk: bytes, is_end: bool) -> str:
        data = self.pending + chunk
        text, consumed = codecs.utf_8_decode(data, "replace", is_end)
        self.pending = data[consumed:]
        return text
