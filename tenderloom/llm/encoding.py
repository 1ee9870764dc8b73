"""Encode texts with a ``tokenizers`` model, caching token ids to avoid re-tokenizing repeated words."""

import codecs
import json
import re
import string
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tenderloom.llm.words import (
    PUNCTUATION,
    WHITESPACE,
    byte_membership_mask,
    flatten_utf8,
)

_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
# No whitespace character starts with one of these UTF-8 lead bytes.
_TWO_BYTE_LEAD_BYTES = bytes(range(0xC3, 0xE0))
_LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_REMEMBERED_PIECES = 340_000
_REMEMBERED_LENGTH = 32

# Byte-level models map printable Latin-1 bytes to themselves and all other bytes to code points starting at 256.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(n) if n in _NON_PRINTABLE_BYTES else n)
    for n in range(256)
)


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A plain byte-level BPE model never merges across certain boundaries. Texts are split at those boundaries, and
    the token ids of each piece are cached until the fixed-size cache is full. Other models receive unsplit texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._model = self._tokenizer.model
        self._may_cut = _is_plain_byte_level(config)
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        self._marks = PUNCTUATION.translate(None, added_token_chars.encode())
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self.id_type = np.dtype("<u2" if self.vocabulary_size <= 1 << 16 else "<u4")
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, packed as ``id_type``."""
        data, text_offsets = flatten_utf8(texts)
        is_split_point = (
            _find_safe_split_points(data, self._marks)
            if self._may_cut
            else np.zeros(len(data) + 1, bool)
        )
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        pieces = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, pa.py_buffer(split_points), pa.py_buffer(data)
        )

        dict_encoded = pieces.dictionary_encode()
        ids = [
            self._known.get(piece) or self._tokenize(piece)
            for piece in np.asarray(dict_encoded.dictionary)
        ]
        id_buffer, piece_offsets = flatten_utf8(
            pa.array(ids, pa.large_binary())
            .take(dict_encoded.indices)
            .view(pa.large_string())
        )
        output_offsets = piece_offsets[
            np.searchsorted(split_points, text_offsets)
        ].tolist()
        return [
            id_buffer[start:end]
            for start, end in zip(output_offsets, output_offsets[1:])
        ]

    def _tokenize(self, piece: str) -> bytes:
        if self._may_cut and _LATIN_WORD_PATTERN.fullmatch(piece):
            # Skip the pre-tokenizer: it would not split this piece, and it takes twice as long as the BPE merges.
            byte_level_text, _ = codecs.charmap_decode(
                piece.encode(), "strict", _BYTE_TO_UNICODE
            )
            ids = [token.id for token in self._model.tokenize(byte_level_text)]
        else:
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}{self.id_type.char}", *ids)
        if len(piece) <= _REMEMBERED_LENGTH and len(self._known) < _REMEMBERED_PIECES:
            self._known[piece] = packed
        return packed


def _find_safe_split_points(data: bytes, punctuation: bytes) -> np.ndarray:
    """Mark the offsets where whitespace begins, ``punctuation`` follows an ASCII word, or such a word starts a line."""
    follows_non_whitespace = byte_membership_mask(data, _VISIBLE_ASCII)[:-1].copy()
    follows_non_whitespace[1:] |= byte_membership_mask(data, _TWO_BYTE_LEAD_BYTES)[:-2]
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (
        follows_non_whitespace & byte_membership_mask(data, WHITESPACE)[1:]
    )
    is_alnum = byte_membership_mask(data, _ALPHANUMERIC)
    is_split_point[1:-1] |= (
        is_split_point[:-2] & byte_membership_mask(data, b"\n")[:-1] & is_alnum[1:]
        | is_alnum[:-1] & byte_membership_mask(data, punctuation)[1:]
    )
    return is_split_point


def _is_plain_byte_level(config: dict) -> bool:
    def is_context_sensitive(token: dict) -> bool:
        has_boundary_options = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return (
            has_boundary_options
            or token["content"].isalpha()
            or bool(re.search(r"\s", token["content"]))
        )

    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    return not config["normalizer"] and not any(
        map(is_context_sensitive, config["added_tokens"])
    )
