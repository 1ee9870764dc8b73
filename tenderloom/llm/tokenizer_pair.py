"""Tokenize the same texts with two models: a byte-level BPE model, *A*, and a SentencePiece BPE model, *B*."""

from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tenderloom.llm.bpe import encode_texts
from tenderloom.llm.bpe_merges import MergeList, to_binary_array, flatten_binary_array
from tenderloom.llm.bpe_streams import StreamEncoder
from tenderloom.llm.hashing import (
    lengths_to_offsets,
    to_list_array,
    segment_ids,
    segment_sums,
)
from tenderloom.llm.words import byte_membership_mask, flatten_utf8

_SPACE_MARKER = "▁"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F))
# UTF-8 lead bytes that never start a whitespace character.
_TWO_BYTE_LEADS = bytes(range(0xC3, 0xE0))
_THREE_BYTE_LEADS = bytes([0xE0, *range(0xE4, 0xF0)])


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``words`` indexes into ``a`` and ``b``, the token ids of each distinct word."""

    words: pa.ListArray
    a: pa.ListArray
    b: pa.ListArray

    def joined(self, per_word: pa.ListArray) -> pa.ListArray:
        """Concatenate the per-word lists into one list per text."""
        gathered = per_word.take(self.words.values)
        return to_list_array(
            gathered.values,
            np.asarray(gathered.offsets)[np.asarray(self.words.offsets)],
        )

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        return segment_sums(
            per_word[np.asarray(self.words.values)], np.asarray(self.words.offsets)
        )


class TokenizerPair:
    """Loads both models from files on the driver. ``a_lengths`` and ``b_lengths`` hold each token's byte length.

    Both models see the text with a prefix space, which B adds itself. Neither merges a word with the following space,
    so texts are split there and each distinct word is tokenized once. A model whose tokens span words is rejected.
    """

    def __init__(self, a_file: str, b_file: str):
        self._merges = MergeList.load(a_file)
        self._b_model = Path(b_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=self._b_model)
        pieces = [
            _piece_bytes(processor, piece_id)
            for piece_id in range(processor.get_piece_size())
        ]
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError(f"The pieces of {b_file} span words")
        self._b_bytes = pa.array(pieces, pa.large_binary())
        self.a_lengths, self.b_lengths = self._merges.lengths, np.asarray(
            pc.binary_length(self._b_bytes)
        )

    @cached_property
    def _encoders(self) -> tuple[StreamEncoder, SentencePieceProcessor]:
        return StreamEncoder(self._merges, added_tokens=False), SentencePieceProcessor(
            model_proto=self._b_model
        )

    def tokenize(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize non-null texts with both models. A text that is empty or fails either round trip has no words."""
        encoder, processor = self._encoders
        words, offsets = _split_space_prefixed_words(texts)
        unique_words = words.dictionary
        word_ids = np.asarray(words.indices)
        a = encode_texts(unique_words, encoder)
        unprefixed = pc.binary_replace_slice(unique_words, 0, 1, b"").cast(
            pa.large_string()
        )
        b = pa.array(
            processor.encode(unprefixed.to_numpy(False).tolist(), num_threads=1),
            pa.list_(pa.int32()),
        )

        is_lossless = _tokens_match_words(
            a, self._merges.token_bytes, unique_words
        ) & _tokens_match_words(b, self._b_bytes, unique_words)
        is_valid = (segment_sums(~is_lossless[word_ids], offsets) == 0) & (
            np.asarray(pc.binary_length(texts)) > 0
        )
        remapped_ids = (np.cumsum(is_lossless) - 1)[
            word_ids[is_valid[segment_ids(offsets)]]
        ]
        return TokenizedTexts(
            to_list_array(
                remapped_ids, lengths_to_offsets(np.diff(offsets) * is_valid)
            ),
            a.filter(is_lossless),
            b.filter(is_lossless),
        )


def _split_space_prefixed_words(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Prefix each text with a space and split it before every space that follows a visible character.

    Returns the dictionary-encoded words and each text's offsets into them.
    """
    data, offsets = flatten_utf8(pc.utf8_replace_slice(texts, 0, 0, " "))
    is_visible_end = byte_membership_mask(data, _VISIBLE_ASCII).copy()
    is_visible_end[1:] |= byte_membership_mask(data, _TWO_BYTE_LEADS)[:-1]
    is_visible_end[2:] |= byte_membership_mask(data, _THREE_BYTE_LEADS)[:-2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_end[:-1] & byte_membership_mask(data, b" ")[1:]
    # B emits no token for a lone space, so keep a trailing space attached to the preceding word.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets).dictionary_encode(), np.searchsorted(
        word_offsets, offsets
    )


def _tokens_match_words(
    token_ids: pa.ListArray, token_bytes: pa.Array, words: pa.Array
) -> np.ndarray:
    """Return a mask of the words whose tokens decode back to the original bytes."""
    data, offsets = flatten_binary_array(token_bytes.take(token_ids.values))
    return np.asarray(
        pc.equal(to_binary_array(data, offsets[np.asarray(token_ids.offsets)]), words)
    )


def _piece_bytes(processor: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = processor.id_to_piece(piece_id)
    return (
        bytes.fromhex(piece[3:5])
        if processor.is_byte(piece_id)
        else piece.replace(_SPACE_MARKER, " ").encode()
    )
