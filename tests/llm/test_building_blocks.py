"""The array code that runs inside tasks, against plain Python."""

import io
import os

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenderloom.llm.corpus import split_into_blocks
from tenderloom.llm.cuckoo import CuckooFilter
from tenderloom.llm.encoding import Encoder
from tenderloom.llm.hashing import SortedHashIndex, mix64
from tenderloom.llm.log_bilinear import ModelConfig, LogBilinearModel
from tenderloom.llm.token_files import (
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from tenderloom.llm.weighted_sampling import WeightedSampler
from tenderloom.llm.words import Words
from tests.llm.texts import EDGE_CASE_TEXTS, generate_prose, words_of

TEXT_FRAGMENTS = [
    *"ab1 .,!$'\n\r\t\0é😀я  \u0085",
    "'s",
    "  ",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS = st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1)
DETERMINISTIC_SETTINGS = settings(deadline=None, derandomize=True, database=None)


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_words_equal_a_plain_split_and_have_equal_hashes_only_if_equal(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(expected))
        == len(set(words.hashes()))
        == len(set(zip(expected, words.hashes())))
    )


def test_blocks_are_bounded_but_never_cut_a_text():
    batch = pa.record_batch({"text": ["aaaa", "", "bbbb", "c" * 99, "d"]})
    assert [
        len(block) for block in split_into_blocks([batch, batch.slice(0, 0)], 8)
    ] == [3, 1, 1]


@pytest.mark.parametrize("size", [0, 1, 1_000])
def test_sorted_hashes_find_members_only(size):
    members = np.sort(mix64(np.arange(size)))
    strangers = np.append(
        mix64(np.arange(size, size + 99)), np.array([0, 2**64 - 1], np.uint64)
    )
    assert SortedHashIndex(members).find(np.append(members, strangers)).tolist() == [
        *range(size),
        *[size] * 101,
    ]


def test_weighted_samples_agree_as_often_as_the_weighted_jaccard_similarity():
    sampler = WeightedSampler(2_000, seed=1)
    elements = mix64(np.arange(600))
    chance = np.random.default_rng(2)
    first = chance.exponential(size=600) + 0.01
    for second in (first, 2 * first, chance.exponential(size=600) + 0.01):
        agreement = np.mean(
            sampler.sample(elements, first)
            == sampler.sample(elements[::-1], second[::-1])
        )
        assert agreement == pytest.approx(
            np.minimum(first, second).sum() / np.maximum(first, second).sum(), abs=0.04
        )


@pytest.mark.parametrize("size", [14_000, 60_000])
def test_a_cuckoo_filter_grows_and_forgets_but_never_denies_a_member(size):
    members = mix64(np.arange(size))
    strangers = mix64(np.arange(size, 2 * size))
    cuckoo = CuckooFilter()
    cuckoo.add(members)
    cuckoo = CuckooFilter(bytes(cuckoo))
    assert cuckoo.contains(members).all() and cuckoo.contains(strangers).mean() < 0.002
    cuckoo.remove(members[::2])
    assert (
        cuckoo.contains(members[1::2]).all()
        and cuckoo.contains(members[::2]).mean() < 0.002
    )
    cuckoo.remove(members[1::2])
    assert len(cuckoo) == 0
    with pytest.raises(KeyError):
        cuckoo.remove(members[:1])


def test_the_network_learns_a_rule_and_its_probabilities_sum_to_one():
    shape = ModelConfig(branching=4)
    chance = np.random.default_rng(0)
    network = LogBilinearModel(shape, shape.initial_state(), np.ones(16))
    for _ in range(300):
        contexts = chance.integers(16, size=(256, 3))
        network.learn(contexts, (contexts[:, 1] + 5) % 16, chance)
    chances = np.exp(
        network.log_probabilities(np.tile([9, 2, 16], (16, 1)), np.arange(16))
    )
    assert chances.sum() == pytest.approx(1, abs=1e-5) and chances[7] > 0.8


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_by_pieces_equals_encoding_whole_texts(name):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    encoder = Encoder(tokenizer.to_str())

    def check(texts):
        encoded = [
            np.frombuffer(ids, encoder.id_type).tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert encoded == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    check([generate_prose(1, 500, "fr"), *EDGE_CASE_TEXTS[1:]])
    DETERMINISTIC_SETTINGS(given(TEXTS)(check))()


def make_token_file(frames):
    writer = TokenFileWriter(stream := io.BytesIO(), 2)
    for doc_id, ids in frames:
        writer.add(doc_id, np.array(ids, "<u2").tobytes())
    writer.finish()
    return bytearray(stream.getvalue())


def test_a_token_file_is_a_plain_zstandard_stream():
    reader = zstandard.ZstdDecompressor().stream_reader(
        make_token_file([(1, [7, 8]), (2, [9])]), read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u2").tolist() == [7, 8, 9]


def test_damage_is_noticed_only_by_who_asks_for_the_damaged_document():
    content = make_token_file([(-4, [1]), (5, [0xABCD]), (6, [3]), (6, [4, 5])])
    content[content.index(b"\xcd\xab")] = 0
    file = TokenFileReader(io.BytesIO(content))
    assert [[ids.tolist() for ids in file.find(doc_id)] for doc_id in (-4, 0, 6)] == [
        [[1]],
        [],
        [[3], [4, 5]],
    ]
    with pytest.raises(CorruptTokenFileError, match="Document 5"):
        file.find(5)
    for cut_off in (content[:-1], content[:3]):
        with pytest.raises(CorruptTokenFileError):
            TokenFileReader(io.BytesIO(cut_off))
