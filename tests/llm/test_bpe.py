"""Tests for the streaming BPE encoder and decoder against the tokenizers library. All texts are synthetic."""

import hashlib
import json
import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tenderloom.llm.bpe import decode_documents, encode_documents, encode_texts
from tenderloom.llm.bpe_merges import BYTE_TO_UNICODE, MergeList
from tenderloom.llm.bpe_streams import StreamDecoder, StreamEncoder
from tenderloom.llm.queries import bpe_round_trip
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus_df, generate_prose
from tests.support import physical_plan, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'stmd1.é中😀\x85\xa0　\x1c²",
    "re",
    "ve",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def merges(tokenizer_file):
    return MergeList.load(tokenizer_file)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_streaming(merges, texts, chunk_size, **options):
    return encode_texts(
        pa.array(texts, pa.string()), StreamEncoder(merges, **options), chunk_size
    ).to_pylist()


def make_small_model(merge_rules):
    vocab = dict.fromkeys([*BYTE_TO_UNICODE, *map("".join, merge_rules)])
    tokenizer = Tokenizer(
        models.BPE(
            {token: token_id for token_id, token in enumerate(vocab)}, merge_rules
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


@settings(deadline=None, max_examples=250)
@given(texts=st.lists(TEXTS, max_size=4), chunk_size=st.sampled_from([1, 3, 17, 1_000]))
def test_token_ids_are_independent_of_chunk_boundaries(
    merges, library, texts, chunk_size
):
    assert encode_streaming(merges, texts, chunk_size) == expected_ids(library, texts)


def test_pre_tokenization_matches_library_across_unicode_planes(merges, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x34000, 7),
        0x10FFFF,
    ]
    texts = [f"a{char}1{char}'s {char}{char} " for char in map(chr, code_points)]
    assert encode_streaming(merges, texts, 1 << 20) == expected_ids(library, texts)


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoin", "のはこ中שלום", "0", " \n\xa0", "-=.'"]
)
def test_long_pre_token_is_encoded_incrementally_in_constant_memory(
    merges, library, alphabet
):
    encoder, ids = StreamEncoder(merges), []
    text = (
        "".join(random.Random(1).choices(alphabet, k=6 * encoder.most_pending))
        + "'s end"
    )
    for start in range(0, len(data := text.encode()), 997):
        ids += encoder.feed(data[start : start + 997])[0].tolist()
        assert len(encoder.pending) <= encoder.most_pending
    assert ids + encoder.feed(b"", [0])[0].tolist() == expected_ids(library, [text])[0]


def test_descending_rank_merge_chain_requires_full_length_lookahead():
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tokenizer = make_small_model(list(zip(letters, letters[1:]))[::-1])
    merges = MergeList(tokenizer.to_str())
    texts = [letters * 3, letters[:-1] * 3]
    assert expected_ids(tokenizer, texts)[0][0] != expected_ids(tokenizer, texts)[1][0]
    assert merges.lookahead == len(letters) - 1
    assert encode_streaming(merges, texts, 1) == expected_ids(tokenizer, texts)


@pytest.mark.parametrize("seed", range(25))
def test_tokens_before_lookahead_window_are_stable(seed):
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merge_rules = []
    while len(merge_rules) < 4:
        if "".join(rule := (rng.choice(vocab), rng.choice(vocab))) not in vocab:
            vocab.append("".join(rule))
            merge_rules.append(rule)
    tokenizer = make_small_model(merge_rules)
    lookahead = MergeList(tokenizer.to_str()).lookahead
    texts = [
        "".join(letters)
        for size in range(1, 12)
        for letters in product("ab", repeat=size)
    ]
    spans = {
        text: [token.offsets for token in tokenizer.model.tokenize(text)]
        for text in texts
    }
    for text in texts:
        for prefix_length in range(1, len(text)):
            stable_spans = [
                span
                for span in spans[text[:prefix_length]]
                if span[1] <= prefix_length - lookahead
            ]
            assert spans[text][: len(stable_spans)] == stable_spans


def test_rejects_models_without_bounded_lookahead():
    with pytest.raises(ValueError, match="before it is made"):
        MergeList(make_small_model([("ab", "a"), ("a", "b")]).to_str())
    with pytest.raises(ValueError, match="plain byte-level"):
        MergeList(
            json.dumps(
                json.loads(make_small_model([]).to_str())
                | {"normalizer": {"type": "Lowercase"}}
            )
        )


def test_added_tokens_can_be_encoded_as_plain_text(merges, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = ["a <|endoftext|> b"]
    tokenizer.encode_special_tokens = True
    assert (
        encode_streaming(merges, texts, 5, added_tokens=False)
        == expected_ids(tokenizer, texts)
        != encode_streaming(merges, texts, 5)
    )


@settings(deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 255) | st.integers(94, 187) | st.integers(0, 50_300), max_size=20
    )
)
def test_incremental_decoding_matches_batch_decoding(merges, library, ids):
    decoder, text = StreamDecoder(merges), ""
    for token_id in ids:
        text += decoder.feed([token_id])[0]
        assert len(decoder.pending) <= 3
    assert text + decoder.feed([], [0])[0] == library.decode(
        ids, skip_special_tokens=False
    )


def test_corpus_round_trips_without_shuffle(spark, merges, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 3_000, "fr"),
        "it's<|endoftext|>over  ",
    ]
    encoded_df = encode_documents(
        make_corpus_df(spark, texts, ids=texts), merges, chunk_size=4_001
    )
    assert collect_sorted_rows(encoded_df) == list(
        enumerate(expected_ids(library, texts))
    )
    decoded_df = decode_documents(encoded_df, merges, chunk_size=7)
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]
    assert "Exchange" not in physical_plan(decoded_df)


def test_handles_invalid_token_ids_and_invalid_utf8(spark, merges):
    rows = [(1, None, "x"), (2, [64, None, -1, 99_999, 127], "y"), (2, [], "z")]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id int, ids array<long>, text string"), merges
    )
    assert collect_sorted_rows(decoded_df) == [(1, ""), (2, ""), (2, "a�")]
    invalid_utf8_df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.unhex(F.lit("61ff")).cast("string").alias("text")
    )
    assert collect_sorted_rows(
        decode_documents(encode_documents(invalid_utf8_df, merges), merges)
    ) == [(0, "a�")]


def test_report_contains_digests_of_token_ids_and_decoded_text(spark, stored, library):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = [*EDGE_CASE_TEXTS, generate_prose(2, 4_000) * 100]
    expected = zip(texts, expected_ids(library, texts))
    assert collect_sorted_rows(bpe_round_trip(spark, stored(texts))) == [
        (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text or ""))
        for doc_id, (text, ids) in enumerate(expected)
    ]
