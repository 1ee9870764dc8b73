"""Tests for sparse matrix products and tokenizer alignment against brute-force references. All texts are synthetic."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tenderloom.llm.alignment import (
    OVERLAP,
    SHARED_GROUP,
    align_tokens,
    score_links,
    token_links,
)
from tenderloom.llm.hashing import lengths_to_offsets
from tenderloom.llm.queries import SENTENCEPIECE_MODEL_FILE, tokenizer_alignment
from tenderloom.llm.sparse import Csr
from tenderloom.llm.tokenizer_pair import TokenizerPair
from tests.llm.texts import make_corpus_df, generate_prose
from tests.support import physical_plan, collect_sorted_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r's1.é中😀\x85\xa0　\0ﬁ",
    "  ",
    " the",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
    "<unk>",
]
TEXTS = [
    None,
    "",
    " ",
    "lost ▁ mark",
    "x" * 500,
    "=" * 301,
    generate_prose(1, 60),
    generate_prose(1, 60),
    generate_prose(2, 90, "fr"),
]
TEXTS += [
    "".join(random.Random(seed).choices(EDGE_CASE_FRAGMENTS, k=12))
    for seed in range(300)
]


def to_sparse(dense):
    rows, columns = dense.nonzero()
    return Csr(
        lengths_to_offsets((dense != 0).sum(axis=1)),
        columns,
        dense[rows, columns],
        dense.shape[1],
    )


def to_dense(matrix):
    dense = np.zeros((matrix.height, matrix.width), np.int64)
    dense[matrix.rows, matrix.columns] = matrix.values
    return dense


@pytest.mark.parametrize("shape", [(9, 14, 11), (1, 1, 1), (4, 0, 3), (30, 3, 30)])
def test_sparse_products_match_dense_products(shape):
    rng = np.random.default_rng(1)
    left, right = (
        rng.integers(-3, 4, size) * (rng.random(size) < 0.4) for size in pairwise(shape)
    )
    assert (
        to_dense(to_sparse(left) @ to_sparse(right.T).transposed()) == left @ right
    ).all()
    assert (to_sparse(left).times_vector(right[:, 0]) == left @ right[:, 0]).all()
    bands = list(to_sparse(left).product_in_bands(to_sparse(right), 10))
    assert (np.vstack([to_dense(band) for _, band in bands]) == left @ right).all()
    assert [start_row for start_row, _ in bands] == [
        0,
        *accumulate(band.height for _, band in bands[:-1]),
    ]


@pytest.fixture(scope="module")
def model_files(tokenizer_file):
    return tokenizer_file, f"{os.environ['TOKENIZER_DIR']}/{SENTENCEPIECE_MODEL_FILE}"


@pytest.fixture(scope="module")
def tokens(model_files):
    """Tokenize each full text, returning both models' (ID, start, end) tuples and their shared token boundaries."""
    a_model = Tokenizer.from_file(model_files[0])
    b_model = SentencePieceProcessor(model_file=model_files[1])
    a_model.encode_special_tokens = True

    def piece_to_bytes(token_id):
        piece = b_model.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if b_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def add_offsets(ids, lengths):
        return [
            (token_id, *span)
            for token_id, span in zip(ids, pairwise(accumulate(lengths, initial=0)))
        ]

    def tokenize(text):
        a_ids = a_model.encode(f" {text}", add_special_tokens=False).ids
        b_ids = b_model.encode(text)
        if b"".join(map(piece_to_bytes, b_ids)) != f" {text}".encode():
            return [], [], []
        a_tokens = add_offsets(a_ids, map(len, map(a_model.id_to_token, a_ids)))
        b_tokens = add_offsets(b_ids, map(len, map(piece_to_bytes, b_ids)))
        return (
            a_tokens,
            b_tokens,
            sorted({end for *_, end in a_tokens} & {end for *_, end in b_tokens}),
        )

    return [tokenize(text or "") for text in TEXTS]


def reference_links(tokens, kind):
    def link_weight(a_token, b_token, boundaries):
        if kind == OVERLAP:
            return min(a_token[2], b_token[2]) - max(a_token[1], b_token[1])
        return int(
            not any(
                min(a_token[1], b_token[1]) < boundary < max(a_token[2], b_token[2])
                for boundary in boundaries
            )
        )

    return [
        (doc_id, a_index, b_index, a_token[0], b_token[0], weight)
        for doc_id, (a_tokens, b_tokens, boundaries) in enumerate(tokens)
        for a_index, a_token in enumerate(a_tokens)
        for b_index, b_token in enumerate(b_tokens)
        if (weight := link_weight(a_token, b_token, boundaries)) > 0
    ]


@pytest.mark.parametrize("kind", [OVERLAP, SHARED_GROUP])
def test_token_links_match_brute_force(spark, model_files, tokens, kind):
    links_df = token_links(
        make_corpus_df(spark, TEXTS), TokenizerPair(*model_files), kind
    )
    assert collect_sorted_rows(links_df) == reference_links(tokens, kind)


def test_report_counts_token_pairs_across_corpus(spark, stored, tokens):
    links = [
        (doc_id, a_id, b_id)
        for doc_id, _, _, a_id, b_id, _ in reference_links(tokens, OVERLAP)
    ]
    pair_counts = Counter((a_id, b_id) for _, a_id, b_id in set(links))
    max_counts = Counter()
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    group_link_counts = Counter(
        doc_id for doc_id, *_ in reference_links(tokens, SHARED_GROUP)
    )

    def build_expected_row(doc_id, a_tokens, b_tokens, boundaries):
        groups = [
            "|".join(
                ",".join(
                    str(token_id) for token_id, _, end in side if low < end <= high
                )
                for side in (a_tokens, b_tokens)
            )
            for low, high in pairwise([0, *boundaries])
        ]
        doc_pairs = [link[1:] for link in links if link[0] == doc_id]
        link_scores = sum(
            pair_counts[pair] == max_counts[pair[0]] for pair in doc_pairs
        ), sum(pair_counts[pair] for pair in doc_pairs)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        return (
            doc_id,
            len(a_tokens),
            len(b_tokens),
            len(groups),
            len(doc_pairs),
            *link_scores,
            digest,
            group_link_counts[doc_id],
        )

    actual = collect_sorted_rows(tokenizer_alignment(spark, stored(TEXTS)))
    assert actual == [
        build_expected_row(doc_id, *doc_tokens)
        for doc_id, doc_tokens in enumerate(tokens)
    ]
    assert [row[0] for row in actual if row[1:] == (0, 0, 0, 0, 0, 0, "", 0)] == [
        0,
        1,
        3,
    ]


def test_scores_are_unchanged_above_broadcast_limit(spark, model_files, as_if_large):
    aligned_df = align_tokens(make_corpus_df(spark, TEXTS), TokenizerPair(*model_files))
    shuffle_join_df = score_links(aligned_df, max_broadcast_pairs=10)
    assert "Broadcast" not in physical_plan(shuffle_join_df)
    assert collect_sorted_rows(shuffle_join_df) == collect_sorted_rows(
        score_links(aligned_df)
    )


def test_handles_block_without_usable_text_and_text_larger_than_block(
    spark, model_files
):
    tokenizer_pair = TokenizerPair(*model_files)
    paragraph = generate_prose(3, 1_000)
    assert (
        collect_sorted_rows(
            align_tokens(make_corpus_df(spark, [None, "▁"]), tokenizer_pair),
            "n_a",
            "groups",
        )
        == [(0, "")] * 2
    )
    aligned_df = align_tokens(
        make_corpus_df(spark, [paragraph, " ".join([paragraph] * 1_500)]),
        tokenizer_pair,
    )
    single_counts, repeated_counts = collect_sorted_rows(
        aligned_df, "n_a", "n_b", "n_groups", "n_links"
    )
    assert repeated_counts == tuple(1_500 * count for count in single_counts)
