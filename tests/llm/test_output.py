"""Tests for source mixing and token file output."""

import math
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tenderloom.llm.mixing import (
    cyclic_weights,
    apply_mix,
    plan_mix,
    allocate_by_weight,
)
from tenderloom.llm.token_output import audit_tokens, fetch_tokens, write_tokens
from tenderloom.session import session_settings
from tests.llm.texts import EDGE_CASE_TEXTS, make_corpus_df, generate_prose, words_of
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("total", "targets"),
    [
        (80, [50, 20, 10]),
        (110, [60, 30, 20]),
        (170, [60, 30, 80]),
        (999, [60, 30, 100]),
    ],
)
def test_allocation_redistributes_excess_over_cap(total, targets):
    assert (
        allocate_by_weight(
            total, np.array([5.0, 2, 1]), np.array([60.0, 30, 100])
        ).tolist()
        == targets
    )


def test_mix_meets_targets_across_slot_ranges_and_is_partition_invariant(spark):
    sources = ["a"] * 200 + ["B"] * 10 + [None] * 90
    texts = [generate_prose(n, 50 if n % 2 else 150) for n in range(300)]
    docs = make_corpus_df(spark, [*texts, None], source=[*sources, "é"])
    mix = plan_mix(docs, cyclic_weights(5, 2, 1), scale=1.5, block_words=20)
    planned_docs = collect_sorted_rows(mix.documents)
    pieces = collect_sorted_rows(mix.pieces)

    targets = {"B": 2_000, "a": 25_000, "é": 0, None: 18_000}
    assert {source: target for _, _, _, target, _, source in planned_docs} == targets
    assert all(0 <= taken <= 2 * size for _, size, _, _, taken, _ in planned_docs)
    for start, end in ((0, 2_250), (0, 100), (1_000, 1_300)):
        for source, target in targets.items():
            word_count = sum(
                piece[5]
                for piece in pieces
                if start <= piece[0] < end and sources[piece[2]] == source
            )
            assert abs(word_count - target * (end - start) / 2_250) <= 3 * 20
    output_positions = [
        (slot, offset + n)
        for slot, offset, _, _, _, word_count in pieces
        for n in range(word_count)
    ]
    input_positions = [
        (doc_id, epoch, start + n)
        for _, _, doc_id, epoch, start, word_count in pieces
        for n in range(word_count)
    ]
    assert (
        len(set(output_positions)) == len(set(input_positions)) == len(input_positions)
        and max(offset for _, offset in output_positions) == 19
    )

    words_by_doc = Counter()
    for doc_id, text, _ in collect_sorted_rows(apply_mix(docs, mix)):
        assert text == texts[doc_id]
        words_by_doc[doc_id] += len(words_of(text))
    assert words_by_doc == {
        doc_id: math.ceil(taken / size) * size
        for doc_id, size, _, _, taken, _ in planned_docs
        if taken
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5"}):
        assert (
            collect_sorted_rows(
                plan_mix(
                    docs.repartition(3),
                    cyclic_weights(5, 2, 1),
                    scale=1.5,
                    block_words=20,
                ).pieces
            )
            == pieces
        )


@pytest.mark.parametrize(("count", "words"), [(100, 40), (1_000, 301)])
def test_many_small_sources_meet_targets_to_nearest_word(spark, count, words):
    docs = make_corpus_df(
        spark, ["word " * words] * count, source=list(map(str, range(count)))
    )
    planned_docs = collect_sorted_rows(
        plan_mix(docs, cyclic_weights(5, 2, 1), scale=1.5).documents, "target", "taken"
    )
    assert len(planned_docs) == count and all(
        abs(target - taken) <= 0.5 for target, taken in planned_docs
    )


def test_slots_match_reference_golden_ratio_schedule(spark):
    sizes = {"a": 1_003, "b": 7, "c": 420, "d": 10, "e": 95}
    mix = plan_mix(
        make_corpus_df(
            spark, ["w " * size for size in sizes.values()], source=list(sizes)
        ),
        sizes,
        block_words=10,
    )

    pending_blocks = [
        [(start, min(10, size - start)) for start in range(0, size, 10)]
        for size in sizes.values()
    ]
    block_doc_ids, expected = [
        doc_id for doc_id, blocks in enumerate(pending_blocks) for _ in blocks
    ], []
    for slot in range(len(block_doc_ids)):
        doc_id = block_doc_ids[
            int(slot * (math.sqrt(5) - 1) / 2 % 1 * len(block_doc_ids))
        ]
        expected += (
            [(doc_id, *pending_blocks[doc_id].pop(0))] if pending_blocks[doc_id] else []
        )
    expected += [
        (doc_id, *block)
        for doc_id, blocks in enumerate(pending_blocks)
        for block in blocks
    ]
    assert [
        piece[1:]
        for piece in collect_sorted_rows(
            mix.pieces, "slot", "doc_id", "first_word", "words"
        )
    ] == expected
    assert [
        doc_id for _, doc_id in collect_sorted_rows(mix.copies, "slot", "doc_id")
    ] == list({piece[0]: 0 for piece in expected})


def test_partially_sampled_document_is_not_truncated(spark):
    docs = make_corpus_df(spark, [text := generate_prose(1, 100)], source=["a"])
    mix = plan_mix(docs, {"a": 1}, scale=0.2, block_words=20)
    assert collect_sorted_rows(mix.documents, "taken") == [(20,)]
    assert collect_sorted_rows(apply_mix(docs, mix)) == [(0, text, "a")]


def test_source_without_weight_is_not_sampled(spark):
    mix = plan_mix(
        make_corpus_df(spark, ["a b c", "d e f"], source=["wanted", "other"]),
        {"wanted": 1},
    )
    assert collect_sorted_rows(mix.documents, "doc_id", "target", "taken") == [
        (0, 6, 6),
        (1, 0, 0),
    ]


def test_token_files_round_trip_token_ids_in_order(spark, tmp_path, tokenizer_file):
    texts = [*[generate_prose(n, 10 * n, "fr") for n in range(40)], *EDGE_CASE_TEXTS]
    output_dir = str(tmp_path / "the tokens")
    docs = make_corpus_df(spark, texts)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    manifest = write_tokens(
        docs.union(docs.filter("doc_id = 3")).repartition(3),
        output_dir,
        tokenizer_file,
        end_id=2,
    )
    assert manifest.count() > 1

    doc_ids = sorted([*range(len(texts)), 3])
    token_ids = [
        [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        for doc_id in doc_ids
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    checksums = [zlib.crc32(np.array(tokens, "<u4")) for tokens in token_ids]
    assert collect_sorted_rows(audit_tokens(spark, output_dir)) == list(
        zip(doc_ids, offsets, map(len, token_ids), checksums)
    )
    fetched = [
        (doc_id, tokens.tolist())
        for doc_id, tokens in fetch_tokens(spark, output_dir, [40, 3, 999])
    ]
    assert fetched == [(3, token_ids[3]), (3, token_ids[3]), (40, [2])]
    with pytest.raises(FileExistsError):
        write_tokens(docs, output_dir, tokenizer_file, end_id=2)
