"""Tests for near-duplicate, substring and line deduplication and benchmark decontamination against brute force."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenderloom.llm import queries, sql
from tenderloom.llm.decontamination import OverlapRule, find_overlaps, unchecked_items
from tenderloom.llm.line_index import LineIndex
from tenderloom.llm.near_duplicates import cluster_near_duplicates
from tenderloom.llm.substrings import remove_repeated_substrings
from tenderloom.llm.tallies import ShuffleLayout
from tests.llm import plain_rules
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    query_documents,
    make_corpus_df,
    generate_prose,
    table,
    replace_words,
    words_of,
)
from tests.support import collect_sorted_rows

DEEP_TREE_LAYOUT = ShuffleLayout(block_bytes=8_000, fan_bits=2)


def reference_classes(texts):
    def count_shingles(text):
        words = words_of((text or "").lower())
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    def cluster_by(weight_fn):
        cluster_ids = list(range(len(texts)))
        for (i, left), (j, right) in combinations(enumerate(vectors), 2):
            if (overlap := left & right) and weight_fn(overlap) >= 0.8 * weight_fn(
                left | right
            ):
                min_id, max_id = sorted((cluster_ids[i], cluster_ids[j]))
                cluster_ids = [
                    min_id if cluster_id == max_id else cluster_id
                    for cluster_id in cluster_ids
                ]
        return cluster_ids

    def tf_idf_weight(counts):
        return sum(
            n * math.log1p(1 / (frequencies[shingle] / corpus_size + 0.02))
            for shingle, n in counts.items()
        )

    vectors = list(map(count_shingles, texts))
    unweighted_cluster_ids = cluster_by(Counter.total)
    shingle_cluster_pairs = {
        (shingle, cluster_id)
        for vector, cluster_id in zip(vectors, unweighted_cluster_ids)
        for shingle in vector
    }
    frequencies = Counter(shingle for shingle, _ in shingle_cluster_pairs)
    corpus_size = len(set(unweighted_cluster_ids))
    return cluster_by(tf_idf_weight)


def test_near_duplicate_clusters_match_brute_force_with_tiling_and_salting(
    spark, as_if_large
):
    rng = random.Random(1)
    base_text = generate_prose(1, 200)
    chain_start = generate_prose(2, 300)
    variants = [
        replace_words(base_text, {rng.randrange(8) * 25: "x" for _ in range(n % 7)})
        for n in range(40)
    ]
    chain = [
        replace_words(chain_start, dict.fromkeys(range(0, 30 * step, 10), "y"))
        for step in range(9)
    ]
    boilerplate = [
        f"{generate_prose(3, 60)} {generate_prose(10 + n // 2, 40)}" for n in range(8)
    ]
    texts = [
        *variants,
        base_text.upper(),
        *chain,
        *boilerplate,
        "ha " * 190,
        "ha " * 100,
    ]
    texts += [*EDGE_CASE_TEXTS, "One", "two one", "one two"]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        make_corpus_df(spark, texts), layout=DEEP_TREE_LAYOUT, tile_elements=1_000
    )
    expected = reference_classes(texts)
    assert collect_sorted_rows(clusters_df) == [
        (doc_id, class_id, doc_id != class_id)
        for doc_id, class_id in enumerate(expected)
    ]
    assert len({expected[texts.index(text)] for text in chain}) == 1


def test_large_cluster_stays_intact_while_boilerplate_is_downweighted(spark):
    base_text = generate_prose(1, 200)
    boilerplate = generate_prose(2, 100)
    variants = [
        replace_words(base_text, dict.fromkeys((10 + n, 80 + n, 150 + n), f"edit{n}"))
        for n in range(20)
    ]
    mostly_boilerplate = [
        f"{boilerplate} {generate_prose(10 + n, 10)}" for n in range(2)
    ]
    duplicate_pairs = [
        f"{boilerplate} {generate_prose(20 + n // 2, 100)}" for n in range(78)
    ]
    texts = [*[base_text] * 20, *variants, *mostly_boilerplate, *duplicate_pairs]
    actual = [
        class_id
        for _, class_id, _ in collect_sorted_rows(
            cluster_near_duplicates(make_corpus_df(spark, texts))
        )
    ]
    assert len(set(actual[:40])) == 1
    assert (
        actual
        == [*[0] * 40, 40, 41, *[42 + n // 2 * 2 for n in range(78)]]
        == reference_classes(texts)
    )


def test_repeated_passages_match_sql(spark, stored):
    words = words_of(generate_prose(1, 120))
    first_half = words_of(generate_prose(2, 20))
    second_half = words_of(generate_prose(3, 20))
    texts = [
        *[
            f"{generate_prose(n, 9)} {' '.join(words[:35])}\n{generate_prose(n + 10, 9)}"
            for n in (4, 5)
        ],
        *[f"a{n} {' '.join(words[40:74])} b{n}" for n in range(2)],
        "\t".join([*words[80:], "between", *words[80:]]),
        *map(" ".join, [first_half, second_half, first_half + second_half]),
        *[generate_prose(6, 30_000)] * 2,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_sorted_rows(queries.repeated_passages(spark, stored(texts)))
    assert (
        actual
        == query_documents(sql.REPEATED_PASSAGES, table(texts))
        == list(plain_rules.repeated_passages(texts))
    )
    assert [n_removed for _, _, n_removed, _ in actual[:9]] == [
        35,
        35,
        0,
        0,
        80,
        0,
        0,
        0,
        30_000,
    ]


def test_deep_tree_layout_removes_passage_from_every_block_and_preserves_whitespace(
    spark,
):
    def make_filler(doc_id):
        return " ".join(f"w{doc_id}.{i}" for i in range(200))

    texts = [
        f" {make_filler(n)}\n\nthe same five old words\tend{n} " for n in range(60)
    ]
    cleaned_df = remove_repeated_substrings(
        make_corpus_df(spark, texts), window=5, first_window=3, layout=DEEP_TREE_LAYOUT
    )
    assert collect_sorted_rows(cleaned_df) == [
        (n, f" {make_filler(n)}\n\nend{n} ", 206, 5, [(200, 205)]) for n in range(60)
    ]


def test_shared_lines_match_sql(spark, stored, as_if_large):
    texts = [f"own line number {n}\n\tAll Rights RESERVED \r\nshort" for n in range(60)]
    texts += [
        "twice in one text\ntwice in one text",
        "all rights reserved\n\nall rights reserved",
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [
        "éééééééééé\n😀😀😀😀😀😀😀😀😀",
        "ÉÉÉÉÉÉÉÉÉÉ\n😀😀😀😀😀😀😀😀😀\néééééééééé",
    ]
    actual = collect_sorted_rows(queries.shared_lines(spark, stored(texts)))
    assert (
        actual
        == query_documents(sql.SHARED_LINES, table(texts))
        == list(plain_rules.shared_lines(texts))
    )
    assert [actual[doc_id][2] for doc_id in (0, 1, 60, 61, -1)] == [0, 1, 0, 2, 1]


def test_inserts_and_deletes_update_line_ownership(spark, tmp_path):
    def make_docs_df(**texts):
        columns = {
            "doc_id": [int(name[1:]) for name in texts],
            "text": pa.array(texts.values(), pa.string()),
        }
        return spark.createDataFrame(pa.table(columns))

    shared_line = "a line to be shared"
    other_line = "another shared line"
    index = LineIndex.create(spark, str(tmp_path), expected_bytes=20 << 20)
    higher_id_df = make_docs_df(d5=f"{shared_line}\n{other_line}", d7=shared_line)
    index.insert(higher_id_df)
    index.insert(make_docs_df(d1=f"{other_line}\n{shared_line}", d7=shared_line))
    assert collect_sorted_rows(index.deduplicate(higher_id_df), "text") == [
        ("",),
        ("",),
    ]

    index.delete(make_docs_df(d1=None, d99=None))
    reopened_index = LineIndex(spark, str(tmp_path))
    assert collect_sorted_rows(
        reopened_index.deduplicate(higher_id_df), "doc_id", "text"
    ) == [(5, f"{shared_line}\n{other_line}"), (7, "")]
    reopened_index.insert(make_docs_df(d5="rewritten from the start"))
    assert collect_sorted_rows(
        reopened_index.deduplicate(make_docs_df(d7=shared_line)), "text"
    ) == [(shared_line,)]


def reference_overlaps(text, item):
    doc_words, item_words = (
        re.findall(r"[^\s!-/:-@\[-`{-~]+", (value or "").lower(), re.ASCII)
        for value in (text, item)
    )
    window_size, max_mismatches = (
        (13, 2) if len(item_words) >= 13 else (len(item_words), 1)
    )
    return window_size >= 8 and any(
        sum(
            a != b
            for a, b in zip(
                doc_words[i : i + window_size], item_words[j : j + window_size]
            )
        )
        <= max_mismatches
        for i in range(len(doc_words) - window_size + 1)
        for j in range(len(item_words) - window_size + 1)
    )


def test_overlaps_match_brute_force_for_all_substitution_positions(spark, as_if_large):
    items = [
        generate_prose(1, 13),
        generate_prose(2, 40),
        generate_prose(3, 9),
        generate_prose(4, 7),
        None,
        "",
    ]
    texts = [
        f"Two words {items[1].upper()}!",
        " ".join(words_of(items[1])[20:]),
        " ".join(words_of(items[1])[:12]),
    ]
    texts += [
        f"pad {replace_words(items[0], dict.fromkeys(positions, 'x'))} pad"
        for positions in combinations(range(13), 2)
    ]
    texts += [
        replace_words(items[0], dict.fromkeys((0, 1, 2), "x")),
        replace_words(items[2], {8: "x"}),
    ]
    texts += [*items[2:], *EDGE_CASE_TEXTS]
    benchmark_df = make_corpus_df(spark, items).withColumnRenamed("doc_id", "item_id")
    actual = collect_sorted_rows(
        find_overlaps(
            make_corpus_df(spark, texts),
            benchmark_df.union(benchmark_df.filter(F.col("item_id") == 1)),
        )
    )
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if reference_overlaps(text, item)
    ]
    assert [row[:2] for row in actual] == expected and len(expected) == 2 + 78 + 2
    assert actual[:2] == [(0, 1, 2, 42, 40), (1, 1, 0, 20, 20)]


def test_short_item_matches_with_at_most_one_substitution(spark):
    items = {length: generate_prose(length, length) for length in range(8, 13)}
    cases = [
        (length, positions)
        for length in items
        for n in range(3)
        for positions in combinations(range(length), n)
    ]
    texts = [
        replace_words(items[length], dict.fromkeys(positions, "x"))
        for length, positions in cases
    ]
    benchmark_df = spark.createDataFrame(
        pa.table({"item_id": list(items), "text": list(items.values())})
    )
    overlaps_df = find_overlaps(
        make_corpus_df(spark, [*texts, *[f"pad {text} pad" for text in texts]]),
        benchmark_df,
    )
    expected = [
        (doc_id, length)
        for doc_id, (length, positions) in enumerate(cases * 2)
        if len(positions) < 2
    ]
    assert collect_sorted_rows(overlaps_df, "doc_id", "item_id") == expected


def test_items_without_spaces_are_found_within_longer_text(spark):
    # Synthetic sequences of consecutive code points.
    han, thai = (
        "".join(map(chr, range(start, start + 40))) for start in (0x4E00, 0x0E01)
    )
    texts = [
        f"龍龍{han}龍",
        f"x{han[:20]}龍，{han[21:]}。",
        han[::-1],
        f"plain é then{thai[5:25]}",
        "plain",
    ]
    overlaps_df = find_overlaps(
        make_corpus_df(spark, texts),
        make_corpus_df(spark, [han, thai]).withColumnRenamed("doc_id", "item_id"),
    )
    assert collect_sorted_rows(overlaps_df) == [
        (0, 0, 2, 42, 40),
        (1, 0, 1, 41, 39),
        (3, 1, 3, 23, 20),
    ]


def test_very_short_items_are_reported_as_unchecked_or_matched_exactly(spark, caplog):
    benchmark_df = make_corpus_df(
        spark, ["what is the capital of Peru", "name it", None]
    ).withColumnRenamed("doc_id", "item_id")
    docs_df = make_corpus_df(
        spark,
        ["So, what is the capital of Peru?", "what is the capital of Chile", "name it"],
    )
    assert (
        find_overlaps(docs_df, benchmark_df).isEmpty()
        and "2 benchmark items" in caplog.text
    )
    assert collect_sorted_rows(unchecked_items(benchmark_df)) == [
        (0, 6),
        (1, 2),
        (2, 0),
    ]
    exact_match_rule = OverlapRule(min_exact_words=3)
    assert collect_sorted_rows(
        find_overlaps(docs_df, benchmark_df, exact_match_rule)
    ) == [(0, 0, 1, 7, 6)]
    assert collect_sorted_rows(
        unchecked_items(benchmark_df, exact_match_rule), "item_id"
    ) == [(1,), (2,)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("11111111",))
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(short_masks=("111111",))
