"""Tests for the graph and pair operators against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import duckdb
import pytest
from pyspark.sql import functions as F

from tenderloom.operators.graph import connected_components, shortest_source_distances
from tenderloom.operators.pairs import (
    LONG_TEXT_THRESHOLD,
    find_frequent_pairs,
    find_similar_texts,
)
from tenderloom.storage import materialize
from tests.support import collect_sorted_rows, make_string_df


def collect_component_groups(components_df):
    groups_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node"))
    )
    return sorted(nodes for _, nodes in groups_df.collect())


def test_connected_components_of_chain_star_and_cycle(spark, as_if_large):
    chain = [f"c{n:03}" for n in range(150)]
    leaves = [f"s{n:02}" for n in range(60)]
    edges = [
        *zip(chain, chain[1:]),
        *[(leaf, "t") for leaf in leaves],
        *zip("xyzx", "yzxy"),
        ("v", "v"),
        ("w", None),
    ]
    assert collect_component_groups(
        connected_components(make_string_df(spark, ["a", "b"], *edges))
    ) == [chain, [*leaves, "t"], [*"xyz"]]


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(make_string_df(spark, ["a", "b"])).isEmpty()


def test_shortest_distances_are_consistent_across_graph_sizes(spark, as_if_large):
    edges = [
        (None, "q"),
        (None, "p"),
        ("q", "a"),
        ("p", "a"),
        ("a", "b"),
        ("b", "a"),
        ("b", "q"),
        ("x", "y"),
    ]
    graphs = ("small", "shrinks", "stays large", "mostly unreached")
    leaves = [f"n{n:02}" for n in range(40)]
    rows = [(graph, *edge) for graph in graphs for edge in edges] + [
        ("rootless", "a", "b")
    ]
    rows += [
        (graph, parent, node)
        for graph, parent in zip(graphs[1:], "qbx")
        for node in leaves
    ]

    shortest_paths = [("a", 1, "p"), ("b", 2, "p"), ("p", 0, "p"), ("q", 0, "q")]
    expected = [(graph, *path) for graph in graphs for path in shortest_paths]
    expected += [("shrinks", node, 1, "q") for node in leaves] + [
        ("stays large", node, 3, "p") for node in leaves
    ]
    assert collect_sorted_rows(
        shortest_source_distances(
            make_string_df(spark, ["graph", "parent", "node"], *rows)
        )
    ) == sorted(expected)


def test_shortest_distances_handle_deep_chain_with_path_doubling(spark):
    edges = [("g", str(n - 1) if n else None, str(n)) for n in range(500)]
    distances_df = shortest_source_distances(
        make_string_df(spark, ["graph", "parent", "node"], *edges)
    )
    assert collect_sorted_rows(distances_df, "distance", "node") == [
        (n, str(n)) for n in range(500)
    ]


@pytest.mark.parametrize("min_shared", [1, 3])
def test_frequent_pairs_match_brute_force(spark, min_shared):
    rng = random.Random(3)
    members = [f"m{n:02}" for n in range(30)]
    groups = {
        f"g{n}": sorted(rng.sample(members, rng.choice([1, 3, 6, 9, 25])))
        for n in range(16)
    }
    pair_counts = Counter(
        pair for group in groups.values() for pair in combinations(group, 2)
    )
    rows = [(name, member) for name, group in groups.items() for member in group] * 2
    pairs_df = find_frequent_pairs(
        make_string_df(spark, ["group", "member"], *rows), min_shared, tile_members=4
    )
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_shared
    )
    assert collect_sorted_rows(pairs_df, "member_a", "member_b", "shared") == expected


def test_frequent_pairs_count_skewed_group_without_enumerating_its_pairs(spark):
    """Self-joining the group that contains every member would produce over a billion rows."""
    pair_id = (F.col("id") / 2).cast("long") * 2
    group_id = F.explode(F.array(F.lit(-1), pair_id, pair_id + 1))
    pairs_df = find_frequent_pairs(
        spark.range(50_000).select(
            group_id.alias("group"), F.col("id").alias("member")
        ),
        3,
    )
    assert collect_sorted_rows(
        pairs_df.groupBy("shared", F.col("member_b") - F.col("member_a")).count()
    ) == [(3, 1, 25_000)]


def test_similar_texts_match_brute_force_across_lengths(spark):
    rng = random.Random(5)

    def apply_random_edits(text):
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "a", "z"])
                + text[index + rng.randrange(2) :]
            )
        return text

    lengths = (
        1,
        3,
        8,
        8,
        9,
        20,
        *range(LONG_TEXT_THRESHOLD - 3, LONG_TEXT_THRESHOLD + 6),
        400,
    )
    originals = ["".join(rng.choices("abc", k=length)) for length in lengths]
    left, right = (
        sorted({apply_random_edits(text) for text in originals * 6}) for _ in range(2)
    )
    brute_force_sql = "SELECT a, b, levenshtein(a, b) AS d FROM unnest(?) l(a), unnest(?) r(b) WHERE d <= 2 ORDER BY ALL"
    matches_df = find_similar_texts(
        *[make_string_df(spark, ["text"], *zip(texts)) for texts in (left, right)]
    )
    assert (
        collect_sorted_rows(matches_df)
        == duckdb.execute(brute_force_sql, [left, right]).fetchall()
    )


def test_shared_prefix_does_not_make_long_texts_candidate_pairs(spark, monkeypatch):
    def materialize_spy(df, label):
        materialized_dfs[label] = materialize(df, label)
        return materialized_dfs[label]

    materialized_dfs = {}
    monkeypatch.setattr("tenderloom.operators.pairs.materialize", materialize_spy)
    texts_df = spark.range(300).select(
        F.concat(
            F.lit("x" * LONG_TEXT_THRESHOLD), F.md5(F.col("id").cast("string"))
        ).alias("text")
    )
    assert (
        find_similar_texts(texts_df, texts_df).count()
        == materialized_dfs["candidate_texts"].count()
        == 300
    )
