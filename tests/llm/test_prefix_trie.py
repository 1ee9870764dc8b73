"""Tests for subtree sums via centroid decomposition and the conversation prefix trie. All chat turns are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenderloom.llm import centroids
from tenderloom.llm.centroids import compute_local_subtree_sums
from tenderloom.llm.queries import describe_trie
from tenderloom.session import ROWS_PER_TASK_SETTING, session_settings
from tests.llm.trie_rules import group_turns_by_conversation, reference_trie_rows
from tests.support import collect_sorted_rows

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(TURNS_SCHEMA.names, row)) for row in rows], TURNS_SCHEMA
        )
    )


@given(
    st.lists(
        st.tuples(st.integers(0, 3) | st.integers(0, 60), st.integers(-(2**50), 2**50)),
        max_size=60,
    )
)
def test_centroid_sums_match_bottom_up_sums(nodes):
    parents = np.array(
        [
            max(index - parent_offset, 0)
            for index, (parent_offset, _) in enumerate(nodes)
        ],
        np.int64,
    )
    weights = np.array([(weight, 1) for _, weight in nodes], np.int64).reshape(-1, 2)
    expected = weights.copy()
    for index in reversed(np.flatnonzero(parents != np.arange(len(nodes)))):
        expected[parents[index]] += expected[index]
    assert compute_local_subtree_sums(parents, weights).tolist() == expected.tolist()


def test_chain_takes_logarithmic_number_of_rounds(monkeypatch):
    calls, original_tops = [], centroids._tops
    monkeypatch.setattr(
        centroids,
        "_tops",
        lambda parents: calls.append(len(parents)) or original_tops(parents),
    )
    size = 2**15 - 1
    sums = compute_local_subtree_sums(
        np.maximum(np.arange(size) - 1, 0), np.ones((size, 1), np.int64)
    )
    assert sums[:, 0].tolist() == list(range(size, 0, -1)) and len(calls) == 2 * 15


def test_trie_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, 0, "user", "hi"),
        (1, 1, "bot", "é" * 1_500_000),
        (1, 1, "bot", "again"),
        (1, 1, "bot", "again"),
    ]
    rows += [
        (10, 7, "bot", "again"),
        (10, None, "user", "hi"),
        (9, 3, "user", "hi"),
        (9, 4, "bot", "again"),
    ]
    rows += [
        (-2, 0, None, None),
        (2**40, 0, "", ""),
        (-70_000, 5, None, ""),
        (None, 0, "user", "lost"),
    ]
    rows += [(4, 0, "use", "rhi"), (5, 0, "bot", "again"), (5, 1, "user", "hi")]
    colliding_columns = dict.fromkeys(
        ("node", "depth", "parent", "count", "copy", "bytes"), F.lit("x")
    )
    conversations_df = spark.createDataFrame(
        [(77,), (77,), (1,), (None,)], "conv_id int"
    )
    trie_df = describe_trie(
        make_turns_df(spark, rows).withColumns(colliding_columns), conversations_df
    )
    assert collect_sorted_rows(trie_df) == reference_trie_rows(
        group_turns_by_conversation(rows) | {77: []}
    )
    assert {dtype for _, dtype in trie_df.dtypes[:-1]} == {"bigint"}


def test_empty_input_yields_no_rows_and_empty_conversations_yield_only_root(spark):
    empty_df = make_turns_df(spark, [])
    assert collect_sorted_rows(describe_trie(empty_df)) == []
    assert collect_sorted_rows(
        describe_trie(empty_df, spark.range(3, 5).toDF("conv_id"))
    ) == reference_trie_rows({3: [], 4: []})


@pytest.mark.parametrize("task_rows", [30, 100_000])
def test_skewed_prefix_and_long_conversation_are_split_to_fit_task_row_limit(
    spark, monkeypatch, task_rows
):
    rng = random.Random(3)
    component_sizes = []
    original_split = centroids._split_to_fit
    lengths = [150, *[rng.randint(1, 6) for _ in range(90)]]
    rows = [
        (
            conv_id,
            turn,
            "user",
            (
                "hello"
                if turn == 0 and conv_id % 3
                else rng.choice(["yes", "no", "maybe"])
            ),
        )
        for conv_id, length in enumerate(lengths)
        for turn in range(length)
    ]
    rows += [(-1, *row[1:]) for row in rows[:70]]

    def split_and_record_sizes(*args):
        components_df = original_split(*args)
        component_sizes.extend(
            size for _, size in components_df.groupBy("component").count().collect()
        )
        return components_df

    monkeypatch.setattr(centroids, "_split_to_fit", split_and_record_sizes)
    limits = {
        ROWS_PER_TASK_SETTING: str(task_rows),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, limits):
        assert collect_sorted_rows(
            describe_trie(make_turns_df(spark, rows).coalesce(2))
        ) == reference_trie_rows(group_turns_by_conversation(rows))
    assert max(component_sizes) <= task_rows
