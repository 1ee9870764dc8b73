"""Tests that skew-aware joins and ordered scans match Spark's built-ins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tenderloom.operators.joins import left_join_child, semi_join
from tenderloom.operators.ordered import (
    OrderedGroups,
    earliest_per_key,
    add_row_ordinal,
)
from tenderloom.operators.skew import copartition_by_key, detect_hot_keys, salted_join
from tenderloom.session import session_settings
from tenderloom.storage import estimate_input_sizes, materialize
from tests.support import physical_plan, collect_sorted_rows

NUM_ROWS = 600


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the keys are ``hot``, a sixth are null, and the rest are low-frequency."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, "hot").when(
        row_id % 3 != 0, (row_id % 83).cast("string")
    )
    value = F.when(row_id % 7 != 0, row_id * 37 % 11)
    return spark.range(NUM_ROWS, numPartitions=3).select(
        key.alias("key"), "id", value.alias("value")
    )


@pytest.fixture
def sparse(spark):
    keys = F.explode(F.lit(["hot", "hot", "1", "2", "absent", None]))
    return (
        spark.range(1)
        .select(keys.alias("key"))
        .withColumn("other", F.monotonically_increasing_id())
    )


@pytest.fixture
def uncoalesced(spark):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def largest_task_share(df):
    rows = df.withColumn("task", F.spark_partition_id()).collect()
    hot_partition_ids = [row.task for row in rows if row.key == "hot"]
    return max(map(hot_partition_ids.count, set(hot_partition_ids))) / len(
        hot_partition_ids
    )


def test_detects_only_high_frequency_keys_as_hot(skewed, as_if_large):
    assert len(detect_hot_keys(skewed, ["key"])) == 2


def test_detects_hot_key_in_highly_compressed_input(spark):
    df = materialize(
        spark.range(20_000_000).select(F.lit("only").alias("key")), "one_key"
    )
    assert sum(estimate_input_sizes(df)) < 1_000_000
    assert min(detect_hot_keys(df, ["key"]).values()) >= 8


def test_salted_join_skips_salting_for_small_inputs(skewed, sparse):
    assert "slice" not in physical_plan(salted_join(skewed, sparse, ["key"]))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_builtin_join(skewed, sparse, as_if_large, how):
    assert collect_sorted_rows(
        salted_join(skewed, sparse, ["key"], how)
    ) == collect_sorted_rows(skewed.join(sparse, "key", how))


def test_salted_join_distributes_hot_key_across_tasks(
    skewed, sparse, as_if_large, uncoalesced
):
    assert largest_task_share(skewed.join(sparse, "key")) == 1
    assert largest_task_share(salted_join(skewed, sparse, ["key"])) < 0.4


def test_salted_join_rejects_mismatched_key_types(skewed):
    with pytest.raises(TypeError):
        salted_join(skewed, skewed.select(F.col("id").alias("key")), ["key"])


def test_left_join_child_keeps_unmatched_parents_when_child_is_skewed(
    skewed, sparse, as_if_large
):
    assert collect_sorted_rows(
        left_join_child(sparse, skewed, ["key"])
    ) == collect_sorted_rows(sparse.join(skewed, "key", "left"))


@pytest.mark.parametrize("left_out", ["hot", "1"])
def test_semi_join_matches_builtin_left_semi_join(
    skewed, sparse, as_if_large, left_out
):
    right_df = sparse.filter(F.col("key") != left_out)
    assert collect_sorted_rows(
        semi_join(skewed, right_df, ["key"])
    ) == collect_sorted_rows(skewed.join(right_df, "key", "left_semi"))


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_scans_match_window_functions(skewed, as_if_large, keys):
    groups = OrderedGroups(skewed, keys, ["value", "id"])
    window = Window.partitionBy(*keys).orderBy("value", "id")
    # Filtering the DataFrame leaves some blocks in the layout empty; state must carry across them.
    for df in (skewed, skewed.filter(F.col("id") % 29 == 0)):
        assert collect_sorted_rows(
            groups.running_total(df, "id", "x")
        ) == collect_sorted_rows(df.withColumn("x", F.sum("id").over(window)))
        lag_df = df.withColumn("x", F.lag("value").over(window))
        assert collect_sorted_rows(
            groups.previous(df, "value", "x")
        ) == collect_sorted_rows(lag_df)
        lead_df = df.withColumn("x", F.lead("value").over(window))
        assert collect_sorted_rows(
            groups.following(df, "value", "x")
        ) == collect_sorted_rows(lead_df)


def test_add_row_ordinal_distributes_hot_key_across_tasks(
    skewed, as_if_large, uncoalesced
):
    assert largest_task_share(add_row_ordinal(skewed, ["key"], ["id"])) < 0.4


def test_earliest_per_key_reduces_before_shuffle(skewed):
    assert (
        "Partial"
        in physical_plan(earliest_per_key(skewed, ["key"], ["id"])).split("Exchange")[1]
    )


def test_copartition_splits_off_hot_keys_and_colocates_rows_of_other_keys(
    as_if_large, skewed
):
    (regular_df,), (hot_df,) = copartition_by_key([skewed], "key")
    assert collect_sorted_rows(hot_df.select("key").distinct()) == [(None,), ("hot",)]
    assert collect_sorted_rows(regular_df.union(hot_df)) == collect_sorted_rows(skewed)
    key_partitions = set(
        collect_sorted_rows(regular_df.select("key", F.spark_partition_id()))
    )
    assert (
        len(key_partitions) == len(dict(key_partitions))
        and len(set(dict(key_partitions).values())) > 1
    )
