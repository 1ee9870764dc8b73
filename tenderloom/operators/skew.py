"""Hot key detection and salted joins for skewed data.

Adaptive query execution cannot split a skewed join whose other side comes directly from an aggregate, which
is the common case here (lines joined to their totals). Hot keys are therefore detected from a small sample
of the key column, and only those are salted. The sample affects partitioning only, never the result.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.arrays import literal_array
from tenderloom.functions.text import column
from tenderloom.session import get_rows_per_task, get_shuffle_partitions

HotKeys = Mapping[int, int]
"""Maps each hot key's hash to its number of salt buckets."""

_SAMPLED_ROWS_PER_TASK = 32
_SALT_BUCKETS_PER_PARTITION = 4


def key_hash(keys: Sequence[str]) -> Column:
    """Return the hash that identifies a key in :data:`HotKeys`."""
    return F.xxhash64(*map(column, keys))


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys with more rows than fit in one salt bucket. A null key can also be hot.

    The bucket size is the target rows per task or a quarter of an average shuffle partition, whichever is larger.
    At most four hot keys per partition are therefore collected, regardless of table size.
    """
    return _sample_keys(df, keys)[0]


def copartition_by_key(
    dfs: Sequence[DataFrame], key: str, row_weight: float = 1
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return each DataFrame's non-hot rows, co-partitioned by ``key``, and separately its hot-key rows, if any key is hot.

    Grouping the non-hot rows by columns that include the key needs no further shuffle, so rows can be shuffled before
    they are expanded. Each row counts as ``row_weight`` rows when choosing the number of partitions.
    """
    spark = dfs[0].sparkSession
    hot_keys, estimated_rows = _sample_keys(
        reduce(DataFrame.union, [df.select(column(key)) for df in dfs]), [key]
    )
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    target_partitions = min(
        math.ceil(estimated_rows * row_weight / get_rows_per_task(spark)),
        _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark),
    )
    is_hot = key_hash([key]).isin(list(hot_keys))
    copartitioned = [
        df.filter(~is_hot).repartition(
            max(min_partitions, target_partitions), column(key)
        )
        for df in dfs
    ]
    return copartitioned, [df.filter(is_hot) for df in dfs if hot_keys]


def _sample_keys(df: DataFrame, keys: Sequence[str]) -> tuple[HotKeys, float]:
    """Estimate the hot keys and the total row count from a sample."""
    rows_per_task = get_rows_per_task(df.sparkSession)
    max_buckets = _SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_TASK / rows_per_task)
    counts = (
        df.select(key_hash(keys).alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .count()
    )
    frequent_keys = counts.filter(F.col("count") > fraction * rows_per_task).coalesce(
        math.ceil(fraction * max_buckets)
    )
    sample_counts = dict(
        frequent_keys.orderBy(F.desc("count"), "key").limit(max_buckets + 1).collect()
    )
    sample_total = sample_counts.pop(None, 0)
    bucket_size = max(fraction * rows_per_task, sample_total / max_buckets)
    hot_keys = {
        key: math.ceil(count / bucket_size)
        for key, count in sample_counts.items()
        if count > bucket_size
    }
    return hot_keys, sample_total / fraction


def detect_hot_keys_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    total_rows: int,
    max_count: int,
) -> HotKeys:
    """Like :func:`detect_hot_keys`, but from exact per-key counts. Runs no job unless ``max_count`` exceeds the bucket size."""
    spark = counts.sparkSession
    bucket_size = max(
        get_rows_per_task(spark),
        total_rows / (_SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    hot_keys_df = counts.filter(F.col(count_col) > bucket_size).select(
        key_hash(keys), F.ceil(F.col(count_col) / bucket_size)
    )
    return dict(hot_keys_df.collect()) if max_count > bucket_size else {}


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    left_hot: HotKeys | None = None,
    right_hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``left.join(right, on, how)``, salting hot keys to spread their rows across tasks.

    ``how`` is inner, left, left_semi or left_anti. ``left_hot`` is detected from ``left`` unless given;
    pass the hot keys of the underlying table when ``left`` is expensive to compute. An inner join also
    accepts ``right_hot``. The salt is a hash of the row's content, so a retried task assigns every row
    to the same bucket.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        right_hot and how != "inner"
    ):
        raise ValueError(f"A {how} join cannot be spread this way")
    if any(
        left.schema[key].dataType.simpleString()
        != right.schema[key].dataType.simpleString()
        for key in on
    ):
        raise TypeError(
            f"The join columns {list(on)} must have the same types on both sides"
        )
    if left_hot is None:
        left_hot = detect_hot_keys(left, on)
    salt_cols = []
    if left_hot:
        left, right = add_salt(left, right, on, left_hot, "_left_slice")
        salt_cols.append("_left_slice")
    if right_hot:
        right, left = add_salt(right, left, on, right_hot, "_right_slice")
        salt_cols.append("_right_slice")
    return left.join(right, [*on, *salt_cols], how).drop(*salt_cols)


def add_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each hot row of ``skewed_df`` to one salt bucket, and copy its matches in ``replicated_df`` to every bucket."""
    hashes = literal_array(list(hot_keys), "long")
    bucket_counts = literal_array(list(hot_keys.values()), "long")
    is_hot = key_hash(on).isin(list(hot_keys))
    num_buckets = F.element_at(F.map_from_arrays(hashes, bucket_counts), key_hash(on))
    salt = F.when(
        is_hot, F.pmod(F.xxhash64(*map(column, skewed_df.columns)), num_buckets)
    ).otherwise(0)
    max_salt = F.when(is_hot, num_buckets - 1).otherwise(0)
    return (
        skewed_df.withColumn(salt_col, salt),
        replicated_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0).cast("long"), max_salt))
        ),
    )
