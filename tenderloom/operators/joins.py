"""Join helpers for the purchasing feeds. Null keys never match, and hot keys are salted to mitigate skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tenderloom.functions.codes import recode_codelist
from tenderloom.operators.skew import HotKeys, detect_hot_keys, key_hash, salted_join


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_lookup(df: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Left join a lookup table. Unmatched rows get nulls, and duplicate lookup keys produce one row per match."""
    return df.join(lookup, on, "left")


def join_translated_key(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    code_col: str,
    code_to_key: Mapping[str, str],
) -> DataFrame:
    """Like :func:`join_lookup`, but derive the lookup's join key by mapping ``code_col`` through ``code_to_key``.

    Lookup rows with an unmapped code never match.
    """
    return join_lookup(
        df, lookup.withColumn(on, recode_codelist(code_col, code_to_key)), on
    )


def join_group_aggregates(
    detail: DataFrame,
    aggregates: DataFrame,
    on: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join per-group aggregates onto their detail rows. Rows with a null key get null aggregates."""
    return salted_join(detail, aggregates, on, "left", left_hot=hot)


def anti_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose key is not in ``other``. Rows with a null key are kept."""
    return salted_join(df, other.select(*on).distinct(), on, "left_anti", left_hot=hot)


def semi_join(
    df: DataFrame, other: DataFrame, on: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Return the rows whose key is in ``other``. Unmatched hot keys are filtered out before the shuffle."""
    other_keys = other.select(*on).distinct()
    hot = detect_hot_keys(df, on) if hot is None else hot
    if hot:
        matched_hashes = other_keys.filter(key_hash(on).isin(list(hot))).select(
            key_hash(on)
        )
        matched_hot = {key: hot[key] for (key,) in matched_hashes.collect()}
        df, hot = (
            df.filter(~key_hash(on).isin(list(hot.keys() - matched_hot.keys()))),
            matched_hot,
        )
    return salted_join(df, other_keys, on, "left_semi", left_hot=hot)


def left_join_child(
    parent: DataFrame,
    child: DataFrame,
    on: Sequence[str],
    parent_hot: HotKeys | None = None,
    child_hot: HotKeys | None = None,
) -> DataFrame:
    """Left join parent rows to their child rows. Parents without children are kept, with null child columns."""
    parent_hot = detect_hot_keys(parent, on) if parent_hot is None else parent_hot
    child_hot = (
        detect_hot_keys(child.dropna(subset=list(on)), on)
        if child_hot is None
        else child_hot
    )
    if not child_hot:
        return salted_join(parent, child, on, "left", left_hot=parent_hot)
    # Salting cannot replicate the preserved side of an outer join, so unmatched parents come from an anti join.
    matched = salted_join(parent, child, on, left_hot=parent_hot, right_hot=child_hot)
    return union_by_name([matched, anti_join(parent, child, on, parent_hot)])
