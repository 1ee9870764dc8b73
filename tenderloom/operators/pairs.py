"""Exact similarity joins, by group overlap and by edit distance, that avoid comparing all pairs."""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.aggregates import integer_divide
from tenderloom.functions.arrays import literal_array
from tenderloom.operators.joins import join_group_aggregates, union_by_name
from tenderloom.operators.skew import detect_hot_keys, salted_join
from tenderloom.storage import materialize

MEMBERS_PER_TILE = 1_000
MAX_EDIT_DISTANCE = 2
LONG_TEXT_THRESHOLD = 96

_NUM_SEGMENTS = 12


def find_frequent_pairs(
    memberships: DataFrame, min_shared: int, tile_members: int = MEMBERS_PER_TILE
) -> DataFrame:
    """Find all pairs of members that co-occur in at least ``min_shared`` groups.

    ``memberships`` has the non-null columns ``group`` and ``member``. Returns ``member_a`` < ``member_b``,
    the ``shared`` count, and each member's number of groups, ``groups_a`` and ``groups_b``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). A member's ``min_shared - 1`` largest
    groups form its *suffix*, and the rest its *prefix*. The smallest group that a qualifying pair shares
    is in both prefixes, so only prefix groups generate candidates, and a very large group generates none.
    Suffix groups are then looked up for each candidate.
    """
    members = materialize(
        memberships.select("group", "member").distinct(), "memberships"
    )
    hot_members = detect_hot_keys(members, ["member"])
    group_sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    ranked = join_group_aggregates(members, group_sizes, ["group"]).withColumn(
        "rank", F.struct("size", "group")
    )

    # Collect each member's largest groups in ascending order: the last prefix group, then the suffix.
    descending_rank = F.row_number().over(
        Window.partitionBy("member").orderBy(F.desc("rank"))
    )
    largest_groups = ranked.withColumn("from_top", descending_rank).filter(
        F.col("from_top") <= min_shared
    )
    top_groups = largest_groups.groupBy("member").agg(
        F.sort_array(F.collect_list("rank")).alias("top")
    )
    group_counts = (
        members.groupBy("member")
        .agg(F.count("*").alias("groups"))
        .filter(F.col("groups") >= min_shared)
    )
    profiles = materialize(group_counts.join(top_groups, "member"), "member_profiles")

    prefixes = salted_join(ranked, profiles, ["member"], left_hot=hot_members).filter(
        F.col("rank") <= F.col("top")[0]
    )
    prefix_overlaps = (
        _generate_candidate_pairs(prefixes, tile_members)
        .groupBy("member_a", "member_b")
        .agg(F.count("*").alias("met"))
    )
    candidates = materialize(prefix_overlaps, "candidate_pairs")
    hot_keys = {side: detect_hot_keys(candidates, [f"member_{side}"]) for side in "ab"}
    for side in hot_keys:
        side_profiles = profiles.toDF(*[f"{name}_{side}" for name in profiles.columns])
        candidates = salted_join(
            candidates, side_profiles, [f"member_{side}"], left_hot=hot_keys[side]
        )

    # Any other shared group must be in the suffix of the member whose prefix ends first.
    a_prefix_ends_first = F.col("top_a")[0] <= F.col("top_b")[0]
    suffix = F.slice(
        F.when(a_prefix_ends_first, F.col("top_a.group")).otherwise(
            F.col("top_b.group")
        ),
        2,
        min_shared,
    )
    other_member = F.when(a_prefix_ends_first, F.col("member_b")).otherwise(
        F.col("member_a")
    )
    pair_cols = ["member_a", "member_b", "groups_a", "groups_b"]
    suffix_lookups = candidates.select(
        *pair_cols,
        "met",
        other_member.alias("member"),
        F.explode_outer(suffix).alias("group"),
    )
    return (
        join_group_aggregates(
            suffix_lookups,
            members.withColumn("found", F.lit(True)),
            ["group", "member"],
        )
        .groupBy(*pair_cols)
        .agg((F.max("met") + F.count("found")).alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )


def _generate_candidate_pairs(prefixes: DataFrame, tile_members: int) -> DataFrame:
    """Pair up members that share a prefix group. The self-join is tiled to spread large groups across tasks."""
    num_tiles = F.ceil(F.col("size") / tile_members)
    member_tile = F.pmod(F.xxhash64("member"), num_tiles)
    all_tiles = F.explode(F.sequence(F.lit(0).cast("long"), num_tiles - 1))
    left = prefixes.select(
        "group",
        F.col("member").alias("member_a"),
        member_tile.alias("row"),
        all_tiles.alias("column"),
    )
    right = prefixes.select(
        "group",
        F.col("member").alias("member_b"),
        all_tiles.alias("row"),
        member_tile.alias("column"),
    )
    return left.join(right, ["group", "row", "column"]).filter(
        F.col("member_a") < F.col("member_b")
    )


def find_similar_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Find all pairs within edit distance two between two DataFrames of distinct ``text`` values.

    Returns ``left_text``, ``right_text`` and their Levenshtein ``distance``. Texts are compared only if they
    share a signature, and every true match shares one. For typical lengths the signatures are the text with
    up to two characters deleted (Bocek, Hunt and Stiller, 2007), which unrelated texts almost never share,
    even if they have words in common. The number of these grows quadratically with length, so long texts are
    split into twelve segments and drop two segments instead. They are compared only if the other ten match.
    """
    length = F.length("text")
    left, right = (
        materialize(side.withColumn("name", F.xxhash64("text")), "texts")
        for side in (left, right)
    )
    left_signatures = _build_signatures(
        "left_name",
        _deletion_signatures(
            left.filter(length <= LONG_TEXT_THRESHOLD + MAX_EDIT_DISTANCE)
        ),
        _segment_signatures(
            left.filter(length > LONG_TEXT_THRESHOLD - MAX_EDIT_DISTANCE),
            slack=MAX_EDIT_DISTANCE,
        ),
    )
    right_signatures = _build_signatures(
        "right_name",
        _deletion_signatures(right.filter(length <= LONG_TEXT_THRESHOLD)),
        _segment_signatures(right.filter(length > LONG_TEXT_THRESHOLD), slack=0),
    )
    matches = salted_join(
        left_signatures,
        right_signatures,
        ["signature"],
        right_hot=detect_hot_keys(right_signatures, ["signature"]),
    )
    pairs = candidates = materialize(
        matches.drop("signature").distinct(), "candidate_texts"
    )
    for side, texts in (("left", left), ("right", right)):
        hash_col = f"{side}_name"
        text_lookup = texts.select("name", "text").toDF(hash_col, f"{side}_text")
        pairs = salted_join(
            pairs,
            text_lookup,
            [hash_col],
            left_hot=detect_hot_keys(candidates, [hash_col]),
        )
    distance = F.levenshtein("left_text", "right_text", MAX_EDIT_DISTANCE).alias(
        "distance"
    )
    return pairs.select("left_text", "right_text", distance).filter(
        F.col("distance") >= 0
    )


def _build_signatures(hash_col: str, *signature_dfs: DataFrame) -> DataFrame:
    """Materialize each text's distinct signatures, keyed by its hash rather than the full text."""
    return materialize(
        union_by_name(signature_dfs).distinct().withColumnRenamed("name", hash_col),
        "signatures",
    )


def _delete_char_at(text_col: str, position_col: str) -> Column:
    """Delete the character at a 1-based position. A position past the end leaves the text unchanged."""
    return F.overlay(text_col, F.lit(""), position_col, 1)


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    first_deletions = texts.withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.length("text") + 1))
    )
    first_deletions = first_deletions.withColumn(
        "shorter", _delete_char_at("text", "first")
    )
    second_deletions = first_deletions.withColumn(
        "second", F.explode(F.sequence("first", F.length("shorter") + 1))
    )
    return second_deletions.select(
        "name", F.xxhash64(_delete_char_at("shorter", "second")).alias("signature")
    )


def _segment_signatures(texts: DataFrame, slack: int) -> DataFrame:
    """Hash what remains after dropping any two segments, for each segmentation of a text up to ``slack`` edits away.

    The prefix and suffix stay anchored to the ends. The middle shifts by the first dropped segment's change in length.
    """
    length_deltas = [
        pair
        for pair in product(range(-slack, slack + 1), repeat=2)
        if sum(map(abs, pair)) <= slack
    ]
    variants = [
        [*segments, *deltas]
        for segments in combinations(range(_NUM_SEGMENTS), 2)
        for deltas in length_deltas
    ]
    first, second, first_delta, second_delta = (F.col("way")[i] for i in range(4))
    length = F.length("text") - first_delta - second_delta

    def slice_segments(
        start_segment: Column, end_segment: Column, shift: Column | int
    ) -> Column:
        start = integer_divide(start_segment * length, _NUM_SEGMENTS)
        stop = integer_divide(end_segment * length, _NUM_SEGMENTS)
        return F.col("text").substr(
            (start + shift + 1).cast("int"), (stop - start).cast("int")
        )

    prefix_and_middle = slice_segments(F.lit(0), first, 0), slice_segments(
        first + 1, second, first_delta
    )
    signature = F.xxhash64(
        length,
        first,
        second,
        *prefix_and_middle,
        slice_segments(second + 1, F.lit(_NUM_SEGMENTS), first_delta + second_delta),
    )
    exploded = texts.withColumn("way", F.explode(literal_array(variants, "array<int>")))
    return exploded.select("name", signature.alias("signature"))
