"""Topology-preserving simplification of adjacent regions, so that neighbours keep identical borders.

Simplifying regions independently would retain different points of a shared border and create slivers. Instead, all
rings are split at their *junctions*: points where a ring starts, or that are adjacent to more than two distinct
points. Each distinct *arc* between two junctions is simplified once, and the result is reused by every ring that
contains the arc, in either direction. Shared borders are detected by exact coordinate equality only.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.arrays import split_into_runs
from tenderloom.functions.geometry import MIN_RING_POSITIONS
from tenderloom.operators.boundaries import (
    douglas_peucker,
    list_offsets,
    explode_rings,
    with_simplified,
)
from tenderloom.operators.joins import join_group_aggregates
from tenderloom.operators.skew import detect_hot_keys, salted_join
from tenderloom.storage import materialize

_POINT, _ARC = ["x", "y"], ["arc", "arc_check"]


def simplify_shared_borders(
    layer: DataFrame, key_cols: Sequence[str], tolerance: float
) -> DataFrame:
    """Simplify ``polygons``, adding ``kept`` (the retained indices) and ``simplified`` (the retained positions).

    ``key_cols`` must uniquely identify each row. Both new columns are null where ``polygons`` is null. Junctions are
    always retained, and arcs are simplified with Douglas-Peucker, breaking ties by smallest x and then y. If a ring
    would collapse, its arcs are left unsimplified, including in neighbouring rings. ``layer`` is scanned twice.
    """
    keyed = layer.withColumn("_owner", F.struct(*key_cols))
    rings = explode_rings(keyed, ["_owner"]).withColumn(
        "ring_id", F.monotonically_increasing_id()
    )
    rings = materialize(rings, "rings")
    ring_arcs = materialize(
        _split_rings_into_arcs(rings.join(_find_junction_indices(rings), "ring_id")),
        "stretches",
    )

    @F.arrow_udf("array<int>")
    def simplify_arcs_udf(arcs: pa.Array) -> pa.Array:
        return _simplify_arcs(arcs, tolerance)

    hot_keys, arcs = detect_hot_keys(ring_arcs, _ARC), ring_arcs.select(
        *_ARC, "points"
    ).dropDuplicates(_ARC)
    arcs = arcs.select(*_ARC, simplify_arcs_udf("points").alias("corners"))
    simplified = salted_join(
        ring_arcs.drop("points"), arcs, _ARC, left_hot=hot_keys
    ).select(
        "ring_id",
        "first",
        "last",
        *_ARC,
        F.transform("corners", lambda index: F.get("places", index)).alias("kept"),
        (1 + F.sum(F.size("corners") - 1).over(Window.partitionBy("ring_id"))).alias(
            "ring_positions"
        ),
    )
    simplified = materialize(simplified, "simplified_stretches")

    collapsed = simplified.filter(F.col("ring_positions") < MIN_RING_POSITIONS)
    preserved_arcs = collapsed.select(*_ARC, F.lit(True).alias("is_whole")).distinct()
    retained = F.when(F.col("is_whole"), F.sequence("first", "last")).otherwise(
        F.col("kept")
    )
    by_ring = join_group_aggregates(simplified, preserved_arcs, _ARC, hot_keys).groupBy(
        "ring_id"
    )
    by_ring = by_ring.agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_list(retained)))).alias(
            "kept"
        )
    )

    ordered = F.sort_array(F.collect_list(F.struct("polygon_nr", "ring_nr", "kept")))
    nested = F.transform(
        split_into_runs(ordered, lambda ring: ring["polygon_nr"]),
        lambda polygon: polygon["kept"],
    )
    by_feature = (
        by_ring.join(rings.drop("ring"), "ring_id")
        .groupBy("_owner")
        .agg(nested.alias("kept"))
    )
    return with_simplified(keyed.join(by_feature, "_owner", "left").drop("_owner"))


def _find_junction_indices(rings: DataFrame) -> DataFrame:
    """Return the sorted junction indices of each ``ring_id`` as ``junctions``."""

    def with_neighbours(position: Column, index: Column) -> Column:
        adjacent = F.array_remove(
            F.array_compact(
                F.array(F.get("ring", index - 1), F.get("ring", index + 1))
            ),
            position,
        )
        return F.struct(
            position[0].alias("x"), position[1].alias("y"), adjacent.alias("next")
        )

    points = rings.select(
        "ring_id",
        F.posexplode_outer(F.transform("ring", with_neighbours)).alias(
            "place", "point"
        ),
    )
    points = points.select("ring_id", "place", "point.*")
    edges = points.select(*_POINT, "place", F.explode_outer("next").alias("to"))
    is_junction = (F.min("place") == 0) | (
        F.count_distinct(F.col("to")[0], F.col("to")[1]) > 2
    )
    junctions = (
        edges.groupBy(*_POINT)
        .agg(is_junction.alias("is_junction"))
        .filter("is_junction")
        .select(*_POINT)
    )
    ring_junctions = salted_join(
        points.drop("next"), materialize(junctions, "junctions"), _POINT, "left_semi"
    )
    return ring_junctions.groupBy("ring_id").agg(
        F.sort_array(F.collect_list("place")).alias("junctions")
    )


def _split_rings_into_arcs(rings: DataFrame) -> DataFrame:
    """Split each ring at its junctions into arcs, with their indices (``places``), ``points`` and point hashes.

    Each arc is oriented in its lexicographically smaller direction, and consecutive duplicate points are removed.
    This gives a shared arc the same canonical form in every ring that contains it.
    """

    def build_arc(first: Column, arc_index: Column) -> Column:
        last = F.coalesce(F.get("junctions", arc_index + 1), first)
        indices = F.filter(
            F.sequence(first, last),
            lambda i: i.isin(first, last) | (get_point(i) != get_point(i - 1)),
        )
        points = F.transform(indices, get_point)
        return F.struct(
            first.alias("first"),
            last.alias("last"),
            indices.alias("places"),
            points.alias("points"),
        )

    def get_point(index: Column) -> Column:
        return F.get("ring", index)

    starts = F.slice("junctions", 1, F.greatest(F.size("junctions") - 1, F.lit(1)))
    arcs = rings.select("ring_id", F.inline_outer(F.transform(starts, build_arc)))
    is_reversed = F.reverse("points") < F.col("points")
    oriented = {
        name: F.when(is_reversed, F.reverse(name)).otherwise(F.col(name))
        for name in ("places", "points")
    }
    return arcs.withColumns(oriented).withColumns(
        {name: F.xxhash64(F.lit(name), "points") for name in _ARC}
    )


def _simplify_arcs(arcs: pa.Array, tolerance: float) -> pa.Array:
    x, y = arcs.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, 2).T
    offsets = list_offsets(arcs)
    retained = np.flatnonzero(
        douglas_peucker(x, y, offsets, tolerance, preferred=np.lexsort((y, x)))
    )
    retained_offsets = retained.searchsorted(offsets)
    local_indices = retained - np.repeat(offsets[:-1], np.diff(retained_offsets))
    return pa.ListArray.from_arrays(
        retained_offsets, pa.array(local_indices, pa.int32())
    )
