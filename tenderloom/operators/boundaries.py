"""Boundary simplification and grid snapping. Both operate per feature and require no shuffle."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.geometry import (
    MIN_RING_POSITIONS,
    parse_geometry,
    snap_ring,
    parse_valid_polygons,
)


def with_polygons(features: DataFrame) -> DataFrame:
    """Parse ``geometry_json`` into ``geometry_type`` and ``polygons`` (null unless the geometry has valid polygons)."""
    typed = features.withColumn(
        "geometry_type", parse_geometry("geometry_json")["type"]
    )
    return typed.withColumn(
        "polygons", parse_valid_polygons("geometry_json", "geometry_type")
    )


def explode_rings(
    df: DataFrame, keep_cols: Sequence[str], polygons_col: str = "polygons"
) -> DataFrame:
    """Explode ``polygons_col`` into one row per ``ring``, with ``polygon_nr``, ``ring_nr`` and ``keep_cols``."""
    # Outer explodes stop Spark from evaluating each geometry a second time to filter out empty ones.
    return (
        df.select(
            *keep_cols, F.posexplode_outer(polygons_col).alias("polygon_nr", "rings")
        )
        .select(
            *keep_cols,
            "polygon_nr",
            F.posexplode_outer("rings").alias("ring_nr", "ring"),
        )
        .filter(F.isnotnull("ring"))
    )


def simplify_boundaries(df: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each ring of ``polygons`` with the Douglas-Peucker algorithm (1973).

    Adds ``kept`` (the retained indices of each ring) and ``simplified`` (the retained positions).
    Rings that would collapse are left unchanged.
    """

    @F.arrow_udf("array<array<array<int>>>")
    def retained_indices_udf(polygons: pa.Array) -> pa.Array:
        return _compute_retained_indices(polygons, tolerance)

    return with_simplified(df.withColumn("kept", retained_indices_udf("polygons")))


def with_simplified(df: DataFrame) -> DataFrame:
    """Add ``simplified``: the positions of ``polygons`` at the indices in ``kept``."""

    def take(ring: Column, indices: Column) -> Column:
        return F.transform(indices, lambda index: F.get(ring, index))

    return df.withColumn(
        "simplified",
        F.zip_with("polygons", "kept", lambda rings, idx: F.zip_with(rings, idx, take)),
    )


def explode_simplified_positions(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``simplified`` into rows of ``x``, ``y`` and the original polygon, ring and position indices."""

    def zip_indices(indices: Column, ring: Column) -> Column:
        return F.arrays_zip(indices.alias("position_nr"), ring.alias("point"))

    indexed = F.zip_with(
        "kept",
        "simplified",
        lambda indices, rings: F.zip_with(indices, rings, zip_indices),
    )
    rings = explode_rings(df.withColumn("numbered", indexed), keep_cols, "numbered")
    positions = rings.select(*rings.columns[:-1], F.inline("ring"))
    return positions.withColumns({"x": F.col("point")[0], "y": F.col("point")[1]}).drop(
        "point"
    )


def snap_boundaries(df: DataFrame, grid_size: float) -> DataFrame:
    """Add ``snapped``: ``simplified`` converted to integer grid coordinates.

    Collapsed rings, and polygons whose outer ring collapsed, become null so that the others keep their indices.
    """
    rings = F.transform(
        "simplified",
        lambda polygon: F.transform(polygon, lambda ring: snap_ring(ring, grid_size)),
    )
    return df.withColumn(
        "snapped",
        F.transform(rings, lambda polygon: F.when(polygon[0].isNotNull(), polygon)),
    )


def snapped_coordinates(grid_size: float) -> Column:
    """Convert ``snapped`` to a multipolygon in degrees, dropping collapsed rings and polygons."""

    def to_degrees(ring: Column) -> Column:
        return F.transform(
            ring, lambda point: F.array(point[0] * grid_size, point[1] * grid_size)
        )

    return F.transform(
        F.array_compact("snapped"),
        lambda polygon: F.transform(F.array_compact(polygon), to_degrees),
    )


def _compute_retained_indices(features: pa.Array, tolerance: float) -> pa.Array:
    polygons = features.flatten()
    rings = polygons.flatten()
    x, y = rings.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, 2).T
    offsets = list_offsets(rings)
    ring_ids = np.repeat(np.arange(len(rings)), np.diff(offsets))

    keep_mask = douglas_peucker(x, y, offsets, tolerance, preferred=np.arange(len(x)))
    keep_mask |= (
        np.bincount(ring_ids[keep_mask], minlength=len(rings)) < MIN_RING_POSITIONS
    )[ring_ids]

    retained = np.flatnonzero(keep_mask)
    local_indices = pa.array(retained - offsets[ring_ids[retained]], pa.int32())
    by_ring = pa.ListArray.from_arrays(retained.searchsorted(offsets), local_indices)
    by_polygon = pa.ListArray.from_arrays(list_offsets(polygons), by_ring)
    return pa.ListArray.from_arrays(
        list_offsets(features), by_polygon, mask=features.is_null()
    )


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the end offset of the last list."""
    return np.concatenate(
        [[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
    )


def douglas_peucker(
    x: np.ndarray,
    y: np.ndarray,
    offsets: np.ndarray,
    tolerance: float,
    preferred: np.ndarray,
) -> np.ndarray:
    """Return a boolean mask of the points to retain in the polylines delimited by ``offsets``.

    Each iteration splits all pending segments at once. Distance ties go to the point listed first in ``preferred``.
    """
    first = offsets[:-1]
    last = offsets[1:] - 1
    tie_rank = np.argsort(preferred, kind="stable")
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        interior_counts = last - first - 1
        starts = np.cumsum(interior_counts) - interior_counts
        segment = np.repeat(np.arange(len(first)), interior_counts)
        origin, end = first[segment], last[segment]
        point = origin + 1 + np.arange(len(segment)) - starts[segment]

        segment_dx = x[end] - x[origin]
        segment_dy = y[end] - y[origin]
        dx = x[point] - x[origin]
        dy = y[point] - y[origin]
        with np.errstate(all="ignore"):
            projection = np.nan_to_num(
                (dx * segment_dx + dy * segment_dy) / (segment_dx**2 + segment_dy**2)
            ).clip(0, 1)
            distance = np.nan_to_num(
                np.hypot(dx - projection * segment_dx, dy - projection * segment_dy)
            )

        max_distance = np.maximum.reduceat(distance, starts)
        best_rank = np.minimum.reduceat(
            np.where(distance == max_distance[segment], tie_rank[point], len(x)), starts
        )
        needs_split = max_distance > tolerance
        pivots = preferred[best_rank[needs_split]]
        keep_mask[pivots] = True
        first = np.concatenate([first[needs_split], pivots])
        last = np.concatenate([pivots, last[needs_split]])
    return keep_mask
