"""Point-in-polygon spatial join, implemented as an equi-join on grid cells.

Uses ray casting: a point is inside a ring if a horizontal ray from it crosses an odd number of edges, and only edges
spanning its y coordinate can be crossed. Each ring is therefore indexed in a grid whose columns are as wide as the ring
and whose rows are short enough to hold few edges. A point probes one cell in each grid in use, so it needs the same few
comparisons for a tiny island as for a million-vertex coastline, and full geometries are never joined to the points.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.arrays import literal_array
from tenderloom.functions.geometry import bounding_box
from tenderloom.operators.boundaries import explode_rings
from tenderloom.operators.skew import detect_hot_keys, salted_join
from tenderloom.storage import materialize

_GRID_CELL_COLUMNS = ["width", "height", "column", "row"]
_EDGES_PER_GRID_ROW = 16
# Cell sizes are powers of four within this exponent range, which bounds the number of grids.
_SIDE_STEP = 4.0
_LOWEST_POWER = -12
_HIGHEST_POWER = 500


def points_in_polygons(
    points: DataFrame,
    point_key: Sequence[str],
    shapes: DataFrame,
    shape_key: Sequence[str],
) -> DataFrame:
    """Return the key pairs of each point (``x``, ``y``) and every shape (``polygons``) that contains it.

    A polygon contains a point that is inside or on its outer ring and not strictly inside a hole. Coordinates are
    planar and rings use the even-odd rule, so winding order does not matter. Nulls never match.
    """
    edges = materialize(_index_edges_by_cell(explode_rings(shapes, shape_key)), "edges")
    grids = [
        grid.asDict() for grid in edges.select("width", "height").distinct().collect()
    ]
    x, y, x1, y1, x2, y2 = map(F.col, ("x", "y", "x1", "y1", "x2", "y2"))
    probes = (
        points.dropna(subset=["x", "y"])
        .select(
            *point_key,
            x,
            y,
            F.inline(literal_array(grids, "struct<width: double, height: double>"))
        )
        .withColumns(
            {"column": F.floor(x / F.col("width")), "row": F.floor(y / F.col("height"))}
        )
    )
    joined = salted_join(
        probes,
        edges,
        _GRID_CELL_COLUMNS,
        right_hot=detect_hot_keys(edges, _GRID_CELL_COLUMNS),
    )
    candidates = joined.filter(
        x.between(F.col("min_x"), F.col("max_x")) & _between_unordered(y, y1, y2)
    )

    orientation = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    crosses = ((y1 > y) != (y2 > y)) & ((orientation > 0) == (y2 > y1))
    touches = (orientation == 0) & _between_unordered(x, x1, x2)
    rings = candidates.groupBy(*point_key, *shape_key, "polygon_nr", "ring_nr").agg(
        F.bool_or(touches).alias("on"), (F.count_if(crosses) % 2 == 1).alias("odd")
    )
    is_outer = F.col("ring_nr") == 0
    on_boundary = F.col("on")
    is_inside = F.col("odd")
    contains = F.bool_or(is_outer & (on_boundary | is_inside)) & ~F.bool_or(
        ~is_outer & is_inside & ~on_boundary
    )
    polygons = rings.groupBy(*point_key, *shape_key, "polygon_nr").agg(
        contains.alias("contains")
    )
    return polygons.filter(F.col("contains")).select(*point_key, *shape_key).distinct()


def _index_edges_by_cell(rings: DataFrame) -> DataFrame:
    """Replicate each edge for every grid row it spans and each of the one or two grid columns its ring spans."""

    def cell_size(length: Column) -> Column:
        exponent = F.greatest(F.ceil(F.log(_SIDE_STEP, length)), F.lit(_LOWEST_POWER))
        return F.pow(_SIDE_STEP, F.least(exponent, F.lit(_HIGHEST_POWER)))

    def explode_cells(low: Column, high: Column, size_col: str) -> Column:
        return F.explode(
            F.sequence(F.floor(low / F.col(size_col)), F.floor(high / F.col(size_col)))
        )

    def build_edge(end: Column, index: Column) -> Column:
        start = F.get("ring", index)
        return F.struct(
            start[0].alias("x1"),
            start[1].alias("y1"),
            end[0].alias("x2"),
            end[1].alias("y2"),
        )

    bounds = dict(zip(("min_x", "min_y", "max_x", "max_y"), bounding_box("ring")))
    extent = F.greatest(
        F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y")
    )
    grid = {
        "width": cell_size(extent),
        "height": cell_size(extent / F.ceil(F.size("ring") / _EDGES_PER_GRID_ROW)),
    }
    ring_edges = (
        rings.withColumns(bounds)
        .withColumns(grid)
        .withColumn("ring", F.transform(_array_tail("ring"), build_edge))
    )
    return (
        ring_edges.select(
            *ring_edges.drop("ring", "min_y", "max_y").columns, F.inline_outer("ring")
        )
        .withColumn(
            "row", explode_cells(F.least("y1", "y2"), F.greatest("y1", "y2"), "height")
        )
        .withColumn("column", explode_cells(F.col("min_x"), F.col("max_x"), "width"))
    )


def _array_tail(array_col: str) -> Column:
    return F.slice(array_col, 2, F.size(array_col))


def _between_unordered(value: Column, bound_a: Column, bound_b: Column) -> Column:
    return value.between(F.least(bound_a, bound_b), F.greatest(bound_a, bound_b))
