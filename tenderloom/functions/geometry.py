"""Geometry helpers. Boundaries are nested arrays of polygons, rings and ``[x, y]`` positions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tenderloom.functions.arrays import null_unless, bind_once
from tenderloom.functions.parsing import null_if_not_finite
from tenderloom.functions.text import ColumnOrName, column
from tenderloom.schemas import DOUBLE, STRING, record, records

MULTIPOLYGON = ArrayType(ArrayType(ArrayType(ArrayType(DOUBLE))))
MIN_RING_POSITIONS = 4

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_geometry(geojson: ColumnOrName) -> Column:
    """Parse GeoJSON into a struct with its ``type``. Return null unless the input is a single valid JSON object."""
    # Spark ignores anything after the first JSON value. To detect trailing content, wrap the input in two sentinels
    # and check that exactly one value lies between them. The input cannot forge a sentinel, which contains its hash.
    digest = F.xxhash64(column(geojson)).cast("string")
    sentinel = F.concat(F.lit('{"type":"'), digest, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        column(geojson),
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    # Spark also continues after a syntax error within a field, reporting it only in the corrupt record column.
    options = _STRICT_JSON | {"columnNameOfCorruptRecord": "damage"}
    parsed = F.from_json(
        wrapped, record(values=records(type=STRING), damage=STRING), options
    )

    def is_well_formed(document: Column) -> Column:
        has_prefix, has_suffix = (
            F.get(document["values"], index)["type"] == digest for index in (0, 2)
        )
        return (
            document["damage"].isNull()
            & (F.array_size(document["values"]) == 3)
            & has_prefix
            & has_suffix
        )

    return F.get(null_unless(parsed, is_well_formed)["values"], 1)


def parse_valid_polygons(geojson: ColumnOrName, geometry_type: ColumnOrName) -> Column:
    """Parse a Polygon or MultiPolygon as a multipolygon. Return null unless all rings are closed and well formed."""

    def parse_coordinates(schema: ArrayType) -> Column:
        return F.from_json(column(geojson), record(coordinates=schema), _STRICT_JSON)[
            "coordinates"
        ]

    def is_valid_position(position: Column) -> Column:
        return (F.array_size(position) == 2) & F.forall(
            position, lambda coord: null_if_not_finite(coord).isNotNull()
        )

    def is_valid_ring(ring: Column) -> Column:
        is_closed = F.get(ring, 0) == F.try_element_at(ring, F.lit(-1))
        return (
            (F.array_size(ring) >= MIN_RING_POSITIONS)
            & is_closed
            & F.forall(ring, is_valid_position)
        )

    def is_valid_polygon(polygon: Column) -> Column:
        return (F.array_size(polygon) > 0) & F.forall(polygon, is_valid_ring)

    def is_valid_multipolygon(polygons: Column) -> Column:
        return (F.array_size(polygons) > 0) & F.forall(polygons, is_valid_polygon)

    type_col = column(geometry_type)
    polygon_case = F.when(
        type_col == "Polygon", F.array(parse_coordinates(MULTIPOLYGON.elementType))
    )
    return null_unless(
        polygon_case.when(type_col == "MultiPolygon", parse_coordinates(MULTIPOLYGON)),
        is_valid_multipolygon,
    )


def flatten_positions(polygons: ColumnOrName) -> Column:
    """Flatten a multipolygon into an array of positions, including holes and closing positions."""
    return F.flatten(F.flatten(column(polygons)))


def bounding_box(positions: ColumnOrName) -> tuple[Column, Column, Column, Column]:
    """Return the bounding box of the positions as ``(min_x, min_y, max_x, max_y)``."""
    x, y = (
        F.transform(column(positions), lambda position: position[axis])
        for axis in (0, 1)
    )
    return F.array_min(x), F.array_min(y), F.array_max(x), F.array_max(y)


def bounding_box_center(positions: ColumnOrName) -> tuple[Column, Column]:
    """Return the center of the positions' bounding box as ``(x, y)``."""
    min_x, min_y, max_x, max_y = bounding_box(positions)
    return (min_x + max_x) / 2, (min_y + max_y) / 2


def scale_ring(ring: ColumnOrName, factor: float) -> Column:
    """Scale a ring by ``factor`` about its bounding box center, which is computed once per ring."""

    def scale_about(center: Column) -> Column:
        def scale_position(position: Column) -> Column:
            return F.array(
                *[
                    factor * position[axis] - (factor - 1) * center[axis]
                    for axis in (0, 1)
                ]
            )

        return F.transform(column(ring), scale_position)

    return bind_once(F.array(*bounding_box_center(ring)), scale_about)


def snap_ring(ring: Column, grid_size: float) -> Column:
    """Snap a ring to integer grid coordinates, rounding half to even, and drop consecutive duplicate positions.

    Return null if too few positions remain to form a ring.
    """

    def snap_position(position: Column) -> Column:
        return F.array(
            *[F.rint(position[axis] / grid_size).try_cast("long") for axis in (0, 1)]
        )

    def drop_consecutive_duplicates(points: Column) -> Column:
        return F.filter(
            points, lambda point, index: ~point.eqNullSafe(F.get(points, index - 1))
        )

    snapped = bind_once(F.transform(ring, snap_position), drop_consecutive_duplicates)
    return null_unless(snapped, lambda points: F.size(points) >= MIN_RING_POSITIONS)
