"""Tests for shared-border simplification and point-in-polygon joins against exact pure-Python references."""

import json
import math
import random
import time
from collections import Counter
from dataclasses import replace
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenderloom.cli import main
from tenderloom.functions.geometry import MULTIPOLYGON, scale_ring
from tenderloom.operators.borders import simplify_shared_borders
from tenderloom.operators.containment import points_in_polygons
from tenderloom.plans.regions import queries
from tenderloom.schemas import DOUBLE, LONG, record
from tests.geometry_rules import (
    contains,
    simplify_ring_indices,
    simplify_shared_border_indices,
    parse_usable_polygons,
)
from tests.support import physical_plan, collect_sorted_rows, write_tables

POINT_SCHEMA = record(n=LONG, x=DOUBLE, y=DOUBLE)
SHAPE_SCHEMA = record(shape=LONG, polygons=MULTIPOLYGON)


def box(left, bottom, right, top):
    corners = (left, bottom), (right, bottom), (right, top), (left, top), (left, bottom)
    return [[float(x), float(y)] for x, y in corners]


def make_wavy_grid(size):
    """Yield square rings with jittered shared sides, each with a random start vertex and winding order."""
    rng, side_cache = random.Random(5), {}

    def get_side(start, end):
        if start > end:
            return get_side(end, start)[::-1]
        if (start, end) not in side_cache:
            inner_points = [
                [a + (b - a) * n / 20 + rng.gauss(0, 0.003) for a, b in zip(start, end)]
                for n in range(1, 20)
            ]
            side_cache[start, end] = [start, *inner_points, end]
        return side_cache[start, end]

    for x, y in product(range(size), repeat=2):
        points = [
            list(point)
            for endpoints in pairwise(map(tuple, box(x, y, x + 1, y + 1)))
            for point in get_side(*endpoints)[:-1]
        ]
        start_index = rng.randrange(len(points))
        yield [*points[start_index:], *points[: start_index + 1]][
            :: rng.choice([1, -1])
        ]


def unshared_edge_length(rings):
    edge_counts = Counter(
        frozenset(map(tuple, edge)) for ring in rings for edge in pairwise(ring)
    )
    return sum(math.dist(*edge) for edge, count in edge_counts.items() if count == 1)


def test_simplify_layer_preserves_shared_borders_without_slivers(spark, tmp_path):
    rings = list(make_wavy_grid(4))
    features = [
        {"geometry": {"type": "Polygon", "coordinates": [ring]}} for ring in rings
    ]
    (tmp_path / "layer.geojson").write_text(
        json.dumps({"features": [*features, {"geometry": None}]})
    )
    main(
        [
            "simplify-layer",
            f"{tmp_path}/layer.geojson",
            "--tolerance",
            "0.005",
            "--output",
            f"{tmp_path}/out",
        ]
    )

    *polygon_rows, null_geometry_row = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        "feature_nr",
        "polygons",
        "kept",
        "simplified",
    )
    assert [row[1:3] for row in polygon_rows] == [
        ([[a]], [[b]])
        for a, b in zip(rings, simplify_shared_border_indices(rings, 0.005))
    ]
    assert null_geometry_row == (16, None, None, None)
    jointly_simplified = [simplified[0][0] for *_, simplified in polygon_rows]
    independently_simplified = [
        [ring[i] for i in simplify_ring_indices(ring, 0.005)] for ring in rings
    ]
    assert (
        unshared_edge_length(jointly_simplified) == pytest.approx(16, abs=0.1)
        and unshared_edge_length(independently_simplified) > 18
    )
    assert sum(map(len, jointly_simplified)) < 0.7 * sum(map(len, rings))


def test_simplification_matches_reference_for_enclaves_ties_spikes_and_slivers(
    spark, as_if_large
):
    hole = [
        [4.0, 4.0],
        [5.0, 4.001],
        [5.0, 4.001],
        [6.0, 4.0],
        [6.0, 6.0],
        [5.0, 6.001],
        [4.0, 6.0],
        [4.0, 4.0],
    ]
    enclave = [hole[i] for i in (5, 4, 3, 1, 0, 6, 5)]
    exterior = [[0.0, 0.0], [3.0, -0.001], [7.0, -0.001], *box(0, 0, 10, 10)[1:]]
    sliver = [[-0.0, 0.0], [5.0, -0.002], *exterior[3::-1]]
    tied_distance_ring = [
        [20.0, 0.0],
        [28.0, 0.0],
        [23.0, 1.0],
        [22.0, 1.0],
        [21.0, 1.0],
        [20.0, 0.0],
    ]
    spike = [
        *box(30, 0, 31, 1)[:3],
        [32.0, 2.0],
        [33.0, 3.0],
        [32.0, 2.0],
        *box(30, 0, 31, 1)[2:],
    ]
    layer = [
        [[exterior, hole], [tied_distance_ring]],
        [[enclave]],
        [[sliver]],
        [[[[9.0, 9.0]] * 4]],
        *[[[spike]]] * 40,
    ]
    simplified_df = simplify_shared_borders(
        spark.createDataFrame(list(enumerate(layer)), SHAPE_SCHEMA), ["shape"], 0.003
    )

    def flatten_rings(shapes):
        return [ring for polygons in shapes for rings in polygons for ring in rings]

    kept_indices = flatten_rings(
        indices for _, indices in collect_sorted_rows(simplified_df, "shape", "kept")
    )
    assert kept_indices == simplify_shared_border_indices(flatten_rings(layer))
    assert kept_indices[:5] == [
        [*range(7)],
        [0, 3, 4, 5, 6, 7],
        [0, 1, 2, 4, 5],
        [0, 1, 2, 4, 5, 6],
        [*range(6)],
    ]


def test_points_in_polygons_matches_brute_force(spark, as_if_large):
    rng = random.Random(9)

    def make_random_ring(num_vertices, size):
        origin = [rng.randint(-8, 8 - size) for _ in "xy"]
        ring = [
            [float(start + rng.randint(0, size)) for start in origin]
            for _ in range(num_vertices)
        ]
        return [*ring, ring[0]]

    ellipse = [
        [7.3 * math.cos(n * math.tau / 300), 5.1 * math.sin(n * math.tau / 300) + 0.1]
        for n in [*range(300), 0]
    ]
    shapes = [
        [
            [make_random_ring(rng.randint(3, 9), size) for size in (12, 4)],
            [make_random_ring(3, 2)],
        ]
        for _ in range(8)
    ]
    shapes += [
        [[ellipse, box(-1, -1, 1, 1)]],
        [[box(-1e9, -1e9, 0, 1e9)]],
        [[box(3, 3, 3 + 1e-12, 3)]],
        None,
    ]
    points = [
        *product([n / 2 for n in range(-17, 18)], map(float, range(-8, 9))),
        *[(3.0, 3.0)] * 200,
        (1e300, 0.0),
    ]
    points_df = spark.createDataFrame(
        [(n, *point) for n, point in enumerate([*points, (None, None)])], POINT_SCHEMA
    )

    matches_df = points_in_polygons(
        points_df,
        ["n"],
        spark.createDataFrame(list(enumerate(shapes)), SHAPE_SCHEMA),
        ["shape"],
    )
    shape_ids_by_point = {
        point: [n for n, shape in enumerate(shapes[:-1]) if contains(shape, *point)]
        for point in set(points)
    }
    assert collect_sorted_rows(matches_df) == [
        (point_id, shape_id)
        for point_id, point in enumerate(points)
        for shape_id in shape_ids_by_point[point]
    ]
    assert not any(
        join in physical_plan(matches_df) for join in ("CartesianProduct", "NestedLoop")
    )


def test_points_in_polygons_scales_without_cross_join(spark):
    x = F.col("id") % 400
    y = F.floor(F.col("id") / 400)
    ring = F.array(*[F.array(x + dx, y + dy) for dx, dy in box(0, 0, 1, 1)])
    grid_df = (
        spark.range(100_000)
        .select("id", F.array(F.array(ring)), x + 0.5, y + 0.5)
        .toDF("n", "polygons", "x", "y")
    )
    matches_df = points_in_polygons(
        grid_df, ["n"], grid_df.withColumnRenamed("n", "shape"), ["shape"]
    )
    assert collect_sorted_rows(
        matches_df.groupBy(F.col("n") == F.col("shape")).count()
    ) == [(True, 100_000)]


def test_locate_districts_matches_brute_force(spark, mangled_dir, tmp_path):
    layers = {"departments": {}, "districts": {}}
    for feature in (
        pq.read_table(f"{mangled_dir}/boundary_features.parquet")
        .sort_by("row_id")
        .to_pylist()
    ):
        props = feature["props"] or {}
        layer = feature["layer"]
        if layer in layers and (
            code := props.get(
                "dept_code" if layer == "departments" else "district_code"
            )
        ):
            layers[layer][code] = (
                props["dept_code"],
                parse_usable_polygons(feature["geometry_json"]) or [],
            )

    expected = []
    for code, (parent, polygons) in sorted(layers["districts"].items()):
        positions = [
            position for rings in polygons for ring in rings for position in ring
        ]
        center = [(min(axis) + max(axis)) / 2 for axis in zip(*positions)]
        containing_depts = [
            dept_code
            for dept_code, (_, shape) in layers["departments"].items()
            if center and contains(shape, *center)
        ]
        located_dept = (
            parent
            if parent in containing_depts
            else min(containing_depts, default=None)
        )
        known_parent = parent if parent in layers["departments"] else None
        expected.append(
            (
                code,
                known_parent,
                *(center or [None] * 2),
                len(containing_depts),
                located_dept,
            )
        )
    assert (
        collect_sorted_rows(
            queries.locate_districts(spark, mangled_dir, f"{tmp_path}/report").drop(
                "verdict"
            )
        )
        == expected
    )


def test_locate_districts_reports_orphans_and_parent_conflicts_from_geojson_layer(
    spark, tmp_path
):
    def make_polygon(*rings):
        return {"type": "Polygon", "coordinates": rings}

    def make_district(code, parent, *bounds):
        geometry_json = json.dumps(make_polygon(box(*bounds))) if bounds else None
        return {
            "layer": "districts",
            "props": {"district_code": code, "dept_code": parent},
            "geometry_json": geometry_json,
        }

    dept_geometries = [
        ("2", make_polygon(box(90, 90, 99, 99))),
        ("1", make_polygon(box(0, 0, 9, 9), box(1, 1, 3, 3))),
    ]
    dept_geometries += [("2", make_polygon(box(5, 0, 20, 9)))]
    features = [
        {"properties": {"dept_code": code}, "geometry": geometry}
        for code, geometry in dept_geometries
    ]
    (tmp_path / "departments.geojson").write_text(json.dumps({"features": features}))
    districts = [
        make_district("both", "2", 6, 1, 8, 3),
        make_district("hole", "1", 1, 1, 3, 3),
    ]
    districts += [
        make_district("orphan", "9", 6, 1, 8, 3),
        make_district("undrawn", "1"),
        make_district("wrong", "1", 19, 8, 21, 10),
    ]
    department_layer, district_layer = queries.DEFAULT_SETTINGS.layers
    layers = (
        replace(department_layer, path=f"{tmp_path}/departments.geojson"),
        district_layer,
    )

    data_dir = write_tables(tmp_path / "data", boundary_features=districts)
    report_path = f"{tmp_path}/report"
    assert collect_sorted_rows(
        queries.locate_districts(
            spark,
            data_dir,
            report_path,
            replace(queries.DEFAULT_SETTINGS, layers=layers),
        )
    ) == [
        ("both", "2", 7, 2, 2, "2", "confirmed"),
        ("hole", "1", 2, 2, 0, None, "unlocated"),
        ("orphan", None, 7, 2, 2, "1", "proposed"),
        ("undrawn", "1", None, None, 0, None, "unlocated"),
        ("wrong", "1", 20, 9, 1, "2", "conflict"),
    ]
    assert collect_sorted_rows(spark.read.parquet(report_path), "district_code") == [
        ("orphan",),
        ("wrong",),
    ]


def test_scale_ring_does_not_recompute_bounds_per_vertex(spark):
    ring = F.transform(
        F.sequence("id", F.lit(100_000)),
        lambda n: F.array(n.cast("double"), (n % 5).cast("double")),
    )
    start_time = time.monotonic()
    (scaled,) = (
        spark.range(1).select(ring.alias("ring")).select(scale_ring("ring", 2)).first()
    )
    assert time.monotonic() - start_time < 60
    assert scaled == [[2 * n - 50_000, 2 * (n % 5) - 2] for n in range(100_001)]
