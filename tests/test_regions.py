"""Tests for the region import and the boundary simplification and snapping jobs."""

import json

import pyarrow.parquet as pq
import pytest

from tenderloom.plans.regions import queries
from tenderloom.plans.regions.tree import RegionSettings, import_regions
from tests.geometry_rules import (
    simplify_ring_indices,
    snap_rings,
    parse_usable_polygons,
)
from tests.support import make_df, physical_plan, collect_sorted_rows, write_tables


def square(size, offset=0.0):
    return [
        [offset + size * x, offset + size * y]
        for x, y in [(0, 0), (0.5, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    ]


def geometry(geometry_type, coordinates):
    return json.dumps({"coordinates": coordinates, "type": geometry_type}, indent=1)


UNIT_SQUARE = geometry("Polygon", [square(1)])

# Synthetic geometries; the later entries are deliberately invalid.
EDGE_CASE_GEOMETRIES = [
    geometry(
        "MultiPolygon",
        [[square(1e-6), square(1)], [square(1), square(1e-6, 0.5), square(1e-3, 0.2)]],
    ),
    geometry("Polygon", [[[0, 0], [1, 1], [2, 1], [3, 1], [8, 0], [0, 0]]]),
    geometry("Polygon", [[[1, 1]] * 4]),
    geometry("Polygon", [square(0.00025)]),
    geometry("Polygon", [square(1)[:-1]]),
    geometry("Polygon", [[[*position, 9] for position in square(1)]]),
    geometry("Polygon", [[[str(x), y] for x, y in square(1)]]),
    geometry("Polygon", [[[0, 0], [1, None], [1, 1], [0, 0]]]),
    geometry("Polygon", json.dumps([square(1)])),
    geometry("Polygon", [[square(1)]]),
    geometry("MultiPolygon", [[square(1)], []]),
    geometry("MultiPolygon", []),
    geometry("Point", [1, 2]),
    *(
        UNIT_SQUARE[:-3],
        UNIT_SQUARE + "}",
        UNIT_SQUARE + " x",
        UNIT_SQUARE.replace('"', "'"),
        f"[{UNIT_SQUARE}]",
        "",
        "null",
        None,
    ),
]


@pytest.fixture(scope="module")
def features(data_root, tmp_path_factory):
    """Return a data directory of sample and edge-case geometries, and their valid polygons keyed by row id."""
    geometry_jsons = (
        pq.read_table(f"{data_root}/sf0.01/boundary_features.parquet")[
            "geometry_json"
        ].to_pylist()
        + EDGE_CASE_GEOMETRIES
    )
    rows = [{"layer": "districts", "geometry_json": text} for text in geometry_jsons]
    data_dir = write_tables(tmp_path_factory.mktemp("features"), boundary_features=rows)
    return data_dir, {
        row_id: parse_usable_polygons(text) or []
        for row_id, text in enumerate(geometry_jsons, start=1)
    }


def test_simplification_matches_reference_implementation(spark, features):
    data_dir, polygons_by_row_id = features
    simplified_df = queries.simplify_boundaries(spark, data_dir)
    assert physical_plan(simplified_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in physical_plan(simplified_df)
    assert collect_sorted_rows(simplified_df) == [
        (row_id, polygon_idx, ring_idx, point_idx, *ring[point_idx])
        for row_id, polygons in polygons_by_row_id.items()
        for polygon_idx, rings in enumerate(polygons)
        for ring_idx, ring in enumerate(rings)
        for point_idx in simplify_ring_indices(ring)
    ]


def test_snapping_matches_reference_implementation(spark, features):
    data_dir, polygons_by_row_id = features
    assert collect_sorted_rows(queries.snap_boundaries(spark, data_dir)) == [
        (row_id, *ring_key, point_idx, *point)
        for row_id, polygons in polygons_by_row_id.items()
        for ring_key, points in snap_rings(polygons).items()
        for point_idx, point in enumerate(points)
    ]


def feature(layer, dept_code, district_code=None, name=None, shape=UNIT_SQUARE):
    props = {
        "dept_code": dept_code,
        "dept_name": name,
        "district_code": district_code,
        "district_name": name,
    }
    return {"layer": layer, "props": props, "geometry_json": shape}


def test_import_builds_hierarchy_and_reimport_upserts_regions(spark, tmp_path):
    initial_features = [
        feature("departments", "01", name="old"),
        feature("departments", "01", name="North", shape=None),
        feature("districts", "01", "01", "Hill"),
        feature("districts", "1", "02", "Lost", geometry("Polygon", [square(1e-6)])),
        feature("districts", "01", ""),
        feature("rivers", "01"),
    ]
    output_dir = str(tmp_path / "import")
    regions_df = queries.import_regions(
        spark,
        write_tables(tmp_path / "data", boundary_features=initial_features),
        output_dir,
    )
    assert collect_sorted_rows(regions_df) == [
        ("DISTRICT", "01", "North", "PY", False, None, None),
        ("STATE", "PY", "Country", None, False, None, None),
        ("SUB DISTRICT", "01", "Hill", "01", False, 6, 5),
        ("SUB DISTRICT", "02", "Lost", None, True, 6, 0),
    ]
    problems_df = spark.read.parquet(f"{output_dir}/feature_problems/run-1")
    assert collect_sorted_rows(problems_df, "row_id", "problem") == [
        (2, "unusable_geometry"),
        (5, "blank_code"),
        (6, "unknown_layer"),
    ]

    correction_df = make_df(
        spark, "boundary_features", feature("districts", "01", "02", "Found")
    )
    assert collect_sorted_rows(
        import_regions(correction_df, RegionSettings(), output_dir),
        "code",
        "region_name",
        "parent_code",
    ) == [
        ("01", "Hill", "01"),
        ("01", "North", "PY"),
        ("02", "Found", "01"),
        ("PY", "Country", None),
    ]


def test_late_arriving_department_is_linked_to_stored_orphan_districts(spark, tmp_path):
    def import_features(*rows):
        regions_df = import_regions(
            make_df(spark, "boundary_features", *rows), RegionSettings(), str(tmp_path)
        )
        return collect_sorted_rows(
            regions_df.filter("geo_type = 'SUB DISTRICT'"),
            "code",
            "parent_code",
            "orphan",
            "positions",
        )

    import_features(
        feature("districts", "01", "a"),
        feature("districts", "02", "b"),
        feature("districts", "01", "moves"),
    )
    assert import_features(
        feature("departments", "01"), feature("districts", "03", "moves")
    ) == [
        ("a", "01", False, 6),
        ("b", None, True, 6),
        ("moves", None, True, 6),
    ]
