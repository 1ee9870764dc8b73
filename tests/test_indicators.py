"""Tests for the indicator catalog, readings store and risk scores, using hand-calculated expected values."""

import json
from pathlib import Path

import pytest

from tenderloom.cli import main
from tenderloom.operators.topsis import Criterion, add_topsis_scores
from tenderloom.plans.indicators import catalog, queries
from tenderloom.plans.indicators.profiles import department_profiles
from tenderloom.plans.indicators.readings import RevisionStore, import_values
from tenderloom.plans.indicators.risk import FACTORS, INDICATORS
from tenderloom.settings import load_import_job
from tenderloom.sources.stored import StoredTable
from tests.support import (
    snapshot_files,
    make_df,
    collect_sorted_rows,
    make_string_df,
    write_tables,
)


def entry(slug, title, parent_title=None, visible="y"):
    return {
        "slug": slug,
        "title": title,
        "parent_title": parent_title,
        "visible_on_platform": visible,
    }


def reading(region_code, period, **values):
    return {"region_code": region_code, "time_period": period, **values}


COUNTRY_TABLES = {
    "indicator_catalog": [
        entry("heat", "Heat"),
        entry("rainfall", "Rain"),
        entry("gusts", "Wind", visible="n"),
    ],
    "boundary_features": [
        *[{"layer": "departments", "props": {"dept_code": code}} for code in "12"],
        *[
            {
                "layer": "districts",
                "props": {"dept_code": code, "district_code": f"{code}a"},
            }
            for code in "112"
        ],
    ],
    "indicator_readings": [
        reading("1a", "2025_12", heat=1.0, rainfall=5.0, gusts=9.0),
        reading("1a", "2026_03", heat=4.0),
        reading("1a", "2025_12", heat=2.0, rainfall=float("nan")),
        reading("9z", "2025_12", heat=1.0),
        reading("1a", "2025_13", heat=1.0),
    ],
}


@pytest.fixture(scope="module")
def country(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("country"), **COUNTRY_TABLES)


def test_indicator_tree_handles_duplicate_titles_unknown_parents_and_cycles(spark):
    entries = [
        entry("b", "Top"),
        entry("a", "Top", ""),
        entry("c", "Mid", "Top"),
        entry("d", "Low", "Mid"),
    ]
    entries += [
        entry("lost", "Lost", "top"),
        entry("x", "X", "Y"),
        entry("y", "Y", "X"),
    ]
    assert collect_sorted_rows(
        catalog.indicator_tree(make_df(spark, "indicator_catalog", *entries))
    ) == [
        ("a", None, 0, "a", "a", False),
        ("b", None, 0, "b", "b", True),
        ("c", "a", 1, "a", "a/c", False),
        ("d", "c", 2, "a", "a/c/d", True),
        ("lost", None, None, None, None, True),
        ("x", "y", None, None, None, False),
        ("y", "x", None, None, None, False),
    ]


def test_indicator_tree_traverses_linear_hierarchy_to_full_depth(spark):
    entries = [entry(f"s{n}", f"t{n}", f"t{n - 1}" if n else None) for n in range(4)]
    tree_df = catalog.indicator_tree(make_df(spark, "indicator_catalog", *entries))
    assert collect_sorted_rows(tree_df, "depth") == [(0,), (1,), (2,), (3,)]


def test_catalog_reimport_updates_existing_entries(spark, tmp_path):
    entries = [
        entry("top", "Top", visible="n"),
        entry("kept", "Kept", "Top"),
        entry("score", "Old", "Kept", None),
    ]
    catalog.import_catalog(
        make_df(spark, "indicator_catalog", *entries), str(tmp_path), ["score"]
    )
    entries[2]["title"] = "New"
    stored_df = catalog.import_catalog(
        make_df(spark, "indicator_catalog", *entries), str(tmp_path), ["score"]
    )
    assert collect_sorted_rows(
        stored_df, "slug", "title", "parent_slug", "visible"
    ) == [
        ("kept", "Kept", None, True),
        ("score", "New", "kept", False),
    ]


def test_import_preserves_values_missing_from_correction_and_rejects_invalid_rows(
    spark, country, tmp_path
):
    stored_df = queries.import_indicator_values(spark, country, str(tmp_path))
    assert collect_sorted_rows(stored_df, "time_period", "slug", "reading") == [
        ("2025_12", "heat", 2.0),
        ("2025_12", "rainfall", 5.0),
        ("2026_03", "heat", 4.0),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_readings/run-1")
    assert collect_sorted_rows(rejected_df, "row_id", "reason") == [
        (4, "unknown_region"),
        (5, "bad_period"),
    ]


def test_batch_replay_does_not_revert_corrections_or_rewrite_other_partitions(
    spark, country, tmp_path
):
    readings_df, rules = queries.read_readings(spark, country)
    store = RevisionStore(spark, str(tmp_path), rules)
    store.load(readings_df.filter("row_id != 1"))
    initial_files = snapshot_files(tmp_path / "deliveries")
    for _ in range(2):
        store.load(readings_df.filter("row_id = 1"))
    assert collect_sorted_rows(store.read().drop("region_code")) == [
        ("2025_12", "heat", 2.0, 1.0, 3, 2, True),
        ("2025_12", "rainfall", 5.0, 5.0, 1, 1, False),
        ("2026_03", "heat", 4.0, 4.0, 2, 1, False),
    ]
    assert initial_files.items() < snapshot_files(tmp_path / "deliveries").items()
    assert len(list(tmp_path.glob("deliveries/*/rows/by_time_period=2026_03"))) == 1
    rejected_df = spark.read.parquet(f"{tmp_path}/rejected_readings/run-1")
    assert collect_sorted_rows(rejected_df, "row_id", "reason") == [
        (4, "unknown_region"),
        (5, "bad_period"),
    ]


def test_load_scans_only_affected_partitions_and_read_skips_deliveries(
    spark, country, tmp_path
):
    readings_df, rules = queries.read_readings(spark, country)
    store = RevisionStore(spark, str(tmp_path), rules)
    store.load(readings_df.filter("row_id = 5"))
    assert collect_sorted_rows(store.read()) == []
    store.load(readings_df.filter("row_id != 3"))
    assert (
        other_month_files := list(
            tmp_path.glob("deliveries/*/rows/by_time_period=2026_03/*.parquet")
        )
    )
    for file in other_month_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"damaged")
    store.load(readings_df.filter("row_id = 3"))
    assert collect_sorted_rows(
        store.read(), "time_period", "slug", "reading", "deliveries"
    ) == [
        ("2025_12", "heat", 2.0, 2),
        ("2025_12", "rainfall", 5.0, 1),
        ("2026_03", "heat", 4.0, 1),
    ]


def test_single_value_correction_preserves_rest_of_partition(spark, country, tmp_path):
    readings_df, rules = queries.read_readings(spark, country)
    import_values(readings_df, rules, str(tmp_path))
    correction_df = make_df(
        spark, "indicator_readings", reading("1a", "2025_12", heat=7.0)
    )
    assert collect_sorted_rows(
        import_values(correction_df, rules, str(tmp_path)),
        "time_period",
        "slug",
        "reading",
    ) == [
        ("2025_12", "heat", 7.0),
        ("2025_12", "rainfall", 5.0),
        ("2026_03", "heat", 4.0),
    ]


def test_drill_down_filters_by_month_and_department(spark, country):
    result_df = queries.drill_down(spark, country, period="2025_12", department="1")
    assert collect_sorted_rows(
        result_df, "district_code", "time_period", "heat", "seniors"
    ) == [("1a", "2025_12", 2.0, None)]


def test_series_includes_missing_months_across_year_boundary(spark, country):
    assert collect_sorted_rows(
        queries.indicator_series(spark, country)
        .filter("slug = 'heat'")
        .drop("region_code", "slug")
    ) == [
        ("2025_12", 2.0, None, None),
        ("2026_01", None, 2.0, None),
        ("2026_02", None, None, None),
        ("2026_03", 4.0, None, None),
    ]


@pytest.mark.parametrize("unit", [1, 1e-200, 1e200])
def test_topsis_matches_hand_calculated_scores_at_any_scale(spark, unit):
    rows = [
        ("a", "1", "3", "0"),
        ("b", "1", "4", "1"),
        ("c", "1", "99", None),
        ("d", "2", "0", "7"),
    ]
    raw_df = make_string_df(spark, ["name", "month", "heat", "rain"], *rows)
    typed_df = raw_df.withColumns(
        {"heat": raw_df.heat.cast("double") * unit, "rain": raw_df.rain.cast("double")}
    )
    scored_df = add_topsis_scores(
        typed_df,
        "month",
        {"score": [Criterion("heat"), Criterion("rain", higher_is_riskier=False)]},
    )
    assert dict(collect_sorted_rows(scored_df, "name", "score")) == pytest.approx(
        {"a": 1 / 1.2, "b": 0.2 / 1.2, "c": None, "d": 0.5}
    )


def test_risk_map_writes_feature_collection_per_department_and_keeps_unscored_districts(
    spark, tmp_path
):
    ring = [[0, 0], [0.5, 0], [1, 0], [1, 2], [0, 0]]
    geometries = {
        "01a": json.dumps({"type": "Polygon", "coordinates": [ring]}),
        "01b": "{",
        "99z": None,
    }
    features = [{"layer": "departments", "props": {"dept_code": "01"}}] + [
        {
            "layer": "districts",
            "props": {"dept_code": code[:2], "district_code": code},
            "geometry_json": geometry,
        }
        for code, geometry in geometries.items()
    ]
    baseline = dict.fromkeys(INDICATORS, 1.0)
    data_dir = write_tables(
        tmp_path / "data",
        boundary_features=features,
        indicator_catalog=[entry(slug, slug) for slug in INDICATORS],
        indicator_readings=[
            reading("01a", "2025_12", **baseline | {"heat": 2.0}),
            reading("01b", "2025_12", **baseline),
        ],
        lookups=[
            {
                "list_name": "risk_label",
                "code": "5",
                "ref_code": "es",
                "title": "Muy alto",
            }
        ],
    )
    assert collect_sorted_rows(
        queries.export_risk_map(spark, data_dir, str(tmp_path / "map"), "2025_12", "es")
    ) == [
        ("01a", "01", None, "2025_12", 1.0, 5, "Muy alto", 1, 1, 4, 0, 0, 1, 2),
        ("01b", "01", None, "2025_12", 0.0, 1, None, 0, 0, 0, *[None] * 4),
        ("99z", None, None, "2025_12", None, None, None, 0, 0, 0, *[None] * 4),
    ]
    department, orphans = (
        json.loads(file.read_text())
        for file in sorted((tmp_path / "map").rglob("*.json"))
    )
    assert (department["type"], len(department["features"])) == ("FeatureCollection", 2)
    assert orphans["features"][0]["geometry"] is None


def test_catalog_reimport_removes_newly_hidden_indicator(spark, tmp_path):
    def import_entries(*entries):
        return collect_sorted_rows(
            catalog.import_catalog(
                make_df(spark, "indicator_catalog", *entries), str(tmp_path)
            ),
            "slug",
        )

    assert import_entries(entry("heat", "Heat"), entry("funding", "Funding")) == [
        ("funding",),
        ("heat",),
    ]
    assert import_entries(entry("funding", "Funding", visible="n")) == [("heat",)]
    assert import_entries(entry("funding", "Funding")) == [("funding",), ("heat",)]


def test_profiles_use_configured_month_and_district_types_and_prune_other_partitions(
    spark, tmp_path
):
    def make_feature(layer, dept_code, district_code=None):
        return {
            "layer": layer,
            "props": {"dept_code": dept_code, "district_code": district_code},
        }

    def make_risk_reading(region_code, period, level):
        criteria = [
            criterion
            for factor_criteria in FACTORS.values()
            for criterion in factor_criteria
        ]
        return reading(
            region_code,
            period,
            **{c.name: level if c.higher_is_riskier else 1 - level for c in criteria},
        )

    features = [make_feature("departments", code) for code in "1234"]
    features += [
        make_feature("districts", "1", "a"),
        make_feature("towns", "1", "b"),
        make_feature("towns", "1", "c"),
    ]
    features += [
        make_feature("districts", "2", "d"),
        make_feature("towns", "3", "e"),
        make_feature("districts", "4", "f"),
    ]
    risk_levels = {"a": 0.0, "b": 0.75, "c": 0.75, "d": 0.5, "e": 0.25, "orphan": 1.0}
    readings = [
        make_risk_reading(region, "2025_06", level)
        for region, level in risk_levels.items()
    ] + [make_risk_reading("f", "2026_03", 1.0)]
    tables = {
        "indicator_catalog": [entry(slug, slug) for slug in INDICATORS],
        "indicator_readings": readings,
    }
    data_dir = write_tables(
        tmp_path / "data",
        boundary_features=[*features, make_feature("towns", "9", "orphan")],
        **tables,
    )

    settings_toml = (
        Path(queries.DEPLOYMENT_SETTINGS_PATH).read_text().replace("2026_03", "2025_06")
    )
    towns_layer_toml = (
        settings_toml[settings_toml.rindex("[[layers]]") :]
        .replace("districts", "towns")
        .replace("SUB DISTRICT", "TOWN")
    )
    (settings_path := tmp_path / "own.toml").write_text(
        settings_toml.replace('["SUB DISTRICT"]', '["SUB DISTRICT", "TOWN"]')
        + towns_layer_toml
    )
    job = load_import_job(str(settings_path))
    queries.department_risk_profiles(
        spark, data_dir, job.output, settings_file=str(settings_path)
    )
    values_table = StoredTable.open(spark, f"{job.folder_of('wildfire')}/values")
    values_table.upsert(values_table.read().filter("slug = 'heat'"))
    other_month_df = department_profiles(spark, job, "wildfire", "2026_03")
    assert collect_sorted_rows(
        other_month_df.dropna(subset="risk_rank"), "dept_code", "time_period"
    ) == [("4", "2026_03")]

    # Corrupt the other month's partition in both batches, so the job fails unless it prunes that partition.
    assert (
        len(
            [
                file.write_text("damaged")
                for file in tmp_path.rglob("by_time_period=2026_03/*.parquet")
            ]
        )
        == 2
    )
    main(
        [
            "risk-profiles",
            str(settings_path),
            "wildfire",
            "--output",
            f"{tmp_path}/profiles",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/profiles").drop("dept_name", *FACTORS)
    ) == [
        ("1", "2025_06", 3, 3, pytest.approx(0.5), 1, "b"),
        ("2", "2025_06", 1, 1, pytest.approx(0.5), 1, "d"),
        ("3", "2025_06", 1, 1, pytest.approx(0.25), 3, "e"),
        ("4", "2025_06", 1, 0, None, None, None),
    ]
