"""Tests for column renaming, unflattening, schema patching, packaging and schema validation."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tenderloom.operators.conformance import patch_schema, find_schema_violations
from tenderloom.operators.mapping import select_with_aliases, rename_by_mapping
from tenderloom.operators.nesting import unflatten_paths
from tenderloom.operators.packaging import (
    ELEMENTS_PER_WEIGHT_UNIT,
    PackageSettings,
    package_by_weight,
    materialize_documents,
)
from tenderloom.schemas import BOOLEAN, MONEY, STRING, record, records
from tenderloom.session import session_settings
from tenderloom.storage import materialize
from tests.support import collect_sorted_rows, make_string_df

ORDER = record(
    title=STRING,
    urgent=BOOLEAN,
    tags=ArrayType(STRING),
    notes=records(text=STRING),
    detail=record(
        lots=records(
            id=STRING,
            name=STRING,
            codes=ArrayType(STRING),
            items=records(id=STRING, price=MONEY),
        )
    ),
)


def documents(flat_df):
    return [
        json.loads(text)
        for (text,) in unflatten_paths(flat_df, ORDER)
        .select(F.to_json("release"))
        .collect()
    ]


def test_rename_ignores_case_and_whitespace_and_keeps_unmapped_columns(spark):
    df = make_string_df(
        spark, [" second ", "First", "extra.x"], ("b", "a", "e"), ("b", None, None)
    )
    mapping = [
        ("FIRST", "overridden"),
        ("first  ", "ocid"),
        ("Second", "ocid"),
        ("absent", "never"),
    ]
    renamed_df = rename_by_mapping(df, mapping)
    assert renamed_df.columns == ["ocid", "EXTRA.X"]
    assert collect_sorted_rows(renamed_df) == [("a", "e"), ("b", None)]


def test_aliases_are_deduplicated_and_suffixed_on_collision(spark):
    aliases = [
        ("a", "T (X)"),
        ("a", "T (X)"),
        ("b", "T (x)"),
        ("a", "U (Y)"),
        ("c", "t (X)"),
    ]
    aliased_df = select_with_aliases(
        make_string_df(spark, ["a", "b", "c"], ("1", "2", "3")), aliases
    )
    assert aliased_df.first().asDict() == {
        "T (X)": "1",
        "T (x)_2": "2",
        "U (Y)": "1",
        "t (X)_3": "3",
    }


def test_unflatten_casts_values_and_omits_empty_branches(spark):
    paths = [
        "urgent",
        "tags",
        "notes/10/text",
        "notes/2/text",
        "notes/0/text",
        "detail/lots/items/price",
        "unknown",
    ]
    flat_df = make_string_df(
        spark,
        paths,
        ("true", "a;b", "ten", "two", None, "1.005", "x"),
        (*[None] * 5, "1,5", "x"),
    )
    assert documents(flat_df) == [
        {
            "urgent": True,
            "tags": ["a", "b"],
            "notes": [{"text": "two"}, {"text": "ten"}],
            "detail": {"lots": [{"items": [{"price": 1.01}]}]},
        },
        {},
    ]


@pytest.fixture
def lot_rows(spark):
    lot_fields = ("id", "name", "codes", "items/id", "items/price")
    paths = [
        "root",
        "order",
        "title",
        *[f"detail/lots/{field}" for field in lot_fields],
    ]
    return make_string_df(
        spark,
        paths,
        ("r", "3", "late", "A", "renamed", "y", "1", "9"),
        ("r", "1", None, "B", None, None, "2", None),
        ("r", "2", "early", "A", "named", "x", "1", "5"),
        ("r", "4", None, "A", None, "x", "0", None),
        ("r", "5", None, None, "no id", "z", "7", "1"),
        ("s", "6", None, None, None, None, None, None),
        (None, "7", "no root", "C", None, None, None, None),
    )


def test_packages_respect_release_count_and_weight_limits(spark):
    element_count = (
        F.when(F.col("id") % 10 == 0, 4 * ELEMENTS_PER_WEIGHT_UNIT)
        .otherwise(1)
        .alias("elements")
    )
    releases_df = spark.range(300).select(
        "id", element_count, F.struct("id", element_count).alias("release")
    )
    settings = PackageSettings(
        "Someone", "https://example.org", date(2025, 1, 1), max_releases=5
    )
    packages = package_by_weight(releases_df, settings).collect()
    assert sorted(
        release.id for package in packages for release in package.releases
    ) == list(range(300))
    assert len({package.packageNumber for package in packages}) == len(packages)
    assert all(1 <= len(package.releases) <= 5 for package in packages)
    assert all(
        sum(release.elements > 1 for release in package.releases) <= 2
        for package in packages
    )


def test_packaging_is_independent_of_storage_layout_and_shuffle_partitions(spark):
    releases_df = spark.range(100).select(
        "id", F.lit(1).alias("elements"), F.struct("id").alias("release")
    )
    settings = PackageSettings(
        "Someone", "https://example.org", date(2025, 1, 1), max_releases=5
    )
    padded_df = materialize(
        releases_df.withColumn(
            "padding", F.expr("sequence(id * 9999, id * 9999 + 9999)")
        ),
        "padded",
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        packages_from_padded = collect_sorted_rows(
            package_by_weight(padded_df, settings), "packageNumber", "releases"
        )
    assert (
        collect_sorted_rows(
            package_by_weight(releases_df, settings), "packageNumber", "releases"
        )
        == packages_from_padded
    )


def test_package_settings_require_publisher():
    with pytest.raises(ValueError, match="publisher"):
        PackageSettings("", "https://example.org")


def test_merge_patch_adds_replaces_and_removes_keys():
    patched = patch_schema(
        {"a": {"b": 1, "c": [1]}, "d": 1}, {"a": {"b": None, "c": [2], "e": 3}}
    )
    assert patched == {"a": {"c": [2], "e": 3}, "d": 1}


def test_each_schema_violation_is_reported_with_its_path(spark):
    lot_schema = {
        "required": ["id"],
        "properties": {"share": {"minimum": 0, "maximum": 1}, "id": {"minLength": 1}},
    }
    properties = {
        "date": {"format": "date-time"},
        "url": {"format": "uri"},
        "kind": {"type": ["string", "null"], "enum": ["a", None], "pattern": "^[a-z]$"},
        "count": {"type": "integer"},
        "tags": {"minItems": 1, "items": {"type": "string"}},
        "lots": {"uniqueItems": True, "items": {"$ref": "#/definitions/Lot"}},
    }
    json_schema = {
        "required": ["kind"],
        "properties": properties,
        "definitions": {"Lot": lot_schema},
    }
    valid_doc = {
        "date": "2020-02-29T00:00:00Z",
        "url": "https://a.example/?b=c",
        "kind": "a",
        "lots": [{"id": "1"}],
    }
    lots = [{"share": 1.5}, {"id": "", "share": -1}, {"id": "1"}, {"id": "1"}]
    invalid_doc = {
        "date": "2021-02-29T00:00:00Z",
        "url": "a.example",
        "kind": "B",
        "count": "1",
        "tags": [],
        "lots": lots,
    }
    rows = (
        ("valid", json.dumps(valid_doc)),
        ("bad", json.dumps(invalid_doc)),
        ("bare", "{}"),
    )
    json_df = make_string_df(spark, ["name", "json"], *rows)
    fields_ddl = (
        "date string, url string, kind string, count string, tags array<string>"
    )
    parsed_df = json_df.withColumn(
        "document",
        F.from_json(
            "json", f"{fields_ddl}, lots array<struct<id string, share double>>"
        ),
    )
    assert collect_sorted_rows(
        find_schema_violations(parsed_df, "document", json_schema, ["name"]),
        "name",
        "path",
        "rule",
    ) == [
        ("bad", "count", "type"),
        ("bad", "date", "format"),
        ("bad", "kind", "enum"),
        ("bad", "kind", "pattern"),
        ("bad", "lots", "uniqueIds"),
        ("bad", "lots", "uniqueItems"),
        ("bad", "lots/0/id", "required"),
        ("bad", "lots/0/share", "maximum"),
        ("bad", "lots/1/id", "minLength"),
        ("bad", "lots/1/share", "minimum"),
        ("bad", "tags", "minItems"),
        ("bad", "url", "format"),
        ("bare", "kind", "required"),
    ]


def test_materialized_documents_use_zstd_compression(spark):
    materialized_df, _ = materialize_documents(
        make_string_df(spark, ["id", "text"], ("1", '{"title":"Nails"}')).coalesce(1)
    )
    (file,) = materialized_df.inputFiles()
    assert pq.read_metadata(file).row_group(0).column(1).compression == "ZSTD"
    assert collect_sorted_rows(materialized_df) == [("1", '{"title":"Nails"}')]
