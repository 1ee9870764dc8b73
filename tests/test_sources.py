"""Tests for readers, writers and stored tables."""

import json
import random
import sqlite3
from collections import Counter
from contextlib import closing
from datetime import date
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tenderloom.schemas import DAY, MONEY, STRING, LONG, MissingColumnsError, record
from tenderloom.session import session_settings
from tenderloom.sources.databases import scan_database
from tenderloom.sources.delimited import scan_csv_by_year, sink_csv_by_year
from tenderloom.sources.geojson import describe_geometries, scan_geojson
from tenderloom.sources.inputs import TableInput
from tenderloom.sources.packages import (
    scan_releases,
    sink_packages,
    find_unreadable_documents,
)
from tenderloom.sources.sqlite import OpenDatabaseError
from tenderloom.sources.stored import StoredTable
from tenderloom.sources.tables import read_table
from tenderloom.sources.workbooks import next_column, scan_workbooks
from tenderloom.storage import exists, materialize, scratch_scope, get_checkpoint_dir
from tests.files import make_text_row, write_database, write_workbook
from tests.support import (
    snapshot_files,
    physical_plan,
    collect_sorted_rows,
    make_string_df,
)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng, tokens = random.Random(2), [*',"\\\n\r\t #;a0é😀﻿ \0', "\r\n", '""', "null"]
    texts = [
        None,
        "",
        *tokens,
        *["".join(rng.choices(tokens, k=4)) for _ in range(400)],
        "x" * 100_000,
    ]
    df = make_string_df(
        spark, ["a/b", "c.d (e)"], *zip(texts, reversed(texts)), ("", ""), (None, "x")
    )
    dated_df = df.withColumn("pub_year", F.when(F.length("a/b") > 3, 2020))
    sink_csv_by_year(dated_df, str(tmp_path))
    assert {directory.name for directory in tmp_path.glob("pub_year=*")} == {
        "pub_year=2020",
        "pub_year=undated",
    }
    assert collect_sorted_rows(
        scan_csv_by_year(spark, str(tmp_path), dated_df.schema)
    ) == collect_sorted_rows(dated_df)


def test_csv_input_renames_and_casts_columns_and_assigns_row_ids_in_file_order(
    spark, tmp_path
):
    (tmp_path / "b.csv").write_bytes(b"heat,District,time_period\r\n3,03,2025_04\r\n")
    (tmp_path / "a.csv").write_bytes(
        b"heat,District,time_period\r\n1.5,01,2025_04\r\nn/a,02,\r\n"
    )
    readings_df = TableInput(
        f"{tmp_path}/*.csv", columns={"region_code": "District"}
    ).read(spark, "indicator_readings")
    assert collect_sorted_rows(
        readings_df, "row_id", "region_code", "time_period", "heat"
    ) == [
        (0, "01", "2025_04", 1.5),
        (1, "02", None, None),
        (2, "03", "2025_04", 3.0),
    ]


def test_read_table_raises_on_missing_schema_column(spark, tmp_path):
    make_string_df(spark, ["row_id", "target_path"], ("1", "id")).write.parquet(
        f"{tmp_path}/column_mappings.parquet"
    )
    with pytest.raises(MissingColumnsError, match="source_header"):
        read_table(spark, str(tmp_path), "column_mappings")


def test_scan_workbooks_reads_cells_as_strings_with_source_file_and_row(
    spark, tmp_path
):
    shared_strings = (
        "<si><r><t>00</t></r><r><t>7_x000D_ </t></r><rPh><t>hint</t></rPh></si>"
    )
    styles = '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yy"/></numFmts>'
    styles += '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/></cellXfs>'
    typed_row = (
        '<row r="5"><c r="A5" t="s"><v>0</v></c><c r="C5" s="1"><v>43864</v></c></row>'
    )
    formula_row = '<row r="9"><c r="B9" s="0"><f>25/2</f><v>12.5</v></c><c r="C9" t="e"><v>#N/A</v></c></row>'
    write_workbook(
        tmp_path / "a b.xlsx",
        [make_text_row(["Id", "Sum", "Day"]), typed_row, "<row/>", formula_row],
        shared_strings,
        styles,
    )
    write_workbook(
        tmp_path / "b.xlsx",
        [
            make_text_row(["DAY ", "other", "id", "sum"]),
            make_text_row(["<é>", "x", None, " 1"]),
        ],
    )
    df = scan_workbooks(spark, str(tmp_path), "Data")
    assert df.columns == ["source_file", "source_row", "Id", "Sum", "Day"]
    assert collect_sorted_rows(df) == [
        ("a b.xlsx", 5, "007\r ", None, "03-02-2020"),
        ("a b.xlsx", 9, None, "12.5", None),
        ("b.xlsx", 2, None, " 1", "<é>"),
    ]
    with pytest.raises(PythonException, match="lacks required columns: other"):
        scan_workbooks(spark, str(tmp_path), "Data", ["other"]).collect()


def test_scan_workbooks_distinguishes_same_filename_in_different_directories(
    spark, tmp_path
):
    for year in ("2021", "2022"):
        (tmp_path / year).mkdir()
        write_workbook(
            tmp_path / year / "export.xlsx",
            [make_text_row(["Year"]), make_text_row([year])],
        )
    all_rows = [("2021/export.xlsx", 2, "2021"), ("2022/export.xlsx", 2, "2022")]
    for path, expected in {
        "": all_rows,
        "/*/*.xlsx": all_rows,
        "/2021/export.xlsx": [("export.xlsx", 2, "2021")],
    }.items():
        assert (
            collect_sorted_rows(
                scan_workbooks(spark, f"{tmp_path}{path}", "Data", ["Year"])
            )
            == expected
        )


def test_column_letters_roll_over():
    assert list(map(next_column, ["", "A", "Z", "AZ", "ZZ"])) == [
        "A",
        "B",
        "AA",
        "BA",
        "AAA",
    ]


LINE_SCHEMA = record(row_id=LONG, number=STRING, day=DAY, amount=MONEY)
LINE_COLUMNS = {"row_id": "rowid", "number": "Order #", "day": "Created On"}


@pytest.fixture
def databases(tmp_path):
    db_dir, columns = tmp_path / "the files", ["Order #", "Created On", "amount"]
    db_dir.mkdir()
    edge_cases = [
        (-5, "0012E345", "2020-02-03", "9999999999999999.99"),
        (2**63 - 1, "", None, 1.5),
        (7, None, "?", ""),
    ]
    write_database(db_dir / "odd.db", "Order Lines", columns, edge_cases)
    write_database(
        db_dir / "long.db",
        "Order Lines",
        columns,
        [(n**3, " é", None, None) for n in range(10, 60)],
    )
    write_database(db_dir / "empty.db", "Order Lines", columns, [])
    return db_dir


def test_scan_database_reads_sparse_rowids_exactly_once_without_modifying_files(
    spark, databases, as_if_large
):
    files_before = snapshot_files(databases)
    assert collect_sorted_rows(
        scan_database(spark, str(databases), "Order Lines", LINE_SCHEMA, LINE_COLUMNS)
    ) == [
        (-5, "0012E345", date(2020, 2, 3), Decimal("9999999999999999.99")),
        (7, None, None, None),
        *[(n**3, " é", None, None) for n in range(10, 60)],
        (2**63 - 1, "", None, Decimal("1.50")),
    ]
    assert snapshot_files(databases) == files_before


def test_scan_database_reports_cast_failures(spark, databases, tmp_path):
    scan_database(
        spark,
        str(databases),
        "Order Lines",
        LINE_SCHEMA,
        LINE_COLUMNS,
        str(tmp_path / "report"),
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_rows(report_df, "row_id", "day", "failed_columns") == [
        ("7", "?", ["day"])
    ]


def test_scan_database_rejects_uncheckpointed_wal(spark, databases):
    with closing(
        sqlite3.connect(databases / "odd.db", isolation_level=None)
    ) as connection:
        connection.execute("PRAGMA journal_mode = WAL")
        connection.execute('DELETE FROM "Order Lines"')
        for path in (databases, databases / "*.db"):
            with pytest.raises(OpenDatabaseError, match="odd.db-wal"):
                scan_database(
                    spark, str(path), "Order Lines", LINE_SCHEMA, LINE_COLUMNS
                )


def test_scan_database_on_remote_filesystem_matches_local(spark, databases):
    local_rows = collect_sorted_rows(
        scan_database(spark, str(databases), "Order Lines", LINE_SCHEMA, LINE_COLUMNS)
    )
    with session_settings(
        spark, {"fs.viewfs.mounttable.store.link./data": databases.parent.as_uri()}
    ):
        remote_path = f"viewfs://store/data/{databases.name}"
        assert (
            collect_sorted_rows(
                scan_database(
                    spark, remote_path, "Order Lines", LINE_SCHEMA, LINE_COLUMNS
                )
            )
            == local_rows
        )
        with pytest.raises(PythonException, match="lacks the table Orders"):
            scan_database(spark, remote_path, "Orders", LINE_SCHEMA).collect()


@pytest.mark.parametrize(
    ("table", "lacking"),
    [("Orders", "the table Orders"), ("Order Lines", "row_id, number, day")],
)
def test_scan_database_raises_on_missing_table_or_column(
    spark, databases, table, lacking
):
    with pytest.raises(MissingColumnsError, match=lacking):
        scan_database(spark, str(databases), table, LINE_SCHEMA)


def test_geojson_supports_mixed_geometry_types_in_one_document(spark, tmp_path):
    ring = [[-71.123456789012345, 0], [2, 0], [2, 3e0], [-71.123456789012345, 0]]
    shapes = [
        ("Polygon", [ring, ring]),
        ("MultiPolygon", [[ring], [ring]]),
        ("Point", [1, 2]),
        ("Polygon", [ring[:3]]),
    ]
    geometries = [
        {"type": geometry_type, "coordinates": coordinates}
        for geometry_type, coordinates in shapes
    ] + [None]
    features = [
        {"id": n, "properties": {"code": "01", "nr": n}, "geometry": g}
        for n, g in enumerate(geometries)
    ]
    (tmp_path / "layer.geojson").write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=2)
    )
    features_df = scan_geojson(spark, str(tmp_path)).select(
        "feature_id", "props.code", "props.nr", "geometry_json"
    )
    bounds = (-71.123456789012345, 0.0, 2.0, 3.0)
    assert collect_sorted_rows(describe_geometries(features_df)) == [
        ("0", "01", "0", "Polygon", True, 1, 2, 8, *bounds),
        ("1", "01", "1", "MultiPolygon", True, 2, 2, 8, *bounds),
        ("2", "01", "2", "Point", False, *[None] * 7),
        ("3", "01", "3", "Polygon", False, *[None] * 7),
        ("4", "01", "4", None, False, *[None] * 7),
    ]


def test_malformed_packages_are_reported_and_yield_no_releases(spark, tmp_path):
    valid_json = '{\n"publishedDate": "today",\n"releases": [{"id": "a", "amount": 9999999999999999.99}, {}, {}]}'
    # Synthetic test documents; all but the first two are intentionally malformed.
    documents = {
        "whole": valid_json,
        "empty": '{"releases": []}',
        "cut": valid_json[:-6],
        "other": '{"a": 1}',
        "text": "oops",
    }
    for name, text in documents.items():
        (tmp_path / f"{name}.json").write_text(text)
    schema = record(id=STRING, amount=MONEY)
    assert collect_sorted_rows(
        scan_releases(spark, str(tmp_path), schema), "release.*", "publishedDate"
    ) == [
        (None, None, "today"),
        (None, None, "today"),
        ("a", Decimal("9999999999999999.99"), "today"),
    ]
    unreadable_files = collect_sorted_rows(
        find_unreadable_documents(spark, str(tmp_path), schema)
    )
    assert [file.rsplit("/", 1)[1] for (file,) in unreadable_files] == [
        "cut.json",
        "other.json",
        "text.json",
    ]


def test_upsert_matches_null_keys_and_handles_shuffle_partition_change(spark, tmp_path):
    def upsert_and_read(*rows):
        updates_df = make_string_df(spark, ["key", "part", "value"], *rows)
        table = StoredTable(
            spark, str(tmp_path / "table"), updates_df.schema, ["key", "part"]
        )
        table.upsert(updates_df)
        return collect_sorted_rows(table.read())

    keys = [f"{n}000" for n in range(10)]
    assert upsert_and_read() == []
    upsert_and_read((None, "p", "kept"), *[(key, None, "old") for key in keys])
    updated_rows = [(key, None, "new") for key in keys]
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert upsert_and_read(*updated_rows) == [(None, "p", "kept"), *updated_rows]


def test_upsert_is_append_only_and_atomic(spark, tmp_path):
    def make_batch(step, value):
        return spark.range(0, 20_000, step).withColumn("value", value)

    table = StoredTable(
        spark, str(tmp_path), make_batch(1, F.lit("old")).schema, ["id"]
    )
    table.upsert(make_batch(1, F.lit("old")))
    base_files = snapshot_files(tmp_path)
    table.upsert(make_batch(10, F.lit("new")))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            make_batch(
                1,
                F.when(F.col("id") < 19_999, "lost").otherwise(
                    F.raise_error("stopped")
                ),
            )
        )
    assert base_files.items() < snapshot_files(tmp_path).items()
    assert collect_sorted_rows(table.read().groupBy("value").count()) == [
        ("new", 2_000),
        ("old", 18_000),
    ]

    assert len(table.compact()) == 3
    compacted_df = StoredTable.open(spark, str(tmp_path)).read()
    assert "Exchange" not in physical_plan(compacted_df)
    assert collect_sorted_rows(compacted_df.groupBy("value").count()) == [
        ("new", 2_000),
        ("old", 18_000),
    ]


def test_sink_packages_partitions_by_package_number_range(spark, tmp_path):
    packages_df = spark.range(1).select(
        F.explode(F.lit([0, 999, 1_000, 2_003_000])).alias("packageNumber")
    )
    sink_packages(packages_df.withColumn("year", F.lit("2020")), str(tmp_path), "year")
    file_counts = Counter(
        str(file.parent.relative_to(tmp_path / "year=2020"))
        for file in tmp_path.rglob("*.json")
    )
    assert file_counts == {
        "million=0/thousand=0": 2,
        "million=0/thousand=1": 1,
        "million=2/thousand=3": 1,
    }


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        get_checkpoint_dir(spark) in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    existing_files = materialize(spark.range(1), "before").inputFiles()
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(1), "within").inputFiles()
    assert exists(spark, existing_files[0]) and not exists(spark, scoped_files[0])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
