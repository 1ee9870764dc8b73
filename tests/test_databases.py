"""Tests for the SQLite data source, SQL type conversions, and publishing feeds directly from databases."""

import json
import re
import sqlite3
from contextlib import closing
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan, StringEndsWith
from pyspark.sql.types import DataType

from tenderloom.cli import main
from tenderloom.schemas import DAY, MONEY, DOUBLE, STRING, LONG, record
from tenderloom.session import run_once_per_session, run_concurrently
from tenderloom.sources.cells import get_cell_parser
from tenderloom.sources.databases import scan_database
from tenderloom.sources.sqlite import FilterPushdownReader, TableReader, register_sqlite
from tests.files import write_database
from tests.support import (
    snapshot_files,
    physical_plan,
    collect_sorted_rows,
    make_string_df,
)

LINE_SCHEMA = record(rowid=LONG, code=STRING, day=DAY, amount=MONEY, share=DOUBLE)
LINES = [
    (1, "a", "2020-02-03", "10.005", 0.5),
    (2, "A", "2020-2-4", 9, "NaN"),
    (3, 7, "2020-02-30", "1e2", None),
    (4, "", None, "", "x"),
    (5, None, " 2019-12-31 10:00", None, 1),
    (6, "😀", "2021", "-0.01", 2),
    (7, "￦a", "2020-02-03", "10.01", 3),
]
FILTERS = [
    "code = 'a'",
    "code = '7'",
    "code <> ''",
    "code IS NULL",
    "NOT code <=> 'A'",
    "code > '￦'",
    "code NOT IN ('a', '')",
    "code IN ('a', NULL)",
    "code LIKE 'a%'",
    "code LIKE '%a%' AND code NOT LIKE '%A'",
    "day >= DATE'2020-02-04'",
    "day IN (DATE'2020-02-03', DATE'2019-12-31')",
    "day IS NULL",
    "amount = 10.01",
    "amount < 100 AND rowid BETWEEN 2 AND 6",
    "share > 1.5",
    "code = 'a' OR amount = 9",
]


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    """Create a database whose encoding and collation sort and compare strings differently from Spark."""
    path = tmp_path_factory.mktemp("databases") / "lines.db"
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute("PRAGMA encoding = 'UTF-16le'")
        connection.execute(
            "CREATE TABLE lines (code COLLATE NOCASE, day, amount, share)"
        )
        connection.executemany(
            "INSERT INTO lines (rowid, code, day, amount, share) VALUES (?, ?, ?, ?, ?)",
            LINES,
        )
    run_once_per_session(spark, register_sqlite)
    return str(path)


@pytest.mark.parametrize(
    "kind",
    ["long", "int", "double", "decimal(6,2)", "date", "timestamp_ntz", "boolean"],
)
def test_cell_parser_matches_spark_try_cast(spark, kind):
    values = [
        None,
        "",
        " ",
        "007",
        " -3\t",
        "+4",
        "1.5",
        "1.005",
        "-1.005",
        ".5",
        "5.",
        "1e3",
        "1_0",
        "0x10",
        "1,5",
    ]
    values += [
        "9999.995",
        "2147483648",
        "9223372036854775808",
        "-Infinity",
        "yes",
        "F",
        "2020",
        "2020-2",
        "2020-02-3",
    ]
    values += [
        "2020-02-30",
        "2020-02-03T04:05:06.5",
        "2020-02-03 04:05",
        "03-02-2020",
        "2020/02/03",
        "20200203",
    ]
    cast_rows = (
        make_string_df(spark, ["cell"], *zip(values))
        .select(F.col("cell").try_cast(kind))
        .collect()
    )
    assert dict(
        zip(values, map(get_cell_parser(DataType.fromDDL(kind)), values))
    ) == dict(zip(values, (v for (v,) in cast_rows)))


def test_filter_pushdown_matches_spark_filtering(spark, lines):
    full_scan_df = scan_database(spark, lines, "lines", LINE_SCHEMA)

    def check_pushdown(condition):
        pushdown_df = spark.read.load(
            lines, "sqlite", LINE_SCHEMA, table="lines", pushdown=True
        ).filter(condition)
        assert collect_sorted_rows(pushdown_df, "rowid") == collect_sorted_rows(
            full_scan_df.filter(condition), "rowid"
        ), condition
        return "Filter" in physical_plan(pushdown_df).replace("RuntimeFilters", "")

    residual_filters = [
        condition
        for condition, is_residual in zip(
            FILTERS, run_concurrently(spark, check_pushdown, FILTERS)
        )
        if is_residual
    ]
    assert residual_filters == [FILTERS[7], FILTERS[9], *FILTERS[-2:]]


def test_pushed_filters_are_applied_in_sqlite(lines):
    reader = FilterPushdownReader(LINE_SCHEMA, {"path": lines, "table": "lines"})
    unsupported_filter = StringEndsWith(("code",), "x")
    assert reader.pushFilters(
        [
            EqualTo(("day",), date(2020, 2, 3)),
            unsupported_filter,
            GreaterThan(("rowid",), 1),
        ]
    ) == [unsupported_filter]
    assert [
        batch["rowid"].to_pylist() for batch in reader.read(*reader.partitions())
    ] == [[7]]


def test_read_without_schema_returns_string_columns_and_supports_repeated_scans(
    spark, lines
):
    df = (
        spark.read.format("sqlite")
        .option("table", "lines")
        .load(lines.replace("lines.db", "*.db"))
    )
    assert df.dtypes == [(name, "string") for name in LINE_SCHEMA.names[1:]]
    assert collect_sorted_rows(
        df.filter("code = 'a'").union(df.filter("code = 'A'")), "amount"
    ) == [("10.005",), ("9",)]
    assert df.count() == len(LINES)


def test_large_file_is_partitioned_evenly_despite_rowid_gaps(tmp_path):
    row_ids = [-(2**63), *range(1_000), *range(10**15, 10**15 + 1_000), 2**63 - 1]
    write_database(
        tmp_path / "gaps.db", "t", ["text"], [(row_id, "x" * 100) for row_id in row_ids]
    )
    reader = TableReader(
        record(rowid=LONG),
        {"path": str(tmp_path), "table": "t", "partitionBytes": "25000"},
    )
    ids_by_partition = [
        [
            row_id
            for batch in reader.read(partition)
            for row_id in batch["rowid"].to_pylist()
        ]
        for partition in reader.partitions()
    ]
    assert (
        sum(ids_by_partition, []) == row_ids and max(map(len, ids_by_partition)) <= 250
    )


def test_small_files_are_coalesced_up_to_partition_size(tmp_path):
    def read_ids_by_partition(**options):
        reader = TableReader(
            record(rowid=LONG), {"path": str(tmp_path), "table": "t", **options}
        )
        partition_batches = map(reader.read, reader.partitions())
        return [
            [row_id for batch in batches for row_id in batch["rowid"].to_pylist()]
            for batches in partition_batches
        ]

    for row_id in range(96):
        write_database(tmp_path / f"{row_id:02}.db", "t", ["text"], [(row_id, "x")])
    assert read_ids_by_partition() == [
        list(range(start, start + 4)) for start in range(0, 96, 4)
    ]
    two_file_bytes = str(2 * (tmp_path / "00.db").stat().st_size)
    assert read_ids_by_partition(partitionBytes=two_file_bytes) == [
        [start, start + 1] for start in range(0, 96, 2)
    ]


PERMITS_CONFIG = """
source = "town.db"
output = "published"
package = { publisher = "Town", uri = "https://town.example" }
releases = { prefix = "ocds-t", code_lists = ["/tag"] }
inputs.lookups = [{ path = "town.db", columns = { row_id = "rowid" }, empty = ["description", "ref_code"] }]

[feeds.permits]
mapping = [
    { path = "tag", column = "feed.stage", value_type = "list" },
    { path = "period/durationInDays", column = "feed.days", value_type = "number" },
    { path = "milestones/0/id", column = "steps.code" },
    { path = "milestones/0/title", column = "steps.title" },
    { path = "fees/0/id", column = "fees.id" },
    { path = "visits/0/id", column = "visits.id" },
]
selector.process = "nr"
selector.sql = "SELECT nr, site, stage, duration_to_days(term) AS days FROM {permits} WHERE stage <> 'draft'"

[feeds.permits.selector.children]
plan = { key = "nr", sql = "SELECT * FROM {permits}", split = { column = "plan", lookup = "steps", separators = ",]" } }
fees = { key = "permit", sql = "SELECT permit, concat_key(kind, serial) AS id FROM {fees}" }
visits = { key = "site", parent_key = "site", sql = "SELECT site, id FROM {visits}" }
"""


def test_custom_feed_publishes_from_config_without_join_fanout(spark, tmp_path):
    """Joining the first permit's rows to its fees and visits would produce 400 billion rows."""
    permits = [
        (1, "S", "Asked", "2 Jaren", "A,B]A"),
        *[(1, "S", "Requested", None, ",C D")] * 1_000,
    ]
    permits += [
        (2, "S", "draft", None, "A"),
        (None, "T", "Asked", None, None),
        (3, None, "Other", None, None),
    ]
    lookups = [
        ("steps", "A", "Filed"),
        ("steps", "A", "Later"),
        ("/tag", "Asked", "x"),
        ("/tag", "Requested", "x"),
    ]
    tables = {
        "permits": (["nr", "site", "stage", "term", "plan"], permits),
        "fees": (
            ["permit", "kind", "serial"],
            [(1, "F", n) for n in range(20_000)] + [(3, None, 1)],
        ),
        "visits": (["site", "id"], [("S", n) for n in range(20_000)]),
        "lookups": (["list_name", "code", "title"], lookups),
    }
    for name, (columns, rows) in tables.items():
        write_database(
            tmp_path / "town.db",
            name,
            columns,
            [(row_id, *row) for row_id, row in enumerate(rows)],
        )
    (tmp_path / "settings.toml").write_text(PERMITS_CONFIG)
    initial_snapshot = snapshot_files(tmp_path)

    main(["publish-feeds", str(tmp_path / "settings.toml"), "--run-date", "2025-01-01"])
    files = (tmp_path / "published" / "feed=permits").rglob("*.json")
    releases = {
        release.pop("ocid"): release
        for file in files
        for release in json.loads(file.read_text())["releases"]
    }
    large_release = releases.pop("ocds-t-1")
    assert releases == {
        "ocds-t-3": {"id": "ocds-t-3-2025-01-01-0", "date": "2025-01-01T00:00:00Z"}
    }
    assert (large_release["tag"], large_release["period"]) == (
        ["x"],
        {"durationInDays": 730},
    )
    assert large_release["milestones"] == [
        {"id": "A", "title": "Filed"},
        {"id": "B"},
        {"id": "C D"},
    ]
    assert len(large_release["fees"]) == len(
        large_release["visits"]
    ) == 20_000 and large_release["fees"][0] == {"id": "F0"}
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/published/_quarantine/permits/run-1"), "site"
    ) == [("T",)]
    assert initial_snapshot.items() <= snapshot_files(tmp_path).items()
