"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tenderloom.plans.indicators.risk import INDICATORS
from tenderloom.session import ROWS_PER_TASK_SETTING, session_settings
from tenderloom.sources.tables import TABLE_SCHEMAS

LARGE_INPUT_SETTINGS = {
    ROWS_PER_TASK_SETTING: "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
"""Forces small inputs through the large-input code paths: salted joins, split groups and no automatic broadcasts."""


def make_arrow_table(name: str, rows: Iterable[Mapping[str, object]]) -> pa.Table:
    """Build an Arrow table with the named table's full schema. Rows may omit columns and are numbered sequentially."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    if name == "indicator_readings":
        schema = pa.schema(
            [*schema, *[(slug, pa.float64()) for slug in (*INDICATORS, "gusts")]]
        )
    numbered_rows = [
        {
            "row_id": row_number,
            "source_file": "export.xlsx",
            "source_row": row_number + 1,
            **row,
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def make_df(spark: SparkSession, name: str, *rows: Mapping[str, object]) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    table = make_arrow_table(name, rows)
    return spark.createDataFrame(
        table, None if name == "indicator_readings" else TABLE_SCHEMAS[name]
    )


def make_string_df(
    spark: SparkSession, columns: Sequence[str], *rows: Sequence[str | None]
) -> DataFrame:
    """Build a DataFrame of string columns."""
    arrays = [
        pa.array([row[index] for row in rows], pa.string())
        for index in range(len(columns))
    ]
    return spark.createDataFrame(pa.table(arrays, list(columns)))


def snapshot_files(directory: Path) -> dict[Path, bytes]:
    """Read every file under a directory, so a test can later assert that nothing changed."""
    return {file: file.read_bytes() for file in directory.rglob("*") if file.is_file()}


def write_tables(data_dir: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write every table to a data directory as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return pa.table(connection.sql(sql))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan, including the details of each node."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_plan_nodes(df: DataFrame) -> list:
    """Execute the DataFrame with adaptive query execution disabled and return all physical plan nodes."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    nodes = [replanned_df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return nodes


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""
    metrics = [
        node.metrics().get("shuffleRecordsWritten") for node in collect_plan_nodes(df)
    ]
    return sum(metric.get().value() for metric in metrics if metric.isDefined())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _sort_key(row: Sequence[object]) -> list[tuple]:
    return [
        (value is not None, str(value) if isinstance(value, list | dict) else value)
        for value in row
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, scalar types and rows as the SQL result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_item.type)
            or actual_item.type == expected_item.type
        ), f"{actual_item} is {expected_item.type} in SQL"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"

    for actual_item, expected_item in zip(
        _rows_only_in(actual, expected), _rows_only_in(expected, actual), strict=True
    ):
        mismatches = {
            name: (actual_item[name], expected_item[name])
            for name in actual_item
            if not _values_equal(actual_item[name], expected_item[name])
        }
        assert not mismatches, f"{mismatches} in {actual_item}"


def _rows_only_in(table: pa.Table, other: pa.Table) -> list[dict]:
    """Return rows with no exact match in ``other``, sorted by float columns last so rounding does not reorder them."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    order_by = ", ".join(f'"{field.name}"' for field in sort_fields)
    with duckdb.connect() as connection:
        connection.register("these", table).register("those", other)
        return pa.table(
            connection.sql(
                f"FROM (FROM these EXCEPT ALL FROM those) ORDER BY {order_by}"
            )
        ).to_pylist()
