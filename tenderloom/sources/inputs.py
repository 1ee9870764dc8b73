"""Read job inputs from any supported file format."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderloom.functions.text import column
from tenderloom.operators.joins import union_by_name
from tenderloom.operators.ordered import add_row_ordinal
from tenderloom.schemas import STRING, record, require_columns, get_type_at_path
from tenderloom.session import run_concurrently
from tenderloom.sources.databases import DatabaseTable, scan_database
from tenderloom.sources.delimited import read_csv_headers, scan_csv, with_file_position
from tenderloom.sources.tables import EXTRA_COLUMN_TYPES, TABLE_SCHEMAS, read_table
from tenderloom.sources.workbooks import scan_workbooks
from tenderloom.storage import exists, materialize

DATABASE_SUFFIXES = (".db", ".sqlite", ".sqlite3")

_ROW_COLUMN = "_row"


@dataclass(frozen=True)
class TableInput:
    """The source configuration for one table.

    The extension of ``path`` determines the format: ``.csv``, ``.xlsx``, a database suffix, or otherwise Parquet.
    Globs are allowed. ``table`` is the database table or worksheet. ``columns`` maps column names to source names
    where they differ. Columns missing from the source are set in ``constants``, or listed in ``empty`` to be null.
    Files without a ``row_id`` are assigned one in file order. For CSV, ``line_end`` is auto-detected unless set.
    """

    path: str
    table: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    constants: Mapping[str, object] = field(default_factory=dict)
    empty: Sequence[str] = ()
    line_end: str | None = None

    @property
    def is_database(self) -> bool:
        """Whether the input is a SQLite table."""
        return self.path.endswith(DATABASE_SUFFIXES)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the input as the table ``name``, raising an error if a declared column is missing."""
        schema = _get_declared_schema(name)
        if self.is_database:
            read_schema = StructType([f for f in schema if f.name not in self._added()])
            df = scan_database(
                spark, self.path, self.table or name, read_schema, self.columns
            )
        else:
            df = self._scan_files(spark, name).withColumnsRenamed(
                {old: new for new, old in self.columns.items()}
            )
        df = require_columns(
            df.withColumns(self._added()), schema.names, f"Table {name} at {self.path}"
        )
        return _typed(df, schema)

    def open(
        self,
        spark: SparkSession,
        name: str,
        required_cols: Collection[str] | None = None,
        *,
        pushdown: bool = False,
    ) -> DataFrame:
        """Like :meth:`read`, but scan a database without materializing it, and expose whichever columns it has.

        Undeclared columns are strings. If ``required_cols`` is given, other columns are null instead of being fetched.
        With ``pushdown``, filters are pushed down to the database and the DataFrame can be scanned only once.
        """
        if not self.is_database:
            return self.read(spark, name)
        schema = _get_declared_schema(name)
        column_mapping = {_ROW_COLUMN: "rowid", **self.columns}
        table = DatabaseTable(spark, self.path, self.table or name, column_mapping)
        mapped_cols = self.columns.values()
        unmapped_cols = [
            c
            for c in table.stored_names()
            if c.lower() not in map(str.lower, [*mapped_cols, *self.columns])
        ]
        types = {
            c: get_type_at_path(schema, c.lower()) or STRING
            for c in [*unmapped_cols, *self.columns]
        }
        read_types = {
            c: dtype
            for c, dtype in types.items()
            if required_cols is None or c in required_cols
        }
        df = table.open(
            record(**read_types or {_ROW_COLUMN: STRING}), pushdown=pushdown
        )
        projection = [
            column(c) if c in read_types else F.lit(None).cast(dtype).alias(c)
            for c, dtype in types.items()
        ]
        return _typed(df.select(*projection).withColumns(self._added()), schema)

    def _added(self) -> dict[str, Column]:
        return {
            name: F.lit(value)
            for name, value in {**self.constants, **dict.fromkeys(self.empty)}.items()
        }

    def _scan_files(self, spark: SparkSession, name: str) -> DataFrame:
        declared_cols = _get_declared_schema(name).names
        if self.path.endswith(".xlsx"):
            df, position_cols = scan_workbooks(spark, self.path, self.table), [
                "source_file",
                "source_row",
            ]
        elif self.path.endswith(".csv"):
            declared_headers = {self.columns.get(c, c) for c in declared_cols}
            extra_type = EXTRA_COLUMN_TYPES.get(name, STRING)
            types = {
                header: STRING if header in declared_headers else extra_type
                for header in read_csv_headers(spark, self.path)
            }
            csv_df = scan_csv(spark, self.path, record(**types), self.line_end)
            df, position_cols = with_file_position(csv_df), ["file", "line"]
        else:
            return spark.read.parquet(self.path)
        if (
            "row_id" in declared_cols
            and self.columns.get("row_id", "row_id") not in df.columns
        ):
            df = add_row_ordinal(materialize(df, name), [], position_cols, "row_id")
        return df.drop(*[c for c in position_cols if c not in declared_cols])


@dataclass(frozen=True)
class TableSource:
    """A set of tables, read by default from ``<path>/<name>.parquet`` or from same-named tables in a database.

    ``inputs`` overrides individual tables, each with one or more inputs that are unioned.
    """

    path: str
    inputs: Mapping[str, Sequence[TableInput]] = field(default_factory=dict)

    def read(self, spark: SparkSession, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read the named tables, raising an error if a table or column is missing."""

        def load_table(name: str) -> DataFrame:
            if name in self.inputs or self.in_database(name):
                return union_by_name(
                    table_input.read(spark, name) for table_input in self._parts(name)
                )
            return read_table(spark, self.path, name)

        return dict(zip(names, run_concurrently(spark, load_table, names)))

    def open(
        self,
        spark: SparkSession,
        name: str,
        required_cols: Collection[str] | None = None,
        *,
        pushdown: bool = False,
    ) -> DataFrame:
        """Open a declared or undeclared table with :meth:`TableInput.open`, unioning its inputs."""
        return union_by_name(
            table_input.open(spark, name, required_cols, pushdown=pushdown)
            for table_input in self._parts(name)
        )

    def in_database(self, name: str) -> bool:
        """Return whether any of the table's inputs is a SQLite database."""
        return any(table_input.is_database for table_input in self._parts(name))

    def _parts(self, name: str) -> Sequence[TableInput]:
        default_path = (
            self.path
            if self.path.endswith(DATABASE_SUFFIXES)
            else f"{self.path}/{name}.parquet"
        )
        return self.inputs.get(name, [TableInput(default_path)])


def _get_declared_schema(name: str) -> StructType:
    return TABLE_SCHEMAS.get(name, record())


def _typed(df: DataFrame, schema: StructType) -> DataFrame:
    present_cols = [name for name in schema.names if name in df.columns]
    return df.withColumns(
        {name: F.col(name).try_cast(schema[name].dataType) for name in present_cols}
    )


def read_table_or_csv(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``, falling back to ``<name>.csv`` if it does not exist."""
    if exists(spark, f"{data_dir}/{name}.parquet"):
        return read_table(spark, data_dir, name)
    return TableInput(f"{data_dir}/{name}.csv").read(spark, name)


def open_worksheets(
    spark: SparkSession, path: str, sheet: str | None = None
) -> DataFrame:
    """Read worksheet rows with their original headers, from workbooks (``*.xlsx``) or a Parquet landing table.

    Workbooks are parsed once and materialized to a temporary table, because the jobs scan their input several times.
    """
    if path.endswith(".xlsx"):
        return materialize(scan_workbooks(spark, path, sheet), "worksheets")
    return spark.read.parquet(path)
