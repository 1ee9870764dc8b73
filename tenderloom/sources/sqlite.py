"""The read-only ``sqlite`` data source, which reads one table from any number of SQLite files in parallel.

    register_sqlite(spark)
    spark.read.format("sqlite").schema("item string, due date").option("table", "Lines").load("/mnt/orders-*.db")

The files must be mounted on the driver and all executors. Only the columns in the schema are fetched; without a schema,
all columns are read as strings. Every value is read as text and then cast, so identifiers keep their leading zeros and
monetary amounts keep their precision. A value that fails to cast becomes null and is reported in the ``_unfit`` column,
if the schema has one.

Options:

- ``table``: the name of the table to read.
- ``columns``: a JSON object mapping schema fields to source columns where the names differ, such as ``rowid``.
- ``partitionBytes``: the target bytes per partition. Larger files are split by rowid range; small ones are combined.
- ``pushdown``: if true, simple filters are pushed down to SQLite. Use such a DataFrame in **one scan of one query**, as
  Spark 4.1 keeps the pushed filters on the loaded DataFrame and would apply them to its other scans too.
"""

import datetime
import glob
import heapq
import json
import logging
import math
import sqlite3
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from decimal import Decimal
from functools import lru_cache
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession, datasource
from pyspark.sql.datasource import DataSource, DataSourceReader, Filter, InputPartition
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, DecimalType, MapType, StructField, StructType

from tenderloom.schemas import DOUBLE, STRING, MissingColumnsError, record
from tenderloom.sources.cells import get_cell_parser

logger = logging.getLogger(__name__)

CAST_ERRORS_FIELD = StructField("_unfit", MapType(STRING, STRING))
LOG_SUFFIXES = ("-wal", "-shm")

_PARTITION_BYTES = 32 << 20
# Small files are combined only as long as at least this many partitions remain.
_MIN_PARTITIONS = 24
_BATCH_ROWS = 10_000
_MAX_PARAMETERS = 999
_INTEGER_DIGITS = 18
_FULL_ROWID_RANGE = (-(2**63), 2**63 - 1)
_EQUALITY_FILTERS = {
    datasource.IsNull: "{} IS NULL",
    datasource.IsNotNull: "{} IS NOT NULL",
    datasource.EqualTo: "{} = {}",
    datasource.EqualNullSafe: "{} IS {}",
    datasource.In: "{} IN ({})",
    datasource.StringStartsWith: "instr({}, {}) = 1",
    datasource.StringContains: "instr({}, {}) > 0",
}
_RANGE_FILTERS = {
    datasource.LessThan: "{} < {}",
    datasource.LessThanOrEqual: "{} <= {}",
    datasource.GreaterThan: "{} > {}",
    datasource.GreaterThanOrEqual: "{} >= {}",
}


class OpenDatabaseError(RuntimeError):
    """Raised when a database has changes in its write-ahead log (WAL) that reading only the main file would miss."""

    def __str__(self) -> str:
        return f"{self.args[0]} holds changes; close or checkpoint its database first"


def register_sqlite(spark: SparkSession) -> None:
    """Register the ``sqlite`` data source with a session and enable Python filter pushdown."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SQLiteSource)


class SQLiteSource(DataSource):
    """Spark data source for the ``sqlite`` format."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self) -> StructType:
        with connect_read_only(file := _list_files(self.options)[0]) as database:
            return record(
                **dict.fromkeys(
                    column_names(database, self.options["table"], file), STRING
                )
            )

    def reader(self, schema: StructType) -> "TableReader":
        pushdown_enabled = self.options.get("pushdown", "false").lower() == "true"
        return (FilterPushdownReader if pushdown_enabled else TableReader)(
            schema, self.options
        )


class TableReader(DataSourceReader):
    """Reads rowid ranges as Arrow record batches that match ``schema``."""

    def __init__(self, schema: StructType, options: Mapping[str, str]):
        self._schema = schema
        self._options = options
        self._table = _quote_identifier(options["table"])
        column_mapping = json.loads(options.get("columns", "{}"))
        self._sources = {
            name: column_mapping.get(name, name)
            for name in schema.names
            if name != CAST_ERRORS_FIELD.name
        }
        self._conditions: list[str] = []
        self._parameters: list[object] = []

    def partitions(self) -> list[InputPartition]:
        max_bytes = int(self._options.get("partitionBytes", _PARTITION_BYTES))
        file_sizes = {
            file: Path(file).stat().st_size for file in _list_files(self._options)
        }
        target_bytes = min(max_bytes, sum(file_sizes.values()) / _MIN_PARTITIONS)
        partitions = []
        remaining_bytes = -1
        for file, size in file_sizes.items():
            for rowid_range in self._spans(file, math.ceil(size / max_bytes)):
                if size > remaining_bytes:
                    partitions.append([])
                    remaining_bytes = target_bytes
                partitions[-1].append((file, rowid_range))
                remaining_bytes -= size
        return list(map(InputPartition, partitions))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for file, rowid_range in partition.value:
            with connect_read_only(file) as database:
                yield from self.rows(database, file, rowid_range)

    def rows(
        self,
        database: sqlite3.Connection,
        file: str,
        rowid_range: tuple[int, int] = _FULL_ROWID_RANGE,
    ) -> Iterator[pa.RecordBatch]:
        """Read the rows in ``rowid_range`` from an open database. Raise if the table or a column is missing."""
        self.check(database, file)
        for index, field in enumerate(self._schema):
            if field.name in self._sources:
                database.create_function(
                    f"typed_{index}",
                    1,
                    _make_comparison_key_parser(field.dataType),
                    deterministic=True,
                )
        select_list = ", ".join(map(self._text, self._sources))
        where_clause = " AND ".join(["_rowid_ BETWEEN ? AND ?", *self._conditions])
        cursor = database.execute(
            f"SELECT {select_list} FROM {self._table} WHERE {where_clause}",
            [*rowid_range, *self._parameters],
        )
        while rows := cursor.fetchmany(_BATCH_ROWS):
            yield self._typed(
                {
                    name: pa.array(values, pa.string())
                    for name, values in zip(self._sources, zip(*rows))
                },
                file,
            )

    def check(self, database: sqlite3.Connection, file: str) -> None:
        """Validate that the table and required columns exist, raising an error that lists what is missing."""
        existing_columns = {
            "rowid",
            *map(str.lower, column_names(database, self._options["table"], file)),
        }
        if missing := [
            name
            for name in self._sources.values()
            if name.lower() not in existing_columns
        ]:
            raise MissingColumnsError(
                f"{file} lacks the columns {', '.join(missing)} of table {self._table}"
            )

    def _text(self, name: str) -> str:
        return f"CAST({_quote_identifier(self._sources[name])} AS TEXT) COLLATE BINARY"

    def _spans(self, file: str, num_ranges: int) -> list[tuple[int, int]]:
        """Split the table into up to ``num_ranges`` rowid ranges by repeatedly bisecting the widest one.

        Each half is narrowed to its actual min and max rowid, so gaps in the ids do not produce empty tasks.
        """
        if num_ranges <= 1:
            return [_FULL_ROWID_RANGE]
        with connect_read_only(file) as database:
            self.check(database, file)

            def push_range(first: int, last: int) -> None:
                query_suffix = f"(_rowid_) FROM {self._table} WHERE _rowid_ BETWEEN {first} AND {last}"
                first, last = (
                    database.execute(f"SELECT {agg}{query_suffix}").fetchone()[0]
                    for agg in ("min", "max")
                )
                if first is not None:
                    heapq.heappush(range_heap, (first - last, first, last))

            range_heap = []
            push_range(*_FULL_ROWID_RANGE)
            while 0 < len(range_heap) < num_ranges and range_heap[0][0] < 0:
                _, first, last = heapq.heappop(range_heap)
                push_range(first, (first + last) // 2)
                push_range((first + last) // 2 + 1, last)
        return sorted(entry[1:] for entry in range_heap) or [_FULL_ROWID_RANGE]

    def _typed(self, raw_columns: Mapping[str, pa.Array], file: str) -> pa.RecordBatch:
        columns, cast_errors = dict(raw_columns), {}
        for name, raw_values in raw_columns.items():
            if (data_type := self._schema[name].dataType) != STRING:
                encoded = raw_values.dictionary_encode()
                parsed_values = list(
                    map(get_cell_parser(data_type), encoded.dictionary.to_pylist())
                )
                columns[name] = pa.array(parsed_values, to_arrow_type(data_type)).take(
                    encoded.indices
                )
                for row_index in pc.indices_nonzero(
                    pc.and_(columns[name].is_null(), pc.not_equal(raw_values, ""))
                ).to_pylist():
                    cast_errors.setdefault(row_index, []).append(
                        (name, raw_values[row_index].as_py())
                    )
        if CAST_ERRORS_FIELD.name in self._schema.names:
            columns[CAST_ERRORS_FIELD.name] = pa.array(
                map(cast_errors.get, range(len(raw_values))),
                to_arrow_type(CAST_ERRORS_FIELD.dataType),
            )
        elif cast_errors:
            logger.warning(
                "%d rows of %s have values that do not fit their type",
                len(cast_errors),
                file,
            )
        return pa.record_batch({name: columns[name] for name in self._schema.names})


class FilterPushdownReader(TableReader):
    """Pushes down the filters that SQLite can evaluate with exactly the same semantics as Spark."""

    def pushFilters(self, filters: list[Filter]) -> list[Filter]:
        unsupported = []
        for condition in filters:
            sql, parameters = self._translate(condition)
            if sql and len(self._parameters) + len(parameters) <= _MAX_PARAMETERS:
                self._conditions.append(sql)
                self._parameters += parameters
            else:
                unsupported.append(condition)
        return unsupported

    def _translate(self, condition: Filter) -> tuple[str | None, list[object]]:
        if isinstance(condition, datasource.Not):
            sql, parameters = self._translate(condition.child)
            return sql and f"NOT ({sql})", parameters
        name = condition.attribute[0]
        template = (_EQUALITY_FILTERS | _RANGE_FILTERS).get(type(condition))
        if (
            not template
            or name not in self._sources
            or not _is_comparable(self._schema[name].dataType)
        ):
            return None, []
        data_type = self._schema[name].dataType
        value = getattr(condition, "value", ())
        values = list(value) if isinstance(value, list | tuple) else [value]
        if None in values:
            return None, []
        column_expr = self._text(name)
        if data_type != STRING or type(condition) in _RANGE_FILTERS:
            column_expr = f"typed_{self._schema.names.index(name)}({column_expr})"
            values = [_to_comparison_key(value, data_type) for value in values]
        return template.format(column_expr, ", ".join("?" * len(values))), values


def connect_read_only(path: str) -> closing[sqlite3.Connection]:
    """Open a mounted database by path or URI in read-only, immutable mode, which takes no locks."""
    return closing(
        sqlite3.connect(
            f"{_to_local_path(path).absolute().as_uri()}?mode=ro&immutable=1", uri=True
        )
    )


def column_names(database: sqlite3.Connection, table: str, file: str) -> list[str]:
    """Return the column names of ``table``. Raise if the database in ``file`` has no such table."""
    if not (
        names := [
            name
            for (name,) in database.execute(
                "SELECT name FROM pragma_table_xinfo(?)", [table]
            )
        ]
    ):
        raise MissingColumnsError(f"{file} lacks the table {table}")
    return names


def _list_files(options: Mapping[str, str]) -> list[str]:
    input_paths, files = (
        json.loads(options["paths"]) if "paths" in options else [options["path"]]
    ), []
    for path in map(_to_local_path, input_paths):
        for match in [path] if path.exists() else map(Path, glob.glob(str(path))):
            files += map(str, match.glob("[!._]*") if match.is_dir() else [match])
    if not (files := sorted(file for file in files if not file.endswith(LOG_SUFFIXES))):
        raise FileNotFoundError(f"There is no database at {', '.join(input_paths)}")
    for wal_path in (Path(f"{file}-wal") for file in files):
        if wal_path.exists() and wal_path.stat().st_size:
            raise OpenDatabaseError(str(wal_path))
    return files


def _to_local_path(path: str) -> Path:
    return Path(unquote(urlparse(path).path) if path.startswith("file:") else path)


def _is_comparable(data_type: DataType) -> bool:
    """Check whether SQLite can compare this type as Spark does. It has no NaN and no exact numbers beyond 64 bits."""
    return data_type != DOUBLE and not (
        isinstance(data_type, DecimalType) and data_type.precision > _INTEGER_DIGITS
    )


def _to_comparison_key(value: object, data_type: DataType) -> object:
    """Convert ``value`` to a key that SQLite sorts in Spark's order, regardless of the database's text encoding."""
    if isinstance(value, Decimal):
        return int(value.scaleb(data_type.scale))
    return str(value).encode() if isinstance(value, str | datetime.date) else value


def _make_comparison_key_parser(data_type: DataType) -> Callable[[str | None], object]:
    parse = get_cell_parser(data_type)
    return lru_cache(maxsize=4096)(
        lambda text: _to_comparison_key(parse(text), data_type)
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
