"""Read tables from SQLite files on any filesystem.

Mounted files are read by the data source in :mod:`tenderloom.sources.sqlite`. SQLite cannot do partial reads on
other filesystems, such as HDFS or S3, so there each file is loaded into memory by one task and must not exceed 2 GB.
"""

import json
import logging
import sqlite3
from collections.abc import Callable, Iterator, Mapping
from contextlib import closing

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderloom.functions.text import column
from tenderloom.schemas import STRING, record
from tenderloom.session import run_once_per_session
from tenderloom.sources import sqlite
from tenderloom.sources.sqlite import (
    CAST_ERRORS_FIELD,
    OpenDatabaseError,
    SQLiteSource,
    TableReader,
)
from tenderloom.storage import (
    glob_exists,
    is_mounted,
    materialize,
    new_report_path,
    store,
)

logger = logging.getLogger(__name__)


class DatabaseTable:
    """A ``table`` read from all SQLite files at ``path`` (a file, directory or glob).

    ``columns`` maps field names to database column names where they differ; ``rowid`` is always available. A file
    with a non-empty write-ahead log is rejected, and the read fails if a file is missing the table or a column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: str,
        columns: Mapping[str, str] | None = None,
    ):
        for wal_glob in (f"{path}-wal", f"{path}/*-wal"):
            if glob_exists(spark, wal_glob) and (
                wal := _files(spark, wal_glob)
                .filter("length > 0")
                .select("file")
                .first()
            ):
                raise OpenDatabaseError(wal.file)
        self._spark = spark
        self._files = _files(spark, path)
        self._is_mounted = is_mounted(spark, path)
        self._uris = sorted(
            uri
            for uri in self._files.inputFiles()
            if not uri.endswith(sqlite.LOG_SUFFIXES)
        )
        self._options = {"table": table, "columns": json.dumps(dict(columns or {}))}

    def stored_names(self) -> list[str]:
        """Return the table's column names from the first database file."""
        table = self._options["table"]
        if self._is_mounted and self._uris:
            with sqlite.connect_read_only(self._uris[0]) as connection:
                return sqlite.column_names(connection, table, self._uris[0])

        def read_column_names(
            connection: sqlite3.Connection, file: str
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"name": sqlite.column_names(connection, table, file)}
            )

        return [
            name
            for (name,) in _scan_in_memory(
                _files(self._spark, self._uris[:1]),
                read_column_names,
                record(name=STRING),
            ).collect()
        ]

    def open(self, schema: StructType, *, pushdown: bool = False) -> DataFrame:
        """Return a lazy scan of the fields in ``schema``. With ``pushdown``, the DataFrame can be scanned only once."""
        reader = TableReader(schema, self._options)
        if not (self._is_mounted and self._uris):
            return _scan_in_memory(self._files, reader.rows, schema)
        with sqlite.connect_read_only(self._uris[0]) as connection:
            reader.check(connection, self._uris[0])
        run_once_per_session(self._spark, sqlite.register_sqlite)
        return self._spark.read.load(
            self._uris, SQLiteSource.name(), schema, pushdown=pushdown, **self._options
        )


def scan_database(
    spark: SparkSession,
    path: str,
    table: str,
    schema: StructType,
    columns: Mapping[str, str] | None = None,
    report_path: str | None = None,
    where: Column | str = "true",
) -> DataFrame:
    """Materialize the rows of a :class:`DatabaseTable` that match ``where``, cast to ``schema``, for repeated scans.

    Values that fail to cast become null. Their rows are also written as strings to ``report_path``, with a warning.
    """
    df = DatabaseTable(spark, path, table, columns).open(
        StructType([*schema, CAST_ERRORS_FIELD]), pushdown=True
    )
    extracted_df = materialize(df.filter(where), "extract")
    cast_errors = F.col(CAST_ERRORS_FIELD.name)
    if not (invalid_df := extracted_df.filter(cast_errors.isNotNull())).isEmpty():
        string_cols = [
            F.coalesce(cast_errors[name], column(name).cast(STRING)).alias(name)
            for name in schema.names
        ]
        report_path = report_path or new_report_path(spark, "failed_casts")
        report_df = store(
            invalid_df.select(
                *string_cols, F.map_keys(cast_errors).alias("failed_columns")
            ),
            report_path,
        )
        logger.warning(
            "%d rows have values that do not fit their type; see %s",
            report_df.count(),
            report_path,
        )
    return extracted_df.drop(CAST_ERRORS_FIELD.name)


def _files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(path)
        .withColumn("file", F.col("_metadata.file_path"))
    )


def _scan_in_memory(
    files_df: DataFrame,
    read_fn: Callable[[sqlite3.Connection, str], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            with closing(sqlite3.connect(":memory:")) as connection:
                connection.deserialize(file["content"])
                yield from read_fn(connection, file["file"])

    db_files_df = files_df.filter(~F.right("file", F.lit(4)).isin(*sqlite.LOG_SUFFIXES))
    return db_files_df.select("file", "content").mapInArrow(read_partition, schema)
