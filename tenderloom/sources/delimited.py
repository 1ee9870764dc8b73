"""Lossless I/O for CSV with headers. Whitespace, quotes and line breaks are preserved, and null differs from ``''``."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tenderloom.functions.text import column
from tenderloom.operators.years import YEAR_COLUMN, year_label_column, parse_year_label
from tenderloom.schemas import STRING, record
from tenderloom.sources.partitioned import (
    partition_overwrite_writer,
    with_year_partition,
)

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
LINE_END = "\n"


def sink_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV to a new directory, with one file per partition, named in partition order."""
    df.write.options(**_CSV_OPTIONS, lineSep=LINE_END).csv(output_dir)


def sink_csv_by_year(df: DataFrame, output_dir: str) -> None:
    """Write CSV partitioned by ``pub_year``, with a separate partition for undated rows."""
    partition_overwrite_writer(
        df.withColumn(YEAR_COLUMN, year_label_column()), YEAR_COLUMN
    ).options(**_CSV_OPTIONS, lineSep=LINE_END).csv(output_dir)


def read_csv_headers(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a CSV file or directory."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).columns


def scan_csv(
    spark: SparkSession, path: str, schema: StructType, line_sep: str | None = None
) -> DataFrame:
    """Read CSV files whose headers must match ``schema``. Values that fail to cast become null.

    Values may span lines, so each file is read by a single task. Pass ``line_sep`` when it is known:
    auto-detection may treat carriage returns inside values as line separators and rewrite them.
    """
    # The parser fills unquoted empty cells with the null marker. A random marker avoids collisions with real values.
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue=uuid.uuid4().hex
    )
    raw_df = reader.schema(record(**dict.fromkeys(schema.names, STRING))).csv(
        path, lineSep=line_sep
    )
    casts = {
        f.name: column(f.name).try_cast(f.dataType)
        for f in schema
        if not isinstance(f.dataType, StringType)
    }
    return raw_df.withColumns(casts) if casts else raw_df


def scan_csv_by_year(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read the year-partitioned CSV written by :func:`sink_csv_by_year`."""
    return scan_csv(spark, input_dir, with_year_partition(schema), LINE_END).withColumn(
        YEAR_COLUMN, parse_year_label()
    )


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``file`` and ``line`` columns to a :func:`scan_csv` result.

    Line numbers are consecutive within a file, but start at an arbitrary offset.
    """
    return df.withColumns(
        {"file": F.col("_metadata.file_path"), "line": F.monotonically_increasing_id()}
    )
