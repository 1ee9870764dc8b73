"""Read and write release packages as JSON documents, one per file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DecimalType, StructType, VariantType

from tenderloom.functions.aggregates import integer_divide
from tenderloom.operators.packaging import package_schema
from tenderloom.schemas import DOUBLE, STRING, record, get_type_at_path
from tenderloom.sources.json_files import (
    explode_chunks,
    infer_schema,
    write_raw_json,
    scan_chunks,
)
from tenderloom.sources.partitioned import partition_overwrite_writer
from tenderloom.storage import glob_exists, list_names

RUNS_FOLDER = "_runs"
STARTED = "started"
COMPLETE = "complete"
EMPTY = "empty"

PIECE_KEYS = ("id", "ocid", "date")
"""Fields repeated in every piece of an oversized release or record."""

_CORRUPT_RECORD_COLUMN = "_damaged_text"
_MAX_FOLDER_ENTRIES = 1_000


def sink_packages(packages: DataFrame, folder: str, section_col: str) -> None:
    """Write each package, given as columns or as raw ``text``, to its own file, partitioned by ``section_col``.

    Two more partition levels, derived from the package number, limit every folder to 1,000 entries. Each partition is
    committed with a single rename.
    """
    thousands = integer_divide("packageNumber", _MAX_FOLDER_ENTRIES)
    bucket_cols = {
        "million": integer_divide(thousands, _MAX_FOLDER_ENTRIES),
        "thousand": thousands % _MAX_FOLDER_ENTRIES,
    }
    # Sections complete one at a time, so a _SUCCESS marker for the whole folder would be misleading.
    options = {
        "maxRecordsPerFile": 1,
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    bucketed = packages.withColumns(bucket_cols)
    if "text" in packages.columns:
        write_raw_json(
            partition_overwrite_writer(
                bucketed.drop("packageNumber"), section_col, *bucket_cols
            ).options(**options),
            folder,
        )
    else:
        partition_overwrite_writer(bucketed, section_col, *bucket_cols).options(
            **options
        ).json(folder)


def read_section_states(spark: SparkSession, folder: str) -> dict[str, tuple[int, str]]:
    """Return the latest run number and state of each section in the folder's run log."""
    entries = [
        entry.split(".", 2) for entry in list_names(spark, f"{folder}/{RUNS_FOLDER}")
    ]
    entries.sort(key=lambda entry: (int(entry[0]), entry[1] != STARTED))
    return {name: (int(run), state) for run, state, name in entries}


def list_published_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the paths that hold packages in ``folder``, which may come from any publisher. Raise if it does not exist.

    If the folder has a run log, sections logged with any state other than complete are excluded.
    """
    if not glob_exists(spark, folder):
        raise FileNotFoundError(f"There is no folder of packages at {folder}")
    if excluded_sections := {
        name
        for name, (_, state) in read_section_states(spark, folder).items()
        if state != COMPLETE
    }:
        names = [
            name
            for name in list_names(spark, folder)
            if not name.startswith(("_", "."))
        ]
        return [
            f"{folder}/{name}"
            for name in names
            if name.partition("=")[2] not in excluded_sections
        ]
    return [folder]


def scan_release_pieces(
    spark: SparkSession, paths: Sequence[str], release_schema: DataType | None = None
) -> DataFrame:
    """Read packages of any size as one row per ``release``, with ``file``, ``position``, ``uri`` and ``packageNumber``.

    An oversized release yields several rows, as pieces that can be merged by id. A malformed package raises an error.
    If ``release_schema`` is omitted, it is inferred in an extra pass over all releases.
    """
    chunks = scan_chunks(spark, paths, "releases", PIECE_KEYS)
    if release_schema is None:
        inferred_type = get_type_at_path(infer_schema(chunks), "releases/0")
        release_schema = (
            _doubles_to_decimals(inferred_type)
            if isinstance(inferred_type, StructType)
            else record(ocid=STRING)
        )
    schema = record(
        uri=STRING, packageNumber=STRING, releases=ArrayType(release_schema)
    )
    return explode_chunks(chunks, schema, "releases", "release")


def scan_record_pieces(
    spark: SparkSession, paths: Sequence[str], record_schema: DataType | None = None
) -> DataFrame:
    """Read each ``record`` of record packages, as a variant by default. See :func:`scan_release_pieces`."""
    schema = record(records=ArrayType(record_schema or VariantType()))
    return explode_chunks(
        scan_chunks(spark, paths, "records", PIECE_KEYS), schema, "records", "record"
    )


def _doubles_to_decimals(data_type: DataType) -> DataType:
    # Spark's prefersDecimal option would also infer numeric-looking ids as numbers.
    if isinstance(data_type, ArrayType):
        return ArrayType(_doubles_to_decimals(data_type.elementType))
    if isinstance(data_type, StructType):
        return record(
            **{field.name: _doubles_to_decimals(field.dataType) for field in data_type}
        )
    return DecimalType(38, 18) if data_type == DOUBLE else data_type


def _scan_documents(
    spark: SparkSession, folder: str, release_schema: StructType
) -> DataFrame:
    schema = package_schema(release_schema).add(_CORRUPT_RECORD_COLUMN, STRING)
    documents = spark.read.schema(schema).json(
        list_published_folders(spark, folder),
        multiLine=True,
        recursiveFileLookup=True,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    is_readable = F.col(_CORRUPT_RECORD_COLUMN).isNull() & F.col("releases").isNotNull()
    return documents.withColumns(
        {"file": F.col("_metadata.file_path"), "readable": is_readable}
    ).drop(_CORRUPT_RECORD_COLUMN)


def scan_releases(
    spark: SparkSession, folder: str, release_schema: StructType
) -> DataFrame:
    """Read any publisher's packages under ``folder`` as one row per ``release``, with the package-level fields.

    Multiline documents are supported. Documents reported by :func:`find_unreadable_documents` are skipped, as are
    sections that are not complete according to the folder's run log, if it has one.
    """
    documents = _scan_documents(spark, folder, release_schema).filter("readable")
    return documents.withColumn("release", F.explode("releases")).drop(
        "releases", "readable"
    )


def find_unreadable_documents(
    spark: SparkSession, folder: str, release_schema: StructType
) -> DataFrame:
    """Return the ``file`` of each document that is truncated, does not match the schema, or has no releases array."""
    return (
        _scan_documents(spark, folder, release_schema)
        .filter(~F.col("readable"))
        .select("file")
    )
