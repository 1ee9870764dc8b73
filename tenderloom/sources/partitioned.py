"""Write output partitioned by year, or any other column, so that a rerun overwrites only its own partitions."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tenderloom.operators.years import YEAR_COLUMN, year_label_column, parse_year_label
from tenderloom.schemas import STRING


def partition_overwrite_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions present in ``df`` (dynamic partition overwrite)."""
    return (
        df.write.partitionBy(*partition_cols)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )


def with_year_partition(schema: StructType) -> StructType:
    """Return ``schema`` with ``pub_year`` as the last field, typed as a string to match the partition folder name."""
    return StructType([field for field in schema if field.name != YEAR_COLUMN]).add(
        YEAR_COLUMN, STRING
    )


def sink_json_by_year(df: DataFrame, folder: str) -> None:
    """Write JSON Lines partitioned by ``pub_year``, with a separate partition for undated rows."""
    partition_overwrite_writer(
        df.withColumn(YEAR_COLUMN, year_label_column()), YEAR_COLUMN
    ).json(folder)


def scan_json_by_year(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Read the output of :func:`sink_json_by_year`. A malformed line raises an error."""
    df = spark.read.schema(with_year_partition(schema)).json(folder, mode="FAILFAST")
    return df.withColumn(YEAR_COLUMN, parse_year_label())
