"""Flatten release packages into linked tables, for analysts who cannot work with nested documents."""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tenderloom.functions.text import column
from tenderloom.operators.flattening import LINK_COLUMNS, linked_tables
from tenderloom.operators.joins import union_by_name
from tenderloom.operators.mapping import unpivot_columns
from tenderloom.session import run_concurrently
from tenderloom.sources.publication import Publication
from tenderloom.storage import get_input_root, materialize, store


def flatten_publication(publication: Publication, folder: str) -> dict[str, DataFrame]:
    """Write a ``releases`` table and one child table per array of objects to a new folder, and return them by name.

    The schema is inferred from the packages, so any publisher's extensions work without code changes. ``_row`` is a
    surrogate key built from a release's section, package number and position, falling back to its file and position,
    so the tables can be joined even when ids are missing or duplicated. An oversized release has one row per chunk,
    each with the ids repeated in that chunk.
    """
    spark = publication.spark
    release_chunks = publication.releases()
    root_depth = len(re.split("/+", get_input_root(spark, publication.folder)))
    relative_path = F.regexp_replace("file", rf"\A([^/]+/+){{{root_depth}}}", "")
    package_key = F.coalesce(
        F.concat(publication.section, F.lit("."), "packageNumber"), relative_path
    )
    row_key = F.concat_ws(
        "+", F.concat_ws(".", package_key, "position"), "piece"
    ).alias("_row")
    releases = materialize(release_chunks.select(row_key, "release"), "releases")
    tables = linked_tables(releases, "release", "releases")
    stored_tables = run_concurrently(
        spark,
        lambda name: store(tables[name], f"{folder}/{name.replace('/', '.')}"),
        tables,
    )
    return dict(zip(tables, stored_tables))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, non-null count, distinct count and numeric sum per table and column, except all-null columns."""

    def unpivot_table(name: str, table: DataFrame) -> DataFrame:
        fields = table.drop(*LINK_COLUMNS).schema
        # The unnamed sentinel column is never null, so it gives the table's row count in the same pass.
        string_columns = {"": F.lit("")} | {
            field.name: column(field.name).cast("string") for field in fields
        }
        is_numeric = F.col("column_name").isin(
            [f.name for f in fields if isinstance(f.dataType, NumericType)]
        )
        extra_columns = {
            "table_name": F.lit(name),
            "number": F.when(is_numeric, F.col("value").cast("double")),
        }
        return (
            unpivot_columns(table, [], string_columns, "column_name", "value")
            .dropna(subset="value")
            .withColumns(extra_columns)
        )

    stats_df = (
        union_by_name(unpivot_table(*item) for item in tables.items())
        .groupBy("table_name", "column_name")
        .agg(
            F.count("*").alias("filled_rows"),
            F.count_distinct("value").alias("distinct_values"),
            F.sum("number").alias("number_total"),
        )
    )
    table_rows = (
        F.max("filled_rows").over(Window.partitionBy("table_name")).alias("table_rows")
    )
    return stats_df.select(
        *stats_df.columns[:2], table_rows, *stats_df.columns[2:]
    ).filter(F.col("column_name") != "")
