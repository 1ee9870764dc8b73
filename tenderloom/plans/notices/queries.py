"""Notice jobs that run on a folder of tables. Jobs that write use a scratch folder unless given ``output``."""

import datetime
import json
import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderloom.functions.text import column
from tenderloom.operators import mapping, nesting
from tenderloom.operators.conformance import (
    JsonSchema,
    merge_schema_patches,
    find_schema_violations,
)
from tenderloom.operators.packaging import PackageSettings
from tenderloom.operators.years import YEAR_COLUMN, EmptyYearError, add_year_column
from tenderloom.plans.notices import conversion, quality
from tenderloom.plans.notices.documents import merge_publications
from tenderloom.schemas import STRING, LONG, prune_schema, record
from tenderloom.sources.delimited import scan_csv_by_year, sink_csv_by_year
from tenderloom.sources.partitioned import scan_json_by_year, sink_json_by_year
from tenderloom.sources.tables import NOTICE_PATHS, ROW_POSITION, read_table
from tenderloom.storage import new_scratch_path, store, write_text

logger = logging.getLogger(__name__)

# OCDS extensions used by notice releases.
_EXTENSIONS = (
    *(
        "covered-by",
        "bid-opening",
        "tender-classification",
        "legal-basis",
        "other-requirements",
        "techniques",
    ),
    *(
        "bids",
        "party-scale",
        "lots",
        "release-sources",
        "european-forms",
        "organization-classification",
    ),
)

EXAMPLE_SETTINGS = PackageSettings(
    publisher="Example Tender Office",
    uri="https://notices.example/releases",
    run_date=datetime.date(2025, 1, 1),
    extensions=tuple(
        f"https://extensions.example/{name}/extension.json" for name in _EXTENSIONS
    ),
)
"""Placeholder publisher details, used when the caller gives none."""

EXAMPLE_PATCH = """{"definitions": {
    "Tender": {"properties": {
        "notes": {"type": "array", "items": {"type": "object", "properties": {"text": {"type": "string"}}}},
        "procedure": {"properties": {"features": {"type": "array", "items": {"type": "string"}}}}
    }},
    "Value": {"properties": {"tax": {"type": "number"}}}
}}"""
EXAMPLE_EXTRA_MAPPING = (("remarks", "tender/notes/text"),)
"""A publisher's own extension: one new field and two retyped ones, and the cell that fills the new field."""


def read_release_schema(
    spark: SparkSession, data_dir: str, patches: Sequence[str] = ()
) -> JsonSchema:
    """Read the release schema in ``data_dir``, applying its stored patches followed by ``patches``."""
    schema_rows = sorted(
        read_table(spark, data_dir, "release_schemas")
        .select("row_id", "schema_json")
        .collect()
    )
    return merge_schema_patches(
        [*[schema_json for _, schema_json in schema_rows], *patches]
    )


def read_worksheet(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, mapping.ColumnMapping]:
    """Read the notices table and its column mapping from ``data_dir``."""
    return read_table(spark, data_dir, "notices"), mapping.load_mapping(
        read_table(spark, data_dir, "column_mappings")
    )


def _read_flat_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversion.flatten_notices(read_table(spark, data_dir, "notices"))


def _named(**sources: str | Column) -> list[Column]:
    """Alias each expression, column name or dotted struct field path to its keyword name."""
    return [
        (F.col(source) if isinstance(source, str) else source).alias(name)
        for name, source in sources.items()
    ]


def validate_notices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the validation findings: worksheet cells that the publisher should correct."""
    findings = quality.validate_notices(read_table(spark, data_dir, "notices"))
    return store(findings, output or new_scratch_path(spark, "findings"))


def stage_notices_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the notices as year-partitioned CSV with mapped column names, then read back the main columns."""
    output = output or new_scratch_path(spark, "staged")
    notices, column_mapping = read_worksheet(spark, data_dir)
    passthrough_columns = [*ROW_POSITION, YEAR_COLUMN]
    renamed_df = mapping.rename_by_mapping(
        add_year_column(notices, "publication_date"),
        column_mapping,
        passthrough_columns,
    )
    sink_csv_by_year(renamed_df, output)
    staged_df = scan_csv_by_year(spark, output, renamed_df.schema)
    target_paths = mapping.resolve_target_paths(notices.columns, column_mapping)
    columns_by_header = {header: column(path) for header, path in target_paths.items()}
    output_headers = (
        "buyer_name",
        "tender_title",
        "tender_description",
        "lot_id",
        "supplier_id",
        "supplier_name",
    )
    return staged_df.select(
        *passthrough_columns,
        columns_by_header["publication_id"].alias("publication_id"),
        F.coalesce(
            columns_by_header["tender_ref"], columns_by_header["tender_ref_2"]
        ).alias("tender_key"),
        *_named(
            **{
                name: columns_by_header[name]
                for name in (*output_headers, "subcontract_amount")
            }
        ),
        F.size(
            F.array_compact(
                F.array(*map(column, staged_df.drop(*passthrough_columns).columns))
            )
        ).alias("filled_cells"),
    )


def rename_by_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the notices to one row per non-null cell, labeled with the release path that its header maps to."""
    notices, column_mapping = read_worksheet(spark, data_dir)
    mapped_columns = mapping.resolve_mapped_columns(
        notices.drop(*ROW_POSITION).columns, column_mapping
    )
    return mapping.unpivot_columns(
        notices, ROW_POSITION, mapped_columns, "target_path", "cell"
    ).filter(F.isnotnull("cell"))


def notice_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and date range per publication year, for planning or checking a yearly run."""
    return quality.notice_years(read_table(spark, data_dir, "notices"))


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null coverage of each mapped path per year."""
    return quality.field_coverage(*read_worksheet(spark, data_dir))


def release_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's ordinal within its year and the unique, deterministic release id derived from it."""
    numbered_df = conversion.add_ordinal_within_year(
        _read_flat_notices(spark, data_dir)
    ).withColumn("publication_id", F.col("id"))
    release_ids_df = conversion.release_ids(numbered_df)
    return release_ids_df.select(
        *ROW_POSITION,
        "publication_id",
        YEAR_COLUMN,
        "ordinal",
        *_named(release_id="id"),
    )


def release_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's eight dates as timestamps, and its contract duration in days."""
    date_paths = {name: NOTICE_PATHS[name] for name in quality.DATE_COLUMNS}
    periods_df = conversion.release_periods(_read_flat_notices(spark, data_dir))
    return periods_df.select(
        *ROW_POSITION, *_named(**date_paths, duration_days=NOTICE_PATHS["value_period"])
    )


def release_tender_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's standard tender codes and flags."""
    return conversion.tender_codes(_read_flat_notices(spark, data_dir)).select(
        *ROW_POSITION,
        *_named(
            main_category="tender/mainProcurementCategory",
            award_criteria="tender/awardCriteria",
            procurement_method="tender/procurementMethod",
            reserved_participation=F.get(
                "tender/otherRequirements/reservedParticipation", 0
            ),
            **{
                name: NOTICE_PATHS[name]
                for name in ("has_fees", "is_digital", "e_auction", "estimate_has_tax")
            },
            covered_by=F.get("tender/coveredBy", 0),
            has_framework="tender/techniques/hasFrameworkAgreement",
            has_dynamic_purchasing="tender/techniques/hasDynamicPurchasingSystem",
            opening_description="tender/bidOpening/description",
        ),
    )


def merge_rows_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rows into one document per publication, with deduplicated lots and suppliers."""
    return merge_publications(read_table(spark, data_dir, "notices"))
