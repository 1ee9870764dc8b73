"""Data profiling and data quality checks for the notice worksheets."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.aggregates import safe_divide
from tenderloom.functions.codes import NO, YES
from tenderloom.functions.parsing import day_first_date, plain_number
from tenderloom.operators.mapping import (
    ColumnMapping,
    unpivot_columns,
    resolve_mapped_columns,
)
from tenderloom.operators.years import YEAR_COLUMN
from tenderloom.plans.notices import vocabulary
from tenderloom.plans.notices.cells import with_derived_columns
from tenderloom.schemas import require_columns
from tenderloom.sources.tables import ROW_POSITION, TABLE_SCHEMAS

DATE_COLUMNS = (
    "publication_date",
    "registration_end",
    "tender_end",
    "contract_start",
    "contract_end",
    "enquiry_end",
    "invitation_date",
    "award_date",
)
NUMBER_COLUMNS = (
    "estimate_amount",
    "award_amount",
    "lowest_bid",
    "highest_bid",
    "bid_count",
    "e_bid_count",
)
FLAG_COLUMNS = (
    "has_fees",
    "is_digital",
    "e_auction",
    "estimate_has_tax",
    "award_has_tax",
    "has_subcontracting",
    "gpa",
    "supplier_sme",
)
KNOWN_LABELS = {
    "category": [*vocabulary.CATEGORIES],
    "award_criterion": [*vocabulary.AWARD_CRITERIA],
    "reserved_for": [*vocabulary.RESERVATIONS],
    "procedure_type": [*vocabulary.METHODS, vocabulary.MARKET_CONSULTATION],
}


def _validation_checks() -> Iterator[tuple[str, str, Column]]:
    """Yield a (column to report, problem code, failure condition) tuple for each check."""
    yield "publication_id", "missing", F.isnull("publication_id")
    yield "publication_date", "missing", F.isnull("publication_date")
    yield "tender_ref", "missing", F.isnull("tender_key")
    for name in DATE_COLUMNS:
        yield name, "bad_date", F.isnotnull(name) & day_first_date(name).isNull()
    for name in NUMBER_COLUMNS:
        yield name, "bad_number", F.isnotnull(name) & plain_number(name).isNull()
    for name in FLAG_COLUMNS:
        yield name, "bad_flag", ~F.col(name).isin(YES, NO)
    for name, labels in KNOWN_LABELS.items():
        yield name, "unknown_code", ~F.col(name).isin(labels)
    for name in ("lowest_bid", "highest_bid"):
        yield f"{name}_currency", "currency_without_amount", F.isnotnull(
            f"{name}_currency"
        ) & F.isnull(name)
    yield "buyer_id", "buyer_is_supplier", F.col("buyer_id") == F.col("supplier_key")


def validate_notices(notices: DataFrame) -> DataFrame:
    """Return one row per cell that would be lost in conversion or has a known data issue. One scan, no shuffle."""
    require_columns(notices, TABLE_SCHEMAS["notices"].names, "The worksheet")
    findings = [
        F.when(
            condition,
            F.struct(
                F.lit(name).alias("name"),
                F.lit(problem).alias("problem"),
                F.col(name).alias("cell"),
            ),
        )
        for name, problem, condition in _validation_checks()
    ]
    findings_df = with_derived_columns(notices).select(
        *ROW_POSITION, F.array_compact(F.array(*findings)).alias("findings")
    )
    exploded_df = findings_df.select(
        *ROW_POSITION,
        F.inline_outer("findings").alias("column_name", "problem", "cell"),
    )
    return exploded_df.filter(F.isnotnull("problem"))


def notice_years(notices: DataFrame) -> DataFrame:
    """Return the row, publication, tender and workbook counts and the date range for each publication year."""
    return (
        with_derived_columns(notices)
        .groupBy(YEAR_COLUMN)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("publication_id").alias("publications"),
            F.count_distinct("tender_key").alias("tenders"),
            F.count_distinct("source_file").alias("workbooks"),
            F.min("published").alias("first_date"),
            F.max("published").alias("last_date"),
        )
    )


def field_coverage(notices: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Return the non-null count, distinct count and coverage ratio per year and mapped path."""
    source_columns = resolve_mapped_columns(
        notices.drop(*ROW_POSITION).columns, mapping
    )
    target_columns = {
        path: source_columns.get(path, F.lit(None).cast("string"))
        for _, path in mapping
    }
    grouped_values = unpivot_columns(
        with_derived_columns(notices),
        [YEAR_COLUMN],
        target_columns,
        "target_path",
        "cell",
    ).groupBy(YEAR_COLUMN, "target_path", "cell")
    return (
        grouped_values.count()
        .groupBy(YEAR_COLUMN, "target_path")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnotnull("cell"), F.col("count")).otherwise(0)).alias(
                "filled_rows"
            ),
            F.count("cell").alias("distinct_values"),
        )
        .withColumn("coverage", safe_divide("filled_rows", "row_count"))
    )
