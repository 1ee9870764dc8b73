"""Current state, change history and lead times of tenders, compiled across their notices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.aggregates import last_non_null, safe_divide
from tenderloom.functions.parsing import day_first_date, plain_number
from tenderloom.operators.mapping import unpivot_columns
from tenderloom.operators.ordered import OrderedGroups
from tenderloom.plans.notices.cells import with_derived_columns


def get_tender_rows(notices: DataFrame) -> DataFrame:
    """Add the shared derived columns and keep the rows that have an ``ocid``."""
    return with_derived_columns(notices).filter(F.isnotnull("ocid"))


def current(name: str) -> Column:
    """Return an aggregate for a column's most recently published non-null value."""
    return last_non_null(name, "chronology").alias(name)


def publication_aggregates() -> list[Column]:
    """Return aggregates for a tender's release count and its first and last publication dates."""
    return [
        F.count("*").alias("releases"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
    ]


def compile_tender_records(notices: DataFrame) -> DataFrame:
    """Return one record per tender with the latest valid value of each field."""
    tender_rows = get_tender_rows(notices).withColumns(
        {
            "tender_end": day_first_date("tender_end"),
            "estimate_amount": plain_number("estimate_amount"),
        }
    )
    fields = (
        "tender_title",
        "buyer_id",
        "buyer_name",
        "procurement_method",
        "main_category",
    )
    latest_state = tender_rows.groupBy("ocid").agg(
        *publication_aggregates(),
        *map(current, (*fields, "tender_end", "estimate_amount"))
    )
    # Compute distinct counts separately: a combined aggregation would triple the wide rows before the shuffle.
    distinct_counts = tender_rows.groupBy("ocid").agg(
        F.count_distinct("lot_id").alias("lots"),
        F.count_distinct("supplier_key").alias("suppliers"),
    )
    return latest_state.join(distinct_counts, "ocid")


def tender_change_history(notices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each tender's title, deadline and estimate, with validity dates."""
    tracked_fields = {
        "tender_title": F.col("tender_title"),
        "tender_end": day_first_date("tender_end").cast("string"),
        "estimate_amount": plain_number("estimate_amount").cast("string"),
    }
    id_cols = ["ocid", "chronology", "publication_id"]
    unpivoted = unpivot_columns(
        get_tender_rows(notices), id_cols, tracked_fields, "field_name", "field_value"
    )
    field_values = unpivoted.filter(F.isnotnull("field_value"))
    ordered_groups = OrderedGroups(field_values, ["ocid", "field_name"], ["chronology"])

    with_previous = ordered_groups.previous(field_values, "field_value", "value_before")
    changes = with_previous.filter(
        ~F.col("field_value").eqNullSafe(F.col("value_before"))
    )
    versions = ordered_groups.settle(
        changes.withColumn("valid_from", F.col("chronology.published")).drop(
            "value_before"
        )
    )
    numbered_versions = ordered_groups.running_total(versions, F.lit(1), "version_nr")
    return ordered_groups.following(
        numbered_versions, F.struct("valid_from"), "successor"
    ).select(
        "ocid",
        "field_name",
        F.col("version_nr").cast("int"),
        "field_value",
        "publication_id",
        "valid_from",
        F.col("successor.valid_from").alias("valid_to"),
        F.isnull("successor").alias("is_current"),
    )


def tender_lead_times(notices: DataFrame) -> DataFrame:
    """Summarise days from call to award by call year and method, with exact median and 90th percentile.

    Percentiles are computed from a histogram, so each window partition has only one row per distinct day count.
    """
    by_tender = get_tender_rows(notices).groupBy("ocid")
    lead_times = by_tender.agg(
        F.min(F.when(F.col("notice_type") == "call", F.col("published"))).alias(
            "called"
        ),
        F.min(day_first_date("award_date")).alias("awarded"),
        current("procurement_method"),
    ).withColumns(
        {"call_year": F.year("called"), "days": F.datediff("awarded", "called")}
    )
    group_cols = ["call_year", "procurement_method"]
    histogram = (
        lead_times.filter(F.col("days") >= 0)
        .groupBy(*group_cols, "days")
        .agg(F.count("*").alias("tenders"))
    )
    cumulative_counts = histogram.withColumns(
        {
            "within": F.sum("tenders").over(
                Window.partitionBy(*group_cols).orderBy("days")
            ),
            "all": F.sum("tenders").over(Window.partitionBy(*group_cols)),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("within") * 100 >= F.col("all") * percent, F.col("days"))
        )

    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("tenders").alias("tenders"),
        safe_divide(F.sum(F.col("days") * F.col("tenders")), F.sum("tenders")).alias(
            "mean_days"
        ),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )
