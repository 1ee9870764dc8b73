"""Reporting tables and chart time series built from imported readings.

Windows are partitioned by district and indicator, so partition size is bounded by the number of months.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.parsing import format_period
from tenderloom.functions.text import column
from tenderloom.plans.regions.tree import RegionSettings
from tenderloom.schemas import DOUBLE

DEFAULT_PERIOD = "2026_03"


def filter_period(
    df: DataFrame, period: str | None, default: str = DEFAULT_PERIOD
) -> DataFrame:
    """Filter rows to the month ``period``, falling back to ``default`` if none is given."""
    return df.filter(F.col("time_period") == (period or default))


def add_missing_indicators(wide_df: DataFrame, slugs: Sequence[str]) -> DataFrame:
    """Add an all-null column for each of ``slugs`` that was not imported."""
    return wide_df.withColumns(
        {
            slug: F.lit(None).cast(DOUBLE)
            for slug in slugs
            if slug not in wide_df.columns
        }
    )


def select_districts(regions: DataFrame, settings: RegionSettings) -> DataFrame:
    """Return non-orphan districts as ``region_code``, ``district_name``, ``dept_code``, ``dept_name``."""
    districts = regions.filter(settings.is_district() & ~F.col("orphan"))
    selected_df = districts.select("code", "region_name", "parent_code", "parent_name")
    return selected_df.toDF("region_code", "district_name", "dept_code", "dept_name")


def drill_down(
    wide_df: DataFrame,
    districts: DataFrame,
    slugs: Sequence[str],
    period: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Return one row per district with its readings for one month, optionally filtered by department."""
    if department is not None:
        districts = districts.filter(F.col("dept_code") == department)
    joined_df = districts.join(
        add_missing_indicators(filter_period(wide_df, period), slugs),
        "region_code",
        "left",
    )
    period_col = F.lit(period or DEFAULT_PERIOD).alias("time_period")
    result_df = joined_df.select(*districts.columns, period_col, *map(column, slugs))
    return result_df.withColumnRenamed("region_code", "district_code")


def indicator_series(observations: DataFrame) -> DataFrame:
    """Return each monthly series from first to last reading, with null-filled gaps and month-over-month change."""
    window = Window.partitionBy("region_code", "slug").orderBy("period_start")
    month = F.col("period_start")
    is_consecutive = F.lag(month).over(window) == F.add_months(month, -1)
    months_to_next = F.coalesce(
        F.months_between(F.lead(month).over(window), month).cast("int"), F.lit(1)
    )
    intervals_df = observations.withColumns(
        {
            "before": F.when(is_consecutive, F.lag("reading").over(window)),
            "months": months_to_next,
        }
    )
    # Explode each reading into its own month plus any missing months before the next reading.
    month_offset = F.col("step")
    return (
        intervals_df.withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.col("months") - 1))
        )
        .select(
            "region_code",
            "slug",
            format_period(F.add_months(month, month_offset)).alias("time_period"),
            F.when(month_offset == 0, F.col("reading")).alias("reading"),
            F.when(month_offset == 0, F.col("before"))
            .when(month_offset == 1, F.col("reading"))
            .alias("previous_reading"),
        )
        .withColumn("monthly_change", F.col("reading") - F.col("previous_reading"))
    )


def cumulative_to_period(observations: DataFrame, fiscal_start_month: int) -> DataFrame:
    """Compute running totals for each series, both overall and fiscal year-to-date."""
    if not 1 <= fiscal_start_month <= 12:
        raise ValueError("The fiscal year must start in a month from 1 to 12")
    fiscal_year = F.year("period_start") - (
        F.month("period_start") < fiscal_start_month
    ).cast("int")
    running_window = Window.orderBy("time_period").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return observations.withColumn("fiscal_year", fiscal_year).select(
        "region_code",
        "slug",
        "time_period",
        "reading",
        F.sum("reading")
        .over(running_window.partitionBy("region_code", "slug"))
        .alias("running_total"),
        "fiscal_year",
        F.sum("reading")
        .over(running_window.partitionBy("region_code", "slug", "fiscal_year"))
        .alias("fiscal_total"),
    )


def roll_up_indicators(
    observations: DataFrame, districts: DataFrame, settings: RegionSettings
) -> DataFrame:
    """Aggregate readings at department and national level. Orphan districts are only included nationally."""
    group_keys = ["time_period", "slug"]
    is_national = F.grouping("dept_code") == 1
    grouped = observations.join(districts, "region_code", "left").groupingSets(
        [["dept_code", *group_keys], group_keys], "dept_code", *group_keys
    )
    summaries = grouped.agg(
        F.when(is_national, settings.root_type)
        .otherwise(settings.district_layers[0].parent_type)
        .alias("geo_type"),
        F.when(is_national, settings.root_code)
        .otherwise(F.col("dept_code"))
        .alias("code"),
        F.count("*").alias("districts"),
        F.sum("reading").alias("total"),
        F.avg("reading").alias("mean"),
        F.min("reading").alias("lowest"),
        F.max("reading").alias("highest"),
    )
    return summaries.filter(F.isnotnull("code")).select(
        "geo_type",
        "code",
        *group_keys,
        "districts",
        "total",
        "mean",
        "lowest",
        "highest"
    )
