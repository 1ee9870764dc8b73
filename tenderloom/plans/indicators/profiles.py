"""Rank a deployment's departments by the fire risk of their districts in a given month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.operators.joins import join_group_aggregates
from tenderloom.operators.ordered import OrderedGroups
from tenderloom.plans.indicators.importing import ImportJob
from tenderloom.plans.indicators.readings import DISTRICT_MONTH_KEY
from tenderloom.plans.indicators.risk import FACTORS, INDICATORS, composite_risk
from tenderloom.plans.indicators.views import filter_period
from tenderloom.plans.regions.tree import REGION_KEY, open_region_table
from tenderloom.sources.stored import StoredTable
from tenderloom.storage import materialize

COMPARISON_DECIMALS = 9
"""Decimal places used to compare scores, so that floating-point summation order does not affect ranks."""


def read_month_values(
    spark: SparkSession, job: ImportJob, dataset: str, period: str | None = None
) -> DataFrame:
    """Read a dataset's values for one month (default: ``job.default_period``), scanning only that partition."""
    values = StoredTable.open(spark, f"{job.folder_of(dataset)}/values").read()
    return filter_period(values, period, job.default_period)


def department_profiles(
    spark: SparkSession, job: ImportJob, dataset: str, period: str | None = None
) -> DataFrame:
    """Return each department's district counts, mean factor and risk scores, ``risk_rank`` and riskiest district.

    Each district is scored relative to all others, including orphans. Tied departments share a rank, and ties between
    districts are broken by smallest code. A department with no scored districts has null scores and a null rank.
    """
    pivot_exprs = [
        F.max(F.when(F.col("slug") == slug, F.col("reading"))).alias(slug)
        for slug in INDICATORS
    ]
    wide_readings = (
        read_month_values(spark, job, dataset, period)
        .groupBy(*DISTRICT_MONTH_KEY)
        .agg(*pivot_exprs)
    )
    scores = (
        composite_risk(wide_readings)
        .dropna(subset="risk_score")
        .withColumnRenamed("region_code", "code")
    )

    regions = open_region_table(spark, job.output).read()
    negated_score = -F.round("risk_score", COMPARISON_DECIMALS)
    districts = regions.filter(job.regions.is_district() & ~F.col("orphan")).join(
        scores, "code", "left"
    )
    summaries = districts.groupBy("parent_type", "parent_code").agg(
        F.count("*").alias("districts"),
        F.count("risk_score").alias("scored_districts"),
        *[F.avg(score_col).alias(score_col) for score_col in (*FACTORS, "risk_score")],
        F.min(F.when(negated_score.isNotNull(), F.struct(negated_score, "code")))[
            "code"
        ].alias("riskiest_district"),
    )
    departments = regions.filter(job.regions.is_department()).select(
        *REGION_KEY, "region_name"
    )
    profiles = departments.join(
        summaries.toDF(*REGION_KEY, *summaries.columns[2:]), list(REGION_KEY), "left"
    )
    profiles = materialize(profiles.withColumn("falling", negated_score), "profiles")

    score_counts = profiles.dropna(subset="falling").groupBy("falling").count()
    cumulative_counts = OrderedGroups(profiles, [], ["falling"]).running_total(
        score_counts, "count", "so_far"
    )
    ranks = cumulative_counts.select(
        "falling", (F.col("so_far") - F.col("count") + 1).cast("int").alias("risk_rank")
    )
    return join_group_aggregates(profiles, ranks, ["falling"]).select(
        F.col("code").alias("dept_code"),
        F.col("region_name").alias("dept_name"),
        F.lit(period or job.default_period).alias("time_period"),
        *[
            F.coalesce(count_col, F.lit(0)).alias(count_col)
            for count_col in ("districts", "scored_districts")
        ],
        *FACTORS,
        "risk_score",
        "risk_rank",
        "riskiest_district",
    )
