"""Run the models on a directory of tables. Holdout metrics are logged and written to ``report`` or a scratch path."""

from pyspark.sql import DataFrame, SparkSession

from tenderloom.plans.indicators.queries import read_readings
from tenderloom.plans.indicators.readings import get_latest_readings
from tenderloom.plans.indicators.risk import INDICATORS
from tenderloom.plans.models import districts, tenders
from tenderloom.sources.tables import read_table
from tenderloom.storage import new_scratch_path


def predict_missing_category(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Predict the procurement category of every tender outside the training set."""
    predictions = tenders.predict_missing_category(
        read_table(spark, data_dir, "notices")
    )
    return predictions.report("category", report or new_scratch_path(spark, "quality"))


def predict_single_bid(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Return the predicted single-bid probability and the actual outcome for recent lots."""
    predictions = tenders.predict_single_bid(read_table(spark, data_dir, "notices"))
    return predictions.report(
        "single_bid", report or new_scratch_path(spark, "quality")
    )


def estimate_award_amounts(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Estimate the amount of every award outside the training set."""
    predictions = tenders.estimate_award_amounts(read_table(spark, data_dir, "notices"))
    return predictions.report(
        "award_amount", report or new_scratch_path(spark, "quality")
    )


def cluster_district_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group districts with similar indicators into five clusters, each of which could share a prevention plan."""
    return districts.cluster_district_profiles(
        get_latest_readings(*read_readings(spark, data_dir)), INDICATORS
    )
