"""K-means clustering of districts by indicator profile."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.arrays import l2_norm
from tenderloom.functions.text import column
from tenderloom.plans.indicators.views import add_missing_indicators
from tenderloom.plans.models.training import repartition_deterministically
from tenderloom.session import run_concurrently
from tenderloom.storage import materialize

# A standard deviation this small relative to the mean is floating-point error from averaging, not real variation.
_STDDEV_EPSILON = 1e-12


def standardise_profiles(wide_df: DataFrame, slugs: Sequence[str]) -> DataFrame:
    """Return each district's ``profile``: its mean readings as z-scores across districts.

    Districts with a missing indicator are dropped.
    """
    by_district = add_missing_indicators(wide_df, slugs).groupBy("region_code")
    means_df = by_district.agg(*[F.avg(column(slug)).alias(slug) for slug in slugs])
    complete_df = materialize(means_df.dropna(), "district_means")
    stats = complete_df.agg(
        *[F.array(F.avg(column(slug)), F.stddev_pop(column(slug))) for slug in slugs]
    ).first()
    z_scores = [
        (
            (column(slug) - mean) / stddev
            if stddev and stddev > _STDDEV_EPSILON * abs(mean)
            else F.lit(0.0)
        )
        for slug, (mean, stddev) in zip(slugs, stats)
    ]
    return complete_df.select("region_code", F.array(*z_scores).alias("profile"))


def cluster_district_profiles(
    wide_df: DataFrame, slugs: Sequence[str], k: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign districts to at most ``k`` k-means clusters, using the lowest-cost of ``num_runs`` seeded runs.

    ``distance`` is the Euclidean distance from a district's profile to its cluster centroid.
    """
    profiles = standardise_profiles(wide_df, slugs)
    row_count, has_variance = profiles.agg(
        F.count("*"), F.min("profile") != F.max("profile")
    ).first()
    clustered_df = profiles.withColumn("cluster_id", F.lit(0))
    if has_variance:
        feature_vector = array_to_vector(
            F.transform("profile", lambda score: F.round(score, 9))
        )
        features_df = profiles.withColumn("features", feature_vector)
        train_df = repartition_deterministically(
            features_df, row_count, ["region_code"]
        )
        estimators = [
            KMeans(k=k, seed=seed, predictionCol="cluster_id")
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            wide_df.sparkSession, lambda estimator: estimator.fit(train_df), estimators
        )
        best_model = min(
            models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
        )
        clustered_df = best_model.transform(features_df)

    centroid = F.array(*[F.avg(F.col("profile")[index]) for index in range(len(slugs))])
    centroids_df = clustered_df.groupBy("cluster_id").agg(centroid.alias("centre"))
    distance = l2_norm(
        F.zip_with("profile", "centre", lambda score, mean: score - mean)
    ).alias("distance")
    return clustered_df.join(F.broadcast(centroids_df), "cluster_id").select(
        "region_code", "cluster_id", distance
    )
