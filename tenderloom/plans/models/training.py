"""Shared model utilities for deterministic training input, scoring and metrics reporting."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.arrays import literal_array
from tenderloom.session import get_rows_per_task, get_shuffle_partitions
from tenderloom.storage import store

logger = logging.getLogger(__name__)

# Partial sums merge in nondeterministic order on a cluster. Rounding to this precision hides the floating-point noise.
RESULT_DECIMALS = 6


def repartition_deterministically(
    df: DataFrame, row_count: int, key_cols: Sequence[str]
) -> DataFrame:
    """Partition and sort ``df`` by ``key_cols`` only, so training does not depend on the input file layout."""
    spark = df.sparkSession
    num_partitions = min(
        math.ceil(row_count / get_rows_per_task(spark)), get_shuffle_partitions(spark)
    )
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Compute a linear model's raw score for the sparse vector in ``features``.

    Only the weights are embedded in the query plan. ``model.transform`` would also include the training summary,
    which cannot be serialised in a session that has used Spark observations.
    """
    weights = literal_array(model.coefficients.toArray().tolist(), "double")
    vector = F.unwrap_udt("features")
    terms = F.zip_with(
        vector["indices"],
        vector["values"],
        lambda index, value: F.get(weights, index) * value,
    )
    return F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)


@dataclass(frozen=True)
class Predictions:
    """Model predictions (``rows``) and a single row of holdout evaluation metrics (``quality``)."""

    rows: DataFrame
    quality: DataFrame

    def report(self, model_name: str, path: str) -> DataFrame:
        """Write the evaluation metrics to ``path``, log them, and return the predictions."""
        metrics = store(
            self.quality.select(F.lit(model_name).alias("model"), "*"), path
        ).first()
        logger.info("Held-out quality: %s", metrics.asDict())
        return self.rows
