"""TOPSIS scores (Hwang and Yoon, 1981): each row's relative closeness to the riskiest profile of its month."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.arrays import l2_norm, literal_array, bind_once
from tenderloom.functions.text import column


@dataclass(frozen=True)
class Criterion:
    """A column that contributes to a score, with its direction and weight."""

    name: str
    higher_is_riskier: bool = True
    weight: float = 1.0

    @property
    def riskiness(self) -> Column:
        """The column, negated if necessary so that higher is riskier."""
        return column(self.name) if self.higher_is_riskier else -column(self.name)


def add_topsis_scores(
    df: DataFrame, period_col: str, criteria_by_score: Mapping[str, Sequence[Criterion]]
) -> DataFrame:
    """Add a score from 0 to 1 for each entry in ``criteria_by_score``, comparing rows within their calendar period.

    A row with a null criterion gets a null score and is excluded from that score's statistics. Criteria are
    divided by their Euclidean norm, so units do not matter. If all rows are identical, the score is 0.5.

    All scores share one aggregate. It has only one row per calendar period, so it is small enough to broadcast
    and the scored rows are never shuffled.
    """
    criterion_values = []
    for criteria in criteria_by_score.values():
        is_complete = reduce(
            and_, [column(criterion.name).isNotNull() for criterion in criteria]
        )
        criterion_values += [
            F.when(is_complete, criterion.riskiness) for criterion in criteria
        ]
    values_df = df.withColumn("_values", F.array(*criterion_values))

    period_stats = (
        values_df.select(
            period_col, F.posexplode_outer("_values").alias("place", "value")
        )
        .groupBy(period_col, "place")
        .agg(
            F.min("value").alias("safest"),
            F.max("value").alias("riskiest"),
            _euclidean_norm(F.col("value")).alias("norm"),
        )
        .groupBy(period_col)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "safest", "riskiest", "norm"))
            ).alias("_summaries")
        )
    )

    score_cols, start = {}, 1
    for name, criteria in criteria_by_score.items():
        dist_to_safest, dist_to_riskiest = (
            _weighted_distance(ideal, start, criteria)
            for ideal in ("safest", "riskiest")
        )
        score_cols[name] = bind_once(
            F.array(dist_to_safest, dist_to_riskiest), _relative_closeness
        )
        start += len(criteria)
    return (
        values_df.join(F.broadcast(period_stats), period_col, "left")
        .withColumns(score_cols)
        .drop("_values", "_summaries")
    )


def _weighted_distance(ideal: str, start: int, criteria: Sequence[Criterion]) -> Column:
    """Return the weighted distance to an ideal solution, over the criteria starting at 1-based index ``start``."""

    def normalized_diff(value: Column, summary: Column) -> Column:
        return (value - summary[ideal]) / F.when(
            summary["norm"] > 0, summary["norm"]
        ).otherwise(1.0)

    diffs = F.zip_with(
        F.slice("_values", start, len(criteria)),
        F.slice("_summaries", start, len(criteria)),
        normalized_diff,
    )
    weights = literal_array([criterion.weight for criterion in criteria], "double")
    return l2_norm(F.zip_with(diffs, weights, lambda diff, weight: diff * weight))


def _relative_closeness(distances: Column) -> Column:
    dist_to_safest = distances[0]
    dist_to_riskiest = distances[1]
    return F.when(dist_to_safest + dist_to_riskiest == 0, 0.5).otherwise(
        dist_to_safest / (dist_to_safest + dist_to_riskiest)
    )


def _euclidean_norm(value: Column) -> Column:
    """Compute the Euclidean norm as an aggregate, rescaling values whose squares would overflow or underflow a double."""

    def scaled_norm(factor: float) -> Column:
        scaled = value * factor
        return F.sqrt(F.sum(scaled * scaled)) / factor

    max_abs = F.greatest(F.max(value), -F.min(value))
    return (
        F.when(max_abs > 1e140, scaled_norm(2**-600))
        .when(max_abs < 1e-140, scaled_norm(2.0**600))
        .otherwise(scaled_norm(1))
    )
