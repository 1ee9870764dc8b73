"""Fire risk per district and month: four factor scores, an overall score and a risk class."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import is_present, set_when_present
from tenderloom.operators.joins import join_lookup
from tenderloom.operators.lookups import Lookups
from tenderloom.operators.ordered import earliest_per_key
from tenderloom.operators.topsis import Criterion, add_topsis_scores
from tenderloom.plans.indicators.readings import DISTRICT_MONTH_KEY
from tenderloom.plans.indicators.views import add_missing_indicators
from tenderloom.storage import materialize


def _protective_criterion(name: str) -> Criterion:
    return Criterion(name, higher_is_riskier=False)


FACTORS = {
    "threat": (
        Criterion("heat"),
        _protective_criterion("rainfall"),
        _protective_criterion("greenness"),
    ),
    "assets": (Criterion("residents"), Criterion("dwellings"), Criterion("woodland")),
    "fragility": (Criterion("dependants"), Criterion("seniors"), Criterion("hardship")),
    "unreadiness": (
        _protective_criterion("brigades"),
        _protective_criterion("funding"),
        _protective_criterion("responders"),
    ),
}
INDICATORS = tuple(
    criterion.name for criteria in FACTORS.values() for criterion in criteria
)
NUM_RISK_CLASSES = 5


def composite_risk(
    wide_readings: DataFrame,
    factors: Mapping[str, Sequence[Criterion]] = FACTORS,
    factor_weights: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute TOPSIS scores within each month: each factor from its indicators, then ``risk_score`` from the factors."""
    indicator_names = [
        criterion.name for criteria in factors.values() for criterion in criteria
    ]
    readings = materialize(
        add_missing_indicators(wide_readings, indicator_names), "readings"
    )
    # Materialize: the second pass compares scores with their min and max for equality, so both must use the same result.
    factor_scores = materialize(
        add_topsis_scores(readings, "time_period", factors).select(
            *DISTRICT_MONTH_KEY, *factors
        ),
        "factor_scores",
    )
    overall_criteria = [
        Criterion(name, weight=(factor_weights or {}).get(name, 1.0))
        for name in factors
    ]
    return add_topsis_scores(
        factor_scores, "time_period", {"risk_score": overall_criteria}
    ).select(*factor_scores.columns, "risk_score")


def risk_classes(
    scores: DataFrame, lookups: Lookups, locales: Sequence[str]
) -> DataFrame:
    """Bucket scores into five equal-width classes, each labelled in the first of ``locales`` that has a label."""
    candidate_labels = lookups.rows("risk_label").filter(
        is_present("title") & F.col("ref_code").isin(list(locales))
    )
    locale_priority = F.array_position(F.lit(list(locales)), F.col("ref_code"))
    labels = earliest_per_key(
        candidate_labels, ["code"], [locale_priority, "row_id"]
    ).select(
        "code",
        F.col("title").alias("risk_label"),
        F.col("ref_code").alias("label_locale"),
    )
    bucket = F.least(
        F.floor(F.col("risk_score") * NUM_RISK_CLASSES) + 1, F.lit(NUM_RISK_CLASSES)
    ).cast("int")
    classified = scores.select(
        *DISTRICT_MONTH_KEY,
        "risk_score",
        set_when_present("risk_score", bucket).alias("risk_class")
    )
    with_join_key = classified.withColumn("code", F.col("risk_class").cast("string"))
    return join_lookup(with_join_key, lookups.join_side(labels), "code").drop("code")
