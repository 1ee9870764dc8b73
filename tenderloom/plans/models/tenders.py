"""Tender notice models. Each trains on the years before ``first_test_year``; the remaining years are held out.

Tokens and categorical values are hashed into fixed-size feature vectors, so model size does not grow with the
number of buyers, suppliers or tokens, and values unseen in training need no special handling.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.aggregates import safe_divide
from tenderloom.functions.parsing import day_first_date, plain_number
from tenderloom.operators.ordered import earliest_per_key
from tenderloom.operators.years import YEAR_COLUMN
from tenderloom.plans.models.training import (
    RESULT_DECIMALS,
    Predictions,
    repartition_deterministically,
    linear_score,
)
from tenderloom.plans.notices.cells import with_derived_columns
from tenderloom.plans.notices.exports import NOTICE_KEY
from tenderloom.plans.tenders.market import contests, get_current_awards
from tenderloom.schemas import DOUBLE, STRING
from tenderloom.sources.tables import ROW_POSITION
from tenderloom.storage import materialize

FIRST_TEST_YEAR = 2022

_NUM_TEXT_FEATURES = 2**16
_NUM_TABULAR_FEATURES = 2**14
_MAX_ITERATIONS = 20
_MAX_LOG_AMOUNT = 37.0

_TENDER_FEATURE_COLUMNS = (
    "procedure_type",
    "main_category",
    "sector",
    "nature",
    "national_or_european",
    "award_criterion",
)


def _split_training_rows(
    df: DataFrame, is_training: Column, *columns: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Select ``columns``, materialize them once for reuse, and split into training and scoring sets."""
    examples = materialize(
        df.select(*columns, F.coalesce(is_training, F.lit(False)).alias("trains")),
        "examples",
    )
    return examples.filter("trains"), examples.filter(~F.col("trains"))


def _build_tabular_features(
    categorical_cols: Sequence[str], numeric_cols: Mapping[str, Column]
) -> tuple[list[Column], FeatureHasher]:
    """Return the feature columns and their hasher. Numeric features are zero-filled and get a missing-value flag."""
    features = {name: F.col(name) for name in categorical_cols}
    for name, numeric_col in numeric_cols.items():
        features |= {
            name: F.coalesce(numeric_col, F.lit(0.0)),
            f"no_{name}": numeric_col.isNull().cast(DOUBLE),
        }
    hasher = FeatureHasher(
        numFeatures=_NUM_TABULAR_FEATURES,
        inputCols=list(features),
        outputCol="features",
    )
    return [feature.alias(name) for name, feature in features.items()], hasher


def _log_estimate() -> Column:
    """Return the log of the tender estimate in units of 100,000, so that a typical estimate is near zero."""
    estimate = plain_number("estimate_amount").cast(DOUBLE)
    return F.when(estimate > 1, F.log(estimate / 100_000))


def predict_missing_category(
    notices: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> Predictions:
    """Classify tenders as goods, works or services using naive Bayes on their title, description and keywords."""
    tenders = earliest_per_key(
        with_derived_columns(notices).filter(F.isnotnull("tender_key")),
        ["tender_key"],
        ROW_POSITION,
    )
    text = F.lower(F.concat_ws(" ", "tender_title", "tender_description", "keywords"))
    tokens = F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)
    ).alias("words")
    is_training = F.isnotnull("main_category") & (F.col(YEAR_COLUMN) < first_test_year)
    train_df, scoring_df = _split_training_rows(
        tenders,
        is_training,
        "tender_key",
        F.col("main_category").alias("known_category"),
        tokens,
    )

    # The model only indexes categories that appear in the training set.
    classes = sorted(
        category
        for (category,) in train_df.select("known_category").distinct().collect()
    )
    category, confidence = F.lit(None).cast(STRING), F.lit(None).cast(DOUBLE)
    if classes:
        hasher = HashingTF(
            numFeatures=_NUM_TEXT_FEATURES,
            binary=True,
            inputCol="words",
            outputCol="features",
        )
        label = F.array_position(F.lit(classes), F.col("known_category")) - 1
        model = NaiveBayes().fit(hasher.transform(train_df.withColumn("label", label)))
        scoring_df = model.transform(hasher.transform(scoring_df))
        category = F.get(F.lit(classes), F.col("prediction").cast("int"))
        confidence = F.round(
            F.array_max(vector_to_array(F.col("probability"))), RESULT_DECIMALS
        )
    predictions_df = scoring_df.select(
        "tender_key",
        "known_category",
        category.alias("predicted_category"),
        confidence.alias("confidence"),
    )
    predictions_df = materialize(predictions_df, "predicted_categories")
    is_correct = (F.col("known_category") == F.col("predicted_category")).cast("int")
    return Predictions(
        predictions_df,
        predictions_df.agg(
            F.count(is_correct).alias("held_out"), F.avg(is_correct).alias("accuracy")
        ),
    )


def predict_single_bid(
    notices: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> Predictions:
    """Predict each lot's single-bid probability using logistic regression on features known before bidding closes."""
    key_cols = ["publication_id", "lot_id"]
    days_open = F.datediff(day_first_date("tender_end"), "published")
    numeric_cols = {
        "log_estimate": _log_estimate(),
        "log_months_open": F.when(days_open > 0, F.log(days_open / 30)),
    }
    feature_cols, hasher = _build_tabular_features(
        [*_TENDER_FEATURE_COLUMNS, "is_digital", "buyer_type"], numeric_cols
    )
    dated_lots = contests(notices).filter(F.isnotnull(YEAR_COLUMN))
    single_bid = (F.col("bids") == 1).alias("single_bid")
    train_df, scoring_df = _split_training_rows(
        dated_lots,
        F.col(YEAR_COLUMN) < first_test_year,
        *key_cols,
        single_bid,
        *feature_cols,
    )

    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if("single_bid")
    ).first()
    probability = F.lit(positive_count / train_count if train_count else None).cast(
        DOUBLE
    )
    if 0 < positive_count < train_count:
        labelled_df = repartition_deterministically(
            train_df, train_count, key_cols
        ).withColumn("label", F.col("single_bid").cast(DOUBLE))
        model = LogisticRegression(maxIter=_MAX_ITERATIONS, regParam=0.01).fit(
            hasher.transform(labelled_df)
        )
        scoring_df = hasher.transform(scoring_df)
        probability = F.round(1 / (1 + F.exp(-linear_score(model))), RESULT_DECIMALS)
    predictions_df = materialize(
        scoring_df.select(*key_cols, "single_bid", probability.alias("probability")),
        "single_bid_chances",
    )
    return Predictions(predictions_df, _area_under_curve(predictions_df))


def _area_under_curve(predictions_df: DataFrame) -> DataFrame:
    """Compute the ROC AUC of single-bid predictions from a score histogram with at most 10,001 bins."""
    by_score = predictions_df.filter(F.isnotnull("probability")).groupBy(
        F.round("probability", 4).alias("score")
    )
    histogram = by_score.agg(
        F.count_if("single_bid").cast(DOUBLE).alias("yes"),
        F.count_if(~F.col("single_bid")).alias("no"),
    )
    negatives_below = F.sum("no").over(Window.orderBy("score")) - F.col("no") / 2
    return histogram.withColumn("wins", F.col("yes") * negatives_below).agg(
        F.coalesce(F.sum(F.col("yes") + F.col("no")).cast("long"), F.lit(0)).alias(
            "held_out"
        ),
        safe_divide(F.sum("wins"), F.sum("yes") * F.sum("no")).alias(
            "area_under_curve"
        ),
    )


def estimate_award_amounts(
    notices: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> Predictions:
    """Estimate euro award amounts that are undisclosed or a placeholder of 1, using regression on the log amount."""
    euro_awards = get_current_awards(notices).filter(
        F.coalesce("award_currency", F.lit("EUR")) == "EUR"
    )
    awards = euro_awards.withColumns(
        {
            "known_amount": F.when(F.col("amount") > 1, F.col("amount")),
            "is_lot": F.isnotnull("lot_id"),
        }
    )
    feature_cols, hasher = _build_tabular_features(
        [*_TENDER_FEATURE_COLUMNS, "is_lot"], {"log_estimate": _log_estimate()}
    )
    is_training = F.isnotnull("known_amount") & (F.col(YEAR_COLUMN) < first_test_year)
    train_df, scoring_df = _split_training_rows(
        awards, is_training, *NOTICE_KEY, "known_amount", *feature_cols
    )

    log_actual = F.log("known_amount")
    train_count, log_median = train_df.agg(
        F.count("*"), F.percentile_approx(log_actual, 0.5)
    ).first()
    predicted_amount = F.lit(None).cast(DOUBLE)
    if train_count:
        labelled_df = repartition_deterministically(
            train_df, train_count, NOTICE_KEY
        ).withColumn("label", log_actual)
        model = LinearRegression(
            maxIter=_MAX_ITERATIONS, regParam=0.01, solver="l-bfgs"
        ).fit(hasher.transform(labelled_df))
        scoring_df = hasher.transform(scoring_df)
        clipped_score = F.least(
            F.greatest(linear_score(model), F.lit(0.0)), F.lit(_MAX_LOG_AMOUNT)
        )
        predicted_amount = F.exp(F.round(clipped_score, RESULT_DECIMALS))
    predictions_df = materialize(
        scoring_df.select(
            *NOTICE_KEY, "known_amount", predicted_amount.alias("predicted_amount")
        ),
        "award_estimates",
    )
    metrics_df = predictions_df.agg(
        F.count(log_actual).alias("held_out"),
        F.avg(F.abs(log_actual - F.log("predicted_amount"))).alias("log_error"),
        F.avg(F.abs(log_actual - F.lit(log_median))).alias("log_error_of_median"),
    )
    return Predictions(predictions_df, metrics_df)
