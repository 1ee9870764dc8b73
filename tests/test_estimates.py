"""Tests that compare approximate aggregates with exact results and evaluate models on held-out data."""

import bisect
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenderloom.plans.indicators.sql import INDICATOR_VALUES
from tenderloom.plans.models import queries as models
from tenderloom.plans.models import tenders as tender_models
from tenderloom.plans.spending.agreements import QUANTILES, order_value_quantiles
from tenderloom.plans.spending.queries import approx_order_value_quantiles
from tenderloom.plans.tenders.queries import approx_distinct_suppliers
from tenderloom.plans.tenders.sql import CONTESTS, EXACT_DISTINCT_FIRMS
from tenderloom.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def test_approx_distinct_suppliers_is_exact_at_low_cardinality(spark, mangled_dir):
    assert_matches_sql(
        approx_distinct_suppliers(spark, mangled_dir), EXACT_DISTINCT_FIRMS, mangled_dir
    )


def test_approx_distinct_suppliers_is_within_five_percent_at_high_cardinality(
    spark, tmp_path
):
    row_number = F.explode(F.sequence(F.lit(0), F.lit(99_999)))
    notices_df = make_df(
        spark, "notices", {"cpv_code": "45", "buyer_id": "B"}
    ).withColumn("source_row", row_number)
    column_exprs = {
        "supplier_id": "string(source_row % 60000)",
        "publication_date": "'1-1-' || (2020 + source_row div 50000)",
    }
    notices_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).write.parquet(f"{tmp_path}/notices.parquet")
    assert collect_sorted_rows(
        approx_distinct_suppliers(spark, str(tmp_path)),
        "pub_year",
        "award_rows",
        "suppliers",
    ) == [
        (None, 100_000, pytest.approx(60_000, rel=0.05)),
        *[(year, 50_000, pytest.approx(50_000, rel=0.05)) for year in (2020, 2021)],
    ]


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, large_dir):
    po_lines = pq.read_table(
        f"{large_dir}/po_lines.parquet", columns=["material_group", "gross_value"]
    ).to_pydict()
    values_by_group = defaultdict(list)
    for group, value in zip(*po_lines.values()):
        if value is not None:
            values_by_group[group or None].append(value)
    for row in approx_order_value_quantiles(spark, large_dir).collect():
        values = sorted(values_by_group.pop(row.material_group))
        assert (row.line_rows, row.lowest, row.highest) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in QUANTILES.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
    assert not values_by_group


def test_quantiles_preserve_decimal_precision_for_large_values(spark):
    large_value = Decimal("-9999999999999999.99")
    assert collect_sorted_rows(
        order_value_quantiles(make_df(spark, "po_lines", {"gross_value": large_value}))
    ) == [(None, 1, *[large_value] * 6)]


def test_category_model_meets_accuracy_threshold(spark, large_dir, tmp_path):
    predictions_pdf = models.predict_missing_category(
        spark, large_dir, f"{tmp_path}/quality"
    ).toPandas()
    labeled_pdf = predictions_pdf.dropna(subset="known_category")
    accuracy = (labeled_pdf.known_category == labeled_pdf.predicted_category).mean()
    assert (
        accuracy >= 0.8
        and predictions_pdf.confidence.between(0, 1).all()
        and predictions_pdf.tender_key.is_unique
    )
    assert spark.read.parquet(f"{tmp_path}/quality").first().accuracy == pytest.approx(
        accuracy
    )


def test_single_bid_model_meets_auc_threshold(spark, large_dir, tmp_path):
    predictions_df = models.predict_single_bid(spark, large_dir, f"{tmp_path}/quality")
    holdout_sql = f"SELECT publication_id, lot_id, bids = 1 AS single_bid FROM {CONTESTS} WHERE pub_year >= 2022"
    assert_matches_sql(predictions_df.drop("probability"), holdout_sql, large_dir)
    predictions_pdf = predictions_df.toPandas()
    num_positives = predictions_pdf.single_bid.sum()
    num_negatives = (~predictions_pdf.single_bid).sum()
    auc = (
        predictions_pdf.probability.rank()[predictions_pdf.single_bid].mean()
        - (num_positives + 1) / 2
    ) / num_negatives
    assert auc >= 0.7 and predictions_pdf.probability.between(0, 1).all()
    assert spark.read.parquet(
        f"{tmp_path}/quality"
    ).first().area_under_curve == pytest.approx(auc, abs=1e-3)


def test_amount_model_beats_median_baseline_and_ignores_partitioning_and_holdout_labels(
    spark, large_dir
):
    notices_df = read_table(spark, large_dir, "notices")
    estimates = tender_models.estimate_award_amounts(notices_df)
    metrics = estimates.quality.first()
    assert (
        metrics.held_out > 500
        and metrics.log_error <= 0.8 * metrics.log_error_of_median
    )

    perturbed_amount = F.when(
        F.col("publication_date").endswith("2022"), "5"
    ).otherwise(F.col("award_amount"))
    perturbed_estimates = tender_models.estimate_award_amounts(
        notices_df.withColumn("award_amount", perturbed_amount).repartition(5)
    )
    assert collect_sorted_rows(
        perturbed_estimates.rows.drop("known_amount")
    ) == collect_sorted_rows(estimates.rows.drop("known_amount"))


def test_clusters_are_compact_and_report_distance_to_centroid(spark, large_dir):
    clusters = (
        models.cluster_district_profiles(spark, large_dir)
        .toPandas()
        .set_index("region_code")
        .sort_index()
    )
    means = (
        run_sql(INDICATOR_VALUES, large_dir)
        .to_pandas()
        .pivot_table("reading", "region_code", "slug")
        .dropna()
    )
    z_scores = (means - means.mean()) / means.std(ddof=0)
    distances = np.linalg.norm(
        z_scores - z_scores.groupby(clusters.cluster_id).transform("mean"), axis=1
    )
    assert list(clusters.index) == list(z_scores.index) and set(
        clusters.cluster_id
    ) == set(range(5))
    assert clusters.distance.to_numpy() == pytest.approx(distances)
    assert (distances**2).sum() <= 0.55 * (z_scores**2).to_numpy().sum()


CONTEST = {"supplier_id": "s", "bid_count": "1"}
RECENT = CONTEST | {
    "publication_id": "2",
    "tender_ref": "2",
    "publication_date": "1-1-2022",
}
EARLIER = CONTEST | {
    "publication_id": "1",
    "tender_ref": "1",
    "publication_date": "1-1-2020",
}
TRAINING_ROW = {"category": "Werken", "award_amount": "100"}


@pytest.mark.parametrize(
    ("model", "output", "learnt"),
    [
        (tender_models.predict_missing_category, "predicted_category", "works"),
        (tender_models.predict_single_bid, "probability", 1.0),
        (tender_models.estimate_award_amounts, "predicted_amount", pytest.approx(100)),
    ],
)
def test_models_handle_empty_and_single_row_training_sets(spark, model, output, learnt):
    assert collect_sorted_rows(
        model(make_df(spark, "notices", RECENT)).rows, output
    ) == [(None,)]
    assert collect_sorted_rows(
        model(make_df(spark, "notices", EARLIER | TRAINING_ROW, RECENT)).rows, output
    ) == [(learnt,)]


def test_identical_districts_form_one_cluster(spark, tmp_path):
    values = dict.fromkeys(models.INDICATORS, 0.1)
    data_dir = write_tables(
        tmp_path,
        indicator_catalog=[
            {"slug": slug, "title": slug, "visible_on_platform": "y"} for slug in values
        ],
        boundary_features=[
            {"layer": "districts", "props": {"district_code": code}} for code in "ab"
        ],
        indicator_readings=[
            {"region_code": code, "time_period": f"2025_0{month}", **values}
            for month, code in enumerate("aaab", 1)
        ],
    )
    assert collect_sorted_rows(models.cluster_district_profiles(spark, data_dir)) == [
        ("a", 0, 0.0),
        ("b", 0, 0.0),
    ]
