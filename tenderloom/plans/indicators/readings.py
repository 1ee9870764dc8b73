"""Reduce wide-format readings, including late arrivals and corrections, to one per district, month and indicator."""

from collections.abc import Collection, Sequence
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.functions.aggregates import last_non_null
from tenderloom.functions.parsing import null_if_not_finite, period_start
from tenderloom.functions.text import column
from tenderloom.operators.joins import semi_join, join_group_aggregates
from tenderloom.operators.mapping import unpivot_columns
from tenderloom.plans.indicators.catalog import DEFAULT_ALLOWLIST, select_indicators
from tenderloom.plans.regions.tree import RegionSettings, get_district_codes
from tenderloom.schemas import BOOLEAN, DOUBLE, STRING, LONG, record
from tenderloom.session import run_concurrently
from tenderloom.sources.stored import StoredTable
from tenderloom.sources.tables import TABLE_SCHEMAS
from tenderloom.storage import materialize, next_run_path, scratch_scope

DISTRICT_MONTH_KEY = ("region_code", "time_period")
VALUE_KEY = (*DISTRICT_MONTH_KEY, "slug")

_DELIVERY_SCHEMA = record(
    **dict.fromkeys(VALUE_KEY, STRING), row_id=LONG, reading=DOUBLE
)
_REVISED_VALUE_SCHEMA = record(
    **dict.fromkeys(VALUE_KEY, STRING),
    reading=DOUBLE,
    first_reading=DOUBLE,
    last_row_id=LONG,
    deliveries=LONG,
    revised=BOOLEAN,
)


class ReadingRules:
    """Validation rules for the rows and ``columns`` of a readings table.

    A valid row has a known district and a month in yyyy_MM format. An indicator column must match the slug of a
    selected catalog entry. Null, NaN and infinite values are treated as missing.
    """

    def __init__(
        self,
        columns: Sequence[str],
        catalog: DataFrame,
        features: DataFrame,
        region_settings: RegionSettings | None = None,
        allowlist: Collection[str] = DEFAULT_ALLOWLIST,
    ):
        candidate_columns = [
            name
            for name in columns
            if name not in TABLE_SCHEMAS["indicator_readings"].names
        ]
        matched_entries = (
            select_indicators(catalog, allowlist)
            .filter(F.col("slug").isin(candidate_columns))
            .select("slug")
        )
        selected_slugs = {slug for (slug,) in matched_entries.collect()}
        self.slugs = [name for name in candidate_columns if name in selected_slugs]
        self.districts = get_district_codes(
            features, region_settings or RegionSettings()
        )

    def in_known_districts(self, df: DataFrame) -> DataFrame:
        """Filter to known districts. Intended for aggregated data with few rows per district, so skew is no concern."""
        return df.join(self.districts, "region_code", "left_semi")

    def with_rejection(self, readings: DataFrame) -> DataFrame:
        """Add a rejection ``reason`` column, which is null for valid rows."""
        joined = join_group_aggregates(
            readings, self.districts.withColumn("known", F.lit(True)), ["region_code"]
        )
        reason = F.when(F.isnull("known"), "unknown_region").when(
            period_start("time_period").isNull(), "bad_period"
        )
        return joined.select(*map(column, readings.columns), reason.alias("reason"))

    def rejected(self, readings: DataFrame) -> DataFrame:
        """Return the invalid rows with their rejection ``reason``."""
        return self.with_rejection(readings).filter(F.isnotnull("reason"))

    def values(
        self, wide_readings: DataFrame, id_columns: Sequence[str] = DISTRICT_MONTH_KEY
    ) -> DataFrame:
        """Unpivot to one row per non-missing value, with the ``id_columns``, ``slug`` and ``reading``."""
        value_exprs = {
            slug: null_if_not_finite(column(slug).cast(DOUBLE)) for slug in self.slugs
        } or {"": F.lit(None).cast(DOUBLE)}
        return unpivot_columns(
            wide_readings, id_columns, value_exprs, "slug", "reading"
        ).filter(F.isnotnull("reading"))


def filter_valid_periods(readings: DataFrame) -> DataFrame:
    """Return the rows whose ``time_period`` is a valid month."""
    return readings.filter(period_start("time_period").isNotNull())


def get_latest_readings(readings: DataFrame, rules: ReadingRules) -> DataFrame:
    """Return each indicator's latest non-missing value, in one wide row per district and month that has data.

    Corrections are resolved before unpivoting, so each key is shuffled once rather than once per
    indicator.
    """
    latest_exprs = [
        last_non_null(null_if_not_finite(column(slug).cast(DOUBLE)), "row_id").alias(
            slug
        )
        for slug in rules.slugs
    ]
    monthly_readings = (
        filter_valid_periods(readings)
        .groupBy(*DISTRICT_MONTH_KEY)
        .agg(F.count("*").alias("_rows"), *latest_exprs)
    )
    has_value = F.coalesce(*map(column, rules.slugs), F.lit(None)).isNotNull()
    return rules.in_known_districts(monthly_readings.drop("_rows").filter(has_value))


def load_observations(readings: DataFrame, rules: ReadingRules) -> DataFrame:
    """Return the result of :func:`get_latest_readings` in long format, with each month's start date."""
    values = rules.values(get_latest_readings(readings, rules))
    return values.select(
        *VALUE_KEY, period_start("time_period").alias("period_start"), "reading"
    )


def _write_rejected_readings(
    readings: DataFrame, rules: ReadingRules, output_dir: str
) -> None:
    rules.rejected(readings).write.parquet(
        next_run_path(readings.sparkSession, f"{output_dir}/rejected_readings")
    )


def import_values(
    readings: DataFrame, rules: ReadingRules, dataset_dir: str
) -> DataFrame:
    """Upsert each value into ``dataset_dir`` and return the full table. Later imports overwrite earlier values."""
    observations = load_observations(readings, rules)
    table = StoredTable(
        readings.sparkSession,
        f"{dataset_dir}/values",
        observations.schema,
        VALUE_KEY,
        "time_period",
    )
    steps = [
        lambda: _write_rejected_readings(readings, rules, dataset_dir),
        lambda: table.upsert(observations),
    ]
    run_concurrently(readings.sparkSession, call, steps)
    return table.read()


class RevisionStore:
    """A store that ingests batches of late and corrected readings in any order and tracks revisions.

    ``current`` has one row per district, month and indicator, and is the only table readers scan. ``deliveries`` keeps
    every value received, keyed by ``row_id``, so replays are idempotent. A load reads only the affected month
    partitions, and an interrupted load is recovered by rerunning it. Invalid rows are written to ``rejected_readings``.
    """

    def __init__(self, spark: SparkSession, store_dir: str, rules: ReadingRules):
        self._folder, self._rules = store_dir, rules
        self._deliveries = StoredTable(
            spark,
            f"{store_dir}/deliveries",
            _DELIVERY_SCHEMA,
            [*VALUE_KEY, "row_id"],
            "time_period",
        )
        self._current = StoredTable(
            spark,
            f"{store_dir}/current",
            _REVISED_VALUE_SCHEMA,
            VALUE_KEY,
            "time_period",
        )

    def load(self, batch: DataFrame) -> None:
        """Merge a batch of wide-format readings into the store."""
        steps = [
            lambda: _write_rejected_readings(batch, self._rules, self._folder),
            lambda: self._merge(batch),
        ]
        with scratch_scope(batch.sparkSession):
            run_concurrently(batch.sparkSession, call, steps)

    def read(self) -> DataFrame:
        """Return the latest and first reading for each district, month and indicator."""
        return self._current.read()

    def _merge(self, batch: DataFrame) -> None:
        valid_readings = self._rules.with_rejection(batch).filter(F.isnull("reason"))
        batch_values = materialize(
            self._rules.values(valid_readings, [*DISTRICT_MONTH_KEY, "row_id"]),
            "received",
        )
        self._deliveries.upsert(batch_values)
        # Safe to collect: valid periods are calendar months, so this list does not grow with the batch size.
        months = [
            month
            for (month,) in batch_values.select("time_period").distinct().collect()
        ]
        history = self._deliveries.read().filter(F.col("time_period").isin(months))
        self._current.upsert(
            semi_join(_aggregate_revisions(history), batch_values, VALUE_KEY, hot={})
        )


def _aggregate_revisions(deliveries: DataFrame) -> DataFrame:
    values = deliveries.groupBy(*VALUE_KEY).agg(
        F.max_by("reading", "row_id").alias("reading"),
        F.min_by("reading", "row_id").alias("first_reading"),
        F.max("row_id").alias("last_row_id"),
        F.count("*").alias("deliveries"),
    )
    return values.withColumn("revised", F.col("reading") != F.col("first_reading"))
