"""Entry points for the indicator jobs on a table directory. Writes go to a scratch path unless ``output`` is set."""

from collections.abc import Collection
from dataclasses import replace
from operator import call
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tenderloom.operators.lookups import Lookups
from tenderloom.plans.indicators import catalog, maps, profiles, risk, views
from tenderloom.plans.indicators.readings import (
    ReadingRules,
    get_latest_readings,
    import_values,
    load_observations,
)
from tenderloom.plans.regions.tree import RegionSettings, build_regions, import_regions
from tenderloom.session import run_concurrently
from tenderloom.settings import load_import_job
from tenderloom.sources.inputs import read_table_or_csv
from tenderloom.sources.tables import read_table
from tenderloom.storage import new_scratch_path

DEPLOYMENT_SETTINGS_PATH = str(Path(__file__).with_name("deployment.toml"))

_REGION_SETTINGS = RegionSettings()


def read_readings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ReadingRules]:
    """Return the readings in ``data_dir`` and the validation rules derived from its catalog and boundaries."""
    readings = read_table_or_csv(spark, data_dir, "indicator_readings")
    catalog_entries = read_table_or_csv(spark, data_dir, "indicator_catalog")
    return readings, ReadingRules(
        readings.columns,
        catalog_entries,
        read_table(spark, data_dir, "boundary_features"),
    )


def _load_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.select_districts(
        build_regions(
            read_table(spark, data_dir, "boundary_features"), _REGION_SETTINGS
        ),
        _REGION_SETTINGS,
    )


def import_indicator_catalog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    allowlist: Collection[str] = catalog.DEFAULT_ALLOWLIST,
) -> DataFrame:
    """Store the visible and allowlisted indicators, each linked to its parent, and return them."""
    catalog_entries = read_table_or_csv(spark, data_dir, "indicator_catalog")
    return catalog.import_catalog(
        catalog_entries,
        output or new_scratch_path(spark, "indicator_import"),
        allowlist,
    )


def indicator_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog entry's position in the indicator hierarchy."""
    return catalog.indicator_tree(
        read_table_or_csv(spark, data_dir, "indicator_catalog")
    )


def import_indicator_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store valid readings in a long-format table partitioned by month, quarantine the rest, and return the table."""
    return import_values(
        *read_readings(spark, data_dir),
        output or new_scratch_path(spark, "indicator_import"),
    )


def drill_down(
    spark: SparkSession,
    data_dir: str,
    period: str | None = None,
    department: str | None = None,
) -> DataFrame:
    """Return the districts of one or all departments, with one column per indicator for a given month."""
    wide_readings = get_latest_readings(*read_readings(spark, data_dir))
    return views.drill_down(
        wide_readings,
        _load_districts(spark, data_dir),
        risk.INDICATORS,
        period,
        department,
    )


def indicator_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-free monthly series per district and indicator, with month-over-month changes."""
    return views.indicator_series(load_observations(*read_readings(spark, data_dir)))


def cumulative_to_period(
    spark: SparkSession, data_dir: str, fiscal_start: int = 7
) -> DataFrame:
    """Return each indicator's running total by month, both overall and fiscal year-to-date."""
    return views.cumulative_to_period(
        load_observations(*read_readings(spark, data_dir)), fiscal_start
    )


def roll_up_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate district readings to the department and country levels."""
    observations = load_observations(*read_readings(spark, data_dir))
    return views.roll_up_indicators(
        observations, _load_districts(spark, data_dir), _REGION_SETTINGS
    )


def composite_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four factor scores and the overall risk score per district and month."""
    return risk.composite_risk(get_latest_readings(*read_readings(spark, data_dir)))


def risk_classes(
    spark: SparkSession, data_dir: str, locale: str = "gn", fallback: str = "en"
) -> DataFrame:
    """Classify each risk score and label it in ``locale``, or in ``fallback`` if that label is missing."""
    lookups = Lookups(read_table(spark, data_dir, "lookups"))
    return risk.risk_classes(
        composite_risk(spark, data_dir), lookups, [locale, fallback]
    )


def department_risk_profiles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: str | None = None,
    settings_file: str = DEPLOYMENT_SETTINGS_PATH,
    dataset: str = "wildfire",
) -> DataFrame:
    """Import the regions and readings into a deployment, then rank its departments by risk for one month."""
    job = replace(
        load_import_job(settings_file),
        output=output or new_scratch_path(spark, "deployment"),
    )
    features = read_table(spark, data_dir, "boundary_features")
    readings, catalog_entries = (
        read_table_or_csv(spark, data_dir, f"indicator_{name}")
        for name in ("readings", "catalog")
    )
    rules = ReadingRules(
        readings.columns, catalog_entries, features, job.regions, job.allowlist
    )
    steps = [
        lambda: import_regions(features, job.regions, job.output),
        lambda: import_values(readings, rules, job.folder_of(dataset)),
    ]
    run_concurrently(spark, call, steps)
    return profiles.department_profiles(spark, job, dataset, period)


def export_risk_map(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: str | None = None,
    locale: str = "gn",
) -> DataFrame:
    """Write a month's risk map as one GeoJSON layer per department, then read it back and summarise its features."""
    output = output or new_scratch_path(spark, "risk_map")
    features = read_table(spark, data_dir, "boundary_features")
    regions = import_regions(
        features, _REGION_SETTINGS, new_scratch_path(spark, "region_import")
    )
    districts = regions.filter(_REGION_SETTINGS.is_district())
    maps.write_risk_map(
        districts,
        risk_classes(spark, data_dir, locale),
        period or views.DEFAULT_PERIOD,
        output,
    )
    return maps.describe_risk_map(spark, output)
