"""Import the map layers and each dataset's catalog and readings into a single directory of tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.operators.joins import union_by_name
from tenderloom.operators.skew import salted_join
from tenderloom.plans.indicators.catalog import DEFAULT_ALLOWLIST, import_catalog
from tenderloom.plans.indicators.readings import VALUE_KEY, ReadingRules, import_values
from tenderloom.plans.indicators.views import DEFAULT_PERIOD
from tenderloom.plans.regions.tree import (
    RegionSettings,
    import_regions,
    read_layers,
    open_region_table,
)
from tenderloom.session import run_concurrently
from tenderloom.sources.inputs import TableInput
from tenderloom.sources.stored import StoredTable
from tenderloom.storage import glob_exists


@dataclass(frozen=True)
class Dataset:
    """An indicator catalog and its readings. Datasets are independent apart from the shared regions."""

    catalog: TableInput
    readings: TableInput


@dataclass(frozen=True)
class ImportJob:
    """Import configuration for a deployment: its inputs, output directory and default display month.

    Every layer must have a ``path`` for the import to run.
    """

    regions: RegionSettings
    datasets: Mapping[str, Dataset]
    output: str
    allowlist: Sequence[str] = DEFAULT_ALLOWLIST
    default_period: str = DEFAULT_PERIOD

    def folder_of(self, dataset: str) -> str:
        """Return the directory that holds a dataset's ``catalog``, ``values`` and ``rejected_readings``."""
        return f"{self.output}/datasets/{dataset}"


def run_import(spark: SparkSession, job: ImportJob) -> None:
    """Update ``regions`` and every dataset. All inputs are opened before any write, and reruns add no duplicates."""
    inputs = [
        *job.regions.layers,
        *[
            source
            for dataset in job.datasets.values()
            for source in (dataset.catalog, dataset.readings)
        ],
    ]
    if missing_paths := [
        source.path for source in inputs if not glob_exists(spark, source.path)
    ]:
        raise FileNotFoundError(f"These inputs are absent: {', '.join(missing_paths)}")

    def read_dataset(name: str) -> tuple[str, DataFrame, DataFrame]:
        dataset = job.datasets[name]
        return (
            name,
            dataset.catalog.read(spark, "indicator_catalog"),
            dataset.readings.read(spark, "indicator_readings"),
        )

    def import_dataset(name: str, catalog: DataFrame, readings: DataFrame) -> None:
        rules = ReadingRules(
            readings.columns, catalog, features, job.regions, job.allowlist
        )
        import_catalog(catalog, job.folder_of(name), job.allowlist)
        import_values(readings, rules, job.folder_of(name))

    features = read_layers(spark, job.regions)
    datasets = run_concurrently(spark, read_dataset, job.datasets)
    import_regions(features, job.regions, job.output)
    run_concurrently(spark, lambda dataset: import_dataset(*dataset), datasets)


def read_imported_values(spark: SparkSession, job: ImportJob) -> DataFrame:
    """Return the stored readings of all datasets, joined to the name and parent of their region and indicator."""

    def read_enriched_values(dataset: str) -> DataFrame:
        dataset_dir = job.folder_of(dataset)
        values_table, catalog_table = (
            StoredTable.open(spark, f"{dataset_dir}/{name}")
            for name in ("values", "catalog")
        )
        return salted_join(
            values_table.read(), catalog_table.read(), ["slug"]
        ).withColumn("dataset", F.lit(dataset))

    districts = (
        open_region_table(spark, job.output).read().filter(job.regions.is_district())
    )
    joined = union_by_name(map(read_enriched_values, job.datasets)).join(
        districts.withColumnRenamed("code", "region_code"), "region_code"
    )
    return joined.select(
        "dataset",
        *VALUE_KEY,
        "reading",
        "region_name",
        "parent_code",
        "title",
        "parent_slug",
    )
