"""Region jobs that run on a folder of tables. Jobs that write use a scratch folder unless given ``output``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.operators import boundaries
from tenderloom.plans.regions import locating, tree
from tenderloom.plans.regions.tree import RegionSettings
from tenderloom.sources.tables import read_table
from tenderloom.storage import materialize, new_report_path, new_scratch_path

DEFAULT_SETTINGS = RegionSettings()


def import_regions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RegionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Import the map layers as a region hierarchy, and return the stored regions with their vertex counts."""
    features = read_table(spark, data_dir, "boundary_features")
    regions = tree.import_regions(
        features, settings, output or new_scratch_path(spark, "region_import")
    )
    return regions.select(
        "geo_type",
        "code",
        "region_name",
        "parent_code",
        "orphan",
        "positions",
        "simple_positions",
    )


def _load_simplified_boundaries(
    spark: SparkSession, data_dir: str, settings: RegionSettings
) -> DataFrame:
    features = boundaries.with_polygons(
        read_table(spark, data_dir, "boundary_features")
    )
    return boundaries.simplify_boundaries(features, settings.tolerance)


def simplify_boundaries(
    spark: SparkSession, data_dir: str, settings: RegionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the vertices retained by simplification, with their indices in the original geometry."""
    return boundaries.explode_simplified_positions(
        _load_simplified_boundaries(spark, data_dir, settings), ["row_id"]
    )


def snap_boundaries(
    spark: SparkSession, data_dir: str, settings: RegionSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Snap each simplified boundary to the grid and return its points, dropping repeated points and collapsed rings."""
    snapped_df = boundaries.snap_boundaries(
        _load_simplified_boundaries(spark, data_dir, settings), settings.grid_size
    )
    rings = boundaries.explode_rings(snapped_df, ["row_id"], "snapped")
    positions = rings.select(
        *rings.columns[:-1], F.posexplode("ring").alias("position_nr", "position")
    )
    return positions.withColumns(
        {"grid_x": F.col("position")[0], "grid_y": F.col("position")[1]}
    ).drop("position")


def locate_districts(
    spark: SparkSession,
    data_dir: str,
    report: str | None = None,
    settings: RegionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find the department that contains each district and compare it with the district's recorded parent.

    A layer that has a ``path`` is read from GeoJSON instead of the table. Proposals and conflicts are written to
    ``report``, which defaults to a new report path in the shared folder.
    """
    needs_table = not all(layer.path for layer in settings.layers)
    features = read_table(spark, data_dir, "boundary_features") if needs_table else None
    regions = boundaries.with_polygons(
        tree.build_regions(tree.read_layers(spark, settings, features), settings)
    )
    regions = materialize(
        regions.withColumnRenamed("polygons", "geometry").drop("geometry_json"),
        "regions",
    )
    return locating.locate_districts(
        regions, settings, report or new_report_path(spark, "parents")
    ).drop("geo_type")
