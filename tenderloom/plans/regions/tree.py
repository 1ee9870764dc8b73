"""Build a region table from map layers, with each region's parent and its original and simplified boundaries."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.functions.geometry import MULTIPOLYGON, flatten_positions
from tenderloom.functions.identifiers import template_code
from tenderloom.functions.text import is_present
from tenderloom.operators.boundaries import (
    simplify_boundaries,
    snap_boundaries,
    snapped_coordinates,
    with_polygons,
)
from tenderloom.operators.joins import join_group_aggregates, union_by_name
from tenderloom.operators.ordered import latest_per_key, add_row_ordinal
from tenderloom.operators.skew import HotKeys, detect_hot_keys
from tenderloom.schemas import BOOLEAN, STRING, LONG, record
from tenderloom.session import run_concurrently
from tenderloom.sources.geojson import scan_geojson
from tenderloom.sources.stored import StoredTable
from tenderloom.storage import materialize, next_run_path, store

logger = logging.getLogger(__name__)

REGION_KEY = ("geo_type", "code")
_PARENT_KEY = ("parent_type", "parent_code")
_REQUESTED_PARENT_KEY = ("wanted_type", "wanted_code")

REGION_SCHEMA = record(
    geo_type=STRING,
    code=STRING,
    region_name=STRING,
    parent_type=STRING,
    parent_code=STRING,
    orphan=BOOLEAN,
    wanted_type=STRING,
    wanted_code=STRING,
    positions=LONG,
    simple_positions=LONG,
    geometry=MULTIPOLYGON,
    simple_geometry=MULTIPOLYGON,
)


@dataclass(frozen=True)
class Layer:
    """Mapping from one map layer's features to regions. Templates are rendered from the feature properties."""

    name: str
    geo_type: str
    code_template: str
    name_field: str
    parent_type: str
    parent_template: str
    path: str | None = None


@dataclass(frozen=True)
class RegionSettings:
    """Region import settings: layers from coarse to fine, the synthetic root, and boundary simplification.

    Readings are taken for *districts*: the regions of ``district_types``, by default those of the last layer. The
    regions directly above them are *departments*.
    """

    layers: Sequence[Layer] = (
        Layer("departments", "DISTRICT", "{dept_code}", "dept_name", "STATE", "PY"),
        Layer(
            "districts",
            "SUB DISTRICT",
            "{district_code}",
            "district_name",
            "DISTRICT",
            "{dept_code}",
        ),
    )
    root_type: str = "STATE"
    root_code: str = "PY"
    root_name: str = "Country"
    tolerance: float = 0.003
    grid_size: float = 0.0001
    district_types: Sequence[str] = ()

    def __post_init__(self):
        if not self.district_layers:
            raise ValueError(
                f"No layer has any of the district types {', '.join(self.district_types)}"
            )

    @property
    def district_layers(self) -> list[Layer]:
        """The layers whose features are districts."""
        return [
            layer
            for layer in self.layers
            if layer.geo_type in (self.district_types or [self.layers[-1].geo_type])
        ]

    def is_district(self) -> Column:
        """Return a predicate that matches districts."""
        return F.col("geo_type").isin(
            [layer.geo_type for layer in self.district_layers]
        )

    def is_department(self) -> Column:
        """Return a predicate that matches departments."""
        return (
            F.col("geo_type").isin(
                [layer.parent_type for layer in self.district_layers]
            )
            & ~self.is_district()
        )


def read_layers(
    spark: SparkSession, settings: RegionSettings, fallback_df: DataFrame | None = None
) -> DataFrame:
    """Read the features from each layer's GeoJSON ``path`` and assign a ``row_id`` in file order.

    Features of layers without a path are taken from ``fallback_df``.
    """
    paths = {
        layer.name: layer.path
        for layer in settings.layers
        if layer.path or fallback_df is None
    }
    if not paths:
        return fallback_df
    layer_dfs = [
        scan_geojson(spark, path).withColumn("layer", F.lit(name))
        for name, path in paths.items()
    ]
    features = add_row_ordinal(
        materialize(union_by_name(layer_dfs), "features"),
        [],
        ["layer", "file", "feature_nr"],
        "row_id",
    )
    if fallback_df is not None:
        props_map = F.from_json(F.to_json("props"), features.schema["props"].dataType)
        features = union_by_name(
            [
                features,
                fallback_df.filter(~F.col("layer").isin(*paths)).withColumn(
                    "props", props_map
                ),
            ]
        )
    return features.select("row_id", "layer", "props", "geometry_json")


def assign_feature_regions(features: DataFrame, settings: RegionSettings) -> DataFrame:
    """Add region and parent columns to each feature, and a ``rejection`` reason that is null for valid features."""

    def build_region_struct(layer: Layer) -> Column:
        return F.struct(
            F.lit(layer.geo_type).alias("geo_type"),
            template_code(layer.code_template, "props").alias("code"),
            F.col("props")[layer.name_field].alias("region_name"),
            F.lit(layer.parent_type).alias("parent_type"),
            template_code(layer.parent_template, "props").alias("parent_code"),
        )

    region_struct = F.coalesce(
        *[
            F.when(F.col("layer") == layer.name, build_region_struct(layer))
            for layer in settings.layers
        ]
    )
    rejection_reason = F.when(F.isnull("geo_type"), "unknown_layer").when(
        ~is_present("code"), "blank_code"
    )
    with_regions = features.withColumn("region", region_struct).select(
        *features.columns, "region.*"
    )
    return with_regions.withColumn("rejection", rejection_reason)


def get_district_codes(features: DataFrame, settings: RegionSettings) -> DataFrame:
    """Return the distinct ``region_code`` values of the districts."""
    return union_by_name(
        features.filter(F.col("layer") == layer.name)
        .select(template_code(layer.code_template, "props").alias("region_code"))
        .filter(is_present("region_code"))
        for layer in settings.district_layers
    ).distinct()


def join_parent_regions(
    children: DataFrame, parents: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Join each child to its parent and add ``parent_name``.

    Unmatched children get null parent columns and are flagged ``orphan``. ``wanted_type`` and ``wanted_code``
    preserve the requested parent key.
    """
    parent_lookup = parents.select(*REGION_KEY, "region_name", F.lit(False)).toDF(
        *_PARENT_KEY, "parent_name", "orphan"
    )
    has_parent = F.isnotnull("orphan")
    parent_cols = {
        name: F.when(has_parent, F.col(name)) for name in _PARENT_KEY
    } | dict(zip(_REQUESTED_PARENT_KEY, map(F.col, _PARENT_KEY)))
    return join_group_aggregates(
        children, parent_lookup, _PARENT_KEY, hot_keys
    ).withColumns(parent_cols | {"orphan": ~has_parent})


def _resolve_orphans(
    existing_regions: DataFrame, incoming_regions: DataFrame
) -> DataFrame:
    """Relink existing orphans whose parent is in ``incoming_regions``, excluding those being reimported."""
    orphans = (
        existing_regions.filter("orphan")
        .drop("orphan")
        .withColumns(dict(zip(_PARENT_KEY, map(F.col, _REQUESTED_PARENT_KEY))))
    )
    return (
        join_parent_regions(orphans, incoming_regions)
        .filter(~F.col("orphan"))
        .join(incoming_regions, list(REGION_KEY), "left_anti")
    )


def build_regions(
    features: DataFrame,
    settings: RegionSettings,
    existing_regions: DataFrame | None = None,
) -> DataFrame:
    """Build the root and one region per type and code, keeping the last feature and linking it to its parent.

    Parents are also looked up in ``existing_regions`` from earlier imports.
    """
    valid_features = assign_feature_regions(features, settings).filter(
        F.isnull("rejection")
    )
    regions = latest_per_key(valid_features, REGION_KEY, ["row_id"])
    root = features.sparkSession.range(1, numPartitions=1).select(
        F.lit(settings.root_type).alias("geo_type"),
        F.lit(settings.root_code).alias("code"),
        F.lit(settings.root_name).alias("region_name"),
    )
    parents = union_by_name([root, regions.select(root.columns)])
    if existing_regions is not None:
        parents = union_by_name(
            [
                parents,
                existing_regions.select(root.columns).join(
                    parents, list(REGION_KEY), "left_anti"
                ),
            ]
        )
    with_parents = join_parent_regions(
        regions, parents, detect_hot_keys(valid_features, _PARENT_KEY)
    )
    return union_by_name(
        [
            root.withColumn("orphan", F.lit(False)),
            with_parents.drop("layer", "props", "rejection"),
        ]
    )


def open_region_table(spark: SparkSession, import_dir: str) -> StoredTable:
    """Open the region table in an import directory."""
    return StoredTable(
        spark, f"{import_dir}/regions", REGION_SCHEMA, ["code", "geo_type"]
    )


def import_regions(
    features: DataFrame, settings: RegionSettings, import_dir: str
) -> DataFrame:
    """Upsert the features' regions into the region table in ``import_dir`` and return the updated table.

    Features that were rejected or have no usable geometry are written to ``feature_problems``, per run. A
    region without usable geometry is still imported. Existing orphans are linked to late-arriving parents.
    """
    spark = features.sparkSession
    table = open_region_table(spark, import_dir)
    with_boundaries = snap_boundaries(
        simplify_boundaries(with_polygons(features), settings.tolerance),
        settings.grid_size,
    )
    prepared_features = materialize(
        with_boundaries.select(
            "row_id",
            "layer",
            "props",
            F.when(F.isnull("polygons"), F.col("geometry_json")).alias("unusable_json"),
            F.col("polygons").alias("geometry"),
            snapped_coordinates(settings.grid_size).alias("simple_geometry"),
        ),
        "boundaries",
    )
    problem = F.coalesce(
        "rejection", F.when(F.isnull("geometry"), "unusable_geometry")
    ).alias("problem")
    validated_features = assign_feature_regions(prepared_features, settings).select(
        *prepared_features.drop("simple_geometry").columns, problem
    )
    report_path = next_run_path(spark, f"{import_dir}/feature_problems")

    position_count_sources = {
        "positions": "geometry",
        "simple_positions": "simple_geometry",
    }
    existing_regions = table.read() if table.exists() else None
    regions = build_regions(prepared_features, settings, existing_regions)
    regions = regions.withColumns(
        {
            name: F.array_size(flatten_positions(geometry_col)).cast(LONG)
            for name, geometry_col in position_count_sources.items()
        }
    )
    updates = (
        regions
        if existing_regions is None
        else union_by_name([regions, _resolve_orphans(existing_regions, regions)])
    )
    write_jobs = [
        lambda: store(
            validated_features.filter(F.isnotnull("problem")), report_path
        ).count(),
        lambda: table.upsert(updates),
    ]
    if problem_count := run_concurrently(spark, call, write_jobs)[0]:
        logger.warning(
            "%d features were rejected or have no usable geometry; see %s",
            problem_count,
            report_path,
        )
    return table.read()
