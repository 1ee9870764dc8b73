"""Validate each district's parent with a spatial join, to propose parents for orphans and flag incorrect codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.geometry import bounding_box_center, flatten_positions
from tenderloom.operators.containment import points_in_polygons
from tenderloom.plans.regions.tree import REGION_KEY, RegionSettings
from tenderloom.storage import materialize


def locate_districts(
    regions: DataFrame, settings: RegionSettings, report_path: str
) -> DataFrame:
    """Match each district to the departments that contain its center. ``regions`` must have a ``geometry`` column.

    ``x`` and ``y`` are the bounding box center, and ``candidates`` counts the matching departments. ``located_code`` is
    the ``parent_code`` if it is among the matches, otherwise the lowest matching code. ``verdict`` is ``confirmed``,
    ``conflict``, ``proposed`` (for an orphan) or ``unlocated``. Proposals and conflicts are also written to a new table
    at ``report_path`` for manual review; no region is modified.
    """
    x, y = bounding_box_center(flatten_positions("geometry"))
    districts = regions.filter(settings.is_district()).select(
        *REGION_KEY, "parent_code", x.alias("x"), y.alias("y")
    )
    districts = materialize(districts, "districts")
    departments = regions.filter(settings.is_department()).select(
        *REGION_KEY, "geometry"
    )
    departments = departments.toDF("found_type", "found_code", "polygons")

    matches = points_in_polygons(
        districts,
        [*REGION_KEY, "parent_code"],
        departments,
        ["found_type", "found_code"],
    )
    parent_code = F.col("parent_code")
    matched_code = F.col("found_code")
    candidates = matches.groupBy(*REGION_KEY).agg(
        F.count("*").alias("candidates"),
        F.coalesce(
            F.min(F.when(matched_code == parent_code, matched_code)),
            F.min(matched_code),
        ).alias("located_code"),
    )
    verdict = (
        F.when(F.isnull("located_code"), "unlocated")
        .when(parent_code.isNull(), "proposed")
        .when(F.col("located_code") == parent_code, "confirmed")
        .otherwise("conflict")
    )
    located_df = districts.join(candidates, list(REGION_KEY), "left").fillna(
        0, "candidates"
    )
    located_df = materialize(
        located_df.withColumn("verdict", verdict).withColumnRenamed(
            "code", "district_code"
        ),
        "located",
    )
    located_df.filter(F.col("verdict").isin("proposed", "conflict")).write.parquet(
        report_path
    )
    return located_df
