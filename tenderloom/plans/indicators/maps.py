"""Export a monthly risk map as GeoJSON: one feature collection per department, plus one for unassigned districts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.sources.geojson import describe_geometries, scan_geojson, sink_geojson

_FEATURE_PROPERTY_TYPES = {
    "district_code": "string",
    "dept_code": "string",
    "district_name": "string",
    "time_period": "string",
    "risk_score": "double",
    "risk_class": "int",
    "risk_label": "string",
}


def write_risk_map(
    districts: DataFrame, risk_classes: DataFrame, period: str, output_dir: str
) -> None:
    """Write the stored ``districts`` with their simplified boundaries and ``risk_classes`` to a new directory.

    Districts with no score or no boundary are still written as features.
    """
    renamed_districts = districts.withColumnsRenamed(
        {
            "code": "district_code",
            "parent_code": "dept_code",
            "region_name": "district_name",
        }
    )
    scores = risk_classes.filter(F.col("time_period") == period).withColumnRenamed(
        "region_code", "district_code"
    )
    scored_districts = renamed_districts.join(
        scores, "district_code", "left"
    ).withColumn("time_period", F.lit(period))
    boundary = F.struct(
        F.lit("MultiPolygon").alias("type"),
        F.col("simple_geometry").alias("coordinates"),
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.col("district_code").alias("id"),
        F.struct(*_FEATURE_PROPERTY_TYPES).alias("properties"),
        F.when(F.size("simple_geometry") > 0, boundary).alias("geometry"),
    )
    department = F.coalesce("dept_code", F.lit("none")).alias("department")
    features = scored_districts.select(
        department, "district_code", feature.alias("feature")
    )
    sink_geojson(features, output_dir, "department", "district_code")


def describe_risk_map(spark: SparkSession, map_dir: str) -> DataFrame:
    """Return one row per exported feature, with its properties and the size and bounds of its geometry."""
    properties = [
        F.col("props")[name].cast(data_type).alias(name)
        for name, data_type in _FEATURE_PROPERTY_TYPES.items()
    ]
    features = describe_geometries(
        scan_geojson(spark, map_dir).select(*properties, "geometry_json")
    )
    return features.drop("geometry_type", "usable").fillna(
        0, ["polygons", "rings", "positions"]
    )
