"""Read and write GeoJSON feature collections of any size. Large documents are read in parallel; writes are streamed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tenderloom.functions.geometry import bounding_box, flatten_positions
from tenderloom.operators.boundaries import with_polygons
from tenderloom.schemas import STRING, record, records
from tenderloom.sources.json_files import (
    explode_chunks,
    extract_partition_value,
    scan_chunks,
    sink_fragments,
)

_FEATURE_COLLECTION_SCHEMA = record(
    features=records(id=STRING, properties=MapType(STRING, STRING), geometry=STRING)
)


def scan_geojson(
    spark: SparkSession, path: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Read the documents at ``path`` into one row per feature. A malformed document raises an error.

    Returns ``file``, ``feature_nr`` (the position in that file), ``feature_id``, the properties as the string map
    ``props``, and ``geometry_json``, plus the ``partition_cols`` parsed from ``name=value`` directories.
    The geometry stays a JSON string because its nesting depends on its type, which varies within a file.
    """
    chunks_df = scan_chunks(spark, [path], "features").select(
        "*", *[extract_partition_value(n, "file").alias(n) for n in partition_cols]
    )
    features_df = explode_chunks(
        chunks_df, _FEATURE_COLLECTION_SCHEMA, "features", "feature"
    )
    flattened_df = features_df.select(*partition_cols, "file", "position", "feature.*")
    return flattened_df.toDF(
        *partition_cols, "file", "feature_nr", "feature_id", "props", "geometry_json"
    )


def sink_geojson(
    features_df: DataFrame, output_dir: str, layer_col: str, order_col: str
) -> None:
    """Write the ``feature`` structs as one collection per ``layer_col`` value, sorted by the unique ``order_col``."""
    window = Window.partitionBy(layer_col).orderBy(order_col)
    is_first, is_last = (
        offset_fn(F.isnotnull(order_col)).over(window).isNull()
        for offset_fn in (F.lag, F.lead)
    )
    prefix = F.when(is_first, '{"type":"FeatureCollection","features":[').otherwise(",")
    fragment = F.concat_ws(
        "",
        prefix,
        F.to_json("feature", {"ignoreNullFields": "false"}),
        F.when(is_last, "]}"),
    )
    sink_fragments(features_df, output_dir, layer_col, [order_col], fragment)


def describe_geometries(features_df: DataFrame) -> DataFrame:
    """Replace ``geometry_json`` with its type, a ``usable`` flag and, if usable, its counts and bounding box."""
    parsed_df = with_polygons(features_df).withColumn(
        "_positions", flatten_positions("polygons")
    )
    return parsed_df.select(
        *features_df.drop("geometry_json").columns,
        "geometry_type",
        F.isnotnull("polygons").alias("usable"),
        F.array_size("polygons").alias("polygons"),
        F.array_size(F.flatten("polygons")).alias("rings"),
        F.array_size("_positions").cast("long").alias("positions"),
        *[
            bound.alias(name)
            for bound, name in zip(
                bounding_box("_positions"), ("min_x", "min_y", "max_x", "max_y")
            )
        ],
    )
