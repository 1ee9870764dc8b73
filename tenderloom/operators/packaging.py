"""Batch releases into packages of bounded size, with publisher metadata."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tenderloom.functions.aggregates import integer_divide
from tenderloom.functions.parsing import format_midnight_timestamp
from tenderloom.functions.text import ColumnOrName, column
from tenderloom.operators.joins import union_by_name
from tenderloom.schemas import STRING, LONG, record
from tenderloom.session import observe_totals, get_shuffle_partitions
from tenderloom.storage import materialize

ELEMENTS_PER_WEIGHT_UNIT = 20
"""The number of elements that count as one unit of release weight in :func:`package_by_weight`."""

# Every bucket ends with a partially filled package, so each should get enough releases to fill several.
_PACKAGES_PER_BUCKET = 3
_BYTES_PER_ELEMENT = 400
_PACKAGE_JSON_SUFFIX = "]}"


def today() -> datetime.date:
    """Return the current date in UTC."""
    return datetime.datetime.now(datetime.UTC).date()


@dataclass(frozen=True)
class PackageSettings:
    """Metadata shared by all packages in a run, and the maximum number of releases per package."""

    publisher: str
    uri: str
    run_date: datetime.date = field(default_factory=today)
    version: str = "1.1"
    extensions: Sequence[str] = ()
    license: str | None = None
    publication_policy: str | None = None
    max_releases: int = 1_000

    def __post_init__(self):
        if not self.publisher or not self.uri:
            raise ValueError("A package needs a publisher and a uri")
        if self.max_releases < 1:
            raise ValueError("A package must be able to hold a release")


def package_schema(release_schema: StructType) -> StructType:
    """Return the schema of a package whose releases have ``release_schema``."""
    return record(
        uri=STRING,
        version=STRING,
        extensions=ArrayType(STRING),
        publishedDate=STRING,
        publisher=record(name=STRING),
        license=STRING,
        publicationPolicy=STRING,
        packageNumber=LONG,
        releases=ArrayType(release_schema),
    )


def package_releases(
    releases: DataFrame, settings: PackageSettings, series_col: str, ordinal_col: str
) -> DataFrame:
    """Collect ``release`` values, sorted by ordinal, into one package per series and range of ``max_releases`` ordinals."""
    grouped = releases.groupBy(
        series_col,
        integer_divide(ordinal_col, settings.max_releases).alias("packageNumber"),
    )
    sorted_releases = F.sort_array(F.collect_list(F.struct(ordinal_col, "release")))[
        "release"
    ].alias("releases")
    return grouped.agg(sorted_releases).select(
        series_col, *_package_metadata_columns(settings), "packageNumber", "releases"
    )


def package_by_weight(
    releases: DataFrame, settings: PackageSettings, total_weight: int | None = None
) -> DataFrame:
    """Package releases that have no required order and vary widely in their number of ``elements``.

    Releases are hashed by ``id`` into buckets of a few packages each and packed within their bucket, which takes a
    single shuffle. Large releases carry more weight, so package size is also bounded in bytes. The output depends
    only on the releases, not on how the input is stored or partitioned. Pass ``total_weight``, the approximate
    sum of :func:`release_weight`, to avoid an extra pass over the data.
    """
    weight = release_weight("elements")
    if total_weight is None:
        total_weight = releases.agg(F.sum(weight)).first()[0] or 0
    num_buckets = 1 + total_weight // (_PACKAGES_PER_BUCKET * settings.max_releases)
    cumulative_window = (
        Window.partitionBy("lane")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucketed = (
        releases.withColumn(
            "lane", F.pmod(F.xxhash64("id"), F.lit(num_buckets)).cast("int")
        )
        .repartitionById(
            min(num_buckets, get_shuffle_partitions(releases.sparkSession)), "lane"
        )
        .withColumn("place", F.sum(weight).over(cumulative_window) - weight)
    )
    packages = package_releases(bucketed, settings, "lane", "place")
    return packages.withColumn(
        "packageNumber", F.col("packageNumber") * num_buckets + F.col("lane")
    ).drop("lane")


def release_weight(element_count: ColumnOrName) -> Column:
    """Return how much a release with ``element_count`` elements counts towards its package's ``max_releases``."""
    return F.ceil(column(element_count) / ELEMENTS_PER_WEIGHT_UNIT)


def estimate_element_count(text: ColumnOrName) -> Column:
    """Estimate the number of typical-sized elements in a JSON string from its length in bytes."""
    return F.ceil(F.octet_length(column(text)) / _BYTES_PER_ELEMENT)


def materialize_documents(
    documents: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize JSON documents (``text``), observing their total weight (``places``) and ``metrics`` in the same pass."""
    observed, get_totals = observe_totals(
        documents,
        places=F.sum(release_weight(estimate_element_count("text"))),
        **metrics,
    )
    return (
        materialize(observed, "documents", long_rows=True, compression="zstd"),
        get_totals(),
    )


def build_package_json(
    documents: DataFrame, settings: PackageSettings, array_field: str, total_weight: int
) -> DataFrame:
    """Build JSON packages (``packageNumber``, ``text``) that hold the documents (``id``, ``text``) in ``array_field``."""
    releases = documents.select(
        "id",
        estimate_element_count("text").alias("elements"),
        F.col("text").alias("release"),
    )
    text = F.concat(
        _package_json_prefix(settings, array_field, "packageNumber"),
        F.array_join("releases", ","),
        F.lit(_PACKAGE_JSON_SUFFIX),
    )
    return package_by_weight(releases, settings, total_weight).select(
        "packageNumber", text.alias("text")
    )


def add_package_fragments(
    fragments: DataFrame, settings: PackageSettings, array_field: str
) -> DataFrame:
    """Wrap each document's fragments (``id``, ``part``, ``text``) in a prefix and suffix to form a standalone package."""
    documents = fragments.filter(F.col("part") == 0)
    envelope = {
        -1: _package_json_prefix(settings, array_field),
        2**63 - 1: F.lit(_PACKAGE_JSON_SUFFIX),
    }
    envelope_dfs = [
        documents.select("id", F.lit(part).alias("part"), text.alias("text"))
        for part, text in envelope.items()
    ]
    return union_by_name([fragments, *envelope_dfs])


def _package_metadata_columns(settings: PackageSettings) -> list[Column]:
    return [
        F.lit(settings.uri).alias("uri"),
        F.lit(settings.version).alias("version"),
        F.lit(list(settings.extensions) or None)
        .cast("array<string>")
        .alias("extensions"),
        format_midnight_timestamp(F.lit(settings.run_date)).alias("publishedDate"),
        F.struct(F.lit(settings.publisher).alias("name")).alias("publisher"),
        F.lit(settings.license).cast("string").alias("license"),
        F.lit(settings.publication_policy).cast("string").alias("publicationPolicy"),
    ]


def _package_json_prefix(
    settings: PackageSettings, array_field: str, *extra_cols: str
) -> Column:
    empty_package = F.to_json(
        F.struct(
            *_package_metadata_columns(settings),
            *extra_cols,
            F.array().cast(ArrayType(STRING)).alias(array_field),
        )
    )
    return F.rtrim(empty_package, F.lit(_PACKAGE_JSON_SUFFIX))
