"""Import the indicator catalog and resolve its hierarchy. Entries reference their parent by title."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import is_present
from tenderloom.sources.stored import StoredTable
from tenderloom.storage import materialize

# Indicators to import even though they are hidden.
DEFAULT_ALLOWLIST = ("topsis-score",)

# Top-down traversal from the roots cannot enter a cycle, so the catalog's row count bounds the recursion depth.
_HIERARCHY_SQL = """
    WITH RECURSIVE descent(slug, depth, root_slug, slug_path) MAX RECURSION LEVEL {levels} AS (
        SELECT slug, 0, slug, slug FROM {linked} WHERE is_root
        UNION ALL
        SELECT child.slug, above.depth + 1, above.root_slug, above.slug_path || '/' || child.slug
        FROM descent AS above JOIN {linked} AS child ON child.parent_slug = above.slug
    )
    SELECT * FROM descent
"""


def select_indicators(
    catalog: DataFrame, allowlist: Collection[str] = DEFAULT_ALLOWLIST
) -> DataFrame:
    """Add a ``visible`` flag and return the entries that are visible or allowlisted."""
    flagged = catalog.withColumn(
        "visible", F.col("visible_on_platform").eqNullSafe("y")
    )
    return flagged.filter(F.col("visible") | F.col("slug").isin(list(allowlist)))


def add_parent_slug(catalog: DataFrame) -> DataFrame:
    """Add ``parent_slug`` by matching ``parent_title`` to ``title``, using the smallest slug if several match."""
    by_title = catalog.filter(is_present("title")).groupBy(
        F.col("title").alias("parent_title")
    )
    return catalog.join(
        by_title.agg(F.min("slug").alias("parent_slug")), "parent_title", "left"
    )


def indicator_tree(catalog: DataFrame) -> DataFrame:
    """Return each entry's parent, depth, root and path. The last three are null if it is unreachable from a root."""
    edges = add_parent_slug(catalog).select(
        "slug", "parent_slug", (~is_present("parent_title")).alias("is_root")
    )
    materialized_edges = materialize(edges, "indicator_links")
    hierarchy = catalog.sparkSession.sql(
        _HIERARCHY_SQL, linked=materialized_edges, levels=materialized_edges.count() + 1
    )
    parents = materialized_edges.select(
        F.col("parent_slug").alias("slug"), F.lit(False).alias("is_leaf")
    ).distinct()
    return (
        materialized_edges.drop("is_root")
        .join(hierarchy, "slug", "left")
        .join(parents, "slug", "left")
        .fillna({"is_leaf": True})
    )


def import_catalog(
    catalog: DataFrame, dataset_dir: str, allowlist: Collection[str] = DEFAULT_ALLOWLIST
) -> DataFrame:
    """Upsert the selected entries into ``dataset_dir``, delete the unselected ones, and return the stored catalog."""
    entries = add_parent_slug(select_indicators(catalog, allowlist)).select(
        "slug",
        "title",
        "description",
        "category",
        "unit_name",
        "data_source",
        "parent_slug",
        "visible",
    )
    table = StoredTable(
        catalog.sparkSession, f"{dataset_dir}/catalog", entries.schema, ["slug"]
    )
    table.upsert(
        entries, removed=catalog.select("slug").subtract(entries.select("slug"))
    )
    return table.read()
