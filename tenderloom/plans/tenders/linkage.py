"""Record linkage: group related notices into dossiers and resolve supplier ids and name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.text import clean_name, is_present
from tenderloom.operators.graph import connected_components
from tenderloom.operators.joins import semi_join, join_group_aggregates
from tenderloom.operators.pairs import find_similar_texts
from tenderloom.operators.skew import detect_hot_keys, salted_join
from tenderloom.plans.notices.cells import with_derived_columns
from tenderloom.session import get_shuffle_partitions
from tenderloom.storage import materialize

MIN_NAME_LENGTH = 8


def _with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the connected ``component`` of each distinct ``node``. An isolated node is its own component."""
    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    return materialize(
        labelled_nodes.withColumn("component", F.coalesce("component", "node")),
        "components",
    )


def related_notice_groups(notices: DataFrame) -> DataFrame:
    """Assign each publication to a dossier: its connected component in the graph of related-notice references."""
    publication_rows = (
        with_derived_columns(notices)
        .withColumnRenamed("publication_id", "node")
        .filter(F.isnotnull("node"))
    )
    raw_references = publication_rows.select(
        F.col("node").alias("a"),
        F.explode(F.split("related_notices", ",")).alias("cited"),
    )
    references = raw_references.select("a", F.trim("cited").alias("node")).filter(
        is_present("node")
    )
    edges = semi_join(
        references.distinct(),
        publication_rows,
        ["node"],
        detect_hot_keys(references, ["node"]),
    ).withColumnRenamed("node", "b")
    node_components = _with_connected_components(
        publication_rows.select("node").distinct(), edges
    )

    tender_components = join_group_aggregates(
        publication_rows.select("node", "tender_key").distinct(),
        node_components,
        ["node"],
        detect_hot_keys(publication_rows, ["node"]),
    )
    component_stats = tender_components.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count_distinct("node").alias("group_size"),
        F.count_distinct("tender_key").alias("group_tenders"),
    )
    return (
        join_group_aggregates(node_components, component_stats, ["component"])
        .drop("component")
        .withColumnRenamed("node", "publication_id")
    )


def supplier_identity_groups(notices: DataFrame) -> DataFrame:
    """Resolve supplier ids and names to identities by transitively linking aliases that appear on the same row."""
    edges = notices.select(
        F.concat(F.lit("id:"), "supplier_id").alias("a"),
        F.concat(F.lit("name:"), clean_name("supplier_name")).alias("b"),
    )
    aliases = edges.select(F.explode(F.array("a", "b")).alias("node")).filter(
        F.isnotnull("node")
    )
    node_components = _with_connected_components(
        aliases.groupBy("node").agg(F.count("*").alias("notice_rows")), edges
    )
    component_stats = node_components.groupBy("component").agg(
        F.min("node").alias("identity_id"), F.count("*").alias("identity_size")
    )
    return join_group_aggregates(
        node_components, component_stats, ["component"]
    ).select(
        F.col("node").alias("supplier_alias"),
        "identity_id",
        "identity_size",
        "notice_rows",
    )


def match_unidentified_suppliers(notices: DataFrame) -> DataFrame:
    """Match each supplier name published without an id to every id with a name within edit distance 2."""
    supplier_names = notices.select(
        clean_name("supplier_name").alias("text"), "supplier_id"
    )
    supplier_names = supplier_names.filter(F.length("text") >= MIN_NAME_LENGTH)
    suppliers = materialize(supplier_names.distinct(), "supplier_names")
    identified_suppliers = suppliers.filter(F.isnotnull("supplier_id"))
    # Repartition first: each name explodes into a few hundred signatures, so even small inputs need many tasks.
    unidentified_names, identified_names = (
        df.select("text")
        .distinct()
        .repartition(get_shuffle_partitions(notices.sparkSession))
        for df in (suppliers.filter(F.isnull("supplier_id")), identified_suppliers)
    )
    fuzzy_matches = find_similar_texts(unidentified_names, identified_names).toDF(
        "clean_name", "text", "distance"
    )
    candidates = salted_join(identified_suppliers, fuzzy_matches, ["text"])
    return candidates.groupBy("clean_name", "supplier_id").agg(
        F.min("distance").alias("distance")
    )
