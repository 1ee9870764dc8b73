"""Connected components and multi-source shortest paths for graphs of any size and depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.operators.joins import join_group_aggregates, anti_join, union_by_name
from tenderloom.operators.skew import HotKeys, detect_hot_keys, salted_join
from tenderloom.storage import IterationCheckpoints, materialize

_MAX_PATH_LENGTH = 2**31 - 1


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected ``edges`` (columns ``a`` and ``b``, of the same type).

    Returns ``node`` and ``component`` (an arbitrary representative node) for each node with an edge to another node.
    Each iteration contracts every node into the lowest-hash node within two hops. This collapses a hub immediately
    and reduces a chain to a third of its length, so the iteration count is logarithmic and the graph keeps shrinking.
    """
    checkpoints = IterationCheckpoints("edges")
    remaining = checkpoints.advance(_normalize_edges(edges))
    label_history = []
    while not label_history or not remaining.isEmpty():
        directed_edges = remaining.union(remaining.select("b", "a"))
        hot_keys = detect_hot_keys(directed_edges, ["a"])
        label_history.append(
            labels := materialize(
                _min_neighbor_labels(directed_edges, hot_keys, seed=len(label_history)),
                "merges",
            )
        )
        for endpoint in ("a", "b"):
            labelled = join_group_aggregates(
                remaining, labels.toDF(endpoint, "component"), [endpoint], hot_keys
            )
            remaining = labelled.withColumn(endpoint, F.col("component")).drop(
                "component"
            )
        remaining = checkpoints.advance(_normalize_edges(remaining))

    components = label_history.pop()
    for labels in reversed(label_history):
        resolved = join_group_aggregates(
            labels, components.toDF("component", "root"), ["component"]
        )
        components = resolved.select(
            "node", F.coalesce("root", "component").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _min_neighbor_labels(edges: DataFrame, hot_keys: HotKeys, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *[
            F.struct(F.xxhash64(end, F.lit(seed)).alias("rank"), F.col(end).alias("id"))
            for end in "ab"
        ]
    )
    one_hop_labels = edges.groupBy("b").agg(F.min(min_endpoint).alias("offer"))
    two_hop_labels = salted_join(edges, one_hop_labels, ["b"], left_hot=hot_keys)
    return two_hop_labels.groupBy(F.col("a").alias("node")).agg(
        F.min("offer")["id"].alias("component")
    )


def shortest_source_distances(edges: DataFrame) -> DataFrame:
    """Compute the minimum hop count from any source to each reachable node, within each ``graph``.

    ``edges`` has the string columns ``graph``, ``parent`` and ``node``; a null parent marks ``node`` as a
    source. Returns ``graph``, ``node``, ``distance`` and ``source``, breaking ties by the smallest source.

    Each iteration settles the nodes whose distance cannot improve and propagates their distances. An edge from a
    node with only one incoming path is extended along that path (pointer jumping), so chains halve every iteration.
    """
    node_key = ["graph", "node"]
    parent = F.col("parent")
    distance = F.col("distance")
    source = F.when(parent.isNull(), F.col("node"))
    paths = edges.withColumns(
        {"distance": parent.isNotNull().cast("long"), "source": source}
    )
    settled = [paths.limit(0)]
    checkpoints = IterationCheckpoints("ways")
    while True:
        candidates = paths.filter(
            ~parent.eqNullSafe(F.col("node")) & (distance <= _MAX_PATH_LENGTH)
        ).groupBy(*node_key, "parent")
        shortest = candidates.agg(F.min(F.struct("distance", "source")).alias("way"))
        paths = checkpoints.advance(shortest.select(*node_key, "parent", "way.*"))
        (min_distance,) = paths.filter(parent.isNull()).agg(F.min("distance")).first()
        if min_distance is None:
            return union_by_name(settled).select(
                *node_key, distance.cast("int"), "source"
            )

        best_paths = paths.groupBy(*node_key).agg(
            F.min(F.struct("parent", "distance", "source")).alias("way"),
            ((F.count("*") == 1) | (F.count("parent") == 0)).alias("is_certain"),
        )
        is_nearest = F.isnull("way.parent") & (F.col("way.distance") == min_distance)
        resolved = materialize(
            best_paths.filter(F.col("is_certain") | is_nearest).select(
                *node_key, "way.*"
            ),
            "known_ways",
        )
        # After pointer jumping, an edge's parent may be a node that was settled in any earlier iteration.
        parent_paths = union_by_name([resolved, *settled]).toDF(
            "graph", "parent", "above", "further", "via"
        )
        settled.append(resolved.filter(parent.isNull()))

        hot_keys = detect_hot_keys(paths, ["graph", "parent"])
        paths = join_group_aggregates(
            anti_join(paths, settled[-1], node_key),
            parent_paths,
            ["graph", "parent"],
            hot_keys,
        ).select(
            *node_key,
            F.when(F.isnull("further"), parent)
            .otherwise(F.col("above"))
            .alias("parent"),
            (distance + F.coalesce("further", F.lit(0))).alias("distance"),
            F.coalesce("via", "source").alias("source"),
        )
