"""Subtree sums over a forest, computed by centroid decomposition.

The *centroid* of a component is its deepest node whose subtree holds more than half of the component. The total weight
of that subtree is added to each node on the path from the centroid to the component's root. The centroid is then
removed, and the remaining components are processed recursively. Each is at most half the size, so the number of
iterations is logarithmic regardless of tree shape, and a node's weight is added to each ancestor exactly once.

Components too large for one task are split with distributed Spark operations. The rest are processed locally within
tasks, many at a time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.operators.joins import semi_join, join_group_aggregates, union_by_name
from tenderloom.operators.skew import detect_hot_keys, salted_join
from tenderloom.session import get_rows_per_task
from tenderloom.storage import IterationCheckpoints, materialize

_COMPONENT_KEY = ["component"]


def compute_subtree_sums(
    nodes: DataFrame, visits: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Replace each node's integer ``weights`` columns with their subtree sums, leaving other columns unchanged.

    ``nodes`` has ``node``, ``parent``, ``depth``, ``tree`` (the root node) and the minimum ``conv_id`` whose path
    includes the node. ``visits`` has the same five columns for every node on each ``conv_id``'s path from its root.
    """
    sums = {weight: f"{weight}_sum" for weight in weights}
    initial_sums = dict.fromkeys(sums.values(), F.lit(0).cast("long"))
    components = _split_to_fit(
        nodes.withColumns({"component": F.col("tree"), **initial_sums}), visits, sums
    )
    output_columns = nodes.columns

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_component(batches):
            indices = np.arange(len(batch))
            component_ids = np.asarray(batch["component"].dictionary_encode().indices)
            parents = np.asarray(
                pc.coalesce(pc.index_in(batch["parent"], batch["node"]), indices)
            )
            parents = np.where(
                component_ids[parents] == component_ids, parents, indices
            )
            local_sums = compute_local_subtree_sums(
                parents, np.column_stack([batch[weight] for weight in sums])
            )
            totals = {
                weight: np.asarray(batch[sum_col]) + delta
                for (weight, sum_col), delta in zip(sums.items(), local_sums.T)
            }
            yield pa.record_batch(
                {name: totals.get(name, batch[name]) for name in output_columns}
            )

    return (
        components.repartition("component")
        .sortWithinPartitions("component")
        .mapInArrow(sum_partition, nodes.schema)
    )


def compute_local_subtree_sums(parents: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the subtree sums of the rows of ``weights``.

    A root is its own parent in ``parents``. Each iteration splits every component at its centroid.
    """
    sums = np.zeros_like(weights)
    sizes = _subtree_sizes(parents)
    remaining = np.arange(len(parents))
    while len(remaining):
        indices = np.arange(len(parents))
        roots = _tops(parents)
        on_path = 2 * sizes > sizes[roots]
        is_centroid = on_path.copy()
        is_centroid[parents[on_path & (parents != indices)]] = False
        in_centroid_subtree = is_centroid[
            _tops(np.where(is_centroid, indices, parents))
        ]

        totals = np.zeros_like(weights)
        np.add.at(totals, roots[in_centroid_subtree], weights[in_centroid_subtree])
        sums[remaining[on_path]] += totals[roots[on_path]]
        sizes[on_path] -= np.bincount(roots[in_centroid_subtree])[roots[on_path]]

        keep_mask = ~is_centroid
        parents = (np.cumsum(keep_mask) - 1)[
            np.where(is_centroid[parents], indices, parents)
        ][keep_mask]
        remaining = remaining[keep_mask]
        sizes = sizes[keep_mask]
        weights = weights[keep_mask]
    return sums


def _tops(parents: np.ndarray) -> np.ndarray:
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def _subtree_sizes(parents: np.ndarray) -> np.ndarray:
    """Return the subtree sizes used to choose the initial centroids. Each pointer-jumping pass doubles the depth."""
    sentinel = len(parents)
    ancestors = np.append(
        np.where(parents == np.arange(sentinel), sentinel, parents), sentinel
    )
    sizes = np.ones(sentinel + 1)
    while (ancestors < sentinel).any():
        sizes = sizes + np.bincount(ancestors, sizes)
        ancestors = ancestors[ancestors]
    return sizes[:sentinel].astype(np.int64)


def _rebatch_by_component(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by component so that no component spans multiple batches."""
    buffer = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffer, batch])
        last_component_start = pc.index(
            pc.equal(combined["component"], combined["component"][-1]), True
        ).as_py()
        buffer = [combined.slice(last_component_start)]
        if last_component_start:
            yield combined.slice(0, last_component_start)
    yield from buffer


def _split_to_fit(
    nodes: DataFrame, visits: DataFrame, sums: dict[str, str]
) -> DataFrame:
    """Split components until each fits the per-task row limit, and return the nodes with their partial sums."""
    small_dfs = []
    checkpoints = IterationCheckpoints("components")
    step_checkpoints = IterationCheckpoints("placed_nodes")
    while True:
        component_sizes = nodes.groupBy("component").agg(F.count("*").alias("span"))
        component_sizes = materialize(
            component_sizes.filter(
                F.col("span") > get_rows_per_task(nodes.sparkSession)
            ),
            "large_components",
        )
        if component_sizes.isEmpty():
            return union_by_name([*small_dfs, nodes]).drop("size", "span")
        sized_df = join_group_aggregates(nodes, component_sizes, _COMPONENT_KEY)
        large_df = sized_df.filter(F.isnotnull("span"))
        if not small_dfs:
            visits = semi_join(
                visits, component_sizes.withColumnRenamed("component", "tree"), ["tree"]
            )
            large_df = _with_subtree_sizes(
                large_df, visits := materialize(visits, "visits")
            )
        small_dfs.append(
            materialize(sized_df.filter(F.isnull("span")), "small_components")
        )
        nodes = checkpoints.advance(
            _split_at_centroids(large_df, visits, sums, step_checkpoints)
        )


def _with_subtree_sizes(nodes: DataFrame, visits: DataFrame) -> DataFrame:
    """Add each node's subtree ``size``.

    Relies on the nodes that share a minimum ``conv_id`` forming a suffix of that ``conv_id``'s path.
    """
    depth_ranges = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("first"), F.max("depth").alias("last")
    )
    suffix_length = F.col("last") - F.greatest("depth", "first") + 1
    sizes = (
        salted_join(visits, depth_ranges, ["conv_id"])
        .groupBy("node")
        .agg(F.sum(suffix_length).alias("size"))
    )
    return nodes.join(sizes, "node")


def _split_at_centroids(
    nodes: DataFrame,
    visits: DataFrame,
    sums: dict[str, str],
    checkpoints: IterationCheckpoints,
) -> DataFrame:
    """Run one iteration of the decomposition, splitting each component at its centroid.

    A node is a descendant of the centroid if it is deeper and its ``conv_id``'s path includes the centroid.
    """
    nodes = checkpoints.advance(nodes)
    on_path = 2 * F.col("size") > F.col("span")
    hot_keys = detect_hot_keys(nodes, _COMPONENT_KEY)
    deepest_node = F.max(F.struct("depth", "size", "node")).alias("centroid")
    centroids = materialize(
        nodes.filter(on_path).groupBy("component").agg(deepest_node), "centroids"
    )
    child_visits = salted_join(
        visits, centroids.withColumn("parent", F.col("centroid.node")), ["parent"]
    )
    branches = child_visits.select(
        "component", "conv_id", F.col("node").alias("branch")
    )
    join_keys = ["component", "conv_id"]
    joined_df = join_group_aggregates(
        join_group_aggregates(nodes, centroids, _COMPONENT_KEY, hot_keys),
        branches,
        join_keys,
        detect_hot_keys(nodes, join_keys),
    )
    joined_df = checkpoints.advance(joined_df)

    is_centroid = F.col("node") == F.col("centroid.node")
    is_descendant = F.isnotnull("branch") & (F.col("depth") > F.col("centroid.depth"))
    totals = F.struct(*[F.sum(weight).alias(weight) for weight in sums]).alias("totals")
    with_totals_df = join_group_aggregates(
        joined_df,
        joined_df.filter(is_centroid | is_descendant).groupBy("component").agg(totals),
        _COMPONENT_KEY,
        hot_keys,
    )
    # The centroid becomes a singleton component, with its weights zeroed so they are not counted again.
    updates = {
        "component": F.when(is_descendant, F.col("branch"))
        .when(is_centroid, F.col("node"))
        .otherwise(F.col("component")),
        "size": F.col("size") - F.when(on_path, F.col("centroid.size")).otherwise(0),
    }
    for weight, sum_col in sums.items():
        updates[sum_col] = F.col(sum_col) + F.when(
            on_path, F.col("totals")[weight]
        ).otherwise(0)
        updates[weight] = F.when(is_centroid, 0).otherwise(F.col(weight))
    return with_totals_df.withColumns(updates).drop(
        "span", "centroid", "branch", "totals"
    )
