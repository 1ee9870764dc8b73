"""Build a trie of shared conversation prefixes to measure the savings from prefix caching or packed training.

Each node represents a distinct prefix of turns. Its key is the sum of a 104-bit hash of each turn and its position,
so keys can be computed as cumulative sums without collecting a conversation into one row or shuffling its text.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.centroids import compute_subtree_sums
from tenderloom.operators.joins import join_group_aggregates, union_by_name
from tenderloom.operators.ordered import OrderedGroups
from tenderloom.storage import materialize

_NODE_KEY_TYPE = "decimal(38,0)"
_WEIGHT_COLUMNS = ("n_leaves", "saved_tokens")
_ID_RANGE_BITS = 16
_DIGEST_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie of conversations.

    ``nodes`` has one row per ``node``, with its ``parent``, ``depth``, minimum ``conv_id``, ``parent_conv_id``,
    conversation count ``n_convs`` and ``n_children``. It also has the subtree totals ``n_leaves`` and
    ``saved_tokens``, the bytes of text saved by storing each shared turn only once.

    ``endings`` maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with an empty root at depth 0.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root. A null role or
    text is treated as an empty string. Turns are sorted by ``turn`` (ascending, nulls first), then by role and text.
    Duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped and other columns are ignored.
    If there are no conversations, the trie has no root.
    """
    visits = materialize(_build_node_visits(turns), "visits")
    conv_ids = visits.filter(F.col("depth") == 1).select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(
            conversations.select(F.col("conv_id").cast("long")).dropna()
        ).distinct()
    root_visits = conv_ids.withColumns(
        {"depth": F.lit(0), "bytes": F.lit(0), "node": F.lit(0).cast(_NODE_KEY_TYPE)}
    )
    all_visits = union_by_name([visits, root_visits])

    node_aggs = [
        F.min(name).alias(name)
        for name in ("parent", "tree", "depth", "conv_id", "bytes")
    ]
    nodes = materialize(
        all_visits.groupBy("node").agg(*node_aggs, F.count("*").alias("n_convs")),
        "nodes",
    )
    weighted = materialize(_with_parent_and_child_stats(nodes), "weighted_nodes")

    # Removing the root is the first decomposition step: it leaves one subtree per distinct first turn.
    is_root = F.col("depth") == 0
    root_aggs = [
        F.sum(n) if n in _WEIGHT_COLUMNS else F.max(F.when(is_root, F.col(n)))
        for n in weighted.columns
    ]
    root = weighted.agg(*root_aggs).toDF(*weighted.columns).filter(is_root)
    subtree_totals = union_by_name(
        [root, compute_subtree_sums(weighted.filter(~is_root), visits, _WEIGHT_COLUMNS)]
    )
    endings = all_visits.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    return PrefixTrie(subtree_totals.drop("tree"), endings)


def compute_terminal_digests(endings: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per ``node``: the SHA-256 of the sorted, comma-separated IDs that end at that node.

    SHA-256 cannot be merged from partial results, so IDs are concatenated in parallel in bounded ranges and the
    resulting strings are streamed through the hash. Memory use is constant for any number of identical conversations.
    """
    ranges = endings.groupBy(
        "node", F.shiftright("conv_id", _ID_RANGE_BITS).alias("range")
    )
    id_chunks = ranges.agg(
        F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids")
    )

    def hash_node(node: str, rows: Iterator[tuple[str, str]]) -> dict:
        digest = hashlib.sha256(next(rows)[1].encode())
        for _, ids in rows:
            digest.update(f",{ids}".encode())
        return {"node": node, "ends_sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
        )
        digests = (hash_node(*group) for group in groupby(rows, itemgetter(0)))
        while output_rows := list(islice(digests, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(output_rows)

    ordered = id_chunks.repartition("node").sortWithinPartitions("node", "range")
    hashed = ordered.select(F.col("node").cast("string"), "ids").mapInArrow(
        hash_partition, "node string, ends_sha256 string"
    )
    return hashed.withColumn("node", F.col("node").cast(_NODE_KEY_TYPE))


def _build_node_visits(turns: DataFrame) -> DataFrame:
    """Return one row per turn with ``conv_id``, ``depth``, text size in ``bytes``, ``node``, ``parent`` and ``tree``."""
    message_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    turns = turns.select(F.col("conv_id").cast("long"), "turn", *message_cols).dropna(
        subset="conv_id"
    )
    has_ties = (
        turns.groupBy("conv_id", "turn").count().filter(F.col("count") > 1).count() > 0
    )
    sort_cols = ["turn", "role", "text"] if has_ties else ["turn"]
    content_hash = F.unhex(
        F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256)
    ).alias("content")
    text_bytes = F.octet_length("text").cast("long").alias("bytes")
    row_id = F.monotonically_increasing_id().alias("copy")
    df = materialize(
        turns.select("conv_id", *sort_cols, content_hash, text_bytes, row_id), "turns"
    )

    groups = OrderedGroups(df, ["conv_id"], [*sort_cols, "copy"])
    df = groups.settle(
        groups.running_total(df, F.lit(1), "depth").withColumn("step", _turn_hash())
    )
    df = groups.settle(groups.running_total(df, "step", "node"))
    df = groups.running_total(
        df, F.when(F.col("depth") == 1, F.col("step")).otherwise(0), "tree"
    )
    return df.select(
        "conv_id",
        "depth",
        "bytes",
        "node",
        (F.col("node") - F.col("step")).alias("parent"),
        "tree",
    )


def _turn_hash() -> Column:
    high, low = (
        F.xxhash64(F.substring("content", start, 16), "depth") for start in (1, 17)
    )
    return (high.cast("decimal(20,0)") * 2**40 + F.shiftrightunsigned(low, 24)).cast(
        _NODE_KEY_TYPE
    )


def _with_parent_and_child_stats(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``, ``n_children`` and the per-node weight columns."""
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    parents = nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    joined = join_group_aggregates(nodes, parents.hint("merge"), ["parent"]).join(
        child_counts.hint("merge"), "node", "left"
    )
    weights = F.isnull("n_children").cast("long"), (F.col("n_convs") - 1) * F.col(
        "bytes"
    )
    return (
        joined.withColumns(dict(zip(_WEIGHT_COLUMNS, weights)))
        .fillna(0, "n_children")
        .drop("bytes")
    )
