"""Compute exact weighted Jaccard similarity within candidate groups, tile by tile, without materializing pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.hashing import (
    lengths_to_offsets,
    positions_in_segment,
    segment_sums,
)
from tenderloom.operators.skew import detect_hot_keys, salted_join
from tenderloom.storage import materialize

TILE_ELEMENTS = 1 << 18
"""Approximate number of shingles on each side of a tile."""

_ROUNDING_TOLERANCE = 1e-6


def meets_similarity_threshold(
    intersection: np.ndarray, union: np.ndarray, threshold: float
) -> np.ndarray:
    """Return whether ``intersection / union`` is at least ``threshold``, allowing for rounding of stored weights."""
    return intersection >= (threshold - _ROUNDING_TOLERANCE) * union


def verify_candidate_pairs(
    candidates: DataFrame, sketches: DataFrame, threshold: float, tile_elements: int
) -> DataFrame:
    """Compare each probe with every candidate in its group that is not already known to be connected to it.

    ``candidates`` has ``group``, ``doc_id``, ``size``, a ``probe`` flag, and a ``label`` shared only by documents in
    the same connected component. Returns one edge per matching pair, at most one per candidate and tile: the probe's
    label ``a`` and its ``own_share``, and the matched label ``b``. A large group is partitioned into a grid of tiles,
    one for each combination of a probe slice and a candidate slice.
    """
    candidates = materialize(candidates, "candidates")
    is_probe = F.col("probe")
    grid_shapes = candidates.groupBy("group").agg(
        F.ceil(F.sum(F.when(is_probe, F.col("size"))) / tile_elements).alias("height"),
        F.ceil(F.sum("size") / tile_elements).alias("width"),
    )
    height, width = F.col("height"), F.col("width")
    tile_row = F.pmod(F.xxhash64("doc_id"), height)
    tile_col = F.pmod(F.xxhash64("doc_id"), width)
    candidate_tiles = F.transform(
        F.sequence(F.lit(0), height - 1), lambda row: row * width + tile_col
    )
    probe_tiles = F.sequence(tile_row * width, (tile_row + 1) * width - 1)
    tile_assignments = (
        salted_join(
            candidates,
            grid_shapes,
            ["group"],
            left_hot=detect_hot_keys(candidates, ["group"]),
        )
        .withColumn(
            "tile",
            F.explode(
                F.when(is_probe, F.array_union(candidate_tiles, probe_tiles)).otherwise(
                    candidate_tiles
                )
            ),
        )
        .select(
            "group",
            "tile",
            "doc_id",
            "label",
            (is_probe & (F.expr("tile div width") == tile_row)).alias("probe"),
        )
    )
    # Build the hash table on the narrow side of the join to avoid sorting the wide sketch rows.
    tiles = (
        tile_assignments.hint("shuffle_hash")
        .join(sketches.drop("bands"), "doc_id")
        .groupBy("group", "tile")
    )
    return tiles.applyInArrow(
        lambda tile: _verify_tile(tile, threshold), "a long, own_share double, b long"
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    sizes, totals, labels = (
        np.asarray(tile[name]) for name in ("size", "total", "label")
    )
    weights = np.frombuffer(b"".join(tile["weights"].to_pylist()), np.float32)
    unique_shingles, shingle_ids = np.unique(
        np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64),
        return_inverse=True,
    )
    offsets = lengths_to_offsets(sizes)
    probe_weights = np.zeros(len(unique_shingles), np.float32)
    weight_sums = segment_sums(weights, offsets, np.float64)
    components = labels.copy()
    edges = []

    for probe in np.flatnonzero(np.asarray(tile["probe"])):
        max_intersection = np.minimum(weight_sums, weight_sums[probe])
        pair_totals = totals + totals[probe]
        candidates = np.flatnonzero(
            (components != components[probe])
            & meets_similarity_threshold(
                max_intersection, pair_totals - max_intersection, threshold
            )
        )
        if not len(candidates):
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        candidate_offsets = lengths_to_offsets(sizes[candidates])
        indices = np.repeat(
            offsets[candidates], sizes[candidates]
        ) + positions_in_segment(candidate_offsets)
        probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
        intersection = segment_sums(
            np.minimum(probe_weights[shingle_ids[indices]], weights[indices]),
            candidate_offsets,
            np.float64,
        )
        probe_weights[shingle_ids[probe_slice]] = 0

        matches = candidates[
            meets_similarity_threshold(
                intersection, pair_totals[candidates] - intersection, threshold
            )
        ]
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        edges += [(probe, neighbor) for neighbor in matches[first_indices]]
        components[np.isin(components, matched_components)] = components[probe]

    probes, neighbors = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {
            "a": labels[probes],
            "own_share": np.asarray(tile["own_share"])[probes],
            "b": labels[neighbors],
        }
    )
