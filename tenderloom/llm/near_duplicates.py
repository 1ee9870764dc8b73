"""Cluster near-duplicate documents by the weighted Jaccard similarity of their TF-IDF shingle vectors.

1. Count each shingle's document frequency over the whole corpus.
2. Deduplicate documents with identical vectors, keeping one representative.
3. Merge the shingles that occur in only one document into a single private element. This preserves all similarities
   and prunes the many documents whose private weight alone keeps them below the threshold.
4. Sketch the remaining documents with consistent weighted sampling, and bucket them by LSH band.
5. Verify each bucket's members against its most central member. If that leaves several clusters, verify the members
   outside the largest cluster against all members. This loses no candidate edge and avoids materializing pairs.

Steps 4 and 5 run twice. The first pass weights all shingles equally, and its clusters are called *families*. The
second weights each shingle by the number of families that contain it, so that duplicates cannot lower the IDF of
their own text, however many there are.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.corpus import split_batch_by_size, documents
from tenderloom.llm.hashing import (
    lengths_to_offsets,
    combine,
    to_list_array,
    mix64,
    segment_ids,
    positions_in_segment,
    run_offsets,
    segment_sums,
    to_signed,
    unsigned,
)
from tenderloom.llm.tallies import (
    Block,
    ShuffleLayout,
    DistributedCounter,
    make_records,
)
from tenderloom.llm.verification import (
    TILE_ELEMENTS,
    meets_similarity_threshold,
    verify_candidate_pairs,
)
from tenderloom.llm.weighted_sampling import WeightedSampler
from tenderloom.llm.words import Words, hash_windows
from tenderloom.operators.graph import connected_components
from tenderloom.operators.joins import join_group_aggregates
from tenderloom.operators.skew import detect_hot_keys, salted_join
from tenderloom.storage import (
    IterationCheckpoints,
    materialize,
    new_scratch_path,
    scratch_scope,
    store,
)

_VECTORS_SCHEMA = (
    "doc_id long, digest long, second_digest long, unique long, shingles array<long>, counts array<int>, "
    "frequencies array<long>"
)
_DISTINCT_VECTORS_SCHEMA = "doc_id long, copies long, unique long, shingles array<long>, counts array<int>, frequencies array<long>"
_COMMON_SHINGLES_TYPE = "array<struct<place: int, families: long>>"
_SKETCHES_SCHEMA = "doc_id long, size int, total double, own_share double, shingles binary, weights binary, bands array<long>"
_COUNT_BITS = np.uint64(32)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity and LSH settings for near-duplicate detection.

    A shingle is ``shingle_words`` consecutive lowercased words. Its weight is its count in the document times
    ``ln(1 + 1 / (share + idf_smoothing))``, where ``share`` is the fraction of families that contain it. A family
    is a cluster at the same ``threshold`` under uniform weights, or a document with no such duplicates, so exact
    duplicates never change a weight. The smoothing keeps the weights of all rare shingles nearly equal.

    With the default bands, a pair at the threshold becomes a candidate with probability above 0.9999.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_smoothing: float = 0.02
    bands: int = 32
    band_samples: int = 6
    seed: int = 0

    def idf(self, frequencies: np.ndarray | int, corpus_size: int) -> np.ndarray:
        """Return the smoothed IDF of shingles that occur in ``frequencies`` out of ``corpus_size`` families."""
        return np.log1p(1 / (frequencies / corpus_size + self.idf_smoothing))


def cluster_near_duplicates(
    rows: DataFrame,
    config: NearDuplicateConfig = NearDuplicateConfig(),
    layout: ShuffleLayout = ShuffleLayout(),
    tile_elements: int = TILE_ELEMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``is_duplicate`` per document, flagging all but the first of each cluster.

    A cluster is a connected component of verified edges, and its ``class_id`` is its smallest ``doc_id``. A text
    shorter than a shingle counts as one shingle, so null, empty and blank texts form one cluster. Rows are
    deduplicated by ``doc_id``, rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    docs = documents(rows)
    checkpoints = IterationCheckpoints("vectors")
    counter = DistributedCounter(docs, layout)
    shingle_counts = checkpoints.advance(
        counter.send(docs, partial(_extract_shingles, length=config.shingle_words))
    )
    vectors = checkpoints.advance(
        counter.receive(
            shingle_counts,
            partial(_build_shingle_vectors, threshold=config.threshold),
            _VECTORS_SCHEMA,
        )
    )

    digest_cols = ["digest", "second_digest"]
    representatives = vectors.groupBy(*digest_cols).agg(F.min("doc_id").alias("node"))
    doc_to_node = materialize(
        join_group_aggregates(
            vectors.select("doc_id", *digest_cols), representatives, digest_cols
        ).drop(*digest_cols),
        "copies",
    )
    first_vector = F.min_by(
        F.struct(*vectors.drop(*digest_cols).columns), "doc_id"
    ).alias("vector")
    distinct_vectors = (
        vectors.groupBy(*digest_cols)
        .agg(first_vector, F.count("*").alias("copies"))
        .select("vector.*", "copies")
    )
    distinct_vectors = checkpoints.advance(
        distinct_vectors.mapInArrow(
            _count_private_shingles_as_unique, _DISTINCT_VECTORS_SCHEMA
        )
    )

    families = _find_duplicate_components(
        distinct_vectors.withColumn("common", F.array().cast(_COMMON_SHINGLES_TYPE)),
        config,
        1,
        tile_elements,
    )
    corpus_size = (
        docs.count()
        - doc_to_node.filter("doc_id != node").count()
        - families.filter("node != component").count()
    )
    components = _find_duplicate_components(
        checkpoints.advance(_with_common_shingles(distinct_vectors, families)),
        config,
        corpus_size,
        tile_elements,
    )
    labeled_nodes = join_group_aggregates(
        components,
        components.groupBy("component").agg(F.min("node").alias("first")),
        ["component"],
    )
    clusters = docs.select("doc_id").join(
        join_group_aggregates(doc_to_node, labeled_nodes, ["node"]), "doc_id", "left"
    )
    class_id = F.coalesce("first", "node", "doc_id")
    return clusters.select(
        "doc_id",
        class_id.alias("class_id"),
        (class_id != F.col("doc_id")).alias("is_duplicate"),
    )


def _extract_shingles(rows: pa.RecordBatch, length: int) -> Block:
    """Emit one record per distinct shingle of each document, packing the row index and count into ``place``."""
    words = Words(pc.utf8_lower(rows["text"]))
    hashes = words.hashes()
    starts = words.window_starts(length)
    short_rows = np.flatnonzero(words.counts < length)
    short_offsets = lengths_to_offsets(words.counts[short_rows])
    short_hashes = combine(
        hashes[words.counts[words.owners] < length], positions_in_segment(short_offsets)
    )
    keys = np.append(
        hash_windows(hashes, range(length))[starts],
        segment_sums(short_hashes, short_offsets, np.uint64),
    )
    row_ids = np.append(words.owners[starts], short_rows).astype(np.uint64)

    order = np.argsort(composite_keys := keys + mix64(row_ids))
    runs = run_offsets(composite_keys[order])
    first_idx = order[runs[:-1]]
    records = make_records(
        keys[first_idx],
        row_ids[first_idx] << _COUNT_BITS | np.diff(runs).astype(np.uint64),
    )
    return Block(
        np.asarray(rows["doc_id"]), np.maximum(words.counts - length + 1, 1), records
    )


def _build_shingle_vectors(block: Block, threshold: float) -> dict:
    """Return the shared shingles and ``unique`` shingle count of each document that could have a near duplicate.

    Unique shingles have the highest IDF, so a document that shares too little by count also does so after weighting.
    """
    row_ids, counts = np.divmod(
        block.records["place"].astype(np.int64), 1 << int(_COUNT_BITS)
    )
    keys = block.records["key"].copy()
    frequencies = block.records["count"].astype(np.int64)
    offsets = np.searchsorted(row_ids, np.arange(len(block.sizes) + 1))
    unique_counts = block.sizes - segment_sums(counts, offsets)
    doc_salt = np.where(unique_counts > 0, mix64(unsigned(block.doc_ids)), np.uint64(0))
    columns = {
        "doc_id": block.doc_ids,
        "digest": to_signed(
            segment_sums(combine(keys, counts), offsets, np.uint64) + doc_salt
        ),
        "second_digest": to_signed(
            segment_sums(combine(~keys, counts), offsets, np.uint64)
        ),
        "unique": unique_counts,
        "shingles": to_list_array(to_signed(keys), offsets),
        "counts": to_list_array(counts.astype(np.int32), offsets),
        "frequencies": to_list_array(frequencies, offsets),
    }
    is_candidate = meets_similarity_threshold(
        block.sizes - unique_counts, block.sizes, threshold
    )
    return {
        name: pa.array(column).filter(is_candidate) for name, column in columns.items()
    }


def _count_private_shingles_as_unique(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Move shingles that occur only in a vector's exact duplicates into its ``unique`` count."""
    for batch in batches:
        for chunk in split_batch_by_size(
            batch, pc.list_value_length(batch["shingles"]), TILE_ELEMENTS
        ):
            offsets = lengths_to_offsets(
                np.asarray(pc.list_value_length(chunk["shingles"]))
            )
            flattened = {
                name: np.asarray(chunk[name].flatten())
                for name in ("shingles", "counts", "frequencies")
            }
            is_shared = (
                flattened["frequencies"]
                > np.asarray(chunk["copies"])[segment_ids(offsets)]
            )
            sizes = np.asarray(chunk["unique"]) + segment_sums(
                flattened["counts"], offsets
            )
            shared_counts, shared_offsets = segment_sums(
                flattened["counts"] * is_shared, offsets
            ), lengths_to_offsets(segment_sums(is_shared, offsets))
            columns = {
                "doc_id": chunk["doc_id"],
                "copies": chunk["copies"],
                "unique": sizes - shared_counts,
            }
            columns |= {
                name: to_list_array(values[is_shared], shared_offsets)
                for name, values in flattened.items()
            }
            yield pa.record_batch(columns)


def _with_common_shingles(
    distinct_vectors: DataFrame, families: DataFrame
) -> DataFrame:
    """Add ``common``: the index (``place``) and family count of each shingle that occurs in several ``families``.

    The family count is the document frequency minus each family's documents with that shingle beyond the first. A
    document not represented in ``distinct_vectors`` has no duplicates, so it already counts as one family.
    """
    members = distinct_vectors.join(
        families.toDF("doc_id", "family").hint("shuffle_hash"), "doc_id", "left"
    )
    elements = F.inline(F.arrays_zip("shingles", "frequencies")).alias(
        "shingle", "frequency"
    )
    exploded = members.select(
        F.coalesce("family", "doc_id").alias("family"), "copies", elements
    )
    excess_counts = exploded.groupBy("shingle", "frequency", "family").agg(
        (F.sum("copies") - 1).alias("further")
    )
    by_shingle = excess_counts.filter(
        F.col("frequency") - F.col("further") > 1
    ).groupBy("shingle", "frequency")
    family_counts = by_shingle.agg(
        (F.col("frequency") - F.sum("further")).alias("families")
    ).drop("frequency")
    family_counts = IterationCheckpoints("common").advance(family_counts)

    positions = distinct_vectors.select(
        "doc_id", F.posexplode("shingles").alias("place", "shingle")
    )
    matched = salted_join(positions, family_counts.hint("shuffle_hash"), ["shingle"])
    common = matched.groupBy("doc_id").agg(
        F.collect_list(F.struct("place", "families")).alias("common")
    )
    joined = distinct_vectors.drop("frequencies").join(common, "doc_id", "left")
    return joined.withColumn(
        "common", F.coalesce("common", F.array().cast(_COMMON_SHINGLES_TYPE))
    )


def _find_duplicate_components(
    distinct_vectors: DataFrame,
    config: NearDuplicateConfig,
    corpus_size: int,
    tile_elements: int,
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has a near duplicate."""
    spark = distinct_vectors.sparkSession
    output_path = new_scratch_path(spark, "components")
    with scratch_scope(spark):
        sketches = distinct_vectors.mapInArrow(
            lambda batches: _compute_sketches(batches, config, corpus_size),
            _SKETCHES_SCHEMA,
        )
        edges = _find_similarity_edges(
            materialize(sketches, "sketches"), config.threshold, tile_elements
        )
        return store(connected_components(edges), output_path)


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], config: NearDuplicateConfig, corpus_size: int
) -> Iterator[pa.RecordBatch]:
    """Apply TF-IDF weights and sketch the distinct vectors. Shingles not listed in ``common`` occur in one family."""
    sampler = WeightedSampler(config.bands * config.band_samples, config.seed)
    for batch in batches:
        for chunk in split_batch_by_size(
            batch, pc.list_value_length(batch["shingles"]), TILE_ELEMENTS
        ):
            offsets = lengths_to_offsets(
                np.asarray(pc.list_value_length(chunk["shingles"]))
            )
            keys = unsigned(chunk["shingles"].flatten())
            common = chunk["common"].flatten()
            family_counts = np.ones(offsets[-1])
            starts = np.repeat(
                offsets[:-1], np.asarray(pc.list_value_length(chunk["common"]))
            )
            family_counts[starts + np.asarray(common.field("place"))] = np.asarray(
                common.field("families")
            )
            weights = (
                np.asarray(chunk["counts"].flatten())
                * config.idf(family_counts, corpus_size)
            ).astype(np.float32)
            shared_weights = segment_sums(weights, offsets, np.float64)
            private_weights = np.asarray(chunk["unique"]) * config.idf(1, corpus_size)

            sketches = []
            for row in np.flatnonzero(
                meets_similarity_threshold(
                    shared_weights, shared_weights + private_weights, config.threshold
                )
            ):
                span = slice(offsets[row], offsets[row + 1])
                doc_id = chunk["doc_id"][row].as_py()
                sketches.append(
                    _build_sketch(
                        doc_id,
                        keys[span],
                        weights[span],
                        private_weights[row],
                        sampler,
                        config.bands,
                    )
                )
            if sketches:
                yield pa.RecordBatch.from_pylist(sketches)


def _build_sketch(
    doc_id: int,
    keys: np.ndarray,
    weights: np.ndarray,
    private_weight: float,
    sampler: WeightedSampler,
    num_bands: int,
) -> dict:
    all_keys = np.append(keys, mix64(np.array([doc_id])))
    all_weights = np.append(weights, np.float32(private_weight))
    samples = sampler.sample(
        mix64(all_keys[all_weights > 0]), all_weights[all_weights > 0]
    )
    total_weight = weights.sum(dtype=np.float64) + private_weight
    return {
        "doc_id": doc_id,
        "size": np.int32(len(keys)),
        "total": total_weight,
        "own_share": private_weight / total_weight,
        "shingles": keys.tobytes(),
        "weights": weights.tobytes(),
        "bands": to_signed(
            combine(samples, np.arange(len(samples))).reshape(num_bands, -1).sum(axis=1)
        ),
    }


def _find_similarity_edges(
    sketches: DataFrame, threshold: float, tile_elements: int
) -> DataFrame:
    """Return verified edges (``a``, ``b``) with the same connected components as the set of all similar candidate pairs."""
    entries = sketches.select(
        "doc_id", "size", "own_share", F.explode("bands").alias("bucket")
    )
    hot_buckets = detect_hot_keys(entries, ["bucket"])
    center = F.min(F.struct("own_share", "doc_id", "size")).alias("centre")
    buckets = (
        entries.groupBy("bucket")
        .agg(center, F.count("*").alias("members"))
        .filter(F.col("members") > 1)
    )
    members = salted_join(
        entries.drop("own_share"), buckets, ["bucket"], left_hot=hot_buckets
    )
    members = materialize(
        members.filter(F.col("doc_id") != F.col("centre.doc_id")), "members"
    )

    endpoints = F.array(
        F.struct("doc_id", "size"), F.struct("centre.doc_id", "centre.size")
    )
    center_groups = members.select(
        F.col("centre.doc_id").alias("group"), F.inline(endpoints)
    ).distinct()
    center_groups = center_groups.withColumns(
        {"label": F.col("doc_id"), "probe": F.col("doc_id") == F.col("group")}
    )
    center_edges = materialize(
        verify_candidate_pairs(center_groups, sketches, threshold, tile_elements),
        "spokes",
    )

    labels = center_edges.groupBy(F.col("b").alias("doc_id")).agg(
        F.min(F.struct("own_share", "a"))["a"].alias("label")
    )
    labeled = members.filter(F.col("members") > 2).join(labels, "doc_id", "left")
    labeled = labeled.select(
        "bucket", "doc_id", "size", F.coalesce("label", "doc_id").alias("label")
    )
    largest_cluster = F.max(F.struct("count", "label"))["label"].alias("largest")
    bucket_stats = (
        labeled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(largest_cluster, F.count("*").alias("classes"))
    )
    unresolved = salted_join(
        labeled,
        bucket_stats.filter(F.col("classes") > 1),
        ["bucket"],
        left_hot=hot_buckets,
    ).select(
        F.col("bucket").alias("group"),
        "doc_id",
        "size",
        "label",
        (F.col("label") != F.col("largest")).alias("probe"),
    )
    return center_edges.union(
        verify_candidate_pairs(unresolved, sketches, threshold, tile_elements)
    ).select("a", "b")
