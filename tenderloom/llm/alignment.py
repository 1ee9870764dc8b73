"""Align two tokenizations of the same text, so that labels or embeddings can be transferred between them.

Each tokenization is a sparse token-by-byte incidence matrix. The product ``A @ B.T`` has an entry for every pair of
overlapping tokens: an *overlap link*. Token boundaries common to both tokenizations split a text into *groups*, and
the same product of the token-by-group incidence matrices gives the *shared-group links*.

Null or empty texts produce no tokens, nor do texts that a tokenizer cannot round-trip. Special token strings are
treated as plain text. Rows are deduplicated by ``doc_id``, rows with a null ``doc_id`` are dropped, and other columns
are ignored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.llm.bpe import sanitize_utf8
from tenderloom.llm.corpus import block_sized_batches, split_into_blocks, map_blocks
from tenderloom.llm.hashing import (
    lengths_to_offsets,
    to_list_array,
    segment_ids,
    run_offsets,
    segment_sums,
)
from tenderloom.llm.sparse import Csr
from tenderloom.llm.tokenizer_pair import TokenizedTexts, TokenizerPair
from tenderloom.operators.skew import salted_join
from tenderloom.storage import materialize

MAX_BROADCAST_PAIRS = 2_000_000
"""Maximum number of id pair counts to broadcast, at 25 bytes each."""

OVERLAP, SHARED_GROUP = "overlap", "shared_group"

_MAX_TERMS_PER_BATCH = 1 << 20
_ALIGNMENT_SCHEMA = """doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups string,
    id_pairs array<struct<a: int, b: int, links: int>>"""


class _IncidenceMatrices:
    """Incidence matrices for two token sequences that encode the same bytes."""

    def __init__(self, a_ids: pa.Array, b_ids: pa.Array, tokenizer_pair: TokenizerPair):
        self.a_ids = np.asarray(a_ids)
        self.b_ids = np.asarray(b_ids)
        offsets = lengths_to_offsets(
            tokenizer_pair.a_lengths[self.a_ids]
        ), lengths_to_offsets(tokenizer_pair.b_lengths[self.b_ids])
        self._a_bytes, self._b_bytes = map(Csr.of_ranges, offsets)
        is_shared_boundary = np.bincount(np.concatenate(offsets)) == 2
        self.a_members, self.b_members = (
            Csr.of_ranges(np.flatnonzero(is_shared_boundary[side])) for side in offsets
        )

    def factors(self, link_type: str) -> tuple[Csr, Csr]:
        """Return the two matrices whose product gives the links of ``link_type``."""
        if link_type == OVERLAP:
            return self._a_bytes, self._b_bytes.transposed()
        return self.a_members.transposed(), self.b_members


def align_tokens(df: DataFrame, tokenizer_pair: TokenizerPair) -> DataFrame:
    """Align the two tokenizations of each document, returning one row per ``doc_id``.

    Each row has the counts ``n_a``, ``n_b``, ``n_groups``, ``n_links`` (overlap links) and ``n_group_links``; the
    ``groups``, formatted as ``a1,a2|b1;a3|b2,b3``; and the distinct ``id_pairs`` (``a``, ``b``) with their number of
    overlap ``links``. Alignment needs no shuffle, and each distinct word is aligned once per block.
    """

    def align_block(block: pa.RecordBatch) -> dict:
        texts = tokenizer_pair.tokenize(block["text"])
        matrices = _IncidenceMatrices(texts.a.values, texts.b.values, tokenizer_pair)
        a_offsets = np.asarray(texts.a.offsets)
        (a_bytes, bytes_b), (a_groups, groups_b) = map(
            matrices.factors, (OVERLAP, SHARED_GROUP)
        )
        overlaps = a_bytes @ bytes_b
        # Multiply right to left to count the links of a large group without materializing them.
        group_link_counts = a_groups.times_vector(
            groups_b.times_vector(np.ones(groups_b.width, np.int64))
        )
        group_offsets = np.searchsorted(matrices.a_members.starts, a_offsets)
        link_offsets = overlaps.starts[a_offsets]
        offsets_by_col = {
            "n_a": a_offsets,
            "n_b": texts.b.offsets,
            "n_groups": group_offsets,
            "n_links": link_offsets,
        }
        return {
            "doc_id": block["doc_id"],
            **{
                name: texts.total(np.diff(offsets))
                for name, offsets in offsets_by_col.items()
            },
            "n_group_links": texts.total(segment_sums(group_link_counts, a_offsets)),
            "groups": _format_groups(texts, matrices, group_offsets),
            "id_pairs": _build_id_pairs(
                texts,
                matrices.a_ids[overlaps.rows],
                matrices.b_ids[overlaps.columns],
                link_offsets,
            ),
        }

    return map_blocks(sanitize_utf8(df), align_block, _ALIGNMENT_SCHEMA)


def token_links(
    df: DataFrame, tokenizer_pair: TokenizerPair, link_type: str = OVERLAP
) -> DataFrame:
    """Return one row per link: ``doc_id``, each token's position and id, and the number of shared bytes or groups.

    A group of ``m`` and ``n`` tokens has ``m * n`` shared-group links, so the product is computed in row bands of
    bounded size.
    """
    if link_type not in (OVERLAP, SHARED_GROUP):
        raise ValueError(f"Links are of the kind {OVERLAP} or {SHARED_GROUP}")

    def generate_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_into_blocks(batches):
            texts = tokenizer_pair.tokenize(block["text"])
            a = texts.joined(texts.a)
            b = texts.joined(texts.b)
            a_offsets = np.asarray(a.offsets)
            b_offsets = np.asarray(b.offsets)
            doc_idx, (left, right) = segment_ids(a_offsets), _IncidenceMatrices(
                a.values, b.values, tokenizer_pair
            ).factors(link_type)
            for start_row, band in left.product_in_bands(right, _MAX_TERMS_PER_BATCH):
                a_idx, b_idx = start_row + band.rows, band.columns
                positions = {
                    "a_place": a_idx - a_offsets[doc_idx[a_idx]],
                    "b_place": b_idx - b_offsets[doc_idx[a_idx]],
                }
                ids = {
                    "a_id": a.values.take(a_idx),
                    "b_id": b.values.take(b_idx),
                    "shared": band.values,
                }
                yield pa.record_batch(
                    {"doc_id": block["doc_id"].take(doc_idx[a_idx]), **positions, **ids}
                )

    schema = "doc_id long, a_place long, b_place long, a_id int, b_id int, shared long"
    return sanitize_utf8(df).mapInArrow(generate_links, schema)


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` containing each linked id pair (``a``, ``b``).

    ``is_best`` flags the most frequent pair for each ``a``, including ties. The number of pairs per id is bounded by
    the size of the other vocabulary.
    """
    counts_df = (
        aligned_df.select(F.inline("id_pairs"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("documents"))
    )
    return counts_df.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a")),
    )


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace ``id_pairs`` with the corpus-wide link frequency scores ``n_best`` and ``count_sum``.

    ``aligned_df`` is materialized first, so drop unneeded columns beforehand. Up to ``max_broadcast_pairs`` pair
    counts are broadcast; above that, a shuffle join with salted hot keys is used. Both give the same result.
    """
    with block_sized_batches(aligned_df.sparkSession):
        aligned_df = materialize(aligned_df, "alignments", long_rows=True)
    counts_df = materialize(count_pairs(aligned_df), "pair_counts")
    pairs_df = aligned_df.select("doc_id", F.inline("id_pairs"))
    can_broadcast = counts_df.count() <= max_broadcast_pairs
    joined_df = (
        pairs_df.join(F.broadcast(counts_df), ["a", "b"])
        if can_broadcast
        else salted_join(pairs_df, counts_df, ["a", "b"])
    )
    sums_df = joined_df.groupBy("doc_id").agg(
        F.sum(F.when(F.col("is_best"), F.col("links"))).alias("n_best"),
        F.sum(F.col("documents") * F.col("links")).alias("count_sum"),
    )
    # Use a sort-merge join: both sides have one row per document, so neither is suitable for broadcast.
    scored_df = aligned_df.drop("id_pairs").join(
        sums_df.hint("merge"), "doc_id", "left"
    )
    return scored_df.fillna(0, ["n_best", "count_sum"])


def _format_groups(
    texts: TokenizedTexts, matrices: _IncidenceMatrices, group_offsets: np.ndarray
) -> pa.Array:
    sides = [
        pc.binary_join(
            to_list_array(pa.array(ids).cast(pa.string()), members.starts), ","
        )
        for ids, members in (
            (matrices.a_ids, matrices.a_members),
            (matrices.b_ids, matrices.b_members),
        )
    ]
    word_groups = pc.binary_join(
        to_list_array(pc.binary_join_element_wise(*sides, "|"), group_offsets), ";"
    )
    return pc.binary_join(
        to_list_array(word_groups.take(texts.words.values), texts.words.offsets), ";"
    )


def _build_id_pairs(
    texts: TokenizedTexts,
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    link_offsets: np.ndarray,
) -> pa.ListArray:
    unique_pairs, pair_idx = np.unique(
        a_ids.astype(np.int64) << 32 | b_ids, return_inverse=True
    )
    doc_links = texts.joined(to_list_array(pair_idx, link_offsets))
    sorted_keys = np.sort(
        segment_ids(np.asarray(doc_links.offsets)) << 32 | np.asarray(doc_links.values)
    )
    runs = run_offsets(sorted_keys)
    doc_idx = sorted_keys[runs[:-1]] >> 32
    doc_pairs = unique_pairs[sorted_keys[runs[:-1]] & 0xFFFFFFFF]
    fields = [
        field.astype(np.int32)
        for field in (doc_pairs >> 32, doc_pairs & 0xFFFFFFFF, np.diff(runs))
    ]
    offsets = lengths_to_offsets(np.bincount(doc_idx, minlength=len(doc_links)))
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["a", "b", "links"]), offsets
    )
