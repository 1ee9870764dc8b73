"""Look up each document's keys in a model table of any size and sum the matching values."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.corpus import split_into_blocks
from tenderloom.llm.hashing import (
    SortedHashIndex,
    lengths_to_offsets,
    to_list_array,
    to_signed,
    unsigned,
)
from tenderloom.operators.skew import salted_join
from tenderloom.storage import materialize

HEAD_ENTRIES = 1 << 21
"""Maximum number of entries to broadcast, at 16 bytes each."""


class BlockFeatures(NamedTuple):
    """Features of a block: lookup ``keys``, each key's row index in ``owners``, and extra per-row ``columns``."""

    keys: np.ndarray
    owners: np.ndarray
    columns: dict


def lookup_and_sum(
    docs: DataFrame,
    lookup_df: DataFrame,
    extract_features: Callable[[pa.RecordBatch], BlockFeatures],
    schema: str,
    head_entries: int = HEAD_ENTRIES,
) -> DataFrame:
    """Return each document's ``doc_id``, feature columns in ``schema``, ``total`` value and number of keys ``found``.

    ``lookup_df`` is a materialized table with a unique hash ``key``, its ``value``, and its training frequency in
    ``uses``. Up to ``head_entries`` of the most frequent entries are broadcast as a sorted hash array, which resolves
    nearly all lookups map-side. The remaining keys are joined with the rest of the table, so sums are always exact.
    """
    freq_bin = F.floor(4 * F.log2("uses"))
    histogram = sorted(lookup_df.groupBy(freq_bin).count().collect(), reverse=True)
    num_head_bins = np.searchsorted(
        np.cumsum([size for _, size in histogram]), head_entries, side="right"
    )
    has_tail = num_head_bins < len(histogram)
    in_head = freq_bin > histogram[num_head_bins][0] if has_tail else F.lit(True)

    head = lookup_df.filter(in_head).select("key", "value").toArrow()
    order = np.argsort(keys := unsigned(head["key"]))
    broadcast_head = docs.sparkSession.sparkContext.broadcast(
        (keys[order], np.append(np.asarray(head["value"])[order], 0.0))
    )

    def sum_head_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, values = broadcast_head.value
        index = SortedHashIndex(hashes)
        for block in split_into_blocks(batches):
            lookup_keys, row_ids, columns = extract_features(block)
            positions = index.find(lookup_keys)
            miss_idx = np.flatnonzero(positions == len(hashes))
            miss_idx = miss_idx[np.argsort(row_ids[miss_idx], kind="stable")]
            miss_counts = np.bincount(row_ids[miss_idx], minlength=len(block))
            sums = {
                "total": np.bincount(row_ids, values[positions], len(block)),
                "found": np.bincount(row_ids, minlength=len(block)) - miss_counts,
                "missed": to_list_array(
                    to_signed(lookup_keys[miss_idx]), lengths_to_offsets(miss_counts)
                ),
            }
            yield pa.record_batch({"doc_id": block["doc_id"], **columns, **sums})

    head_sums = docs.mapInArrow(
        sum_head_values,
        f"doc_id long, {schema}, total double, found long, missed array<long>",
    )
    if not has_tail:
        return head_sums.drop("missed")

    head_sums = materialize(head_sums, "head_sums")
    matched_df = salted_join(
        head_sums.select("doc_id", F.explode("missed").alias("key")),
        lookup_df.filter(~in_head),
        ["key"],
    )
    tail_sums = matched_df.groupBy("doc_id").agg(
        F.sum("value").alias("more_total"), F.count("*").alias("more_found")
    )
    totals = {
        name: F.col(name) + F.coalesce(f"more_{name}", F.lit(0))
        for name in ("total", "found")
    }
    return (
        head_sums.join(tail_sums, "doc_id", "left")
        .withColumns(totals)
        .drop("missed", "more_total", "more_found")
    )
