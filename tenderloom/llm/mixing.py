"""Mix sources to target weights using a low-discrepancy schedule.

The mix is a sequence of equal-sized slots. Slot ``n`` maps to the point ``n / golden ratio`` modulo one, and is
assigned to the source whose interval of the cumulative weights contains that point. Every contiguous range of the mix
therefore matches the source proportions to within a few slots. Each source's documents are reshuffled per epoch,
concatenated and split into equal-sized blocks, and its ``k``-th slot is joined with its ``k``-th block. The last block
is truncated at the source's target. A source's few surplus slots stay empty, and the few blocks without a slot are
appended to the end of the mix.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderloom.functions.aggregates import integer_divide
from tenderloom.llm.corpus import documents, map_blocks, deduplicate_by_doc_id
from tenderloom.llm.hashing import GOLDEN_GAMMA, lengths_to_offsets
from tenderloom.llm.words import Words
from tenderloom.session import get_shuffle_partitions
from tenderloom.storage import materialize

MAX_SOURCES = 100_000
"""Maximum number of sources, since one row per source is collected and broadcast."""

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]
"""A mapping of source to weight (0 if missing), or a function of all sources sorted by code point, nulls last."""

_SECTIONS_PER_PARTITION = 4
_BLOCK_KEY = ["stream", "block"]


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a data mix.

    ``documents`` has ``doc_id``, ``size``, ``source_size``, the source's ``target``, the number of words ``taken``
    including repeats, and ``source``. ``pieces`` has one row per document span: ``words`` words starting at
    ``first_word`` of a ``doc_id`` and ``epoch``, placed at ``offset`` within ``slot``. ``copies`` has one row per
    ``doc_id`` and ``epoch``, with its ``words`` and start position; sorting by that position gives the mix in whole
    documents.
    """

    documents: DataFrame
    pieces: DataFrame
    copies: DataFrame


def cyclic_weights(*weights: float) -> Weights:
    """Return a function that assigns ``weights`` to the sources in order, cycling as needed."""
    return lambda sources: list(islice(cycle(weights), len(sources)))


def allocate_by_weight(
    total: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, repeatedly redistributing any excess over ``limits`` among the uncapped entries."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        rate = (total - limits[is_capped].sum()) / (weights[~is_capped].sum() or 1)
        targets = np.where(is_capped, limits, weights * rate)
        if not (over_limit := targets > limits).any():
            return targets
        is_capped |= over_limit


def plan_mix(
    df: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 64,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``scale`` times the total word count of ``df`` (``doc_id``, ``text``, ``source``).

    Each source meets its target to the nearest word. Source targets and the words sampled per document are capped at
    ``max_epochs`` times the respective size. The plan depends on ``seed``, but not on partitioning. Null is treated as
    a separate source, and null or empty texts are never sampled. Rows are deduplicated by ``doc_id``, rows with a null
    ``doc_id`` are dropped, and other columns are ignored.
    """
    spark = df.sparkSession
    sizes_df = map_blocks(
        documents(df, "source"), _count_words, "doc_id long, source string, size long"
    )
    sizes_df = materialize(sizes_df, "sizes")
    sources = _compute_source_targets(sizes_df, weights, scale, max_epochs)
    block_counts = -(-np.rint(sources["target"]).astype(np.int64) // block_words)
    sources = sources.append_column(
        "spare_slot",
        pa.array(block_counts.sum() + lengths_to_offsets(block_counts)[:-1]),
    )
    schema = (
        "name string, stream long, source_size long, target double, spare_slot long"
    )
    sources_df = F.broadcast(spark.createDataFrame(sources, schema))
    sizes_df = sizes_df.join(sources_df, F.col("source").eqNullSafe(F.col("name")))

    num_sections = _SECTIONS_PER_PARTITION * get_shuffle_partitions(spark)
    scheduled_df = _assign_blocks(sizes_df, block_words, num_sections, seed).join(
        _schedule_blocks(spark, block_counts, num_sections), _BLOCK_KEY, "left"
    )
    slot = F.coalesce("slot", F.col("spare_slot") + F.col("block")).alias("slot")
    pieces = scheduled_df.join(sources_df, "stream").select(
        slot, "offset", "doc_id", "epoch", "first_word", "words"
    )
    start = F.min(F.col("slot") * block_words + F.col("offset"))
    words = F.sum("words")
    aggs = (
        integer_divide(start, block_words).alias("slot"),
        (start % block_words).alias("offset"),
        words.alias("words"),
    )
    copies = materialize(pieces.groupBy("doc_id", "epoch").agg(*aggs), "copies")
    usage_df = sizes_df.join(
        copies.groupBy("doc_id").agg(words.alias("taken")), "doc_id", "left"
    ).fillna(0, "taken")
    return MixPlan(
        usage_df.select("doc_id", "size", "source_size", "target", "taken", "source"),
        pieces,
        copies,
    )


def apply_mix(df: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of ``df`` with all their columns, each repeated as often as ``plan`` samples it.

    If the plan ends partway through a document, which happens at most once per source, that copy is included in full.
    No text is truncated, and a source exceeds its planned word count by less than one document.
    """
    repeats = F.explode(F.sequence(F.col("taken"), F.lit(1), -F.col("size")))
    copies = plan.documents.filter(F.col("taken") > 0).select(
        F.col("doc_id").alias("copy_of"), repeats
    )
    deduped_df = deduplicate_by_doc_id(df)
    return deduped_df.join(copies, deduped_df["doc_id"] == copies["copy_of"]).select(
        deduped_df["*"]
    )


def _count_words(block: pa.RecordBatch) -> dict:
    return {
        "doc_id": block["doc_id"],
        "source": block["source"],
        "size": Words(block["text"]).counts,
    }


def _compute_source_targets(
    sizes_df: DataFrame, weights: Weights, scale: float, max_epochs: int
) -> pa.Table:
    totals = sizes_df.groupBy("source").agg(F.sum("size").alias("size"))
    totals = totals.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).toArrow()
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them before mixing"
        )
    names = totals["source"].to_pylist()
    sizes = np.asarray(totals["size"])
    source_weights = np.array(
        (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        ),
        float,
    )
    if not (source_weights >= 0).all():
        raise ValueError("Weights must not be negative")
    targets = allocate_by_weight(
        scale * sizes.sum(), source_weights, sizes * float(max_epochs)
    )
    return pa.table(
        {
            "name": totals[0],
            "stream": np.arange(len(names)),
            "source_size": sizes,
            "target": targets,
        }
    )


def _schedule_blocks(
    spark: SparkSession, block_counts: np.ndarray, num_sections: int
) -> DataFrame:
    """Return each ``slot`` with the ``stream`` of its assigned source and its rank in that stream as ``block``."""
    num_slots = int(block_counts.sum())
    bin_edges = np.cumsum(block_counts, dtype=float)

    def assign_streams(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = (
            np.asarray(batch["id"]).astype(np.uint64)
            * GOLDEN_GAMMA
            * (bin_edges[-1] / 2**64)
        )
        return pa.record_batch(
            {
                "slot": batch["id"],
                "stream": np.searchsorted(bin_edges[:-1], points, side="right"),
            }
        )

    slots_df = spark.range(num_slots, numPartitions=get_shuffle_partitions(spark))
    slots_df = slots_df.mapInArrow(
        lambda batches: map(assign_streams, batches), "slot long, stream long"
    )
    slots_df = slots_df.withColumn(
        "section", F.expr(f"slot div {num_slots // num_sections + 1}")
    )
    return _with_prefix_sum(slots_df, ["slot"], F.lit(1), "block")


def _assign_blocks(
    sizes_df: DataFrame, block_words: int, num_sections: int, seed: int
) -> DataFrame:
    """Shuffle documents per epoch and split them into one span per overlapping ``block`` of the source's ``stream``."""
    size = F.col("size")
    start = F.col("start")
    block = F.col("block")
    quota = F.rint("target").cast("long")
    epochs = F.sequence(F.lit(0), F.ceil(F.col("target") / F.col("source_size")) - 1)
    shuffled_df = (
        sizes_df.filter((size > 0) & (F.col("target") > 0))
        .select("doc_id", "stream", "size", "target", F.explode(epochs).alias("epoch"))
        .withColumn(
            "lot", F.shiftrightunsigned(F.xxhash64("doc_id", "epoch", F.lit(seed)), 32)
        )
        .withColumn(
            "section",
            F.col("epoch") * num_sections
            + F.shiftright(F.col("lot") * num_sections, 32),
        )
    )
    block_ids = F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    spans_df = _with_prefix_sum(
        shuffled_df, ["lot", "doc_id"], size, "start"
    ).withColumn("block", F.explode(block_ids))
    span_start = F.greatest(start, block * block_words)
    span_end = F.least(start + size, (block + 1) * block_words, quota)
    span_cols = {
        "offset": span_start % block_words,
        "first_word": span_start - start,
        "words": span_end - span_start,
    }
    return (
        spans_df.filter(span_end > span_start)
        .withColumns(span_cols)
        .select(*_BLOCK_KEY, "doc_id", "epoch", *span_cols)
    )


def _with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` per stream, using ordered sections to keep large streams partitioned."""

    def preceding_rows(partition_cols: Sequence[str], order_cols: Sequence[str]):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    section_keys = ["stream", "section"]
    section_totals = df.groupBy(*section_keys).agg(F.sum(value).alias("carried"))
    section_offsets = section_totals.withColumn(
        "carried", F.sum("carried").over(preceding_rows(["stream"], ["section"]))
    )
    prefix_sum = F.coalesce("carried", F.lit(0)) + F.coalesce(
        F.sum(value).over(preceding_rows(section_keys, order_by)), F.lit(0)
    )
    return (
        df.join(section_offsets, section_keys)
        .withColumn(output_col, prefix_sum)
        .drop("carried", "section")
    )
