"""Read a corpus and pass it to NumPy code in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.llm.hashing import lengths_to_offsets, run_offsets
from tenderloom.operators.ordered import latest_per_key
from tenderloom.schemas import require_columns
from tenderloom.session import session_settings
from tenderloom.storage import materialize

BLOCK_BYTES = 2 << 20
"""Target bytes of text per block; a long text can exceed it. Processing a block takes tens of times its size in memory."""

MAX_BROADCAST_IDS = 4_000_000
"""Maximum number of document ids to broadcast: 32 MB raw, and a few times that as a hash table."""

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, failing fast if a required column is missing."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"),
        TABLE_COLUMNS[name],
        f"Table {name}",
    )


def deduplicate_by_doc_id(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep one row per id: the last when ordered by text, then by the full row.

    The ids are checked for duplicates first, so the texts are shuffled only when necessary.
    """
    non_null_df = df.filter(F.isnotnull("doc_id"))
    if non_null_df.groupBy("doc_id").count().filter(F.col("count") > 1).count() == 0:
        return non_null_df
    struct_df = non_null_df.select("doc_id", "text", F.struct("*").alias("row"))
    return latest_per_key(struct_df, ["doc_id"], ["text", F.to_json("row")]).select(
        "row.*"
    )


def id_and_text_columns() -> list[Column]:
    """Return the columns that every operator reads: ``doc_id`` as a long and ``text`` as a non-null string."""
    return [
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ]


def documents(df: DataFrame, *label_cols: str) -> DataFrame:
    """Select the normalized ``doc_id`` and ``text`` plus ``label_cols`` as strings, deduplicated by ``doc_id``."""
    return deduplicate_by_doc_id(
        df.select(
            *id_and_text_columns(), *[F.col(name).cast("string") for name in label_cols]
        )
    )


def drop_documents(
    df: DataFrame, rejected_df: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> DataFrame:
    """Return the deduplicated documents whose ``doc_id`` is not in ``rejected_df``, preserving all columns.

    The rejected ids are counted first. Up to ``max_broadcast_ids`` are broadcast to avoid shuffling the texts;
    above that, a shuffle join is used. Both give the same result.
    """
    deduped_df = deduplicate_by_doc_id(df)
    ids_df = materialize(
        rejected_df.select(F.col("doc_id").alias("rejected_id")), "rejected"
    )
    if ids_df.count() <= max_broadcast_ids:
        ids_df = F.broadcast(ids_df)
    return deduped_df.join(
        ids_df, deduped_df["doc_id"] == ids_df["rejected_id"], "left_anti"
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a predicate for membership in ``fold``, assigned by CRC-32 of the ``doc_id`` string modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows with a broadcast hint. Intended for narrow rows."""
    return F.broadcast(df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))


def total_text_bytes(docs_df: DataFrame) -> int:
    """Return the total text size in bytes, which jobs use to decide how finely to partition their work."""
    return docs_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def split_batch_by_size(
    batch: pa.RecordBatch, row_sizes: pa.Array, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of a batch whose ``row_sizes``, excluding each slice's last row, sum to less than ``target_size``."""
    offsets = run_offsets(lengths_to_offsets(np.asarray(row_sizes))[:-1] // target_size)
    for start, end in zip(offsets[:-1], offsets[1:]):
        yield batch.slice(start, end - start)


def split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches of documents into non-empty blocks of about ``block_bytes`` of text."""
    for batch in batches:
        yield from split_batch_by_size(
            batch, pc.binary_length(batch["text"]), block_bytes
        )


def block_sized_batches(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits the Arrow batches sent to Python to ``BLOCK_BYTES``.

    Spark's default batches are many times larger, and several copies of each are held outside the executor's heap.
    """
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BLOCK_BYTES)}
    )


def map_blocks(
    docs_df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block. It must return a dict of columns matching ``schema``, with any number of rows."""
    return docs_df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(block))
            for block in split_into_blocks(batches, block_bytes)
        ),
        schema,
    )
