"""Incremental, reversible line-level deduplication across documents.

The index consists of three tables that are updated together in each batch:

``holders``
    a change log of the line keys added to or removed from each document, so a delete needs only the document id;
``counts``
    for each key, the exact number of documents containing it and their smallest ``doc_id``, the line's *owner*;
``filters``
    for each key shard, a cuckoo filter of the keys that occur in two or more documents.

Most lines occur in only one document. The filters rule these out at a cost of two bytes per shared key, and only
lines that pass a filter are looked up in the exact counts.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.functions.arrays import bind_once
from tenderloom.llm.corpus import documents, map_blocks
from tenderloom.llm.cuckoo import CuckooFilter
from tenderloom.llm.hashing import (
    lengths_to_offsets,
    to_list_array,
    segment_ids,
    positions_in_segment,
    run_offsets,
    unsigned,
)
from tenderloom.operators.joins import semi_join, union_by_name
from tenderloom.operators.ordered import latest_per_key
from tenderloom.operators.skew import detect_hot_keys, add_salt, salted_join
from tenderloom.sources.batches import BATCH_COLUMN, BatchLog
from tenderloom.storage import materialize

TEXT_BYTES_PER_SHARD = 8 << 20

_LINE_KEY = ["key", "check"]
_LINES_SCHEMA = "doc_id long, key long, check long, numbers array<long>"


class LineIndex:
    """A line deduplication index stored at ``path``.

    A line's key is its 128-bit hash after trimming ASCII whitespace and lowercasing A-Z. Texts are split on line
    feeds, and a null or empty text is one empty line. Rows with the same ``doc_id`` are treated as one document,
    rows with a null ``doc_id`` are dropped, and other columns are ignored. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLog(spark, path)
        self._shards, self._min_length = spark.read.parquet(f"{path}/settings").first()

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, expected_bytes: int, min_length: int = 10
    ) -> "LineIndex":
        """Create an empty index sized for about ``expected_bytes`` of text.

        Lines shorter than ``min_length`` code points after trimming are never dropped. Exceeding the expected size
        raises the filters' false positive rate but does not affect results.
        """
        num_shards = max(math.ceil(expected_bytes / TEXT_BYTES_PER_SHARD), 1)
        settings = spark.range(1).select(
            F.lit(num_shards).alias("shards"), F.lit(min_length).alias("min_length")
        )
        settings.write.parquet(f"{path}/settings")
        return cls(spark, path)

    def insert(self, df: DataFrame) -> None:
        """Upsert documents by ``doc_id``. Existing documents are replaced, so the call is idempotent."""
        docs = documents(df)
        self._change(leaving=docs.select("doc_id"), arriving=self._lines(docs))

    def delete(self, doc_ids: DataFrame) -> None:
        """Remove the documents in the ``doc_id`` column, as if they had never been added. Unknown ids are ignored."""
        deleted_ids = doc_ids.select(F.col("doc_id").cast("long"))
        self._change(
            deleted_ids,
            arriving=self._lines(deleted_ids.withColumn("text", F.lit(""))).limit(0),
        )

    def deduplicate(self, df: DataFrame) -> DataFrame:
        """Drop lines that occur in two or more indexed documents, keeping them only in the owner document.

        Returns ``doc_id``, the remaining ``text``, the original ``n_lines`` and ``n_dropped`` for each document.
        """
        docs = documents(df)
        lines = materialize(self._lines(docs), "lines")
        duplicates = self._foreign(lines) if self._log.current() else lines.limit(0)
        dropped_lines = duplicates.groupBy("doc_id").agg(
            F.flatten(F.collect_list("numbers")).alias("dropped")
        )

        def remove_dropped_lines(line_array: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0).cast("long"), F.size(line_array) - 1), "dropped"
            )
            return F.array_join(
                F.transform(
                    retained_indices, lambda index: F.get(line_array, index.cast("int"))
                ),
                "\n",
            )

        is_unchanged = F.isnull("dropped")
        split_lines = F.split("text", "\n")
        return docs.join(dropped_lines, "doc_id", "left").select(
            "doc_id",
            F.when(is_unchanged, F.col("text"))
            .otherwise(bind_once(split_lines, remove_dropped_lines))
            .alias("text"),
            F.size(split_lines).cast("long").alias("n_lines"),
            F.when(is_unchanged, 0)
            .otherwise(F.size("dropped"))
            .cast("long")
            .alias("n_dropped"),
        )

    def _lines(self, docs: DataFrame) -> DataFrame:
        min_length = self._min_length
        return map_blocks(
            docs, lambda block: _hash_lines(block, min_length), _LINES_SCHEMA
        )

    def _sharded(self, df: DataFrame) -> DataFrame:
        return df.withColumn("shard", F.pmod("key", F.lit(self._shards)))

    def _newest(self, table: str, keys: list[str]) -> DataFrame:
        return latest_per_key(self._log.read(table), keys, [BATCH_COLUMN]).drop(
            BATCH_COLUMN
        )

    def _foreign(self, lines: DataFrame) -> DataFrame:
        """Return the shared lines owned by another document. Hot shards are salted to spread the filter probes."""
        sharded_lines = self._sharded(lines)
        filters = self._newest("filters", ["shard"])
        salted_sides = add_salt(
            sharded_lines,
            filters,
            ["shard"],
            detect_hot_keys(sharded_lines, ["shard"]),
            "slice",
        )
        probes, filters = (side.groupBy("shard", "slice") for side in salted_sides)
        candidates = probes.cogroup(filters).applyInArrow(_probe_filter, _LINES_SCHEMA)
        shared_counts = self._newest("counts", _LINE_KEY).filter(F.col("holders") >= 2)
        return salted_join(
            candidates,
            shared_counts,
            _LINE_KEY,
            left_hot=detect_hot_keys(lines, _LINE_KEY),
        ).filter("doc_id != owner")

    def _change(self, leaving: DataFrame, arriving: DataFrame) -> None:
        arriving = arriving.select("doc_id", *_LINE_KEY, F.lit(1).alias("change"))
        is_first_batch = not self._log.current()
        history = (
            arriving.limit(0)
            if is_first_batch
            else self._log.read("holders").drop(BATCH_COLUMN)
        )
        existing_lines = history.join(leaving, "doc_id", "left_semi").groupBy(
            "doc_id", *_LINE_KEY
        )
        retractions = existing_lines.agg(
            (-F.sum("change")).cast("int").alias("change")
        ).filter(F.col("change") != 0)

        with self._log.batch() as batch:
            changes = batch.write("holders", union_by_name([retractions, arriving]))
            affected_history = union_by_name(
                [
                    semi_join(history, changes, _LINE_KEY).withColumn(
                        "before", F.col("change")
                    ),
                    changes,
                ]
            )
            doc_line_counts = affected_history.groupBy(*_LINE_KEY, "doc_id").agg(
                F.sum("before").alias("before"), F.sum("change").alias("now")
            )
            counts = doc_line_counts.groupBy(*_LINE_KEY).agg(
                F.count_if(F.col("now") > 0).alias("holders"),
                F.min(F.when(F.col("now") > 0, F.col("doc_id"))).alias("owner"),
                (F.count_if(F.col("before") > 0) >= 2).alias("was_shared"),
            )
            filter_updates = batch.write("counts", counts).filter(
                F.col("was_shared") != (F.col("holders") >= 2)
            )
            filter_updates = self._sharded(filter_updates).select(
                "shard", "check", "was_shared"
            )
            empty_filters = leaving.sparkSession.range(0).select(
                F.col("id").alias("shard"), F.lit(b"").alias("content")
            )
            filters = (
                empty_filters if is_first_batch else self._newest("filters", ["shard"])
            )
            cogrouped = filter_updates.groupBy("shard").cogroup(
                filters.groupBy("shard")
            )
            batch.write(
                "filters",
                cogrouped.applyInArrow(_update_filter, "shard long, content binary"),
            )


def _hash_lines(block: pa.RecordBatch, min_length: int) -> dict:
    """Return one row per document and line key, with the indices of the matching lines in ``numbers``."""
    split_lines = pc.split_pattern(pc.ascii_lower(block["text"]), "\n")
    lines = pc.ascii_trim_whitespace(split_lines.flatten())
    offsets = lengths_to_offsets(np.asarray(pc.list_value_length(split_lines)))
    meets_min_length = np.asarray(pc.utf8_length(lines)) >= min_length
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            lines.filter(meets_min_length).cast(pa.large_binary()).to_pylist(),
        )
    )
    (keys, check_hashes), doc_indices = (
        np.frombuffer(digests, "<i8").reshape(-1, 2).T,
        segment_ids(offsets)[meets_min_length],
    )
    sort_order = np.lexsort((check_hashes, keys, doc_indices))
    runs = run_offsets(
        doc_indices[sort_order], keys[sort_order], check_hashes[sort_order]
    )
    first_indices = sort_order[runs[:-1]]
    line_numbers = to_list_array(
        positions_in_segment(offsets)[meets_min_length][sort_order], runs
    )
    doc_ids = block["doc_id"].take(doc_indices[first_indices])
    return {
        "doc_id": doc_ids,
        "key": keys[first_indices],
        "check": check_hashes[first_indices],
        "numbers": line_numbers,
    }


def _load_filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter(*stored["content"].to_pylist())


def _update_filter(crossing: pa.Table, stored: pa.Table) -> pa.Table:
    """Add newly shared keys to a shard's filter and remove those no longer shared. Return no rows if none changed."""
    cuckoo_filter = _load_filter(stored)
    check_hashes = unsigned(crossing["check"])
    was_shared = np.asarray(crossing["was_shared"], bool)
    cuckoo_filter.remove(check_hashes[was_shared])
    cuckoo_filter.add(check_hashes[~was_shared])
    shard = crossing["shard"][:1]
    return pa.table(
        {
            "shard": shard,
            "content": pa.array([bytes(cuckoo_filter)] * len(shard), pa.binary()),
        }
    )


def _probe_filter(lines: pa.Table, stored: pa.Table) -> pa.Table:
    return lines.filter(
        _load_filter(stored).contains(unsigned(lines["check"]))
    ).drop_columns(["shard", "slice"])
