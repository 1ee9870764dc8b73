"""Helpers for reading file streams and upserting streaming aggregates into stored tables."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tenderloom.session import session_settings
from tenderloom.sources.stored import StoredTable

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int = 1_000,
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_dir``, at most ``files_per_batch`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(input_dir)
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Remove duplicate rows from a stream.

    Unlike aggregation, Spark's streaming deduplication has no map-side combine, so a heavily
    duplicated row would overload one task. Each Arrow batch is deduplicated before the shuffle to limit that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def salted_filter_join(
    stream_df: DataFrame, keys_df: DataFrame, how: str, num_salts: int = 8
) -> DataFrame:
    """Filter a stream with a salted ``left_semi`` or ``left_anti`` join against ``keys_df``.

    A stream's hot keys cannot be detected in advance, so every key is salted into ``num_salts`` buckets by ``row_id``.
    Spark ignores the resulting key replication when deciding to broadcast, so a sort-merge join is forced: each task
    holds only its partition of the keys and can spill to disk.
    """
    salted_df = stream_df.withColumn(
        "_slice", F.pmod(F.hash("row_id"), F.lit(num_salts))
    )
    replicated_keys_df = keys_df.distinct().withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted_df.join(
        replicated_keys_df.hint("merge"), replicated_keys_df.columns, how
    ).drop("_slice")


@dataclass(frozen=True)
class StreamFolder:
    """Output and checkpoint locations for a stream.

    With a trigger ``interval`` such as ``"5 minutes"``, the stream runs until stopped. Without one, it processes
    the available files and terminates, which suits a scheduled job.
    """

    path: str
    interval: str | None = None

    def writer(self, df: DataFrame, query_name: str) -> DataStreamWriter:
        """Return a writer for one of the stream's queries, checkpointed under ``query_name``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option(
            "checkpointLocation", f"{self.path}/progress/{query_name}"
        ).trigger(**trigger)

    @property
    def table_path(self) -> str:
        """Path of the stream's output table."""
        return f"{self.path}/table"

    @property
    def quarantine_path(self) -> str:
        """Path of the stream's rejected rows."""
        return f"{self.path}/quarantine"


@dataclass(frozen=True)
class RunningStream:
    """A stream's started queries and a ``read`` callable that returns their current output."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the output. If one fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


def start_upserts(
    aggregated_df: DataFrame, table: StoredTable, folder: StreamFolder
) -> StreamingQuery:
    """Start a query that upserts the changed rows of ``aggregated_df`` after each micro-batch, with state in RocksDB.

    Each row holds a key's full state rather than a delta, so replaying a micro-batch after a
    restart is idempotent.
    """
    writer = folder.writer(aggregated_df, "table").outputMode("update")
    with session_settings(aggregated_df.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return writer.foreachBatch(
            lambda batch_df, _batch_id: table.upsert(batch_df)
        ).start()
