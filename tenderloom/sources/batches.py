"""Append-only Parquet tables written in atomic batches, so the cost of an update is proportional to its size."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderloom.storage import create_marker, exists, list_names, try_create_marker

BATCH_COLUMN = "_batch"
"""The column holding each row's batch number. Later batches have higher numbers."""

_COMMITS, _CLAIMS = "_commits", "_claims"
_SNAPSHOT, _DELTA = "snapshot", "delta"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. The batch remains uncommitted and can be retried."""


@dataclass(frozen=True)
class Batch:
    """An open batch that has not been committed yet."""

    folder: str
    number: int

    def write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write ``df`` to ``table`` in this batch, optionally partitioned, and return a scan of the written rows."""
        path = f"{self.folder}/{table}"
        batch_df = df.withColumn(BATCH_COLUMN, F.lit(self.number))
        if partition_by:
            partition_col = f"by_{partition_by}"
            batch_df.withColumn(partition_col, F.col(partition_by)).hint(
                "rebalance", partition_col
            ).write.partitionBy(partition_col).parquet(path)
        else:
            batch_df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(
            path, recursiveFileLookup=True
        )


class BatchLog:
    """A commit log of the batches in a directory. A batch is visible once its marker exists; files are immutable.

    Compaction (:meth:`fold`) rewrites consecutive batches under the number of the last one, so readers can skip the
    originals. It can run concurrently with a writer. If two writers run concurrently, the second to commit fails.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark, self._folder = spark, base_dir

    def current(self) -> list[str]:
        """Return the names of the active (committed and not superseded) batches, oldest first."""
        ranges = {
            name: parse_batch_range(name)
            for name in list_names(self._spark, f"{self._folder}/{_COMMITS}")
        }
        active_batches = []
        for name in sorted(
            ranges, key=lambda name: (-ranges[name].stop, ranges[name].start)
        ):
            if (
                not active_batches
                or ranges[name].stop <= ranges[active_batches[-1]].start
            ):
                active_batches.append(name)
        return active_batches[::-1]

    def obsolete(self) -> list[str]:
        """Return the directories of superseded and uncommitted batches, which can be deleted between runs."""
        active_batches = self.current()
        names = [
            name
            for name in list_names(self._spark, self._folder)
            if name[0].isdecimal()
        ]
        return [
            f"{self._folder}/{name}" for name in names if name not in active_batches
        ]

    def read(
        self,
        table: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
        batches: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read ``table`` from ``batches`` (by default all active ones), including :data:`BATCH_COLUMN`.

        ``schema`` is required before the first batch exists, and with ``partition_by``. That column is parsed from the
        directory names, so filters on it get partition pruning. Empty strings in it are read as null.
        """
        paths = [
            f"{self._folder}/{name}/{table}"
            for name in (self.current() if batches is None else batches)
        ]
        read_schema = schema and StructType(list(schema)).add(BATCH_COLUMN, "integer")
        if not partition_by:
            return self._spark.read.load(
                paths, "parquet", read_schema, recursiveFileLookup=True
            )
        read_schema.add(name := f"by_{partition_by}", schema[partition_by].dataType)
        # Each batch has its own base path, which partition discovery would otherwise reject as a conflict.
        df = self._spark.read.load(
            paths, "parquet", read_schema, ignoreInvalidPartitionPaths=True
        )
        return df.withColumn(partition_by, F.col(name)).drop(name)

    @contextmanager
    def batch(self) -> Iterator[Batch]:
        """Open the next batch and commit it if the block exits without error. The batch must write every table."""
        batch_number = max(
            (parse_batch_range(name).stop for name in self.current()), default=1
        )
        while exists(
            self._spark, claim_path := f"{self._folder}/{_CLAIMS}/{batch_number:09}"
        ):
            batch_number += 1
        with self._committing(batch_number, _DELTA) as batch:
            yield batch
            if not try_create_marker(self._spark, claim_path):
                raise ConcurrentWriteError(
                    f"Another writer has committed batch {batch_number} of {self._folder}"
                )

    @contextmanager
    def fold(self, batches: Sequence[str]) -> Iterator[Batch]:
        """Like :meth:`batch`, but open a compacted batch that replaces the given consecutive ``batches``."""
        with self._committing(
            parse_batch_range(batches[-1])[-1],
            f"{parse_batch_range(batches[0]).start:09}",
        ) as batch:
            yield batch

    @contextmanager
    def _committing(self, batch_number: int, range_start: str) -> Iterator[Batch]:
        name = f"{batch_number:09}-{range_start}-{uuid.uuid4().hex}"
        yield Batch(f"{self._folder}/{name}", batch_number)
        create_marker(self._spark, f"{self._folder}/{_COMMITS}/{name}")


def parse_batch_range(name: str) -> range:
    """Parse a batch name into the range of batch numbers that it covers."""
    range_end, range_start, _ = name.split("-")
    return range(
        int({_DELTA: range_end, _SNAPSHOT: 1}.get(range_start, range_start)),
        int(range_end) + 1,
    )
