"""A merge-on-read Parquet table whose upsert cost scales with the size of the update rather than of the table."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderloom.functions.text import column
from tenderloom.operators.joins import union_by_name
from tenderloom.operators.ordered import latest_per_key
from tenderloom.schemas import BOOLEAN
from tenderloom.sources.batches import BATCH_COLUMN, Batch, BatchLog, parse_batch_range
from tenderloom.storage import read_text, write_text

FOLD_EVERY = 8

_ROWS = "rows"
_DESCRIPTION = "_table.json"
_REMOVED = "_removed"


class StoredTable:
    """A table at ``path`` with one row per distinct value of ``keys``. Null is treated as a regular key value.

    Each update is appended atomically as a batch, and reads return the latest row for each key. Files are never
    rewritten. If ``partition`` names one of the key columns, each batch is partitioned by it.

    For out-of-order updates, ``precedence`` lists the ordering columns. The row that sorts last by them wins, and ties
    go to the newest batch. Such a table does not support deletes, since tombstones have no position in that ordering.

    Compaction is tiered: every 8th update compacts the last 8 into one batch, every 64th the last 64, and so on. Both
    read and write amplification therefore grow only logarithmically with the number of updates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        partition: str | None = None,
        precedence: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = schema.toNullable()
        self.keys = list(keys)
        self._log = BatchLog(spark, path)
        self._partition = partition
        self._precedence = list(precedence)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open the existing table at ``path``, using the schema and keys of its latest batch."""
        if not (batches := BatchLog(spark, path).current()):
            raise FileNotFoundError(f"There is no stored table at {path}")
        metadata = json.loads(read_text(spark, f"{path}/{batches[-1]}/{_DESCRIPTION}"))
        return cls(spark, path, StructType.fromJson(metadata.pop("schema")), **metadata)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._log.current())

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table was never written.

        Filters on key columns are pushed down to the files, and a filter on ``partition`` prunes partitions.
        """
        return (
            self._newest(self._log.current()).filter(F.isnull(_REMOVED)).drop(_REMOVED)
        )

    def upsert(self, changes: DataFrame, removed: DataFrame | None = None) -> None:
        """Insert or replace the rows in ``changes`` and delete the keys in ``removed``. Each key may appear only once."""
        if removed is not None and self._precedence:
            raise ValueError(
                f"Keys cannot be removed from a table whose rows win by {self._precedence}"
            )
        tombstones = (
            []
            if removed is None
            else [removed.select(*map(column, self.keys), F.lit(True).alias(_REMOVED))]
        )
        with self._log.batch() as batch:
            self._write(
                batch,
                union_by_name(
                    [changes.select(*map(column, self.schema.names)), *tombstones]
                ),
            )
        compaction_span = 1
        while batch.number % (compaction_span * FOLD_EVERY) == 0:
            compaction_span *= FOLD_EVERY
        if compaction_span > 1:
            self._fold(after=batch.number - compaction_span)

    def compact(self) -> list[str]:
        """Compact the table into a single batch. Return the obsolete folders, which new readers no longer need."""
        self._fold(after=0)
        return self._log.obsolete()

    def _newest(self, batches: Sequence[str]) -> DataFrame:
        df = self._log.read(
            _ROWS,
            StructType(list(self.schema)).add(_REMOVED, BOOLEAN),
            self._partition,
            batches,
        )
        return (
            latest_per_key(df, self.keys, [*self._precedence, BATCH_COLUMN])
            if len(batches) > 1
            else df
        ).drop(BATCH_COLUMN)

    def _fold(self, after: int) -> None:
        current_batches = self._log.current()
        if (
            len(
                batches := [
                    name
                    for name in current_batches
                    if parse_batch_range(name).start > after
                ]
            )
            > 1
        ):
            latest_df = self._newest(batches)
            with self._log.fold(batches) as batch:
                self._write(
                    batch,
                    (
                        latest_df.filter(F.isnull(_REMOVED))
                        if batches == current_batches
                        else latest_df
                    ),
                )

    def _write(self, batch: Batch, df: DataFrame) -> None:
        layout = {
            "keys": self.keys,
            "partition": self._partition,
            "precedence": self._precedence,
        }
        metadata = {"schema": self.schema.jsonValue(), **layout}
        batch.write(_ROWS, df, self._partition)
        write_text(self.spark, f"{batch.folder}/{_DESCRIPTION}", json.dumps(metadata))
