"""Deduplicate notice rows across overlapping worksheet exports, keeping the latest version of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderloom.operators.ordered import latest_per_key
from tenderloom.plans.notices.cells import with_derived_columns
from tenderloom.schemas import STRING, LONG, record
from tenderloom.session import run_concurrently
from tenderloom.sources.stored import StoredTable
from tenderloom.sources.tables import ROW_POSITION

NOTICE_KEY = ("publication_id", "lot_id", "supplier_key")

_DELIVERY_KEY = (*NOTICE_KEY, "source_file")
_DELIVERY_SCHEMA = record(**dict.fromkeys(_DELIVERY_KEY, STRING), versions=LONG)


def get_latest_notice_rows(notices: DataFrame) -> DataFrame:
    """Return the latest exported row per publication, lot and supplier, with the shared derived columns."""
    return latest_per_key(
        with_derived_columns(notices).filter(F.col("publication_id").isNotNull()),
        NOTICE_KEY,
        ROW_POSITION,
    )


class NoticeStore:
    """Incrementally maintain the result of :func:`get_latest_notice_rows` in a folder, from batches of complete exports.

    ``current`` holds all columns of the latest row per key; superseded rows are dropped when its batches are compacted.
    ``deliveries`` holds only the row count per key and export. Loads read no stored data and are idempotent: reloading
    a file only rewrites its own rows, so an interrupted load can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, folder: str, export_schema: StructType):
        current_schema = StructType(list(export_schema)).add("supplier_key", STRING)
        self._current = StoredTable(
            spark,
            f"{folder}/current",
            current_schema,
            NOTICE_KEY,
            precedence=["source_file"],
        )
        self._deliveries = StoredTable(
            spark, f"{folder}/deliveries", _DELIVERY_SCHEMA, _DELIVERY_KEY
        )
        self._quarantine = StoredTable(
            spark, f"{folder}/quarantine", export_schema, ROW_POSITION
        )

    def load(self, batch: DataFrame) -> None:
        """Upsert a batch, quarantining rows without a publication id. Batches may arrive in any order."""
        valid_df = with_derived_columns(batch.filter(F.isnotnull("publication_id")))
        updates = {
            self._current: latest_per_key(valid_df, NOTICE_KEY, ROW_POSITION),
            self._deliveries: valid_df.groupBy(*_DELIVERY_KEY).agg(
                F.count("*").alias("versions")
            ),
            self._quarantine: batch.filter(F.isnull("publication_id")),
        }
        run_concurrently(
            batch.sparkSession, lambda table: table.upsert(updates[table]), updates
        )

    def read(self) -> DataFrame:
        """Return all columns of the latest row per key, with its version count in ``versions``."""
        # Wrap the key columns in a struct to make the join null-safe.
        join_key = F.struct(*NOTICE_KEY).alias("_key")
        version_counts = (
            self._deliveries.read()
            .groupBy(join_key)
            .agg(F.sum("versions").alias("versions"))
        )
        return (
            self._current.read()
            .select("*", join_key)
            .join(version_counts, "_key")
            .drop("_key")
        )

    def quarantined(self) -> DataFrame:
        """Return the rows quarantined for a missing publication id."""
        return self._quarantine.read()
