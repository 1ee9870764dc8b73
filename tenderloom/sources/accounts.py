"""Row count reconciliation. Each run stores its counts with its publication to show that no source rows were lost."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.operators.joins import union_by_name
from tenderloom.session import observe_totals
from tenderloom.sources.publication import Publication

READ = "read"
OUTCOMES = UNSELECTED, QUARANTINED, OMITTED, PUBLISHED = (
    "unselected",
    "quarantined",
    "omitted",
    "published",
)

RowCounts = Mapping[str, Mapping[str, int]]
"""The number of rows read and the number of rows per outcome, keyed by source table."""

_ROW_COUNTS_TOPIC = "accounts"


class RowCountMismatchError(RuntimeError):
    """Raised when a table's outcome counts do not sum to the number of rows read."""


def quarantine_and_count(
    rejected_df: DataFrame, counts_df: DataFrame, tables: Sequence[str], path: str
) -> RowCounts:
    """Write ``rejected_df`` to ``path`` and sum ``counts_df`` (``source_table``, ``fate``, ``rows``) in the same pass.

    The counts are unioned with the rejected rows and observed just before the write, so they need no separate action,
    final shuffle or collect.
    """
    combined_df = union_by_name(
        [rejected_df.select(F.struct("*").alias("rejected")), counts_df]
    )
    metrics = {
        f"{outcome} {table}": F.sum(
            F.when(
                (F.col("source_table") == table) & (F.col("fate") == outcome),
                F.col("rows"),
            )
        )
        for table in tables
        for outcome in (READ, *OUTCOMES)
    }
    observed_df, get_totals = observe_totals(combined_df, **metrics)
    observed_df.filter(F.isnull("fate")).select("rejected.*").write.parquet(path)
    totals = get_totals()
    return {
        table: {outcome: totals[f"{outcome} {table}"] for outcome in (READ, *OUTCOMES)}
        for table in tables
    }


def save_and_reconcile_row_counts(
    publication: Publication, feed_name: str, row_counts: RowCounts
) -> None:
    """Save this run's row counts for a feed, then raise an error if they do not reconcile."""
    publication.keep_note(_ROW_COUNTS_TOPIC, feed_name, row_counts)
    for table, counts in row_counts.items():
        reconcile_row_counts(
            table, counts[READ], sum(counts[outcome] for outcome in OUTCOMES)
        )


def reconcile_row_counts(table: str, read_count: int, accounted_count: int) -> None:
    """Raise an error if the number of rows read from ``table`` differs from the number accounted for."""
    if read_count != accounted_count:
        raise RowCountMismatchError(
            f"{read_count} rows of {table} were read, but {accounted_count} are accounted for"
        )


def read_row_counts(publication: Publication, feed_name: str, run: int) -> RowCounts:
    """Return the row counts that :func:`save_and_reconcile_row_counts` saved for a run."""
    return publication.note(_ROW_COUNTS_TOPIC, feed_name, run)
