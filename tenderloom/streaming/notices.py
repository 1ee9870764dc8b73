"""Streaming jobs for tender notice worksheet rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.operators.mapping import ColumnMapping
from tenderloom.operators.years import YEAR_COLUMN, year_label_column
from tenderloom.plans.notices.conversion import (
    DEFAULT_MAPPING,
    build_releases,
    flatten_notices,
    published_paths,
)
from tenderloom.plans.notices.schema import NOTICE_RELEASE
from tenderloom.plans.tenders.records import (
    current,
    publication_aggregates,
    get_tender_rows,
)
from tenderloom.schemas import require_paths
from tenderloom.sources.partitioned import scan_json_by_year
from tenderloom.sources.stored import StoredTable
from tenderloom.sources.tables import ROW_POSITION
from tenderloom.streaming.running import RunningStream, StreamFolder, start_upserts


def stream_notice_releases(
    notices: DataFrame, folder: StreamFolder, mapping: ColumnMapping = DEFAULT_MAPPING
) -> RunningStream:
    """Append each incoming row exactly once as a JSON release, partitioned by year.

    A row's ordinal within its year is unknown until all rows have arrived, so IDs are built from its source
    file and row number instead. This needs no state or shuffle, and late rows do not change existing IDs.
    """
    require_paths(NOTICE_RELEASE, published_paths(notices, mapping))
    source_position = F.concat_ws(
        ":", *[F.col(name).cast("string") for name in ROW_POSITION]
    )
    flattened_df = flatten_notices(notices, mapping).withColumn(
        "ordinal", source_position
    )
    releases_df = build_releases(flattened_df, keep=[*ROW_POSITION, YEAR_COLUMN])
    writer = (
        folder.writer(releases_df.withColumn(YEAR_COLUMN, year_label_column()), "table")
        .partitionBy(YEAR_COLUMN)
        .format("json")
    )
    return RunningStream(
        [writer.start(folder.table_path)],
        lambda: scan_json_by_year(
            notices.sparkSession, folder.table_path, releases_df.schema
        ),
    )


def stream_tender_state(notices: DataFrame, folder: StreamFolder) -> RunningStream:
    """Maintain each tender's current stage, title and dates. An older notice never overwrites a newer one."""
    state_df = (
        get_tender_rows(notices)
        .withColumnRenamed("notice_type", "stage")
        .groupBy("ocid")
        .agg(
            current("stage"),
            current("tender_title"),
            *publication_aggregates(),
            F.bool_or(F.isnotnull("supplier_key")).alias("awarded"),
        )
    )
    table = StoredTable(
        notices.sparkSession, folder.table_path, state_df.schema, ["ocid"]
    )
    return RunningStream([start_upserts(state_df, table, folder)], table.read)
