"""Streaming job for monthly indicator readings and their corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.plans.indicators.readings import (
    DISTRICT_MONTH_KEY,
    ReadingRules,
    filter_valid_periods,
)
from tenderloom.sources.partitioned import partition_overwrite_writer
from tenderloom.sources.stored import StoredTable
from tenderloom.streaming.running import (
    RunningStream,
    StreamFolder,
    salted_filter_join,
    start_upserts,
)


def stream_latest_indicators(
    readings: DataFrame, folder: StreamFolder, rules: ReadingRules
) -> RunningStream:
    """Maintain the latest value and the number of months with a value for each district and indicator."""
    valid_df = salted_filter_join(
        filter_valid_periods(readings), rules.districts, "left_semi"
    )
    values_df = rules.values(valid_df, [*DISTRICT_MONTH_KEY, "row_id"])
    latest_df = values_df.groupBy("region_code", "slug").agg(
        F.max("time_period").alias("time_period"),
        F.max_by("reading", F.struct("time_period", "row_id")).alias("reading"),
        F.size(F.collect_set("time_period")).alias("months"),
    )
    table = StoredTable(
        readings.sparkSession,
        folder.table_path,
        latest_df.schema,
        ["region_code", "slug"],
    )

    def write_quarantine_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = rules.rejected(batch_df).withColumn("batch", F.lit(batch_id))
        partition_overwrite_writer(rejected_df, "batch").parquet(folder.quarantine_path)

    quarantine_query = (
        folder.writer(readings, "quarantine")
        .foreachBatch(write_quarantine_batch)
        .start()
    )
    return RunningStream(
        [start_upserts(latest_df, table, folder), quarantine_query], table.read
    )
