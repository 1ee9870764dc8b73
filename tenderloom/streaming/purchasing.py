"""Streaming jobs for purchase order lines and payment reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.aggregates import money_or_zero
from tenderloom.functions.parsing import iso_date
from tenderloom.functions.text import is_present
from tenderloom.plans.feeds.orders import order_totals
from tenderloom.sources.stored import StoredTable
from tenderloom.streaming.running import (
    RunningStream,
    StreamFolder,
    deduplicate_stream,
    salted_filter_join,
    start_upserts,
)

LATE_AFTER_DAYS = 45


def stream_direct_order_totals(
    po_lines: DataFrame, folder: StreamFolder, requisitions: DataFrame
) -> RunningStream:
    """Maintain totals for orders with no matching requisition. No state is stored for other orders."""
    totals_df = order_totals(
        salted_filter_join(
            po_lines,
            requisitions.select("contract_key").toDF("purchasing_doc"),
            "left_anti",
        )
    )
    table = StoredTable(
        po_lines.sparkSession, folder.table_path, totals_df.schema, ["purchasing_doc"]
    )
    return RunningStream([start_upserts(totals_df, table, folder)], table.read)


def stream_monthly_payments(payments: DataFrame, folder: StreamFolder) -> RunningStream:
    """Maintain monthly payment totals per contract. Duplicate reports count once, however late they arrive."""
    paid_date = iso_date("date_paid")
    rejection_reason = F.when(
        ~is_present("contract_number"), "no_contract_number"
    ).when(paid_date.isNull(), "bad_date")
    is_late = F.datediff(F.col("reported_at").cast("date"), paid_date) > LATE_AFTER_DAYS
    totals_df = (
        deduplicate_stream(payments.filter(rejection_reason.isNull()))
        .groupBy("contract_number", F.trunc(paid_date, "month").alias("paid_month"))
        .agg(
            F.count("*").alias("payment_count"),
            money_or_zero(F.sum("amount_paid")).alias("paid_total"),
            F.count_if(is_late).alias("late_count"),
        )
    )
    table = StoredTable(
        payments.sparkSession,
        folder.table_path,
        totals_df.schema,
        ["contract_number", "paid_month"],
    )
    rejected_df = payments.withColumn("reason", rejection_reason).filter(
        F.isnotnull("reason")
    )
    quarantine_query = (
        folder.writer(rejected_df, "quarantine")
        .format("parquet")
        .start(folder.quarantine_path)
    )
    return RunningStream(
        [start_upserts(totals_df, table, folder), quarantine_query], table.read
    )
