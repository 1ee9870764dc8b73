"""Aggregation and deduplication that the feeds apply to order lines and quotes before joining them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.operators.joins import anti_join
from tenderloom.operators.ordered import earliest_per_key
from tenderloom.schemas import MONEY_TOTAL


def _date_span_aggregates() -> list[Column]:
    return [
        F.min("created_on").alias("first_created"),
        F.max("delivery_date").alias("last_delivery"),
    ]


def order_totals(po_lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate lines per order into ``line_rows``, ``order_total``, the date range and any ``extra_aggs``.

    Also supports streaming DataFrames.
    """
    return (
        po_lines.filter(F.isnotnull("purchasing_doc"))
        .groupBy("purchasing_doc")
        .agg(
            F.count("*").alias("line_rows"),
            F.sum("gross_value").alias("order_total"),
            *_date_span_aggregates(),
            *extra_aggs
        )
    )


def filter_orders_without_requisition(
    orders: DataFrame, requisitions: DataFrame
) -> DataFrame:
    """Return the orders not referenced by a requisition in any feed. ``orders`` must have one row per order."""
    referenced_orders = requisitions.select(
        F.col("contract_key").alias("purchasing_doc")
    )
    return anti_join(orders, referenced_orders, ["purchasing_doc"], hot={})


def agreement_order_spans(po_lines: DataFrame) -> DataFrame:
    """Return the date range of each order within each outline agreement."""
    keys = ["outline_agreement", "purchasing_doc"]
    return (
        po_lines.filter(F.isnotnull(keys[0]) & F.isnotnull(keys[1]))
        .groupBy(*keys)
        .agg(*_date_span_aggregates())
    )


def requisition_order_totals(requisitions: DataFrame, po_lines: DataFrame) -> DataFrame:
    """Return, per ``contract_key``, the order's ``true_total`` and the ``feed_total`` reported by the limited feed.

    The feed sums over the join of requisitions and lines, so k requisition rows count an order k times. That
    fan-out is reproduced here by multiplication, without the row-level join.
    """
    orders = order_totals(po_lines).withColumnRenamed("purchasing_doc", "contract_key")
    requisition_counts = requisitions.groupBy("contract_key").agg(
        F.count("*").alias("requisition_rows")
    )
    return requisition_counts.join(orders, "contract_key", "left").select(
        "contract_key",
        "requisition_rows",
        F.coalesce("line_rows", F.lit(0)).alias("line_rows"),
        "first_created",
        "last_delivery",
        F.col("order_total").alias("true_total"),
        (F.col("order_total") * F.col("requisition_rows"))
        .cast(MONEY_TOTAL)
        .alias("feed_total"),
    )


def earliest_quotes(quotes: DataFrame) -> DataFrame:
    """Return each tenderer's earliest quote per requisition. ``tenderer_key`` is the trimmed ``tenderer_id``."""
    sort_cols = [
        "entry_date",
        "quote_number",
        "tenderer_id",
        "estimate_amount",
        "vendor_name",
    ]
    keyed_quotes = quotes.withColumn("tenderer_key", F.trim("tenderer_id"))
    return earliest_per_key(keyed_quotes, ["req_nbr", "tenderer_key"], sort_cols)
