"""Feed jobs that run on a directory of tables. Jobs that write use a scratch folder unless ``output`` is given."""

import datetime
import logging
from collections.abc import Mapping
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.functions.aggregates import sum_money_array
from tenderloom.operators import lookups
from tenderloom.operators.mapping import ColumnMapping, select_with_aliases
from tenderloom.operators.packaging import PackageSettings
from tenderloom.plans.feeds import audits, export, orders, rows
from tenderloom.plans.feeds.publishing import (
    FEED_TABLES,
    FeedJob,
    feed_publication,
    publish_feeds,
)
from tenderloom.schemas import MONEY_TOTAL
from tenderloom.session import observe_totals
from tenderloom.settings import load_feed_jobs
from tenderloom.sources.delimited import sink_csv
from tenderloom.sources.inputs import TableSource
from tenderloom.sources.publication import Publication
from tenderloom.sources.tables import read_table, read_tables
from tenderloom.storage import materialize, new_report_path, new_scratch_path, store

logger = logging.getLogger(__name__)

EXAMPLE_DATE = datetime.date(2025, 1, 1)
"""Placeholder date, used when the caller does not provide one."""

OVERSIZED_ROW_THRESHOLD = 1_000_000
"""Processes with at least this many flat rows are excluded from the flat outline report."""

BIDDING_SETTINGS_PATH = str(Path(__file__).with_name("bidding.toml"))
AGREEMENT_SETTINGS_PATH = str(Path(__file__).with_name("agreements.toml"))

_PROCESS_TABLES = ("requisitions", "contracts", "payments", "task_orders", "quotes")


def direct_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that have no requisition, with their order totals."""
    return rows.direct_feed(read_tables(spark, data_dir, *FEED_TABLES["direct"]))


def limited_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return limited-procedure requisitions joined to their order lines, order totals and lookups."""
    return rows.limited_feed(read_tables(spark, data_dir, *FEED_TABLES["limited"]))


def undefined_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requisitions that have no contract route, joined to their bureau."""
    return rows.undefined_feed(read_tables(spark, data_dir, *FEED_TABLES["undefined"]))


def outline_feed(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime.date = EXAMPLE_DATE,
    report: str | None = None,
    max_flat_rows: int = OVERSIZED_ROW_THRESHOLD,
) -> DataFrame:
    """Return outline processes as flat rows, excluding those with ``max_flat_rows`` rows or more.

    Excluded processes and their sizes are written to ``report``, which defaults to a path in the shared reports folder.
    """
    tables = read_tables(spark, data_dir, *FEED_TABLES["outline"])
    report = report or new_report_path(spark, "excluded_processes")
    counts = rows.count_outline_children(tables)
    profile = rows.outline_fanout(tables, max_flat_rows, counts)
    observed_df, get_metrics = observe_totals(
        profile.filter("excluded"), processes=F.count("*")
    )
    oversized = store(observed_df, report)
    if excluded_count := get_metrics()["processes"]:
        logger.warning(
            "%d oversized processes are left out of the flat outline feed; see %s",
            excluded_count,
            report,
        )
    return rows.outline_feed(tables, oversized, as_of, counts=counts)


def profile_fanout(
    spark: SparkSession, data_dir: str, max_flat_rows: int = OVERSIZED_ROW_THRESHOLD
) -> DataFrame:
    """Count the flat rows each outline process would produce, without generating them."""
    return rows.outline_fanout(
        read_tables(spark, data_dir, *_PROCESS_TABLES, "po_lines"), max_flat_rows
    )


def earliest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest quote per tenderer and requisition."""
    first_quotes = orders.earliest_quotes(read_table(spark, data_dir, "quotes"))
    return first_quotes.select(
        "req_nbr",
        "tenderer_key",
        "tenderer_id",
        "quote_number",
        "entry_date",
        "estimate_amount",
        "vendor_name",
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, total value and date range of each purchase order."""
    return orders.order_totals(read_table(spark, data_dir, "po_lines"))


def agreement_order_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creation date and last delivery date of each order under an outline agreement."""
    return orders.agreement_order_spans(
        read_table(spark, data_dir, "po_lines").filter(F.col("outline_agreement") != "")
    )


def requisition_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the true total of each limited-procedure order alongside the total reported in the feed."""
    limited = rows.filter_by_feed(
        read_table(spark, data_dir, "requisitions"), "limited"
    )
    return orders.requisition_order_totals(
        limited, read_table(spark, data_dir, "po_lines")
    )


def expand_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each contract item's milestones, numbered in source order, with their titles and descriptions."""
    code_lists = lookups.Lookups(read_table(spark, data_dir, "lookups"))
    milestones = lookups.expand_milestones(
        read_table(spark, data_dir, "contracts"), "milestone_codes", code_lists
    )
    return milestones.select(
        "row_id",
        "milestone_nr",
        "purchasing_doc",
        "item",
        "code",
        "title",
        "description",
    )


def export_feed_sorted(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    labels: ColumnMapping = export.LIMITED_LABELS,
) -> DataFrame:
    """Export the limited feed as sorted CSV files with labelled columns, and return an index of process locations."""
    output = output or new_scratch_path(spark, "limited_export")
    labelled = select_with_aliases(limited_feed(spark, data_dir), labels)
    sink_csv(labelled, output)
    return export.build_process_index(
        spark, output, labelled.schema, dict(labels)["req_nbr"]
    )


def contract_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every contract number in the five source systems for format and referential integrity."""
    return audits.audit_contract_keys(
        read_tables(spark, data_dir, *audits.CONTRACT_NUMBER_SOURCES)
    )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each code in use has zero, one or multiple entries in its lookup list."""
    return audits.lookup_coverage(
        read_tables(spark, data_dir, *audits.LOOKUP_REFERENCES, "lookups")
    )


def heavy_contract_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: contract numbers with at least 0.2% of the call-off lines, payments or task orders."""
    return audits.find_hot_contract_keys(
        read_tables(spark, data_dir, *audits.CHILD_JOIN_KEYS)
    )
