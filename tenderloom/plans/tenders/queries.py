"""Entry points that run the tender reports on a directory of tables. ``output`` defaults to a scratch path."""

from pyspark.sql import DataFrame, SparkSession

from tenderloom.plans.tenders import linkage, market, records
from tenderloom.sources.tables import read_table
from tenderloom.storage import new_scratch_path, store


def compile_tender_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return one record per tender with its current state."""
    tender_records = records.compile_tender_records(
        read_table(spark, data_dir, "notices")
    )
    return store(tender_records, output or new_scratch_path(spark, "tender_records"))


def tender_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each tender's title, deadline and estimate, to trace amendments."""
    return records.tender_change_history(read_table(spark, data_dir, "notices"))


def tender_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise lead times from call to award, by year and method."""
    return records.tender_lead_times(read_table(spark, data_dir, "notices"))


def buyer_award_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each buyer's yearly awards: total value, SME awards and supplier concentration."""
    return market.buyer_award_summary(read_table(spark, data_dir, "notices"))


def top_suppliers_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten suppliers by awarded value in EUR for each sector and year."""
    return market.top_suppliers_by_sector(read_table(spark, data_dir, "notices"))


def single_bid_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of lots that received a single bid, by year, method and category."""
    return market.single_bid_rates(read_table(spark, data_dir, "notices"))


def approx_distinct_suppliers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write yearly sketches of each sector's firms, then estimate distinct counts per year and across all years."""
    sketches = market.build_firm_sketches(read_table(spark, data_dir, "notices"))
    return market.estimate_distinct_firms(
        store(sketches, output or new_scratch_path(spark, "firm_summaries"))
    )


def related_notice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each publication to a dossier of linked publications."""
    return linkage.related_notice_groups(read_table(spark, data_dir, "notices"))


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each supplier's published ids and name variants to a single identity."""
    return linkage.supplier_identity_groups(read_table(spark, data_dir, "notices"))


def match_unidentified_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate ids for suppliers published without one, using fuzzy name matching."""
    return linkage.match_unidentified_suppliers(read_table(spark, data_dir, "notices"))
