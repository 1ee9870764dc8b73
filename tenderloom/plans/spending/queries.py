"""Entry points that run the spending reports on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from tenderloom.plans.spending import agreements, competition, subcontracting
from tenderloom.sources.tables import read_table, read_tables


def contract_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agreement's ceiling with its order, task order and payment totals."""
    tables = read_tables(
        spark, data_dir, "contracts", "po_lines", "payments", "task_orders"
    )
    return agreements.contract_utilisation(tables)


def agreement_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agreement's running balance, flagging call-offs that exceed its ceiling."""
    return agreements.agreement_drawdown(
        **read_tables(spark, data_dir, "po_lines", "contracts")
    )


def orders_outside_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find call-off lines created outside every validity period of their agreement."""
    return agreements.orders_outside_validity(
        **read_tables(spark, data_dir, "po_lines", "contracts")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line value quantiles per material group to help spot unusually large purchases."""
    return agreements.order_value_quantiles(read_table(spark, data_dir, "po_lines"))


def subcontractor_payment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each certification type's share of yearly subcontractor payments."""
    return subcontracting.subcontractor_payment_shares(
        **read_tables(spark, data_dir, "payments", "lookups")
    )


def subcontract_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payee's subcontracting tier below the prime contractor."""
    return subcontracting.subcontract_tiers(read_table(spark, data_dir, "payments"))


def quote_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the chosen vendor's first quote with the lowest first quote for each requisition."""
    return competition.quote_outcomes(
        **read_tables(spark, data_dir, "requisitions", "quotes")
    )


def co_bidding_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of firms that repeatedly quote on the same requisitions, to screen for weak competition."""
    return competition.co_bidding_pairs(read_table(spark, data_dir, "quotes"))
