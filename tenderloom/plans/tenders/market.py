"""Market reports on buyer and supplier activity, concentration and competition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.aggregates import safe_divide
from tenderloom.functions.codes import YES
from tenderloom.functions.parsing import plain_number
from tenderloom.functions.text import set_when_present
from tenderloom.operators.ordered import latest_per_key
from tenderloom.operators.years import YEAR_COLUMN
from tenderloom.plans.notices.cells import with_derived_columns
from tenderloom.plans.notices.exports import get_latest_notice_rows
from tenderloom.schemas import MONEY_TOTAL
from tenderloom.sources.tables import ROW_POSITION

# Each sketch retains 2**14 hashes: exact up to that many firms, with a standard error of 0.8% above that.
_SKETCH_LG_NOM_ENTRIES = 14


def get_current_awards(notices: DataFrame) -> DataFrame:
    """Return the latest notice rows that have a supplier. ``amount`` is the award value if positive, else null."""
    amount = plain_number("award_amount")
    return (
        get_latest_notice_rows(notices)
        .filter(F.isnotnull("supplier_key"))
        .withColumn("amount", F.when(amount > 0, amount))
    )


def contests(notices: DataFrame) -> DataFrame:
    """Return the latest row with a positive bid count (``bids``) for each publication and lot."""
    bid_count = F.when(
        F.col("bid_count").rlike(r"\A[0-9]{1,9}\z"), F.col("bid_count")
    ).try_cast("int")
    rows_with_bids = (
        with_derived_columns(notices)
        .withColumn("bids", bid_count)
        .filter(F.isnotnull("publication_id") & (F.col("bids") > 0))
    )
    return latest_per_key(rows_with_bids, ["publication_id", "lot_id"], ROW_POSITION)


def buyer_award_summary(notices: DataFrame) -> DataFrame:
    """Aggregate award counts, value and supplier concentration (HHI) by year, buyer and currency."""
    group_cols = [YEAR_COLUMN, "buyer_id", "award_currency"]
    by_supplier = get_current_awards(notices).groupBy(*group_cols, "supplier_key")
    supplier_totals = by_supplier.agg(
        F.count("*").alias("awards"),
        F.count_if(F.col("supplier_sme") == YES).alias("sme_awards"),
        F.count("amount").alias("valued_awards"),
        F.sum("amount").alias("won"),
    )
    total_amount = F.sum("won")
    herfindahl_index = F.sum(F.pow("won", 2)) / F.pow(total_amount, 2)
    return supplier_totals.groupBy(*group_cols).agg(
        F.sum("awards").alias("awards"),
        F.count("*").alias("suppliers"),
        F.sum("sme_awards").alias("sme_awards"),
        F.sum("valued_awards").alias("valued_awards"),
        total_amount.cast(MONEY_TOTAL).alias("total_amount"),
        safe_divide(F.max("won"), total_amount).alias("top_share"),
        set_when_present(total_amount, F.least(herfindahl_index, F.lit(1.0))).alias(
            "concentration"
        ),
    )


def top_suppliers_by_sector(
    notices: DataFrame, top_n: int = 10, currency: str = "EUR"
) -> DataFrame:
    """Return the ``top_n`` suppliers by awarded value per year and sector, with their share of the sector total."""
    group_cols = [YEAR_COLUMN, "sector"]
    awards = (
        get_current_awards(notices)
        .filter(F.col("award_currency") == currency)
        .dropna(subset=[*group_cols, "amount"])
    )
    supplier_totals = awards.groupBy(*group_cols, "supplier_key").agg(
        F.count("*").alias("awards"), F.sum("amount").alias("total_amount")
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("total_amount"), "supplier_key")
    )
    top_suppliers = supplier_totals.withColumn("supplier_rank", rank).filter(
        F.col("supplier_rank") <= top_n
    )
    sector_totals = awards.groupBy(*group_cols).agg(
        F.sum("amount").alias("sector_total")
    )
    share = safe_divide("total_amount", "sector_total").alias("sector_share")
    return top_suppliers.join(sector_totals, group_cols).select(
        *group_cols, "supplier_rank", "supplier_key", "awards", "total_amount", share
    )


def single_bid_rates(notices: DataFrame) -> DataFrame:
    """Compute the share of contests that received a single bid, by year, method and category."""
    single_bid_count = F.count_if(F.col("bids") == 1)
    return (
        contests(notices)
        .groupBy(YEAR_COLUMN, "procurement_method", "main_category")
        .agg(
            F.count("*").alias("contests"),
            single_bid_count.alias("single_bid_contests"),
            safe_divide(single_bid_count, F.count("*")).alias("single_bid_rate"),
            F.avg("bids").alias("mean_bids"),
        )
    )


def build_firm_sketches(notices: DataFrame) -> DataFrame:
    """Count award rows and build theta sketches of suppliers and buyers per sector and year.

    A theta sketch depends only on the set of values, so row order and duplicates do not affect it.
    """
    awards = with_derived_columns(notices).dropna(
        subset=["supplier_key", "sector", YEAR_COLUMN]
    )

    def build_sketch(col_name: str) -> Column:
        # Sketches ignore empty strings, so hash the value first to make sure they are counted.
        return F.theta_sketch_agg(
            set_when_present(col_name, F.xxhash64(col_name)), _SKETCH_LG_NOM_ENTRIES
        )

    return awards.groupBy("sector", YEAR_COLUMN).agg(
        F.count("*").alias("award_rows"),
        build_sketch("supplier_key").alias("suppliers"),
        build_sketch("buyer_id").alias("buyers"),
    )


def estimate_distinct_firms(sketches: DataFrame) -> DataFrame:
    """Estimate distinct suppliers and buyers per sector and year, plus an all-years rollup with a null year.

    Filter ``sketches`` first to estimate any range of years without rescanning the notices.
    """
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(c, _SKETCH_LG_NOM_ENTRIES)).alias(c)
        for c in ("suppliers", "buyers")
    ]
    grouped = sketches.groupingSets(
        [["sector", YEAR_COLUMN], ["sector"]], "sector", YEAR_COLUMN
    )
    return grouped.agg(F.sum("award_rows").alias("award_rows"), *estimates)
