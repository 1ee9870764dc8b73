"""Reports on subcontractor payments. Duplicate payment rows are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.aggregates import money_or_zero, safe_divide
from tenderloom.functions.parsing import iso_date
from tenderloom.functions.text import blank_to_null, is_present
from tenderloom.operators.graph import shortest_source_distances
from tenderloom.operators.joins import join_lookup, union_by_name
from tenderloom.operators.lookups import Lookups
from tenderloom.storage import materialize


def subcontractor_payment_shares(payments: DataFrame, lookups: DataFrame) -> DataFrame:
    """Aggregate subcontractor payments by year and certification, with each group's share of the yearly total."""
    subcontractor_payments = payments.filter(
        F.col("vendor_type") == "Subcontractor"
    ).distinct()
    certification_totals = subcontractor_payments.groupBy(
        F.year(iso_date("date_paid")).alias("paid_year"),
        blank_to_null("certification_code").alias("certification_code"),
    ).agg(
        F.count("*").alias("payment_count"),
        F.count_distinct(blank_to_null("payee_id")).alias("firms"),
        money_or_zero(F.sum("amount_paid")).alias("paid_total"),
    )
    certification_totals = materialize(certification_totals, "certification_totals")
    year_totals = certification_totals.groupBy(F.col("paid_year").alias("year")).agg(
        F.sum("paid_total").alias("year_total")
    )
    with_year_totals = certification_totals.join(
        F.broadcast(year_totals), F.col("paid_year").eqNullSafe(F.col("year"))
    )
    title_lookup = Lookups(lookups, first_only=True).entries(
        "certification", code="certification_code", title="certification_title"
    )
    return join_lookup(with_year_totals, title_lookup, "certification_code").select(
        *(
            "paid_year",
            "certification_code",
            "certification_title",
            "payment_count",
            "firms",
            "paid_total",
        ),
        safe_divide("paid_total", "year_total").alias("year_share"),
    )


def subcontract_tiers(payments: DataFrame) -> DataFrame:
    """Compute each payee's ``tier``: its shortest ``hired_by`` path length from a prime on the same contract."""
    payee_keys = ["contract_number", "payee_id"]
    valid_payments = payments.filter(
        is_present("contract_number") & is_present("payee_id")
    )
    primes = valid_payments.filter(F.col("vendor_type") == "Prime").select(*payee_keys)
    subcontract_edges = valid_payments.filter(is_present("hired_by")).select(
        *payee_keys, "hired_by"
    )
    tiers = shortest_source_distances(
        union_by_name([primes, subcontract_edges]).toDF("graph", "node", "parent")
    ).toDF(*payee_keys, "tier", "prime_id")
    payee_totals = (
        valid_payments.distinct()
        .groupBy(*payee_keys)
        .agg(money_or_zero(F.sum("amount_paid")).alias("paid_total"))
    )
    return payee_totals.join(tiers, payee_keys, "left").select(
        *tiers.columns, "paid_total"
    )
