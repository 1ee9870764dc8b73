"""Competition metrics derived from requisition quotes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.aggregates import first_non_null, safe_divide
from tenderloom.functions.text import blank_to_null, is_present, set_when_present
from tenderloom.operators.pairs import find_frequent_pairs
from tenderloom.operators.skew import detect_hot_keys, salted_join
from tenderloom.plans.feeds.orders import earliest_quotes
from tenderloom.schemas import MONEY


def quote_outcomes(requisitions: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compare the chosen vendor's first quote with the other tenderers' first quotes for each requisition."""
    chosen_vendors = (
        requisitions.filter(is_present("req_nbr"))
        .groupBy("req_nbr")
        .agg(first_non_null(blank_to_null("vendor_id"), "row_id").alias("vendor_id"))
    )
    first_quotes = earliest_quotes(quotes).filter(
        is_present("req_nbr") & is_present("tenderer_key")
    )
    first_quotes = first_quotes.select(
        "req_nbr",
        "tenderer_key",
        F.when(F.col("estimate_amount") > 0, F.col("estimate_amount")),
    )
    chosen_quotes = chosen_vendors.join(
        first_quotes.toDF("req_nbr", "vendor_id", "chosen_amount"),
        ["req_nbr", "vendor_id"],
        "left",
    )
    quotes_with_chosen = salted_join(
        first_quotes.toDF("req_nbr", "tenderer_key", "price"),
        chosen_quotes,
        ["req_nbr"],
        left_hot=detect_hot_keys(quotes, ["req_nbr"]),
    )
    quote_stats = quotes_with_chosen.groupBy("req_nbr").agg(
        F.count("*").alias("tenderers"),
        F.min("price").alias("lowest_amount"),
        F.max("price").alias("highest_amount"),
        F.count_if(F.col("price") < F.col("chosen_amount")).alias("cheaper"),
    )
    return chosen_quotes.join(quote_stats, "req_nbr", "left").select(
        "req_nbr",
        "vendor_id",
        F.coalesce("tenderers", F.lit(0)).alias("tenderers"),
        "lowest_amount",
        "highest_amount",
        "chosen_amount",
        set_when_present("chosen_amount", F.col("cheaper") + 1)
        .cast("int")
        .alias("chosen_rank"),
        (F.col("chosen_amount") - F.col("lowest_amount")).cast(MONEY).alias("premium"),
    )


def co_bidding_pairs(quotes: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return the pairs of firms that quoted on at least ``min_shared`` of the same requisitions."""
    bids = quotes.select(
        F.col("req_nbr").alias("group"), F.trim("tenderer_id").alias("member")
    )
    pairs = find_frequent_pairs(
        bids.filter(is_present("group") & is_present("member")), min_shared
    )
    return pairs.select(
        F.col("member_a").alias("firm_a"),
        F.col("member_b").alias("firm_b"),
        "shared",
        F.col("groups_a").alias("requisitions_a"),
        F.col("groups_b").alias("requisitions_b"),
        safe_divide(
            "shared", F.col("groups_a") + F.col("groups_b") - F.col("shared")
        ).alias("overlap"),
    )
