"""Reports on outline agreement usage against ceiling amounts and validity periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.aggregates import money_or_zero, safe_divide
from tenderloom.functions.parsing import plain_number
from tenderloom.functions.text import blank_to_null, is_present
from tenderloom.operators.joins import join_group_aggregates, union_by_name
from tenderloom.operators.ordered import OrderedGroups
from tenderloom.operators.skew import detect_hot_keys, salted_join
from tenderloom.plans.feeds.rows import Tables
from tenderloom.schemas import MONEY, MONEY_TOTAL

_LINE_COLUMNS = (
    "row_id",
    "outline_agreement",
    "purchasing_doc",
    "created_on",
    "gross_value",
)

# Sentinel epoch days outside the range of valid dates, used as bounds for open-ended periods.
_DAWN, _DUSK = -(2**32), 2**32

# At this size a KLL sketch is exact for small groups and otherwise has a rank error of about 0.05%.
_QUANTILE_SKETCH_SIZE = 8_192
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def _filter_call_offs(po_lines: DataFrame) -> DataFrame:
    return po_lines.filter(is_present("outline_agreement"))


def get_agreement_ceilings(contracts: DataFrame) -> DataFrame:
    """Return each ``agreement`` with its ``ceiling_amount``, the maximum parseable amount across its items."""
    by_agreement = contracts.filter(is_present("purchasing_doc")).groupBy(
        F.col("purchasing_doc").alias("agreement")
    )
    return by_agreement.agg(
        F.max(plain_number("original_amount")).alias("ceiling_amount")
    )


def contract_utilisation(tables: Tables) -> DataFrame:
    """Compare each agreement's ceiling with its totals for orders, task orders and prime contractor payments.

    Each source is aggregated before joining to avoid join fan-out.
    """

    def sum_by_agreement(df: DataFrame, key_col: str, **amount_cols: str) -> DataFrame:
        return df.groupBy(F.col(key_col).alias("agreement")).agg(
            *[F.sum(source_col).alias(name) for name, source_col in amount_cols.items()]
        )

    call_offs = _filter_call_offs(tables["po_lines"])
    prime_payments = tables["payments"].filter(F.col("vendor_type") == "Prime")
    agreement_totals = get_agreement_ceilings(tables["contracts"])
    for source_totals in (
        sum_by_agreement(
            call_offs,
            "outline_agreement",
            ordered_total="gross_value",
            invoiced_total="invoiced_value",
        ),
        sum_by_agreement(
            tables["task_orders"].distinct(), "contract_number", task_total="amount"
        ),
        sum_by_agreement(
            prime_payments.distinct(), "contract_number", paid_total="amount_paid"
        ),
    ):
        zero_filled = {name: money_or_zero(name) for name in source_totals.columns[1:]}
        agreement_totals = agreement_totals.join(
            source_totals, "agreement", "left"
        ).withColumns(zero_filled)
    ceiling = F.col("ceiling_amount")
    return agreement_totals.withColumns(
        {
            "utilisation": F.when(ceiling > 0, safe_divide("ordered_total", ceiling)),
            "overdrawn": F.greatest("ordered_total", "paid_total") > ceiling,
        }
    )


def agreement_drawdown(po_lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each call-off line with its running total and remaining balance. Undated lines sort last."""
    call_offs = _filter_call_offs(po_lines).select(
        *_LINE_COLUMNS, F.isnull("created_on").alias("undated")
    )
    ordered_groups = OrderedGroups(
        call_offs, ["outline_agreement"], ["undated", "created_on", "row_id"]
    )
    running_totals = ordered_groups.running_total(
        call_offs, F.coalesce("gross_value", F.lit(0)), "drawn_total"
    )
    ceilings = get_agreement_ceilings(contracts).withColumnRenamed(
        "agreement", "outline_agreement"
    )
    balance = F.col("ceiling_amount") - F.col("drawn_total")
    return join_group_aggregates(
        running_totals,
        ceilings,
        ["outline_agreement"],
        detect_hot_keys(call_offs, ["outline_agreement"]),
    ).select(
        *_LINE_COLUMNS,
        F.col("drawn_total").cast(MONEY_TOTAL),
        balance.cast(MONEY_TOTAL).alias("balance"),
        (balance < 0).alias("over_ceiling"),
    )


def orders_outside_validity(po_lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the call-off lines created outside every validity period of their agreement's items.

    To avoid a range join, each agreement's distinct period start dates and order dates are merged into a
    timeline with at most one row per day, and a single sweep over it finds the uncovered dates.
    """

    def to_epoch_day(col_name: str, default: int | None = None) -> Column:
        return F.coalesce(F.unix_date(col_name).cast("long"), F.lit(default))

    join_keys = ["outline_agreement", "created_on"]
    call_offs = (
        _filter_call_offs(po_lines)
        .filter(F.isnotnull("created_on"))
        .select(*_LINE_COLUMNS)
    )
    periods = contracts.filter(is_present("purchasing_doc")).select(
        F.col("purchasing_doc").alias("outline_agreement"),
        to_epoch_day("valid_from", _DAWN).alias("day"),
        to_epoch_day("valid_to", _DUSK).alias("until"),
    )
    events = union_by_name(
        [
            periods.filter(F.col("day") <= F.col("until")),
            call_offs.select(*join_keys, to_epoch_day(join_keys[1]).alias("day")),
        ]
    )
    timeline = events.groupBy("outline_agreement", "day").agg(
        *[F.max(c).alias(c) for c in ("until", "created_on")]
    )

    day = F.col("day")
    running_window = Window.partitionBy("outline_agreement").rowsBetween(
        Window.unboundedPreceding, 0
    )
    period_distances = timeline.select(
        *join_keys,
        (day - F.max("until").over(running_window.orderBy(day))).alias("since_end"),
        (
            F.min(F.when(F.isnotnull("until"), day)).over(
                running_window.orderBy(day.desc())
            )
            - day
        ).alias("to_start"),
    )
    no_prior_period = F.isnull("since_end")
    no_next_period = F.isnull("to_start")
    reason = (
        F.when(no_prior_period & no_next_period, "no_contract")
        .when(no_prior_period, "early")
        .when(no_next_period, "expired")
    )
    uncovered_dates = period_distances.filter(
        no_prior_period | (F.col("since_end") > 0)
    ).select(
        *join_keys,
        reason.otherwise("gap").alias("reason"),
        F.least("since_end", "to_start").cast("int").alias("days_outside"),
    )
    return salted_join(call_offs, uncovered_dates, join_keys).select(
        *_LINE_COLUMNS, "reason", "days_outside"
    )


def order_value_quantiles(po_lines: DataFrame) -> DataFrame:
    """Estimate line value quantiles per material group in a single pass using mergeable KLL sketches.

    The sketches store integer cents, so each estimate is exactly a value that occurs in its group.
    """
    by_material_group = po_lines.filter(F.isnotnull("gross_value")).groupBy(
        blank_to_null("material_group").alias("material_group")
    )
    sketches = by_material_group.agg(
        F.count("*").alias("line_rows"),
        F.min("gross_value").alias("lowest"),
        F.max("gross_value").alias("highest"),
        F.kll_sketch_agg_bigint(
            (F.col("gross_value") * 100).cast("long"), _QUANTILE_SKETCH_SIZE
        ).alias("cents"),
    )
    quantile_cols = [
        (
            F.kll_sketch_get_quantile_bigint("cents", F.lit(rank)).cast("decimal(20,0)")
            / 100
        )
        .cast(MONEY)
        .alias(name)
        for name, rank in QUANTILES.items()
    ]
    return sketches.select(
        "material_group", "line_rows", "lowest", *quantile_cols, "highest"
    )
