"""Aggregate and arithmetic helpers shared by the reports. The aggregates support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderloom.functions.text import ColumnOrName, column
from tenderloom.schemas import MONEY_TOTAL


def first_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the first non-null value in the group, ordered by ``order_by``."""
    value = column(value)
    return F.min_by(value, F.when(value.isNotNull(), column(order_by)))


def last_non_null(value: ColumnOrName, order_by: ColumnOrName) -> Column:
    """Return the last non-null value in the group, ordered by ``order_by``."""
    value = column(value)
    return F.max_by(value, F.when(value.isNotNull(), column(order_by)))


def sum_money_array(amounts: Column | str) -> Column:
    """Sum an array of monetary amounts, ignoring nulls. Return null if there are no non-null values."""
    return F.aggregate(
        amounts,
        F.lit(None).cast(MONEY_TOTAL),
        lambda acc, amount: F.coalesce(acc + amount, acc, amount).cast(MONEY_TOTAL),
    )


def money_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to ``MONEY_TOTAL``, replacing null with zero."""
    return F.coalesce(column(amount), F.lit(0)).cast(MONEY_TOTAL)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide in double precision, returning null if ``denominator`` is zero."""
    return F.try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def integer_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Perform integer division, exact over the full 64-bit range."""
    return F.call_function("div", column(dividend), F.lit(divisor))
