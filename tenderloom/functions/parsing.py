"""Strict parsers for dates, numbers and durations. Malformed input returns null instead of raising an error.

Spark's casts accept padding, exponents and partial dates, so each parser validates the format first.
The patterns end in ``\\z`` because ``$`` would also match before a trailing newline.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tenderloom.functions.text import ColumnOrName, column
from tenderloom.schemas import MONEY

_YEAR = "(?!0000)[0-9]{4}"
_DAY_FIRST_DATE = rf"\A([0-9]{{1,2}})-([0-9]{{1,2}})-({_YEAR})\z"
_ISO_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_PERIOD = rf"\A{_YEAR}_(0[1-9]|1[0-2])\z"
_PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"

# Days per duration unit, keyed by the Dutch terms for months and years used in the source worksheet.
DAYS_PER_UNIT = {"Maande": 30, "Jaren": 365}


def day_first_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in d-M-yyyy format, with optional leading zeros."""
    text = column(text)
    return F.when(
        text.rlike(_DAY_FIRST_DATE), F.regexp_replace(text, _DAY_FIRST_DATE, "$3-$2-$1")
    ).try_cast("date")


def iso_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    text = column(text)
    return F.when(text.rlike(_ISO_DATE), text).try_cast("date")


def period_start(period: ColumnOrName) -> Column:
    """Parse a period in strict yyyy_MM format and return the first day of that month."""
    period = column(period)
    return F.when(period.rlike(_PERIOD), F.translate(period, "_", "-")).try_cast("date")


def format_period(date: ColumnOrName) -> Column:
    """Format a date as a yyyy_MM period."""
    return F.translate(F.substring(column(date).cast("string"), 1, 7), "-", "_")


def format_midnight_timestamp(date: ColumnOrName) -> Column:
    """Format a date as the timestamp string used in releases: yyyy-MM-ddT00:00:00Z."""
    return F.concat(column(date).cast("string"), F.lit("T00:00:00Z"))


def plain_number(text: ColumnOrName, number_type: DataType | str = MONEY) -> Column:
    """Parse a number with an optional minus sign and decimal point. ``MONEY`` values round half away from zero."""
    text = column(text)
    return F.when(text.rlike(_PLAIN_NUMBER), text).try_cast(number_type)


def duration_to_days(text: ColumnOrName) -> Column:
    """Convert a duration such as "6 Maanden" or "2 Jaren" to days. Singular units are not supported."""
    text = column(text)
    days = F.lit(None)
    for unit, unit_days in reversed(DAYS_PER_UNIT.items()):
        count = F.get(
            F.regexp_extract_all(text, F.lit(rf"\A *([+-]?[0-9]+) +{unit}")), 0
        ).try_cast("long")
        days = F.when(
            text.contains(unit), F.try_multiply(count, F.lit(unit_days))
        ).otherwise(days)
    return days


def split_percent_amount(text: ColumnOrName) -> tuple[Column, Column]:
    """Parse a string containing either a monetary amount or a percentage into ``(amount, fraction)``."""
    text = column(text)
    percentage = plain_number(F.trim(F.substring_index(text, "%", 1)), "double")
    return plain_number(text), F.when(text.contains("%"), percentage / 100)


def null_if_not_finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    number = column(number)
    return F.when(F.abs(number) < float("inf"), number)
