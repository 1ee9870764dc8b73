"""Publication year helpers. Years are processed together as a column; rows without a parseable date have a null year."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.parsing import day_first_date
from tenderloom.functions.text import ColumnOrName, column

YEAR_COLUMN = "pub_year"
UNDATED_LABEL = "undated"

_MAX_PUSHDOWN_YEARS = 4


def add_year_column(df: DataFrame, date_col: ColumnOrName) -> DataFrame:
    """Add ``pub_year``, parsed from a day-first date string."""
    return df.withColumn(YEAR_COLUMN, F.year(day_first_date(date_col)))


def format_year_label(year: int | None) -> str:
    """Format a year for use in directory names."""
    return UNDATED_LABEL if year is None else str(year)


def year_label_column() -> Column:
    """Format the ``pub_year`` column in the same way as :func:`format_year_label`."""
    return F.coalesce(F.col(YEAR_COLUMN).cast("string"), F.lit(UNDATED_LABEL))


def parse_year_label() -> Column:
    """Parse a ``pub_year`` label back to an integer; the inverse of :func:`year_label_column`."""
    return F.col(YEAR_COLUMN).try_cast("int")


def count_rows_by_year(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each ``pub_year`` in the data."""
    return df.groupBy(YEAR_COLUMN).agg(F.count("*").alias("row_count"))


def filter_to_years(
    df: DataFrame, years: Collection[int | None], date_col: str
) -> DataFrame:
    """Filter to ``years``, where None selects undated rows. ``date_col`` is the column the year was parsed from."""
    filtered_df = df.filter(
        year_label_column().isin([format_year_label(year) for year in years])
    )
    if None in years or len(years) > _MAX_PUSHDOWN_YEARS:
        return filtered_df
    # A filter on the parsed date cannot be pushed down to Parquet, but a suffix filter on the raw string can skip row groups.
    return filtered_df.filter(
        reduce(or_, [column(date_col).endswith(f"-{year:04d}") for year in years])
    )


class EmptyYearError(ValueError):
    """The requested year has no rows."""


def filter_year(df: DataFrame, year: int, date_col: str) -> DataFrame:
    """Filter to one year. Raise :class:`EmptyYearError` if it has no rows, as publishing nothing would hide a mistake."""
    filtered_df = filter_to_years(df, [year], date_col)
    if filtered_df.isEmpty():
        raise EmptyYearError(f"No rows were published in {year}")
    return filtered_df
