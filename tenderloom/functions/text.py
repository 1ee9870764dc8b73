"""String column helpers. *Blank* means null or the empty string; whitespace is not blank."""

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

WHITE_SPACE = " \t\r\n"


def column(source: ColumnOrName) -> Column:
    """Resolve a Column or literal column name. Names may contain slashes, dots, spaces or backticks."""
    return source if isinstance(source, Column) else _named(source)


@lru_cache(maxsize=4096)
def _named(name: str) -> Column:
    # Cached because creating a Column takes three JVM calls, and a release references each path many times.
    return F.col("`" + name.replace("`", "``") + "`")


def is_present(text: ColumnOrName) -> Column:
    """Return whether the string is non-blank. The result is never null."""
    text = column(text)
    return text.isNotNull() & (text != "")


def sentinel_to_null(text: ColumnOrName, sentinel: str) -> Column:
    """Replace ``sentinel``, the source's placeholder for unknown values, with null."""
    text = column(text)
    return F.when(text != sentinel, text)


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return sentinel_to_null(text, "")


def first_non_empty(*candidates: ColumnOrName) -> Column:
    """Return the first non-blank candidate as a string, or an empty string if all are blank."""
    return F.coalesce(
        *[blank_to_null(column(value).cast("string")) for value in candidates],
        F.lit(""),
    )


def fill_from_fallback(value: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Fill nulls from ``fallback``. Empty strings are preserved."""
    return F.coalesce(column(value), column(fallback))


def set_when_present(
    guard: ColumnOrName, value: object, otherwise: ColumnOrName | None = None
) -> Column:
    """Return ``value`` (a literal or expression) if ``guard`` is not null, else ``otherwise`` (null by default)."""
    expr = F.when(column(guard).isNotNull(), value)
    return expr if otherwise is None else expr.otherwise(column(otherwise))


def null_if_value_missing(value: ColumnOrName, dependent: ColumnOrName) -> Column:
    """Null out a dependent column, such as an amount's currency, when ``value`` is null."""
    return set_when_present(value, column(dependent))


def cast_to_text(number: ColumnOrName, decimals: int = 2) -> Column:
    """Format a number with fixed decimal places and no exponent or thousands separators."""
    return column(number).try_cast(f"decimal(38,{decimals})").cast("string")


def split_codes(cell: ColumnOrName, separators: str = WHITE_SPACE) -> Column:
    """Split a string on any character in ``separators``, returning the non-empty codes in their original order."""
    escaped = "".join(rf"\x{{{ord(character):x}}}" for character in separators)
    return F.regexp_extract_all(column(cell), F.lit(f"[^{escaped}]+"), 0)


def clean_name(name: ColumnOrName) -> Column:
    """Normalize a company name to lowercase ASCII letters and digits. Return null if none remain."""
    return blank_to_null(F.lower(F.regexp_replace(column(name), "[^A-Za-z0-9]+", "")))
