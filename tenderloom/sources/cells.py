"""Parse string cells into typed values inside a reader, following Spark's cast rules. Invalid values become None."""

import datetime
import re
from collections.abc import Callable
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import partial

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

_TRIM_CHARS = "".join(map(chr, range(33)))
_INTEGER_PATTERN = re.compile(r"[+-]?[0-9]+")
_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_FLOAT_PATTERN = re.compile(rf"(?i){_NUMBER_PATTERN.pattern}|[+-]?inf(inity)?|nan")
_DATE_PATTERN = re.compile(
    r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T](.*))?)?)?", re.DOTALL
)
_BOOLEAN_VALUES = dict.fromkeys(("t", "true", "y", "yes", "1"), True) | dict.fromkeys(
    ("f", "false", "n", "no", "0"), False
)


def get_cell_parser(data_type: DataType) -> Callable[[str | None], object]:
    """Return a function that parses a cell's text as ``data_type``."""
    if isinstance(data_type, StringType):
        return lambda text: text
    parsers = {
        BooleanType: lambda text: _BOOLEAN_VALUES.get(text.lower()),
        IntegerType: partial(_parse_integer, bits=32),
        LongType: partial(_parse_integer, bits=64),
        DoubleType: lambda text: (
            float(text) if _FLOAT_PATTERN.fullmatch(text) else None
        ),
        DecimalType: partial(_parse_decimal, data_type=data_type),
        DateType: _parse_date,
        TimestampNTZType: _parse_timestamp,
    }
    if not (parse := parsers.get(type(data_type))):
        raise TypeError(f"Text cannot be read as {data_type.simpleString()}")

    def try_parse(text: str | None) -> object:
        try:
            return parse(text.strip(_TRIM_CHARS)) if text else None
        except (ValueError, ArithmeticError):
            return None

    return try_parse


def _parse_integer(text: str, bits: int) -> int | None:
    return (
        int(text)
        if _INTEGER_PATTERN.fullmatch(text)
        and -(1 << bits - 1) <= int(text) < 1 << bits - 1
        else None
    )


def _parse_decimal(text: str, data_type: DecimalType) -> Decimal | None:
    quantum = Decimal((0, (1,), -data_type.scale))
    context = Context(data_type.precision, ROUND_HALF_UP)
    return (
        context.quantize(Decimal(text), quantum)
        if _NUMBER_PATTERN.fullmatch(text)
        else None
    )


def _parse_date(text: str) -> datetime.date | None:
    match = _DATE_PATTERN.fullmatch(text)
    return match and datetime.date(*[int(part or 1) for part in match.groups()[:3]])


def _parse_timestamp(text: str) -> datetime.datetime | None:
    date = _parse_date(text)
    return date and datetime.datetime.combine(
        date,
        datetime.time.fromisoformat(_DATE_PATTERN.fullmatch(text)[4] or "00"),
        None,
    )
