"""Helpers for declaring, traversing and validating schemas.

A *path* identifies a field in a nested document: ``tender/value/amount`` is a nested struct field, and
``parties/1/name`` is a field of the second element of an array. The index may be omitted
(``awards/suppliers/id``); the schema then determines which segments are arrays.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
BOOLEAN = BooleanType()
LONG = LongType()
DOUBLE = DoubleType()
DAY = DateType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


class UnknownPathError(ValueError):
    """Raised when a mapping targets a path that is not in the document schema."""


def record(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def records(**fields: DataType) -> ArrayType:
    """Build an array type whose elements are :func:`record` structs."""
    return ArrayType(record(**fields))


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> DataFrame:
    """Return ``df`` if it has all ``columns``; otherwise raise an error listing the missing ones."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )
    return df


def get_type_at_path(schema: DataType, path: str) -> DataType | None:
    """Return the data type at ``path`` in ``schema``, or None if the path does not exist."""
    current_type = schema
    for segment in path.split("/"):
        if isinstance(current_type, ArrayType):
            current_type = current_type.elementType
            if segment.isdecimal():
                continue
        if (
            not isinstance(current_type, StructType)
            or segment not in current_type.names
        ):
            return None
        current_type = current_type[segment].dataType
    return current_type


def require_paths(schema: DataType, paths: Iterable[str]) -> None:
    """Raise an error listing any ``paths`` missing from ``schema``, since their values would be dropped."""
    if unknown_paths := sorted(
        {path for path in paths if get_type_at_path(schema, path) is None}
    ):
        raise UnknownPathError(
            f"The release schema has no place for the mapped paths {', '.join(unknown_paths)}"
        )


def prune_schema(schema: DataType, paths: Iterable[str]) -> DataType:
    """Prune ``schema`` to ``paths`` and their ancestors and descendants, so readers skip all other fields."""
    paths = list(paths)
    if "" in paths:
        return schema
    if isinstance(schema, ArrayType):
        return ArrayType(prune_schema(schema.elementType, paths))
    subpaths_by_field: dict[str, list[str]] = {}
    for path in paths:
        name, _, subpath = path.partition("/")
        subpaths_by_field.setdefault(name, []).append(subpath)
    return record(
        **{
            name: prune_schema(schema[name].dataType, subpaths)
            for name, subpaths in subpaths_by_field.items()
        }
    )
