"""Convert flat, path-named columns into typed, nested documents. None of these operators shuffle."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tenderloom.functions.arrays import null_if_empty
from tenderloom.functions.parsing import format_midnight_timestamp, plain_number
from tenderloom.functions.text import column
from tenderloom.schemas import get_type_at_path

LIST_SEPARATOR = ";"


def cast_by_schema(
    df: DataFrame, schema: StructType, skip_cols: Collection[str] = ()
) -> DataFrame:
    """Cast each path-named column to the type declared in ``schema``. Values that fail to cast become null.

    Strings are parsed as plain numbers or split on semicolons, dropping empty items. Dates become timestamp strings.
    """
    casts = {}
    for field in df.schema:
        target_type = (
            None if field.name in skip_cols else get_type_at_path(schema, field.name)
        )
        if (
            target_type is not None
            and target_type.simpleString() != field.dataType.simpleString()
        ):
            casts[field.name] = _cast_value(
                column(field.name), field.dataType, target_type
            )
    return df.withColumns(casts) if casts else df


def _cast_value(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        return plain_number(value, target_type)
    if isinstance(source_type, StringType) and isinstance(target_type, ArrayType):
        return null_if_empty(
            F.array_remove(F.split(value, LIST_SEPARATOR), "")
        ).try_cast(target_type)
    if isinstance(source_type, DateType) and isinstance(target_type, StringType):
        return format_midnight_timestamp(value)
    return value.try_cast(target_type)


def build_nested_column(
    data_type: DataType, columns: Mapping[str, Column], never_empty: bool = False
) -> Column:
    """Build a nested column of ``data_type`` from typed ``columns``, keyed by their relative paths.

    A struct whose fields are all null becomes null. Such elements are removed from arrays, and an empty
    array becomes null, so the JSON output has no empty objects or arrays. ``never_empty`` skips this check
    at the top level.
    """
    if "" in columns:
        return columns[""]

    is_array = isinstance(data_type, ArrayType)
    children: dict[str, dict[str, Column]] = {}
    for path, col in columns.items():
        head, _, rest = path.partition("/")
        if is_array and not head.isdecimal():
            head, rest = "0", path
        children.setdefault(head, {})[rest] = col

    def build_field(field: StructField) -> Column:
        return (
            build_nested_column(field.dataType, children[field.name])
            if field.name in children
            else F.lit(None).cast(field.dataType)
        )

    if not is_array:
        value = F.struct(*[build_field(field).alias(field.name) for field in data_type])
    elif len(children) == 1:
        value = F.array(
            build_nested_column(
                data_type.elementType, *children.values(), never_empty=True
            )
        )
    else:
        elements = [
            build_nested_column(data_type.elementType, children[index])
            for index in sorted(children, key=int)
        ]
        value = F.array_compact(F.array(*elements))
    return (
        value
        if never_empty
        else F.when(reduce(or_, [col.isNotNull() for col in columns.values()]), value)
    )


def unflatten_paths(
    df: DataFrame,
    schema: StructType,
    keep_cols: Sequence[str] = (),
    output_col: str = "release",
) -> DataFrame:
    """Nest the path-named columns into a single document column of type ``schema``, alongside ``keep_cols``.

    Columns that are not in the schema are dropped; use ``require_paths`` to validate a mapping beforehand.
    """
    columns = {
        path: column(path)
        for path in df.columns
        if get_type_at_path(schema, path) is not None
    }
    if not columns:
        raise ValueError("No column is named by a path of the schema")
    return cast_by_schema(df, schema).select(
        *map(column, keep_cols),
        build_nested_column(schema, columns, never_empty=True).alias(output_col),
    )


def merge_array_slots(df: DataFrame, target_slot: str, source_slot: str) -> DataFrame:
    """Merge the array element at ``source_slot`` into the one at ``target_slot`` where their ids match.

    Non-null source fields take precedence, and array fields are unioned.
    """
    ids_match = column(f"{target_slot}/id") == column(f"{source_slot}/id")
    existing_cols, merged = set(df.columns), {}
    for field in df.schema:
        if not field.name.startswith(f"{source_slot}/"):
            continue
        target_path = target_slot + field.name.removeprefix(source_slot)
        source_value = column(field.name)
        target_value = (
            column(target_path)
            if target_path in existing_cols
            else F.lit(None).cast(field.dataType)
        )
        unioned = (
            [F.array_union(target_value, source_value)]
            if isinstance(field.dataType, ArrayType)
            else []
        )
        merged[target_path] = F.when(
            ids_match, F.coalesce(*unioned, source_value, target_value)
        ).otherwise(target_value)
        merged[field.name] = F.when(ids_match, None).otherwise(source_value)
    return df.withColumns(merged)
