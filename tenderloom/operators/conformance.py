"""JSON Schema patching, document type inference, and validation with Spark expressions.

Supports the keywords used by release schemas: local ``$ref``, ``type``, ``required``,
``properties``, ``additionalProperties`` (false), ``items``, ``enum``, ``format`` (date-time and uri), ``pattern``,
``minLength``, ``maxLength``, ``minimum``, ``maximum``, ``minItems`` and ``uniqueItems``. An extra ``uniqueIds`` rule
rejects duplicate ``id`` values in arrays of objects, because releases are merged on ``id``. Null fields count as missing.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from tenderloom.functions.parsing import iso_date
from tenderloom.schemas import BOOLEAN, MONEY, STRING, LONG, record

JsonSchema = Mapping[str, object]

_VIOLATION_TYPE = record(path=STRING, rule=STRING, value=STRING)
_JSON_TYPES = {
    "object": StructType,
    "array": ArrayType,
    "string": StringType,
    "boolean": BooleanType,
    "integer": IntegralType,
    "number": NumericType,
}
_DATE_TIME_PATTERN = r"\A.{10}[Tt]([01][0-9]|2[0-3]):[0-5][0-9]:([0-5][0-9]|60)(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})\z"
_URI_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*:[A-Za-z0-9._~:/?#\[\]@!$&'()*+,;=%-]*\z"


def patch_schema(schema: object, patch: object) -> object:
    """Apply a JSON merge patch (RFC 7386), the format that extensions use to modify a schema."""
    if not isinstance(patch, Mapping):
        return patch
    base = schema if isinstance(schema, Mapping) else {}
    unchanged = {key: value for key, value in base.items() if key not in patch}
    return unchanged | {
        key: patch_schema(base.get(key), value)
        for key, value in patch.items()
        if value is not None
    }


def merge_schema_patches(documents: Iterable[str]) -> JsonSchema:
    """Parse the first JSON document as the base schema and apply the rest to it, in order, as merge patches."""
    return reduce(patch_schema, map(json.loads, documents))


def infer_document_type(
    schema: JsonSchema, column_types: Mapping[str, DataType]
) -> tuple[StructType, list[str]]:
    """Return the nested document type for path-named columns, and the paths that ``schema`` does not declare.

    The schema determines which fields are arrays, numbers or booleans. Undeclared columns keep their source type.
    """
    undeclared = []

    def infer_type(node: JsonSchema | None, subpaths: Mapping[str, str]) -> DataType:
        """Infer a node's type. ``subpaths`` maps each column's full path to its path relative to this node."""
        node = _resolve_ref(node, schema) if node is not None else None
        json_types = _declared_types(node or {})
        leaf_paths = [path for path, rest in subpaths.items() if not rest]
        if leaf_paths:
            undeclared.extend(leaf_paths if node is None else ())
            return _infer_leaf_type(json_types, column_types[leaf_paths[0]])
        parts = {path: rest.partition("/") for path, rest in subpaths.items()}
        if "array" in json_types or any(
            head.isdecimal() for head, _, _ in parts.values()
        ):
            item_paths = {
                path: rest if head.isdecimal() else subpaths[path]
                for path, (head, _, rest) in parts.items()
            }
            return ArrayType(infer_type((node or {}).get("items"), item_paths))
        fields: dict[str, dict[str, str]] = {}
        for path, (head, _, rest) in parts.items():
            fields.setdefault(head, {})[path] = rest
        return record(
            **{
                name: infer_type(
                    (node or {}).get("properties", {}).get(name), fields[name]
                )
                for name in fields
            }
        )

    return infer_type(schema, {path: path for path in column_types}), undeclared


def _infer_leaf_type(json_types: Sequence[str], source_type: DataType) -> DataType:
    number_type = source_type if isinstance(source_type, NumericType) else MONEY
    type_map = {
        "string": STRING,
        "array": ArrayType(STRING),
        "number": number_type,
        "integer": LONG,
        "boolean": BOOLEAN,
    }
    return next(
        (
            data_type
            for json_type, data_type in type_map.items()
            if json_type in json_types
        ),
        source_type,
    )


def _resolve_ref(node: JsonSchema, root: JsonSchema) -> JsonSchema:
    while "$ref" in node:
        node = reduce(
            lambda parent, key: parent[key], node["$ref"].split("/")[1:], root
        )
    return node


def _declared_types(node: JsonSchema) -> Sequence[str]:
    return [node["type"]] if isinstance(node.get("type"), str) else node.get("type", [])


def find_schema_violations(
    df: DataFrame, document_col: str, schema: JsonSchema, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per schema violation in ``document_col``, with ``keep_cols``, ``path``, ``rule`` and ``value``."""
    violations = _collect_violations(
        F.col(document_col), df.schema[document_col].dataType, F.lit(""), schema, schema
    )
    # Project to a separate column first: Spark 4.1 miscounts a generator's output when it prunes the fields it reads.
    validated = df.select(*keep_cols, violations.alias("findings"))
    # inline_outer stops Spark from evaluating every rule a second time to filter out valid documents.
    violations_df = validated.select(*keep_cols, F.inline_outer("findings")).filter(
        F.col("rule").isNotNull()
    )
    return violations_df.withColumn("path", F.substr("path", F.lit(2)))


def _collect_violations(
    base: Column,
    base_type: DataType,
    base_path: Column,
    base_node: JsonSchema,
    root: JsonSchema,
) -> Column:
    """Build the array of violations for a document or array element, including its nested fields."""
    checks, item_violations = [], []

    def add_check(is_invalid: Column, path: str, rule: str, value: Column) -> None:
        checks.append(
            F.when(
                is_invalid,
                F.struct(F.concat(base_path, F.lit(path)), F.lit(rule), value).cast(
                    _VIOLATION_TYPE
                ),
            )
        )

    def visit(value: Column, data_type: DataType, path: str, node: JsonSchema) -> None:
        node = _resolve_ref(node, root)
        for rule, is_invalid in _rules(value, data_type, node):
            add_check(
                value.isNotNull() & is_invalid,
                path,
                rule,
                _format_value(value, data_type),
            )

        if isinstance(data_type, StructType):
            for name in node.get("required", ()):
                is_missing = (
                    value[name].isNull() if name in data_type.names else F.lit(True)
                )
                add_check(
                    value.isNotNull() & is_missing,
                    f"{path}/{name}",
                    "required",
                    F.lit(None),
                )
            for field in data_type:
                child = value[field.name]
                child_path = f"{path}/{field.name}"
                if field.name in node.get("properties", {}):
                    visit(
                        child,
                        field.dataType,
                        child_path,
                        node["properties"][field.name],
                    )
                elif node.get("additionalProperties") is False:
                    add_check(
                        child.isNotNull(),
                        child_path,
                        "additionalProperties",
                        _format_value(child, field.dataType),
                    )
        elif isinstance(data_type, ArrayType) and "items" in node:

            def validate_item(item: Column, index: Column) -> Column:
                item_path = F.concat(base_path, F.lit(f"{path}/"), index.cast("string"))
                return _collect_violations(
                    item, data_type.elementType, item_path, node["items"], root
                )

            item_violations.append(
                F.coalesce(F.flatten(F.transform(value, validate_item)), F.array())
            )

    visit(base, base_type, "", base_node)
    violations = F.array_compact(F.array(*checks).cast(ArrayType(_VIOLATION_TYPE)))
    return F.concat(violations, *item_violations) if item_violations else violations


def _format_value(value: Column, data_type: DataType) -> Column:
    return F.to_json(value) if isinstance(data_type, StructType | ArrayType) else value


def _rules(
    value: Column, data_type: DataType, node: JsonSchema
) -> Iterator[tuple[str, Column]]:
    """Yield each rule that applies directly to ``node``, with the condition under which a non-null value fails it."""
    allowed_types = _declared_types(node)
    if allowed_types and not any(
        isinstance(data_type, _JSON_TYPES.get(name, ())) for name in allowed_types
    ):
        yield "type", F.lit(True)
    if isinstance(data_type, StringType):
        if "enum" in node:
            yield "enum", ~value.isin(
                [code for code in node["enum"] if isinstance(code, str)]
            )
        if "minLength" in node:
            yield "minLength", F.length(value) < node["minLength"]
        if "maxLength" in node:
            yield "maxLength", F.length(value) > node["maxLength"]
        if "pattern" in node:
            yield "pattern", ~value.rlike(node["pattern"])
        if node.get("format") == "date-time":
            yield "format", ~value.rlike(_DATE_TIME_PATTERN) | iso_date(
                F.substring(value, 1, 10)
            ).isNull()
        if node.get("format") == "uri":
            yield "format", ~value.rlike(_URI_PATTERN)
    elif isinstance(data_type, NumericType):
        if "minimum" in node:
            yield "minimum", value < node["minimum"]
        if "maximum" in node:
            yield "maximum", value > node["maximum"]
    elif isinstance(data_type, ArrayType):
        if "minItems" in node:
            yield "minItems", F.size(value) < node["minItems"]
        if node.get("uniqueItems"):
            yield "uniqueItems", _has_duplicates(value)
        item_type = data_type.elementType
        if (
            isinstance(item_type, StructType)
            and "id" in item_type.names
            and not node.get("wholeListMerge")
        ):
            yield "uniqueIds", _has_duplicates(F.array_compact(value["id"]))


def _has_duplicates(array: Column) -> Column:
    return F.size(F.array_distinct(array)) < F.size(array)
