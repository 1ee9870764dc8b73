"""Rename columns using a mapping table, and alias them for export."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.arrays import literal_array
from tenderloom.functions.parsing import day_first_date, format_midnight_timestamp
from tenderloom.functions.text import column

ColumnMapping = Sequence[tuple[str, str]]
"""Pairs of source column and target name, in mapping order."""

MAX_MAPPING_ROWS = 20_000


def load_mapping(table: DataFrame) -> ColumnMapping:
    """Collect a column mapping from a table of ``row_id, source_header, target_path``.

    The mapping is collected to the driver because it is used to build the query. A worksheet has at most 16,384
    columns, so a much longer table must be the wrong input and is rejected.
    """
    rows = table.select("row_id", "source_header", "target_path").take(
        MAX_MAPPING_ROWS + 1
    )
    if len(rows) > MAX_MAPPING_ROWS:
        raise ValueError(
            f"A column mapping cannot have more than {MAX_MAPPING_ROWS} rows"
        )
    return [(header, path) for _, header, path in sorted(rows)]


def header_key(header: str) -> str:
    """Normalize a header for comparison by trimming whitespace and uppercasing it."""
    return header.strip().upper()


def resolve_target_paths(
    headers: Iterable[str], mapping: ColumnMapping
) -> dict[str, str]:
    """Map headers to target paths, in mapping order. The last matching row wins; unmapped headers are uppercased."""
    targets = {
        header_key(header): (rank, path) for rank, (header, path) in enumerate(mapping)
    }
    ranked = [
        (*targets.get(header_key(header), (len(mapping), header.upper())), header)
        for header in headers
    ]
    return {header: path for _, path, header in sorted(ranked)}


def resolve_mapped_columns(
    headers: Iterable[str], mapping: ColumnMapping
) -> dict[str, Column]:
    """Return the source column for each path from :func:`resolve_target_paths`, coalescing multiple sources."""
    sources: dict[str, list[Column]] = {}
    for header, path in resolve_target_paths(headers, mapping).items():
        sources.setdefault(path, []).append(column(header))
    return {
        path: columns[0] if len(columns) == 1 else F.coalesce(*columns)
        for path, columns in sources.items()
    }


def rename_by_mapping(
    df: DataFrame,
    mapping: ColumnMapping,
    keep_cols: Sequence[str] = (),
    **derived: Column,
) -> DataFrame:
    """Rename all columns except ``keep_cols`` using :func:`resolve_mapped_columns`, and add the ``derived`` columns.

    Pass expressions that reference many source columns as ``derived``. Adding them in a step before the rename
    makes Spark infer a constraint for every combination of old and new names.
    """
    columns = (
        resolve_mapped_columns(
            [name for name in df.columns if name not in keep_cols], mapping
        )
        | derived
    )
    return df.select(
        *map(column, keep_cols), *[col.alias(path) for path, col in columns.items()]
    )


def unpivot_columns(
    df: DataFrame,
    keep_cols: Sequence[str],
    columns: Mapping[str, Column],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot ``columns`` into one row per input row and column, including null values."""
    exploded = df.select(
        *keep_cols,
        F.posexplode_outer(F.array(*columns.values())).alias(name_col, value_col),
    )
    return exploded.withColumn(
        name_col, F.get(literal_array(list(columns), "string"), F.col(name_col))
    )


def select_with_aliases(df: DataFrame, aliases: ColumnMapping) -> DataFrame:
    """Select columns under the given aliases. A column may have several aliases.

    Duplicate pairs are selected once. Aliases that still collide, ignoring case, are suffixed with ``_2``, ``_3``, etc.
    """
    used_aliases, selected = set(), []
    for source, alias in dict.fromkeys(aliases):
        unique_alias, suffix = alias, 1
        while unique_alias.lower() in used_aliases:
            suffix += 1
            unique_alias = f"{alias}_{suffix}"
        used_aliases.add(unique_alias.lower())
        selected.append(column(source).alias(unique_alias))
    return df.select(*selected)


def select_distinct(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the given columns. Null and the empty string are distinct values."""
    return df.select(*map(column, column_names)).distinct()


def assign_columns(
    df: DataFrame,
    constants: Mapping[str, object] | None = None,
    copies: Mapping[str, str] | None = None,
    drop_cols: Sequence[str] = (),
) -> DataFrame:
    """Set columns to constants or to copies of other columns, and drop ``drop_cols``, in one step."""
    assignments = {name: F.lit(value) for name, value in (constants or {}).items()}
    assignments |= {name: column(source) for name, source in (copies or {}).items()}
    return df.withColumns(assignments).drop(*drop_cols)


def date_columns(df: DataFrame) -> list[str]:
    """Return the column names that contain "date", ignoring case."""
    return [name for name in df.columns if "date" in name.lower()]


def normalize_dates(
    df: DataFrame, column_names: Sequence[str] | None = None
) -> DataFrame:
    """Convert day-first dates to timestamp strings, by default in all :func:`date_columns`."""
    column_names = date_columns(df) if column_names is None else column_names
    return df.withColumns(
        {name: format_midnight_timestamp(day_first_date(name)) for name in column_names}
    )
