"""Copy a data directory, injecting synthetic hot keys, duplicates, nulls and edge-case values for testing."""

import random
import statistics
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tenderloom.plans.notices.quality import DATE_COLUMNS, NUMBER_COLUMNS
from tenderloom.sources.tables import TABLE_SCHEMAS

_NON_NULLABLE_COLUMNS = {
    "source_file",
    "source_row",
    "row_id",
    "feed",
    "reported_at",
    "list_name",
    "layer",
    "slug",
}
_EDGE_CASE_TEXTS = [
    "",
    " ",
    "\t",
    "a;b",
    'say "x", \\ y\r\nz',
    " é😀 ",
    "￮",
    "null",
    "007",
    "#1",
]
_EDGE_CASE_DATES = [
    "29-2-2020",
    "29-02-2021",
    "1-1-0000",
    "01-01-2020\n",
    " 3-4-2022",
    "٣-4-2020",
    "5-10-1582",
    "1-1-22",
]
_EDGE_CASE_NUMBERS = [
    "0.005",
    "-0.005",
    "1e3",
    "+5",
    "5.",
    "12\n",
    "9999999999999999.994",
    "9999999999999999.995",
    " 7.5 %x",
]
_EDGE_CASES_BY_COLUMN = {
    **dict.fromkeys(DATE_COLUMNS, _EDGE_CASE_DATES),
    **dict.fromkeys(
        (*NUMBER_COLUMNS, "subcontract_amount", "original_amount"), _EDGE_CASE_NUMBERS
    ),
    "value_period": [
        " -3  Maanden",
        "+2 Jaren",
        "2 Jaren 3 Maanden",
        "6Maanden",
        "999999999999999999 Jaren",
    ],
    "date_paid": ["2021-02-30", "2021-2-3", "2021-02-03 ", "0000-01-01"],
    "time_period": ["2024_11", "0000_01", "2025_4", "2025_04\n"],
    "milestone_codes": ["\tCA\r\nCA  zz ", " \n"],
}
_HOT_KEY_COLUMNS = {
    "notices": ("publication_id", "tender_ref", "buyer_id", "supplier_name"),
    "requisitions": ("req_nbr", "contract_key"),
    "po_lines": ("purchasing_doc", "outline_agreement"),
    "contracts": ("purchasing_doc",),
    "payments": ("contract_number", "hired_by"),
    "task_orders": ("contract_number",),
    "quotes": ("req_nbr", "tenderer_id"),
    "indicator_readings": ("region_code",),
}
_CONFIG_TABLES = ("column_mappings", "feed_mappings", "release_schemas")
_TABLES_ALLOWING_DUPLICATES = ("payments", "task_orders", "quotes")


def mangle_tables(source_dir: str, target_dir: Path, seed: int) -> str:
    """Write a corrupted copy of the tables in ``source_dir`` to ``target_dir`` and return its path."""
    rng = random.Random(seed)
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        for hot_column in _HOT_KEY_COLUMNS.get(name, ()):
            values = [row[hot_column] for row in rows if row[hot_column]]
            hot_key = statistics.mode(values)
            for row in rng.sample(rows, len(rows) // 3):
                row[hot_column] = hot_key
        if name not in _CONFIG_TABLES:
            protected_columns = _NON_NULLABLE_COLUMNS | (
                {"title"} if name == "indicator_catalog" else set()
            )
            for field in table.schema:
                if field.name not in protected_columns:
                    _corrupt_column(rows, field, rng)
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += [rng.choice(rows)] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def _corrupt_column(rows: list[dict], field: pa.Field, rng: random.Random) -> None:
    if field.name == "visible_on_platform":
        return
    edge_cases = [None]
    if pa.types.is_string(field.type):
        edge_cases = _EDGE_CASES_BY_COLUMN.get(field.name, _EDGE_CASE_TEXTS)
    elif pa.types.is_floating(field.type):
        edge_cases = [float("nan"), float("inf"), 0.0, -3.5]
    for row in rng.sample(rows, len(rows) // 8):
        blank = "" if pa.types.is_string(field.type) else None
        row[field.name] = rng.choice(
            [None, blank, rng.choice(rows)[field.name], *rng.choices(edge_cases, k=2)]
        )
