"""Data quality checks on the purchasing tables' join keys and lookup codes, to run before publishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.codes import recode_codelist
from tenderloom.functions.text import is_present
from tenderloom.operators.joins import union_by_name
from tenderloom.operators.lookups import Lookups
from tenderloom.operators.mapping import unpivot_columns
from tenderloom.plans.feeds.rows import UNIT_CODES, Tables
from tenderloom.storage import materialize

# Each mapping is {table: {label to count the values under: source column}}.
CONTRACT_NUMBER_SOURCES = {
    "requisitions": {"requisition_rows": "contract_key"},
    "contracts": {"contract_rows": "purchasing_doc"},
    "po_lines": {"order_rows": "purchasing_doc", "call_off_rows": "outline_agreement"},
    "payments": {"payment_rows": "contract_number"},
    "task_orders": {"task_rows": "contract_number"},
}
LOOKUP_REFERENCES = {
    "requisitions": {
        "bureau": "bureau_abbr",
        "method": "po_type_code",
        "prequalification": "prequal_code",
    },
    "po_lines": {
        "business_area": "business_area",
        "material_group": "material_group",
        "unit": "order_unit",
    },
    "payments": {"certification": "certification_code"},
}
CHILD_JOIN_KEYS = {
    "po_lines": {"po_lines": "outline_agreement"},
    "payments": {"payments": "contract_number"},
    "task_orders": {"task_orders": "contract_number"},
}

# A contract number has eight characters, and starts with 2 for an order or 3 for an agreement.
CONTRACT_NUMBER_LENGTH = 8
CONTRACT_NUMBER_PREFIXES = ("2", "3")


def _values(
    tables: Tables,
    columns_by_table: dict[str, dict[str, str]],
    label_col: str,
    value_col: str,
) -> DataFrame:
    """Unpivot the given columns to long format and drop blank values, scanning each table once."""
    return union_by_name(
        unpivot_columns(
            tables[table],
            [],
            {label: F.col(source) for label, source in columns.items()},
            label_col,
            value_col,
        )
        for table, columns in columns_by_table.items()
    ).filter(is_present(value_col))


def audit_contract_keys(tables: Tables) -> DataFrame:
    """Report each contract number's row count per source, its validity, and whether it is an orphan (no contract or order)."""
    labels = [
        label for columns in CONTRACT_NUMBER_SOURCES.values() for label in columns
    ]
    contract_number = F.col("contract_number")
    is_well_formed = (
        F.length(contract_number) == CONTRACT_NUMBER_LENGTH
    ) & contract_number.substr(1, 1).isin(*CONTRACT_NUMBER_PREFIXES)
    return (
        _values(tables, CONTRACT_NUMBER_SOURCES, "place", "contract_number")
        .groupBy(contract_number)
        .agg(*[F.count_if(F.col("place") == label).alias(label) for label in labels])
        .withColumns(
            {
                "well_formed": is_well_formed,
                "orphan": F.col("contract_rows") + F.col("order_rows") == 0,
            }
        )
    )


def lookup_coverage(tables: Tables) -> DataFrame:
    """Report the row count of each code in use, and whether its lookup is matched, unmatched or ambiguous (would fan out)."""
    lookups = Lookups(tables["lookups"])
    lookup_key = F.when(
        F.col("list_name") == "unit", recode_codelist("code", UNIT_CODES)
    ).otherwise(F.col("code"))
    entry_counts = lookups.table.groupBy("list_name", lookup_key.alias("code")).agg(
        F.count("*").alias("entries")
    )
    used_codes = _values(tables, LOOKUP_REFERENCES, "list_name", "code").groupBy(
        "list_name", "code"
    )
    entries = F.col("entries")
    return (
        used_codes.agg(F.count("*").alias("source_rows"))
        .join(lookups.join_side(entry_counts), ["list_name", "code"], "left")
        .fillna({"entries": 0})
        .withColumn(
            "verdict",
            F.when(entries == 0, "unmatched")
            .when(entries == 1, "matched")
            .otherwise("ambiguous"),
        )
    )


def find_hot_contract_keys(tables: Tables, share_denominator: int = 500) -> DataFrame:
    """Find contract numbers that account for at least ``1 / share_denominator`` of a child table's rows with a join key.

    Counts are partially aggregated before the shuffle, so exact counts cost little more than an estimate would.
    """
    join_keys = _values(tables, CHILD_JOIN_KEYS, "source_table", "contract_number")
    counts = join_keys.groupBy("source_table", "contract_number").agg(
        F.count("*").alias("estimated_rows")
    )
    counts = materialize(counts, "key_counts")
    table_totals = counts.groupBy("source_table").agg(
        F.sum("estimated_rows").alias("keyed_rows")
    )
    return counts.join(F.broadcast(table_totals), "source_table").filter(
        F.col("estimated_rows") * share_denominator >= F.col("keyed_rows")
    )
