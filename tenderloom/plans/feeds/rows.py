"""Build the four feeds as flat rows: purchasing tables joined and enriched, ready for mapping or export.

Each feed returns the requested ``columns``. Besides the defaults, these may include any other source column
whose name is unique across the tables. Deduplication runs after this projection, and totals are computed
before it.
"""

import datetime
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenderloom.functions.codes import classify_by_set, tag_when
from tenderloom.functions.identifiers import concat_key
from tenderloom.functions.text import cast_to_text, column, first_non_empty
from tenderloom.operators.children import (
    Child,
    ChildCounts,
    Children,
    join_children_flat,
    profile_fanout,
)
from tenderloom.operators.joins import (
    left_join_child,
    join_lookup,
    semi_join,
    join_group_aggregates,
    join_translated_key,
    anti_join,
)
from tenderloom.operators.lookups import Lookups
from tenderloom.operators.mapping import select_distinct
from tenderloom.operators.ordered import order_by_process
from tenderloom.operators.skew import HotKeys, detect_hot_keys
from tenderloom.plans.feeds.columns import (
    DIRECT_COLUMNS,
    LIMITED_COLUMNS,
    OUTLINE_COLUMNS,
    UNDEFINED_COLUMNS,
)
from tenderloom.plans.feeds.orders import (
    earliest_quotes,
    order_totals,
    requisition_order_totals,
    filter_orders_without_requisition,
)
from tenderloom.storage import materialize

Tables = Mapping[str, DataFrame]

# Maps each bid submission method to the procurement methods that use it.
SUBMISSION_METHODS = {
    "electronicSubmission": ("open", "selective"),
    "written": ("direct", "limited"),
}

# Maps each standard unit code to its order unit.
UNIT_CODES = {"M4": "USD", "NAR": "EA"}

# Lower bounds of the buckets for a process's flat row count.
FANOUT_BANDS = (
    0,
    100_000,
    200_000,
    250_000,
    500_000,
    1_000_000,
    15_000_000,
    100_000_000,
)

# The join key that links each table to an outline contract.
_CONTRACT_NUMBER_COLUMNS = {
    "contracts": "purchasing_doc",
    "payments": "contract_number",
    "task_orders": "contract_number",
    "po_lines": "outline_agreement",
}


def filter_by_feed(requisitions: DataFrame, feed: str) -> DataFrame:
    """Return the requisitions routed to ``feed``."""
    return requisitions.filter(F.col("feed") == feed)


def with_tender_labels(requisitions: DataFrame) -> DataFrame:
    """Add each requisition's local category, award criteria and submission method, defaulting to ``''``."""
    return requisitions.withColumns(
        {
            "main_category": first_non_empty("category", "type_code", "po_type_code"),
            "award_criteria": first_non_empty("type_code", "po_type_code"),
            "submission_method": classify_by_set(
                "procurement_method", SUBMISSION_METHODS
            ),
        }
    )


def with_order_labels(po_lines: DataFrame) -> DataFrame:
    """Derive the category, submission method and payer tag from order lines, for orders with no requisition."""
    return po_lines.withColumns(
        {
            "main_category": first_non_empty("purchasing_group"),
            "submission_method": classify_by_set(
                "procurement_method", SUBMISSION_METHODS
            ),
            "payer_tag": F.col("payee_tag"),
        }
    )


def with_item_details(lines: DataFrame, lookups: Lookups) -> DataFrame:
    """Enrich order lines with their unit and material description."""
    units = lookups.entries(
        "unit", code="unit_code", title="unit_name", ref_code="unit_scheme"
    )
    materials = lookups.entries(
        "material_group", code="material_group", description="material_description"
    )
    with_units = join_translated_key(
        lines, units, "order_unit", "unit_code", UNIT_CODES
    )
    return join_lookup(with_units, materials, "material_group")


def with_payment_details(payments: DataFrame, lookups: Lookups) -> DataFrame:
    """Add each payment's observation key and certification."""
    certifications = lookups.entries(
        "certification",
        code="certification_code",
        title="certification_title",
        description="certification_description",
    )
    return join_lookup(
        payments.withColumn("observation_key", observation_key()),
        certifications,
        "certification_code",
    )


def observation_key() -> Column:
    """Return the composite key that identifies a payment within a contract."""
    return concat_key("observation_id", "date_paid")


def payment_tag(tag_col: str = "subcontractor_tag") -> Column:
    """Return the tag for subcontractor payments only, since the source also tags some prime contractors."""
    return tag_when("vendor_type", "Subcontractor", tag_col)


def task_tag(tag_col: str = "subcontractor_tag") -> Column:
    """Return the tag for subcontractor task rows only."""
    return tag_when("prime_or_sub", "Sub", tag_col)


def status_as_of(status_col: str, start_date: Column, as_of: datetime.date) -> Column:
    """Return ``complete`` if the contract's ``start_date`` is before ``as_of``, otherwise the existing status."""
    return F.when(start_date < as_of, "complete").otherwise(F.col(status_col))


def exclude_keys(df: DataFrame, key: str, values: Collection[str]) -> DataFrame:
    """Drop rows whose ``key`` is null or in ``values``."""
    return df.filter(F.isnotnull(key) & ~F.col(key).isin(list(values)))


def with_requisition_labels(requisitions: DataFrame) -> DataFrame:
    """Add the labels common to all requisition feeds, and cast the prequalification limits to strings."""
    prequal_limits = {
        name: cast_to_text(name) for name in ("prequal_value_1", "prequal_value_2")
    }
    return with_tender_labels(requisitions).withColumns(prequal_limits)


def requisition_rows(requisitions: DataFrame, lookups: Lookups) -> DataFrame:
    """Apply :func:`with_requisition_labels` and join the bureau lookup."""
    bureaus = lookups.entries("bureau", code="bureau_abbr", title="bureau_name")
    return join_lookup(with_requisition_labels(requisitions), bureaus, "bureau_abbr")


def build_direct_lines(tables: Tables, lookups: Lookups) -> DataFrame:
    """Return the order lines that have no requisition, with all source columns, order totals and lookups."""
    # Match requisitions against orders rather than lines, so the lines are joined only once.
    orders = filter_orders_without_requisition(
        order_totals(tables["po_lines"]), tables["requisitions"]
    )
    lines = join_group_aggregates(tables["po_lines"], orders, ["purchasing_doc"])
    direct_lines = with_order_labels(
        lines.filter(F.isnull("purchasing_doc") | F.isnotnull("line_rows"))
    )
    business_areas = lookups.entries(
        "business_area", code="business_area", title="bureau_name"
    )
    return join_lookup(
        with_item_details(direct_lines, lookups), business_areas, "business_area"
    )


def direct_feed(tables: Tables, columns: Sequence[str] = DIRECT_COLUMNS) -> DataFrame:
    """Select ``columns`` from :func:`build_direct_lines` and deduplicate."""
    return select_distinct(
        build_direct_lines(tables, Lookups(tables["lookups"])), columns
    )


def undefined_feed(
    tables: Tables, columns: Sequence[str] = UNDEFINED_COLUMNS
) -> DataFrame:
    """Return the distinct requisitions that have no contract route, with their bureau, sorted by process."""
    requisitions = requisition_rows(
        filter_by_feed(tables["requisitions"], "undefined"), Lookups(tables["lookups"])
    )
    return order_by_process(select_distinct(requisitions, columns), "req_nbr")


def limited_feed(
    tables: Tables,
    columns: Sequence[str] = LIMITED_COLUMNS,
    dedupe_parents: bool = False,
) -> DataFrame:
    """Join limited-procedure requisitions to their order lines, deduplicate and sort by process.

    ``order_total`` counts an order once per requisition row that references it, as the published feed always
    has. Set ``dedupe_parents`` to get the order's true total instead.
    """
    lookups = Lookups(tables["lookups"])
    limited = filter_by_feed(tables["requisitions"], "limited")
    totals = requisition_order_totals(limited, tables["po_lines"]).select(
        "contract_key",
        F.col("true_total" if dedupe_parents else "feed_total").alias("order_total"),
        "first_created",
        "last_delivery",
    )
    lines = (
        tables["po_lines"]
        .filter(F.isnotnull("purchasing_doc"))
        .withColumn("contract_key", F.col("purchasing_doc"))
        .withColumnsRenamed(
            {"vendor_id": "line_vendor_id", "vendor_name": "line_vendor_name"}
        )
        .drop("row_id", "procurement_method")
    )
    join_keys = ["contract_key"]
    requisition_hot_keys = detect_hot_keys(limited, join_keys)
    line_hot_keys = detect_hot_keys(lines, join_keys)

    # Deduplicate both sides first, or the join would multiply the duplicates.
    headers = _select_existing_columns(
        requisition_rows(limited, lookups), {"req_nbr", *join_keys, *columns}
    ).distinct()
    items = _select_existing_columns(
        semi_join(lines, limited, join_keys, line_hot_keys),
        {"order_unit", "material_group", *join_keys, *columns},
    )
    joined = left_join_child(
        join_group_aggregates(headers, totals, join_keys, requisition_hot_keys),
        items.distinct(),
        join_keys,
        requisition_hot_keys,
        line_hot_keys,
    )
    return order_by_process(
        select_distinct(with_item_details(joined, lookups), columns), "req_nbr"
    )


def select_contract_numbers(tables: Tables) -> list[DataFrame]:
    """Select the contract number column from each table that references an outline contract."""
    return [
        tables[name].select(key_col)
        for name, key_col in _CONTRACT_NUMBER_COLUMNS.items()
        if name in tables
    ]


def outline_children(tables: Tables) -> Children:
    """Return the five child tables of an outline requisition with their join keys, using only the earliest quotes."""
    return {
        "contracts": Child(tables["contracts"], "purchasing_doc", "contract_key"),
        "payments": Child(tables["payments"], "contract_number", "contract_key"),
        "tasks": Child(tables["task_orders"], "contract_number", "contract_key"),
        "lines": Child(tables["po_lines"], "outline_agreement", "contract_key"),
        "quotes": Child(earliest_quotes(tables["quotes"]), "req_nbr", "req_nbr"),
    }


def count_outline_children(tables: Tables) -> ChildCounts:
    """Count child rows for reuse by jobs that run both :func:`outline_fanout` and :func:`outline_feed`."""
    return ChildCounts(_select_outline_keys(tables), outline_children(tables))


def _select_outline_keys(tables: Tables) -> DataFrame:
    processes = filter_by_feed(tables["requisitions"], "outline").filter(
        F.isnotnull("req_nbr")
    )
    return processes.select("row_id", "req_nbr", "contract_key")


def outline_fanout(
    tables: Tables, max_flat_rows: int, counts: ChildCounts | None = None
) -> DataFrame:
    """Return each outline process's child counts, its flat row count, and whether that reaches ``max_flat_rows``."""
    children = outline_children(tables)
    profile = profile_fanout(_select_outline_keys(tables), children, "req_nbr", counts)
    renames = {"parent_rows": "requisition_rows"} | {
        child_name: f"{child_name.removesuffix('s')}_rows" for child_name in children
    }
    matched_bounds = [
        F.when(F.col("flat_rows") >= lower_bound, lower_bound)
        for lower_bound in FANOUT_BANDS
    ]
    return profile.withColumnsRenamed(renames).withColumns(
        {
            "band_floor": F.greatest(*matched_bounds).cast("long"),
            "excluded": F.col("flat_rows") >= max_flat_rows,
        }
    )


def outline_feed(
    tables: Tables,
    oversized: DataFrame,
    as_of: datetime.date,
    columns: Sequence[str] = OUTLINE_COLUMNS,
    exclude: Collection[str] = (),
    counts: ChildCounts | None = None,
) -> DataFrame:
    """Join outline requisitions to the product of their five child tables, sorted by process. Duplicates are kept.

    Only processes specified by the caller are excluded: those in the ``req_nbr`` column of ``oversized``
    (see :func:`outline_fanout`) and those in ``exclude``. The nested releases still include them all.
    """
    lookups = Lookups(tables["lookups"])
    counts = counts or count_outline_children(tables)
    methods = lookups.entries(
        "method", code="po_type_code", description="method_details"
    )
    candidates = exclude_keys(
        filter_by_feed(tables["requisitions"], "outline"), "req_nbr", exclude
    )
    included = anti_join(
        candidates, oversized, ["req_nbr"], counts.hot_parents("req_nbr")
    )
    parents = join_lookup(requisition_rows(included, lookups), methods, "po_type_code")
    required_cols = {"req_nbr", "contract_key", "status", "po_date", "amount", *columns}
    parents = materialize(
        _select_existing_columns(parents, required_cols), "outline_requisitions"
    )
    children = _enrich_children(
        tables, parents, lookups, columns, counts.hot_children("contract_key")
    )
    flattened = join_children_flat(parents, children, "req_nbr", counts=counts)
    return flattened.withColumns(
        {
            "tender_status": status_as_of(
                "status", F.least("po_date", "valid_from"), as_of
            ),
            "contract_amount": first_non_empty("amount", "original_amount"),
            "payment_tag": payment_tag("paid_as"),
            "task_tag": task_tag("tasked_as"),
        }
    ).select(*map(column, columns))


def _enrich_children(
    tables: Tables,
    parents: DataFrame,
    lookups: Lookups,
    columns: Sequence[str],
    hot_keys: HotKeys,
) -> Children:
    """Enrich the outline child tables with lookups, and prune them to ``columns`` plus inputs to derived columns."""
    agreements = parents.select(F.col("contract_key").alias("outline_agreement"))
    lines = tables["po_lines"].filter(F.isnotnull("outline_agreement"))
    call_offs = semi_join(lines, agreements, ["outline_agreement"], hot_keys)
    order_window = Window.partitionBy("outline_agreement", "purchasing_doc")
    has_order_number = F.isnotnull("purchasing_doc")
    date_aggs = {
        "first_created": F.min("created_on"),
        "last_delivery": F.max("delivery_date"),
    }
    with_order_dates = call_offs.withColumns(
        {
            name: F.when(has_order_number, agg.over(order_window))
            for name, agg in date_aggs.items()
        }
    )
    enriched_tables = {
        "contracts": tables["contracts"].withColumnRenamed("item", "contract_item"),
        "payments": with_payment_details(tables["payments"], lookups).withColumnRenamed(
            "subcontractor_tag", "paid_as"
        ),
        "task_orders": tables["task_orders"].withColumnRenamed(
            "subcontractor_tag", "tasked_as"
        ),
        "po_lines": with_item_details(with_order_dates, lookups).withColumnsRenamed(
            {"purchasing_doc": "order_doc", "item": "order_item"}
        ),
        "quotes": tables["quotes"],
    }
    required_cols = {
        *columns,
        "valid_from",
        "original_amount",
        "vendor_type",
        "paid_as",
        "prime_or_sub",
        "tasked_as",
    }
    return {
        child_name: Child(
            _select_existing_columns(child.rows, {child.key, *required_cols}),
            child.key,
            child.parent_key,
        )
        for child_name, child in outline_children(enriched_tables).items()
    }


def _select_existing_columns(df: DataFrame, names: Collection[str]) -> DataFrame:
    return df.select(*[column(name) for name in df.columns if name in names])
