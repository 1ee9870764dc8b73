"""Build the four feeds as nested releases.

Releases contain the same join matches as the flat feeds but are never built from the flat rows. Each child
table is aggregated at its own grain before it is attached to its process, so the cost is the sum of the
child row counts rather than their product, and no process is too large to publish.
"""

from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.aggregates import first_non_null
from tenderloom.functions.identifiers import composite_id
from tenderloom.functions.parsing import iso_date, plain_number
from tenderloom.functions.text import (
    blank_to_null,
    column,
    first_non_empty,
    is_present,
    set_when_present,
)
from tenderloom.operators.joins import (
    join_lookup,
    semi_join,
    join_group_aggregates,
    anti_join,
)
from tenderloom.operators.lookups import Lookups, expand_milestones
from tenderloom.operators.skew import copartition_by_key, detect_hot_keys
from tenderloom.plans.feeds import schema
from tenderloom.plans.feeds.assembly import PROCESS, ReleaseAssembly, ReleaseSettings
from tenderloom.plans.feeds.links import ContractLinks
from tenderloom.plans.feeds.orders import (
    agreement_order_spans,
    earliest_quotes,
    order_totals,
    requisition_order_totals,
    filter_orders_without_requisition,
)
from tenderloom.plans.feeds.parties import linked_parties
from tenderloom.plans.feeds.rows import (
    Tables,
    select_contract_numbers,
    filter_by_feed,
    payment_tag,
    status_as_of,
    task_tag,
    with_item_details,
    with_order_labels,
    with_payment_details,
    with_tender_labels,
)
from tenderloom.session import run_concurrently
from tenderloom.storage import materialize

_BUYER_LOOKUP_ALIASES = {
    "code": "buyer_id",
    "title": "bureau_name",
    "description": "buyer_legal_name",
    "ref_code": "buyer_identifier",
}
_ORDER_TO_CONTRACT_COLUMNS = {
    "first_created": "start_date",
    "last_delivery": "end_date",
}


def _first_non_blank_aggregates(*names: str) -> list[Column]:
    return [first_non_null(blank_to_null(name), "row_id").alias(name) for name in names]


def _first_vendor_aggregates() -> list[Column]:
    """Return aggregates for the first non-blank vendor ID and the vendor name from the same row."""
    vendor_name = F.min_by(
        "vendor_name", F.when(is_present("vendor_id"), F.col("row_id"))
    )
    return [*_first_non_blank_aggregates("vendor_id"), vendor_name.alias("vendor_name")]


def _party_roles(party_id_col: str, *roles: Column) -> Column:
    return set_when_present(
        party_id_col, F.array_distinct(F.array_compact(F.array(*roles)))
    )


def _aggregate_processes(requisitions: DataFrame, lookups: Lookups) -> DataFrame:
    """Aggregate to one row per requisition number, taking the first non-blank value of each field."""
    processes = (
        with_tender_labels(requisitions)
        .groupBy("req_nbr")
        .agg(
            *_first_non_blank_aggregates(
                "title",
                "status",
                "procurement_method",
                "main_category",
                "award_criteria",
            ),
            *_first_non_blank_aggregates(
                "submission_method",
                "bureau_abbr",
                "po_type_code",
                "contract_key",
                "prequal_code",
            ),
            *[
                first_non_null(name, "row_id").alias(name)
                for name in ("prequal_value_1", "prequal_value_2")
            ],
            *_first_vendor_aggregates(),
            F.min("po_date").alias("po_date"),
        )
        .withColumnRenamed("bureau_abbr", "buyer_id")
    )
    bureaus = lookups.entries("bureau", **_BUYER_LOOKUP_ALIASES)
    methods = lookups.entries(
        "method",
        code="po_type_code",
        description="method_details",
        ref_code="method_type",
    )
    return join_lookup(
        join_lookup(processes, bureaus, "buyer_id"), methods, "po_type_code"
    ).withColumns(
        {
            "buyer_roles": _party_roles("buyer_id", F.lit("buyer")),
            "vendor_roles": _party_roles("vendor_id", F.lit("supplier")),
            "prequal_id_1": set_when_present("prequal_value_1", "1"),
            "prequal_id_2": set_when_present("prequal_value_2", "2"),
        }
    )


def _build_awards(requisitions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Build one award per process and contract number, with its vendor, order date and any ``contracts`` match."""
    linked_requisitions = requisitions.filter(
        is_present("req_nbr") & F.isnotnull("contract_key")
    )
    awards = linked_requisitions.groupBy("contract_key", "req_nbr").agg(
        *_first_vendor_aggregates(),
        *_first_non_blank_aggregates("amount"),
        F.min("po_date").alias("award_date"),
    )
    contracts_with_id = contracts.withColumn("contract_id", F.col("contract_key"))
    return join_group_aggregates(
        awards,
        contracts_with_id,
        ["contract_key"],
        detect_hot_keys(linked_requisitions, ["contract_key"]),
    )


def undefined_releases(tables: Tables, settings: ReleaseSettings) -> DataFrame:
    """Build a release with parties, buyer and tender for each requisition that has no contract route."""
    lookups = Lookups(tables["lookups"], first_only=True)
    assembly = ReleaseAssembly(lookups, settings)
    processes = _aggregate_processes(
        filter_by_feed(tables["requisitions"], "undefined"), lookups
    )
    assembly.add(processes, "req_nbr", schema.REQUISITION | schema.PARTY_SLOTS)
    return assembly.releases("undefined")


def direct_releases(tables: Tables, settings: ReleaseSettings) -> DataFrame:
    """Build a release for each order that has no requisition, using the order as its award and contract.

    Lines are partitioned by order before the join to requisitions, so one shuffle serves both the join and the nesting.
    """
    lookups = Lookups(tables["lookups"], first_only=True)
    lines = with_order_labels(tables["po_lines"])
    label_cols = (
        "business_area",
        "procurement_method",
        "main_category",
        "submission_method",
        "payer_tag",
        "payee_tag",
    )
    orders = filter_orders_without_requisition(
        order_totals(
            lines,
            *_first_non_blank_aggregates(*label_cols),
            *_first_vendor_aggregates(),
        ),
        tables["requisitions"],
    )
    assembly = ReleaseAssembly(lookups, settings)
    key = "purchasing_doc"

    def add_orders(
        orders_df: DataFrame,
        lines_df: DataFrame,
        requisition_keys: DataFrame,
        *,
        copartitioned: bool
    ) -> None:
        items = with_item_details(
            anti_join(lines_df, requisition_keys, [key], {} if copartitioned else None),
            lookups,
        )
        assembly.add(
            _orders_to_contracts(orders_df, lookups),
            "contract_key",
            schema.DIRECT_ORDER,
            gathered=copartitioned,
        )
        assembly.add(
            items, key, schema.DIRECT_LINE, order="row_id", gathered=copartitioned
        )

    sources = (
        orders,
        lines,
        tables["requisitions"].select(F.col("contract_key").alias(key)),
    )
    regular_dfs, hot_dfs = copartition_by_key(
        [df.filter(is_present(key)) for df in sources], key
    )
    add_orders(*regular_dfs, copartitioned=True)
    if hot_dfs:
        add_orders(*hot_dfs, copartitioned=False)
    return assembly.releases("direct", {"contracts/0/id": F.col(PROCESS)})


def _orders_to_contracts(orders: DataFrame, lookups: Lookups) -> DataFrame:
    """Rename direct order columns to the contract schema, and add the buyer and both parties' roles."""
    renamed = orders.withColumnsRenamed(
        {
            "business_area": "buyer_id",
            "purchasing_doc": "contract_key",
            "order_total": "contract_amount",
        }
        | _ORDER_TO_CONTRACT_COLUMNS
    )
    business_areas = lookups.entries("business_area", **_BUYER_LOOKUP_ALIASES)
    return join_lookup(renamed, business_areas, "buyer_id").withColumns(
        {
            "contract_id": F.col("contract_key"),
            "award_date": F.col("start_date"),
            "buyer_roles": _party_roles(
                "buyer_id", F.lit("buyer"), set_when_present("payer_tag", "payer")
            ),
            "vendor_roles": _party_roles(
                "vendor_id", F.lit("supplier"), F.col("payee_tag")
            ),
        }
    )


def limited_releases(tables: Tables, settings: ReleaseSettings) -> DataFrame:
    """Build a release for each limited-procedure requisition, with its orders as contracts and their lines as items."""
    lookups = Lookups(tables["lookups"], first_only=True)
    requisitions = filter_by_feed(tables["requisitions"], "limited")
    lines = tables["po_lines"].filter(is_present("purchasing_doc"))
    orders = requisition_order_totals(requisitions, lines).filter(
        F.col("line_rows") > 0
    )
    contracts = orders.withColumnsRenamed(
        {"feed_total": "contract_amount"} | _ORDER_TO_CONTRACT_COLUMNS
    )
    items = semi_join(
        lines,
        requisitions.select(F.col("contract_key").alias("purchasing_doc")),
        ["purchasing_doc"],
    )
    awards = materialize(_build_awards(requisitions, contracts), "awards")

    assembly = ReleaseAssembly(
        lookups, settings, ContractLinks(awards, [lines.select("purchasing_doc")])
    )
    assembly.add(
        _aggregate_processes(requisitions, lookups),
        "req_nbr",
        schema.REQUISITION | schema.PARTY_SLOTS,
    )
    assembly.add(awards, "req_nbr", schema.LIMITED_ORDER)
    assembly.add_to_contract(
        with_item_details(items, lookups),
        "purchasing_doc",
        schema.LIMITED_LINE,
        order="row_id",
    )
    return assembly.releases("limited")


def outline_releases(tables: Tables, settings: ReleaseSettings) -> DataFrame:
    """Build releases for every outline process, with all of its firms, bids, agreements and implementation data.

    Agreements, quotes and processes are materialized once because several sections reuse them.
    """
    lookups = Lookups(tables["lookups"], first_only=True)
    requisitions = filter_by_feed(tables["requisitions"], "outline").filter(
        is_present("req_nbr")
    )
    agreements = materialize(
        _build_agreements(requisitions, tables["contracts"]), "agreements"
    )

    def materialize_processes_and_quotes() -> tuple[DataFrame, DataFrame]:
        earliest_starts = agreements.groupBy("req_nbr").agg(
            F.min("start_date").alias("start_date")
        )
        with_start_dates = _aggregate_processes(requisitions, lookups).join(
            earliest_starts, "req_nbr", "left"
        )
        materialized = materialize(
            with_start_dates.withColumn("started", F.least("po_date", "start_date")),
            "processes",
        )
        return materialized, materialize(
            semi_join(tables["quotes"], materialized, ["req_nbr"]), "quotes"
        )

    steps = [
        materialize_processes_and_quotes,
        lambda: ContractLinks(agreements, select_contract_numbers(tables)),
    ]
    (processes, quotes), links = run_concurrently(
        requisitions.sparkSession, call, steps
    )

    assembly = ReleaseAssembly(lookups, settings, links)
    assembly.add(
        processes,
        "req_nbr",
        schema.REQUISITION | schema.BUYER_PARTY | {"_started": "started"},
    )
    assembly.add(
        linked_parties(tables, requisitions, quotes, links),
        "req_nbr",
        schema.FIRM_PARTY,
    )
    assembly.add(earliest_quotes(quotes), "req_nbr", schema.QUOTE)
    assembly.add(agreements, "req_nbr", schema.AGREEMENT)
    _add_contract_children(assembly, tables, lookups)
    status = status_as_of("tender/status", F.col("_started"), settings.package.run_date)
    return assembly.releases("outline", {"tender/status": status})


def _build_agreements(requisitions: DataFrame, contracts: DataFrame) -> DataFrame:
    """Build each process's awards, with the terms of any matching outline agreement aggregated over its items."""
    terms = contracts.groupBy(F.col("purchasing_doc").alias("contract_key")).agg(
        *_first_non_blank_aggregates("status", "original_amount"),
        F.min("valid_from").alias("start_date"),
        F.max("valid_to").alias("end_date"),
    )
    amount = plain_number(first_non_empty("amount", "original_amount"))
    return _build_awards(requisitions, terms).withColumn("contract_amount", amount)


def _add_contract_children(
    assembly: ReleaseAssembly, tables: Tables, lookups: Lookups
) -> None:
    """Add the child records keyed by contract number: items, milestones, call-offs, payments and tasks."""
    contracts, lines, payments, tasks = (
        tables[name] for name in ("contracts", "po_lines", "payments", "task_orders")
    )
    milestones = expand_milestones(contracts, "milestone_codes", lookups).filter(
        is_present("purchasing_doc")
    )
    assembly.add_to_contract(
        contracts, "purchasing_doc", schema.AGREEMENT_ITEM, "row_id"
    )
    assembly.add_to_contract(milestones, "purchasing_doc", schema.MILESTONE, "row_id")
    assembly.add_to_contract(
        agreement_order_spans(lines), "outline_agreement", schema.CALL_OFF
    )
    assembly.add_to_contract(
        with_item_details(lines, lookups),
        "outline_agreement",
        schema.CALL_OFF_LINE,
        "row_id",
    )

    transactions = with_payment_details(payments, lookups).withColumns(
        {
            "transaction_id": composite_id(
                *map(blank_to_null, ("contract_number", "observation_id", "date_paid"))
            ),
            "paid_on": iso_date("date_paid"),
            "payment_tag": payment_tag(),
        }
    )
    contract_tasks = tasks.filter(is_present("contract_number")).withColumn(
        "task_tag", task_tag()
    )
    # Payments and task orders have no row IDs, so a content hash is the final tiebreaker.
    payment_sort_key = F.struct(
        "reported_at", F.xxhash64(*map(column, payments.columns))
    )
    task_sort_key = F.struct(
        ~F.col("prime_or_sub").eqNullSafe("Prime"),
        F.xxhash64(*map(column, tasks.columns)),
    )
    assembly.add_to_contract(
        transactions, "contract_number", schema.PAYMENT, payment_sort_key
    )
    assembly.add_to_contract(
        contract_tasks, "contract_number", schema.TASK, task_sort_key
    )
