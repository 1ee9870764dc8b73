"""Tests for notice-to-release conversion, publication merging and the store of current notice rows."""

import json
import re
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenderloom.operators.years import filter_year
from tenderloom.plans.notices import conversion, queries, sql, vocabulary
from tenderloom.plans.notices.documents import merge_publications
from tenderloom.plans.notices.exports import NOTICE_KEY, NoticeStore
from tenderloom.schemas import (
    STRING,
    LONG,
    MissingColumnsError,
    UnknownPathError,
    record,
)
from tenderloom.sources.stored import StoredTable
from tests.support import (
    make_arrow_table,
    make_df,
    physical_plan,
    collect_sorted_rows,
    write_tables,
)

AWARD_NOTICE = {
    "publication_id": "007",
    "tender_ref_2": "T1",
    "publication_date": "3-2-2020",
    "buyer_id": "B",
    "buyer_name": "Town",
    "buyer_city": "Here",
    "buyer_activity": "Care; schools",
    "imported": "Ja",
    "source_system": "Portal",
    "category": "Werken",
    "procedure_type": "Openbaar",
    "gpa": "Ja",
    "is_digital": "Nee",
    "opening_attendance": "Nee",
    "value_period": "6 Maanden",
    "cpv2_code": "45",
    "lot_id": "L;1",
    "supplier_name": "Acme",
    "supplier_sme": "Ja",
    "award_amount": "1234567890123456.785",
    "subcontract_amount": "25%",
    "subcontract_currency": "EUR",
    "lowest_bid_currency": "EUR",
    "bid_count": "5",
}


def has_empty_branch(value):
    if isinstance(value, dict | list):
        return not value or any(
            map(has_empty_branch, value.values() if isinstance(value, dict) else value)
        )
    return value is None


def test_release_ids_are_unique_for_duplicate_rows_and_independent_of_layout_and_other_years(
    spark,
):
    def collect_release_ids(df):
        return collect_sorted_rows(
            conversion.release_ids(
                conversion.add_ordinal_within_year(conversion.flatten_notices(df))
            ),
            "id",
        )

    other_year_notice = {"publication_date": "1-1-2019"}
    notices_df = make_df(
        spark, "notices", AWARD_NOTICE, other_year_notice, AWARD_NOTICE
    )
    null_id, first_id, second_id = collect_release_ids(notices_df)
    assert null_id == (None,) and first_id != second_id
    assert collect_release_ids(
        notices_df.filter("source_row != 3")
        .repartition(3)
        .select(*reversed(notices_df.columns))
    ) == [first_id, second_id]


def test_conversion_uses_one_shuffle_and_no_python_udfs(spark, small_dir):
    plan = physical_plan(
        conversion.notices_to_releases(
            *queries.read_worksheet(spark, small_dir)
        ).filter("ordinal > 0")
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_year_filter_is_pushed_down_to_scan(spark, small_dir):
    flat_df = conversion.flatten_notices(*queries.read_worksheet(spark, small_dir))
    assert "StringEndsWith(publication_date,-2020)" in physical_plan(
        filter_year(flat_df, 2020, "date")
    )


def test_conversion_accepts_custom_schema_and_rejects_unknown_paths_and_missing_columns(
    spark,
):
    notices_df = make_df(spark, "notices", AWARD_NOTICE)
    schema = record(ocid=STRING, tender=record(id=LONG))
    with pytest.raises(UnknownPathError, match="tender/title"):
        conversion.notices_to_releases(notices_df, schema=schema)
    excluded_paths = {path for _, path in conversion.DEFAULT_MAPPING} - {
        "ocid",
        "tender/id",
    }
    releases_df = conversion.notices_to_releases(
        notices_df, schema=schema, prefix="p", withheld=excluded_paths
    )
    assert releases_df.first().release == ("p-T1", (7,))
    with pytest.raises(MissingColumnsError, match="awards/suppliers/id"):
        conversion.notices_to_releases(notices_df.drop("supplier_id"))


@pytest.fixture
def worksheet(small_dir, tmp_path):
    """Return a function that writes notices, release schemas and the default mapping (with any overrides) to a data directory."""

    def write_worksheet(*notices, **mapping_overrides):
        paths_by_header = dict(conversion.DEFAULT_MAPPING) | mapping_overrides
        mapping = [
            {"source_header": header, "target_path": path}
            for header, path in paths_by_header.items()
        ]
        schemas = pq.read_table(f"{small_dir}/release_schemas.parquet").to_pylist()
        data_dir = write_tables(
            tmp_path / "data", column_mappings=mapping, release_schemas=schemas
        )
        remarks = pa.array([notice.get("remarks") for notice in notices], pa.string())
        pq.write_table(
            make_arrow_table("notices", notices).append_column("remarks", remarks),
            f"{data_dir}/notices.parquet",
        )
        return data_dir

    return write_worksheet


def test_unparseable_numbers_are_reported_with_target_path(spark, worksheet):
    bid_notice = {"highest_bid": "5", "e_bid_count": "", "subcontract_amount": "12,5%"}
    data_dir = worksheet(
        bid_notice,
        {
            "award_amount": "1" * 17,
            "estimate_amount": " 1",
            "subcontract_amount": "half",
        },
    )
    assert collect_sorted_rows(
        conversion.find_unparseable_numbers(
            *queries.read_worksheet(spark, data_dir)
        ).drop("source_file")
    ) == [
        (2, "bids/statistics/1/value", ""),
        (3, "awards/0/subcontracting/value/amount", "half"),
        (3, "awards/0/value/amount", "1" * 17),
        (3, "tender/value/amount", " 1"),
    ]


def test_dutch_labels_map_to_standard_codes(spark, worksheet):
    selective_labels = [
        "Niet-openbaar",
        "Innovatiepartnerschap",
        "Concurrentiegerichte dialoog",
    ]
    method_codes = dict.fromkeys(
        [*selective_labels, "Mededingingsprocedure met onderhandeling"], "selective"
    )
    method_codes |= dict.fromkeys(
        ["Onderhandse procedure", "Onderhandeling zonder bekendmaking"], "limited"
    )
    criteria_codes = {
        "Beste prijs-kwaliteit verhouding": "ratedCriteria",
        "Laagste prijs": "priceOnly",
    }
    codelists = {
        ("category", "main_category"): {
            "Leveringen": "goods",
            "Werken": "works",
            "Diensten": "services",
        },
        ("award_criterion", "award_criteria"): criteria_codes,
        ("procedure_type", "procurement_method"): method_codes
        | {"Openbaar": "open", "Marktconsultatie": None},
        ("reserved_for", "reserved_participation"): {
            "Sociale werkplaats en ondernemers": "shelteredWorkshop"
        },
        ("nature", "has_framework"): {"Raamovereenkomst": True},
        ("nature", "has_dynamic_purchasing"): {
            "Instellen van dynamisch aankoopsysteem (DAS)": True
        },
    }
    cases = [
        (*columns, *entry)
        for columns, entries in codelists.items()
        for entry in entries.items()
    ]
    codes_df = queries.release_tender_codes(
        spark, worksheet(*[{source_col: label} for source_col, _, label, _ in cases])
    )
    actual_codes = [
        row[target_col]
        for row, (_, target_col, _, _) in zip(
            codes_df.orderBy("source_row").collect(), cases, strict=True
        )
    ]
    assert actual_codes == [code for *_, code in cases]


def test_staging_uses_custom_column_mapping(spark, worksheet):
    data_dir = worksheet(
        AWARD_NOTICE, buyer_name="buyer/legal.name", tender_ref_2="tender/other"
    )
    assert collect_sorted_rows(
        queries.stage_notices_csv(spark, data_dir), "tender_key", "buyer_name"
    ) == [("T1", "Town")]


def test_merge_deduplicates_lots_and_suppliers_in_large_publication(spark):
    source_row = F.col("source_row")
    duplicated_df = make_df(spark, "notices", AWARD_NOTICE).withColumn(
        "source_row", F.explode(F.expr("sequence(1L, 300000L)"))
    )
    notices_df = duplicated_df.withColumns(
        {
            "lot_id": (source_row % 2).cast("string"),
            "lot_title": source_row.cast("string"),
        }
    )
    assert collect_sorted_rows(
        merge_publications(notices_df), "row_count", "lots", "suppliers"
    ) == [(300_000, [("0", "2"), ("1", "1")], [("Acme", "Acme", ["0", "1"])])]


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def test_export_loads_are_order_independent_and_idempotent(spark, tmp_path):
    notices_df = make_df(
        spark,
        "notices",
        {
            "source_file": "a",
            "publication_id": "1",
            "award_amount": "10",
            "buyer_id": "B",
        },
        {"source_file": "a", "publication_id": "1", "award_amount": "11"},
        {
            "source_file": "a",
            "publication_id": "1",
            "lot_id": "",
            "supplier_name": "Acme",
            "award_amount": "12",
        },
        {"source_file": "a", "award_amount": "13"},
        {"source_file": "b", "source_row": 1, "publication_id": "1"},
    )
    store = NoticeStore(spark, str(tmp_path), notices_df.schema)
    for source_file in "baa":
        store.load(notices_df.filter(F.col("source_file") == source_file))
    assert collect_sorted_rows(
        store.read(), *NOTICE_KEY, "source_file", "award_amount", "buyer_id", "versions"
    ) == [
        ("1", None, None, "b", None, None, 3),
        ("1", "", "Acme", "a", "12", None, 1),
    ]
    assert collect_sorted_rows(store.quarantined(), "award_amount") == [("13",)]

    (current_table := StoredTable.open(spark, f"{tmp_path}/current")).compact()
    compacted_df = spark.read.parquet(*current_table.read().inputFiles())
    assert collect_sorted_rows(compacted_df, "lot_id", "source_file") == [
        (None, "b"),
        ("", "a"),
    ]
