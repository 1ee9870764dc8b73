"""Tests for feed ordering, release documents, and publishing."""

import json
import re
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tenderloom.operators.lookups import Lookups
from tenderloom.plans.feeds import queries, rows
from tenderloom.plans.feeds.publishing import FEED_TABLES
from tenderloom.plans.feeds.releases import (
    direct_releases,
    limited_releases,
    outline_releases,
    undefined_releases,
)
from tenderloom.plans.feeds.sql import LIMITED_FEED
from tenderloom.sources.tables import read_tables
from tenderloom.storage import scratch_scope
from tests.support import physical_plan, collect_sorted_rows, write_tables

DAY = date(2024, 5, 6)
MIDNIGHT = "2024-05-06T00:00:00Z"
REQUISITION = {
    "bureau_abbr": "PK",
    "category": "Supplies",
    "status": "Posted",
    "vendor_id": "V1",
    "vendor_name": "One",
}
PO_LINE = {
    "item": "010",
    "created_on": DAY,
    "gross_value": Decimal(10),
    "quantity": Decimal(2),
    "order_unit": "EA",
}
PAYMENT = {
    "contract_number": "A",
    "observation_id": "o",
    "date_paid": "2024-05-06",
    "amount_paid": Decimal(4),
}
SUBCONTRACTOR = {
    "payee_id": "V3",
    "vendor_type": "Subcontractor",
    "subcontractor_tag": "subcontractor",
}
TOWN = {
    "requisitions": [
        REQUISITION
        | {"feed": "limited", "req_nbr": "1", "contract_key": "L", "title": ""},
        REQUISITION
        | {"feed": "limited", "req_nbr": "1", "contract_key": "L", "title": "Benches"},
        REQUISITION | {"feed": "limited", "req_nbr": "", "title": "Unnumbered"},
        REQUISITION
        | {
            "feed": "outline",
            "req_nbr": "1",
            "contract_key": "A",
            "procurement_method": "open",
        },
    ],
    "po_lines": [
        PO_LINE | {"purchasing_doc": "L"},
        PO_LINE | {"purchasing_doc": "L", "item": "020", "gross_value": Decimal(20)},
        PO_LINE
        | {
            "purchasing_doc": "D",
            "outline_agreement": "A",
            "vendor_id": "V1",
            "payee_tag": "payee",
        },
        PO_LINE | {"purchasing_doc": None},
    ],
    "contracts": [
        {
            "purchasing_doc": "A",
            "valid_from": DAY,
            "original_amount": "99",
            "milestone_codes": "CA ZZ CA",
        }
    ],
    "payments": [PAYMENT | SUBCONTRACTOR | {"reported_at": datetime(2024, 6, 1)}] * 2,
    "task_orders": [
        {
            "contract_number": "A",
            "task_number": "T",
            "contractor_id": "V1",
            "prime_or_sub": "Prime",
        }
    ],
    "quotes": [
        {
            "req_nbr": "1",
            "tenderer_id": "V2",
            "quote_number": "revised",
            "entry_date": date(2024, 5, 7),
        },
        {
            "req_nbr": "1",
            "tenderer_id": " V2",
            "quote_number": "first",
            "entry_date": DAY,
        },
    ],
    "lookups": [
        {"list_name": "bureau", "code": "PK", "title": "Parks"},
        {"list_name": "bureau", "code": "PK", "title": "Parking"},
        {"list_name": "unit", "code": "NAR", "title": "piece"},
        {
            "list_name": "milestone",
            "code": "CA",
            "title": "Signed",
            "description": "By both",
        },
        {
            "list_name": "/tender/mainProcurementCategory",
            "code": "Supplies",
            "title": "goods",
        },
    ],
}
ITEM = {
    "id": "010",
    "quantity": 2,
    "unit": {"id": "NAR", "name": "piece"},
    "deliveryPeriod": {"startDate": MIDNIGHT},
    "supplier": {"id": "V1"},
    "agreementID": "A",
}


def dollars(amount):
    return {"amount": amount, "currency": "USD"}


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("town"), **TOWN)


def read_single_package(output_dir, feed):
    (file,) = (output_dir / f"feed={feed}").rglob("*.json")
    return json.loads(file.read_text())


def test_excluded_process_report_persists_after_scratch_cleanup(spark, town, caplog):
    with scratch_scope(spark):
        assert queries.outline_feed(spark, town, max_flat_rows=2).isEmpty()
    assert collect_sorted_rows(
        spark.read.parquet(caplog.records[-1].args[1]), "req_nbr", "flat_rows"
    ) == [("1", 2)]


@pytest.mark.parametrize(
    "feed", [queries.limited_feed, queries.outline_feed, queries.undefined_feed]
)
def test_flat_feeds_are_sorted_by_process_id(spark, mangled_dir, feed):
    process_ids = feed(spark, mangled_dir).toArrow()["req_nbr"].to_pylist()
    assert len(set(process_ids)) > 3
    assert process_ids == sorted(
        process_ids, key=lambda process_id: (process_id is not None, process_id)
    )


def test_flat_feeds_pass_through_custom_columns(spark, town):
    tables, custom_column = (
        read_tables(spark, town, *FEED_TABLES["outline"]),
        "Cost Ctr. #",
    )
    tables["po_lines"] = tables["po_lines"].withColumn(
        custom_column, F.concat(F.lit("for "), "purchasing_doc")
    )
    excluded_df = rows.outline_fanout(tables, 1_000).filter("excluded")
    assert collect_sorted_rows(rows.direct_feed(tables, [custom_column])) == [
        (None,),
        ("for D",),
    ]
    assert collect_sorted_rows(
        rows.limited_feed(tables, ["req_nbr", custom_column, "order_total"])
    ) == [("", None, None), ("1", "for L", 60)]
    # Two bureau entries times two payments give four rows, since this feed is not deduplicated.
    assert (
        collect_sorted_rows(
            rows.outline_feed(tables, excluded_df, DAY, [custom_column])
        )
        == [("for D",)] * 4
    )
    assert rows.outline_feed(tables, excluded_df, DAY, exclude=["1"]).isEmpty()


def test_tender_status_is_not_complete_on_contract_start_date(spark, town):
    assert collect_sorted_rows(
        queries.outline_feed(spark, town, as_of=DAY).select("tender_status").distinct()
    ) == [("Posted",)]


def test_lookups_are_broadcast_only_below_size_threshold(spark, town, as_if_large):
    tables = read_tables(spark, town, "po_lines", "lookups")
    for threshold, expect_broadcast in ((10**6, True), (10, False)):
        lines_df = rows.with_item_details(
            tables["po_lines"], Lookups(tables["lookups"], broadcast_bytes=threshold)
        )
        assert ("BroadcastHashJoin" in physical_plan(lines_df)) is expect_broadcast


@pytest.mark.parametrize(("query", "most"), [(queries.outline_feed, 40)])
def test_outline_queries_stay_within_spark_job_limit(spark, small_dir, query, most):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", query.__name__)
    query(spark, small_dir).write.format("noop").mode("append").save()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (
        0
        < len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.__name__))
        <= most
    )
