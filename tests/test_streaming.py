"""Streaming tests that restart each query between input files and replay a micro-batch to simulate crash recovery."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tenderloom.plans.indicators.readings import ReadingRules
from tenderloom.streaming.indicators import stream_latest_indicators
from tenderloom.streaming.notices import stream_notice_releases, stream_tender_state
from tenderloom.streaming.purchasing import (
    stream_direct_order_totals,
    stream_monthly_payments,
)
from tenderloom.streaming.running import (
    StreamFolder,
    read_parquet_stream,
    salted_filter_join,
)
from tests.support import make_arrow_table, make_df, physical_plan, collect_sorted_rows


@pytest.fixture
def folder(tmp_path):
    return StreamFolder(str(tmp_path / "stream"))


@pytest.fixture
def deliver(spark, tmp_path, folder):
    """Return a function that runs a stream over two batches, deleting the first batch's commit to force a replay."""

    def run_stream(start_stream, table_name, first_batch, second_batch, *args):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for batch_index, rows in enumerate([first_batch, second_batch]):
            for commit_file in tmp_path.glob("stream/progress/*/commits/*"):
                commit_file.unlink()
            pq.write_table(
                make_arrow_table(table_name, rows), input_dir / f"{batch_index}.parquet"
            )
            stream_df = read_parquet_stream(
                spark, str(input_dir), make_df(spark, table_name).schema
            )
            result_df = start_stream(stream_df, folder, *args).finish()
        return result_df

    return run_stream


def make_notice_row(source_file, publication_date, **fields):
    return {
        "source_file": source_file,
        "publication_id": "1",
        "tender_ref": "T",
        "publication_date": publication_date,
        **fields,
    }


def test_releases_are_appended_exactly_once_to_their_year_partition(deliver):
    first_batch = [make_notice_row("b", "1-1-2021")] * 2
    second_batch = [
        make_notice_row("a", "1-1-2021"),
        make_notice_row("a", "1-1-2016"),
        make_notice_row("a", "?"),
    ]
    releases_df = deliver(stream_notice_releases, "notices", first_batch, second_batch)
    assert collect_sorted_rows(
        releases_df, "source_file", "source_row", "pub_year"
    ) == [
        ("a", 2, 2021),
        ("a", 3, 2016),
        ("a", 4, None),
        ("b", 2, 2021),
        ("b", 3, 2021),
    ]
    assert len(set(collect_sorted_rows(releases_df, "release.id"))) == 5


def test_late_arriving_notice_does_not_revert_tender_state(deliver):
    award = make_notice_row("a", "1-6-2021", notice_type="award", supplier_name="Acme")
    call = make_notice_row("b", "1-1-2021", notice_type="call", tender_title="Roads")
    state_df = deliver(
        stream_tender_state,
        "notices",
        [award, make_notice_row("a", None, tender_ref="U")],
        [call],
    )
    assert collect_sorted_rows(state_df) == [
        (
            "ocds-1l04xe-T",
            "award",
            "Roads",
            2,
            date(2021, 1, 1),
            date(2021, 6, 1),
            True,
        ),
        ("ocds-1l04xe-U", None, None, 1, None, None, False),
    ]


def test_order_totals_accumulate_across_batches_with_rocksdb_state_for_direct_orders_only(
    spark, deliver, folder
):
    def make_po_line(purchasing_doc, gross_value, day):
        return {
            "purchasing_doc": purchasing_doc,
            "gross_value": Decimal(gross_value),
            "created_on": date(2020, 1, day),
        }

    requisitions_df = make_df(
        spark, "requisitions", {"contract_key": "asked"}, {"contract_key": None}
    )
    first_batch = [
        make_po_line("a", 1, 5),
        make_po_line("asked", 9, 1),
        make_po_line(None, 9, 1),
        make_po_line("b", 4, 1),
    ]
    second_batch = [make_po_line("a", 2, 3)]
    assert collect_sorted_rows(
        deliver(
            stream_direct_order_totals,
            "po_lines",
            first_batch,
            second_batch,
            requisitions_df,
        )
    ) == [
        ("a", 2, 3, date(2020, 1, 3), None),
        ("b", 1, 4, date(2020, 1, 1), None),
    ]
    checkpoint_path = f"{folder.path}/progress/table"
    assert (
        "RocksDBStateStoreProvider" in Path(checkpoint_path, "offsets", "0").read_text()
    )
    assert collect_sorted_rows(
        spark.read.format("statestore").load(checkpoint_path), "key.*"
    ) == [("a",), ("b",)]


def test_monthly_payments_deduplicate_resends_and_count_late_data_in_payment_month(
    spark, deliver, folder
):
    def make_payment(reported_at, contract="C", date_paid="2020-01-31"):
        return {
            "contract_number": contract,
            "date_paid": date_paid,
            "amount_paid": Decimal(5),
            "reported_at": reported_at,
        }

    on_time = datetime(2020, 3, 16, 23, 59)
    late = datetime(2020, 3, 17)
    first_batch = [
        make_payment(on_time),
        make_payment(on_time, contract=""),
        make_payment(datetime(2030, 1, 1), date_paid="2020/01/31"),
    ]
    totals_df = deliver(
        stream_monthly_payments,
        "payments",
        first_batch,
        [make_payment(on_time), make_payment(late)],
    )
    assert collect_sorted_rows(totals_df) == [("C", date(2020, 1, 1), 2, 10, 1)]
    assert collect_sorted_rows(
        spark.read.parquet(folder.quarantine_path), "reason"
    ) == [("bad_date",), ("no_contract_number",)]


def test_only_corrections_to_latest_month_overwrite_a_reading(spark, deliver, folder):
    def make_reading(row_id, period, region="a", **values):
        return {
            "row_id": row_id,
            "region_code": region,
            "time_period": period,
            **values,
        }

    slugs = ["heat", "rainfall"]
    catalog_df = make_df(
        spark,
        "indicator_catalog",
        *[{"slug": slug, "visible_on_platform": "y"} for slug in slugs],
    )
    features_df = make_df(
        spark,
        "boundary_features",
        {"layer": "districts", "props": {"district_code": "a"}},
    )
    first_batch = [
        make_reading(2, "2026_02", heat=1.0, rainfall=1.0),
        make_reading(3, "2026_02", "unknown", heat=1.0),
    ]
    second_batch = [
        make_reading(4, "2025_12", heat=9.0),
        make_reading(5, "2026_02", rainfall=2.0),
        make_reading(1, "2026_02", heat=7.0),
    ]
    rules = ReadingRules(slugs, catalog_df, features_df)
    latest_df = deliver(
        stream_latest_indicators, "indicator_readings", first_batch, second_batch, rules
    )
    assert collect_sorted_rows(latest_df) == [
        ("a", "heat", "2026_02", 1.0, 2),
        ("a", "rainfall", "2026_02", 2.0, 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(folder.quarantine_path), "row_id", "reason"
    ) == [(3, "unknown_region")]


@pytest.mark.parametrize(("how", "kept"), [("left_semi", "A"), ("left_anti", "B")])
def test_salted_filter_join_does_not_broadcast_keys(spark, tmp_path, how, kept):
    lines_df = make_df(
        spark, "po_lines", {"purchasing_doc": "A"}, {"purchasing_doc": "B"}
    )
    lines_df.filter("row_id = 1").select("purchasing_doc").write.parquet(
        str(tmp_path / "keys")
    )
    filtered_df = salted_filter_join(
        lines_df, spark.read.parquet(str(tmp_path / "keys")), how
    )
    assert "Broadcast" not in physical_plan(filtered_df)
    assert collect_sorted_rows(filtered_df, "purchasing_doc") == [(kept,)]
