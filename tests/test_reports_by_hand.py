"""Report tests that compare against hand-computed results on small inputs with ties, nulls and boundary values."""

from datetime import date

import pytest

from tenderloom.operators.lookups import Lookups
from tenderloom.plans.feeds import queries as feeds
from tenderloom.plans.indicators import queries as indicators
from tenderloom.plans.indicators.risk import risk_classes
from tenderloom.plans.notices import queries as notices
from tenderloom.plans.spending import queries as spending
from tenderloom.plans.tenders import queries as tenders
from tests.support import make_df, collect_sorted_rows, write_tables


def rows(columns, *values, **constants):
    return [constants | dict(zip(columns.split(), row)) for row in values]


def jan(day):
    return date(2020, 1, day)


@pytest.fixture
def report(spark, tmp_path):
    return lambda job, **tables: collect_sorted_rows(
        job(spark, write_tables(tmp_path, **tables))
    )


def test_drawdown_sorts_null_dates_last_and_is_not_overdrawn_at_ceiling(report):
    lines = rows(
        "outline_agreement created_on gross_value",
        *[
            ("A", None, -2),
            ("A", jan(2), 6),
            ("A", jan(2), 1),
            ("A", jan(1), 4),
            ("B", jan(1), None),
            ("", jan(1), 9),
        ],
    )
    contracts = rows("original_amount", ["10"], ["9"], ["$99"], purchasing_doc="A")
    assert [
        (row[0], *row[5:])
        for row in report(
            spending.agreement_drawdown, po_lines=lines, contracts=contracts
        )
    ] == [
        (1, 9, 1, False),
        (2, 10, 0, False),
        (3, 11, -1, True),
        (4, 4, 6, False),
        (5, 0, None, None),
    ]


def test_validity_bounds_are_inclusive_and_reversed_periods_are_ignored(report):
    contracts = rows(
        "purchasing_doc valid_from valid_to",
        *[("A", jan(5), jan(10)), ("A", jan(6), jan(7)), ("A", jan(20), jan(25))],
        *[("open", None, jan(3)), ("reversed", jan(9), jan(1))],
    )
    lines = rows(
        "created_on",
        *[[jan(day)] for day in (4, 5, 10, 12, 17, 26)],
        [None],
        outline_agreement="A",
    )
    lines += rows("outline_agreement", ["open"], ["reversed"], [""], created_on=jan(2))
    violations = report(
        spending.orders_outside_validity, po_lines=lines, contracts=contracts
    )
    assert [(row[0], *row[5:]) for row in violations] == [
        (1, "early", 1),
        (4, "gap", 2),
        (5, "gap", 3),
        (6, "expired", 1),
        (9, "no_contract", None),
    ]


def test_utilisation_deduplicates_payments_but_not_order_lines(report):
    ceilings = [("A", "7.995"), ("A", "2"), ("B", "0"), ("C", "1,0"), ("", "5")]
    assert report(
        spending.contract_utilisation,
        contracts=rows("purchasing_doc original_amount", *ceilings),
        po_lines=rows(
            "outline_agreement gross_value invoiced_value", ("A", 4, None), ("A", 4, 1)
        ),
        task_orders=rows("contract_number amount", ("A", 3), ("A", 3)),
        payments=rows(
            "vendor_type",
            ["Prime"],
            ["Prime"],
            ["prime"],
            contract_number="B",
            amount_paid=1,
        ),
    ) == [
        ("A", 8, 8, 1, 3, 0, 1.0, False),
        ("B", 0, 0, 0, 0, 1, None, True),
        ("C", None, 0, 0, 0, 0, None, None),
    ]


def test_quote_outcomes_rank_ties_equally_and_use_first_priced_quote_per_tenderer(
    report,
):
    quotes = [
        (" V", jan(1), 7),
        ("V", jan(2), 1),
        ("tie", jan(1), 7),
        ("low", jan(1), 5),
    ]
    quotes += [("free", jan(1), 0), ("", None, 2)]
    assert report(
        spending.quote_outcomes,
        requisitions=rows(
            "req_nbr vendor_id",
            ("1", ""),
            ("1", "V"),
            ("1", "low"),
            ("2", None),
            ("", "V"),
        ),
        quotes=rows("tenderer_id entry_date estimate_amount", *quotes, req_nbr="1"),
    ) == [("1", "V", 4, 5, 7, 7, 2, 2), ("2", None, 0, None, None, None, None, None)]


def test_payment_shares_are_net_of_refunds_and_null_when_year_total_is_zero(report):
    payments = rows(
        "date_paid certification_code payee_id amount_paid",
        *[
            ("2020-01-01", "M", "a", 4),
            ("2020-01-01", "M", "a", 4),
            ("2020-12-31", "M", "b", -1),
        ],
        *[("2020-06-01", "", "", 1), ("2020/06/01", "X", "a", None)],
        vendor_type="Subcontractor",
    )
    lookups = rows(
        "title", ["Minority"], ["Later"], list_name="certification", code="M"
    )
    assert report(
        spending.subcontractor_payment_shares, payments=payments, lookups=lookups
    ) == [
        (None, "X", None, 1, 1, 0, None),
        (2020, None, None, 1, 0, 1, 0.25),
        (2020, "M", "Minority", 2, 2, 3, 0.75),
    ]


AMENDED_NOTICES = rows(
    "publication_id publication_date tender_title estimate_amount procedure_type category lot_id supplier_name",
    ("3", "9-1-2020", "Roads", "1,5", "openbaar", None, "1", "Acme"),
    ("1", "01-01-2020", "Roads", "10", "Niet-openbaar", "Diensten", "1", None),
    ("2", "1-1-2020", "Lanes", "10.004", None, None, "2", None),
    ("0", "soon", None, "5", "Openbaar", "Werken", None, None),
    tender_ref_2="T",
)


def test_compiled_record_keeps_latest_valid_value_per_field(report):
    assert report(tenders.compile_tender_records, notices=[*AMENDED_NOTICES, {}]) == [
        (
            "ocds-1l04xe-T",
            4,
            jan(1),
            jan(9),
            "Roads",
            None,
            None,
            "selective",
            "services",
            None,
            10,
            2,
            1,
        )
    ]


def test_change_history_adds_version_for_reverted_value_but_not_equal_amount(report):
    assert [
        row[1:]
        for row in report(tenders.tender_change_history, notices=AMENDED_NOTICES)
    ] == [
        ("estimate_amount", 1, "5.00", "0", None, jan(1), False),
        ("estimate_amount", 2, "10.00", "1", jan(1), None, True),
        ("tender_title", 1, "Roads", "1", jan(1), jan(1), False),
        ("tender_title", 2, "Lanes", "2", jan(1), jan(9), False),
        ("tender_title", 3, "Roads", "3", jan(9), None, True),
    ]


def test_lead_times_use_discrete_percentiles_and_exclude_negative_durations(report):
    awards = [
        ("a", "2-1-2020"),
        ("b", "4-1-2020"),
        ("b", "9-1-2020"),
        ("c", "6-1-2020"),
        ("d", "12-1-2020"),
    ]
    calls = rows(
        "tender_ref award_date",
        *awards,
        ("e", "1-1-2020"),
        notice_type="call",
        publication_date="2-1-2020",
    )
    assert report(tenders.tender_lead_times, notices=calls) == [
        (2020, None, 4, 4.0, 2, 10)
    ]


def test_buyer_summary_deduplicates_reexported_awards(report):
    awards = rows(
        "publication_id supplier_name award_amount supplier_sme award_currency",
        *[
            ("1", "A", "99", "Ja", "EUR"),
            ("1", "A", "30", "Nee", "EUR"),
            ("2", "B", "10", "Ja", "EUR"),
        ],
        *[
            ("3", "B", "0", None, "EUR"),
            ("4", "B", "x", None, None),
            ("5", None, "7", None, "EUR"),
        ],
        buyer_id="town",
    )
    assert report(tenders.buyer_award_summary, notices=awards) == [
        (None, "town", None, 1, 1, 0, 0, None, None, None),
        (None, "town", "EUR", 3, 2, 1, 2, 40, 0.75, 0.625),
    ]


def test_top_suppliers_break_ties_by_key_and_compute_shares_over_all_suppliers(report):
    award = {
        "publication_id": "1",
        "publication_date": "1-1-2020",
        "cpv_code": "45x",
        "award_currency": "EUR",
    }
    awards = rows("supplier_id", *"abcdefghijklmnoZ", award_amount="2", **award)
    awards.append(
        award | {"supplier_id": "dollars", "award_amount": "9", "award_currency": "USD"}
    )
    expected = [
        (2020, "45", rank, key, 1, 2, 1 / 16)
        for rank, key in enumerate("Zabcdefghi", start=1)
    ]
    assert report(tenders.top_suppliers_by_sector, notices=awards) == expected


def test_single_bid_rates_use_last_valid_bid_count_per_lot(report):
    bid_counts = [
        (None, "5"),
        (None, "01"),
        (None, "0"),
        ("a", "3"),
        ("b", "1.0"),
        ("c", "1234567890"),
    ]
    lots = rows(
        "lot_id bid_count",
        *bid_counts,
        publication_id="1",
        procedure_type="Openbaar",
        category="Leveringen",
    )
    assert report(tenders.single_bid_rates, notices=lots) == [
        (None, "open", "goods", 2, 1, 0.5, 2.0)
    ]


def test_contract_key_audit_does_not_trim_padded_keys(report):
    assert report(
        feeds.contract_key_audit,
        requisitions=rows(
            "contract_key", ["30000001"], ["30000001"], [" 3000001"], [""]
        ),
        po_lines=rows("purchasing_doc outline_agreement", ("2000000", "30000001")),
        payments=rows("contract_number", ["2000000"], [None]),
    ) == [
        (" 3000001", 1, 0, 0, 0, 0, 0, False, True),
        ("2000000", 0, 0, 1, 0, 1, 0, False, False),
        ("30000001", 2, 0, 0, 1, 0, 0, True, True),
    ]


def test_lookup_coverage_maps_units_and_flags_duplicate_entries_as_ambiguous(report):
    assert report(
        feeds.lookup_coverage,
        requisitions=rows("bureau_abbr", ["PK"], ["PK"], ["pk"], [""]),
        po_lines=rows("order_unit", ["EA"], ["NAR"]),
        lookups=rows(
            "list_name code",
            ("bureau", "PK"),
            ("bureau", "PK"),
            ("unit", "NAR"),
            ("method", "pk"),
        ),
    ) == [
        ("bureau", "PK", 2, 2, "ambiguous"),
        ("bureau", "pk", 1, 0, "unmatched"),
        ("unit", "EA", 1, 1, "matched"),
        ("unit", "NAR", 1, 0, "unmatched"),
    ]


def test_hot_key_threshold_of_one_in_500_rows_is_inclusive(report):
    payments = rows(
        "contract_number", *[["big"]] * 997, *[["edge"]] * 2, ["light"], [""], [None]
    )
    expected = [("payments", "big", 997, 1_000), ("payments", "edge", 2, 1_000)]
    assert report(feeds.heavy_contract_keys, payments=payments) == expected


def test_sorted_export_orders_lexicographically_and_handles_multiline_values(report):
    titles = [("9", "a"), ("10", "two\nlines"), ("10", "b"), (None, "c"), ("", "d")]
    requisitions = rows("req_nbr title", *titles, feed="limited")
    expected_positions = [
        (None, 1, 1, 1),
        ("", 2, 2, 1),
        ("10", 3, 4, 2),
        ("9", 5, 5, 1),
    ]
    assert (
        report(feeds.export_feed_sorted, requisitions=requisitions)
        == expected_positions
    )


def test_notice_validation_reports_each_error_type(report):
    valid = {
        "publication_id": "1",
        "publication_date": "29-2-2020",
        "tender_ref_2": "T",
        "gpa": "Nee",
    }
    valid |= {
        "procedure_type": "Marktconsultatie",
        "award_criterion": "Laagste prijs",
        "award_amount": "-0.5",
    }
    invalid = {
        "publication_date": "29-2-2021",
        "bid_count": "1e3",
        "gpa": "ja",
        "category": "Werken ",
    }
    invalid |= {"lowest_bid_currency": "EUR", "buyer_id": "B", "supplier_name": "B"}
    assert [
        row[1:] for row in report(notices.validate_notices, notices=[valid, invalid])
    ] == [
        (3, "bid_count", "bad_number", "1e3"),
        (3, "buyer_id", "buyer_is_supplier", "B"),
        (3, "category", "unknown_code", "Werken "),
        (3, "gpa", "bad_flag", "ja"),
        (3, "lowest_bid_currency", "currency_without_amount", "EUR"),
        (3, "publication_date", "bad_date", "29-2-2021"),
        (3, "publication_id", "missing", None),
        (3, "tender_ref", "missing", None),
    ]


def test_notice_years_group_undated_notices_under_null_year(report):
    expected = [(None, 2, 1, 1, 2, None, None), (2020, 3, 3, 1, 1, jan(1), jan(9))]
    assert (
        report(
            notices.notice_years,
            notices=[*AMENDED_NOTICES, {"source_file": "other.xlsx"}],
        )
        == expected
    )


def test_field_coverage_counts_path_with_two_source_headers_once_per_row(report):
    mapping = [("TENDER_REF ", "ocid"), ("tender_ref_2", "ocid"), ("gpa", "g")]
    assert report(
        notices.field_coverage,
        notices=rows(
            "tender_ref tender_ref_2",
            ("T", "U"),
            (None, "t"),
            (None, "T"),
            (None, None),
        ),
        column_mappings=rows("source_header target_path", *mapping),
    ) == [(None, "g", 4, 0, 0, 0.0), (None, "ocid", 4, 3, 2, 0.75)]


COUNTRY_TABLES = {
    "indicator_catalog": rows("slug title visible_on_platform", ("heat", "Heat", "y")),
    "boundary_features": [
        {"layer": "departments", "props": {"dept_code": "1"}},
        *[
            {"layer": "districts", "props": {"dept_code": key[0], "district_code": key}}
            for key in ("1a", "1b", "9z")
        ],
    ],
}


def test_fiscal_year_total_resets_in_july_and_deduplicates_corrections(report):
    months = [
        ("2025_06", 1.0),
        ("2025_07", 9.0),
        ("2025_07", 2.0),
        ("2025_08", None),
        ("2026_01", 4.0),
    ]
    readings = rows("time_period heat", *months, region_code="1a")
    assert [
        row[2:]
        for row in report(
            indicators.cumulative_to_period,
            indicator_readings=readings,
            **COUNTRY_TABLES,
        )
    ] == [
        ("2025_06", 1, 1, 2024, 1),
        ("2025_07", 2, 3, 2025, 2),
        ("2026_01", 4, 7, 2025, 6),
    ]


def test_orphan_district_rolls_up_to_country_level_only(report):
    readings = rows(
        "region_code heat", ("1a", 1.0), ("1b", 2.0), ("9z", 9.0), time_period="2025_06"
    )
    assert report(
        indicators.roll_up_indicators, indicator_readings=readings, **COUNTRY_TABLES
    ) == [
        ("DISTRICT", "1", "2025_06", "heat", 2, 3, 1.5, 1, 2),
        ("STATE", "PY", "2025_06", "heat", 3, 12, 4, 1, 9),
    ]


def test_risk_classes_handle_boundary_scores_and_label_fallback(spark):
    scores = [("r", "p", score) for score in (None, 0.0, 0.2, 1.0)]
    labels = [
        ("1", "gn", ""),
        ("1", "en", "Low"),
        ("2", "en", "Mild"),
        ("2", "gn", "First"),
        ("2", "gn", "Second"),
    ]
    classes_df = risk_classes(
        spark.createDataFrame(
            scores, "region_code string, time_period string, risk_score double"
        ),
        Lookups(
            make_df(
                spark,
                "lookups",
                *rows("code ref_code title", *labels, list_name="risk_label"),
            )
        ),
        ["gn", "en"],
    )
    assert [row[2:] for row in collect_sorted_rows(classes_df)] == [
        (None, None, None, None),
        (0.0, 1, "Low", "en"),
        (0.2, 2, "First", "gn"),
        (1.0, 5, None, None),
    ]
