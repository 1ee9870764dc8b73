"""Tests for the column functions, using hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tenderloom.functions import arrays, codes, identifiers, parsing, text

SINGLE_COLUMN_CASES = {
    "day_first_date": (
        parsing.day_first_date,
        {
            "03-02-2020": date(2020, 2, 3),
            "3-2-2020": date(2020, 2, 3),
            "29-2-2020": date(2020, 2, 29),
        },
        [
            "31-02-2020",
            "2020-02-03",
            " 3-2-2020",
            "3-2-2020\n",
            "3-2-20",
            "1-1-0000",
            "٣-2-2020",
            "",
        ],
    ),
    "iso_date": (
        parsing.iso_date,
        {"2021-02-03": date(2021, 2, 3)},
        ["2021-2-3", "2021/02/03", "2021-02-30", "2021"],
    ),
    "period_start": (
        parsing.period_start,
        {"2025_04": date(2025, 4, 1)},
        ["2025_13", "2025-04", "2025_4", "0000_01"],
    ),
    "plain_number": (
        parsing.plain_number,
        {
            "007": Decimal(7),
            "0.005": Decimal("0.01"),
            "-0.005": Decimal("-0.01"),
            "9" * 16: Decimal("9" * 16),
        },
        ["1,5", "1e3", "+5", "5.", ".5", " 5", "9" * 17, "NaN"],
    ),
    "duration_to_days": (
        parsing.duration_to_days,
        {
            "6 Maanden": 180,
            "2 Jaren": 730,
            " -1  Maande(n)": -30,
            "+3 Jaren of meer": 1095,
        },
        [
            "1 Maand",
            "1 Jaar",
            "1,5 Jaren",
            "6 maanden",
            "2 Jaren 3 Maanden",
            "9" * 18 + " Jaren",
        ],
    ),
    "percentage": (
        lambda col: parsing.split_percent_amount(col)[1],
        {"25%": 0.25, " 12.5 % of the work": 0.125},
        ["12,5%", "1000", "%"],
    ),
    "yes_no_to_bool": (codes.yes_no_to_bool, {"Ja": True, "Nee": False}, ["ja", "Ja "]),
    "flag_to_code": (
        lambda col: codes.flag_to_code(col, "GPA"),
        {"Ja": "GPA"},
        ["Nee"],
    ),
    "equals_to_flag": (lambda col: codes.equals_to_flag(col, "x"), {"x": True}, ["y"]),
    "sentinel_to_null": (
        lambda col: text.sentinel_to_null(col, "?"),
        {"": "", "??": "??"},
        ["?"],
    ),
    "split_codes": (
        text.split_codes,
        {"\tCA  AT\r\nCA ": ["CA", "AT", "CA"], " ": []},
        [],
    ),
    "clean_name": (text.clean_name, {" Café No. 1 & Zn.": "cafno1zn"}, ["é - İ"]),
    "prefix_id": (
        lambda col: identifiers.prefix_id(col, "ocds-x"),
        {" 1": "ocds-x- 1"},
        [],
    ),
}


@pytest.mark.parametrize(
    ("rule", "readable", "unreadable"),
    SINGLE_COLUMN_CASES.values(),
    ids=SINGLE_COLUMN_CASES,
)
def test_single_column_function(spark, rule, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None])
    input_df = spark.range(1).select(F.explode(F.lit(list(expected))).alias("cell"))
    assert dict(input_df.select("cell", rule("cell")).collect()) == expected


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def cell(value):
    return F.lit(value).cast("string")


def test_first_non_empty_skips_empty_strings_but_not_whitespace(spark):
    rows = [(None, "", "X"), (None, ""), (" ", "X")]
    assert evaluate_expression(
        spark, F.array(*[text.first_non_empty(*map(cell, row)) for row in rows])
    ) == ["X", "", " "]


def test_flag_to_text_returns_default_for_null(spark):
    assert (
        evaluate_expression(
            spark, codes.flag_to_text(cell(None), "Nee", "closed", "public")
        )
        == "public"
    )


def test_cast_to_text_avoids_scientific_notation(spark):
    assert evaluate_expression(spark, text.cast_to_text(F.lit(1e7))) == "10000000.00"


def test_award_ids(spark):
    rows = [("42", 7, "L1"), ("Acme", 0, None), (None, 3, "L1")]
    ids = F.array(*[identifiers.award_id(*map(cell, row)) for row in rows])
    assert evaluate_expression(spark, ids) == ["42-7-L1", "Acme-0", None]


def test_cell_digest_distinguishes_column_boundaries_and_nulls(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    digests = evaluate_expression(
        spark, F.array(*[identifiers.cell_digest(list(map(cell, row))) for row in rows])
    )
    assert len(set(digests)) == len(rows)


def test_composite_id_escapes_separator(spark):
    rows = [("a/b", "c"), ("a", "b/c"), ("a", None)]
    ids = F.array(*[identifiers.composite_id(*map(cell, row)) for row in rows])
    assert evaluate_expression(spark, ids) == ["a%2Fb/c", "a/b%2Fc", None]


def test_template_code_preserves_leading_zeros(spark):
    properties = F.create_map(*map(F.lit, ["dept", "01", "nr", "007"]))
    assert (
        evaluate_expression(
            spark, identifiers.template_code("X{dept}-{nr}", properties)
        )
        == "X01-007"
    )


def test_column_names_with_special_characters(spark):
    name = "Order (Amt. `#`)/x"
    assert spark.range(1).toDF(name).select(text.column(name)).first()[0] == 0


@pytest.mark.parametrize(
    ("items", "runs"), [([1, 1, 2, 1, 3, 3], [[1, 1], [2], [1], [3, 3]]), ([], [])]
)
def test_split_into_runs(spark, items, runs):
    assert (
        evaluate_expression(
            spark,
            arrays.split_into_runs(F.lit(items).cast("array<int>"), lambda item: item),
        )
        == runs
    )
