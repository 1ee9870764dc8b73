"""DuckDB SQL expression builders for the ``sql`` modules, which hold each job's independent reference query."""

from collections.abc import Mapping


def day_first_date(column: str) -> str:
    """Return SQL that parses a d-M-yyyy date, or yields null if it is invalid."""
    matches_format = f"regexp_full_match({column}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}') AND {column} NOT LIKE '%-0000'"
    return f"(CASE WHEN {matches_format} THEN try_strptime({column}, '%d-%m-%Y')::DATE END)"


def iso_date(column: str) -> str:
    """Return SQL that parses a yyyy-MM-dd date, or yields null if it is invalid."""
    matches_format = f"regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} NOT LIKE '0000%'"
    return f"(CASE WHEN {matches_format} THEN try_cast({column} AS DATE) END)"


def format_timestamp(column: str) -> str:
    """Return SQL that formats a day-first date as the ISO 8601 timestamp string used in releases."""
    return f"({day_first_date(column)}::VARCHAR || 'T00:00:00Z')"


def plain_number(column: str, number_type: str = "DECIMAL(18, 2)") -> str:
    """Return SQL that parses digits with an optional minus sign and decimal point, or yields null."""
    return f"(CASE WHEN regexp_full_match({column}, '-?[0-9]+([.][0-9]+)?') THEN try_cast({column} AS {number_type}) END)"


def parse_yes_no(column: str) -> str:
    """Return SQL that parses a Dutch yes/no value (``Ja``/``Nee``) as a boolean."""
    return f"(CASE {column} WHEN 'Ja' THEN true WHEN 'Nee' THEN false END)"


def recode(column: str, label_to_code: Mapping[str, str]) -> str:
    """Return SQL that maps a label to its code, or yields null if it is unmapped."""
    return (
        f"(CASE {column} "
        + " ".join(
            f"WHEN '{label}' THEN '{code}'" for label, code in label_to_code.items()
        )
        + " END)"
    )


def first_non_empty(*columns: str) -> str:
    """Return SQL for the first non-empty value among ``columns``, defaulting to the empty string."""
    return (
        "coalesce(" + ", ".join(f"nullif({column}, '')" for column in columns) + ", '')"
    )


def first_non_null(value: str, order_by: str) -> str:
    """Return a SQL aggregate for the first non-null value in ``order_by`` order."""
    return f"(first({value} ORDER BY {order_by}) FILTER (WHERE {value} IS NOT NULL))"


def first_non_blank_by_row(column: str) -> str:
    """Return a SQL aggregate for the first non-blank value in ``row_id`` order."""
    return first_non_null(f"nullif({column}, '')", "row_id")


def lookup_value(
    list_name: str, code: str, field: str = "title", condition: str = "true"
) -> str:
    """Return a scalar subquery that selects ``field`` from the first lookup entry matching ``code``."""
    from_clause = f"FROM lookups entry WHERE entry.list_name = '{list_name}' AND entry.code = {code} AND {condition}"
    return f"(SELECT first(entry.{field} ORDER BY entry.row_id) {from_clause})"
