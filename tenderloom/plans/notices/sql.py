"""DuckDB SQL reference queries that produce the expected results for the notice job tests."""

from tenderloom.plans.notices import vocabulary
from tenderloom.plans.notices.quality import (
    DATE_COLUMNS,
    FLAG_COLUMNS,
    KNOWN_LABELS,
    NUMBER_COLUMNS,
)
from tenderloom.plans.sql import (
    day_first_date,
    first_non_null,
    plain_number,
    recode,
    format_timestamp,
    parse_yes_no,
)

ENRICHED_NOTICES = f"""(
    SELECT *, row_number() OVER (PARTITION BY pub_year ORDER BY source_file, source_row) - 1 AS ordinal
    FROM (
        SELECT *,
            coalesce(tender_ref, tender_ref_2) AS tender_key,
            'ocds-1l04xe-' || tender_key AS ocid,
            coalesce(supplier_id, supplier_name) AS supplier_key,
            coalesce(reference_number, publication_id) AS tender_id,
            CASE WHEN supplier_key IS NULL THEN 'tender' ELSE 'tender;award' END AS tags,
            {day_first_date("publication_date")} AS published,
            year(published)::INTEGER AS pub_year,
            {recode("category", vocabulary.CATEGORIES)} AS main_category,
            {recode("procedure_type", vocabulary.METHODS)} AS procurement_method
        FROM notices
    )
)"""

LATEST_NOTICE_ROWS = f"""(
    SELECT *, count(*) OVER (PARTITION BY publication_id, lot_id, supplier_key) AS versions
    FROM {ENRICHED_NOTICES}
    WHERE publication_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY publication_id, lot_id, supplier_key ORDER BY source_file DESC, source_row DESC
    ) = 1
)"""

AWARD_ID = "(supplier_key || '-' || ordinal || coalesce('-' || lot_id, ''))"

NOTICE_PACKAGES = f"""
SELECT pub_year, ordinal // 1000 AS package_nr, count(*) AS releases, count(supplier_key) AS award_releases,
    count(DISTINCT ocid) AS tenders, first(tender_id ORDER BY ordinal) AS first_tender_id,
    last(tender_id ORDER BY ordinal) AS last_tender_id, '2025-01-01T00:00:00Z' AS published_date,
    '1.1' AS package_version, 'Example Tender Office' AS publisher, 'https://notices.example/releases' AS uri
FROM {ENRICHED_NOTICES}
GROUP BY pub_year, package_nr
"""

REPUBLISHED_YEARS = f"""
SELECT pub_year, ceil(count(*) / CASE WHEN pub_year = 2022 THEN 1000 ELSE 100 END)::BIGINT AS packages,
    count(*) AS releases,
    CASE WHEN pub_year = 2022 THEN '2025-02-01T00:00:00Z' ELSE '2025-01-01T00:00:00Z' END AS published_date
FROM {ENRICHED_NOTICES}
GROUP BY pub_year
"""

_UNPIVOTED_CELLS = """(
    SELECT * FROM notices UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE (source_file, source_row))))
)"""
_UNKNOWN_LABEL_PREDICATE = " OR ".join(
    f"(column_name = '{name}' AND cell NOT IN {labels})"
    for name, labels in KNOWN_LABELS.items()
)

NOTICE_FINDINGS = f"""
SELECT source_file, source_row, column_name,
    CASE
        WHEN column_name IN {DATE_COLUMNS} AND {day_first_date("cell")} IS NULL THEN 'bad_date'
        WHEN column_name IN {NUMBER_COLUMNS} AND {plain_number("cell")} IS NULL THEN 'bad_number'
        WHEN column_name IN {FLAG_COLUMNS} AND cell NOT IN ('Ja', 'Nee') THEN 'bad_flag'
        WHEN {_UNKNOWN_LABEL_PREDICATE} THEN 'unknown_code'
        WHEN column_name = 'lowest_bid_currency' AND lowest_bid IS NULL THEN 'currency_without_amount'
        WHEN column_name = 'highest_bid_currency' AND highest_bid IS NULL THEN 'currency_without_amount'
        WHEN column_name = 'buyer_id' AND cell = coalesce(supplier_id, supplier_name) THEN 'buyer_is_supplier'
    END AS problem,
    cell
FROM {_UNPIVOTED_CELLS} JOIN notices USING (source_file, source_row)
WHERE problem IS NOT NULL
UNION ALL
SELECT source_file, source_row, 'publication_id', 'missing', NULL FROM notices WHERE publication_id IS NULL
UNION ALL
SELECT source_file, source_row, 'publication_date', 'missing', NULL FROM notices WHERE publication_date IS NULL
UNION ALL
SELECT source_file, source_row, 'tender_ref', 'missing', NULL FROM notices
WHERE tender_ref IS NULL AND tender_ref_2 IS NULL
"""

RENAMED_CELLS = f"""
SELECT source_file, source_row, coalesce(path, upper(column_name)) AS target_path, first(cell ORDER BY place) AS cell
FROM {_UNPIVOTED_CELLS}
LEFT JOIN (
    SELECT upper(trim(source_header)) AS source, max(row_id) AS place, arg_max(target_path, row_id) AS path
    FROM column_mappings GROUP BY source
) ON source = upper(trim(column_name))
GROUP BY ALL
"""

STAGED_NOTICES = f"""
SELECT source_file, source_row, pub_year, publication_id, tender_key, buyer_name, tender_title, tender_description,
    lot_id, supplier_id, supplier_name, subcontract_amount, coalesce(filled, 0)::INTEGER AS filled_cells
FROM {ENRICHED_NOTICES}
LEFT JOIN (SELECT source_file, source_row, count(*) AS filled FROM ({RENAMED_CELLS}) GROUP BY ALL)
    USING (source_file, source_row)
"""

NOTICE_YEARS = f"""
SELECT pub_year, count(*) AS row_count, count(DISTINCT publication_id) AS publications,
    count(DISTINCT tender_key) AS tenders, count(DISTINCT source_file) AS workbooks,
    min(published) AS first_date, max(published) AS last_date
FROM {ENRICHED_NOTICES}
GROUP BY pub_year
"""

FIELD_COVERAGE = f"""
SELECT pub_year, target_path, count(*) AS row_count, count(cell) AS filled_rows,
    count(DISTINCT cell) AS distinct_values, count(cell) / count(*) AS coverage
FROM (
    SELECT source_file, source_row, pub_year,
        unnest((SELECT list(DISTINCT target_path) FROM column_mappings)) AS target_path
    FROM {ENRICHED_NOTICES}
)
LEFT JOIN ({RENAMED_CELLS}) USING (source_file, source_row, target_path)
GROUP BY pub_year, target_path
"""

RELEASE_PERIODS = f"""
SELECT source_file, source_row, {", ".join(f"{format_timestamp(name)} AS {name}" for name in DATE_COLUMNS)},
    CASE WHEN regexp_full_match(units, '[+-]?[0-9]+')
        THEN try_cast(try_cast(units AS HUGEINT) * unit_days AS BIGINT) END AS duration_days
FROM (
    SELECT *, CASE WHEN contains(value_period, 'Maande') THEN 30 ELSE 365 END AS unit_days,
        CASE unit_days WHEN 30 THEN ' Maande' ELSE ' Jaren' END AS word,
        CASE WHEN contains(value_period, word) THEN trim(split_part(value_period, word, 1), ' ') END AS units
    FROM notices
)
"""

TENDER_CODES = f"""
SELECT source_file, source_row, main_category, {recode("award_criterion", vocabulary.AWARD_CRITERIA)} AS award_criteria,
    procurement_method, {recode("reserved_for", vocabulary.RESERVATIONS)} AS reserved_participation,
    {parse_yes_no("has_fees")} AS has_fees, {parse_yes_no("is_digital")} AS is_digital, {parse_yes_no("e_auction")} AS e_auction,
    {parse_yes_no("estimate_has_tax")} AS estimate_has_tax, CASE gpa WHEN 'Ja' THEN 'GPA' END AS covered_by,
    CASE nature WHEN '{vocabulary.FRAMEWORK_AGREEMENT}' THEN true END AS has_framework,
    CASE nature WHEN '{vocabulary.DYNAMIC_PURCHASING}' THEN true END AS has_dynamic_purchasing,
    CASE opening_attendance WHEN 'Nee' THEN '{vocabulary.OPENING_CLOSED}' ELSE '{vocabulary.OPENING_PUBLIC}' END
        AS opening_description
FROM {ENRICHED_NOTICES}
"""

RELEASE_PARTIES = f"""
WITH slots AS (
    SELECT source_file, source_row, 0 AS slot, 0 AS target, buyer_id AS party_id, buyer_name AS party_name,
        'buyer' AS party_roles, NULL AS party_scale, buyer_street AS street, buyer_city AS city,
        buyer_postcode AS postcode, buyer_country AS country, buyer_url AS url
    FROM notices
    UNION ALL
    SELECT source_file, source_row, 1, CASE WHEN supplier_key = buyer_id THEN 0 ELSE 1 END, supplier_key,
        supplier_name, CASE WHEN supplier_name IS NOT NULL THEN 'supplier' END,
        CASE supplier_sme WHEN 'Ja' THEN 'sme' END, supplier_street, supplier_city, supplier_postcode,
        supplier_country, supplier_url
    FROM {ENRICHED_NOTICES}
)
SELECT source_file, source_row, target AS slot, min(party_id) AS party_id,
    arg_max(party_name, slots.slot) AS party_name,
    CASE count(*) WHEN 2 THEN 'buyer;supplier' ELSE min(party_roles) END AS party_roles,
    min(party_scale) AS party_scale, arg_max(street, slots.slot) AS street, arg_max(city, slots.slot) AS city,
    arg_max(postcode, slots.slot) AS postcode, arg_max(country, slots.slot) AS country, arg_max(url, slots.slot) AS url
FROM slots
WHERE coalesce(party_id, party_roles, party_scale, street, city, postcode, country, url) IS NOT NULL
GROUP BY source_file, source_row, target
"""

BUYER_CLASSIFICATIONS = """
SELECT source_file, source_row, '1' AS classification_id, 'TED_CA_TYPE' AS scheme, buyer_type AS description, buyer_id
FROM notices WHERE buyer_type IS NOT NULL
UNION ALL
SELECT source_file, source_row, '2', 'COFOG', buyer_activity, buyer_id FROM notices WHERE buyer_activity IS NOT NULL
"""

_PERCENTAGE = plain_number(
    "trim(split_part(facts.subcontract_amount, '%', 1), ' ')", "DOUBLE"
)

RELEASE_AWARDS = f"""
SELECT * FROM (
    SELECT source_file, source_row, {AWARD_ID} AS award_id, supplier_key, supplier_name, lot_id AS related_lot,
        {format_timestamp("award_date")} AS award_date, {plain_number("award_amount")} AS award_amount, award_currency,
        award_tax, {parse_yes_no("award_has_tax")} AS award_has_tax, {parse_yes_no("has_subcontracting")} AS has_subcontracting,
        {plain_number("subcontract_amount")} AS subcontract_amount, subcontract_currency, subcontract_description,
        CASE WHEN contains(facts.subcontract_amount, '%') THEN {_PERCENTAGE} / 100 END AS min_percentage,
        min_percentage AS max_percentage
    FROM {ENRICHED_NOTICES} AS facts
)
WHERE coalesce(award_id, related_lot, award_date, award_currency, award_tax) IS NOT NULL
    OR coalesce(subcontract_currency, subcontract_description) IS NOT NULL
    OR coalesce(award_amount, subcontract_amount, min_percentage) IS NOT NULL
    OR coalesce(award_has_tax, has_subcontracting) IS NOT NULL
"""

BID_STATISTICS = f"""
SELECT source_file, source_row, number || coalesce('-' || lot, '') AS statistic_id, measure,
    {plain_number("cell")} AS statistic_value, currency, lot AS related_lot
FROM (
    SELECT source_file, source_row, '1' AS number, 'lowestValidBidValue' AS measure, lowest_bid AS cell,
        lowest_bid_currency AS currency, NULL AS lot
    FROM notices
    UNION ALL
    SELECT source_file, source_row, '2', 'highestValidBidValue', highest_bid, highest_bid_currency, NULL FROM notices
    UNION ALL
    SELECT source_file, source_row, '3', 'requests', bid_count, NULL, lot_id FROM notices
    UNION ALL
    SELECT source_file, source_row, '4', 'electronicBids', e_bid_count, NULL, lot_id FROM notices
)
WHERE cell IS NOT NULL
"""


def _struct_sql(**fields: str) -> str:
    any_not_null = " OR ".join(f"{value} IS NOT NULL" for value in fields.values())
    members = ", ".join(f"'{name}': {value}" for name, value in fields.items())
    return f"(CASE WHEN {any_not_null} THEN {{{members}}} END)"


def _array_sql(*elements: str) -> str:
    return f"nullif([element FOR element IN [{', '.join(elements)}] IF element IS NOT NULL], [])"


_ESTIMATE = _struct_sql(
    amount=plain_number("estimate_amount"),
    currency="estimate_currency",
    tax="estimate_tax",
    hasTax=parse_yes_no("estimate_has_tax"),
)
_ADDITIONAL_CLASSIFICATIONS = _array_sql(
    *[_struct_sql(id=f"cpv{n}_code", description=f"cpv{n}_description") for n in (1, 2)]
)

NESTED_BRANCHES = f"""
SELECT source_file, source_row, {_struct_sql(id="buyer_id", name="buyer_name")} AS buyer,
    CASE WHEN source_system IS NOT NULL THEN [{{'id': '1', 'name': source_system}}] END AS sources,
    {_ESTIMATE} AS tender_value,
    {_struct_sql(scheme="cpv_scheme", id="cpv_code", description="cpv_description")} AS classification,
    {_ADDITIONAL_CLASSIFICATIONS} AS additional_classifications,
    {_array_sql(_struct_sql(id="lot_id", title="lot_title"))} AS lots,
    [{{'id': '1', 'documentType': 'tenderNotice', 'url': notice_url}}] AS documents,
    [{{'id': '1', 'region': delivery_region}}] AS delivery_addresses,
    string_split(tags, ';') AS tags
FROM (SELECT *, CASE WHEN cpv_description IS NOT NULL THEN 'CPV' END AS cpv_scheme FROM {ENRICHED_NOTICES})
"""

_EXPORT_ORDER = "source_file, source_row"

PUBLICATION_DOCUMENTS = f"""
WITH facts AS {ENRICHED_NOTICES},
lots AS (
    SELECT publication_id, lot_id AS id, {first_non_null("lot_title", _EXPORT_ORDER)} AS title
    FROM facts WHERE lot_id IS NOT NULL GROUP BY ALL
),
suppliers AS (
    SELECT publication_id, supplier_key AS id, {first_non_null("supplier_name", _EXPORT_ORDER)} AS name,
        list_sort(list_distinct(list(lot_id))) AS lots
    FROM facts WHERE supplier_key IS NOT NULL GROUP BY ALL
)
SELECT publication_id, count(*) AS row_count, {first_non_null("tender_title", _EXPORT_ORDER)} AS tender_title,
    {first_non_null("buyer_name", _EXPORT_ORDER)} AS buyer_name,
    (SELECT coalesce(list({{'id': id, 'title': title}} ORDER BY id), [])
        FROM lots WHERE lots.publication_id = facts.publication_id) AS lots,
    (SELECT coalesce(list({{'id': id, 'name': name, 'relatedLots': suppliers.lots}} ORDER BY id), [])
        FROM suppliers WHERE suppliers.publication_id = facts.publication_id) AS suppliers
FROM facts
WHERE publication_id IS NOT NULL
GROUP BY publication_id
"""
