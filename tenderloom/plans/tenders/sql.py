"""DuckDB SQL reference queries that the tests compare the tender reports against."""

from tenderloom.plans.notices.sql import LATEST_NOTICE_ROWS, ENRICHED_NOTICES
from tenderloom.plans.sql import day_first_date, first_non_null, plain_number


def current(expr: str) -> str:
    """Return a SQL aggregate for the most recently published non-null value of ``expr``."""
    return first_non_null(
        expr, "published DESC NULLS LAST, source_file DESC, source_row DESC"
    )


TENDER_RECORDS = f"""
SELECT ocid, count(*) AS releases, min(published) AS first_published, max(published) AS last_published,
    {current("tender_title")} AS tender_title, {current("buyer_id")} AS buyer_id, {current("buyer_name")} AS buyer_name,
    {current("procurement_method")} AS procurement_method, {current("main_category")} AS main_category,
    {current(day_first_date("tender_end"))} AS tender_end,
    {current(plain_number("estimate_amount"))} AS estimate_amount,
    count(DISTINCT lot_id) AS lots, count(DISTINCT supplier_key) AS suppliers
FROM {ENRICHED_NOTICES}
WHERE ocid IS NOT NULL
GROUP BY ocid
"""

TENDER_VERSIONS = f"""
WITH stated AS (
    SELECT ocid, publication_id, published,
        row_number() OVER (ORDER BY published NULLS FIRST, source_file, source_row) AS place, tender_title,
        {day_first_date("tender_end")}::VARCHAR AS tender_end,
        {plain_number("estimate_amount")}::VARCHAR AS estimate_amount
    FROM {ENRICHED_NOTICES} WHERE ocid IS NOT NULL
),
changes AS (
    SELECT * FROM stated UNPIVOT (field_value FOR field_name IN (tender_title, tender_end, estimate_amount))
    QUALIFY field_value IS DISTINCT FROM lag(field_value) OVER (PARTITION BY ocid, field_name ORDER BY place)
)
SELECT ocid, field_name, (row_number() OVER history)::INTEGER AS version_nr, field_value, publication_id,
    published AS valid_from, lead(published) OVER history AS valid_to, lead(place) OVER history IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY ocid, field_name ORDER BY place)
"""

LEAD_TIMES = f"""
SELECT year(called)::INTEGER AS call_year, procurement_method, count(*) AS tenders, avg(awarded - called) AS mean_days,
    list_sort(list(awarded - called))[(count(*) + 1) // 2]::INTEGER AS median_days,
    list_sort(list(awarded - called))[(count(*) * 9 + 9) // 10]::INTEGER AS p90_days
FROM (
    SELECT min(published) FILTER (notice_type = 'call') AS called, min({day_first_date("award_date")}) AS awarded,
        {current("procurement_method")} AS procurement_method
    FROM {ENRICHED_NOTICES} WHERE ocid IS NOT NULL GROUP BY ocid
)
WHERE awarded >= called
GROUP BY call_year, procurement_method
"""

_AWARDS = f"""(
    SELECT *, CASE WHEN {plain_number("award_amount")} > 0 THEN {plain_number("award_amount")} END AS amount
    FROM {LATEST_NOTICE_ROWS} WHERE supplier_key IS NOT NULL
)"""

BUYER_AWARDS = f"""
SELECT pub_year, buyer_id, award_currency, sum(won)::BIGINT AS awards, count(*) AS suppliers,
    sum(small)::BIGINT AS sme_awards, sum(valued)::BIGINT AS valued_awards, sum(total)::DECIMAL(28, 2) AS total_amount,
    max(share) AS top_share, sum(share * share) AS concentration
FROM (
    SELECT pub_year, buyer_id, award_currency, count(*) AS won, count(*) FILTER (supplier_sme = 'Ja') AS small,
        count(amount) AS valued, sum(amount) AS total,
        sum(amount) / sum(sum(amount)) OVER (PARTITION BY pub_year, buyer_id, award_currency) AS share
    FROM {_AWARDS} GROUP BY pub_year, buyer_id, award_currency, supplier_key
)
GROUP BY ALL
"""

TOP_SUPPLIERS_BY_SECTOR = f"""
SELECT pub_year, sector,
    (row_number() OVER (PARTITION BY pub_year, sector ORDER BY total_amount DESC, supplier_key))::INTEGER
        AS supplier_rank,
    supplier_key, awards, total_amount,
    total_amount / sum(total_amount) OVER (PARTITION BY pub_year, sector) AS sector_share
FROM (
    SELECT pub_year, cpv_code[:2] AS sector, supplier_key, count(*) AS awards,
        sum(amount)::DECIMAL(28, 2) AS total_amount
    FROM {_AWARDS}
    WHERE award_currency = 'EUR' AND pub_year IS NOT NULL AND cpv_code IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY supplier_rank <= 10
"""

CONTESTS = f"""(
    SELECT *, try_cast(bid_count AS INTEGER) AS bids FROM {ENRICHED_NOTICES}
    WHERE publication_id IS NOT NULL AND regexp_full_match(bid_count, '[0-9]{{1,9}}') AND bids > 0
    QUALIFY row_number() OVER (PARTITION BY publication_id, lot_id ORDER BY source_file DESC, source_row DESC) = 1
)"""

SINGLE_BID_RATES = f"""
SELECT pub_year, procurement_method, main_category, count(*) AS contests,
    count(*) FILTER (bids = 1) AS single_bid_contests, avg((bids = 1)::INTEGER) AS single_bid_rate,
    avg(bids) AS mean_bids
FROM {CONTESTS}
GROUP BY ALL
"""

EXACT_DISTINCT_FIRMS = f"""
SELECT cpv_code[:2] AS sector, pub_year, count(*) AS award_rows, count(DISTINCT supplier_key) AS suppliers,
    count(DISTINCT buyer_id) AS buyers
FROM {ENRICHED_NOTICES}
WHERE supplier_key IS NOT NULL AND cpv_code IS NOT NULL AND pub_year IS NOT NULL
GROUP BY GROUPING SETS ((sector, pub_year), (sector))
"""

_CONNECTED_COMPONENTS_CTE = """
reachable(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT node, b FROM reachable JOIN (SELECT a, b FROM links UNION SELECT b, a FROM links) ON a = other
),
grouped AS (SELECT node, min(other) AS smallest, count(*) AS size FROM reachable GROUP BY node)
"""

NOTICE_GROUPS = f"""
WITH RECURSIVE nodes AS (SELECT DISTINCT publication_id AS node FROM notices WHERE publication_id IS NOT NULL),
links AS (
    SELECT publication_id AS a, trim(cited, ' ') AS b
    FROM (SELECT publication_id, unnest(string_split(related_notices, ',')) AS cited FROM notices)
    WHERE a IS NOT NULL AND b <> '' AND b IN (SELECT node FROM nodes)
),
{_CONNECTED_COMPONENTS_CTE}
SELECT node AS publication_id, smallest AS group_id, size AS group_size, group_tenders
FROM grouped
JOIN (
    SELECT smallest, count(DISTINCT coalesce(tender_ref, tender_ref_2)) AS group_tenders
    FROM grouped JOIN notices ON publication_id = node GROUP BY smallest
) USING (smallest)
"""

_CLEAN_NAME = (
    "nullif(lower(regexp_replace(supplier_name, '[^A-Za-z0-9]', '', 'g')), '')"
)

SUPPLIER_IDENTITIES = f"""
WITH RECURSIVE aliases AS (SELECT 'id:' || supplier_id AS a, 'name:' || {_CLEAN_NAME} AS b FROM notices),
nodes AS (
    SELECT node, count(*) AS notice_rows FROM (SELECT unnest([a, b]) AS node FROM aliases)
    WHERE node IS NOT NULL GROUP BY node
),
links AS (SELECT * FROM aliases WHERE a IS NOT NULL AND b IS NOT NULL),
{_CONNECTED_COMPONENTS_CTE}
SELECT node AS supplier_alias, smallest AS identity_id, size AS identity_size, notice_rows
FROM grouped JOIN nodes USING (node)
"""

SUPPLIER_MATCHES = f"""
WITH named AS (SELECT DISTINCT {_CLEAN_NAME} AS clean_name, supplier_id FROM notices WHERE length(clean_name) >= 8)
SELECT unknown.clean_name, known.supplier_id,
    min(levenshtein(unknown.clean_name, known.clean_name))::INTEGER AS distance
FROM named unknown JOIN named known ON levenshtein(unknown.clean_name, known.clean_name) <= 2
WHERE unknown.supplier_id IS NULL AND known.supplier_id IS NOT NULL
GROUP BY ALL
"""
