"""DuckDB SQL reference implementations of the spending reports, used for expected results in tests."""

from tenderloom.plans.feeds.sql import EARLIEST_QUOTES
from tenderloom.plans.sql import (
    first_non_blank_by_row,
    iso_date,
    lookup_value,
    plain_number,
)

_AGREEMENT_CEILINGS = f"""(
    SELECT purchasing_doc AS agreement, max({plain_number("original_amount")}) AS ceiling_amount
    FROM contracts WHERE purchasing_doc <> '' GROUP BY agreement
)"""
_DISTINCT_PAYMENTS = "(SELECT DISTINCT * FROM payments)"


def _sum_subquery(amount_col: str, from_clause: str) -> str:
    return f"(SELECT coalesce(sum({amount_col}), 0) FROM {from_clause})::DECIMAL(28, 2)"


CONTRACT_UTILISATION = f"""
SELECT *, CASE WHEN ceiling_amount > 0 THEN ordered_total / ceiling_amount END AS utilisation,
    ordered_total > ceiling_amount OR paid_total > ceiling_amount AS overdrawn
FROM (
    SELECT *, {_sum_subquery("gross_value", "po_lines WHERE outline_agreement = agreement")} AS ordered_total,
        {_sum_subquery("invoiced_value", "po_lines WHERE outline_agreement = agreement")} AS invoiced_total,
        {_sum_subquery("amount", "(SELECT DISTINCT * FROM task_orders) WHERE contract_number = agreement")} AS task_total,
        {_sum_subquery("amount_paid", f"{_DISTINCT_PAYMENTS} WHERE contract_number = agreement AND vendor_type = 'Prime'")}
            AS paid_total
    FROM {_AGREEMENT_CEILINGS}
)
"""

AGREEMENT_DRAWDOWN = f"""
SELECT row_id, outline_agreement, purchasing_doc, created_on, gross_value,
    (sum(coalesce(gross_value, 0)) OVER so_far)::DECIMAL(28, 2) AS drawn_total,
    (ceiling_amount - drawn_total)::DECIMAL(28, 2) AS balance, balance < 0 AS over_ceiling
FROM po_lines LEFT JOIN {_AGREEMENT_CEILINGS} ON agreement = outline_agreement
WHERE outline_agreement <> ''
WINDOW so_far AS (PARTITION BY outline_agreement ORDER BY created_on NULLS LAST, row_id)
"""

UNCOVERED_CALL_OFFS = """
SELECT line.row_id, outline_agreement, line.purchasing_doc, created_on, gross_value,
    CASE
        WHEN count(period.row_id) = 0 THEN 'no_contract'
        WHEN count(*) FILTER (created_on < valid_from) = count(*) THEN 'early'
        WHEN count(*) FILTER (created_on > valid_to) = count(*) THEN 'expired'
        ELSE 'gap'
    END AS reason,
    min(greatest(valid_from - created_on, created_on - valid_to))::INTEGER AS days_outside
FROM po_lines line
LEFT JOIN contracts period ON period.purchasing_doc = outline_agreement AND coalesce(valid_from <= valid_to, true)
WHERE outline_agreement <> '' AND created_on IS NOT NULL
GROUP BY ALL
HAVING count(period.row_id) = count(*) FILTER (created_on < valid_from OR created_on > valid_to)
"""

CERTIFICATION_SHARES = f"""
SELECT paid_year, kind AS certification_code, {lookup_value("certification", "kind")} AS certification_title,
    payment_count, firms, paid_total,
    paid_total / nullif(sum(paid_total) OVER (PARTITION BY paid_year), 0) AS year_share
FROM (
    SELECT year({iso_date("date_paid")})::INTEGER AS paid_year, nullif(certification_code, '') AS kind,
        count(*) AS payment_count, count(DISTINCT nullif(payee_id, '')) AS firms,
        coalesce(sum(amount_paid), 0)::DECIMAL(28, 2) AS paid_total
    FROM {_DISTINCT_PAYMENTS} WHERE vendor_type = 'Subcontractor' GROUP BY ALL
)
"""

SUBCONTRACT_TIERS = f"""
WITH RECURSIVE paid AS (SELECT * FROM {_DISTINCT_PAYMENTS} WHERE contract_number <> '' AND payee_id <> ''),
reached(contract_number, payee_id, tier, prime_id) USING KEY (contract_number, payee_id) AS (
    SELECT DISTINCT contract_number, payee_id, 0, payee_id FROM paid WHERE vendor_type = 'Prime'
    UNION ALL
    SELECT paid.contract_number, paid.payee_id, min(hirer.tier) + 1, min(hirer.prime_id)
    FROM reached AS hirer
    JOIN paid ON paid.contract_number = hirer.contract_number AND paid.hired_by = hirer.payee_id
    ANTI JOIN recurring.reached AS seen ON seen.contract_number = paid.contract_number AND seen.payee_id = paid.payee_id
    GROUP BY ALL
)
SELECT contract_number, payee_id, tier, prime_id, coalesce(sum(amount_paid), 0)::DECIMAL(28, 2) AS paid_total
FROM paid LEFT JOIN reached USING (contract_number, payee_id)
GROUP BY ALL
"""

QUOTE_OUTCOMES = f"""
SELECT req_nbr, vendor_id, tenderers, list_min(prices) AS lowest_amount, list_max(prices) AS highest_amount,
    chosen_amount, CASE WHEN chosen_amount IS NOT NULL THEN list_position(list_sort(prices), chosen_amount) END
        AS chosen_rank,
    (chosen_amount - lowest_amount)::DECIMAL(18, 2) AS premium
FROM (
    SELECT req_nbr, vendor_id, count(tenderer_key) AS tenderers,
        list(estimate_amount) FILTER (estimate_amount > 0) AS prices,
        min(estimate_amount) FILTER (estimate_amount > 0 AND tenderer_key = vendor_id) AS chosen_amount
    FROM (SELECT req_nbr, {first_non_blank_by_row("vendor_id")} AS vendor_id FROM requisitions WHERE req_nbr <> '' GROUP BY req_nbr)
    LEFT JOIN (SELECT * FROM ({EARLIEST_QUOTES}) WHERE tenderer_key <> '') USING (req_nbr)
    GROUP BY ALL
)
"""

CO_BIDDING_PAIRS = """
WITH bids AS (
    SELECT *, count(*) OVER (PARTITION BY firm) AS quoted
    FROM (SELECT DISTINCT req_nbr, trim(tenderer_id, ' ') AS firm FROM quotes WHERE req_nbr <> '' AND firm <> '')
)
SELECT a.firm AS firm_a, b.firm AS firm_b, count(*) AS shared, a.quoted AS requisitions_a, b.quoted AS requisitions_b,
    count(*) / (a.quoted + b.quoted - count(*)) AS overlap
FROM bids a JOIN bids b ON a.req_nbr = b.req_nbr AND a.firm < b.firm
GROUP BY a.firm, b.firm, a.quoted, b.quoted
HAVING count(*) >= 3
"""
