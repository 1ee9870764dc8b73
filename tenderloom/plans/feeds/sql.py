"""DuckDB reference queries that give the expected results of the feed jobs in tests."""

from tenderloom.plans.sql import (
    first_non_null,
    first_non_empty,
    first_non_blank_by_row,
    lookup_value,
)

_SUBMISSION_METHOD_EXPR = """CASE WHEN procurement_method IN ('open', 'selective') THEN 'electronicSubmission'
    WHEN procurement_method IN ('direct', 'limited') THEN 'written' ELSE '' END"""

_LABELLED_REQUISITIONS = f"""(
    SELECT *, {first_non_empty("category", "type_code", "po_type_code")} AS main_category,
        {first_non_empty("type_code", "po_type_code")} AS award_criteria, {_SUBMISSION_METHOD_EXPR} AS submission_method
    FROM requisitions
)"""

_REQUISITIONS = f"""(
    SELECT labelled.*, bureau.title AS bureau_name
    FROM {_LABELLED_REQUISITIONS} AS labelled
    LEFT JOIN lookups bureau ON bureau.list_name = 'bureau' AND bureau.code = bureau_abbr
)"""

_ORDER_LINES = """(
    SELECT po_lines.*, unit_code, unit_name, unit_scheme, material.description AS material_description
    FROM po_lines
    LEFT JOIN (
        SELECT order_unit, code AS unit_code, title AS unit_name, ref_code AS unit_scheme
        FROM lookups JOIN (VALUES ('M4', 'USD'), ('NAR', 'EA')) AS units(code, order_unit) USING (code)
        WHERE list_name = 'unit'
    ) USING (order_unit)
    LEFT JOIN lookups material ON material.list_name = 'material_group' AND material.code = material_group
)"""

_HEADER_COLUMNS = """req_nbr, contract_key, title, status, main_category, award_criteria, r.procurement_method,
    submission_method, bureau_abbr, bureau_name, prequal_code, prequal_value_1::VARCHAR AS prequal_value_1,
    prequal_value_2::VARCHAR AS prequal_value_2, po_date, r.vendor_id"""

ORDER_TOTALS = """
SELECT purchasing_doc, count(*) AS line_rows, sum(gross_value)::DECIMAL(28, 2) AS order_total,
    min(created_on) AS first_created, max(delivery_date) AS last_delivery
FROM po_lines WHERE purchasing_doc IS NOT NULL GROUP BY purchasing_doc
"""

AGREEMENT_ORDER_SPANS = """
SELECT outline_agreement, purchasing_doc, min(created_on) AS first_created, max(delivery_date) AS last_delivery
FROM po_lines WHERE outline_agreement <> '' AND purchasing_doc IS NOT NULL GROUP BY ALL
"""

REQUISITION_ORDER_TOTALS = f"""
SELECT contract_key, count(*) AS requisition_rows, coalesce(min(line_rows), 0) AS line_rows,
    min(first_created) AS first_created, min(last_delivery) AS last_delivery, min(order_total) AS true_total,
    sum(order_total)::DECIMAL(28, 2) AS feed_total
FROM requisitions LEFT JOIN ({ORDER_TOTALS}) ON purchasing_doc = contract_key
WHERE feed = 'limited'
GROUP BY contract_key
"""

EARLIEST_QUOTES = """
SELECT DISTINCT ON (req_nbr, tenderer_key)
    req_nbr, trim(tenderer_id, ' ') AS tenderer_key, tenderer_id, quote_number, entry_date, estimate_amount, vendor_name
FROM quotes
ORDER BY entry_date NULLS FIRST, quote_number NULLS FIRST, tenderer_id NULLS FIRST, estimate_amount NULLS FIRST,
    vendor_name NULLS FIRST
"""

DIRECT_FEED = f"""
SELECT DISTINCT purchasing_doc, item, outline_agreement, vendor_id, vendor_name,
    coalesce(purchasing_group, '') AS main_category, procurement_method, {_SUBMISSION_METHOD_EXPR} AS submission_method,
    order_total, first_created, last_delivery, created_on, delivery_date, quantity, invoiced_value, short_text,
    business_area, area.title AS bureau_name, unit_code, unit_name, unit_scheme, material_group, material_description,
    payee_tag AS payer_tag, payee_tag
FROM {_ORDER_LINES}
ANTI JOIN requisitions ON contract_key = purchasing_doc
LEFT JOIN ({ORDER_TOTALS}) USING (purchasing_doc)
LEFT JOIN lookups area ON area.list_name = 'business_area' AND area.code = business_area
"""

UNDEFINED_FEED = f"SELECT DISTINCT {_HEADER_COLUMNS}, vendor_name FROM {_REQUISITIONS} AS r WHERE feed = 'undefined'"

LIMITED_FEED = f"""
SELECT DISTINCT {_HEADER_COLUMNS}, purchasing_doc, item, line.vendor_id AS line_vendor_id, order_total, first_created,
    last_delivery, created_on, delivery_date, quantity, invoiced_value, short_text, unit_code, unit_name,
    material_group, material_description, outline_agreement
FROM {_REQUISITIONS} AS r
LEFT JOIN {_ORDER_LINES} AS line ON purchasing_doc = contract_key
LEFT JOIN (
    SELECT purchasing_doc, sum(gross_value)::DECIMAL(28, 2) AS order_total, min(created_on) AS first_created,
        max(delivery_date) AS last_delivery
    FROM requisitions JOIN po_lines ON purchasing_doc = contract_key WHERE feed = 'limited' GROUP BY purchasing_doc
) USING (purchasing_doc)
WHERE feed = 'limited'
"""

EXPORT_POSITIONS = f"""
SELECT req_nbr, min(place) AS first_position, max(place) AS last_position, count(*) AS row_count
FROM (SELECT req_nbr, row_number() OVER (ORDER BY req_nbr NULLS FIRST) AS place FROM ({LIMITED_FEED}))
GROUP BY req_nbr
"""

CHILD_LIST_STATS = f"""
SELECT row_id, req_nbr, contract_key,
    (SELECT count(*) FROM contracts WHERE purchasing_doc = contract_key) AS contract_rows,
    (SELECT count(*) FROM payments WHERE contract_number = contract_key) AS payment_rows,
    (SELECT count(*) FROM task_orders WHERE contract_number = contract_key) AS task_rows,
    (SELECT count(*) FROM po_lines WHERE outline_agreement = contract_key) AS line_rows,
    (SELECT count(*) FROM ({EARLIEST_QUOTES}) AS q WHERE q.req_nbr = r.req_nbr) AS quote_rows,
    (SELECT sum(amount_paid) FROM payments WHERE contract_number = contract_key)::DECIMAL(28, 2) AS paid_total,
    (SELECT sum(t.amount) FROM task_orders t WHERE contract_number = contract_key)::DECIMAL(28, 2) AS task_total,
    (SELECT sum(gross_value) FROM po_lines WHERE outline_agreement = contract_key)::DECIMAL(28, 2) AS line_total
FROM requisitions r
WHERE feed = 'outline'
"""

FANOUT_PROFILE = f"""
SELECT *,
    list_max([band FOR band IN [0, 100000, 200000, 250000, 500000, 1000000, 15000000, 100000000]
        IF band <= flat_rows])::BIGINT AS band_floor,
    flat_rows >= 1000000 AS excluded
FROM (
    SELECT req_nbr, count(*) AS requisition_rows, sum(c.contract_rows)::BIGINT AS contract_rows,
        sum(c.payment_rows)::BIGINT AS payment_rows, sum(c.task_rows)::BIGINT AS task_rows,
        sum(c.line_rows)::BIGINT AS line_rows, sum(c.quote_rows)::BIGINT AS quote_rows,
        sum(greatest(c.contract_rows, 1)::HUGEINT * greatest(c.payment_rows, 1) * greatest(c.task_rows, 1)
            * greatest(c.line_rows, 1) * greatest(c.quote_rows, 1))::DECIMAL(38, 0) AS flat_rows
    FROM ({CHILD_LIST_STATS}) AS c
    WHERE req_nbr IS NOT NULL
    GROUP BY req_nbr
)
"""

OUTLINE_FEED = f"""
WITH kept AS MATERIALIZED (
    SELECT * FROM {_REQUISITIONS}
    WHERE feed = 'outline' AND req_nbr IN (SELECT req_nbr FROM ({FANOUT_PROFILE}) WHERE NOT excluded)
),
call_offs AS (
    SELECT *, CASE WHEN purchasing_doc IS NOT NULL THEN min(created_on) OVER same_order END AS first_created,
        CASE WHEN purchasing_doc IS NOT NULL THEN max(delivery_date) OVER same_order END AS last_delivery
    FROM {_ORDER_LINES}
    WINDOW same_order AS (PARTITION BY outline_agreement, purchasing_doc)
)
SELECT req_nbr, contract_key, kept.title,
    if(least(po_date, valid_from) < DATE '2025-01-01', 'complete', kept.status) AS tender_status,
    main_category, award_criteria, submission_method, bureau_name, method.description AS method_details,
    contracts.item AS contract_item, valid_from, valid_to, milestone_codes,
    {first_non_empty("kept.amount", "original_amount")} AS contract_amount,
    observation_id || date_paid AS observation_key, amount_paid,
    if(vendor_type = 'Subcontractor', payments.subcontractor_tag, '') AS payment_tag,
    certification.title AS certification_title, call_offs.purchasing_doc AS order_doc, call_offs.item AS order_item,
    quantity, first_created, last_delivery, unit_code, material_description, task_number,
    if(prime_or_sub = 'Sub', task_orders.subcontractor_tag, '') AS task_tag, tenderer_id, quote_number, estimate_amount
FROM kept
LEFT JOIN ({EARLIEST_QUOTES}) USING (req_nbr)
LEFT JOIN contracts ON contracts.purchasing_doc = contract_key
LEFT JOIN payments ON payments.contract_number = contract_key
LEFT JOIN task_orders ON task_orders.contract_number = contract_key
LEFT JOIN call_offs ON outline_agreement = contract_key
LEFT JOIN lookups method ON method.list_name = 'method' AND method.code = po_type_code
LEFT JOIN lookups certification ON certification.list_name = 'certification' AND certification.code = certification_code
"""


def _recoded(label_expr: str, field_path: str, passthrough: bool = False) -> str:
    code_expr = lookup_value(
        f"/tender/{field_path}",
        f"nullif({label_expr}, '')",
        condition="entry.title <> ''",
    )
    return (
        f"coalesce({code_expr}, nullif({label_expr}, ''))" if passthrough else code_expr
    )


_METHOD_AND_CATEGORY = f"""{_recoded("raw.procurement_method", "procurementMethod", True)} AS procurement_method,
    {_recoded("raw.main_category", "mainProcurementCategory")} AS main_category"""
_RECODED_COLUMNS = f"""{_recoded("raw.status", "status", True)} AS tender_status, {_METHOD_AND_CATEGORY},
    {_recoded("raw.award_criteria", "awardCriteria")} AS award_criteria"""

RECODED_REQUISITIONS = (
    f"SELECT row_id, req_nbr, {_RECODED_COLUMNS} FROM {_LABELLED_REQUISITIONS} AS raw"
)

MILESTONES = rf"""
SELECT row_id, milestone_nr::INTEGER AS milestone_nr, purchasing_doc, item, code,
    {lookup_value("milestone", "written.code")} AS title,
    {lookup_value("milestone", "written.code", "description")} AS description
FROM (
    SELECT *, unnest(codes) AS code, generate_subscripts(codes, 1) AS milestone_nr
    FROM (SELECT *, [c FOR c IN regexp_split_to_array(milestone_codes, '[ \t\r\n]') IF c <> ''] AS codes FROM contracts)
) AS written
"""

_OUTLINE_REQUISITIONS = (
    "(SELECT * FROM requisitions WHERE feed = 'outline' AND req_nbr <> '')"
)

PROCESS_PARTIES = f"""
WITH on_contracts(contract_key, firm, role) AS (
    SELECT purchasing_doc, vendor_id, 'supplier' FROM contracts
    UNION SELECT contract_number, payee_id, 'payee' FROM payments
    UNION SELECT contract_number, payee_id, 'subcontractor' FROM payments
        WHERE vendor_type = 'Subcontractor' AND subcontractor_tag <> ''
    UNION SELECT contract_number, contractor_id, 'subcontractor' FROM task_orders
        WHERE prime_or_sub = 'Sub' AND subcontractor_tag <> ''
)
SELECT req_nbr, trim(firm, ' ') AS party_id, string_agg(DISTINCT role, ';' ORDER BY role) AS party_roles
FROM (
    SELECT req_nbr, firm, role FROM {_OUTLINE_REQUISITIONS} JOIN on_contracts USING (contract_key)
    UNION SELECT req_nbr, vendor_id, 'supplier' FROM {_OUTLINE_REQUISITIONS}
    UNION SELECT req_nbr, tenderer_id, 'tenderer' FROM {_OUTLINE_REQUISITIONS} JOIN quotes USING (req_nbr)
)
WHERE party_id <> ''
GROUP BY ALL
"""


def _processes_sql(feed: str) -> str:
    fields = (
        "title",
        "status",
        "procurement_method",
        "main_category",
        "award_criteria",
        "submission_method",
    )
    agg_exprs = ", ".join(
        f"{first_non_blank_by_row(name)} AS {name}"
        for name in (*fields, "bureau_abbr", "vendor_id")
    )
    return f"""(
        SELECT req_nbr, 'ocds-ptecst-' || req_nbr AS ocid, title, {_RECODED_COLUMNS}, submission_method,
            nullif({lookup_value("bureau", "bureau_abbr")}, '') AS buyer_name, vendor_id AS supplier_id
        FROM (SELECT req_nbr, {agg_exprs} FROM {_LABELLED_REQUISITIONS} WHERE feed = '{feed}' AND req_nbr <> '' GROUP BY req_nbr) AS raw
    )"""


UNDEFINED_RELEASES = f"SELECT * EXCLUDE (req_nbr) FROM {_processes_sql('undefined')}"

DIRECT_RELEASES = f"""
WITH lines AS (
    SELECT * FROM po_lines ANTI JOIN requisitions ON contract_key = purchasing_doc WHERE purchasing_doc <> ''
),
raw AS (
    SELECT purchasing_doc, {first_non_blank_by_row("business_area")} AS buyer_id, {first_non_blank_by_row("vendor_id")} AS supplier_id,
        {first_non_blank_by_row("procurement_method")} AS procurement_method, {first_non_blank_by_row("purchasing_group")} AS main_category
    FROM lines GROUP BY purchasing_doc
),
items AS (
    SELECT purchasing_doc, count(*) AS item_count, sum(quantity)::DECIMAL(28, 2) AS total_quantity
    FROM (
        SELECT purchasing_doc, {first_non_null("quantity", "row_id")} AS quantity
        FROM lines WHERE item <> '' GROUP BY purchasing_doc, item
    )
    GROUP BY purchasing_doc
)
SELECT 'ocds-ptecst-' || purchasing_doc AS ocid, buyer_id, supplier_id, {_METHOD_AND_CATEGORY}, order_total AS amount,
    first_created AS start_date, last_delivery AS end_date, coalesce(item_count, 0) AS item_count, total_quantity
FROM raw JOIN ({ORDER_TOTALS}) USING (purchasing_doc) LEFT JOIN items USING (purchasing_doc)
"""

LIMITED_RELEASES = f"""
SELECT ocid, title, tender_status, procurement_method, main_category, buyer_name, supplier_id,
    count(purchasing_doc) AS contract_count, coalesce(sum(items), 0)::BIGINT AS item_count,
    sum(order_total)::DECIMAL(28, 2) AS amount, min(first_created) AS start_date, max(last_delivery) AS end_date
FROM {_processes_sql("limited")}
LEFT JOIN (
    SELECT req_nbr, purchasing_doc, order_total, first_created, last_delivery, count(DISTINCT nullif(item, '')) AS items
    FROM ({LIMITED_FEED}) WHERE purchasing_doc <> '' GROUP BY ALL
) USING (req_nbr)
GROUP BY ALL
"""


def _child_count_sql(table: str, join_condition: str, *id_exprs: str) -> str:
    ids_present = " AND ".join(f"{id_expr} <> ''" for id_expr in id_exprs)
    return f"""(
        SELECT count(DISTINCT [{", ".join(id_exprs)}]) FROM {_OUTLINE_REQUISITIONS} AS r JOIN {table} AS child ON {join_condition}
        WHERE r.req_nbr = process.req_nbr AND {ids_present}
    )"""


OUTLINE_RELEASES = f"""
SELECT ocid, title, buyer_name,
    if(req_nbr IN (
        SELECT req_nbr FROM {_OUTLINE_REQUISITIONS} LEFT JOIN contracts ON purchasing_doc = contract_key
        WHERE po_date < DATE '2025-01-01' OR valid_from < DATE '2025-01-01'
    ), 'complete', tender_status) AS tender_status,
    {_child_count_sql("contracts", "purchasing_doc = contract_key", "purchasing_doc")} AS contract_count,
    {_child_count_sql(f"({MILESTONES})", "purchasing_doc = contract_key", "purchasing_doc", "code")} AS milestone_count,
    {_child_count_sql("po_lines", "outline_agreement = contract_key", "purchasing_doc")} AS order_count,
    {_child_count_sql("po_lines", "outline_agreement = contract_key", "purchasing_doc", "item")} AS item_count,
    {_child_count_sql("payments", "contract_number = contract_key", "contract_number", "observation_id", "date_paid")}
        AS transaction_count,
    {_child_count_sql("task_orders", "contract_number = contract_key", "contract_number", "task_number")} AS task_count,
    {_child_count_sql("quotes", "child.req_nbr = r.req_nbr", "trim(tenderer_id, ' ')")} AS tenderer_count
FROM {_processes_sql("outline")} AS process
"""

CONTRACT_NUMBERS = """
SELECT contract_number, count(*) FILTER (place = 1) AS requisition_rows, count(*) FILTER (place = 2) AS contract_rows,
    count(*) FILTER (place = 3) AS order_rows, count(*) FILTER (place = 4) AS call_off_rows,
    count(*) FILTER (place = 5) AS payment_rows, count(*) FILTER (place = 6) AS task_rows,
    regexp_full_match(contract_number, '[23].{7}', 's') AS well_formed, NOT bool_or(place IN (2, 3)) AS orphan
FROM (
    SELECT contract_key AS contract_number, 1 AS place FROM requisitions
    UNION ALL SELECT purchasing_doc, 2 FROM contracts
    UNION ALL SELECT purchasing_doc, 3 FROM po_lines
    UNION ALL SELECT outline_agreement, 4 FROM po_lines
    UNION ALL SELECT contract_number, 5 FROM payments
    UNION ALL SELECT contract_number, 6 FROM task_orders
)
WHERE contract_number <> ''
GROUP BY contract_number
"""

LOOKUP_COVERAGE = """
SELECT *, CASE entries WHEN 0 THEN 'unmatched' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS verdict
FROM (
    SELECT list_name, code, count(*) AS source_rows, (
        SELECT count(*) FROM lookups
        WHERE lookups.list_name = used.list_name
            AND lookups.code = if(used.list_name = 'unit', MAP {'USD': 'M4', 'EA': 'NAR'}[used.code], used.code)
    ) AS entries
    FROM (
        SELECT 'bureau' AS list_name, bureau_abbr AS code FROM requisitions
        UNION ALL SELECT 'method', po_type_code FROM requisitions
        UNION ALL SELECT 'prequalification', prequal_code FROM requisitions
        UNION ALL SELECT 'business_area', business_area FROM po_lines
        UNION ALL SELECT 'material_group', material_group FROM po_lines
        UNION ALL SELECT 'unit', order_unit FROM po_lines
        UNION ALL SELECT 'certification', certification_code FROM payments
    ) AS used
    WHERE code <> ''
    GROUP BY list_name, code
)
"""

HOT_CONTRACT_NUMBERS = """
SELECT source_table, contract_number, count(*) AS estimated_rows,
    (sum(count(*)) OVER (PARTITION BY source_table))::BIGINT AS keyed_rows
FROM (
    SELECT 'po_lines' AS source_table, outline_agreement AS contract_number FROM po_lines
    UNION ALL SELECT 'payments', contract_number FROM payments
    UNION ALL SELECT 'task_orders', contract_number FROM task_orders
)
WHERE contract_number <> ''
GROUP BY source_table, contract_number
QUALIFY estimated_rows >= 0.002 * keyed_rows
"""

SOURCE_ROW_OUTCOMES = """
    WITH children(feed, source_table, nr, contract, request, has_id) AS (
        SELECT 'limited', 'po_lines', row_id, purchasing_doc, NULL, purchasing_doc <> '' AND item <> '' FROM po_lines
        UNION ALL
        SELECT 'outline', 'po_lines', row_id, outline_agreement, NULL, purchasing_doc <> '' AND item <> '' FROM po_lines
        UNION ALL
        SELECT 'outline', 'contracts', row_id, purchasing_doc, NULL, purchasing_doc <> '' FROM contracts
        UNION ALL
        SELECT 'outline', 'payments', row_number() OVER (), contract_number, NULL,
            contract_number <> '' AND observation_id <> '' AND date_paid <> '' FROM payments
        UNION ALL
        SELECT 'outline', 'task_orders', row_number() OVER (), contract_number, NULL,
            contract_number <> '' AND task_number <> '' FROM task_orders
        UNION ALL
        SELECT 'outline', 'quotes', row_number() OVER (), NULL, req_nbr, trim(tenderer_id, ' ') <> '' FROM quotes
    ), fates(feed, source_table, nr, fate) AS (
        SELECT c.feed, source_table, nr, CASE
            WHEN count(by_contract.feed) + count(by_request.feed) = 0 THEN 'unselected'
            WHEN coalesce(max(by_contract.req_nbr), max(by_request.req_nbr), '') = '' THEN 'quarantined'
            WHEN bool_and(has_id) THEN 'published' ELSE 'omitted' END
        FROM children c
        LEFT JOIN requisitions by_contract ON by_contract.feed = c.feed AND by_contract.contract_key = contract
        LEFT JOIN requisitions by_request ON by_request.feed = c.feed AND by_request.req_nbr = request
        GROUP BY c.feed, source_table, nr
        UNION ALL
        SELECT 'direct', 'po_lines', row_id, CASE
            WHEN EXISTS (FROM requisitions WHERE contract_key = purchasing_doc) THEN 'unselected'
            WHEN coalesce(purchasing_doc, '') = '' THEN 'quarantined'
            WHEN item <> '' THEN 'published' ELSE 'omitted' END
        FROM po_lines
        UNION ALL
        SELECT own, 'requisitions', row_id,
            CASE WHEN feed <> own THEN 'unselected' WHEN req_nbr <> '' THEN 'published' ELSE 'quarantined' END
        FROM requisitions, (VALUES ('limited'), ('outline'), ('undefined')) feeds(own)
        UNION ALL
        SELECT 'notices', 'notices', row_number() OVER (), 'published' FROM notices
    )
    SELECT feed, source_table, count(*) AS rows_read,
        count(*) FILTER (fate = 'unselected') AS rows_unselected,
        count(*) FILTER (fate = 'quarantined') AS rows_quarantined,
        count(*) FILTER (fate = 'omitted') AS rows_omitted,
        count(*) FILTER (fate = 'published') AS rows_published,
        count(*) FILTER (fate = 'published' AND places > 1) AS rows_shared,
        count(*) FILTER (places = 0) AS rows_nowhere
    FROM (SELECT *, count(*) FILTER (fate = 'published') OVER (PARTITION BY source_table, nr) AS places FROM fates)
    GROUP BY feed, source_table
"""
