"""Default output columns for each flat feed."""

DIRECT_COLUMNS = (
    "purchasing_doc",
    "item",
    "outline_agreement",
    "vendor_id",
    "vendor_name",
    "main_category",
    "procurement_method",
    "submission_method",
    "order_total",
    "first_created",
    "last_delivery",
    "created_on",
    "delivery_date",
    "quantity",
    "invoiced_value",
    "short_text",
    "business_area",
    "bureau_name",
    "unit_code",
    "unit_name",
    "unit_scheme",
    "material_group",
    "material_description",
    "payer_tag",
    "payee_tag",
)

_REQUISITION_COLUMNS = (
    "req_nbr",
    "contract_key",
    "title",
    "status",
    "main_category",
    "award_criteria",
    "procurement_method",
    "submission_method",
    "bureau_abbr",
    "bureau_name",
    "prequal_code",
    "prequal_value_1",
    "prequal_value_2",
    "po_date",
    "vendor_id",
)

UNDEFINED_COLUMNS = (*_REQUISITION_COLUMNS, "vendor_name")

LIMITED_COLUMNS = (
    *_REQUISITION_COLUMNS,
    "purchasing_doc",
    "item",
    "line_vendor_id",
    "order_total",
    "first_created",
    "last_delivery",
    "created_on",
    "delivery_date",
    "quantity",
    "invoiced_value",
    "short_text",
    "unit_code",
    "unit_name",
    "material_group",
    "material_description",
    "outline_agreement",
)

OUTLINE_COLUMNS = (
    "req_nbr",
    "contract_key",
    "title",
    "tender_status",
    "main_category",
    "award_criteria",
    "submission_method",
    "bureau_name",
    "method_details",
    "contract_item",
    "valid_from",
    "valid_to",
    "milestone_codes",
    "contract_amount",
    "observation_key",
    "amount_paid",
    "payment_tag",
    "certification_title",
    "order_doc",
    "order_item",
    "quantity",
    "first_created",
    "last_delivery",
    "unit_code",
    "material_description",
    "task_number",
    "task_tag",
    "tenderer_id",
    "quote_number",
    "estimate_amount",
)
