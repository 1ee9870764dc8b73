"""Input table schemas and readers that validate required columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import TimestampNTZType

from tenderloom.schemas import DAY, MONEY, DOUBLE, STRING, LONG, record, require_columns
from tenderloom.session import run_concurrently

ROW_POSITION = ("source_file", "source_row")
"""The columns that identify and order worksheet rows."""

# Tender worksheet columns, in sheet order, mapped to their default release paths.
NOTICE_PATHS = {
    "publication_id": "id",
    "tender_ref": "ocid",
    "publication_date": "date",
    "buyer_name": "buyer/name",
    "buyer_id": "buyer/id",
    "tender_title": "tender/title",
    "notice_url": "tender/documents/url",
    "imported": "sources/imported",
    "source_system": "sources/name",
    "tender_ref_2": "ocid",
    "registration_end": "tender/registrationPeriod/endDate",
    "tender_end": "tender/tenderPeriod/endDate",
    "contract_start": "tender/contractPeriod/startDate",
    "contract_end": "tender/contractPeriod/endDate",
    "enquiry_end": "tender/enquiryPeriod/endDate",
    "invitation_date": "tender/invitationDate",
    "has_fees": "tender/hasParticipationFees",
    "opening_attendance": "tender/bidOpening/description",
    "opening_place": "tender/bidOpening/locality",
    "national_or_european": "tender/nationalOrEuropean",
    "tender_description": "tender/description",
    "notice_type_details": "tender/noticeTypeDetails",
    "notice_type": "tender/noticeType",
    "legal_basis": "tender/legalBasis/id",
    "category": "tender/mainProcurementCategory",
    "procedure_type": "tender/procurementMethodDetails",
    "keywords": "tender/procedure/features",
    "reference_number": "tender/id",
    "is_digital": "tender/isDigital",
    "reserved_for": "tender/otherRequirements/reservedParticipation",
    "cpv_code": "tender/classification/id",
    "cpv_description": "tender/classification/description",
    "cpv1_code": "tender/additionalClassifications/0/id",
    "cpv1_description": "tender/additionalClassifications/0/description",
    "cpv2_code": "tender/additionalClassifications/1/id",
    "cpv2_description": "tender/additionalClassifications/1/description",
    "category_details": "tender/mainProcurementCategoryDetails",
    "delivery_region": "tender/deliveryAddresses/region",
    "nature": "tender/nature",
    "gpa": "tender/coveredBy",
    "e_auction": "tender/techniques/hasElectronicAuction",
    "buyer_street": "parties/0/address/streetAddress",
    "buyer_street_2": "parties/0/address/streetAddressDetails",
    "buyer_city": "parties/0/address/locality",
    "buyer_postcode": "parties/0/address/postalCode",
    "buyer_country": "parties/0/address/countryName",
    "buyer_url": "parties/0/contactPoint/url",
    "buyer_type": "parties/0/details/classifications/0/description",
    "buyer_activity": "parties/0/details/classifications/1/description",
    "contact_name": "parties/0/contactPoint/name",
    "contact_phone": "parties/0/contactPoint/telephone",
    "contact_email": "parties/0/contactPoint/email",
    "lot_id": "tender/lots/id",
    "lot_title": "tender/lots/title",
    "award_criterion": "tender/awardCriteriaDetails",
    "award_date": "awards/date",
    "bid_count": "bids/statistics/2/value",
    "e_bid_count": "bids/statistics/3/value",
    "supplier_name": "awards/suppliers/name",
    "supplier_id": "awards/suppliers/id",
    "supplier_street": "parties/1/address/streetAddress",
    "supplier_city": "parties/1/address/locality",
    "supplier_postcode": "parties/1/address/postalCode",
    "supplier_country": "parties/1/address/countryName",
    "supplier_url": "parties/1/contactPoint/url",
    "estimate_amount": "tender/value/amount",
    "estimate_currency": "tender/value/currency",
    "estimate_tax": "tender/value/tax",
    "estimate_has_tax": "tender/value/hasTax",
    "lowest_bid": "bids/statistics/0/value",
    "lowest_bid_currency": "bids/statistics/0/currency",
    "highest_bid": "bids/statistics/1/value",
    "highest_bid_currency": "bids/statistics/1/currency",
    "value_period": "tender/contractPeriod/durationInDays",
    "award_amount": "awards/value/amount",
    "award_currency": "awards/value/currency",
    "award_tax": "awards/value/tax",
    "award_has_tax": "awards/value/hasTax",
    "has_subcontracting": "awards/hasSubcontracting",
    "subcontract_amount": "awards/subcontracting/value/amount",
    "subcontract_currency": "awards/subcontracting/value/currency",
    "subcontract_description": "awards/subcontracting/description",
    "supplier_sme": "parties/1/details/scale",
    "related_notices": "relatedNotices",
}

# Required columns for each table.
TABLE_SCHEMAS = {
    "notices": record(
        source_file=STRING, source_row=LONG, **dict.fromkeys(NOTICE_PATHS, STRING)
    ),
    "column_mappings": record(row_id=LONG, source_header=STRING, target_path=STRING),
    "requisitions": record(
        row_id=LONG,
        feed=STRING,
        req_nbr=STRING,
        contract_key=STRING,
        bureau_abbr=STRING,
        category=STRING,
        type_code=STRING,
        po_type_code=STRING,
        procurement_method=STRING,
        status=STRING,
        po_date=DAY,
        amount=STRING,
        prequal_code=STRING,
        prequal_value_1=MONEY,
        prequal_value_2=MONEY,
        title=STRING,
        vendor_id=STRING,
        vendor_name=STRING,
    ),
    "po_lines": record(
        row_id=LONG,
        purchasing_doc=STRING,
        outline_agreement=STRING,
        item=STRING,
        created_on=DAY,
        delivery_date=DAY,
        gross_value=MONEY,
        invoiced_value=MONEY,
        quantity=MONEY,
        order_unit=STRING,
        material_group=STRING,
        short_text=STRING,
        business_area=STRING,
        purchasing_group=STRING,
        procurement_method=STRING,
        vendor_id=STRING,
        vendor_name=STRING,
        payee_tag=STRING,
    ),
    "contracts": record(
        row_id=LONG,
        purchasing_doc=STRING,
        item=STRING,
        valid_from=DAY,
        valid_to=DAY,
        original_amount=STRING,
        status=STRING,
        milestone_codes=STRING,
        vendor_id=STRING,
        short_text=STRING,
    ),
    "payments": record(
        contract_number=STRING,
        observation_id=STRING,
        date_paid=STRING,
        amount_paid=MONEY,
        vendor_type=STRING,
        subcontractor_tag=STRING,
        certification_code=STRING,
        payee_id=STRING,
        payee_name=STRING,
        hired_by=STRING,
        reported_at=TimestampNTZType(),
    ),
    "task_orders": record(
        contract_number=STRING,
        task_number=STRING,
        prime_or_sub=STRING,
        subcontractor_tag=STRING,
        start_date=DAY,
        end_date=DAY,
        amount=MONEY,
        contractor_id=STRING,
        contractor_name=STRING,
        task_name=STRING,
    ),
    "quotes": record(
        req_nbr=STRING,
        tenderer_id=STRING,
        quote_number=STRING,
        entry_date=DAY,
        estimate_amount=MONEY,
        vendor_name=STRING,
    ),
    "lookups": record(
        row_id=LONG,
        list_name=STRING,
        code=STRING,
        title=STRING,
        description=STRING,
        ref_code=STRING,
    ),
    "boundary_features": record(
        row_id=LONG,
        layer=STRING,
        props=record(
            dept_code=STRING,
            dept_name=STRING,
            district_code=STRING,
            district_name=STRING,
        ),
        geometry_json=STRING,
    ),
    "indicator_catalog": record(
        slug=STRING,
        title=STRING,
        description=STRING,
        category=STRING,
        parent_title=STRING,
        unit_name=STRING,
        data_source=STRING,
        visible_on_platform=STRING,
    ),
    "indicator_readings": record(row_id=LONG, region_code=STRING, time_period=STRING),
    "feed_mappings": record(
        row_id=LONG,
        feed=STRING,
        source=STRING,
        source_field=STRING,
        target_path=STRING,
        value_type=STRING,
    ),
    "release_schemas": record(
        row_id=LONG, kind=STRING, schema_name=STRING, schema_json=STRING
    ),
}

# Data type of undeclared columns: worksheets may have unmapped columns, and readings have one column per indicator.
EXTRA_COLUMN_TYPES = {"notices": STRING, "indicator_readings": DOUBLE}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, failing fast if a required column is missing."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return require_columns(df, TABLE_SCHEMAS[name].names, f"Table {name}")


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables concurrently with :func:`read_table` and return them keyed by name."""
    return dict(
        zip(
            names,
            run_concurrently(
                spark, lambda name: read_table(spark, data_dir, name), names
            ),
        )
    )
