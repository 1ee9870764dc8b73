"""Reporting columns derived from raw worksheet rows, using the same rules as the release conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.functions.codes import recode_codelist
from tenderloom.functions.identifiers import prefix_id
from tenderloom.functions.parsing import day_first_date
from tenderloom.functions.text import fill_from_fallback
from tenderloom.operators.years import YEAR_COLUMN
from tenderloom.plans.notices.vocabulary import CATEGORIES, METHODS, OCID_PREFIX
from tenderloom.sources.tables import ROW_POSITION


def with_derived_columns(notices: DataFrame) -> DataFrame:
    """Add the derived columns shared by the reports. Spark prunes any that a report does not use.

    ``position`` sorts rows in export order. ``chronology`` sorts them by publication date, nulls first.
    """
    tender_key = fill_from_fallback("tender_ref", "tender_ref_2")
    publication_date = day_first_date("publication_date")
    return notices.withColumns(
        {
            "tender_key": tender_key,
            "ocid": prefix_id(tender_key, OCID_PREFIX),
            "supplier_key": fill_from_fallback("supplier_id", "supplier_name"),
            "published": publication_date,
            YEAR_COLUMN: F.year(publication_date),
            "sector": F.substring("cpv_code", 1, 2),
            "main_category": recode_codelist("category", CATEGORIES),
            "procurement_method": recode_codelist("procedure_type", METHODS),
            "position": F.struct(*ROW_POSITION),
            "chronology": F.struct(publication_date.alias("published"), *ROW_POSITION),
        }
    )
