"""Worksheet rows to nested releases.

Rows are renamed to release paths, numbered within their year, and completed one section of the release
at a time. Each section is a single projection that reads only mapped cells, so the sections can be
used alone or in any order. Numbering the rows is the only shuffle.
"""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

from tenderloom.functions.codes import (
    NO,
    equals_to_flag,
    flag_to_code,
    flag_to_text,
    recode_codelist,
    yes_no_to_bool,
)
from tenderloom.functions.identifiers import (
    award_id,
    cell_digest,
    prefix_id,
    release_id,
    release_tags,
)
from tenderloom.functions.parsing import (
    duration_to_days,
    plain_number,
    split_percent_amount,
)
from tenderloom.functions.text import (
    ColumnOrName,
    column,
    fill_from_fallback,
    null_if_value_missing,
    sentinel_to_null,
    set_when_present,
)
from tenderloom.operators.conformance import JsonSchema, infer_document_type
from tenderloom.operators.mapping import (
    ColumnMapping,
    assign_columns,
    date_columns,
    header_key,
    unpivot_columns,
    normalize_dates,
    rename_by_mapping,
    resolve_target_paths,
)
from tenderloom.operators.nesting import (
    cast_by_schema,
    merge_array_slots,
    unflatten_paths,
)
from tenderloom.operators.ordered import add_row_ordinal
from tenderloom.operators.years import YEAR_COLUMN, add_year_column
from tenderloom.plans.notices import vocabulary
from tenderloom.plans.notices.schema import NOTICE_RELEASE
from tenderloom.schemas import require_columns, require_paths, get_type_at_path
from tenderloom.sources.tables import NOTICE_PATHS, ROW_POSITION

logger = logging.getLogger(__name__)

DEFAULT_MAPPING: ColumnMapping = tuple(NOTICE_PATHS.items())

WITHHELD_PATHS = ("sources/imported",)
"""Mapped paths that are not published. Any other that the schema lacks is an error."""

_BUYER, _SUPPLIER = "parties/0", "parties/1"
_LOT_ID_PATH = "tender/lots/id"
_DURATION_PATH = "tender/contractPeriod/durationInDays"
_RESERVATION_PATH = "tender/otherRequirements/reservedParticipation"
_BID_OPENING_PATH = "tender/bidOpening/description"
_SUBCONTRACTING_PATH = "awards/subcontracting"
_TENDER_FLAG_PATHS = (
    "tender/hasParticipationFees",
    "tender/isDigital",
    "tender/techniques/hasElectronicAuction",
    "tender/value/hasTax",
)
_AWARD_FLAG_PATHS = ("awards/value/hasTax", "awards/hasSubcontracting")

REQUIRED_PATHS = (
    "id",
    "ocid",
    "date",
    "buyer/id",
    "buyer/name",
    "sources/name",
    "tender/id",
    "tender/nature",
    "tender/coveredBy",
    "tender/mainProcurementCategory",
    "tender/procurementMethodDetails",
    "tender/awardCriteriaDetails",
    "tender/classification/description",
    "awards/suppliers/id",
    "awards/suppliers/name",
    f"{_SUBCONTRACTING_PATH}/value/amount",
    f"{_SUPPLIER}/details/scale",
    *(
        _LOT_ID_PATH,
        _DURATION_PATH,
        _RESERVATION_PATH,
        _BID_OPENING_PATH,
        *_TENDER_FLAG_PATHS,
        *_AWARD_FLAG_PATHS,
    ),
    *[f"{_BUYER}/details/classifications/{slot}/description" for slot in range(2)],
    *[f"bids/statistics/{slot}/value" for slot in range(4)],
    *[f"bids/statistics/{slot}/currency" for slot in range(2)],
)
"""The paths that the conversion computes with. All other mapped cells are only copied, and are optional."""


def flatten_notices(
    notices: DataFrame, mapping: ColumnMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Name the cells by their release paths, and add ``pub_year`` and a ``cell_digest`` of the raw row."""
    require_columns(notices, ROW_POSITION, "The worksheet")
    headers = sorted(
        (name for name in notices.columns if name not in ROW_POSITION), key=header_key
    )
    flat = rename_by_mapping(
        notices, mapping, ROW_POSITION, cell_digest=cell_digest(headers)
    )
    return add_year_column(
        require_columns(flat, REQUIRED_PATHS, "The worksheet, once mapped,"), "date"
    )


def add_ordinal_within_year(flat: DataFrame) -> DataFrame:
    """Add ``ordinal``, the row's place in its year, so that ids do not depend on the other years."""
    return add_row_ordinal(flat, [YEAR_COLUMN], ROW_POSITION)


def _supplier_key() -> Column:
    return fill_from_fallback("awards/suppliers/id", "awards/suppliers/name")


def _wrap_in_array(value: ColumnOrName) -> Column:
    return set_when_present(value, F.array(column(value)))


def release_ids(flat: DataFrame, prefix: str = vocabulary.OCID_PREFIX) -> DataFrame:
    """Identify the release, its process and its tender. Needs ``ordinal``."""
    return flat.withColumns(
        {
            "id": release_id("id", "cell_digest", "ordinal"),
            "ocid": prefix_id("ocid", prefix),
            "tender/id": fill_from_fallback("tender/id", "id"),
        }
    )


def fixed_fields(flat: DataFrame) -> DataFrame:
    """Add the tags, schemes and element ids that the standard asks for and the worksheet lacks."""
    constants = {
        "initiationType": "tender",
        "tender/documents/id": "1",
        "tender/documents/documentType": "tenderNotice",
        "tender/deliveryAddresses/id": "1",
    }
    return assign_columns(flat, constants).withColumns(
        {
            "tag": release_tags(_supplier_key()),
            "sources/id": set_when_present("sources/name", "1"),
            "tender/classification/scheme": set_when_present(
                "tender/classification/description", "CPV"
            ),
        }
    )


def release_periods(flat: DataFrame) -> DataFrame:
    """Write the dates as timestamps, and the contract's duration in days."""
    return normalize_dates(flat).withColumn(
        _DURATION_PATH, duration_to_days(_DURATION_PATH)
    )


def tender_codes(flat: DataFrame) -> DataFrame:
    """Translate the tender's labels and yes/no cells."""
    return flat.withColumns(
        {
            "tender/mainProcurementCategory": recode_codelist(
                "tender/mainProcurementCategory", vocabulary.CATEGORIES
            ),
            "tender/awardCriteria": recode_codelist(
                "tender/awardCriteriaDetails", vocabulary.AWARD_CRITERIA
            ),
            "tender/procurementMethod": recode_codelist(
                "tender/procurementMethodDetails", vocabulary.METHODS
            ),
            _RESERVATION_PATH: _wrap_in_array(
                recode_codelist(_RESERVATION_PATH, vocabulary.RESERVATIONS)
            ),
            "tender/coveredBy": _wrap_in_array(flag_to_code("tender/coveredBy", "GPA")),
            "tender/techniques/hasFrameworkAgreement": equals_to_flag(
                "tender/nature", vocabulary.FRAMEWORK_AGREEMENT
            ),
            "tender/techniques/hasDynamicPurchasingSystem": equals_to_flag(
                "tender/nature", vocabulary.DYNAMIC_PURCHASING
            ),
            _BID_OPENING_PATH: flag_to_text(
                _BID_OPENING_PATH,
                NO,
                vocabulary.OPENING_CLOSED,
                vocabulary.OPENING_PUBLIC,
            ),
            **{path: yes_no_to_bool(path) for path in _TENDER_FLAG_PATHS},
        }
    )


def buyer_classifications(flat: DataFrame) -> DataFrame:
    """Give the buyer's authority type and main activity their ids and schemes."""
    added = {}
    for slot, scheme in enumerate(vocabulary.BUYER_SCHEMES):
        path = f"{_BUYER}/details/classifications/{slot}"
        added[f"{path}/id"] = set_when_present(f"{path}/description", str(slot + 1))
        added[f"{path}/scheme"] = set_when_present(f"{path}/description", scheme)
    return flat.withColumns(added)


def derive_parties(flat: DataFrame) -> DataFrame:
    """List buyer and supplier as parties. A buyer that is its own supplier is one party with both roles."""
    supplies = column("awards/suppliers/name").isNotNull() | (
        _supplier_key() == column("buyer/id")
    )
    copies = {
        f"{_BUYER}/id": "buyer/id",
        f"{_BUYER}/name": "buyer/name",
        f"{_SUPPLIER}/name": "awards/suppliers/name",
    }
    parties = assign_columns(flat, {f"{_BUYER}/roles": ["buyer"]}, copies).withColumns(
        {
            f"{_SUPPLIER}/id": _supplier_key(),
            f"{_SUPPLIER}/roles": F.when(supplies, F.lit(["supplier"])),
            f"{_SUPPLIER}/details/scale": flag_to_code(
                f"{_SUPPLIER}/details/scale", "sme"
            ),
        }
    )
    return merge_array_slots(parties, _BUYER, _SUPPLIER)


def derive_awards(flat: DataFrame) -> DataFrame:
    """Identify the award, tie it to its lot, and read its subcontracted part. Needs ``ordinal``."""
    amount, share = split_percent_amount(
        sentinel_to_null(f"{_SUBCONTRACTING_PATH}/value/amount", vocabulary.UNKNOWN)
    )
    return flat.withColumns(
        {
            "awards/id": award_id(_supplier_key(), "ordinal", _LOT_ID_PATH),
            "awards/suppliers/id": _supplier_key(),
            "awards/relatedLots": _wrap_in_array(_LOT_ID_PATH),
            f"{_SUBCONTRACTING_PATH}/value/amount": amount,
            f"{_SUBCONTRACTING_PATH}/minimumPercentage": share,
            f"{_SUBCONTRACTING_PATH}/maximumPercentage": share,
            **{path: yes_no_to_bool(path) for path in _AWARD_FLAG_PATHS},
        }
    )


def bid_statistics(flat: DataFrame) -> DataFrame:
    """Name each bid cell that is filled. Bid values carry a currency; bid counts belong to the lot."""
    added = {}
    for slot, measure in enumerate(
        vocabulary.BID_VALUE_MEASURES + vocabulary.BID_COUNT_MEASURES
    ):
        path = f"bids/statistics/{slot}"
        number = F.lit(str(slot + 1))
        if measure in vocabulary.BID_VALUE_MEASURES:
            fields = {"id": number, "currency": column(f"{path}/currency")}
        else:
            fields = {
                "id": F.concat_ws("-", number, column(_LOT_ID_PATH)),
                "relatedLot": column(_LOT_ID_PATH),
            }
        for name, value in {"measure": F.lit(measure), **fields}.items():
            added[f"{path}/{name}"] = null_if_value_missing(f"{path}/value", value)
    return flat.withColumns(added)


def populate_release_fields(
    numbered: DataFrame, prefix: str = vocabulary.OCID_PREFIX
) -> DataFrame:
    """Complete all sections of flat rows that have an ``ordinal``."""
    return (
        numbered.transform(release_ids, prefix)
        .transform(fixed_fields)
        .transform(release_periods)
        .transform(tender_codes)
        .transform(buyer_classifications)
        .transform(derive_parties)
        .transform(derive_awards)
        .transform(bid_statistics)
    )


def build_releases(
    numbered: DataFrame,
    schema: StructType = NOTICE_RELEASE,
    prefix: str = vocabulary.OCID_PREFIX,
    keep: Sequence[str] = (*ROW_POSITION, YEAR_COLUMN, "ordinal"),
) -> DataFrame:
    """:func:`complete_rows`, nested as ``release``."""
    return unflatten_paths(populate_release_fields(numbered, prefix), schema, keep)


def published_paths(
    sheet: DataFrame, mapping: ColumnMapping, withheld: Collection[str] = WITHHELD_PATHS
) -> list[str]:
    """The paths that the worksheet's cells are mapped to, and that must reach the releases."""
    mapped = {path for _, path in mapping}.difference(withheld)
    return [
        path
        for path in dict.fromkeys(resolve_target_paths(sheet.columns, mapping).values())
        if path in mapped
    ]


def notices_to_releases(
    notices: DataFrame,
    mapping: ColumnMapping = DEFAULT_MAPPING,
    schema: StructType = NOTICE_RELEASE,
    prefix: str = vocabulary.OCID_PREFIX,
    withheld: Collection[str] = WITHHELD_PATHS,
) -> DataFrame:
    """One ``release`` per worksheet row, repeats included, with its position, year and ordinal."""
    require_paths(schema, published_paths(notices, mapping, withheld))
    return build_releases(
        add_ordinal_within_year(flatten_notices(notices, mapping)), schema, prefix
    )


def build_release_schema(
    notices: DataFrame, mapping: ColumnMapping, standard: JsonSchema
) -> StructType:
    """The type of the releases under a JSON Schema. Mapped paths that it lacks are logged, and published as text."""
    flat = flatten_notices(notices, mapping).withColumn("ordinal", F.lit(0))
    unpublished = set(flat.columns) - set(published_paths(notices, mapping))
    cells = {
        cell.name: cell.dataType
        for cell in populate_release_fields(flat).schema
        if cell.name not in unpublished
    }
    schema, undeclared = infer_document_type(standard, cells)
    if undeclared:
        logger.warning("The release schema does not declare %s", ", ".join(undeclared))
    return schema


def find_cast_failures(
    notices: DataFrame, mapping: ColumnMapping, schema: StructType = NOTICE_RELEASE
) -> DataFrame:
    """Each filled ``cell`` that is lost because it is not the date, number or flag that its ``path`` holds."""
    flat = flatten_notices(notices, mapping)
    dates = date_columns(flat)
    amount = f"{_SUBCONTRACTING_PATH}/value/amount"
    paths = [path for path in published_paths(notices, mapping) if path in flat.columns]
    paths = [
        path
        for path in paths
        if path in dates
        or isinstance(get_type_at_path(schema, path), NumericType | BooleanType)
    ]
    original = flat.withColumns(
        {"ordinal": F.lit(0), "_cells": F.array(*map(column, paths))}
    )

    def lost(place: int, path: str) -> Column:
        cell = F.col("_cells")[place]
        is_null = column(path).isNull()
        if path == amount:
            is_null &= column(f"{_SUBCONTRACTING_PATH}/minimumPercentage").isNull() & (
                cell != vocabulary.UNKNOWN
            )
        return F.when(is_null, cell)

    cells = {path: lost(place, path) for place, path in enumerate(paths)}
    typed = cast_by_schema(populate_release_fields(original), schema)
    return unpivot_columns(typed, ROW_POSITION, cells, "path", "cell").filter(
        F.isnotnull("cell")
    )


def find_unparseable_numbers(notices: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Each amount or bid cell that is no plain number, as ``value``, at the ``path`` that it would have had.

    Percentages and the word for unknown are proper ways to give a subcontracted share, and are not listed.
    """
    flat = flatten_notices(notices, mapping)
    share = column(f"{_SUBCONTRACTING_PATH}/value/amount")
    subcontracted = F.when(
        ~share.contains("%"), sentinel_to_null(share, vocabulary.UNKNOWN)
    )
    amounts = {
        path: column(path)
        for path in ("tender/value/amount", "awards/value/amount")
        if path in flat.columns
    }
    amounts[f"{_SUBCONTRACTING_PATH}/value/amount"] = subcontracted
    cells = [
        (F.lit(path.replace("awards/", "awards/0/")), cell)
        for path, cell in amounts.items()
    ]

    position = F.lit(0)
    for slot in range(
        len(vocabulary.BID_VALUE_MEASURES + vocabulary.BID_COUNT_MEASURES)
    ):
        cell = column(f"bids/statistics/{slot}/value")
        cells.append((F.format_string("bids/statistics/%d/value", position), cell))
        position += cell.isNotNull().cast("int")
    listed = F.inline(
        F.array(
            *[F.struct(path.alias("path"), cell.alias("value")) for path, cell in cells]
        )
    )
    return flat.select(*ROW_POSITION, listed).filter(
        F.isnotnull("value") & plain_number("value").isNull()
    )
