"""Plain Python reference implementation of the mapped feeds, using the cross join of each requisition's child rows."""

import re
from collections import ChainMap, defaultdict
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from math import prod

from tenderloom.plans.feeds import sql
from tests.support import run_sql

AS_OF = date(2025, 1, 1)
SUBMISSION_METHODS = dict.fromkeys(("open", "selective"), "electronicSubmission") | {
    "direct": "written",
    "limited": "written",
}
STRICT_CODELISTS = ("tender/mainProcurementCategory", "tender/awardCriteria")
LENIENT_CODELISTS = ("tender/status", "tender/procurementMethod")


class ReferenceFeeds:
    """Expected feeds for a data directory. Skips processes with more than ``max_rows`` flattened rows for a requisition."""

    def __init__(self, data_dir, max_rows):
        self._data_dir = data_dir
        self._most_rows = max_rows
        self._indexes = {}
        self.skipped = set()

    def fields(self, feed):
        """Return the published values keyed by feed, ocid, path and the IDs of the enclosing array elements."""
        mappings = self._rows("FROM feed_mappings", "feed", feed)
        candidates_by_key = defaultdict(set)
        for process_id, row in (
            self._direct_rows() if feed == "direct" else self._requisition_rows(feed)
        ):
            sort_key = [
                row.get(name, {}).get("row_id", 0)
                for name in ("requisitions", "contracts", "po_lines")
            ]
            mapped_values = [(mapping, _typed(row, mapping)) for mapping in mappings]
            value_by_path = {
                mapping["target_path"]: value for mapping, value in mapped_values
            }
            for mapping, value in mapped_values:
                path = mapping["target_path"]
                ids = [
                    value_by_path[f"{path[: match.end()]}id"]
                    for match in re.finditer("/[0-9]+/", path)
                ]
                if process_id and value is not None and None not in ids:
                    key = (
                        feed,
                        f"ocds-ptecst-{process_id}",
                        re.sub("/[0-9]+/", "/", path),
                        *[*ids, None, None][:2],
                    )
                    candidates_by_key[key, mapping["value_type"]].add(
                        (mapping["row_id"], *sort_key, value)
                    )

        fields = {
            key: (
                ";".join(sorted({candidate[-1] for candidate in candidates}))
                if value_type == "list"
                else str(min(candidates)[-1])
            )
            for (key, value_type), candidates in candidates_by_key.items()
        }
        return {
            key: code
            for key, value in fields.items()
            if (code := self._recoded(key[2], value))
        }

    def _rows(self, query, column, value):
        if (query, column) not in self._indexes:
            self._indexes[query, column] = index = defaultdict(list)
            for row in run_sql(query, self._data_dir).to_pylist():
                index[row[column]].append(row)
        return self._indexes[query, column][value] if value is not None else []

    def _entries(self, list_name, code):
        return self._rows(
            f"FROM lookups WHERE list_name = '{list_name}' ORDER BY row_id",
            "code",
            code,
        ) or [{}]

    def _recoded(self, path, value):
        if path not in STRICT_CODELISTS + LENIENT_CODELISTS:
            return value
        codes = [
            entry["title"]
            for entry in self._entries(f"/{path}", value)
            if entry.get("title")
        ]
        return codes[0] if codes else value if path in LENIENT_CODELISTS else None

    def _lines(self, column, doc_number, multiplier=1):
        """Yield the order lines matching ``doc_number``, enriched with lookups and per-order aggregates over those lines."""
        for line in (lines := self._rows("FROM po_lines", column, doc_number)):
            order_lines = [
                other
                for other in lines
                if other["purchasing_doc"] == line["purchasing_doc"] is not None
            ]
            created_dates, delivery_dates, gross_values = (
                [
                    order_line[name]
                    for order_line in order_lines
                    if order_line[name] is not None
                ]
                for name in ("created_on", "delivery_date", "gross_value")
            )
            feed_fields = _rename_keys(
                line,
                order_doc="purchasing_doc",
                order_item="item",
                line_vendor_id="vendor_id",
            )
            feed_fields |= {
                "first_created": min(created_dates, default=None),
                "last_delivery": max(delivery_dates, default=None),
            }
            feed_fields["order_total"] = (
                multiplier * sum(gross_values) if gross_values else None
            )
            units = self._entries(
                "unit", {"USD": "M4", "EA": "NAR"}.get(line["order_unit"])
            )
            for unit, material in product(
                units, self._entries("material_group", line["material_group"])
            ):
                unit_fields = _rename_keys(
                    unit, unit_code="code", unit_name="title", unit_scheme="ref_code"
                )
                yield {"po_lines": line}, line | feed_fields | unit_fields | {
                    "material_description": material.get("description")
                }

    def _direct_rows(self):
        for (doc_number,) in zip(
            *run_sql(
                f"SELECT DISTINCT purchasing_doc FROM ({sql.DIRECT_FEED})",
                self._data_dir,
            )
        ):
            for sources, feed_fields in self._lines(
                "purchasing_doc", doc_number.as_py()
            ):
                feed_fields |= {
                    "main_category": feed_fields["purchasing_group"],
                    "payer_tag": feed_fields["payee_tag"],
                }
                feed_fields["submission_method"] = SUBMISSION_METHODS.get(
                    feed_fields["procurement_method"]
                )
                for area in self._entries(
                    "business_area", feed_fields["business_area"]
                ):
                    yield doc_number.as_py(), sources | {
                        "feed": feed_fields | {"bureau_name": area.get("title")}
                    }

    def _requisition_rows(self, feed):
        for requisition in (
            requisitions := self._rows("FROM requisitions", "feed", feed)
        ):
            contract_key, criteria = (
                requisition["contract_key"],
                requisition["type_code"] or requisition["po_type_code"],
            )
            derived_fields = {
                "main_category": requisition["category"] or criteria,
                "award_criteria": criteria,
            }
            derived_fields["submission_method"] = SUBMISSION_METHODS.get(
                requisition["procurement_method"]
            )
            bureaus = self._entries("bureau", requisition["bureau_abbr"])
            methods = self._entries("method", requisition["po_type_code"])
            join_inputs = [
                [({"requisitions": requisition}, requisition | derived_fields)],
                [
                    ({"bureau": entry}, {"bureau_name": entry.get("title")})
                    for entry in bureaus
                ],
                [
                    ({"method": entry}, {"method_details": entry.get("description")})
                    for entry in methods
                ],
            ]
            if feed == "limited":
                requisition_count = sum(
                    other["contract_key"] == contract_key for other in requisitions
                )
                join_inputs.append(
                    self._lines("purchasing_doc", contract_key, requisition_count)
                )
            if feed == "outline":
                join_inputs += self._outline_children(requisition, contract_key)
            if (
                prod(
                    map(
                        len,
                        join_inputs := [
                            list(rows) or [({}, {})] for rows in join_inputs
                        ],
                    )
                )
                > self._most_rows
            ):
                self.skipped.add((feed, f"ocds-ptecst-{requisition['req_nbr']}"))
                continue
            for combination in product(*join_inputs):
                sources, feed_fields = (
                    dict(ChainMap(*dicts)) for dicts in zip(*combination)
                )
                yield requisition["req_nbr"], sources | {"feed": feed_fields}

    def _outline_children(self, requisition, contract_key):
        def iter_contracts():
            for row in self._rows("FROM contracts", "purchasing_doc", contract_key) or [
                {}
            ]:
                has_started = any(
                    day < AS_OF
                    for day in (requisition["po_date"], row.get("valid_from"))
                    if day
                )
                feed_fields = row | _rename_keys(row, contract_item="item")
                feed_fields["tender_status"] = (
                    "complete" if has_started else requisition["status"]
                )
                feed_fields["contract_amount"] = requisition["amount"] or row.get(
                    "original_amount"
                )
                for code in re.findall(
                    r"[^ \t\r\n]+", row.get("milestone_codes") or ""
                ) or [None]:
                    yield {
                        "contracts": row,
                        "milestone": self._entries("milestone", code)[0]
                        | {"code": code},
                    }, feed_fields

        def iter_payments():
            for row in self._rows("FROM payments", "contract_number", contract_key):
                key_parts = (row["observation_id"], row["date_paid"])
                is_subcontractor = row["vendor_type"] == "Subcontractor"
                feed_fields = row | {
                    "observation_key": None if None in key_parts else "".join(key_parts)
                }
                feed_fields["payment_tag"] = (
                    row["subcontractor_tag"] if is_subcontractor else ""
                )
                for entry in self._entries("certification", row["certification_code"]):
                    yield {"payments": row, "certification": entry}, feed_fields | {
                        "certification_title": entry.get("title")
                    }

        tasks = [
            (
                {"task_orders": row},
                row
                | {
                    "task_tag": (
                        row["subcontractor_tag"] if row["prime_or_sub"] == "Sub" else ""
                    )
                },
            )
            for row in self._rows("FROM task_orders", "contract_number", contract_key)
        ]
        quotes = [
            ({"quotes": row}, row)
            for row in self._rows(
                sql.EARLIEST_QUOTES, "req_nbr", requisition["req_nbr"]
            )
        ]
        return [
            iter_contracts(),
            iter_payments(),
            tasks,
            quotes,
            self._lines("outline_agreement", contract_key),
        ]


def _rename_keys(row, **names):
    return {new: row.get(old) for new, old in names.items()}


def _typed(row, mapping):
    source = mapping["source"]
    source_field = mapping["source_field"]
    value_type = mapping["value_type"]
    value = (
        source_field if source == "constant" else row.get(source, {}).get(source_field)
    )
    if not (text := "" if value is None else str(value)):
        return None
    if value_type == "number":
        is_valid_number = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) and (
            text != value or abs(Decimal(text)) < 10**16
        )
        return (
            Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
            if is_valid_number
            else None
        )
    if value_type == "date":
        with suppress(ValueError):
            return (
                f"{text}T00:00:00Z" if str(date.fromisoformat(text)) == text else None
            )
        return None
    return text
