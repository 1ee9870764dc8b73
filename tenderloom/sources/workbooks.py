"""Read XLSX worksheets as string columns with source file and row metadata.

A workbook is a compressed archive and is not splittable, but the format is limited to about a million rows
per sheet, so large inputs consist of many workbooks. Each workbook is streamed through a single task.
"""

import datetime
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderloom.operators.mapping import header_key
from tenderloom.schemas import STRING, LONG, record
from tenderloom.storage import get_input_root

_BATCH_ROWS = 5_000

# Excel's built-in date format IDs, and the epochs for its serial dates.
_DATE_FORMATS = {"14", "15", "16", "17", "22"}
_EXCEL_EPOCH_1900 = datetime.date(1899, 12, 30)
_EXCEL_EPOCH_1904 = datetime.date(1904, 1, 1)


def scan_workbooks(
    spark: SparkSession,
    path: str,
    sheet: str | None = None,
    headers: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``sheet`` (the first sheet by default) from every workbook at ``path`` (a file, directory or glob).

    Returns ``source_file`` (the path relative to the input root), ``source_row`` (the worksheet row number)
    and one string column per header, with nulls for empty cells. Dates are formatted as ``dd-MM-yyyy``. ``headers``
    defaults to the headers of the first workbook in path order. Header matching ignores order, padding and case,
    but the read fails if any workbook is missing a header.
    """
    binary_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    files_df = binary_df.select(
        F.substr("path", F.lit(len(get_input_root(spark, path)) + 2)).alias(
            "file_name"
        ),
        "content",
    )
    if headers is None:
        (first_file_name,) = files_df.agg(F.min("file_name")).first()
        if first_file_name is None:
            raise FileNotFoundError(f"There are no workbooks at {path}")
        headers = _read_headers(
            files_df.filter(F.col("file_name") == first_file_name), sheet
        )
    schema = record(
        source_file=STRING, source_row=LONG, **dict.fromkeys(headers, STRING)
    )
    column_names = schema.names
    header_keys = [header_key(header) for header in headers]

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, content in (
            file
            for batch in batches
            for file in zip(batch["file_name"], batch["content"])
        ):
            rows = _iter_sheet_rows(content.as_py(), sheet)
            letter_by_key = {
                header_key(text): letter
                for letter, text in next(rows, (0, {}))[1].items()
            }
            if missing := [
                header
                for header, key in zip(headers, header_keys)
                if key not in letter_by_key
            ]:
                raise ValueError(
                    f"{file_name} lacks required columns: {', '.join(missing)}"
                )
            while chunk := list(islice(rows, _BATCH_ROWS)):
                position_arrays = [
                    pa.repeat(file_name, len(chunk)),
                    pa.array([row_number for row_number, _ in chunk], pa.int64()),
                ]
                value_arrays = [
                    pa.array(
                        [row.get(letter_by_key[key]) for _, row in chunk], pa.string()
                    )
                    for key in header_keys
                ]
                yield pa.record_batch(position_arrays + value_arrays, column_names)

    return files_df.mapInArrow(parse_workbooks, schema)


def _read_headers(file_df: DataFrame, sheet: str | None) -> list[str]:
    def parse_header_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cells = next(
                _iter_sheet_rows(batch["content"][0].as_py(), sheet), (0, {})
            )
            yield pa.record_batch(
                [pa.array([list(cells.values())], pa.list_(pa.string()))], ["headers"]
            )

    return (
        file_df.select("content")
        .mapInArrow(parse_header_row, "headers array<string>")
        .first()
        .headers
    )


def _iter_sheet_rows(
    content: bytes, sheet: str | None
) -> Iterator[tuple[int, dict[str, str]]]:
    """Yield the row number and the cell values, keyed by column letter, for each non-empty row."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_xml_part(name: str) -> ElementTree.Element:
        return ElementTree.fromstring(
            archive.read(name) if name in archive.namelist() else "<absent/>"
        )

    workbook = read_xml_part("xl/workbook.xml")
    sheet_element = next(
        (
            node
            for node in workbook.iterfind(".//{*}sheet")
            if sheet in (None, node.get("name"))
        ),
        None,
    )
    if sheet_element is None:
        raise ValueError(f"A workbook has no sheet named {sheet!r}")
    rel_id = next(value for key, value in sheet_element.items() if key.endswith("}id"))
    sheet_path = next(
        rel.get("Target")
        for rel in read_xml_part("xl/_rels/workbook.xml.rels")
        if rel.get("Id") == rel_id
    )
    shared_strings = [_text(item) for item in read_xml_part("xl/sharedStrings.xml")]
    date_styles = _find_date_styles(read_xml_part("xl/styles.xml"))
    uses_1904_epoch = any(
        options.get("date1904") in ("1", "true")
        for options in workbook.iterfind("{*}workbookPr")
    )

    def parse_cell(cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = (
            "".join(map(_text, cell))
            if cell_type == "inlineStr"
            else cell.findtext(cell.tag[:-1] + "v")
        )
        if value and cell_type == "s":
            return shared_strings[int(value)]
        if value and cell_type == "n" and cell.get("s") in date_styles:
            cell_date = (
                _EXCEL_EPOCH_1904 if uses_1904_epoch else _EXCEL_EPOCH_1900
            ) + datetime.timedelta(int(float(value)))
            return f"{cell_date:%d-%m-%Y}"
        return None if cell_type == "e" else value

    row_number = 0
    for _, element in ElementTree.iterparse(
        archive.open(posixpath.join("xl", sheet_path).lstrip("/"))
    ):
        if element.tag.endswith("}row"):
            row_number = int(element.get("r", row_number + 1))
            letter = ""
            cells = {}
            for cell in element:
                letter = cell.get("r", "").rstrip("0123456789") or next_column(letter)
                if text := parse_cell(cell):
                    cells[letter] = text
            element.clear()
            if cells:
                yield row_number, cells


def next_column(letters: str) -> str:
    """Return the column label after ``letters``: A for an empty string, B after A, AA after Z."""
    if not letters or letters[-1] == "Z":
        return (next_column(letters[:-1]) if letters else "") + "A"
    return letters[:-1] + chr(ord(letters[-1]) + 1)


def _text(item: ElementTree.Element) -> str:
    """Concatenate a string item's text runs, skipping phonetic hints and unescaping control characters."""
    runs = (
        node
        for run in item
        if not run.tag.endswith("}rPh")
        for node in run.iter()
        if node.tag.endswith("}t")
    )
    text = "".join(node.text or "" for node in runs)
    return (
        re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of the cell styles that use a date format."""
    date_format_ids = _DATE_FORMATS | {
        custom_format.get("numFmtId")
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt")
        if re.search(
            "[dy]",
            re.sub(
                r'"[^"]*"|\[[^]]*]|\\.', "", custom_format.get("formatCode").lower()
            ),
        )
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in date_format_ids
    }
