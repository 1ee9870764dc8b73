"""Helpers for writing small XLSX and SQLite input files for the reader tests."""

import sqlite3
import zipfile
from collections.abc import Sequence
from contextlib import closing
from pathlib import Path
from xml.sax.saxutils import escape

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def make_text_row(values: Sequence[str | None]) -> str:
    """Build the XML for a worksheet row of inline strings, omitting the optional row and cell references."""
    cells = [
        (
            "<c/>"
            if value is None
            else f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        )
        for value in values
    ]
    return f"<row>{''.join(cells)}</row>"


def write_workbook(
    path: Path, rows: Sequence[str], shared_strings: str = "", styles: str = ""
) -> None:
    """Write a workbook with an empty ``Cover`` sheet and a ``Data`` sheet containing the given row elements."""
    sheets = (
        '<sheets><sheet name="Cover" r:id="a"/><sheet name="Data" r:id="b"/></sheets>'
    )
    relationships = '<Relationship Id="a" Target="worksheets/a.xml"/><Relationship Id="b" Target="/xl/worksheets/b.xml"/>'
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {_MAIN_XMLNS} {_RELATIONSHIPS_XMLNS}>{sheets}</workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>"
        )
        archive.writestr(
            "xl/styles.xml", f"<styleSheet {_MAIN_XMLNS}>{styles}</styleSheet>"
        )
        archive.writestr(
            "xl/worksheets/a.xml", f"<worksheet {_MAIN_XMLNS}><sheetData/></worksheet>"
        )
        data_sheet = f"<worksheet {_MAIN_XMLNS}><sheetData>{''.join(rows)}</sheetData></worksheet>"
        archive.writestr("xl/worksheets/b.xml", data_sheet)


def write_database(
    path: Path, table: str, columns: Sequence[str], rows: Sequence[Sequence[object]]
) -> None:
    """Write a SQLite database with one untyped table. The first value in each row is its ``rowid``."""
    column_list = ", ".join(f'"{name}"' for name in columns)
    with closing(sqlite3.connect(path)) as connection, connection:
        connection.execute(f'CREATE TABLE "{table}" ({column_list})')
        connection.executemany(
            f'INSERT INTO "{table}" (rowid, {column_list}) VALUES (?{", ?" * len(columns)})',
            rows,
        )
