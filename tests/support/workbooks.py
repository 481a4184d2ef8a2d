"""Write small Excel workbooks."""

from __future__ import annotations

from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

COLUMN_LETTERS = [*ascii_uppercase, *[f"A{letter}" for letter in ascii_uppercase]]

# Office Open XML namespaces.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


class RawCell(str):
    """Raw XML for a cell's attributes and content, between its cell reference and its closing tag."""


def _cell(value: str | float, shared_strings: list[str] | None) -> str:
    if isinstance(value, RawCell):
        return value
    if not isinstance(value, str):
        return f"><v>{value}</v>"
    text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
    if shared_strings is None:
        return f't="inlineStr"><is>{text_xml}</is>'
    if text_xml not in shared_strings:
        shared_strings.append(text_xml)
    return f't="s"><v>{shared_strings.index(text_xml)}</v>'


def build_workbook_parts(rows: dict[int, list], inline: bool = False) -> dict[str, str]:
    """Build a workbook's XML parts with ``rows``, keyed by row number, on the first sheet. ``None`` omits a cell."""
    shared_strings = None if inline else []
    sheet_xml = ""
    for row_number, values in rows.items():
        populated = [
            (column, value)
            for column, value in zip(COLUMN_LETTERS, values)
            if value is not None
        ]
        cells_xml = "".join(
            f'<c r="{column}{row_number}" {_cell(value, shared_strings)}</c>'
            for column, value in populated
        )
        sheet_xml += f'<row r="{row_number}" x14ac:dyDescent="0.25">{cells_xml}</row>\n'
    rels = {
        "notes": ("worksheet", "worksheets/sheet1.xml"),
        "report": ("worksheet", "/xl/worksheets/sheet2.xml"),
    }
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr/>'
        '<sheets><sheet name="Report" r:id="report"/><sheet name="Notes" r:id="notes"/></sheets></workbook>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_MAIN_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<?xml version="1.0"?><worksheet xmlns="{_MAIN_NS}" xmlns:x14ac="urn:x14ac">'
        f"<sheetData>{sheet_xml}</sheetData></worksheet>",
    }
    if shared_strings:
        rels["strings"] = ("sharedStrings", "sharedStrings.xml")
        parts["xl/sharedStrings.xml"] = (
            f'<sst xmlns="{_MAIN_NS}"><si>{"</si><si>".join(shared_strings)}</si></sst>'
        )
    rel_elements = [
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in rels.items()
    ]
    return {
        **parts,
        "xl/_rels/workbook.xml.rels": f"<Relationships>{''.join(rel_elements)}</Relationships>",
    }


def write_workbook(path: Path, parts: dict[str, str]) -> None:
    with ZipFile(path, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
