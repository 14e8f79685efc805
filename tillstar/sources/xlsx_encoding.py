"""Encode rows as an ``.xlsx`` file. Runs on executors and uses only the standard library."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from datetime import date
from io import BufferedWriter, BytesIO
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZIP_STORED, ZipFile

NumberedRows = Iterable[tuple[int, Iterable[object]]]

# Namespaces and content types from the Office Open XML standard.
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_PART_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.{}+xml"
)
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"

# Cell style 0 is the default, and style 1 is the date format.
_STYLES_XML = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}"><fonts><font/></fonts><fills><fill><patternFill/></fill></fills>'
    "<borders><border/></borders><cellStyleXfs><xf/></cellStyleXfs>"
    '<cellXfs><xf/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>'
)
_EXCEL_EPOCH = date(1899, 12, 30)
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")
_MAY_NEED_ESCAPE = re.compile(r"[\x00-\x1f\ufffe\uffff_&<>]")
_BUFFER_BYTES = 1 << 16


def encode_workbook(sheets: dict[str, NumberedRows]) -> bytes:
    """Encode named sheets as a workbook. Rows must be in ascending order and hold strings, numbers, dates or None."""
    paths = [
        f"worksheets/sheet{sheet_number}.xml"
        for sheet_number in range(1, len(sheets) + 1)
    ]
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED, compresslevel=1) as archive:
        for part_name, part_xml in _build_metadata_parts(list(sheets), paths).items():
            archive.writestr(part_name, part_xml, ZIP_STORED)
        for path, rows in zip(paths, sheets.values()):
            with BufferedWriter(
                archive.open(f"xl/{path}", "w"), _BUFFER_BYTES
            ) as writer:
                writer.write(
                    f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>'.encode()
                )
                for row_number, values in rows:
                    writer.write(
                        f'<row r="{row_number}">{"".join(map(_encode_cell, values))}</row>'.encode()
                    )
                writer.write(b"</sheetData></worksheet>")
    return buffer.getvalue()


def _encode_cell(value: object) -> str:
    if isinstance(value, str):
        if value == value.strip() and not _MAY_NEED_ESCAPE.search(value):
            return f'<c t="inlineStr"><is><t>{value}</t></is></c>'
        text = escape(_NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", value))
        return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    if isinstance(value, date):
        return f'<c s="1"><v>{(value - _EXCEL_EPOCH).days}</v></c>'
    return "<c/>" if value is None else f"<c><v>{value}</v></c>"


def _build_metadata_parts(names: Sequence[str], paths: Sequence[str]) -> dict[str, str]:
    """Build the XML parts that describe the workbook's sheets and styles, keyed by archive path."""
    part_types = dict.fromkeys(paths, "worksheet") | {"styles.xml": "styles"}
    overrides_xml = "".join(
        f'<Override PartName="/xl/{path}" ContentType="{_PART_CONTENT_TYPE.format(part_type)}"/>'
        for path, part_type in (part_types | {"workbook.xml": "sheet.main"}).items()
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, name in enumerate(names, 1)
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>{overrides_xml}</Types>'
        ),
        "_rels/.rels": _build_relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(part_types),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/styles.xml": _STYLES_XML,
    }


def _build_relationships_xml(part_types: dict[str, str]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{path}"/>'
        for number, (path, part_type) in enumerate(part_types.items(), 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships_xml}</Relationships>'
