"""Decode one sheet of an ``.xlsx`` file into strings. Runs on executors and uses only the standard library."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from datetime import datetime, timedelta
from io import BytesIO
from typing import IO
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)
from zipfile import BadZipFile, ZipFile
from zlib import error as DeflateError

# Exceptions raised when a file is not a workbook, is corrupt or is password-protected.
CORRUPT_WORKBOOK_ERRORS = (
    BadZipFile,
    DeflateError,
    EOFError,
    ParseError,
    LookupError,
    ValueError,
    RuntimeError,
)

_MAX_ROW_NUMBER = 2**20
_CHUNK_BYTES = 1 << 14

# IDs of the built-in date and time number formats, including the East Asian ones.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|\\.')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def sheet_rows(
    content: bytes, sheet_index: int = 0
) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Yield each row stored in the sheet as its row number and a mapping of column index to cell text.

    Numbers keep their stored digits, date cells become ``yyyy-MM-dd HH:mm:ss``, and error cells are None.
    """
    with ZipFile(BytesIO(content)) as archive:
        workbook = fromstring(archive.read("xl/workbook.xml"))
        relationships = list(fromstring(archive.read("xl/_rels/workbook.xml.rels")))
        namespace = workbook.tag.removesuffix("workbook")
        value_tag, inline_tag, text_tag = (
            namespace + name for name in ("v", "is", "t")
        )
        shared_strings = [
            _parse_rich_text(item, namespace)
            for item in _read_related_part(archive, relationships, "sharedStrings")
        ]
        date_styles = _find_date_styles(
            _read_related_part(archive, relationships, "styles")
        )
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )
        epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

        def parse_cell(cell: Element) -> str | None:
            if not (value := cell.findtext(value_tag)):
                if (inline := cell.find(inline_tag)) is None:
                    return None
                text = inline.findtext(text_tag)
                return (
                    _parse_rich_text(inline, namespace)
                    if text is None or "_x" in text
                    else text
                )
            cell_type = cell.get("t", "n")
            if cell_type == "s":
                return shared_strings[int(value)]
            return (
                _format_serial_date(epoch, value)
                if cell_type == "n" and int(cell.get("s", 0)) in date_styles
                else value
            )

        row_number = 0
        for row in _iter_row_elements(
            archive.open(_resolve_sheet_path(workbook, relationships, sheet_index)),
            namespace,
        ):
            previous_row_number, row_number, column, cells = (
                row_number,
                int(row.get("r", row_number + 1)),
                -1,
                {},
            )
            if not previous_row_number < row_number <= _MAX_ROW_NUMBER:
                raise ValueError(
                    f"row {row_number} cannot follow row {previous_row_number}"
                )
            for cell in row:
                column = (
                    _column_index(address) if (address := cell.get("r")) else column + 1
                )
                if cell.get("t") == "e":
                    cells[column] = None
                elif (text := parse_cell(cell)) is not None:
                    cells[column] = text
            yield row_number, cells


def _iter_row_elements(sheet: IO[bytes], namespace: str) -> Iterator[Element]:
    """Stream a sheet's rows, removing them from the tree as it is parsed. Avoids ``iterparse``'s per-element cost."""
    builder = TreeBuilder()
    # TreeBuilder only returns its root on close, so parse into a wrapper element that is accessible throughout.
    wrapper = builder.start("top", {})
    parser = XMLParser(target=builder)
    while chunk := sheet.read(_CHUNK_BYTES):
        parser.feed(chunk)
        for sheet_data in (
            wrapper[0].findall(f"{namespace}sheetData") if len(wrapper) else ()
        ):
            # The last row may continue in the next chunk.
            yield from (row for row in sheet_data[:-1] if row.tag == f"{namespace}row")
            del sheet_data[:-1]
    parser.close()
    yield from wrapper.iter(f"{namespace}row")


def _read_related_part(
    archive: ZipFile, relationships: list[Element], kind: str
) -> Element:
    """Read the part of relationship type ``kind``, or an empty element if unreferenced. A referenced part must exist."""
    for relationship in relationships:
        if relationship.get("Type", "").endswith(f"/{kind}"):
            return fromstring(archive.read(_resolve_target_path(relationship)))
    return Element("absent")


def _resolve_sheet_path(
    workbook: Element, relationships: list[Element], sheet_index: int
) -> str:
    sheet = workbook.findall("{*}sheets/{*}sheet")[sheet_index]
    (relationship_id,) = (
        value for name, value in sheet.items() if name.endswith("}id")
    )
    return _resolve_target_path(
        {relationship.get("Id"): relationship for relationship in relationships}[
            relationship_id
        ]
    )


def _resolve_target_path(relationship: Element) -> str:
    return posixpath.normpath(
        posixpath.join("/xl", relationship.attrib["Target"])
    ).lstrip("/")


def _parse_rich_text(item: Element, namespace: str) -> str:
    """Concatenate a string's text runs, skipping phonetic hints and decoding escapes such as ``_x000D_``."""
    text = item.findtext(f"{namespace}t")
    if text is None:
        text = "".join(
            run.findtext(f"{namespace}t", "") for run in item.findall(f"{namespace}r")
        )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _find_date_styles(styles: Element) -> set[int]:
    custom_date_format_ids = {
        int(number_format.get("numFmtId", 0))
        for number_format in styles.findall("{*}numFmts/{*}numFmt")
        if re.search(
            "(?i)[ymdhs]", _FORMAT_LITERALS.sub("", number_format.get("formatCode", ""))
        )
    }
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return {
        index
        for index, format_id in enumerate(format_ids)
        if format_id in _DATE_FORMAT_IDS | custom_date_format_ids
    }


def _format_serial_date(epoch: datetime, days: str) -> str:
    try:
        return (epoch + timedelta(seconds=round(float(days) * 86400))).isoformat(" ")
    except OverflowError:
        return days


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    return index - 1
