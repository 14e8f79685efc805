"""Write small synthetic XLSX workbooks with the structure that spreadsheet applications produce."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from string import ascii_uppercase
from xml.sax.saxutils import escape
from zipfile import ZipFile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)

# Style 1 is a datetime format. Style 2 is a number format whose literal suffix contains date format characters.
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}>
<numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.00&quot; daily&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def write_workbook(
    path: Path, rows: Sequence[Sequence | None], from_1904: bool = False
) -> Path:
    """Write a workbook with ``rows`` on the first sheet and a note on the second, and return its path.

    Cells may be strings, numbers, datetimes or errors. A row that is None leaves a gap in the row numbers.
    """
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    shared_strings = []

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, Exception):
            return f'<c r="{address}" t="e"><v>{value}</v></c>'
        if isinstance(value, str):
            shared_strings.append(
                f'<si><r><t xml:space="preserve">{escape(value)}</t></r><rPh><t>hint</t></rPh></si>'
            )
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, datetime):
            return f'<c r="{address}" s="1"><v>{(value - epoch) / timedelta(days=1)}</v></c>'
        return (
            ""
            if value is None
            else f'<c r="{address}" s="2"><f>1*{value}</f><v>{value:.17g}</v></c>'
        )

    def render_sheet(rows: Sequence[Sequence]) -> str:
        body = ""
        for row_number, values in enumerate(rows, 1):
            if values is not None:
                cells = (
                    render_cell(f"{letter}{row_number}", value)
                    for letter, value in zip(ascii_uppercase, values)
                )
                body += f'<row r="{row_number}">{"".join(cells)}</row>'
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"

    path.parent.mkdir(parents=True, exist_ok=True)
    with ZipFile(path, "w") as archive:
        archive.writestr("xl/worksheets/sheet1.xml", render_sheet([["a note"]]))
        archive.writestr("xl/worksheets/sheet2.xml", render_sheet(rows))
        archive.writestr(
            "xl/sharedStrings.xml",
            f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
        )
        archive.writestr("xl/styles.xml", _STYLES_XML)
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} {_RELATIONSHIPS_XMLNS}><workbookPr date1904="{from_1904:d}"/>'
            '<sheets><sheet name="Sales" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="b" Target="worksheets/sheet2.xml"/>'
            '<Relationship Id="c" Type="relationships/sharedStrings" Target="sharedStrings.xml"/>'
            '<Relationship Id="d" Type="relationships/styles" Target="/xl/styles.xml"/></Relationships>',
        )
    return path
