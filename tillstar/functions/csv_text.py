"""Expressions for parsing CSV text with an unknown number of cells, which ``from_csv`` does not support.

A double-quoted cell may contain commas, line breaks and doubled quotes; backslashes are literal.
All quantifiers are possessive, so matching runs in linear time and long cells cannot overflow the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CELL_PATTERN = r'(?:"[^"]*+")++'
_CELL_PATTERN = rf'(?:{_QUOTED_CELL_PATTERN}|[^",]*+)'


def extract_first_record(file_text: Column) -> Column:
    """Return a file's first record, skipping any byte order mark and empty lines, or an empty string if it has none."""
    return F.regexp_extract(
        file_text,
        rf'\A\x{{FEFF}}?+(?:\r?\n)*+((?:{_QUOTED_CELL_PATTERN}|[^"\r\n]++|\r(?!\n))*+)',
        1,
    )


def has_valid_quoting(
    line: Column, starts_in_quotes: Column, ends_in_quotes: Column
) -> Column:
    """Check that every quote in a line opens or closes a cell, given whether it starts or ends inside a quoted cell."""
    balanced_line = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), line, F.when(ends_in_quotes, '"')
    )
    return balanced_line.rlike(rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\r?\z")


def parse_csv_record(record: Column) -> Column:
    """Split a record into unquoted cells, or return null if its quoting is malformed."""
    is_well_formed = record.rlike(rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z")
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"({_CELL_PATTERN}),"), 1
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        is_well_formed, F.transform(raw_cells, _unquote)
    )


def _unquote(cell: Column) -> Column:
    content = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
