"""Tests for XLSX encoding and decoding, using synthetic cell data."""

import sys

from tillstar.sources.xlsx_decoding import sheet_rows
from tillstar.sources.xlsx_encoding import encode_workbook


def test_strings_round_trip_across_chunk_boundaries():
    strings = ["plain", "", " padded ", "a<b&c", "two\r\nlines", "_x000D_", "é"]
    rows = [
        (row_number, [*strings, "long " * (row_number % 50) ** 2 * 3])
        for row_number in range(1, 200)
    ]
    decoded = list(sheet_rows(encode_workbook({"Sales": rows})))
    assert decoded == [
        (row_number, dict(enumerate(cells))) for row_number, cells in rows
    ]


def test_python_calls_per_plain_cell_are_bounded():
    rows = [(row_number, ["text"] * 10) for row_number in range(1, 1001)]
    events = []
    previous_profiler = sys.getprofile()
    sys.setprofile(lambda _, event, __: events.append(event))
    try:
        decoded = list(sheet_rows(encode_workbook({"Sales": rows})))
    finally:
        sys.setprofile(previous_profiler)
    assert len(decoded) == len(rows)
    assert events.count("call") < 4 * 10 * len(rows)
