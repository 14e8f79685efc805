"""Read the first sheet of each ``.xlsx`` workbook in a directory.

A workbook is a zip archive and is not splittable, but the format caps a sheet at 1,048,576 rows.
Each file is therefore decoded by a single task, and Spark distributes the files across the cluster.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import FIRST_DATA_ROW
from tillstar.sources import xlsx_decoding
from tillstar.sources.files import read_binary_files
from tillstar.sources.inbox import Inbox, map_columns_by_header
from tillstar.sources.scratch import ScratchDir
from tillstar.sources.tables import Sheets

WORKBOOK_SUFFIXES = (".xlsx", ".xlsm")

_ROWS_PER_BATCH = 10_000

# Pickle the decoder module by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx_decoding)


def read_workbook_sheets(
    spark: SparkSession,
    input_path: str,
    scratch: ScratchDir,
    deliveries: DataFrame | None = None,
) -> Sheets:
    """Read the workbooks under ``input_path`` as sheets; see :func:`decode_workbooks`."""
    inbox = Inbox(spark, input_path, WORKBOOK_SUFFIXES, scratch, deliveries)
    files = read_binary_files(
        inbox.spread(inbox.deliveries.select("location")), inbox.folder
    )
    return decode_workbooks(files, inbox.deliveries, scratch)


def decode_workbooks(
    files: DataFrame, deliveries: DataFrame, scratch: ScratchDir
) -> Sheets:
    """Decode workbooks, given as ``location`` and binary ``content``, into sheets of string cells.

    Row 1 is the header, and rows keep their spreadsheet row numbers. Trailing blank rows and gaps in the
    row numbering are ignored; any other blank row causes the workbook to be rejected. Error cells become
    null. A file that cannot be decoded is listed with the error message in ``damage``, and has no rows.
    """

    def decode(batches):
        from itertools import islice

        import pyarrow as pa

        def iter_records(location, content):
            header, blank_row_numbers = [], []
            try:
                for row_number, cells in xlsx_decoding.sheet_rows(content):
                    if row_number < FIRST_DATA_ROW:
                        header = [
                            cells.get(column) or None
                            for column in range(max(cells, default=-1) + 1)
                        ]
                    elif all(text == "" for text in cells.values()):
                        blank_row_numbers.append(row_number)
                    else:
                        yield from (
                            (location, blank_row_number, [], None)
                            for blank_row_number in blank_row_numbers
                        )
                        yield location, row_number, [
                            cells.get(column) for column in range(len(header))
                        ], None
                        blank_row_numbers = []
            except xlsx_decoding.CORRUPT_WORKBOOK_ERRORS as error:
                yield location, 1, [], {
                    None: "the file is gone",
                    b"": "the file is empty",
                }.get(content, str(error))
            else:
                # Emit the header last, so rows from a file that fails partway through have no header to join to.
                yield location, 1, header, None

        string_type = pa.string()
        schema = pa.schema(
            {
                "location": string_type,
                "source_row_number": pa.int32(),
                "cells": pa.list_(string_type),
                "damage": string_type,
            }
        )
        decoded_records = (
            record
            for batch in batches
            for location, content in zip(batch["location"], batch["content"])
            for record in iter_records(location.as_py(), content.as_py())
        )
        while chunk := list(islice(decoded_records, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    records = files.select("location", "content").mapInArrow(
        decode,
        "location string, source_row_number int, cells array<string>, damage string",
    )
    return map_columns_by_header(scratch.keep(records), deliveries, scratch)
