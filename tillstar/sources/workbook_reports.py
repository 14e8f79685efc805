"""Write a report's tables as the sheets of a workbook, and read them back.

The format limits a sheet to about a million rows, and a single task has to write the file. It is intended for
human-readable reports; larger reports are rejected and must use another output format.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.params import ParameterError
from tillstar.sources import xlsx_decoding, xlsx_encoding
from tillstar.sources.files import without_wildcards, write_binary_files
from tillstar.sources.scratch import materialize

# Maximum number of data rows in an xlsx sheet, excluding the header.
SHEET_ROW_LIMIT = 2**20 - 1

# Pickle the helper modules by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx_decoding)
cloudpickle.register_pickle_by_value(xlsx_encoding)


def write_workbook(tables: dict[str, DataFrame], output_dir: str, name: str) -> None:
    """Write ``<name>.xlsx`` with one sheet per table. Multi-row tables must have a 1-based ``position`` column."""
    headers = {sheet: table.columns for sheet, table in tables.items()}

    def encode(rows):
        import pyarrow as pa

        rows = rows.sort_by("position")
        sheets = {
            sheet: enumerate(
                [
                    header,
                    *(row.values() for row in rows[sheet].drop_null().to_pylist()),
                ],
                1,
            )
            for sheet, header in headers.items()
        }
        return pa.table(
            {
                "location": [f"{name}.xlsx"],
                "content": [xlsx_encoding.encode_workbook(sheets)],
            }
        )

    sheet_dfs = (
        table.select(
            "position" if "position" in table.columns else F.lit(1), F.struct("*")
        ).toDF("position", sheet)
        for sheet, table in tables.items()
    )
    rows = materialize(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sheet_dfs)
    )
    if not rows.filter(F.col("position") > SHEET_ROW_LIMIT).isEmpty():
        raise ParameterError(
            f"a sheet holds at most {SHEET_ROW_LIMIT:,} rows; write {name} as parquet, csv or json"
        )
    materialize(
        write_binary_files(
            rows.groupBy().applyInArrow(encode, "location string, content binary"),
            output_dir,
        )
    )


def read_workbook(tables: dict[str, DataFrame], input_dir: str) -> dict[str, DataFrame]:
    """Read a workbook written by :func:`write_workbook`, using the schemas of ``tables``."""
    column_counts = [len(table.columns) for table in tables.values()]

    def decode(batches):
        import pyarrow as pa

        schema = pa.schema({"sheet": pa.int32(), "cells": pa.list_(pa.string())})
        for content in (
            content.as_py() for batch in batches for content in batch["content"]
        ):
            for sheet, num_columns in enumerate(column_counts):
                _, *rows = (
                    list(map(cells.get, range(num_columns)))
                    for _, cells in xlsx_decoding.sheet_rows(content, sheet)
                )
                yield pa.record_batch([[sheet] * len(rows), rows], schema=schema)

    files = next(iter(tables.values())).sparkSession.read.load(
        without_wildcards(input_dir), "binaryFile"
    )
    raw_rows = materialize(
        files.select("content").mapInArrow(decode, "sheet int, cells array<string>")
    )
    return {
        sheet: raw_rows.filter(F.col("sheet") == sheet_index).select(
            *(
                F.col("cells")[i].cast(dtype).alias(column)
                for i, (column, dtype) in enumerate(table.dtypes)
            )
        )
        for sheet_index, (sheet, table) in enumerate(tables.items())
    }
