"""Helpers for building small data directories row by row. All names, paths and sales in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillstar import schema

HEADERS = list(schema.SHEET_HEADERS)
HEADER_LINE = ",".join(HEADERS)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "array<string>": pa.list_(pa.string()),
}


def instant(value: str | datetime) -> datetime:
    return datetime.fromisoformat(str(value)).replace(tzinfo=UTC)


def to_money(value: object) -> Decimal:
    return Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def line(
    time="2025-06-02 10:00",
    product=1,
    seller=1,
    company=1,
    price=10,
    units=1,
    total=None,
    **overrides,
) -> dict:
    """Build a fact row. The total defaults to price * units; the ID and row number default from its table position."""
    return {
        "sale_time": instant(time),
        "sale_date": instant(time).date(),
        "product_id": product,
        "seller_id": seller,
        "shipping_company_id": company,
        "unit_price": to_money(price),
        "units": to_money(units),
        "line_total": to_money(
            to_money(price) * to_money(units) if total is None else total
        ),
        "source_file": "stored.xlsx",
        "ingested_at": instant(time),
    } | overrides


def make_upload(
    upload_id: int, path="in/sales.xlsx", received="2026-02-01", headers=HEADERS
) -> dict:
    return {
        "upload_id": upload_id,
        "source_path": path,
        "received_at": instant(received),
        "header_cells": headers,
    }


def make_sheet_row(upload_id: int, row_number: int, **cells) -> dict:
    """Build a valid sheet row for the same sale as a default :func:`line`, with ``cells`` as overrides."""
    defaults = dict(
        zip(
            schema.SHEET_HEADERS.values(),
            ["2025-06-02 10:00", "P1", "Ann", "10", "1", "10", "Swift"],
        )
    )
    return {"upload_id": upload_id, "source_row_number": row_number} | defaults | cells


def make_report_request(
    report_name: str, start="2025-06-01", end="2025-06-30", row_limit=None, tol=None
) -> dict:
    return {
        "report_name": report_name,
        "start_date": start,
        "end_date": end,
        "row_limit": row_limit,
        "tol": tol,
    }


def write_data_dir(
    data_dir: Path,
    lines: Sequence[dict] = (),
    products: Sequence[str] = (),
    sellers: Sequence[str] = (),
    companies: Sequence[str] = (),
    uploads: Sequence[dict] = (),
    rows: Sequence[dict] = (),
    csv_files: Sequence[dict] = (),
    requests: Sequence[dict] = (),
    workbooks: Sequence[dict] = (),
    undos: Sequence[tuple[int, int | None]] = (),
) -> str:
    """Write all ten tables as Parquet files. Dimension members get sequential IDs starting at 1."""
    table_records = [
        (
            schema.LINES,
            [
                {"line_id": n, "source_row_number": n + 1} | record
                for n, record in enumerate(lines, 1)
            ],
        ),
        (schema.UPLOADS, uploads),
        (schema.SHEET_ROWS, rows),
        (
            schema.CSV_FILES,
            [{"file_id": n} | record for n, record in enumerate(csv_files, 1)],
        ),
        (
            schema.WORKBOOK_FILES,
            [{"file_id": record["upload_id"]} | record for record in workbooks],
        ),
        (
            schema.UNDO_REQUESTS,
            [
                dict(zip(schema.UNDO_REQUESTS.columns, (n, *ids)))
                for n, ids in enumerate(undos)
            ],
        ),
        (
            schema.REQUESTS,
            [{"request_id": n} | record for n, record in enumerate(requests, 1)],
        ),
    ]
    for dimension, names in zip(schema.DIMENSIONS, (products, sellers, companies)):
        # Creation timestamps include ties and are not in ID order.
        members = [
            (n, name, instant(f"2024-01-0{1 + n % 3}"))
            for n, name in enumerate(names, 1)
        ]
        table_records.append(
            (
                dimension.table,
                [dict(zip(dimension.table.columns, member)) for member in members],
            )
        )

    data_dir.mkdir(parents=True, exist_ok=True)
    for table, records in table_records:
        arrow_schema = pa.schema(
            {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
        )
        pq.write_table(
            pa.Table.from_pylist(list(records), arrow_schema),
            data_dir / f"{table.name}.parquet",
        )
    return str(data_dir)


def write_star_schema(base_dir: Path, lines: Sequence[dict] = (), **tables) -> str:
    """Call :func:`write_data_dir` with three default members for each dimension not provided."""
    default_members = dict(
        products=["P1", "P2", "P3"],
        sellers=["Ann", "Bo", "Cy"],
        companies=["Swift", "Slow", "UNKNOWN"],
    )
    return write_data_dir(base_dir / "data", lines, **(default_members | tables))


def read_fact_lines(data_dir: str) -> pd.DataFrame:
    """Read the fact table into pandas for brute-force checks, keeping amounts as exact decimals."""
    return pq.read_table(f"{data_dir}/{schema.LINES.name}.parquet").to_pandas()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or selected columns as tuples, preserving row order. Timestamps are returned in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict keyed by the unique column ``key``. Values are scalars for one column, tuples for several."""
    rows = collect_rows(df, key, *columns)
    result = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(result) == len(rows), f"{key} is not unique"
    return result
