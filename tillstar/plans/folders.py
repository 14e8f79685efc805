"""Pipelines for ingesting sheets from files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.cells import extract_file_name
from tillstar.ingest.loading import ImportReport, load_sheets, denormalize_lines
from tillstar.maintenance.setup import create_star_schema
from tillstar.params import ParameterError
from tillstar.schema import CSV_FILES, SHEET_HEADERS, SHEET_ROWS, UPLOADS
from tillstar.sources.csv_sheets import read_csv_sheets
from tillstar.sources.inbox import write_inbox_files
from tillstar.sources.named_sheets import read_json_sheets, read_parquet_sheets
from tillstar.sources.scratch import ScratchDir, get_current_scratch_dir
from tillstar.sources.tables import Sheets, open_warehouse, read_table
from tillstar.sources.warehouse import Transaction, Warehouse
from tillstar.sources.workbook_sheets import read_workbook_sheets

READERS = {
    "xlsx": read_workbook_sheets,
    "csv": read_csv_sheets,
    "json": read_json_sheets,
    "parquet": read_parquet_sheets,
}


@contextmanager
def opened_inbox(
    warehouse: Warehouse,
    input_path: str,
    file_format: str,
    deliveries: DataFrame | None = None,
) -> Iterator[Sheets]:
    """Create the star schema and yield the sheets from one file, or from all files of a format under a folder.

    A missing ``input_path`` raises ``FileNotFoundError`` before anything is written. Files are ordered by
    ``deliveries``, or by modification time by default. Multiple comma-separated formats, such as
    ``json,parquet``, are combined into a single load.
    """
    formats = dict.fromkeys(file_format.split(","))
    if not formats.keys() <= READERS.keys():
        raise ParameterError(
            f"format must be one or more of {', '.join(READERS)}, got {file_format!r}"
        )
    with ScratchDir(warehouse.spark) as scratch_dir:
        sheets_per_format = [
            READERS[name](warehouse.spark, input_path, scratch_dir, deliveries)
            for name in formats
        ]
        create_star_schema(warehouse)
        yield Sheets(*(reduce(DataFrame.union, dfs) for dfs in zip(*sheets_per_format)))


def import_folder(
    warehouse: Warehouse,
    input_path: str,
    file_format: str,
    zone: str = "UTC",
    deliveries: DataFrame | None = None,
    time_formats: str = "strict",
) -> ImportReport:
    """Run the standard load on the files read by :func:`opened_inbox`."""
    with opened_inbox(warehouse, input_path, file_format, deliveries) as sheets:
        return load_sheets(warehouse, sheets, zone, time_formats)


def stage_folder(warehouse: Warehouse, input_path: str, file_format: str) -> None:
    """Overwrite the staging tables with the sheets from :func:`opened_inbox`, for validation before loading."""
    with opened_inbox(warehouse, input_path, file_format) as sheets:

        def overwrite_staging_tables(transaction: Transaction) -> None:
            for table, df in zip((UPLOADS, SHEET_ROWS), sheets):
                transaction.truncate(table)
                transaction.append(table, df)

        warehouse.commit("receive sheets", overwrite_staging_tables)


def import_csv_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Unpack the delivered CSV files, load them into an initially empty star schema, and return the new lines."""
    warehouse = open_warehouse(spark, warehouse_dir)
    with ScratchDir(spark) as scratch_dir:
        inbox_path = scratch_dir.new_path("inbox")
        report = import_folder(
            warehouse,
            inbox_path,
            "csv",
            zone,
            _unpack_csv_files(spark, data_dir, inbox_path),
        )
    return denormalize_lines(warehouse, report.lines)


def csv_row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the delivered CSV files and read them into one raw table with each row's source file and row number."""
    with ScratchDir(spark) as scratch_dir:
        inbox_path = scratch_dir.new_path("inbox")
        uploads_df, rows_df = read_csv_sheets(
            spark,
            inbox_path,
            get_current_scratch_dir(spark),
            _unpack_csv_files(spark, data_dir, inbox_path),
        )
    return rows_df.join(uploads_df, "upload_id").select(
        F.col("upload_id").alias("file_id"),
        extract_file_name("source_path").alias("source_file"),
        "source_row_number",
        *SHEET_HEADERS.values(),
    )


def _unpack_csv_files(spark: SparkSession, data_dir: str, inbox_path: str) -> DataFrame:
    files_df = read_table(spark, data_dir, CSV_FILES).selectExpr(
        "file_id AS upload_id",
        "source_path",
        "received_at",
        "binary(file_text) AS content",
    )
    return write_inbox_files(files_df, inbox_path, ".csv")
