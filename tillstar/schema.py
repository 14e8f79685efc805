"""Table definitions for the star schema and its source tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table's name, column types and storage layout.

    ``dated_by`` partitions the table by month of that column, and ``keyed_by`` range-partitions it on that key.
    A month-partitioned table with ``listed_by`` also has a partition index on that column, :attr:`month_list`.
    """

    name: str
    columns: dict[str, str]
    dated_by: str | None = None
    keyed_by: str | None = None
    listed_by: str | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.columns.items()
        )

    @property
    def month_list(self) -> Table:
        """The index table that maps each ``listed_by`` value to every month partition that has ever contained it."""
        return Table(
            f"{self.name}_months",
            {self.listed_by: self.columns[self.listed_by], "sale_month": "string"},
        )


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its surrogate key (``id_column``) and unique natural key (``name_column``)."""

    label: str
    table: Table
    id_column: str
    name_column: str


AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(22,2)"

LINES = Table(
    "fact_sales_line",
    {
        "line_id": "bigint",
        "sale_time": "timestamp",
        "sale_date": "date",
        "product_id": "bigint",
        "seller_id": "bigint",
        "shipping_company_id": "bigint",
        "unit_price": AMOUNT_TYPE,
        "units": AMOUNT_TYPE,
        "line_total": AMOUNT_TYPE,
        "source_file": "string",
        "source_row_number": "int",
        "ingested_at": "timestamp",
    },
    dated_by="sale_date",
    listed_by="source_file",
)
PRODUCTS = Table(
    "dim_product",
    {"product_id": "bigint", "product_code": "string", "created_at": "timestamp"},
)
SELLERS = Table(
    "dim_seller",
    {"seller_id": "bigint", "seller_name": "string", "created_at": "timestamp"},
)
COMPANIES = Table(
    "dim_shipping_company",
    {
        "shipping_company_id": "bigint",
        "company_name": "string",
        "created_at": "timestamp",
    },
)
STAR_TABLES = (LINES, PRODUCTS, SELLERS, COMPANIES)

DIMENSIONS = (
    Dimension("product", PRODUCTS, "product_id", "product_code"),
    Dimension("seller", SELLERS, "seller_id", "seller_name"),
    Dimension("shipping_company", COMPANIES, "shipping_company_id", "company_name"),
)

# Tombstones for rows that repair jobs removed from the star schema. Loads check these to avoid reinserting the rows.
PURGED_LINES = Table(
    "purged_lines",
    {
        **LINES.columns,
        "kept_line_id": "bigint",
        "kept_source_file": "string",
        "purged_at": "timestamp",
    },
)
PRODUCT_MERGES = Table(
    "product_merges",
    {
        "product_id": "bigint",
        "product_code": "string",
        "surviving_id": "bigint",
        "moved_lines": "bigint",
        "merged_at": "timestamp",
    },
)

# Lineage for each load: inserted lines by upload, and new dimension members once per upload that has them in a valid row.
IMPORT_LEDGER = Table(
    "import_ledger",
    {"run_id": "string", "upload_id": "bigint", "item": "string", "item_id": "bigint"},
)

# Maps a star schema table to the metadata tables that are copied and truncated along with it.
COMPANION_TABLES = {
    LINES.name: (LINES.month_list, PURGED_LINES, IMPORT_LEDGER),
    PRODUCTS.name: (PRODUCT_MERGES,),
}

# Unique key of the fact table: no two lines may share a source file name and row number.
SOURCE_KEY = ["source_file", "source_row_number"]

# Maps each required sheet header to the column that holds its raw cell values.
SHEET_HEADERS = {
    "Time": "time_text",
    "Product": "product",
    "Seller": "seller",
    "Unit Price": "unit_price",
    "Units": "units",
    "Total Price": "total_price",
    "Shipping Company": "shipping_company",
}
FIRST_DATA_ROW = 2
ROW_KEY = ["upload_id", "source_row_number"]

UPLOADS = Table(
    "sheet_uploads",
    {
        "upload_id": "bigint",
        "source_path": "string",
        "received_at": "timestamp",
        "header_cells": "array<string>",
        # Reason the file could not be read completely. Optional column; null if the file is intact.
        "damage": "string",
    },
)
SHEET_ROWS = Table(
    "sheet_rows",
    {
        "upload_id": "bigint",
        "source_row_number": "int",
        **dict.fromkeys(SHEET_HEADERS.values(), "string"),
    },
)
CSV_FILES = Table(
    "csv_files",
    {
        "file_id": "bigint",
        "source_path": "string",
        "received_at": "timestamp",
        "file_text": "string",
    },
)
WORKBOOK_FILES = Table(
    "workbook_files",
    {
        "file_id": "bigint",
        "source_path": "string",
        "received_at": "timestamp",
        "content": "binary",
    },
)
UNDO_REQUESTS = Table(
    "undo_requests",
    {"undo_id": "bigint", "wrong_upload_id": "bigint", "right_upload_id": "bigint"},
)
REQUESTS = Table(
    "report_requests",
    {
        "request_id": "bigint",
        "report_name": "string",
        "start_date": "string",
        "end_date": "string",
        "row_limit": "string",
        "tol": "string",
    },
)
