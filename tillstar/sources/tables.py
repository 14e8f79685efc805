"""Read tables from a data directory: a warehouse, or a plain directory with one ``<table>.parquet`` per table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.params import ParameterError, Period
from tillstar.schema import (
    COMPANION_TABLES,
    DIMENSIONS,
    LINES,
    SHEET_ROWS,
    STAR_TABLES,
    UPLOADS,
    Table,
)
from tillstar.sources.scratch import new_shared_path
from tillstar.sources.warehouse import Transaction, Manifest, Snapshot, Warehouse


class StarSchema(NamedTuple):
    """The sales lines fact table and its three dimensions, all read from the same snapshot."""

    lines: DataFrame
    products: DataFrame
    sellers: DataFrame
    companies: DataFrame

    @classmethod
    def of(cls, snapshot: Snapshot, period: Period | None = None) -> StarSchema:
        return cls(*(snapshot.read(table, period) for table in STAR_TABLES))

    @property
    def dimensions(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.products, self.sellers, self.companies

    def members(self) -> DataFrame:
        """Return the union of all three dimensions, with columns ``dimension``, ``name`` and ``member_id``."""
        member_dfs = (
            dimension_df.select(
                F.lit(dimension.label), dimension.name_column, dimension.id_column
            )
            for dimension, dimension_df in zip(DIMENSIONS, self.dimensions)
        )
        return reduce(DataFrame.union, member_dfs).toDF(
            "dimension", "name", "member_id"
        )

    def with_names(self, lines: DataFrame) -> DataFrame:
        """Left join the three dimension names onto ``lines``. A null or unmatched id gives a null name."""
        for dimension, dimension_df in zip(DIMENSIONS, self.dimensions):
            names = dimension_df.select(dimension.id_column, dimension.name_column)
            lines = lines.join(names, dimension.id_column, "left")
        return lines


class Sheets(NamedTuple):
    """Uploaded sheets from any file format: one row per upload, plus their data rows as strings.

    The schemas are ``schema.UPLOADS`` and ``schema.SHEET_ROWS``. Rows may contain duplicates.
    """

    uploads: DataFrame
    rows: DataFrame

    def without_repeats(self) -> Sheets:
        """Return the sheets with their rows deduplicated. This shuffles all cell data."""
        return Sheets(self.uploads, self.rows.distinct())

    def picked(self, uploads: DataFrame, how: str) -> Sheets:
        """Filter by ``upload_id``: ``how`` is left_semi to keep the sheets in ``uploads``, left_anti to drop them."""
        filtered_uploads = self.uploads.join(
            uploads.select("upload_id"), "upload_id", how
        )
        return Sheets(
            filtered_uploads, self.rows.join(filtered_uploads, "upload_id", "left_semi")
        )


def open_snapshot(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> Snapshot:
    """Return a consistent snapshot of the given tables in a data directory."""
    warehouse = Warehouse(spark, data_dir)
    snapshot = warehouse.snapshot()
    if not snapshot.version:
        paths = {
            table.name: [f"{warehouse.root}/{table.name}.parquet"] for table in tables
        }
        return Snapshot(
            spark,
            Manifest(
                tables={table.name: asdict(table) for table in tables}, paths=paths
            ),
        )
    missing_tables = [table.name for table in tables if not snapshot.has(table)]
    if missing_tables:
        raise FileNotFoundError(
            f"the warehouse at {data_dir} has no table {', '.join(missing_tables)}"
        )
    return snapshot


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Table, period: Period | None = None
) -> list[DataFrame]:
    snapshot = open_snapshot(spark, data_dir, tables)
    return [snapshot.read(table, period) for table in tables]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, data_dir, table)[0]


def read_lines(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    return read_tables(spark, data_dir, LINES, period=period)[0]


def read_star_schema(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> StarSchema:
    return StarSchema.of(open_snapshot(spark, data_dir, STAR_TABLES), period)


def read_sheets(spark: SparkSession, data_dir: str) -> Sheets:
    return Sheets(*read_tables(spark, data_dir, UPLOADS, SHEET_ROWS))


def open_warehouse(spark: SparkSession, warehouse_dir: str | None = None) -> Warehouse:
    """Open the warehouse at ``warehouse_dir``, or a new one in the shared directory if none is given."""
    return Warehouse(spark, warehouse_dir or new_shared_path(spark, "warehouse"))


def open_working_copy(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    tables: Sequence[Table] = STAR_TABLES,
) -> Warehouse:
    """Open a writable warehouse, shallow-cloning any missing tables from ``data_dir``.

    A clone references the source files until a transaction rewrites them, so no data is copied,
    whatever the table size. Nothing is written to ``data_dir`` unless it is the warehouse itself.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    if (
        warehouse.root == Warehouse(spark, data_dir).root
        and not warehouse.snapshot().version
    ):
        raise ParameterError(
            f"{data_dir} is a plain folder, which cannot be changed in place"
        )

    def clone_missing_tables(txn: Transaction) -> None:
        missing_tables = [table for table in tables if not txn.has(table)]
        source = open_snapshot(spark, data_dir, missing_tables)
        for table in missing_tables:
            txn.attach(table, source.paths(table))
            # Read the table to fail fast on an invalid path, before that path is committed.
            txn.read(table)
            for companion in filter(source.has, COMPANION_TABLES.get(table.name, ())):
                txn.attach(companion, source.paths(companion))

    warehouse.commit("copy", clone_missing_tables)
    return warehouse
