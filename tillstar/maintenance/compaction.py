"""Compaction of the small files left by frequent small loads, without changing any rows.

A *partition* is one month of a dated table, or the whole of any other table. Partitions never share a file.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import format_month, to_utc_date
from tillstar.params import require_at_least
from tillstar.schema import DIMENSIONS, LINES, TOTAL_TYPE, Table
from tillstar.session import run_concurrently
from tillstar.sources.files import without_wildcards
from tillstar.sources.tables import StarSchema
from tillstar.sources.warehouse import Transaction, Snapshot, Warehouse, month_of

TARGET_FILE_BYTES = 128 << 20

# The number of files in each partition of a table, keyed by period.
FileCounts = dict[str, int]


def compact_tables(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> dict[tuple[str, ...], FileCounts]:
    """Rewrite every partition whose files average under half of ``target_bytes`` into files of about the target size.

    Attached history is first partitioned by month, so the table no longer depends on its source files. Each table is
    rewritten atomically, so readers see every row exactly once even if the run is interrupted. A rerun is a no-op.

    Returns the file counts before merging, keyed by each table's paths at that point.
    """
    require_at_least(1, target_bytes=target_bytes)
    for table in warehouse.snapshot().tables():
        warehouse.commit(
            f"compact {table.name}", partial(_partition_history_by_month, table)
        )
    # Partitioning may have appended to the month lists, so take a fresh snapshot of all tables.
    return dict(
        warehouse.commit(
            f"compact {table.name}", partial(_merge_files, table, target_bytes)
        )
        for table in warehouse.snapshot().tables()
    )


def _partition_history_by_month(table: Table, change: Transaction) -> None:
    if attached_paths := [
        path for path in change.paths(table) if month_of(path) is None
    ]:
        change.detach(table, attached_paths)
        change.append(table, change.scan(table, attached_paths))


def _merge_files(
    table: Table, target_bytes: int, change: Transaction
) -> tuple[tuple[str, ...], FileCounts]:
    def compact_partition(period: str, n_bytes: int) -> None:
        paths = [path for path in change.paths(table) if month_of(path) == period]
        change.detach(table, paths)
        change.append(
            table,
            change.scan(table, paths),
            files=max(round(n_bytes / target_bytes), 1),
            moved=True,
        )

    paths_before = change.paths(table)
    # Safe to collect: at most one row per calendar month.
    file_stats = get_file_stats(change, table).collect()
    files_before = {row.period: row.files for row in file_stats}
    # Small files are mostly footer overhead, so the merged files may be small enough to need another pass.
    while fragmented := {
        period: n_bytes
        for period, n_files, n_bytes in file_stats
        if n_files > math.ceil(2 * n_bytes / target_bytes)
    }:
        run_concurrently(
            change.spark,
            [
                partial(compact_partition, *partition)
                for partition in fragmented.items()
            ],
        )
        file_stats = get_file_stats(change, table, *fragmented).collect()
    if (
        table.listed_by
        and not change.has(table.month_list)
        and change.paths(table) != paths_before
    ):
        change.start_month_list(table)
        _merge_files(table.month_list, target_bytes, change)
    return tuple(paths_before), files_before


def get_file_stats(snapshot: Snapshot, table: Table, *periods: str) -> DataFrame:
    """Return ``period``, ``files`` and ``bytes`` from the storage listing for the given partitions (default: all)."""
    paths = [
        without_wildcards(path)
        for path in snapshot.paths(table)
        if not periods or month_of(path) in periods
    ]
    listing = snapshot.spark.read.format("binaryFile").load(paths)
    month = F.regexp_extract("path", r".*/month=([^/]*)/", 1).alias("period")
    return listing.groupBy(month).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact_and_verify(
    warehouse: Warehouse, original: StarSchema, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a warehouse and return control totals and file counts for each partition of its star schema.

    ``changed_rows`` counts the rows that were lost, added or modified in any column, compared with ``original``.
    """
    snapshot_before = warehouse.snapshot()
    file_counts_by_paths = compact_tables(warehouse, target_bytes)
    snapshot_after = warehouse.snapshot()

    def get_files_before(table: Table) -> Column:
        counts = file_counts_by_paths.get(tuple(snapshot_before.paths(table)))
        # The table was partitioned by month or modified by another writer before its files were counted.
        if counts is None:
            counts = {
                row.period: row.files
                for row in get_file_stats(snapshot_before, table).collect()
            }
        counts_by_period = F.create_map(*map(F.lit, chain(*counts.items()))).cast(
            "map<string, bigint>"
        )
        return F.try_element_at(counts_by_period, "period")

    def audit_table(
        table: Table,
        expected: DataFrame,
        id_column: str,
        load_time_column: str,
        revenue: Column,
    ) -> DataFrame:
        period = (
            format_month(table.dated_by) if table.dated_by else F.lit("all")
        ).alias("period")
        actual = snapshot_after.read(table)
        totals = actual.groupBy(period).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(to_utc_date(load_time_column)).alias("load_count"),
            F.sum(F.col(id_column).cast("decimal(28,0)")).alias("id_sum"),
            revenue.cast(TOTAL_TYPE).alias("revenue"),
        )
        signed_rows = actual.withColumn("sign", F.lit(1)).unionByName(
            expected.withColumn("sign", F.lit(-1))
        )
        unmatched = (
            signed_rows.groupBy(*table.columns)
            .agg(F.sum("sign").alias("surplus"))
            .filter("surplus != 0")
        )
        return (
            totals.join(
                unmatched.groupBy(period).agg(
                    F.count_distinct(id_column).alias("changed")
                ),
                "period",
                "full",
            )
            .withColumn("files_before", get_files_before(table))
            .join(
                get_file_stats(snapshot_after, table).toDF(
                    "period", "files_after", "bytes_after"
                ),
                "period",
                "left",
            )
            .withColumns(
                {
                    "table_name": F.lit(table.name),
                    "changed_rows": F.zeroifnull("changed"),
                }
            )
            .select(
                "table_name",
                *totals.columns,
                "changed_rows",
                "files_before",
                "files_after",
                "bytes_after",
            )
        )

    dimension_audits = (
        audit_table(
            dimension.table, members, dimension.id_column, "created_at", F.lit(None)
        )
        for dimension, members in zip(DIMENSIONS, original.dimensions)
    )
    fact_audit = audit_table(
        LINES, original.lines, "line_id", "ingested_at", F.sum("line_total")
    )
    return reduce(DataFrame.union, dimension_audits, fact_audit)
