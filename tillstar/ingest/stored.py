"""Look up existing fact lines by source file name, using partition pruning to avoid a full scan.

Every load must know which of its rows already exist. Each commit that writes lines also indexes their file names
and months, so a load scans only the month partitions for its own file names, and none for a new file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.schema import LINES, PURGED_LINES, SOURCE_KEY
from tillstar.sources.warehouse import Snapshot, month_of


def read_pruned_fact_table(snapshot: Snapshot, uploads_df: DataFrame) -> DataFrame:
    """Read the fact table, skipping month partitions that contain none of the file names in ``uploads_df``."""
    if not snapshot.has(LINES.month_list):
        return snapshot.read(LINES)
    file_months_df = snapshot.read(LINES.month_list).join(
        uploads_df, "source_file", "left_semi"
    )
    # Safe to collect: at most one row per calendar month.
    months = {
        month for month, in file_months_df.select("sale_month").distinct().collect()
    }
    # Attached history is not partitioned by month, so it may contain any of these months.
    paths = [
        path
        for path in snapshot.paths(LINES)
        if months and month_of(path) in {None, *months}
    ]
    return snapshot.scan(LINES, paths)


def find_existing_lines(snapshot: Snapshot, uploads_df: DataFrame) -> DataFrame:
    """Return the existing fact lines whose source file name appears in ``uploads_df``.

    A load is usually tiny compared with the history. In that case Spark broadcasts the file names
    and filters the lines in the scan stage, avoiding a shuffle.
    """
    return read_pruned_fact_table(snapshot, uploads_df).join(
        uploads_df.select("source_file"), "source_file", "left_semi"
    )


def exclude_purged_rows(snapshot: Snapshot, rows_df: DataFrame) -> DataFrame:
    """Drop rows whose source key matches a line that was purged as a duplicate."""
    return rows_df.join(snapshot.read(PURGED_LINES), SOURCE_KEY, "left_anti")
