"""Staging of sheets, which are cleaned and validated once for use by any load mode."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.ingest import cleaning
from tillstar.schema import ROW_KEY, SOURCE_KEY
from tillstar.session import run_concurrently
from tillstar.sources.scratch import ScratchDir
from tillstar.sources.tables import Sheets

ARRIVAL_ORDER = ["received_at", "upload_id"]

# monotonically_increasing_id stores the row index in this many low bits and the partition id above them.
_INDEX_BITS = 33


@dataclass(frozen=True)
class StagedBatch:
    """A batch of cleaned and validated sheets.

    ``rows`` holds the cleaned rows, including duplicates. Each has a unique ``serial`` in ``[0, span)``,
    used to derive surrogate ids. As with a database sequence, ids are unique but may have gaps, and
    assigning them requires no sort and no coordination between tasks.
    """

    rows: DataFrame
    uploads: DataFrame
    span: int
    scratch: ScratchDir

    @cached_property
    def sound_uploads(self) -> DataFrame:
        return cleaning.sound_uploads(self.uploads)

    @cached_property
    def accepted_rows(self) -> DataFrame:
        return cleaning.accepted_rows(self.rows, self.sound_uploads)


def stage_sheets(
    sheets: Sheets,
    scratch: ScratchDir,
    zone: str = "UTC",
    time_forms: str = "strict",
    keep_cells: bool = False,
) -> StagedBatch:
    """Clean and validate the sheets and write the results to ``scratch``, without accessing the warehouse.

    Rows are cleaned without a shuffle, so duplicates remain. Most loads remove them later with
    :func:`deduplicate_by_source_key`; the others stage ``sheets.without_repeats()``.
    """
    columns = [
        *ROW_KEY,
        *cleaning.VALUE_COLUMNS,
        "row_condition",
        "price_warning",
        "calc",
        "total",
    ]
    cleaned_df = cleaning.clean_rows(sheets.rows, zone, time_forms)
    rows = scratch.keep(
        cleaned_df.select(
            *columns,
            *(["cells"] if keep_cells else []),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    partition_id = F.shiftright("serial", _INDEX_BITS)
    row_index = F.col("serial").bitwiseAND(2**_INDEX_BITS - 1)
    bounds_df = rows.agg(
        F.zeroifnull(F.max(partition_id) + 1), F.zeroifnull(F.max(row_index) + 1)
    )
    (num_partitions, stride), uploads = run_concurrently(
        rows.sparkSession,
        [
            bounds_df.first,
            lambda: scratch.keep(cleaning.validate_uploads(sheets.uploads, rows)),
        ],
    )
    return StagedBatch(
        rows.withColumn("serial", partition_id * stride + row_index),
        uploads,
        num_partitions * stride,
        scratch,
    )


@contextmanager
def staged(
    sheets: Sheets,
    zone: str = "UTC",
    time_forms: str = "strict",
    keep_cells: bool = False,
) -> Iterator[StagedBatch]:
    """Run :func:`stage_sheets` in a scratch directory that is removed when the ``with`` block exits."""
    with ScratchDir(sheets.rows.sparkSession) as scratch:
        yield stage_sheets(sheets, scratch, zone, time_forms, keep_cells)


def deduplicate_by_source_key(df: DataFrame, latest: bool = False) -> DataFrame:
    """Keep the earliest received row per file name and row number, or the most recent if ``latest`` is set."""
    sort_order = [
        F.desc(column) if latest else F.asc(column) for column in ARRIVAL_ORDER
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*SOURCE_KEY).orderBy(*sort_order)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
