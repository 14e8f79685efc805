"""Skew-safe row numbers, running totals and lag values for groups of any size.

A window function sends each whole group to one task. These operators first range-partition the rows
into sorted, evenly sized slices, so a large group spans many slices. Windows then run within each
slice, and a small carry-over table propagates a group's state between slices. Only a slice's first
group can start in an earlier slice, so that table has at most one row per slice and is safe to broadcast.

``order_by`` must uniquely order the rows in each group, and the ``within`` columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import materialize

SortOrder = Sequence[Column | str]

_SLICE_COLUMN = "_slice"
_SLICE_POSITION_COLUMN = "_place"


class _SortedSlices:
    """Rows range-partitioned into sorted slices. ``piece`` is the key for one group's rows within one slice."""

    def __init__(self, df: DataFrame, order_by: SortOrder, within: Sequence[str]):
        sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
            *within, *order_by
        )
        indexed_df = sorted_df.withColumns(
            {
                _SLICE_COLUMN: F.spark_partition_id(),
                _SLICE_POSITION_COLUMN: F.monotonically_increasing_id(),
            }
        )
        # Range boundaries are sampled, so materialize to ensure both downstream branches see the same slices.
        self.rows = materialize(indexed_df)
        self.piece = [*within, _SLICE_COLUMN]
        self.in_piece = Window.partitionBy(*self.piece).orderBy(_SLICE_POSITION_COLUMN)

    def one_per_task(self) -> DataFrame:
        """Repartition by slice ID for the ``in_piece`` window. Hash partitioning would spread slices unevenly across tasks."""
        return self.rows.repartitionById(
            get_shuffle_partitions(self.rows.sparkSession), _SLICE_COLUMN
        )


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    totals: dict[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named non-null expression in ``totals``."""
    slices = _SortedSlices(df, order_by, within)
    running_window = slices.in_piece.rowsBetween(Window.unboundedPreceding, 0)
    result_df = slices.one_per_task().withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )
    preceding_slices_window = (
        Window.partitionBy(*within)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        slices.rows.groupBy(*slices.piece)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .select(
            *slices.piece,
            *(
                F.sum(name).over(preceding_slices_window).alias(f"_before_{name}")
                for name in totals
            ),
        )
        .dropna()
    )
    result_df = result_df.join(
        F.broadcast(offsets_df), slices.piece, "left"
    ).withColumns(
        {name: F.col(name) + F.zeroifnull(f"_before_{name}") for name in totals}
    )
    return result_df.select(*df.columns, *totals)


def with_position(
    df: DataFrame, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number within each group."""
    return with_running_totals(df, order_by, {"position": F.lit(1)}, within)


def with_previous_row(
    df: DataFrame, order_by: SortOrder, columns: Sequence[str], within: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row, or null for a group's first row."""
    slices = _SortedSlices(df, order_by, within)
    row_struct = F.struct(*columns)
    result_df = slices.one_per_task().withColumn(
        "previous", F.lag(row_struct).over(slices.in_piece)
    )
    last_positions_df = slices.rows.groupBy(_SLICE_COLUMN).agg(
        F.max(_SLICE_POSITION_COLUMN).alias(_SLICE_POSITION_COLUMN)
    )
    next_slice = (
        F.lead(_SLICE_COLUMN).over(Window.orderBy(_SLICE_COLUMN)).alias(_SLICE_COLUMN)
    )
    last_rows_df = slices.rows.join(
        F.broadcast(last_positions_df), _SLICE_POSITION_COLUMN, "left_semi"
    )
    carry_over_df = last_rows_df.select(
        *within, next_slice, row_struct.alias("_carried")
    )
    result_df = result_df.join(
        F.broadcast(carry_over_df), slices.piece, "left"
    ).withColumn("previous", F.coalesce("previous", "_carried"))
    return result_df.select(*df.columns, "previous")


def top_n_per_group(
    df: DataFrame, order_by: SortOrder, limit: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their ``position``.

    For limits up to 1,000, Spark applies the limit within each task before the shuffle, so
    group size does not matter.
    """
    if not within:
        df = df.orderBy(*order_by).limit(limit)
    return (
        df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy(*within).orderBy(*order_by)),
        )
        .filter(F.col("position") <= limit)
        .withColumn("position", F.col("position").cast("bigint"))
    )
