"""Aggregations and joins over many overlapping date ranges at once.

A range join would compare every day with every period. Instead, each period is split into tiles (its
whole months plus the remaining days at either end) and equi-joined to rows keyed at both grains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import calendar_months_between

PERIOD_COLUMNS = ["start_date", "end_date"]


def sum_over_periods(
    periods_df: DataFrame,
    daily_df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum the ``measures`` of ``daily_df`` over each distinct ``start_date`` to ``end_date`` range in ``periods_df``.

    ``daily_df`` has one row per ``sale_date`` and ``by`` key. Periods with no matching rows are omitted.
    """
    sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
    tile_totals_df = (
        _explode_to_day_and_month_tiles(daily_df).groupBy("tile", *by).agg(*sum_exprs)
    )
    return (
        tile_totals_df.join(_split_periods_into_tiles(periods_df), "tile")
        .groupBy(*PERIOD_COLUMNS, *by)
        .agg(*sum_exprs)
    )


def join_rows_to_periods(periods_df: DataFrame, df: DataFrame) -> DataFrame:
    """Join each row of ``df`` to every distinct period containing its ``sale_date``, adding the period's bounds."""
    return (
        _explode_to_day_and_month_tiles(df)
        .join(_split_periods_into_tiles(periods_df), "tile")
        .drop("tile")
    )


def _explode_to_day_and_month_tiles(df: DataFrame) -> DataFrame:
    tiles = F.array(
        _make_tile(F.col("sale_date"), False),
        _make_tile(F.trunc("sale_date", "month"), True),
    )
    return df.withColumn("tile", F.explode(tiles))


def _make_tile(first_day: Column, is_whole_month: bool) -> Column:
    return F.struct(
        first_day.alias("first_day"), F.lit(is_whole_month).alias("whole_month")
    )


def _split_periods_into_tiles(periods_df: DataFrame) -> DataFrame:
    first_month = F.trunc("start_date", "month")
    max_month_offset = calendar_months_between("end_date", "start_date")
    months = F.transform(
        F.sequence(F.lit(0), max_month_offset),
        lambda offset: F.add_months(first_month, offset),
    )

    month_start = F.col("month")
    month_end = F.last_day("month")
    overlap_start = F.greatest(month_start, "start_date")
    overlap_end = F.least(month_end, "end_date")
    day_tiles = F.transform(
        F.sequence(overlap_start, overlap_end), lambda day: _make_tile(day, False)
    )
    tiles = F.when(
        (overlap_start == month_start) & (overlap_end == month_end),
        F.array(_make_tile(month_start, True)),
    ).otherwise(day_tiles)
    return (
        periods_df.select(*PERIOD_COLUMNS)
        .filter("start_date <= end_date")
        .distinct()
        .withColumn("month", F.explode(months))
        .select(*PERIOD_COLUMNS, F.explode(tiles).alias("tile"))
    )
