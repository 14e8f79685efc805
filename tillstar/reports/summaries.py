"""Aggregate revenue, units and line counts by period, day and week. Faulty lines are included."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import WEEK_COLUMN, week_start
from tillstar.functions.measures import line_measures
from tillstar.params import DEFAULT_YEAR, DateLike, Period
from tillstar.schema import LINES
from tillstar.sources.tables import open_snapshot, read_lines

# A typical week, a week when the business was closed, and a reversed date range.
DEFAULT_PERIODS = (
    ("2026-01-12", "2026-01-18"),
    ("2025-08-11", "2025-08-17"),
    ("2026-01-18", "2026-01-12"),
)


def summarize_period(
    lines: DataFrame, period: Period, null_on_empty: bool = False
) -> DataFrame:
    """Aggregate a period into exactly one row. Sums for an empty period are 0, or null if ``null_on_empty``."""
    summary = lines.filter(period.holds()).agg(*period.bounds(), *line_measures())
    if not null_on_empty:
        return summary
    return summary.withColumns(
        {
            name: F.when(F.col("line_count") > 0, F.col(name))
            for name in ("revenue", "units")
        }
    )


def period_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike = DEFAULT_YEAR.start,
    end_date: DateLike = DEFAULT_YEAR.end,
) -> DataFrame:
    """Return total revenue, units and line count for a period, or zeros if it has no lines."""
    period = Period.parse(start_date, end_date)
    return summarize_period(read_lines(spark, data_dir, period), period)


def period_summary_null_on_empty(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[tuple[DateLike, DateLike]] = DEFAULT_PERIODS,
) -> DataFrame:
    """Summarize a small number of periods, using null sums to distinguish empty periods from those that sum to zero."""
    snapshot = open_snapshot(spark, data_dir, [LINES])
    parsed_periods = [Period.parse(*bounds) for bounds in periods]
    return reduce(
        DataFrame.union,
        (
            summarize_period(snapshot.read(LINES, period), period, True)
            for period in parsed_periods
        ),
    )


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and line count for each day with sales, ordered by date."""
    return (
        read_lines(spark, data_dir)
        .groupBy("sale_date")
        .agg(*line_measures())
        .orderBy("sale_date")
    )


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units and line count for each Monday-to-Sunday week with sales, ordered by date."""
    return (
        read_lines(spark, data_dir)
        .groupBy(week_start())
        .agg(*line_measures())
        .orderBy(WEEK_COLUMN)
    )
