"""Datasets for the six dashboard panels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.faults import fault_flags
from tillstar.functions.measures import MEASURE_TYPES, total
from tillstar.params import (
    CAPPED_TOLERANCE,
    DEFAULT_TOLERANCE,
    PRODUCT_LIMIT,
    DateLike,
    Period,
    Tolerance,
)
from tillstar.quality.period import get_earliest_faulty_lines
from tillstar.reports.breakdown import Breakdown
from tillstar.reports.rankings import get_top_products, rank_sellers, rank_shipping
from tillstar.schema import LINES, STAR_TABLES
from tillstar.sources.tables import StarSchema, open_snapshot

TRAILING_DAYS = 7


def build_dashboard_panels(
    star: StarSchema, top_count: int, tolerance: Tolerance
) -> DataFrame:
    """Build all panels from the fact table and union them, with one row per ``panel`` and ``position``."""
    totals = Breakdown(star.lines)
    samples = get_earliest_faulty_lines(star, tolerance, top_count)
    panels = [
        _format_panel(
            "summary", totals.overall().withColumn("position", F.lit(1)), F.lit("all")
        ),
        _format_panel(
            "sellers",
            rank_sellers(totals.by("seller_id"), star.sellers),
            F.col("seller_name"),
        ),
        _format_panel(
            "products",
            get_top_products(totals.by("product_id"), star.products, top_count),
            F.col("product_code"),
        ),
        _format_panel(
            "shipping",
            rank_shipping(totals.by("shipping_company_id"), star.companies),
            F.col("shipping_company"),
        ),
        _format_panel(
            "quality", _aggregate_by_fault(star.lines, tolerance), F.col("fault")
        ),
        _format_panel(
            "samples",
            samples.selectExpr("*", "line_total AS revenue", "1 AS line_count"),
            F.col("product_code"),
        ),
    ]
    return reduce(DataFrame.union, panels)


def _format_panel(panel_name: str, df: DataFrame, label: Column) -> DataFrame:
    return df.select(
        F.lit(panel_name).alias("panel"),
        F.col("position").cast("bigint"),
        label.alias("label"),
        *(
            F.col(measure).cast(data_type)
            for measure, data_type in MEASURE_TYPES.items()
        ),
    )


def _aggregate_by_fault(lines: DataFrame, tolerance: Tolerance) -> DataFrame:
    fault_aggregates = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(fault).alias("fault"),
            total(F.when(flag, F.col("line_total"))).alias("revenue"),
            total(F.when(flag, F.col("units"))).alias("units"),
            F.count_if(flag).alias("line_count"),
        )
        for position, (fault, flag) in enumerate(
            fault_flags(tolerance).items(), start=1
        )
    ]
    return lines.agg(F.array(*fault_aggregates).alias("faults")).select(
        F.inline("faults")
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    last_day: DateLike | None = None,
    top_count: int = PRODUCT_LIMIT.default,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Return the summary, sellers, products, shipping, quality and samples panels for the trailing seven days.

    The period ends on ``last_day``, which defaults to the latest sale date, or today if there are no sales.
    All panels are computed from one snapshot, so concurrent loads do not affect them.
    """
    PRODUCT_LIMIT.check(top_count)
    CAPPED_TOLERANCE.check(tolerance)
    snapshot = open_snapshot(spark, data_dir, STAR_TABLES)
    if last_day is None:
        last_day = snapshot.last_date(LINES)
    return build_dashboard_panels(
        StarSchema.of(snapshot, Period.trailing(TRAILING_DAYS, last_day)),
        top_count,
        tolerance,
    )
