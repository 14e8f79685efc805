"""Data-quality faults across the full history, by line, unmatched id, source file and tolerance."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import faults
from tillstar.functions.dates import MONTH_COLUMN, month_start
from tillstar.functions.measures import line_measures, total
from tillstar.params import DEFAULT_TOLERANCE, Tolerance
from tillstar.schema import DIMENSIONS, LINES, PRODUCTS, SELLERS, SOURCE_KEY, Dimension
from tillstar.sources.tables import read_lines, read_star_schema, read_tables

SWEEP_TOLERANCES = [
    Decimal(text) for text in ("0.00", "0.01", "0.05", "0.10", "0.50", "1.00", "5.00")
]


def flag_lines(lines: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return the faulty lines with ``expected_total``, ``diff`` and one flag column per fault type."""
    flags = faults.fault_flags(tolerance)
    return lines.filter(faults.is_faulty(tolerance)).withColumns(
        {"expected_total": faults.expected_total(), "diff": faults.total_diff()}
        | {fault: flags[fault] for fault in faults.WARNING_FAULTS}
    )


def flagged_lines(
    spark: SparkSession, data_dir: str, *, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return every faulty line with its source file and row number. Names are null for unmatched ids."""
    lines, products, sellers = read_tables(spark, data_dir, LINES, PRODUCTS, SELLERS)
    enriched_lines = (
        flag_lines(lines, tolerance)
        .join(products, "product_id", "left")
        .join(sellers, "seller_id", "left")
    )
    return enriched_lines.select(
        *(
            "line_id",
            *SOURCE_KEY,
            "sale_date",
            "product_code",
            "seller_name",
            "expected_total",
            "diff",
        ),
        *faults.WARNING_FAULTS,
    )


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned foreign keys and their sales totals, identifying the dimension rows to restore."""
    star = read_star_schema(spark, data_dir)
    date_bounds = [
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    ]

    def find_unmatched_ids(dimension: Dimension, members: DataFrame) -> DataFrame:
        id_column = dimension.id_column
        totals_by_id = (
            star.lines.filter(F.isnotnull(id_column))
            .groupBy(id_column)
            .agg(*line_measures(), *date_bounds)
        )
        return totals_by_id.join(members, id_column, "left_anti").select(
            F.lit(dimension.label).alias("dimension"),
            F.col(id_column).alias("member_id"),
            *("line_count", "revenue", "first_sale_date", "last_sale_date"),
        )

    return reduce(DataFrame.union, map(find_unmatched_ids, DIMENSIONS, star.dimensions))


def quality_by_source_file(
    spark: SparkSession, data_dir: str, *, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return a quality scorecard per source file, with the amounts over- and undercharged on mismatched lines."""
    diff = F.col("mismatch")
    return (
        read_lines(spark, data_dir)
        .withColumn(
            "mismatch", F.when(faults.mismatched(tolerance), faults.total_diff())
        )
        .groupBy("source_file")
        .agg(
            F.count("*").alias("line_count"),
            *faults.fault_counts(tolerance),
            total(F.when(diff > 0, diff), faults.DIFF_TOTAL_TYPE).alias("overcharged"),
            total(F.when(diff < 0, -diff), faults.DIFF_TOTAL_TYPE).alias(
                "undercharged"
            ),
        )
        .select(
            "source_file",
            "line_count",
            *faults.FAULT_COUNT_COLUMNS.values(),
            faults.quality_status(),
            "overcharged",
            "undercharged",
        )
    )


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flagged line count and their summed absolute differences per month and candidate tolerance."""
    abs_diff = F.col("gap")
    # Bucket each line by the highest tolerance it exceeds, so that it is aggregated only once.
    tolerance_bucket = F.coalesce(
        *(
            F.when(abs_diff > tolerance, tolerance)
            for tolerance in reversed(SWEEP_TOLERANCES)
        )
    )
    is_flagged = F.col("band") >= F.col("tol")
    return (
        read_lines(spark, data_dir)
        .select(month_start(), F.abs(faults.total_diff()).alias("gap"))
        .groupBy(MONTH_COLUMN, tolerance_bucket.alias("band"))
        .agg(F.count("*").alias("lines"), F.sum(abs_diff).alias("gaps"))
        .withColumn(
            "tol", F.explode(F.lit(SWEEP_TOLERANCES).cast("array<decimal(3,2)>"))
        )
        .groupBy(MONTH_COLUMN, "tol")
        .agg(
            F.sum("lines").alias("line_count"),
            total(F.when(is_flagged, F.col("lines")), "bigint").alias(
                "mismatched_count"
            ),
            total(F.when(is_flagged, F.col("gaps")), faults.DIFF_TOTAL_TYPE).alias(
                "gap_sum"
            ),
        )
    )
