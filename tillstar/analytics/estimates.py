"""Approximate aggregates computed from sketches, whose size is bounded regardless of the number of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import MONTH_COLUMN, month_start
from tillstar.reports.rankings import with_shipping_label
from tillstar.schema import AMOUNT_TYPE, COMPANIES, LINES
from tillstar.sources.outputs import resolve_output_dir, publish_table
from tillstar.sources.tables import read_lines, read_tables

# Key columns for each distinct count, by output column name.
DISTINCT_COUNT_COLUMNS = {
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "seller_products": ["seller_id", "product_id"],
}
# 2^14 registers give a standard error of 0.8%, so a 5% error is a six-sigma event.
HLL_LG_CONFIG_K = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an estimate is at most the group size divided by this value.
QUANTILE_ACCURACY = 4_000

# The sketch overcounts by under 0.05% of a month's lines and never undercounts. This threshold therefore
# includes every product on at least 0.5% of the lines and none below 0.4%, so at most 250 can qualify.
MIN_FREQUENT_SHARE = 0.0045
MAX_FREQUENT_PRODUCTS = 250
MAX_TRACKED_PRODUCTS = 6_000


def build_daily_sketches(lines_df: DataFrame) -> DataFrame:
    """Return one bounded-size row per day with its ``line_count`` and a HyperLogLog sketch per distinct count."""
    sketch_aggs = [
        F.hll_sketch_agg(F.xxhash64(*key_cols), HLL_LG_CONFIG_K).alias(name)
        for name, key_cols in DISTINCT_COUNT_COLUMNS.items()
    ]
    return lines_df.groupBy("sale_date").agg(
        F.count("*").alias("line_count"), *sketch_aggs
    )


def estimate_active_counts(sketches_df: DataFrame) -> DataFrame:
    """Merge the daily sketches into distinct count estimates at day, week, month and all-time grain."""
    periods_expr = """stack(4, 'day', sale_date, 'week', trunc(sale_date, 'week'),
                          'month', trunc(sale_date, 'month'), 'all', NULL) AS (grain, period)"""
    return (
        sketches_df.selectExpr("*", periods_expr)
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("sale_date")).alias("period_start"),
            F.sum("line_count").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in DISTINCT_COUNT_COLUMNS
            ),
        )
        .drop("period")
    )


def approx_active_counts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct products, sellers and seller-product pairs per period, to within 5%.

    The daily sketches are written to ``<output_dir>/daily_activity_sketches``.
    """
    sketches_df = build_daily_sketches(read_lines(spark, data_dir))
    return estimate_active_counts(
        publish_table(
            sketches_df,
            resolve_output_dir(spark, output_dir, "daily_activity_sketches"),
        )
    )


def approx_line_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 line total per month and shipping company, with rank error within 0.1%."""
    lines_df, companies_df = read_tables(spark, data_dir, LINES, COMPANIES)
    # A double preserves all twelve digits of an amount, so each estimate casts back to an actual line total.
    percentiles = F.percentile_approx(
        F.col("line_total").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_shipping_label(lines_df, companies_df)
        .groupBy(month_start(), "shipping_company")
        .agg(F.count("*").alias("line_count"), percentiles.alias("estimates"))
        .withColumns(
            {
                name: F.get("estimates", index).cast(AMOUNT_TYPE)
                for index, name in enumerate(QUANTILES)
            }
        )
        .drop("estimates")
    )


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products on roughly 0.5% or more of each month's lines, without counting every product."""
    top_k = F.expr(
        f"approx_top_k(product_id, {MAX_FREQUENT_PRODUCTS}, {MAX_TRACKED_PRODUCTS})"
    )
    return (
        read_lines(spark, data_dir)
        .groupBy(month_start())
        .agg(F.count("*").alias("month_lines"), top_k.alias("most_frequent"))
        .select(
            MONTH_COLUMN,
            F.inline("most_frequent").alias("product_id", "estimated_lines"),
            "month_lines",
        )
        .filter(F.col("estimated_lines") >= F.col("month_lines") * MIN_FREQUENT_SHARE)
    )
