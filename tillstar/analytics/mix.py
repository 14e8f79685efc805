"""Revenue mix by seller, product and shipping company, and its month-over-month change."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.conditions import first_matching_label
from tillstar.functions.dates import MONTH_COLUMN, month_start
from tillstar.functions.measures import (
    line_measures,
    coalesce_zero,
    rollup_measures,
    total,
)
from tillstar.operators.ordering import with_running_totals
from tillstar.params import PRODUCT_LIMIT
from tillstar.reports.rankings import (
    get_top_products,
    order_by_revenue,
    with_shipping_label,
)
from tillstar.schema import COMPANIES, LINES, PRODUCTS, SELLERS, TOTAL_TYPE
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_lines, read_tables

# Exclusive upper bound per class on the cumulative revenue share of higher-ranked products; the rest is class C.
ABC_SHARE_THRESHOLDS = {"A": Decimal("0.80"), "B": Decimal("0.95")}


def top_products_per_seller(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Return each seller's top products, with their share of that seller's revenue from known products."""
    PRODUCT_LIMIT.check(limit)
    lines_df, products_df, sellers_df = read_tables(
        spark, data_dir, LINES, PRODUCTS, SELLERS
    )
    totals_df = materialize(
        lines_df.groupBy("seller_id", "product_id").agg(*line_measures())
    )
    matched_df = totals_df.join(products_df, "product_id", "left_semi")
    seller_revenue_df = matched_df.groupBy("seller_id").agg(
        F.sum("revenue").alias("whole")
    )
    return (
        get_top_products(totals_df, products_df, limit, ["seller_id"])
        .join(seller_revenue_df, "seller_id")
        .join(sellers_df, "seller_id")
        .selectExpr(
            *("seller_name", "position", "product_code", "revenue", "units"),
            "try_divide(double(revenue), double(whole)) AS revenue_share",
        )
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of totals by month, seller and shipping company. Rolled-up dimensions are null."""
    lines_df, sellers_df, companies_df = read_tables(
        spark, data_dir, LINES, SELLERS, COMPANIES
    )
    # Pre-aggregate to the finest grain, because the cube expands each input row eight times.
    aggregated_df = lines_df.groupBy(
        month_start(), "seller_id", "shipping_company_id"
    ).agg(*line_measures())
    labelled_df = with_shipping_label(
        aggregated_df.join(sellers_df, "seller_id"), companies_df
    )
    return labelled_df.cube(MONTH_COLUMN, "seller_name", "shipping_company").agg(
        *rollup_measures()
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and classify them A, B or C by cumulative share, or N if revenue is not positive."""
    lines_df, products_df = read_tables(spark, data_dir, LINES, PRODUCTS)
    revenue_df = lines_df.groupBy("product_id").agg(*line_measures())
    catalogue_df = products_df.join(revenue_df, "product_id", "left").select(
        "product_code", coalesce_zero("revenue").alias("revenue")
    )

    positive_revenue = F.greatest("revenue", F.lit(0))
    ranked_df = with_running_totals(
        catalogue_df,
        order_by_revenue("product_code"),
        {"position": F.lit(1), "so_far": positive_revenue},
    )
    revenue_ahead = F.col("revenue_ahead")
    total_revenue = ranked_df.agg(total(positive_revenue)).scalar()
    class_conditions = {"N": F.col("revenue") <= 0} | {
        name: revenue_ahead < total_revenue * share
        for name, share in ABC_SHARE_THRESHOLDS.items()
    }
    return ranked_df.select(
        "product_code",
        "position",
        "revenue",
        (F.col("so_far") - positive_revenue).cast(TOTAL_TYPE).alias("revenue_ahead"),
    ).withColumn("abc_class", first_matching_label(class_conditions, otherwise="C"))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the month-over-month revenue change into gained products, lost products, volume and price effects."""
    monthly_df = (
        read_lines(spark, data_dir)
        .filter("units > 0 AND line_total >= 0")
        .groupBy("product_id", month_start())
        .agg(*line_measures())
    )
    # Emit each total twice: as its own month's value (r1, u1) and as the next month's baseline (r0, u0).
    month_over_month_df = (
        monthly_df.selectExpr("*", "explode(array(0, 1)) AS age")
        .groupBy("product_id", F.add_months(MONTH_COLUMN, "age").alias(MONTH_COLUMN))
        .agg(
            F.expr("max(IF(age = 0, revenue, NULL)) AS r1"),
            F.expr("max(IF(age = 0, units, NULL)) AS u1"),
            F.expr("max(IF(age = 1, revenue, NULL)) AS r0"),
            F.expr("max(IF(age = 1, units, NULL)) AS u0"),
        )
    )
    return (
        month_over_month_df.groupBy(MONTH_COLUMN)
        .agg(
            F.sum("r1").cast(TOTAL_TYPE).alias("revenue"),
            total("r0").alias("previous_revenue"),
            total(F.expr("IF(r0 IS NULL, r1, NULL)")).alias("gained_revenue"),
            total(F.expr("IF(r1 IS NULL, r0, NULL)")).alias("lost_revenue"),
            total(F.expr("double((u1 - u0) * r0) / u0"), "double").alias(
                "volume_effect"
            ),
            total(F.expr("double(r1 * u0 - u1 * r0) / u0"), "double").alias(
                "price_effect"
            ),
        )
        .filter("revenue IS NOT NULL")
    )
