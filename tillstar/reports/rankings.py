"""Rank sellers, products and shipping companies by revenue.

Lines are always aggregated by id before the totals are joined to the dimensions. The fact table itself is
never joined or shuffled, so a skewed seller or product key adds no cost. Ties are broken by name in code
point order. ``partition_cols`` lists additional columns of the totals, such as the week, to rank within.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import MEASURE_TYPES, line_measures, rollup_measures
from tillstar.operators.ordering import top_n_per_group, with_position
from tillstar.params import DEFAULT_YEAR, PRODUCT_LIMIT, DateLike, Period
from tillstar.schema import COMPANIES, LINES, PRODUCTS, SELLERS
from tillstar.sources.tables import read_tables

UNKNOWN_COMPANY = "UNKNOWN"


def order_by_revenue(tiebreak_column: str) -> list[Column]:
    return [F.desc("revenue"), F.asc(tiebreak_column)]


def with_shipping_label(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``shipping_company``: the company's name, or UNKNOWN for a null or unmatched id."""
    joined_df = df.join(
        companies.select("shipping_company_id", "company_name"),
        "shipping_company_id",
        "left",
    )
    return joined_df.withColumn(
        "shipping_company", F.coalesce("company_name", F.lit(UNKNOWN_COMPANY))
    )


def rank_sellers(
    totals: DataFrame, sellers: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank the sellers in ``totals`` by revenue, excluding ids missing from the dimension."""
    columns = ["seller_name", *MEASURE_TYPES]
    joined_df = totals.join(sellers, "seller_id").select(*partition_cols, *columns)
    return with_position(
        joined_df, order_by_revenue("seller_name"), partition_cols
    ).select(*partition_cols, "position", *columns)


def get_top_sellers(
    totals: DataFrame,
    sellers: DataFrame,
    limit: int,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` sellers in :func:`rank_sellers` order, without computing the full ranking."""
    top_df = top_n_per_group(
        totals.join(sellers, "seller_id"),
        order_by_revenue("seller_name"),
        limit,
        partition_cols,
    )
    return top_df.select(*partition_cols, "position", "seller_name", *MEASURE_TYPES)


def get_top_products(
    totals: DataFrame,
    products: DataFrame,
    limit: int,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``limit`` products in ``totals`` by revenue, excluding ids missing from the dimension."""
    top_df = top_n_per_group(
        totals.join(products, "product_id"),
        order_by_revenue("product_code"),
        limit,
        partition_cols,
    )
    return top_df.select(*partition_cols, "position", "product_code", *MEASURE_TYPES)


def rank_shipping(
    totals: DataFrame, companies: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank shipping labels by revenue. Their cardinality does not grow with sales, so a plain window is sufficient."""
    position = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(
            *order_by_revenue("shipping_company")
        )
    )
    return (
        with_shipping_label(totals, companies)
        .groupBy(*partition_cols, "shipping_company")
        .agg(*rollup_measures())
        .withColumn("position", position.cast("bigint"))
        .select(*partition_cols, "position", "shipping_company", *MEASURE_TYPES)
    )


def seller_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike = DEFAULT_YEAR.start,
    end_date: DateLike = DEFAULT_YEAR.end,
) -> DataFrame:
    """Return all sellers with sales in a period, ordered by descending revenue."""
    lines, sellers = read_tables(
        spark, data_dir, LINES, SELLERS, period=Period.parse(start_date, end_date)
    )
    return rank_sellers(
        lines.groupBy("seller_id").agg(*line_measures()), sellers
    ).orderBy("position")


def top_products(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike = DEFAULT_YEAR.start,
    end_date: DateLike = DEFAULT_YEAR.end,
    limit: int = PRODUCT_LIMIT.default,
) -> DataFrame:
    """Return the top ``limit`` (1 to 50) products in a period, ordered by descending revenue."""
    PRODUCT_LIMIT.check(limit)
    lines, products = read_tables(
        spark, data_dir, LINES, PRODUCTS, period=Period.parse(start_date, end_date)
    )
    totals = lines.groupBy("product_id").agg(*line_measures())
    return (
        get_top_products(totals, products, limit).drop("line_count").orderBy("position")
    )


def shipping_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike = DEFAULT_YEAR.start,
    end_date: DateLike = DEFAULT_YEAR.end,
) -> DataFrame:
    """Return revenue and line count per shipping company in a period. The rows sum to the period summary."""
    lines, companies = read_tables(
        spark, data_dir, LINES, COMPANIES, period=Period.parse(start_date, end_date)
    )
    totals = lines.groupBy("shipping_company_id").agg(*line_measures())
    return rank_shipping(totals, companies).drop("units").orderBy("position")
