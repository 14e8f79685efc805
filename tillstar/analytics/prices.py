"""Product price analytics derived from sales lines: outliers, list-price history and price bands.

All of them use a histogram of line counts per price. It is far smaller than the fact table and is
partially aggregated before the shuffle, even for a hot product that accounts for a third of the lines.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillstar.analytics import clipping
from tillstar.functions.conditions import first_matching_label
from tillstar.ingest.cleaning import CONDITION_GOOD, clean_rows, has_condition
from tillstar.operators.joins import skew_safe_join
from tillstar.operators.ordering import top_n_per_group, with_running_totals
from tillstar.schema import AMOUNT_TYPE, LINES, PRODUCTS, ROW_KEY, SHEET_ROWS
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_lines, read_tables

OUTLIER_FACTOR = 3
OUTLIER_MIN_LINES = 5

# Minimum sample size for a price band to be reliable enough to flag new prices.
SCREEN_MIN_LINES = 20
# Prices drift over time, so a new price is flagged only if it is outside its band by more than this factor.
SCREEN_MARGIN = Decimal("1.25")

# Number of distinct prices taken from each tail of a product's distribution per clipping pass.
PRICES_PER_TAIL = 1_000

# Pickle the module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(clipping)


def compute_median_prices(lines_df: DataFrame) -> DataFrame:
    """Return each product's exact lower median (``median_price``) and line count (``product_lines``)."""
    histogram_df = lines_df.groupBy("product_id", "unit_price").count()
    cumulative_df = with_running_totals(
        histogram_df, ["unit_price"], {"up_to": F.col("count")}, ["product_id"]
    )
    line_counts_df = cumulative_df.groupBy("product_id").agg(
        F.sum("count").alias("product_lines")
    )
    return (
        skew_safe_join(cumulative_df, line_counts_df, "product_id")
        .where("2 * up_to >= product_lines AND 2 * (up_to - count) < product_lines")
        .selectExpr("product_id", "unit_price AS median_price", "product_lines")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely data entry errors: lines priced above three times or below a third of the product median."""
    lines_df = read_lines(spark, data_dir).where("unit_price > 0")
    medians_df = materialize(
        compute_median_prices(lines_df).where(
            F.col("product_lines") >= OUTLIER_MIN_LINES
        )
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    direction = first_matching_label(
        {
            "high": price > median * OUTLIER_FACTOR,
            "low": price * OUTLIER_FACTOR < median,
        }
    )
    return (
        lines_df.join(medians_df, "product_id")
        .select(
            "line_id",
            "product_id",
            price,
            median,
            "product_lines",
            direction.alias("direction"),
        )
        .where("direction IS NOT NULL")
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's list-price validity periods. The daily price is the mode, with ties going to the highest."""
    product_window = Window.partitionBy("product_id").orderBy("sale_date")
    daily_prices_df = (
        read_lines(spark, data_dir)
        .where("unit_price > 0 AND units > 0")
        .groupBy("product_id", "sale_date", "unit_price")
        .count()
        .groupBy("product_id", "sale_date")
        .agg(F.max(F.struct("count", "unit_price"))["unit_price"].alias("unit_price"))
    )
    price_changes_df = daily_prices_df.withColumns(
        {
            "earlier_days": F.row_number().over(product_window) - 1,
            "previous_price": F.lag("unit_price").over(product_window),
            "all_days": F.count("*").over(
                product_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    ).where("unit_price IS DISTINCT FROM previous_price")
    return price_changes_df.select(
        "product_id",
        F.col("sale_date").alias("valid_from"),
        F.lead("sale_date").over(product_window).alias("valid_until"),
        "unit_price",
        (
            F.coalesce(F.lead("earlier_days").over(product_window), "all_days")
            - F.col("earlier_days")
        ).alias("selling_days"),
    )


def sigma_clip_prices(
    lines_df: DataFrame, prices_per_tail: int = PRICES_PER_TAIL
) -> DataFrame:
    """Iteratively discard prices more than three standard deviations from each product's mean until convergence.

    Clipping only removes prices from the tails, so each pass sends a product's moments and a bounded
    number of prices from both tails to :func:`clipping.sigma_clip_product`. Nearly all products converge
    in one pass. Any that exhausts a supplied tail goes through another pass with its remaining prices.
    """
    histogram_df = (
        lines_df.where("unit_price > 0").groupBy("product_id", "unit_price").count()
    )
    remaining_df = histogram_df.selectExpr(
        "product_id", "bigint(unit_price * 100) AS cents", "count"
    )
    pass_results = []
    while True:
        remaining_df = materialize(remaining_df)
        summary_df = _aggregate_moments_and_tails(remaining_df, prices_per_tail)
        pass_results.append(
            materialize(
                summary_df.mapInArrow(
                    clipping.clip_all, from_arrow_schema(clipping.RESULT_SCHEMA)
                )
            )
        )
        unconverged_df = pass_results[-1].where("NOT settled")
        if unconverged_df.isEmpty():
            break
        in_range_df = remaining_df.join(unconverged_df, "product_id").where(
            "cents BETWEEN low AND high"
        )
        remaining_df = in_range_df.select(*remaining_df.columns)

    return (
        reduce(DataFrame.union, pass_results)
        .groupBy("product_id")
        .agg(
            F.max("kept").alias("kept_lines"),
            (F.max("offered") - F.max("kept")).alias("discarded_lines"),
            F.sum("rounds").cast("int").alias("rounds"),
            F.expr(f"CAST(max(low) * 0.01 AS {AMOUNT_TYPE}) AS low_price"),
            F.expr(f"CAST(min(high) * 0.01 AS {AMOUNT_TYPE}) AS high_price"),
            F.max("mean_price").alias("mean_price"),
        )
    )


def _aggregate_moments_and_tails(
    histogram_df: DataFrame, prices_per_tail: int
) -> DataFrame:
    summary_df = histogram_df.groupBy("product_id").agg(
        F.sum("count").alias("lines"),
        F.expr("sum(CAST(cents AS decimal(12,0)) * count) AS total"),
        F.expr("sum(CAST(cents AS decimal(12,0)) * cents * count) AS squares"),
    )
    for tail_name, sort_order in (
        ("lowest", F.asc("cents")),
        ("highest", F.desc("cents")),
    ):
        tail_df = top_n_per_group(
            histogram_df, [sort_order], prices_per_tail, ["product_id"]
        )
        tail_arrays_df = tail_df.groupBy("product_id").agg(
            F.sort_array(F.collect_list(F.array("cents", "count"))).alias(tail_name)
        )
        summary_df = summary_df.join(tail_arrays_df, "product_id")
    return summary_df


def clipped_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sigma-clipped price band for each product, for validating future imports."""
    return sigma_clip_prices(read_lines(spark, data_dir))


def screen_sheet_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rows from pending sheets whose price is well outside the product's price band.

    A misplaced decimal point passes all load validation if the total was computed from the wrong price.
    This flags such rows while the sender can still correct them.
    """
    lines_df, products_df, sheet_rows_df = read_tables(
        spark, data_dir, LINES, PRODUCTS, SHEET_ROWS
    )
    bands_df = (
        sigma_clip_prices(lines_df)
        .where(F.col("kept_lines") >= SCREEN_MIN_LINES)
        .join(products_df, "product_id")
    )
    bands_df = materialize(bands_df.select("product_code", "low_price", "high_price"))
    price = F.col("unit_price")
    direction = first_matching_label(
        {
            "high": price > F.col("high_price") * SCREEN_MARGIN,
            "low": price * SCREEN_MARGIN < F.col("low_price"),
        }
    )
    return (
        clean_rows(sheet_rows_df)
        .where(has_condition(CONDITION_GOOD))
        .join(bands_df, "product_code")
        .select(
            *ROW_KEY,
            "product_code",
            price,
            "low_price",
            "high_price",
            direction.alias("direction"),
        )
        .where("direction IS NOT NULL")
        .dropDuplicates(ROW_KEY)
    )
