"""Build the weekly report (four tables and a digest message) for one period, or backfill all weeks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import WEEK_COLUMN, week_start
from tillstar.functions.measures import MEASURE_TYPES, line_measures
from tillstar.params import DateLike, Period, date_literal, parse_date
from tillstar.reports.breakdown import Breakdown
from tillstar.reports.rankings import (
    get_top_products,
    get_top_sellers,
    rank_sellers,
    rank_shipping,
)
from tillstar.schema import LINES, PRODUCTS, SELLERS
from tillstar.session import run_concurrently
from tillstar.sources.outputs import resolve_output_dir, publish_table, publish_tables
from tillstar.sources.tables import StarSchema, read_star_schema, read_tables

DEFAULT_PERIOD = Period.parse("2026-01-19", "2026-01-23")
TOP_PRODUCT_COUNT = 10

# Maps each report table to its label column.
SHEET_LABELS = {
    "Summary": None,
    "Seller_Ranking": "seller_name",
    "Top_Products": "product_code",
    "Shipping_Share": "shipping_company",
}


def report_name(period: Period) -> str:
    return f"weekly_report_{period.start}_to_{period.end}"


def build_sheet(sheet_name: str, totals: Breakdown, star: StarSchema) -> DataFrame:
    """Build one report table, computed per group of the breakdown's ``within`` columns."""
    if sheet_name == "Seller_Ranking":
        return rank_sellers(totals.by("seller_id"), star.sellers, totals.within)
    if sheet_name == "Top_Products":
        top_df = get_top_products(
            totals.by("product_id"), star.products, TOP_PRODUCT_COUNT, totals.within
        )
        return top_df.drop("line_count")
    if sheet_name == "Shipping_Share":
        return rank_shipping(
            totals.by("shipping_company_id"), star.companies, totals.within
        ).drop("units")
    return totals.overall()


def weekly_report_bundle(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike = DEFAULT_PERIOD.start,
    end_date: DateLike = DEFAULT_PERIOD.end,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the four report tables for a period, then read them back and return their union.

    Tables are written to ``<output_dir>/weekly_report_<start>_to_<end>/<table>``; a rerun overwrites all four together.
    ``file_format`` is parquet, csv or json, or xlsx for a single workbook.
    """
    period = Period.parse(start_date, end_date)
    star = read_star_schema(spark, data_dir, period)
    totals = Breakdown(star.lines)

    def prepare_sheet(sheet_name: str) -> DataFrame:
        df = build_sheet(sheet_name, totals, star)
        return (
            df.orderBy("position")
            if SHEET_LABELS[sheet_name]
            else df.select(*period.bounds(), "*")
        )

    output_path = resolve_output_dir(spark, output_dir, report_name(period))
    published_tables = publish_tables(
        spark,
        {sheet_name: prepare_sheet(sheet_name) for sheet_name in SHEET_LABELS},
        output_path,
        file_format,
    )
    return reduce(
        DataFrame.union,
        (
            _align_to_union_schema(sheet_name, df)
            for sheet_name, df in published_tables.items()
        ),
    )


def weekly_report_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    week_of: DateLike | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the four report tables for every week with sales, or only for the week containing ``week_of``.

    Tables are partitioned as ``<output_dir>/weekly_reports/<table>/week_start_monday=<date>``, so each week can be read
    independently, and rerunning one week overwrites only that partition. Returns the union of the written rows.
    """
    week = None if week_of is None else _get_week_containing(parse_date(week_of))
    star = read_star_schema(spark, data_dir, week)
    totals = Breakdown(star.lines, week_start())
    output_path = resolve_output_dir(spark, output_dir, "weekly_reports")

    def write_sheet(sheet_name: str) -> DataFrame:
        df = (
            build_sheet(sheet_name, totals, star)
            .hint("rebalance", WEEK_COLUMN)
            .sortWithinPartitions(WEEK_COLUMN, F.desc("revenue"))
        )
        if week is None:
            return _align_to_union_schema(
                sheet_name,
                publish_table(
                    df, f"{output_path}/{sheet_name}", partition_by=WEEK_COLUMN
                ),
                [WEEK_COLUMN],
            )
        published_df = publish_table(
            df.drop(WEEK_COLUMN),
            f"{output_path}/{sheet_name}/{WEEK_COLUMN}={week.start}",
        )
        return _align_to_union_schema(
            sheet_name,
            published_df.withColumn(WEEK_COLUMN, date_literal(week.start)),
            [WEEK_COLUMN],
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(write_sheet, sheet_name) for sheet_name in SHEET_LABELS]
        ),
    )


def _get_week_containing(day: date) -> Period:
    monday = day - timedelta(days=day.weekday())
    return Period(monday, monday + timedelta(days=6))


def _align_to_union_schema(
    sheet_name: str, df: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Project a report table onto the schema shared by all four, filling missing measures and labels with null."""
    label_column = SHEET_LABELS[sheet_name]
    missing_measures = {
        name: F.lit(None).cast(data_type)
        for name, data_type in MEASURE_TYPES.items()
        if name not in df.columns
    }
    return df.withColumns(missing_measures).select(
        *partition_cols,
        F.lit(sheet_name).alias("sheet"),
        (F.col("position") if label_column else F.lit(1))
        .cast("bigint")
        .alias("position"),
        (F.col(label_column) if label_column else F.lit(None))
        .cast("string")
        .alias("label"),
        *MEASURE_TYPES,
    )


def weekly_report_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike = DEFAULT_PERIOD.start,
    end_date: DateLike = DEFAULT_PERIOD.end,
    output_dir: str = "outputs",
) -> DataFrame:
    """Return the digest message for a period's report as one row. It references the tables in ``output_dir``.

    The top seller and top product entries are omitted if there is no such seller or product.
    """
    period = Period.parse(start_date, end_date)
    lines, products, sellers = read_tables(
        spark, data_dir, LINES, PRODUCTS, SELLERS, period=period
    )
    top_seller = get_top_sellers(
        lines.groupBy("seller_id").agg(*line_measures()), sellers, 1
    )
    top_product = get_top_products(
        lines.groupBy("product_id").agg(*line_measures()), products, 1
    )

    revenue = F.col("revenue").cast("string")
    units = F.bround("units").cast("string")
    message = F.concat_ws(
        "\n",
        F.lit(f"Weekly Sales Report ({period.start} ~ {period.end})"),
        F.format_string("- Total Revenue: $%s", revenue),
        F.format_string("- Total Units: %s", units),
        F.format_string("- Line Items: %s", "line_count"),
        top_seller.select(
            F.format_string("- Top Seller: %s  Revenue $%s", "seller_name", revenue)
        ).scalar(),
        top_product.select(
            F.format_string(
                "- Top Product: %s  Revenue $%s (Units %s)",
                "product_code",
                revenue,
                units,
            )
        ).scalar(),
        F.lit(""),
        F.lit(f"(Details attached: {output_dir}/{report_name(period)})"),
    )
    return lines.agg(*line_measures()).select(message.alias("msg"))
