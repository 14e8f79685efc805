"""Validate saved report requests and process all requests of one report type in a single batch.

The lines are read once and pre-aggregated by day, regardless of the number of requests. Requests for the
same period share one result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import faults
from tillstar.functions.cells import YEAR_PATTERN
from tillstar.functions.conditions import with_pushdown_barrier, first_matching_label
from tillstar.functions.measures import (
    MEASURE_TYPES,
    line_measures,
    coalesce_zero,
    total,
)
from tillstar.operators.joins import skew_safe_join
from tillstar.operators.ordering import top_n_per_group
from tillstar.operators.periods import (
    PERIOD_COLUMNS,
    join_rows_to_periods,
    sum_over_periods,
)
from tillstar.params import (
    UNCAPPED_TOLERANCE,
    CAPPED_TOLERANCE,
    PRODUCT_LIMIT,
    SAMPLE_LIMIT,
    LimitRule,
    ToleranceRule,
)
from tillstar.quality.period import SAMPLE_ORDER, get_sample_candidates
from tillstar.reports.rankings import get_top_products, rank_sellers, rank_shipping
from tillstar.schema import COMPANIES, LINES, PRODUCTS, REQUESTS, SELLERS, STAR_TABLES
from tillstar.sources.tables import StarSchema, read_table, read_tables

REPORT_NAMES = (
    "weekly-summary",
    "seller-ranking",
    "top-products",
    "shipping-breakdown",
    "data-quality",
    "data-quality-samples",
)
# Validation rules for reports that accept a row limit or a tolerance. Other reports ignore these parameters.
LIMIT_RULES = {
    "top-products": PRODUCT_LIMIT,
    "data-quality": SAMPLE_LIMIT,
    "data-quality-samples": SAMPLE_LIMIT,
}
TOLERANCE_RULES = {
    "data-quality": CAPPED_TOLERANCE,
    "data-quality-samples": UNCAPPED_TOLERANCE,
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request with its ``verdict``, parsed dates, and effective limit and tolerance.

    The verdict is the first match among ``unknown_report``, ``bad_date``, ``bad_limit``, ``bad_tol`` and ``ok``.
    """
    report_name = F.col("report_name")
    parsed_df = requests.select(
        "request_id",
        report_name,
        *(
            _parse_column(column, rf"{YEAR_PATTERN}-\d\d-\d\d", "date").alias(column)
            for column in PERIOD_COLUMNS
        ),
        _resolve_parameter("row_limit", r"\d{1,9}", "int", LIMIT_RULES, least=1).alias(
            "effective_limit"
        ),
        _resolve_parameter(
            "tol", r"\d{1,9}(?:\.\d{1,6})?", "decimal(15,6)", TOLERANCE_RULES, least=0
        ).alias("effective_tol"),
    )
    verdict = first_matching_label(
        {
            "unknown_report": ~report_name.isin(*REPORT_NAMES),
            "bad_date": F.isnull("start_date") | F.isnull("end_date"),
            "bad_limit": report_name.isin(*LIMIT_RULES) & F.isnull("effective_limit"),
            "bad_tol": report_name.isin(*TOLERANCE_RULES) & F.isnull("effective_tol"),
        },
        otherwise="ok",
    )
    return parsed_df.withColumn("verdict", with_pushdown_barrier(verdict)).withColumns(
        {
            column: F.when(F.col("verdict") == "ok", F.col(column))
            for column in ("effective_limit", "effective_tol")
        }
    )


def _parse_column(column: str, pattern: str, data_type: str) -> Column:
    return F.when(
        F.col(column).rlike(rf"\A{pattern}\z"), F.col(column).try_cast(data_type)
    )


def _resolve_parameter(
    column: str,
    pattern: str,
    data_type: str,
    rules: dict[str, LimitRule | ToleranceRule],
    least: int,
) -> Column:
    """Return the parsed value or its default, or null if it is malformed, out of range or unused by the report."""

    def get_rule_value(attribute: str) -> Column:
        cases = (
            F.when(F.col("report_name") == name, getattr(rule, attribute))
            for name, rule in rules.items()
        )
        return F.coalesce(*cases).cast(data_type)

    value = F.when(F.isnull(column), get_rule_value("default")).otherwise(
        _parse_column(column, pattern, data_type)
    )
    exceeds_max = F.coalesce(value > get_rule_value("most"), F.lit(False))
    return F.when(
        F.col("report_name").isin(*rules) & (value >= least) & ~exceeds_max, value
    )


def _get_valid_requests(requests: DataFrame, report_name: str) -> DataFrame:
    return validate_requests(
        requests.filter(F.col("report_name") == report_name)
    ).filter("verdict = 'ok'")


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and the effective limit and tolerance for each saved request."""
    validated_df = validate_requests(read_table(spark, data_dir, REQUESTS))
    return validated_df.select(
        "request_id", "verdict", "effective_limit", "effective_tol"
    )


def requested_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The period summary for every valid ``weekly-summary`` request."""
    requests, lines = read_tables(spark, data_dir, REQUESTS, LINES)
    requests = _get_valid_requests(requests, "weekly-summary")
    totals = sum_over_periods(
        requests, lines.groupBy("sale_date").agg(*line_measures()), list(MEASURE_TYPES)
    )
    return skew_safe_join(requests, totals, PERIOD_COLUMNS, "left").select(
        "request_id",
        *PERIOD_COLUMNS,
        *(
            coalesce_zero(name, data_type).alias(name)
            for name, data_type in MEASURE_TYPES.items()
        ),
    )


def requested_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best products for every valid ``top-products`` request, each with its own period and limit."""
    requests, lines, products = read_tables(spark, data_dir, REQUESTS, LINES, PRODUCTS)
    requests = _get_valid_requests(requests, "top-products")
    top_df = get_top_products(
        _compute_period_totals(requests, lines, "product_id"),
        products,
        PRODUCT_LIMIT.most,
        PERIOD_COLUMNS,
    )
    return (
        skew_safe_join(requests, top_df, PERIOD_COLUMNS)
        .filter("position <= effective_limit")
        .select("request_id", "position", "product_code", "revenue", "units")
    )


def requested_seller_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole seller ranking for every valid ``seller-ranking`` request."""
    requests, lines, sellers = read_tables(spark, data_dir, REQUESTS, LINES, SELLERS)
    requests = _get_valid_requests(requests, "seller-ranking")
    ranked_df = rank_sellers(
        _compute_period_totals(requests, lines, "seller_id"), sellers, PERIOD_COLUMNS
    )
    return ranked_df.join(requests, PERIOD_COLUMNS).select(
        "request_id", "position", "seller_name", *MEASURE_TYPES
    )


def requested_shipping_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipping breakdown for every valid ``shipping-breakdown`` request."""
    requests, lines, companies = read_tables(
        spark, data_dir, REQUESTS, LINES, COMPANIES
    )
    requests = _get_valid_requests(requests, "shipping-breakdown")
    ranked_df = rank_shipping(
        _compute_period_totals(requests, lines, "shipping_company_id"),
        companies,
        PERIOD_COLUMNS,
    )
    return ranked_df.join(requests, PERIOD_COLUMNS).select(
        "request_id", "position", "shipping_company", "revenue", "line_count"
    )


def _compute_period_totals(
    requests: DataFrame, lines: DataFrame, id_column: str
) -> DataFrame:
    daily_totals = lines.groupBy("sale_date", id_column).agg(*line_measures())
    totals = sum_over_periods(
        requests, daily_totals, list(MEASURE_TYPES), by=[id_column]
    )
    return totals.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in MEASURE_TYPES.items()}
    )


def requested_quality_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fault counts and status for every valid ``data-quality`` request, each at its own tolerance."""
    requests, lines = read_tables(spark, data_dir, REQUESTS, LINES)
    requests = _get_valid_requests(requests, "data-quality")
    # Differences are whole cents and all above the maximum tolerance are equivalent, so capping keeps cardinality low.
    capped_diff = F.least(
        F.abs(faults.total_diff()), F.lit(CAPPED_TOLERANCE.most + 1)
    ).alias("gap")
    daily_counts = lines.groupBy("sale_date", capped_diff).agg(
        F.count("*").alias("rows_in_range"), *faults.fault_counts(0)
    )
    count_columns = ["rows_in_range", *faults.FAULT_COUNT_COLUMNS.values()]
    return (
        skew_safe_join(
            requests,
            sum_over_periods(requests, daily_counts, count_columns, by=["gap"]),
            PERIOD_COLUMNS,
            "left",
        )
        .withColumn(
            faults.FAULT_COUNT_COLUMNS["mismatched"],
            F.expr("IF(gap > effective_tol, rows_in_range, 0)"),
        )
        .groupBy("request_id", F.col("effective_tol").alias("tol"))
        .agg(*(total(column, "bigint").alias(column) for column in count_columns))
        .select("*", faults.quality_status())
    )


def requested_quality_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest faulty lines for every valid ``data-quality-samples`` request, at its tolerance and limit.

    A line's *band* is the highest requested tolerance at which it is still faulty. A request takes
    whole bands and days, so only the first lines of each band and day can ever be among its samples.
    """
    requests, *star_tables = read_tables(spark, data_dir, REQUESTS, *STAR_TABLES)
    requests = _get_valid_requests(requests, "data-quality-samples")
    candidates = get_sample_candidates(StarSchema(*star_tables), tolerance=0)

    flags = faults.fault_flags(0)
    is_always_faulty = flags["nonpositive_units"] | flags["negative_amount"]
    band = F.array_max(
        F.filter(
            "tolerances",
            lambda tolerance: is_always_faulty | (F.abs("diff") > tolerance),
        )
    )
    # The set holds one value per distinct user-supplied tolerance, so it does not grow with sales volume.
    tolerances = requests.agg(F.collect_set("effective_tol")).scalar()
    banded_df = candidates.withColumn("tolerances", tolerances).select(
        *candidates.columns, band.alias("band")
    )
    earliest_df = top_n_per_group(
        banded_df, SAMPLE_ORDER, SAMPLE_LIMIT.most, ["band", "sale_date"]
    ).drop("position")
    matched_df = (
        join_rows_to_periods(requests, earliest_df)
        .join(requests, PERIOD_COLUMNS)
        .filter("band >= effective_tol")
    )
    return (
        top_n_per_group(matched_df, SAMPLE_ORDER, SAMPLE_LIMIT.most, ["request_id"])
        .filter("position <= effective_limit")
        .select("request_id", "position", *candidates.columns)
    )
