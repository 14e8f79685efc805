"""The data-quality report of a period, and its sample lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import faults
from tillstar.functions.dates import format_utc_timestamp
from tillstar.operators.ordering import top_n_per_group
from tillstar.params import (
    CAPPED_TOLERANCE,
    DEFAULT_TOLERANCE,
    DEFAULT_YEAR,
    SAMPLE_LIMIT,
    DateLike,
    Period,
    Tolerance,
)
from tillstar.reports.rankings import with_shipping_label
from tillstar.sources.outputs import resolve_output_dir, publish_table
from tillstar.sources.tables import StarSchema, read_star_schema

DEFAULT_WEEK = Period.parse("2026-01-12", "2026-01-18")
SAMPLE_ORDER = ["sale_time", "line_id"]


def summarize_quality(
    lines: DataFrame, period: Period, tolerance: Tolerance
) -> DataFrame:
    """Return exactly one row with the fault counts and status. An empty period yields zeros and ``ok``."""
    count_exprs = [F.count("*").alias("rows_in_range"), *faults.fault_counts(tolerance)]
    return (
        lines.filter(period.holds())
        .agg(*period.bounds(), *count_exprs)
        .select("*", faults.quality_status())
    )


def get_sample_candidates(star: StarSchema, tolerance: Tolerance) -> DataFrame:
    """Return the faulty lines that have a matching product and seller, with dimension names and the expected total."""
    faulty_lines = (
        star.lines.filter(faults.is_faulty(tolerance))
        .join(star.products.drop("created_at"), "product_id")
        .join(star.sellers.drop("created_at"), "seller_id")
    )
    return with_shipping_label(faulty_lines, star.companies).select(
        *(
            "line_id",
            "sale_time",
            "sale_date",
            "product_code",
            "seller_name",
            "shipping_company",
        ),
        *("unit_price", "units", "line_total"),
        faults.expected_total().alias("expected_total"),
        faults.total_diff().alias("diff"),
    )


def get_earliest_faulty_lines(
    star: StarSchema, tolerance: Tolerance, limit: int
) -> DataFrame:
    """Return the earliest ``limit`` lines from :func:`get_sample_candidates`, each with its ``position``."""
    candidates = get_sample_candidates(star, tolerance)
    return top_n_per_group(candidates, SAMPLE_ORDER, limit).select(
        "position", *candidates.columns
    )


def data_quality_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike = DEFAULT_WEEK.start,
    end_date: DateLike = DEFAULT_WEEK.end,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    limit: int = SAMPLE_LIMIT.default,
    output_dir: str | None = None,
) -> DataFrame:
    """Return one row with a period's fault counts, status, mismatch rule and sample line ids.

    The sample lines themselves are written to ``<output_dir>/data_quality_<start>_to_<end>/Samples``.
    """
    period = Period.parse(start_date, end_date)
    tolerance = CAPPED_TOLERANCE.check(tolerance)
    SAMPLE_LIMIT.check(limit)
    star = read_star_schema(spark, data_dir, period)

    report_dir = resolve_output_dir(
        spark, output_dir, f"data_quality_{period.start}_to_{period.end}"
    )
    samples = publish_table(
        get_earliest_faulty_lines(star, tolerance, limit), f"{report_dir}/Samples"
    )
    sample_ids = samples.agg(
        F.sort_array(F.collect_list(F.struct("position", "line_id")))["line_id"]
    )
    return summarize_quality(star.lines, period, tolerance).withColumns(
        {
            "mismatch_rule": F.lit(
                f"abs(line_total - round(unit_price*units,2)) > {tolerance:f}"
            ),
            "sample_limit": F.lit(limit),
            "sample_line_ids": sample_ids.scalar(),
        }
    )


def data_quality_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: DateLike = DEFAULT_YEAR.start,
    end_date: DateLike = DEFAULT_YEAR.end,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    limit: int = SAMPLE_LIMIT.default,
) -> DataFrame:
    """Return a period's earliest ``limit`` (1 to 200) faulty lines, with ISO 8601 time strings and the sample count."""
    SAMPLE_LIMIT.check(limit)
    samples = get_earliest_faulty_lines(
        read_star_schema(spark, data_dir, Period.parse(start_date, end_date)),
        tolerance,
        limit,
    )
    return samples.withColumns(
        {
            "sale_time": F.concat(
                format_utc_timestamp("sale_time", "T"), F.lit("+00:00")
            ),
            "sale_date": F.col("sale_date").cast("string"),
            "sample_count": F.expr("count(*) OVER ()"),
        }
    ).orderBy("position")
