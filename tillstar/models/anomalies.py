"""Anomaly scoring of sales lines against product and seller baselines.

The static data quality rules validate each line in isolation, so they miss a misplaced decimal point,
an implausible quantity or a sale at an unusual hour. This module compares each line with the
distributions for its product and seller, and expresses every deviation on a z-score scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.conditions import first_matching_label
from tillstar.functions.faults import is_faulty
from tillstar.params import DEFAULT_TOLERANCE
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_lines

ANOMALY_THRESHOLD = 4.0

# Deviation name -> (grouping key, measure, prior standard deviation of the log measure).
# The prior dominates until a group has enough lines for a reliable estimate.
DEVIATION_SPECS = {
    "price_for_product": ("product_id", "unit_price", 0.15),
    "units_for_product": ("product_id", "units", 0.8),
    "units_for_seller": ("seller_id", "units", 0.8),
    "total_for_seller": ("seller_id", "line_total", 1.2),
}
PRIOR_LINES = 5
# Floor on the standard deviation, as a fraction of the prior, for groups with very low variance.
MIN_SPREAD_RATIO = 0.5

_HOURS_PER_SHIFT = 3
_SHIFTS_PER_DAY = 24 // _HOURS_PER_SHIFT


def score_lines(lines_df: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return each line's largest deviation as ``score`` and the name of that deviation as ``reason``.

    Product and seller statistics are leave-one-out, so an outlier cannot mask itself by inflating its
    group's variance. Non-positive measures have no logarithm and contribute no deviation; the static
    quality rules cover them, and ``breaks_rules`` indicates whether the line violates those rules.
    """
    measures = {measure for _, measure, _ in DEVIATION_SPECS.values()}
    shift = F.expr(
        f"int(pmod(unix_seconds(sale_time), 86400) DIV {3600 * _HOURS_PER_SHIFT})"
    )
    lines_df = lines_df.withColumns(
        {f"log_{measure}": F.log(measure) for measure in sorted(measures)}
        | {"shift": shift}
    )

    shift_counts = F.array(
        *(F.expr(f"count_if(shift = {shift})") for shift in range(_SHIFTS_PER_DAY))
    ).alias("shift_counts")
    product_stats_df, seller_stats_df = run_concurrently(
        lines_df.sparkSession,
        [
            lambda: materialize(
                lines_df.groupBy("product_id").agg(*_moment_aggregates("product_id"))
            ),
            lambda: materialize(
                lines_df.groupBy("seller_id").agg(
                    *_moment_aggregates("seller_id"), shift_counts
                )
            ),
        ],
    )
    deviations = {name: _leave_one_out_z_score(name) for name in DEVIATION_SPECS} | {
        "hour_for_seller": _time_of_day_z_score()
    }
    score = F.col("score")
    return (
        lines_df.join(product_stats_df, "product_id")
        .join(seller_stats_df, "seller_id")
        .withColumns(deviations)
        .withColumn("score", F.greatest(*deviations))
        .select(
            *("line_id", "product_id", "seller_id", "score"),
            first_matching_label(
                {name: F.col(name) == score for name in deviations}
            ).alias("reason"),
            (score >= threshold).alias("unusual"),
            is_faulty(DEFAULT_TOLERANCE).alias("breaks_rules"),
            *deviations,
        )
    )


def _moment_aggregates(id_column: str) -> list[Column]:
    log_columns = {
        name: f"log_{measure}"
        for name, (group_key, measure, _) in DEVIATION_SPECS.items()
        if group_key == id_column
    }
    return [
        F.expr(
            f"struct(count({log_column}) AS n, avg({log_column}) AS mean, var_pop({log_column}) AS variance) AS {name}"
        )
        for name, log_column in log_columns.items()
    ]


def _leave_one_out_z_score(name: str) -> Column:
    """Return a line's z-score against its group's mean and variance, computed without that line."""
    _, measure, prior_stddev = DEVIATION_SPECS[name]
    count = F.col(f"{name}.n")
    residual = F.expr(f"log_{measure} - {name}.mean")
    loo_residual = F.try_divide(residual * count, count - 1)
    loo_sum_squares = F.greatest(
        count * F.col(f"{name}.variance") - residual * loo_residual, F.lit(0.0)
    )
    variance = (loo_sum_squares + PRIOR_LINES * prior_stddev**2) / (
        count - 2 + PRIOR_LINES
    )
    # Inflate the standard deviation to account for uncertainty in the mean of a small group.
    stddev = F.sqrt(
        F.greatest(variance, F.lit((MIN_SPREAD_RATIO * prior_stddev) ** 2))
        * F.try_divide(count, count - 1)
    )
    return F.zeroifnull(F.abs(loo_residual) / stddev)


def _time_of_day_z_score() -> Column:
    """Return the z-score whose normal density, relative to the peak, equals this shift's count relative to the busiest."""
    return F.expr("sqrt(2 * ln(array_max(shift_counts) / shift_counts[shift]))")


def unusual_line_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return an anomaly score for every line, to detect errors that the static quality rules miss."""
    return score_lines(read_lines(spark, data_dir), threshold)
