"""Prediction of line total mismatches from features available before the total is entered.

The odds of a mismatch are the product of two factors: the base odds for the *line type* (fractional
units, missing time of day, order of magnitude of the price), and the seller's ratio of observed to
expected mismatches given their mix of line types. Both are shrunk toward the average where data is
sparse, and both come from a single aggregation of the training lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.faults import mismatched
from tillstar.params import DEFAULT_TOLERANCE, DateLike, date_literal, parse_date
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_lines

LINE_TYPE_PRIOR_LINES = 500
SELLER_PRIOR_MISMATCHES = 0.5

_LINE_TYPE_FEATURES = {
    "fractional": "units != floor(units)",
    "untimed": "unix_seconds(sale_time) = unix_date(sale_date) * 86400L",
    "price_digits": "floor(log10(greatest(unit_price, 1)))",
}


def score_mismatch_risk(lines_df: DataFrame, score_from: DateLike) -> DataFrame:
    """Train on lines before ``score_from`` and return the ``risk`` and true label of each remaining line."""
    in_scoring_period = F.col("sale_date") >= date_literal(parse_date(score_from))
    lines_df = lines_df.withColumns(
        {"mismatched": mismatched(DEFAULT_TOLERANCE)}
        | {name: F.expr(sql_expr) for name, sql_expr in _LINE_TYPE_FEATURES.items()}
    )
    feature_columns = list(_LINE_TYPE_FEATURES)
    counts_df = materialize(
        lines_df.filter(~in_scoring_period)
        .groupBy("seller_id", *feature_columns)
        .agg(F.count("*").alias("seen"), F.count_if("mismatched").alias("wrong"))
    )

    global_rate = counts_df.selectExpr(
        "(zeroifnull(sum(wrong)) + 1) / (zeroifnull(sum(seen)) + 2)"
    ).scalar()
    smoothed_rate = (F.col("wrong") + global_rate * LINE_TYPE_PRIOR_LINES) / (
        F.col("seen") + LINE_TYPE_PRIOR_LINES
    )
    # Safe to broadcast: there are at most 40 line types.
    type_rates_df = F.broadcast(
        counts_df.groupBy(*feature_columns)
        .agg(F.sum("seen").alias("seen"), F.sum("wrong").alias("wrong"))
        .select(*feature_columns, smoothed_rate.alias("rate"))
    )
    seller_factor = (F.sum("wrong") + SELLER_PRIOR_MISMATCHES) / (
        F.expr("sum(seen * rate)") + SELLER_PRIOR_MISMATCHES
    )
    seller_factors_df = materialize(
        counts_df.join(type_rates_df, feature_columns)
        .groupBy("seller_id")
        .agg(seller_factor.alias("factor"))
    )

    return (
        lines_df.filter(in_scoring_period)
        .join(type_rates_df, feature_columns, "left")
        .join(seller_factors_df, "seller_id", "left")
        .withColumns(
            {
                "rate": F.coalesce("rate", global_rate),
                "factor": F.coalesce("factor", F.lit(1.0)),
            }
        )
        .selectExpr(
            "line_id",
            "mismatched",
            "rate * factor / (rate * factor + (1 - rate)) AS risk",
        )
    )


def mismatch_risk(
    spark: SparkSession, data_dir: str, *, score_from: DateLike = "2026-01-01"
) -> DataFrame:
    """Predict each recent line's probability of a total mismatch, so data entry checks can target high-risk lines."""
    return score_mismatch_risk(read_lines(spark, data_dir), score_from)
