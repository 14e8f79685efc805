"""Prediction of the shipping company for lines where it is missing.

Carrier choice depends on both the seller and the line value, so the model uses counts of both. For
each seller and value band, the prior is the seller's company distribution, reweighted by the band's
lift over the global distribution. The estimate moves toward the pair's observed counts as they grow.
Training is a single aggregation, and predictions are made per seller-band pair, not per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.params import DateLike, date_literal, parse_date
from tillstar.schema import COMPANIES, LINES
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_tables

# Weight of the prior at each smoothing level, as a pseudo-count of lines.
BAND_PRIOR_LINES = 50
SELLER_PRIOR_LINES = 2
PAIR_PRIOR_LINES = 30

_COMPANY_ID_COLUMN = "shipping_company_id"
_SELLER_BAND_KEY = ["seller_id", "band"]


def value_band() -> Column:
    """Bucket the absolute line total into log2 bands, of which there are at most 34."""
    return F.floor(F.log2(F.greatest(F.abs("line_total"), F.lit(1)))).alias("band")


def predict_companies(counts_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return the ``predicted_company_id`` and its ``confidence`` for each seller and band in ``pairs_df``.

    ``counts_df`` holds the ``count`` of training lines per seller, band and company.
    """
    # The global and per-band distributions are bounded by the number of carriers and bands, not by sales volume.
    overall_df = (
        counts_df.groupBy(_COMPANY_ID_COLUMN)
        .agg(F.sum("count").alias("lines"))
        .agg(
            F.collect_list(F.struct(_COMPANY_ID_COLUMN, "lines")).alias("companies"),
            F.sum("lines").alias("all_lines"),
        )
    )
    by_band_df, by_seller_df, by_pair_df = (
        _aggregate_company_counts(counts_df, *keys)
        for keys in (["band"], ["seller_id"], _SELLER_BAND_KEY)
    )
    candidates_df = (
        pairs_df.join(
            by_pair_df.toDF(*_SELLER_BAND_KEY, "pair", "pair_lines"),
            _SELLER_BAND_KEY,
            "left",
        )
        .join(
            by_seller_df.toDF("seller_id", "seller", "seller_lines"),
            "seller_id",
            "left",
        )
        .join(
            F.broadcast(by_band_df.toDF("band", "in_band", "in_band_lines")),
            "band",
            "left",
        )
        .withColumn(
            "overall", overall_df.select(F.struct("companies", "all_lines")).scalar()
        )
        .select("*", F.inline("overall.companies"))
    )

    def smooth_share(counts_column: str, prior: Column, prior_weight: int) -> Column:
        observed_count = F.zeroifnull(F.col(counts_column)[F.col(_COMPANY_ID_COLUMN)])
        return (observed_count + prior * prior_weight) / (
            F.zeroifnull(f"{counts_column}_lines") + prior_weight
        )

    global_share = F.col("lines") / F.col("overall.all_lines")
    unnormalised_prior = (
        smooth_share("seller", global_share, SELLER_PRIOR_LINES)
        * smooth_share("in_band", global_share, BAND_PRIOR_LINES)
        / global_share
    )
    prior = F.col("tilted") / F.sum("tilted").over(
        Window.partitionBy(*_SELLER_BAND_KEY)
    )
    return (
        candidates_df.withColumn("tilted", unnormalised_prior)
        .withColumn("chance", smooth_share("pair", prior, PAIR_PRIOR_LINES))
        .groupBy(*_SELLER_BAND_KEY)
        .agg(
            F.min_by(
                _COMPANY_ID_COLUMN, F.struct(-F.col("chance"), _COMPANY_ID_COLUMN)
            ).alias("predicted_company_id"),
            F.max("chance").alias("confidence"),
        )
    )


def _aggregate_company_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Return a map of company to line count, and the total line count, for each key."""
    per_company_df = counts_df.groupBy(*keys, _COMPANY_ID_COLUMN).agg(
        F.sum("count").alias("lines")
    )
    counts_by_company = F.map_from_entries(
        F.collect_list(F.struct(_COMPANY_ID_COLUMN, "lines"))
    )
    return per_company_df.groupBy(*keys).agg(counts_by_company, F.sum("lines"))


def suggest_companies(
    lines_df: DataFrame, companies: DataFrame, holdout_from: DateLike
) -> DataFrame:
    """Predict the company for lines without one, and for lines from ``holdout_from`` onward to evaluate accuracy."""
    in_holdout_period = F.col("sale_date") >= date_literal(parse_date(holdout_from))
    lines_df = lines_df.select("*", value_band())
    known_companies_df = companies.selectExpr(_COMPANY_ID_COLUMN, "true AS known")
    is_missing = F.isnull(_COMPANY_ID_COLUMN)
    scoring_df = (
        lines_df.filter(is_missing | in_holdout_period)
        .join(known_companies_df, _COMPANY_ID_COLUMN, "left")
        .filter(is_missing | F.col("known"))
    )

    counts_df = materialize(
        lines_df.filter(~in_holdout_period)
        .groupBy(*_SELLER_BAND_KEY, _COMPANY_ID_COLUMN)
        .count()
        .join(known_companies_df, _COMPANY_ID_COLUMN)
    )
    predictions_df = materialize(
        predict_companies(counts_df, scoring_df.select(*_SELLER_BAND_KEY).distinct())
    )
    return scoring_df.join(predictions_df, _SELLER_BAND_KEY, "left").select(
        "line_id",
        F.when(F.isnull(_COMPANY_ID_COLUMN), "missing")
        .otherwise("holdout")
        .alias("line_role"),
        F.col(_COMPANY_ID_COLUMN).alias("actual_company_id"),
        "predicted_company_id",
        "confidence",
    )


def predict_missing_shipping(
    spark: SparkSession, data_dir: str, *, holdout_from: DateLike = "2026-01-01"
) -> DataFrame:
    """Predict the shipping company for lines where it is missing and for labelled holdout lines."""
    return suggest_companies(
        *read_tables(spark, data_dir, LINES, COMPANIES), holdout_from
    )
