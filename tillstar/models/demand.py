"""Demand models: a seven-day unit forecast per seller and price elasticity per product."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.measures import coalesce_zero
from tillstar.params import DateLike, date_literal, parse_date
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_lines

BASELINE_DAYS = 56
HALF_LIFE_DAYS = 28
# Number of selling days at which a seller's weekday seasonality has the same weight as the global one.
PATTERN_PRIOR_DAYS = 400
# Damping factor for weekday seasonality. In backtests it costs little accuracy and reduces the worst weekly errors.
PATTERN_STRENGTH = 0.7

ELASTICITY_MIN_LINES = 20
ELASTICITY_MIN_PRICES = 3


def forecast_units(lines_df: DataFrame, last_day: date) -> DataFrame:
    """Forecast the seven days after ``last_day`` for each seller active in the eight weeks up to it.

    The forecast is a level times a weekday factor. The level is an exponentially weighted mean of
    daily units since the seller's first sale. The factor is the seller's weekday seasonality, shrunk
    toward the global seasonality. Lines after ``last_day`` are used only for ``actual_units``.
    """
    # ``slot`` is a weekday index, where 0 is the first forecast day.
    weekday_stats_df = materialize(
        lines_df.filter(
            (F.col("sale_date") <= date_literal(last_day + timedelta(days=7)))
            & (F.col("units") > 0)
        )
        .groupBy(
            "seller_id", F.datediff(date_literal(last_day), "sale_date").alias("age")
        )
        .agg(F.sum("units").alias("units"))
        .groupBy("seller_id", F.expr("pmod(-1 - age, 7) AS slot"))
        .agg(
            F.expr("double(sum(IF(age >= 0, units, 0))) AS past_units"),
            F.expr("count_if(age >= 0) AS past_days"),
            F.expr(
                f"sum(IF(age >= 0, units * pow(0.5, age / {HALF_LIFE_DAYS}), 0)) AS weighted_units"
            ),
            F.expr(
                f"sum(IF(age >= 0 AND age < {BASELINE_DAYS}, units, 0)) AS recent_units"
            ),
            F.expr("sum(IF(age < 0, units, 0)) AS actual_units"),
            F.max("age").alias("oldest"),
        )
    )
    # Weight sellers by selling days so that one high-volume seller does not dominate the global seasonality.
    seller_window = Window.partitionBy("seller_id")
    weighted_share = F.try_divide(
        "past_units", F.sum("past_units").over(seller_window)
    ) * F.sum("past_days").over(seller_window)
    weekday_stats_df = weekday_stats_df.withColumn(
        "own_days", F.zeroifnull(weighted_share)
    )
    global_shares = [
        F.expr(f"try_divide(sum(IF(slot = {slot}, own_days, 0)), sum(own_days))")
        for slot in range(7)
    ]
    global_seasonality = weekday_stats_df.agg(F.array(*global_shares)).scalar()

    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    history_days = F.greatest(F.max("oldest") + 1, F.lit(HALF_LIFE_DAYS))
    seller_stats_df = weekday_stats_df.groupBy("seller_id").agg(
        (F.sum("recent_units").cast("double") / BASELINE_DAYS).alias("baseline_units"),
        (
            F.sum("weighted_units")
            * (1 - decay)
            / (1 - F.pow(F.lit(decay), history_days))
        ).alias("level"),
        F.sum("past_days").alias("past_days"),
        F.map_from_entries(
            F.collect_list(F.struct("slot", F.struct("own_days", "actual_units")))
        ).alias("slots"),
    )
    smoothed_share = F.expr(
        f"(zeroifnull(slots[slot].own_days) + {PATTERN_PRIOR_DAYS} * common_share) / (past_days + {PATTERN_PRIOR_DAYS})"
    )
    return (
        seller_stats_df.filter("baseline_units > 0")
        .withColumn("common_pattern", global_seasonality)
        .select("*", F.posexplode("common_pattern").alias("slot", "common_share"))
        .select(
            "seller_id",
            F.date_add(date_literal(last_day), F.col("slot") + 1).alias(
                "forecast_date"
            ),
            (F.col("level") * (1 + PATTERN_STRENGTH * (7 * smoothed_share - 1))).alias(
                "forecast_units"
            ),
            "baseline_units",
            coalesce_zero(F.expr("slots[slot].actual_units")).alias("actual_units"),
        )
    )


def forecast_seller_units(
    spark: SparkSession, data_dir: str, *, last_day: DateLike = "2026-01-18"
) -> DataFrame:
    """Forecast each seller's daily units for the week after ``last_day``, with a flat baseline and actuals."""
    return forecast_units(read_lines(spark, data_dir), parse_date(last_day))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log units on log price for each product with enough lines and distinct prices.

    The least-squares fit uses built-in aggregates over running moments, so a product's lines are never collected.
    """
    log_units = F.log("units")
    log_price = F.log("unit_price")
    has_constant_units = F.min("units") == F.max("units")
    return (
        read_lines(spark, data_dir)
        .filter("units > 0 AND unit_price > 0")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("line_count"),
            F.when(has_constant_units, 0.0)
            .otherwise(F.regr_slope(log_units, log_price))
            .alias("elasticity"),
            F.regr_intercept(log_units, log_price).alias("intercept"),
            F.count_distinct("unit_price").alias("prices"),
        )
        .filter(
            f"line_count >= {ELASTICITY_MIN_LINES} AND prices >= {ELASTICITY_MIN_PRICES}"
        )
        .drop("prices")
    )
