"""Sales and seller trends over time.

Lines are aggregated per seller and day, week or month before any window function runs, so the size of
each seller's window partition is bounded by the number of periods rather than the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import (
    MONTH_COLUMN,
    WEEK_COLUMN,
    month_start,
    calendar_months_between,
    to_utc_date,
    week_start,
)
from tillstar.functions.measures import (
    MEASURE_TYPES,
    sum_amount,
    line_measures,
    coalesce_zero,
    rollup_measures,
    total,
)
from tillstar.reports.dashboard import TRAILING_DAYS
from tillstar.reports.rankings import rank_sellers
from tillstar.schema import LINES, SELLERS, TOTAL_TYPE
from tillstar.sources.tables import read_lines, read_tables

# The reporting cutoff for a week is 00:00 UTC on the following Tuesday.
REPORT_DELAY_DAYS = 8

SPIKE_LOOKBACK_DAYS = 28
SPIKE_MIN_PRIOR_DAYS = 7
SPIKE_FACTOR = 5


def weekly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's totals as of the reporting cutoff and the amounts added by late-arriving lines."""
    return (
        read_lines(spark, data_dir)
        .select(
            "sale_date",
            "line_total",
            week_start(),
            to_utc_date("ingested_at").alias("stored_on"),
        )
        .withColumn(
            "late", F.col("stored_on") >= F.date_add(WEEK_COLUMN, REPORT_DELAY_DAYS)
        )
        .groupBy(WEEK_COLUMN)
        .agg(
            F.count_if(~F.col("late")).alias("reported_lines"),
            sum_amount("line_total", where="NOT late").alias("reported_revenue"),
            F.count_if("late").alias("late_lines"),
            sum_amount("line_total", where="late").alias("late_revenue"),
            sum_amount("line_total").alias("final_revenue"),
            F.max(F.datediff("stored_on", "sale_date")).alias("max_lag_days"),
        )
    )


def seller_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly seller rankings with rank and revenue changes from the previous calendar week."""
    lines, sellers = read_tables(spark, data_dir, LINES, SELLERS)
    ranked = rank_sellers(
        lines.groupBy(week_start(), "seller_id").agg(*line_measures()),
        sellers,
        [WEEK_COLUMN],
    )
    prev_rank = F.lag(F.struct(WEEK_COLUMN, "position", "revenue")).over(
        Window.partitionBy("seller_name").orderBy(WEEK_COLUMN)
    )
    return (
        ranked.withColumn("last_seen", prev_rank)
        .withColumn(
            "previous",
            F.when(
                F.datediff(WEEK_COLUMN, f"last_seen.{WEEK_COLUMN}") == 7,
                F.col("last_seen"),
            ),
        )
        .selectExpr(
            *(WEEK_COLUMN, "seller_name", "revenue", "position"),
            "previous.position AS previous_position",
            "previous.position - position AS places_gained",
            f"CAST(revenue - previous.revenue AS {TOTAL_TYPE}) AS revenue_change",
        )
    )


def seller_revenue_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when a seller's revenue exceeded five times their average per active day over the prior 28 days."""
    lookback_window = (
        Window.partitionBy("seller_id")
        .orderBy("day")
        .rangeBetween(-SPIKE_LOOKBACK_DAYS, -1)
    )
    return (
        read_lines(spark, data_dir)
        .groupBy("seller_id", "sale_date")
        .agg(*line_measures())
        .withColumn("day", F.unix_date("sale_date"))
        .select(
            *("seller_id", "sale_date", "revenue"),
            F.count("*").over(lookback_window).alias("prior_days"),
            F.sum("revenue")
            .over(lookback_window)
            .cast(TOTAL_TYPE)
            .alias("prior_revenue"),
        )
        .filter(f"prior_days >= {SPIKE_MIN_PRIOR_DAYS} AND prior_revenue > 0")
        .filter(f"revenue * prior_days > {SPIKE_FACTOR} * prior_revenue")
    )


def trailing_week_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling seven-day totals for every calendar day, with the revenue of the previous seven days."""
    lines = read_lines(spark, data_dir)
    # A seller is active from each sale date until their next one, for at most a week. These intervals
    # never overlap, so summing them gives an exact seller count without a distinct count per period.
    next_sale_date = F.lead("sale_date").over(
        Window.partitionBy("seller_id").orderBy("sale_date")
    )
    active_intervals = (
        lines.groupBy("seller_id", "sale_date")
        .agg(*line_measures())
        .withColumn(
            "spell",
            F.least(F.datediff(next_sale_date, "sale_date"), F.lit(TRAILING_DAYS)),
        )
        .groupBy("sale_date", "spell")
        .agg(*rollup_measures(), F.count("*").alias("sellers"))
        .selectExpr("*", f"explode(sequence(0, {2 * TRAILING_DAYS - 1})) AS age")
        .withColumn("end_date", F.date_add("sale_date", "age"))
    )
    date_spine = lines.agg(
        F.sequence(F.min("sale_date"), F.max("sale_date")).alias("days")
    )
    age = F.col("age")
    in_period = age < TRAILING_DAYS
    return (
        date_spine.select(F.explode("days").alias("end_date"))
        .join(active_intervals, "end_date", "left")
        .groupBy("end_date")
        .agg(
            *(
                total(F.when(in_period, F.col(name)), dtype).alias(name)
                for name, dtype in MEASURE_TYPES.items()
            ),
            total(F.when(age < F.col("spell"), F.col("sellers")), "bigint").alias(
                "active_sellers"
            ),
            total(F.when(~in_period, F.col("revenue"))).alias("previous_revenue"),
        )
    )


def seller_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly active sellers and revenue for each cohort, defined by the month of a seller's first sale."""
    lines = read_lines(spark, data_dir)
    activity = (
        lines.groupBy("seller_id", month_start())
        .agg(*line_measures())
        .withColumn(
            "cohort_month", F.min(MONTH_COLUMN).over(Window.partitionBy("seller_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between(MONTH_COLUMN, "cohort_month").alias("months_since"),
        )
        .agg(
            F.struct(
                F.count("*").alias("sellers"), F.sum("revenue").alias("revenue")
            ).alias("activity")
        )
    )
    cohorts = activity.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("months_since", "activity"))).alias(
            "months"
        )
    )
    return (
        cohorts.withColumn("last_sale", lines.agg(F.max("sale_date")).scalar())
        .withColumn(
            "months_since",
            F.explode(
                F.sequence(
                    F.lit(0), calendar_months_between("last_sale", "cohort_month")
                )
            ),
        )
        .select(
            "cohort_month",
            "months_since",
            F.expr("months[0].sellers").alias("cohort_size"),
            F.zeroifnull(F.expr("months[months_since].sellers")).alias(
                "active_sellers"
            ),
            coalesce_zero(F.expr("months[months_since].revenue")).alias("revenue"),
        )
    )
