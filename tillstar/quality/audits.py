"""Audits: star schema integrity checks, report reconciliation, and verification of lines against their sources."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.bitmaps import bitmap_agg, bitmap_block, bitmap_to_array
from tillstar.functions.dates import to_utc_date, week_start
from tillstar.functions.measures import sum_amount, total
from tillstar.operators.ordering import with_previous_row, with_running_totals
from tillstar.params import require_at_least
from tillstar.reports.rankings import UNKNOWN_COMPANY, with_shipping_label
from tillstar.schema import DIMENSIONS, FIRST_DATA_ROW, SOURCE_KEY, TOTAL_TYPE
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import StarSchema, read_lines, read_star_schema

# Skew threshold: an hour with more lines than this is split into smaller buckets before sorting.
LINES_PER_BUCKET = 1_000_000


def check_integrity(star: StarSchema) -> DataFrame:
    """Count ``violations`` of each uniqueness, foreign key and value constraint that file storage does not enforce."""
    check_results = [
        _aggregate_violations(
            star.lines,
            negative_unit_price=F.count_if(F.col("unit_price") < 0),
            nonpositive_units=F.count_if(F.col("units") <= 0),
            negative_line_total=F.count_if(F.col("line_total") < 0),
            wrong_sale_date=F.count_if(
                ~F.col("sale_date").eqNullSafe(to_utc_date("sale_time"))
            ),
        ),
        _count_duplicate_sequential_keys(star.lines, ["line_id"], "duplicate_line_id"),
        _count_duplicate_sequential_keys(
            star.lines, SOURCE_KEY, "duplicate_source_key"
        ),
    ]
    for dimension, members in zip(DIMENSIONS, star.dimensions):
        id_counts = (
            star.lines.filter(F.isnotnull(dimension.id_column))
            .groupBy(dimension.id_column)
            .count()
        )
        unmatched = id_counts.join(members, dimension.id_column, "left_anti")
        check_results.append(
            _aggregate_violations(
                unmatched, **{f"unmatched_{dimension.label}": total("count", "bigint")}
            )
        )

    members = star.members()
    check_results += [
        _count_duplicate_keys(
            members, ["dimension", "member_id"], "duplicate_dimension_id"
        ),
        _count_duplicate_keys(
            members, ["dimension", "name"], "duplicate_dimension_name"
        ),
        _aggregate_violations(
            members, blank_dimension_name=F.count_if(F.trim("name") == "")
        ),
    ]
    return reduce(DataFrame.union, check_results).withColumn(
        "passed", F.col("violations") == 0
    )


def _aggregate_violations(rows: DataFrame, **counts: Column) -> DataFrame:
    violation_counts = rows.agg(
        *(count.alias(check_name) for check_name, count in counts.items())
    )
    return violation_counts.unpivot([], list(counts), "check_name", "violations")


def _count_duplicate_keys(
    rows: DataFrame, key_columns: list[str], check_name: str
) -> DataFrame:
    return _aggregate_violations(
        rows.groupBy(*key_columns).count(),
        **{check_name: total(F.col("count") - 1, "bigint")},
    )


def _count_duplicate_sequential_keys(
    rows: DataFrame, key_columns: list[str], check_name: str
) -> DataFrame:
    """Like :func:`_count_duplicate_keys`, with a much smaller shuffle, for keys that end in a sequence number."""
    *prefix_columns, sequence_column = key_columns
    blocks = rows.groupBy(*prefix_columns, bitmap_block(sequence_column)).agg(
        (F.count("*") - F.bit_count(bitmap_agg(sequence_column))).alias("surplus")
    )
    return _aggregate_violations(blocks, **{check_name: total("surplus", "bigint")})


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count for each of the star schema's twelve constraints, without assuming any of them."""
    return check_integrity(read_star_schema(spark, data_dir))


def report_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the seller, product and shipping reports with the summary for each week.

    The rankings omit lines whose seller or product is unmatched; ``lost_lines`` counts each such line once.
    """
    star = read_star_schema(spark, data_dir)

    def find_unmatched_ids(id_column: str, members: DataFrame) -> DataFrame:
        return materialize(
            star.lines.select(id_column)
            .distinct()
            .join(members, id_column, "left_anti")
        )

    # The unmatched ids are usually few enough to broadcast, even when their dimension is too large.
    unmatched_sellers, unmatched_products = run_concurrently(
        spark,
        [
            partial(find_unmatched_ids, "seller_id", star.sellers),
            partial(find_unmatched_ids, "product_id", star.products),
        ],
    )
    lines = (
        with_shipping_label(star.lines, star.companies)
        .join(
            unmatched_sellers.withColumn("seller_lost", F.lit(True)),
            "seller_id",
            "left",
        )
        .join(
            unmatched_products.withColumn("product_lost", F.lit(True)),
            "product_id",
            "left",
        )
    )
    revenue_filters = {
        "summary_revenue": "true",
        "seller_revenue": "seller_lost IS NULL",
        "product_revenue": "product_lost IS NULL",
        "named_shipping_revenue": f"shipping_company != '{UNKNOWN_COMPANY}'",
        "unknown_shipping_revenue": f"shipping_company = '{UNKNOWN_COMPANY}'",
    }
    return (
        lines.groupBy(week_start())
        .agg(
            *(
                sum_amount("line_total", condition).alias(name)
                for name, condition in revenue_filters.items()
            ),
            F.count_if(F.expr("seller_lost OR product_lost")).alias("lost_lines"),
        )
        .withColumn("tied", F.col("lost_lines") == 0)
    )


def find_row_gaps(lines: DataFrame) -> DataFrame:
    """Return each file's contiguous ranges of missing row numbers, between 2 and its highest stored row number.

    Only bitmap blocks of row numbers are shuffled and sorted. Each block is compared with the previous
    block's last row number to detect gaps across block boundaries.
    """
    row_number_column = "source_row_number"
    blocks = (
        lines.filter(F.col(row_number_column) >= FIRST_DATA_ROW)
        .groupBy("source_file", bitmap_block(row_number_column))
        .agg(
            bitmap_agg(row_number_column).alias("bits"),
            F.max(row_number_column).alias("last"),
        )
    )
    previous_numbers = F.array_prepend("numbers", F.col("reached"))
    return (
        with_previous_row(blocks, ["block"], ["last"], within=["source_file"])
        .withColumn("reached", F.coalesce("previous.last", F.lit(FIRST_DATA_ROW - 1)))
        .filter("last - reached > bit_count(bits)")
        .withColumn("numbers", bitmap_to_array("bits"))
        .select(
            "source_file",
            F.inline(F.arrays_zip(previous_numbers, "numbers")).alias(
                "before", "after"
            ),
        )
        .filter("after - before > 1")
        .selectExpr(
            "source_file",
            "before + 1 AS first_missing",
            "after - 1 AS last_missing",
            "bigint(after - before - 1) AS missing_rows",
        )
    )


def source_row_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet rows missing from the fact table, as row number ranges per file."""
    return find_row_gaps(read_lines(spark, data_dir))


def with_running_revenue(
    lines: DataFrame, lines_per_bucket: int = LINES_PER_BUCKET
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``line_total`` ordered by time and id, shuffling the lines once.

    Map-side aggregation by hour provides each hour's starting offset. Skewed hours are split by exact
    timestamp and id range, so that no task gets more than ``lines_per_bucket`` lines from one hour.
    """
    lines_with_hour = lines.withColumn(
        "hour", F.floor(F.unix_seconds("sale_time") / 3600)
    )
    skewed_hours = (
        lines_with_hour.groupBy("hour")
        .count()
        .filter(F.col("count") > lines_per_bucket)
    )
    split_keys = {
        "moment": F.unix_micros("sale_time"),
        "id_range": F.expr(f"line_id DIV {lines_per_bucket:d}"),
    }
    # Safe to broadcast: at most one row per calendar hour.
    bucketed_lines = lines_with_hour.join(
        F.broadcast(materialize(skewed_hours)), "hour", "left"
    ).withColumns(
        {
            name: F.when(F.isnotnull("count"), expr).otherwise(0)
            for name, expr in split_keys.items()
        }
    )
    bucket_keys = ["hour", *split_keys]
    bucket_totals = bucketed_lines.groupBy(*bucket_keys).agg(
        F.sum("line_total").alias("in_bucket")
    )
    cumulative_totals = with_running_totals(
        bucket_totals, bucket_keys, {"through_bucket": F.col("in_bucket")}
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy("sale_time", "line_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = (
        F.col("through_bucket")
        - F.col("in_bucket")
        + F.sum("line_total").over(running_window)
    )
    return bucketed_lines.join(cumulative_totals, bucket_keys).select(
        *lines.columns, running_total.alias("running_total")
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, interval: int = 10_000
) -> DataFrame:
    """Return a deterministic monetary-unit sample: the lines containing every ``interval``-th dollar of revenue.

    Positive line totals are accumulated in time and id order, so a line's selection probability is
    proportional to its value. ``hits`` counts the selection points that a line covers.
    """
    require_at_least(1, interval=interval)
    columns = ["line_id", *SOURCE_KEY, "line_total"]
    positive_lines = (
        read_lines(spark, data_dir)
        .filter("line_total > 0")
        .select("sale_time", *columns)
    )
    running_totals = with_running_revenue(positive_lines)
    # Selection points are whole dollars, so truncating cents preserves the counts and avoids a decimal division.
    hits_expr = f"bigint(running_total) DIV {interval:d} - bigint(running_total - line_total) DIV {interval:d}"
    return running_totals.select(
        *columns,
        F.col("running_total").cast(TOTAL_TYPE),
        F.expr(hits_expr).alias("hits"),
    ).filter("hits > 0")
