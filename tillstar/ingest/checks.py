"""Pre-load validation reports that show how pending sheets would load and what their senders must fix.

Each report deduplicates last, so that only the columns and rows it needs are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import cells
from tillstar.functions.conditions import (
    with_pushdown_barrier,
    first_matching_label,
    matching_labels,
)
from tillstar.functions.csv_text import extract_first_record, parse_csv_record
from tillstar.functions.dates import to_instant, to_utc_date, week_start
from tillstar.functions.measures import total
from tillstar.ingest import cleaning
from tillstar.ingest.cleaning import check_headers, clean_rows, has_condition
from tillstar.operators.joins import skew_safe_join
from tillstar.operators.ordering import top_n_per_group
from tillstar.params import LimitRule
from tillstar.schema import CSV_FILES, ROW_KEY, SHEET_HEADERS, SHEET_ROWS
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Sheets, read_sheets, read_table

BAD_TIME_LIMIT = LimitRule(default=20, most=1_000)


def clean_sheet_rows(
    spark: SparkSession, data_dir: str, *, zone: str = "UTC"
) -> DataFrame:
    """Return each distinct sheet row with its independently parsed values and its ``row_condition``."""
    cleaned_df = clean_rows(read_table(spark, data_dir, SHEET_ROWS).distinct(), zone)
    return cleaned_df.select(*ROW_KEY, *cleaning.VALUE_COLUMNS, "row_condition")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header columns found and the required columns missing for each delivered CSV file."""
    files_df = read_table(spark, data_dir, CSV_FILES).withColumn(
        "header", extract_first_record(F.col("file_text"))
    )
    header_cells = F.coalesce(
        F.when(F.col("header") != "", parse_csv_record(F.col("header"))), F.array()
    )
    return check_headers(files_df.withColumn("header_cells", header_cells)).selectExpr(
        "file_id",
        "source_file",
        "header_cells AS found_columns",
        "missing_columns",
        "header_ok",
    )


def refused_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads a load would reject, with the reason, missing headers and first invalid row."""
    uploads, rows = read_sheets(spark, data_dir)
    rejected_df = cleaning.validate_uploads(uploads, clean_rows(rows)).filter(
        F.col("verdict") != cleaning.VERDICT_SOUND
    )
    return rejected_df.selectExpr(
        "upload_id",
        "source_path",
        "verdict AS reason",
        "missing_columns",
        "first_faulty_row",
        "row_count",
    )


def bad_time_samples(
    spark: SparkSession, data_dir: str, *, limit: int = BAD_TIME_LIMIT.default
) -> DataFrame:
    """Return the first offending raw rows of each upload rejected for unparseable timestamps."""
    return sample_bad_time_rows(
        read_sheets(spark, data_dir), BAD_TIME_LIMIT.check(limit)
    )


def sample_bad_time_rows(
    sheets: Sheets, limit: int = BAD_TIME_LIMIT.default
) -> DataFrame:
    """Return up to ``limit`` rows with invalid timestamps, and their total count, per upload with a valid header."""
    uploads, rows = sheets
    bad_time_df = materialize(
        _with_parsed_time(rows)
        .filter("wall_clock IS NULL")
        .select(*ROW_KEY, "time_text", "product", "seller")
        .distinct()
    )
    counts_df = bad_time_df.groupBy("upload_id").agg(
        F.count("*").alias("bad_time_count")
    )
    return (
        top_n_per_group(bad_time_df, ["source_row_number"], limit, within=["upload_id"])
        .join(counts_df, "upload_id")
        .join(check_headers(uploads).filter("header_ok"), "upload_id")
        .select(
            "upload_id",
            "source_file",
            "source_row_number",
            "time_text",
            "product",
            "seller",
            "bad_time_count",
        )
    )


def _with_parsed_time(df: DataFrame) -> DataFrame:
    """Parse only the time cell, for checks that do not need the other six."""
    stripped_df = df.withColumn("stripped", cells.cell_text(F.col("time_text")))
    return stripped_df.withColumn(
        "wall_clock",
        with_pushdown_barrier(cells.parse_timestamp_ntz(F.col("stripped"))),
    )


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows a load would silently drop from valid uploads, with their missing required fields."""
    uploads, rows = read_sheets(spark, data_dir)
    missing_fields = matching_labels(
        {field: F.expr(sql) for field, sql in cleaning.MISSING_VALUE_PREDICATES.items()}
    )
    # Good rows do not affect whether an upload is valid, so only the other rows need to be materialized.
    invalid_rows_df = materialize(
        clean_rows(rows)
        .filter(~has_condition(cleaning.CONDITION_GOOD))
        .select(
            *ROW_KEY,
            "row_condition",
            "price_warning",
            missing_fields.alias("missing_fields"),
        )
        .distinct()
    )
    valid_uploads_df = cleaning.validate_uploads(uploads, invalid_rows_df).filter(
        F.col("verdict") == cleaning.VERDICT_SOUND
    )
    return skew_safe_join(invalid_rows_df, valid_uploads_df, "upload_id").selectExpr(
        "upload_id",
        "source_file",
        "source_row_number",
        "missing_fields",
        "dropped AS dropped_in_upload",
    )


def amount_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each amount cell that would cause its upload to be rejected: non-numeric, too large or out of range."""

    def validate_amount(header: str, cell: str) -> Column:
        range_fault = "nonpositive" if cell == "units" else "negative"
        fault = first_matching_label(
            {
                "bad_number": F.isnull(f"{cell}_number"),
                "overflow": F.isnull(cleaning.AMOUNT_COLUMN_MAP[cell]),
                range_fault: F.expr(cleaning.VIOLATION_PREDICATES[cell]),
            }
        )
        return F.struct(
            F.lit(header).alias("field"),
            F.col(f"cells.{cell}").alias("cell_text"),
            fault.alias("fault"),
        )

    checks = [
        validate_amount(header, cell)
        for header, cell in SHEET_HEADERS.items()
        if cell in cleaning.AMOUNT_COLUMN_MAP
    ]
    return (
        clean_rows(read_table(spark, data_dir, SHEET_ROWS))
        .filter(has_condition("bad_number", "overflow", "violation"))
        .select(*ROW_KEY, F.inline(F.array(*checks)))
        .filter("fault IS NOT NULL")
        .distinct()
    )


def price_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sheet rows whose total differs from price times units by more than five cents.

    This is the fast floating-point check that a load runs on unrounded values. It never rejects a row,
    and at exactly five cents it may disagree with the exact decimal rule used by the quality reports.
    """
    cleaned_df = clean_rows(read_table(spark, data_dir, SHEET_ROWS))
    has_warning = F.when(
        has_condition(cleaning.CONDITION_GOOD, "violation"), F.col("price_warning")
    )
    return (
        cleaned_df.filter(has_warning)
        .select(*ROW_KEY, "calc", "total")
        .dropDuplicates(ROW_KEY)
    )


def local_time_to_sale_date(
    spark: SparkSession, data_dir: str, *, zone: str = "America/New_York"
) -> DataFrame:
    """Convert local sheet times to instants and UTC sale dates, flagging rows whose reporting week changes."""
    wall_clock = F.col("wall_clock")
    parsed_df = _with_parsed_time(read_table(spark, data_dir, SHEET_ROWS)).filter(
        wall_clock.isNotNull()
    )
    return (
        parsed_df.select(*ROW_KEY, wall_clock)
        .distinct()
        .select(
            *ROW_KEY,
            wall_clock.cast("date").alias("local_date"),
            to_instant(wall_clock, zone).alias("sale_time"),
        )
        .withColumn("sale_date", to_utc_date("sale_time"))
        .withColumn("week_moved", week_start("local_date") != week_start("sale_date"))
    )


def sheet_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw sheet column: missing, padded, invalid and distinct value counts, and maximum length."""
    columns = list(SHEET_HEADERS.values())
    column, cell, text, count = (
        F.col(name) for name in ("column_name", "cell", "text", "count")
    )
    stripped = cells.cell_text(cell)
    # Cell values are highly repetitive, so aggregate first and validate each distinct value only once.
    value_counts_df = (
        read_table(spark, data_dir, SHEET_ROWS)
        .distinct()
        .unpivot([], columns, "column_name", "cell")
        .withColumn(
            "text",
            F.when(
                column.isin(*cleaning.NAME_COLUMN_MAP), cells.parse_name(stripped)
            ).otherwise(stripped),
        )
        .groupBy("column_name", "text")
        .agg(F.count("*").alias("count"), F.count_if(text != cell).alias("padded"))
    )
    all_columns_df = spark.range(1).select(
        F.explode(F.lit(columns)).alias("column_name")
    )
    is_invalid = F.when(
        column == "time_text", cells.parse_timestamp_ntz(text).isNull()
    ).when(
        column.isin(*cleaning.AMOUNT_COLUMN_MAP),
        cells.validate_number_text(text).isNull(),
    )
    return (
        value_counts_df.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            total(count, "bigint").alias("row_count"),
            total(F.when(text.isNull(), count), "bigint").alias("missing_count"),
            total("padded", "bigint").alias("padded_count"),
            total(F.when(text.isNotNull() & is_invalid, count), "bigint").alias(
                "invalid_count"
            ),
            F.count(text).alias("distinct_count"),
            F.max(F.length(text)).alias("max_length"),
        )
    )
