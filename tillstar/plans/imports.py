"""Jobs that load a data directory's uploaded sheets into its star schema, in each load mode.

Each run modifies only the warehouse at ``warehouse_dir``. If it does not exist yet, it is initialized as a copy
of the stored star schema. If ``warehouse_dir`` is omitted, a new directory is created in the shared directory.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.ingest import loading
from tillstar.ingest.batch import stage_sheets, staged
from tillstar.ingest.corrections import merge_latest, replace_files
from tillstar.ingest.loading import load_sheets, denormalize_lines
from tillstar.ingest.quarantine import load_with_quarantine
from tillstar.reports.reissue import reissue_changed_weeks, start_tracking
from tillstar.schema import DIMENSIONS, LINES
from tillstar.sources.scratch import get_current_scratch_dir
from tillstar.sources.tables import StarSchema, read_sheets, open_working_copy


def import_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Run the standard load and return the inserted lines, joined to their dimension names.

    Rejected uploads and all counts are written to the ``import_log`` table, warnings to ``import_price_warnings``.
    """
    warehouse = open_working_copy(spark, data_dir, warehouse_dir)
    return denormalize_lines(
        warehouse, load_sheets(warehouse, read_sheets(spark, data_dir), zone).lines
    )


def import_run_log(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the log entries that a standard load would produce, without inserting any lines."""
    warehouse = open_working_copy(spark, data_dir, warehouse_dir, [LINES])
    with staged(read_sheets(spark, data_dir)) as batch:
        outcomes = loading.compute_upload_outcomes(
            batch.uploads, loading.select_new_rows(warehouse.snapshot(), batch)
        )
        log_entries = loading.with_audit_columns(outcomes, f"preview-{uuid4().hex}")
        log_df = warehouse.commit(
            "preview import", lambda txn: txn.append(loading.IMPORT_LOG, log_entries)
        )
    return log_df.select(
        "upload_id",
        "source_file",
        "status",
        "row_count",
        *loading.OUTCOME_COUNT_COLUMNS,
    )


def dimension_upsert(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert all uploaded names into the dimensions and return every member with its id before and after."""
    warehouse = open_working_copy(spark, data_dir, warehouse_dir)
    star_before = StarSchema.of(warehouse.snapshot())
    batch = stage_sheets(
        read_sheets(spark, data_dir).without_repeats(), get_current_scratch_dir(spark)
    )
    loading.load_dimensions(warehouse, batch)

    join_keys = ["dimension", "name"]
    name_columns = [
        F.col(dimension.name_column).alias(dimension.label) for dimension in DIMENSIONS
    ]
    name_counts = (
        batch.accepted_rows.unpivot([], name_columns, *join_keys)
        .groupBy(*join_keys)
        .count()
    )
    return (
        StarSchema.of(warehouse.snapshot())
        .members()
        .join(
            star_before.members().withColumnRenamed("member_id", "stored_id"),
            join_keys,
            "left",
        )
        .join(name_counts, join_keys, "left")
        .select(
            *join_keys,
            "stored_id",
            "member_id",
            F.zeroifnull("count").alias("row_count"),
        )
    )


def import_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Load the valid rows, write the invalid ones to ``import_quarantine``, and return each row's outcome."""
    return load_with_quarantine(
        open_working_copy(spark, data_dir, warehouse_dir),
        read_sheets(spark, data_dir),
        zone,
    )


def merge_corrections(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Upsert the latest version of each row and return the inserted and updated lines."""
    warehouse = open_working_copy(spark, data_dir, warehouse_dir)
    upserted_lines = merge_latest(warehouse, read_sheets(spark, data_dir), zone)
    lines = upserted_lines.withColumn(
        "kept_line_id", F.when(F.col("action") == "updated", F.col("line_id"))
    )
    return denormalize_lines(warehouse, lines, "action", "kept_line_id")


def reload_source_files(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Replace each re-uploaded file's lines with its latest valid version and return its totals before and after."""
    return replace_files(
        open_working_copy(spark, data_dir, warehouse_dir),
        read_sheets(spark, data_dir),
        zone,
    )


def import_and_reissue_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Run the scheduled job: load pending uploads, then reissue the figures for each week with new lines.

    The figures are written to the ``reissued_weekly_figures`` table. If a run is interrupted between the two
    steps, the next run issues the outstanding figures.
    """
    warehouse = open_working_copy(spark, data_dir, warehouse_dir)
    start_tracking(warehouse)
    load_sheets(warehouse, read_sheets(spark, data_dir), zone)
    return reissue_changed_weeks(warehouse)
