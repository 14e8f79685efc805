"""Reports on first-write-wins conflicts: ignored corrections and file name collisions between senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.conditions import matching_labels
from tillstar.functions.measures import coalesce_zero
from tillstar.ingest import cleaning
from tillstar.ingest.batch import ARRIVAL_ORDER, stage_sheets
from tillstar.ingest.stored import find_existing_lines
from tillstar.schema import ROW_KEY, SOURCE_KEY, STAR_TABLES, TOTAL_TYPE
from tillstar.sources.scratch import get_current_scratch_dir
from tillstar.sources.tables import StarSchema, open_snapshot, read_sheets


def resent_row_drift(
    spark: SparkSession, data_dir: str, *, zone: str = "UTC"
) -> DataFrame:
    """Return re-sent rows that differ from the stored line with the same source key, listing the changed fields."""
    batch = stage_sheets(
        read_sheets(spark, data_dir), get_current_scratch_dir(spark), zone
    )
    snapshot = open_snapshot(spark, data_dir, STAR_TABLES)
    existing_df = StarSchema.of(snapshot).with_names(
        find_existing_lines(snapshot, batch.sound_uploads)
    )
    changed_fields = matching_labels(
        {
            field: F.expr(f"{field} IS DISTINCT FROM stored.{field}")
            for field in cleaning.VALUE_COLUMNS
        }
    )
    return (
        batch.accepted_rows.join(
            existing_df.select(
                *SOURCE_KEY,
                "line_id",
                F.struct(*cleaning.VALUE_COLUMNS).alias("stored"),
            ),
            SOURCE_KEY,
        )
        .filter(F.struct(*cleaning.VALUE_COLUMNS) != F.col("stored"))
        .select(
            *ROW_KEY,
            "source_file",
            "line_id",
            changed_fields.alias("changed_fields"),
            F.expr("line_total - stored.line_total")
            .cast(TOTAL_TYPE)
            .alias("total_change"),
        )
        .dropDuplicates(ROW_KEY)
    )


def file_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file names uploaded from multiple paths, with the rows and revenue shadowed by another path."""
    batch = stage_sheets(
        read_sheets(spark, data_dir).without_repeats(), get_current_scratch_dir(spark)
    )
    colliding_names_df = (
        batch.sound_uploads.groupBy("source_file")
        .agg(
            F.count_distinct("source_path").alias("path_count"),
            F.count("*").alias("upload_count"),
        )
        .filter("path_count > 1")
    )
    colliding_uploads_df = batch.sound_uploads.join(
        colliding_names_df, "source_file", "left_semi"
    )
    # Shadowed values are the total for a source key minus the share of the path that arrived first. Using
    # only aggregations avoids skew: a file name shared by every sender never lands in a single task.
    per_path_df = (
        cleaning.accepted_rows(batch.rows, colliding_uploads_df)
        .groupBy(*SOURCE_KEY, "source_path")
        .agg(
            F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival"),
            F.count("*").alias("sent"),
            F.sum("line_total").alias("revenue"),
        )
    )
    per_key_df = per_path_df.groupBy(*SOURCE_KEY).agg(
        F.sum("sent").alias("good_rows"),
        (F.sum("sent") - F.min_by("sent", "arrival")).alias("shadowed_rows"),
        (F.sum("revenue") - F.min_by("revenue", "arrival")).alias("shadowed_revenue"),
    )
    measure_types = {
        "good_rows": "bigint",
        "shadowed_rows": "bigint",
        "shadowed_revenue": TOTAL_TYPE,
    }
    per_file_df = per_key_df.groupBy("source_file").agg(
        *(F.sum(name).alias(name) for name in measure_types)
    )
    return colliding_names_df.join(per_file_df, "source_file", "left").withColumns(
        {
            name: coalesce_zero(name, data_type)
            for name, data_type in measure_types.items()
        }
    )
