"""Upsert and replace load modes, which apply re-sent sheets as corrections instead of skipping them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import line_measures, coalesce_zero
from tillstar.ingest import keys
from tillstar.ingest.batch import (
    ARRIVAL_ORDER,
    StagedBatch,
    deduplicate_by_source_key,
    staged,
)
from tillstar.ingest.cleaning import VALUE_COLUMNS, accepted_rows
from tillstar.ingest.stored import (
    read_pruned_fact_table,
    find_existing_lines,
    exclude_purged_rows,
)
from tillstar.schema import LINES, SOURCE_KEY
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Sheets
from tillstar.sources.warehouse import Transaction, Warehouse

# Columns compared for change detection. Each name has one id, so comparing ids is equivalent to comparing names.
CONTENT_COLUMNS = [
    "sale_time",
    "product_id",
    "seller_id",
    "shipping_company_id",
    "unit_price",
    "units",
    "line_total",
]


def merge_latest(
    warehouse: Warehouse, sheets: Sheets, zone: str = "UTC", time_forms: str = "strict"
) -> DataFrame:
    """Upsert the latest version of each row and return the changed lines with their ``action``.

    Updated lines keep their id and ``ingested_at``. No lines are deleted, and only data files that
    contain an updated line are rewritten.
    """

    def merge(txn: Transaction, batch: StagedBatch) -> DataFrame:
        latest_df = deduplicate_by_source_key(batch.accepted_rows, latest=True).select(
            *SOURCE_KEY, *VALUE_COLUMNS, "serial"
        )
        incoming_df = _build_incoming_lines(txn, batch, latest_df)
        diff_df = _diff_lines(
            incoming_df, find_existing_lines(txn, batch.sound_uploads), "left"
        )
        upserts_df = materialize(
            diff_df.withColumns(
                {
                    "line_id": F.coalesce("stored_id", "line_id"),
                    "ingested_at": F.coalesce("stored_at", "ingested_at"),
                    "action": F.when(F.isnull("stored_id"), "inserted").otherwise(
                        "updated"
                    ),
                }
            )
        )
        txn.delete(LINES, _get_outdated_line_keys(upserts_df))
        written_df = txn.append(LINES, upserts_df)
        return written_df.join(upserts_df.select("line_id", "action"), "line_id")

    with staged(sheets, zone, time_forms) as batch:
        return warehouse.commit("merge corrections", lambda txn: merge(txn, batch))


def replace_files(
    warehouse: Warehouse, sheets: Sheets, zone: str = "UTC", time_forms: str = "strict"
) -> DataFrame:
    """Replace each file's lines with its latest valid upload, which also handles deleted and shifted rows.

    Unchanged lines are left as they are. Returns one row per file name, with the ``upload_id`` used
    and the file's line count and revenue before and after.
    """

    def reload(
        txn: Transaction, batch: StagedBatch, latest_uploads_df: DataFrame
    ) -> DataFrame:
        before_df = _with_file_totals(
            latest_uploads_df, read_pruned_fact_table(txn, latest_uploads_df), "before"
        )
        # Deduplicate after filtering to avoid shuffling rows from rejected or superseded uploads.
        deduped_df = (
            accepted_rows(batch.rows, latest_uploads_df)
            .groupBy(*SOURCE_KEY, *VALUE_COLUMNS)
            .agg(F.min("serial").alias("serial"))
        )
        incoming_df = _build_incoming_lines(txn, batch, deduped_df)
        diff_df = batch.scratch.keep(
            _diff_lines(
                incoming_df, find_existing_lines(txn, latest_uploads_df), "full"
            )
        )
        txn.delete(LINES, _get_outdated_line_keys(diff_df))
        txn.append(LINES, diff_df.filter("line_id IS NOT NULL"))
        return _with_file_totals(
            before_df, read_pruned_fact_table(txn, latest_uploads_df), "after"
        )

    with staged(sheets, zone, time_forms) as batch:
        latest_upload_id = F.max_by("upload_id", F.struct(*ARRIVAL_ORDER)).alias(
            "upload_id"
        )
        latest_uploads_df = materialize(
            batch.sound_uploads.groupBy("source_file").agg(latest_upload_id)
        )
        return warehouse.commit(
            "reload files", lambda txn: reload(txn, batch, latest_uploads_df)
        )


def _build_incoming_lines(
    txn: Transaction, batch: StagedBatch, rows: DataFrame
) -> DataFrame:
    rows = batch.scratch.keep(exclude_purged_rows(txn, rows))
    first_ids = keys.reserve_ids(txn, batch.span)
    keys.insert_dimension_rows(txn, rows, first_ids)
    return keys.as_lines(txn, rows, first_ids)


def _diff_lines(incoming_df: DataFrame, existing_df: DataFrame, how: str) -> DataFrame:
    """Join incoming and existing lines on the source key and keep the rows whose content differs."""
    target_df = existing_df.select(
        *SOURCE_KEY,
        F.col("line_id").alias("stored_id"),
        F.col("sale_date").alias("stored_date"),
        F.col("ingested_at").alias("stored_at"),
        F.struct(*CONTENT_COLUMNS).alias("stored_content"),
    )
    is_unchanged = F.struct(*CONTENT_COLUMNS).eqNullSafe(F.col("stored_content"))
    return (
        incoming_df.join(target_df, SOURCE_KEY, how)
        .filter(~is_unchanged)
        .drop("stored_content")
    )


def _get_outdated_line_keys(diff_df: DataFrame) -> DataFrame:
    return diff_df.filter("stored_id IS NOT NULL").selectExpr(
        "stored_id AS line_id", "stored_date AS sale_date"
    )


def _with_file_totals(
    files_df: DataFrame, lines_df: DataFrame, suffix: str
) -> DataFrame:
    """Add each file's line count and revenue, aggregating before the join to avoid sending a whole file to one task."""
    totals_df = lines_df.groupBy("source_file").agg(*line_measures())
    return files_df.join(totals_df, "source_file", "left").select(
        *files_df.columns,
        coalesce_zero("line_count", "bigint").alias(f"lines_{suffix}"),
        coalesce_zero("revenue").alias(f"revenue_{suffix}"),
    )
