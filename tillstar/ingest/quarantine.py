"""Lenient load that inserts every valid row, even from an upload with errors, and quarantines the rest."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.conditions import first_matching_label
from tillstar.ingest.batch import StagedBatch, staged
from tillstar.ingest.cleaning import (
    VERDICT_BAD_HEADER,
    CONDITION_GOOD,
    VERDICT_NO_UPLOAD,
    VERDICT_SOUND,
)
from tillstar.ingest.keys import get_next_line_id
from tillstar.ingest.loading import insert_new_lines
from tillstar.ingest.stored import find_existing_lines
from tillstar.schema import ROW_KEY, SHEET_ROWS, SOURCE_KEY, Table
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Sheets
from tillstar.sources.warehouse import Transaction, Warehouse

QUARANTINE = Table(
    "import_quarantine",
    {
        **SHEET_ROWS.columns,
        "source_file": "string",
        "reason": "string",
        "quarantined_at": "timestamp",
    },
)


def load_with_quarantine(
    warehouse: Warehouse, sheets: Sheets, zone: str = "UTC", time_forms: str = "strict"
) -> DataFrame:
    """Load sheets with row-level validation and return the ``outcome`` of each distinct row.

    The outcome is ``inserted``, ``skipped`` or the reason the row was quarantined with its raw cells:
    ``no_upload``, ``bad_header`` or its row condition. ``stored_total`` is the line total now in the
    fact table for an inserted or skipped row, or null if its line was purged. The load is idempotent:
    a rerun adds nothing to the fact table or the quarantine table.
    """
    with staged(
        sheets.without_repeats(), zone, time_forms, keep_cells=True
    ) as strict_batch:
        verdict = F.when(F.col("header_ok"), VERDICT_SOUND).otherwise(
            VERDICT_BAD_HEADER
        )
        batch = replace(
            strict_batch, uploads=strict_batch.uploads.withColumn("verdict", verdict)
        )
        rows_df = _with_quarantine_reasons(batch)

        def write_batch(txn: Transaction) -> int:
            first_line_id = get_next_line_id(txn)
            run_concurrently(
                txn.spark,
                [
                    lambda: insert_new_lines(txn, batch),
                    lambda: _quarantine_rows(txn, rows_df),
                ],
            )
            return first_line_id

        first_line_id = warehouse.commit("import with quarantine", write_batch)
        stored_lines_df = find_existing_lines(warehouse.snapshot(), batch.sound_uploads)
        return materialize(_build_row_outcomes(rows_df, stored_lines_df, first_line_id))


def _with_quarantine_reasons(batch: StagedBatch) -> DataFrame:
    reason = first_matching_label(
        {
            VERDICT_NO_UPLOAD: F.isnull("header_ok"),
            VERDICT_BAD_HEADER: ~F.col("header_ok"),
        },
        otherwise=F.nullif("row_condition", F.lit(CONDITION_GOOD)),
    )
    uploads_df = batch.uploads.select("upload_id", "source_file", "header_ok")
    return batch.rows.join(uploads_df, "upload_id", "left").select(
        *ROW_KEY, "cells.*", "source_file", "serial", reason.alias("reason")
    )


def _quarantine_rows(txn: Transaction, rows_df: DataFrame) -> None:
    new_invalid_df = rows_df.filter("reason IS NOT NULL").join(
        txn.read(QUARANTINE), ROW_KEY, "left_anti"
    )
    txn.append(
        QUARANTINE, new_invalid_df.withColumn("quarantined_at", F.current_timestamp())
    )


def _build_row_outcomes(
    rows_df: DataFrame, stored_lines_df: DataFrame, first_line_id: int
) -> DataFrame:
    is_inserted = F.col("line_id") == F.col("serial") + first_line_id
    valid_df = rows_df.filter("reason IS NULL").join(
        stored_lines_df.select(*SOURCE_KEY, "line_id", "line_total"), SOURCE_KEY, "left"
    )
    loaded_df = valid_df.select(
        *ROW_KEY,
        "source_file",
        F.when(is_inserted, "inserted").otherwise("skipped").alias("outcome"),
        F.col("line_total").alias("stored_total"),
    )
    quarantined_df = rows_df.filter("reason IS NOT NULL").select(
        *ROW_KEY, "source_file", F.col("reason").alias("outcome")
    )
    return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
