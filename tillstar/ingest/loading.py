"""The standard load mode, which rejects invalid uploads in full and inserts rows with first-write-wins semantics."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import total
from tillstar.ingest import keys
from tillstar.ingest.batch import StagedBatch, deduplicate_by_source_key, staged
from tillstar.ingest.cleaning import (
    AMOUNT_COLUMN_MAP,
    NAME_COLUMN_MAP,
    VERDICT_SOUND,
    accepted_rows,
)
from tillstar.ingest.stored import find_existing_lines, exclude_purged_rows
from tillstar.operators.joins import with_shuffle_hint
from tillstar.schema import DIMENSIONS, IMPORT_LEDGER, LINES, ROW_KEY, SOURCE_KEY, Table
from tillstar.session import run_concurrently
from tillstar.sources.tables import Sheets, StarSchema
from tillstar.sources.warehouse import Transaction, Snapshot, Warehouse

log = logging.getLogger(__name__)

STATUS_IMPORTED = "imported"
LINE_ITEM_TYPE = "line"
OUTCOME_COUNT_COLUMNS = ["dropped", "warned", "inserted", "skipped"]
DENORMALIZED_LINE_COLUMNS = [
    *SOURCE_KEY,
    "sale_time",
    "sale_date",
    *NAME_COLUMN_MAP.values(),
    *AMOUNT_COLUMN_MAP.values(),
]

IMPORT_LOG = Table(
    "import_log",
    {
        "run_id": "string",
        "logged_at": "timestamp",
        "upload_id": "bigint",
        "source_file": "string",
        "status": "string",
        "row_count": "bigint",
        **dict.fromkeys(OUTCOME_COUNT_COLUMNS, "bigint"),
        "source_path": "string",
        "missing_columns": "array<string>",
        "header_cells": "array<string>",
        "first_faulty_row": "int",
        "damage": "string",
    },
)
IMPORT_WARNINGS = Table(
    "import_price_warnings",
    {
        "run_id": "string",
        "logged_at": "timestamp",
        "upload_id": "bigint",
        "source_file": "string",
        "source_row_number": "int",
        "calc": "double",
        "total": "double",
    },
)


@dataclass(frozen=True)
class ImportReport:
    """The result of one load. All three DataFrames read the data that it wrote to the warehouse."""

    lines: DataFrame
    log: DataFrame
    price_warnings: DataFrame

    @property
    def refused(self) -> DataFrame:
        """The rejected uploads, with the reason in ``status`` and details of what needs fixing."""
        return self.log.filter(F.col("status") != STATUS_IMPORTED).select(
            "upload_id",
            "source_path",
            "status",
            "damage",
            "missing_columns",
            "header_cells",
            "first_faulty_row",
        )

    @property
    def totals(self) -> DataFrame:
        """A one-row summary: total and rejected uploads, and total, dropped, warned, inserted and skipped rows."""
        return self.log.agg(
            F.count("*").alias("uploads"),
            F.count_if(F.col("status") != STATUS_IMPORTED).alias("refused"),
            *(
                total(column, "bigint").alias(column)
                for column in ["row_count", *OUTCOME_COUNT_COLUMNS]
            ),
        )


def load_sheets(
    warehouse: Warehouse, sheets: Sheets, zone: str = "UTC", time_forms: str = "strict"
) -> ImportReport:
    """Validate the sheets, then write new dimension rows, fact lines, the import log and warnings in one commit."""
    with staged(sheets, zone, time_forms) as batch:
        report = warehouse.commit("import", lambda txn: insert_new_lines(txn, batch))
    if log.isEnabledFor(logging.INFO):
        log.info("imported into %s: %s", warehouse.root, report.totals.first().asDict())
    return report


def load_dimensions(warehouse: Warehouse, batch: StagedBatch) -> None:
    """Commit only the dimension rows of a batch. A later full load reuses them."""
    warehouse.commit(
        "add names",
        lambda txn: keys.insert_dimension_rows(
            txn, batch.accepted_rows, keys.reserve_ids(txn, batch.span)
        ),
    )


def insert_new_lines(
    txn: Transaction,
    batch: StagedBatch,
    run_prefix: str = "",
    stored: DataFrame | None = None,
) -> ImportReport:
    """Perform all writes of a load. Dimension rows are inserted even for rows whose line already exists.

    Pass ``stored`` if the existing lines for the batch's file names have already been looked up in ``txn``.
    """
    run_id = run_prefix + uuid4().hex
    flagged_df = (
        batch.rows.filter("price_warning")
        .select(*ROW_KEY, "row_condition", "calc", "total")
        .distinct()
    )
    accepted_flagged_df = accepted_rows(flagged_df, batch.sound_uploads)

    def write_dimensions() -> tuple[keys.FirstIds, list[DataFrame]]:
        reserved_ids = keys.reserve_ids(txn, batch.span)
        return reserved_ids, keys.insert_dimension_rows(
            txn, batch.accepted_rows, reserved_ids
        )

    (first_ids, new_member_dfs), new_rows_df, warnings_df = run_concurrently(
        txn.spark,
        [
            write_dimensions,
            lambda: batch.scratch.keep(select_new_rows(txn, batch, stored)),
            lambda: txn.append(
                IMPORT_WARNINGS, with_audit_columns(accepted_flagged_df, run_id)
            ),
        ],
    )

    def write_ledger() -> None:
        entries_df = _build_ledger_entries(
            batch,
            new_rows_df,
            StarSchema(new_rows_df, *new_member_dfs).members(),
            first_ids["line_id"],
        )
        txn.append(IMPORT_LEDGER, with_audit_columns(entries_df, run_id))

    lines_df, log_df, _ = run_concurrently(
        txn.spark,
        [
            lambda: txn.append(LINES, keys.as_lines(txn, new_rows_df, first_ids)),
            lambda: txn.append(
                IMPORT_LOG,
                with_audit_columns(
                    compute_upload_outcomes(batch.uploads, new_rows_df), run_id
                ),
            ),
            write_ledger,
        ],
    )
    return ImportReport(lines_df, log_df, warnings_df)


def select_new_rows(
    snapshot: Snapshot, batch: StagedBatch, stored: DataFrame | None = None
) -> DataFrame:
    """Return the rows to insert: the earliest accepted row for each source key that is neither stored nor purged."""
    stored = with_shuffle_hint(
        find_existing_lines(snapshot, batch.sound_uploads) if stored is None else stored
    )
    new_rows_df = exclude_purged_rows(
        snapshot,
        deduplicate_by_source_key(batch.accepted_rows).join(
            stored, SOURCE_KEY, "left_anti"
        ),
    )
    return new_rows_df.select(
        "upload_id",
        "serial",
        *(column for column in DENORMALIZED_LINE_COLUMNS if column != "sale_date"),
    )


def _build_ledger_entries(
    batch: StagedBatch,
    new_rows_df: DataFrame,
    new_members_df: DataFrame,
    first_line_id: int,
) -> DataFrame:
    """Build the lineage needed to undo a load: each new line's upload, and the uploads referencing each new member."""
    name_cols = [
        F.col(dimension.name_column).alias(dimension.label) for dimension in DIMENSIONS
    ]
    join_keys = ["dimension", "name"]
    member_refs_df = batch.accepted_rows.unpivot(
        "upload_id", name_cols, *join_keys
    ).join(new_members_df, join_keys)
    line_id = F.col("serial") + first_line_id
    line_entries_df = new_rows_df.select(
        "upload_id", F.lit(LINE_ITEM_TYPE).alias("item"), line_id.alias("item_id")
    )
    return line_entries_df.union(
        member_refs_df.select("upload_id", "dimension", "member_id").distinct()
    )


def compute_upload_outcomes(uploads_df: DataFrame, new_rows_df: DataFrame) -> DataFrame:
    """Add ``status`` and ``OUTCOME_COUNT_COLUMNS`` to validated uploads. The counts are 0 for rejected uploads."""
    is_valid = F.col("verdict") == VERDICT_SOUND
    inserted_count = F.zeroifnull("count")
    counts = {
        "dropped": F.col("dropped"),
        "warned": F.col("warned"),
        "inserted": inserted_count,
        "skipped": F.col("good_rows") - inserted_count,
    }
    return uploads_df.join(
        with_shuffle_hint(new_rows_df.groupBy("upload_id").count()), "upload_id", "left"
    ).withColumns(
        {"status": F.when(is_valid, STATUS_IMPORTED).otherwise(F.col("verdict"))}
        | {name: F.when(is_valid, count).otherwise(0) for name, count in counts.items()}
    )


def with_audit_columns(df: DataFrame, run_id: str) -> DataFrame:
    return df.withColumns({"run_id": F.lit(run_id), "logged_at": F.current_timestamp()})


def denormalize_lines(
    warehouse: Warehouse, lines_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return stored lines identified by source key, with dimension names in place of surrogate ids."""
    return (
        StarSchema.of(warehouse.snapshot())
        .with_names(lines_df)
        .select(*DENORMALIZED_LINE_COLUMNS, *extra_columns)
    )
