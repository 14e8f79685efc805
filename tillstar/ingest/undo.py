"""Roll back incorrect uploads using the import ledger, which records what each load wrote."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.ingest.batch import staged
from tillstar.ingest.loading import (
    IMPORT_LOG,
    IMPORT_WARNINGS,
    LINE_ITEM_TYPE,
    insert_new_lines,
)
from tillstar.ingest.quarantine import QUARANTINE
from tillstar.schema import (
    AMOUNT_TYPE,
    DIMENSIONS,
    IMPORT_LEDGER,
    LINES,
    PRODUCT_MERGES,
    Table,
)
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.tables import Sheets, StarSchema
from tillstar.sources.warehouse import Transaction, Snapshot, Warehouse

# Run id prefix for loads of replacement uploads.
RELOAD_RUN_PREFIX = "reload-"

UNDONE_ITEMS = Table(
    "undone_items",
    {
        "run_id": "string",
        "item": "string",
        "name": "string",
        "upload_id": "bigint",
        "source_row_number": "int",
        "line_total": AMOUNT_TYPE,
        "undone_at": "timestamp",
    },
)

_ITEM_KEY = ["item", "item_id"]


def undo_uploads(
    warehouse: Warehouse,
    upload_ids_df: DataFrame,
    replacements: Sheets | None = None,
    zone: str = "UTC",
    time_forms: str = "strict",
) -> DataFrame:
    """Roll back each ``upload_id`` in ``upload_ids_df`` and load any replacements, in a single commit.

    Deletes the uploads' fact lines, log entries and warnings. Dimension members created by their load are also
    deleted, unless another upload in that load contained them or a line still references them. All other rows are
    unchanged, and ids are never reused. Returns the rows appended to ``undone_items``. The call is idempotent.
    """

    def roll_back_and_reload(txn: Transaction) -> DataFrame:
        with scratch_scope(txn.spark):
            undone_df = _roll_back_uploads(
                txn, materialize(upload_ids_df.select("upload_id").distinct())
            )
        if replacements:
            reloaded_df = txn.read(IMPORT_LOG).filter(
                F.col("run_id").startswith(RELOAD_RUN_PREFIX)
            )
            with staged(
                replacements.picked(reloaded_df, "left_anti"), zone, time_forms
            ) as batch:
                insert_new_lines(txn, batch, RELOAD_RUN_PREFIX)
        return undone_df

    return warehouse.commit("undo import", roll_back_and_reload)


def find_written_items(
    snapshot: Snapshot, ledger_df: DataFrame, log_df: DataFrame
) -> DataFrame:
    """Return the lines and dimension members in ``ledger_df`` and the ``log_df`` entries, in ``undone_items`` format."""
    lines_df = snapshot.read(LINES).join(
        ledger_df.filter(F.col("item") == LINE_ITEM_TYPE),
        F.col("line_id") == F.col("item_id"),
    )
    members_df = (
        StarSchema.of(snapshot)
        .members()
        .toDF("item", "name", "item_id")
        .join(ledger_df.drop("upload_id").distinct(), _ITEM_KEY)
    )
    log_entries_df = log_df.selectExpr(
        "run_id", "'log_entry' AS item", "source_file AS name", "upload_id"
    )
    return (
        lines_df.selectExpr(
            "run_id",
            "item",
            "source_file AS name",
            "upload_id",
            "source_row_number",
            "line_total",
        )
        .unionByName(members_df.drop("item_id"), allowMissingColumns=True)
        .unionByName(log_entries_df, allowMissingColumns=True)
    )


def _roll_back_uploads(txn: Transaction, upload_ids_df: DataFrame) -> DataFrame:
    ledger_df = txn.read(IMPORT_LEDGER)
    lines_df = txn.read(LINES)
    upload_ledger_df = ledger_df.join(upload_ids_df, "upload_id", "left_semi")
    line_ids_df = upload_ledger_df.filter(F.col("item") == LINE_ITEM_TYPE).selectExpr(
        "item_id AS line_id"
    )

    foreign_key_cols = [
        F.col(dimension.id_column).alias(dimension.label) for dimension in DIMENSIONS
    ]
    referenced_df = (
        lines_df.join(line_ids_df, "line_id", "left_anti")
        .unpivot([], foreign_key_cols, *_ITEM_KEY)
        .union(
            ledger_df.filter(F.col("item") != LINE_ITEM_TYPE)
            .join(upload_ids_df, "upload_id", "left_anti")
            .select(_ITEM_KEY)
        )
        .union(txn.read(PRODUCT_MERGES).selectExpr("'product'", "surviving_id"))
    )
    to_delete_df = materialize(
        upload_ledger_df.join(referenced_df.distinct(), _ITEM_KEY, "left_anti")
    )
    items_df = find_written_items(
        txn,
        to_delete_df,
        txn.read(IMPORT_LOG).join(upload_ids_df, "upload_id", "left_semi"),
    )
    undone_df = txn.append(
        UNDONE_ITEMS, items_df.withColumn("undone_at", F.current_timestamp())
    )

    deletes = [
        (table, upload_ids_df)
        for table in (IMPORT_LEDGER, IMPORT_LOG, IMPORT_WARNINGS, QUARANTINE)
    ]
    deletes += [(LINES, line_ids_df)] + [
        (
            dimension.table,
            to_delete_df.filter(F.col("item") == dimension.label)
            .select("item_id")
            .toDF(dimension.id_column),
        )
        for dimension in DIMENSIONS
    ]
    run_concurrently(
        txn.spark,
        [
            partial(txn.delete, table, keys_df)
            for table, keys_df in deletes
            if txn.paths(table)
        ],
    )
    return undone_df
