"""Streaming validation and import of uploads."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.conditions import first_matching_label
from tillstar.functions.dates import to_utc_date
from tillstar.ingest import cleaning
from tillstar.ingest.batch import staged
from tillstar.ingest.loading import insert_new_lines, denormalize_lines
from tillstar.schema import LINES, SHEET_ROWS, Table
from tillstar.sources.files import HadoopFileSystem
from tillstar.sources.scratch import ScratchDir
from tillstar.sources.tables import Sheets, read_sheets, open_working_copy
from tillstar.sources.warehouse import Transaction, Manifest, Snapshot, Warehouse
from tillstar.streaming.runner import (
    DEFAULT_REPLAY_BATCHES,
    build_warehouse_writer,
    replay,
    open_replay_warehouse,
)

# Maps each count column in the status table to the row conditions it counts.
ROW_CLASSES = {
    "good_rows": [cleaning.CONDITION_GOOD],
    "incomplete_rows": [cleaning.CONDITION_INCOMPLETE],
    "faulty_rows": cleaning.FATAL_CONDITIONS,
}
_COUNT_COLUMN_TYPES = {
    **dict.fromkeys(ROW_CLASSES, "bigint"),
    "first_faulty_row": "int",
}

# Each file holds a range of upload IDs, so a micro-batch rewrites only the files that cover its uploads.
LIVE_UPLOAD_BLOCKS = Table(
    "live_upload_blocks",
    {"upload_id": "bigint", "block": "int", **_COUNT_COLUMN_TYPES},
    keyed_by="upload_id",
)
LIVE_UPLOAD_STATUS = Table(
    "live_upload_status",
    {
        "upload_id": "bigint",
        "status": "string",
        "row_count": "bigint",
        **_COUNT_COLUMN_TYPES,
    },
    keyed_by="upload_id",
)


def keep_importing(
    uploads: DataFrame,
    read_rows: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    zone: str = "UTC",
) -> DataStreamWriter:
    """Return a writer that runs the standard load on each micro-batch of uploads.

    ``read_rows`` receives a micro-batch's uploads and must return all their rows. Extra rows are
    filtered out, but it should read as few as possible.
    """

    def load_batch(txn: Transaction, batch_uploads: DataFrame) -> None:
        rows = read_rows(batch_uploads).join(batch_uploads, "upload_id", "left_semi")
        with staged(Sheets(batch_uploads, rows), zone) as batch:
            insert_new_lines(txn, batch)

    return build_warehouse_writer(
        uploads, warehouse, "import", load_batch, output_mode="append"
    )


def partition_rows_by_arrival_date(
    sheets: Sheets, scratch: ScratchDir
) -> Callable[[DataFrame], DataFrame]:
    """Partition sheet rows by upload arrival date and return a function that reads the partitions for given uploads."""
    spark = sheets.rows.sparkSession
    rows_dir = scratch.new_path("rows")
    arrival_date = to_utc_date("received_at").alias("day")
    rows_with_date = sheets.rows.join(
        sheets.uploads.select("upload_id", arrival_date), "upload_id"
    )
    rows_with_date.hint("rebalance", "day").write.partitionBy("day").parquet(rows_dir)
    fs = HadoopFileSystem(spark, rows_dir)

    def read_rows(uploads: DataFrame) -> DataFrame:
        # Safe to collect: at most one row per calendar day.
        paths = [
            f"{rows_dir}/day={row.day}"
            for row in uploads.select(arrival_date).distinct().collect()
        ]
        return Snapshot(spark, Manifest()).scan(
            SHEET_ROWS, list(filter(fs.exists, paths))
        )

    return read_rows


def build_upload_status_writer(
    rows: DataFrame, uploads: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a writer that maintains ``live_upload_status``, tolerating late, duplicate and out-of-order sheet rows.

    The state is a bitmap with one bit per row, in blocks of 64 row numbers. This removes the need for
    deduplication or a watermark, and spreads a very large upload across many keys.
    """
    block_counts = cleaning.count_rows_per_block(
        cleaning.clean_rows(rows),
        counts={
            name: cleaning.has_condition(*conditions)
            for name, conditions in ROW_CLASSES.items()
        },
        first_rows={
            "first_faulty_row": cleaning.has_condition(*cleaning.FATAL_CONDITIONS)
        },
    )
    header_checks = cleaning.check_headers(uploads).select("upload_id", "header_ok")
    status = first_matching_label(
        {
            cleaning.VERDICT_NO_UPLOAD: F.isnull("header_ok"),
            cleaning.VERDICT_BAD_HEADER: ~F.col("header_ok"),
            "faulty": F.col("faulty_rows") > 0,
        },
        otherwise=cleaning.VERDICT_SOUND,
    )

    def update_statuses(txn: Transaction, updates: DataFrame) -> None:
        txn.upsert(LIVE_UPLOAD_BLOCKS, updates, ["upload_id", "block"])
        updated_ids = updates.select("upload_id").distinct()
        sum_exprs = [F.sum(name).alias(name) for name in ROW_CLASSES]
        statuses = (
            txn.read(LIVE_UPLOAD_BLOCKS)
            .join(updated_ids, "upload_id", "left_semi")
            .groupBy("upload_id")
            .agg(*sum_exprs, F.min("first_faulty_row").alias("first_faulty_row"))
            .join(header_checks, "upload_id", "left")
            .withColumns(
                {"status": status, "row_count": F.expr(" + ".join(ROW_CLASSES))}
            )
        )
        txn.replace(
            LIVE_UPLOAD_STATUS,
            updated_ids,
            statuses.select(*LIVE_UPLOAD_STATUS.columns),
        )

    return build_warehouse_writer(
        block_counts, warehouse, "upload_status", update_statuses
    )


def stream_import(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    zone: str = "UTC",
    batches: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Replay the uploads in arrival order into a working copy of the star schema and return the inserted lines."""
    warehouse = open_working_copy(spark, data_dir, warehouse_dir)
    sheets = read_sheets(spark, data_dir)
    existing_paths = set(warehouse.snapshot().paths(LINES))
    with ScratchDir(spark) as scratch:
        consumer = partial(
            keep_importing,
            read_rows=partition_rows_by_arrival_date(sheets, scratch),
            warehouse=warehouse,
            zone=zone,
        )
        replay(sheets.uploads, F.unix_micros("received_at"), consumer, batches)
    snapshot = warehouse.snapshot()
    return denormalize_lines(
        warehouse,
        snapshot.scan(
            LINES,
            [path for path in snapshot.paths(LINES) if path not in existing_paths],
        ),
    )


def stream_upload_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Replay the sheet rows in storage order and return each upload's validation status."""
    warehouse = open_replay_warehouse(spark, warehouse_dir, LIVE_UPLOAD_STATUS)
    uploads, rows = read_sheets(spark, data_dir)
    storage_order = F.monotonically_increasing_id()
    replay(
        rows,
        storage_order,
        lambda stream: build_upload_status_writer(stream, uploads, warehouse),
        batches,
    )
    return warehouse.snapshot().read(LIVE_UPLOAD_STATUS)
