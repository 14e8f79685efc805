"""Poll a directory for new and overwritten workbooks.

Spark's file source reads each path only once, so it would miss rows added to an existing workbook. Instead, each poll
lists the directory and compares every file's path, modification time and size with those recorded in the warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.cells import extract_file_name
from tillstar.functions.measures import sum_amount, coalesce_zero
from tillstar.ingest.batch import staged
from tillstar.ingest.loading import (
    IMPORT_LOG,
    LINE_ITEM_TYPE,
    ImportReport,
    insert_new_lines,
)
from tillstar.maintenance.setup import create_star_schema
from tillstar.operators.joins import with_shuffle_hint
from tillstar.operators.ordering import with_position
from tillstar.schema import IMPORT_LEDGER, LINES, WORKBOOK_FILES, Table
from tillstar.sources.files import write_binary_files
from tillstar.sources.inbox import DELIVERY_COLUMNS, Inbox
from tillstar.sources.scratch import ScratchDir, materialize, scratch_scope
from tillstar.sources.tables import read_table, open_working_copy
from tillstar.sources.warehouse import Transaction, Warehouse
from tillstar.sources.workbook_sheets import WORKBOOK_SUFFIXES, read_workbook_sheets
from tillstar.streaming.runner import replay_batches

# Run ID prefix for loads started by the watcher.
WATCH_PREFIX = "watch-"

# One row per processed file version: a hash of its path, modification time and size, and its ID in the import log.
WATCHED_FILES = Table(
    "watched_files", {"location": "string", "stamp": "bigint", "upload_id": "bigint"}
)


@dataclass(frozen=True)
class InboxWatcher:
    """Loads the workbooks under ``inbox_dir``. All progress is stored in the warehouse and committed with each load."""

    warehouse: Warehouse
    inbox_dir: str
    zone: str = "UTC"
    time_forms: str = "strict"

    def look(self, delivery_metadata: DataFrame | None = None) -> ImportReport | None:
        """Poll once and run the standard load on new or overwritten files. Return None if there are none.

        Every such file gets an import log entry, regardless of its name or content. Files listed in
        ``delivery_metadata`` are logged with its ID, path and timestamp instead of those from the directory listing.
        """
        spark = self.warehouse.spark

        def load_new_files(txn: Transaction) -> ImportReport | None:
            new_files = scratch.keep(
                listing.join(
                    with_shuffle_hint(txn.read(WATCHED_FILES)), "stamp", "left_anti"
                )
            )
            if new_files.isEmpty():
                return None
            if delivery_metadata is not None:
                matched_files = new_files.select("location", "stamp").join(
                    with_shuffle_hint(delivery_metadata.select(*DELIVERY_COLUMNS)),
                    "location",
                )
                new_files = scratch.keep(
                    matched_files.unionByName(
                        new_files.join(
                            with_shuffle_hint(delivery_metadata),
                            "location",
                            "left_anti",
                        )
                    )
                )
            txn.append(WATCHED_FILES, new_files)
            with staged(
                read_workbook_sheets(spark, self.inbox_dir, scratch, new_files),
                self.zone,
                self.time_forms,
            ) as batch:
                return insert_new_lines(txn, batch, WATCH_PREFIX)

        with ScratchDir(spark) as scratch:
            inbox = Inbox(spark, self.inbox_dir, WORKBOOK_SUFFIXES, scratch)
            listing = inbox.deliveries.withColumn("stamp", F.col("upload_id"))
            create_star_schema(self.warehouse)
            return self.warehouse.commit("import watched workbooks", load_new_files)

    def keep_looking(self) -> DataStreamWriter:
        """Return a writer that polls once per trigger. The caller sets the trigger and starts the writer."""
        rate_stream = self.warehouse.spark.readStream.format("rate").load()
        return rate_stream.writeStream.foreachBatch(lambda *_: self.look())


def watch_workbook_folder(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    zone: str = "UTC",
    time_forms: str = "loose",
) -> DataFrame:
    """Replay each saved workbook version through a watched directory and return its import log entry.

    Batch n writes the n-th version of each path over the previous one, and the watcher then polls the directory.
    Each entry has the version's row counts, plus the revenue and first and last sale times of the lines it inserted.
    """
    warehouse = open_working_copy(spark, data_dir, warehouse_dir)
    file_versions = read_table(spark, data_dir, WORKBOOK_FILES).withColumnRenamed(
        "file_id", "upload_id"
    )
    version_numbers = with_position(
        file_versions.drop("content"), ["received_at", "upload_id"], ["source_path"]
    )
    version_numbers = materialize(
        version_numbers.select(
            "upload_id", F.col("position").cast("int").alias("save_number")
        )
    )
    # The source path may be invalid on this filesystem, so use its hash as the directory and a sanitized, truncated file name.
    file_stem = F.substring(
        F.regexp_replace(extract_file_name("source_path"), r"\p{Cntrl}|\.xlsx\z", ""),
        1,
        50,
    )
    location = F.format_string("%s/%s.xlsx", F.sha2("source_path", 256), file_stem)

    with ScratchDir(spark) as scratch:
        watcher = InboxWatcher(warehouse, scratch.new_path("inbox"), zone, time_forms)

        def write_and_poll(batch_df: DataFrame, _: int) -> None:
            with scratch_scope(spark):
                new_files = batch_df.join(
                    warehouse.snapshot().read(WATCHED_FILES), "upload_id", "left_anti"
                )
                watcher.look(
                    materialize(
                        write_binary_files(
                            new_files.withColumn("location", location),
                            watcher.inbox_dir,
                        )
                    )
                )

        def build_writer(stream: DataFrame) -> DataStreamWriter:
            return stream.writeStream.foreachBatch(write_and_poll).option(
                "checkpointLocation", scratch.new_path("stream")
            )

        replay_batches(
            file_versions.join(
                version_numbers.withColumnRenamed("save_number", "batch"), "upload_id"
            ),
            build_writer,
        )

    snapshot = warehouse.snapshot()
    is_watcher_run = F.col("run_id").startswith(WATCH_PREFIX)
    insert_stats = (
        snapshot.read(IMPORT_LEDGER)
        .filter(is_watcher_run & (F.col("item") == LINE_ITEM_TYPE))
        .join(
            with_shuffle_hint(snapshot.read(LINES)),
            F.col("item_id") == F.col("line_id"),
        )
        .groupBy("upload_id")
        .agg(sum_amount("line_total"), F.min("sale_time"), F.max("sale_time"))
        .toDF("upload_id", "revenue", "first_sale_time", "last_sale_time")
    )
    log_entries = (
        snapshot.read(IMPORT_LOG)
        .filter(is_watcher_run)
        .join(with_shuffle_hint(version_numbers), "upload_id")
    )
    log_entries = log_entries.join(with_shuffle_hint(insert_stats), "upload_id", "left")
    return log_entries.withColumns(
        {"file_id": F.col("upload_id"), "revenue": coalesce_zero("revenue")}
    ).select(
        "file_id",
        "save_number",
        "source_file",
        "status",
        "dropped",
        "skipped",
        "inserted",
        *insert_stats.columns[1:],
    )
