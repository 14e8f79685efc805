"""Recovery jobs: full rebuild, restart of an interrupted load, rollback of a bad load, and concurrent loads."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.duplicates.names import merge_variants
from tillstar.duplicates.sales import purge_cross_file_duplicates
from tillstar.functions.bitmaps import bitmap_agg, bitmap_block
from tillstar.functions.measures import sum_amount, line_measures, coalesce_zero, total
from tillstar.ingest.batch import stage_sheets, staged
from tillstar.ingest.keys import get_next_line_id
from tillstar.ingest.loading import (
    IMPORT_LOG,
    insert_new_lines,
    load_dimensions,
    load_sheets,
)
from tillstar.ingest.stored import find_existing_lines
from tillstar.ingest.undo import (
    RELOAD_RUN_PREFIX,
    UNDONE_ITEMS,
    undo_uploads,
    find_written_items,
)
from tillstar.maintenance.setup import reset_star_schema
from tillstar.schema import (
    DIMENSIONS,
    IMPORT_LEDGER,
    LINES,
    PRODUCTS,
    PURGED_LINES,
    SOURCE_KEY,
    UNDO_REQUESTS,
    WORKBOOK_FILES,
    Dimension,
    Table,
)
from tillstar.session import run_concurrently
from tillstar.sources.scratch import get_current_scratch_dir
from tillstar.sources.tables import read_sheets, read_table, open_working_copy
from tillstar.sources.warehouse import Transaction, Warehouse
from tillstar.sources.workbook_sheets import decode_workbooks


def reset_and_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Truncate the star schema, reload all uploads, and return the line count and revenue per dimension member."""
    warehouse = open_working_copy(spark, data_dir, warehouse_dir)
    sheets = read_sheets(spark, data_dir)
    reset_star_schema(warehouse)
    load_sheets(warehouse, sheets, zone)
    snapshot = warehouse.snapshot()

    def aggregate_by_member(dimension: Dimension) -> DataFrame:
        totals = snapshot.read(LINES).groupBy(dimension.id_column).agg(*line_measures())
        return (
            snapshot.read(dimension.table)
            .join(totals, dimension.id_column, "left")
            .select(
                F.lit(dimension.label).alias("dimension"),
                F.col(dimension.name_column).alias("name"),
                F.zeroifnull("line_count").alias("line_count"),
                coalesce_zero("revenue").alias("revenue"),
            )
        )

    return reduce(DataFrame.union, map(aggregate_by_member, DIMENSIONS))


def import_restart_after_stop(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Interrupt a load after its dimension writes, restart it, and return the final totals per source file.

    The two runs share only persisted state.
    """
    interrupted_warehouse = open_working_copy(spark, data_dir, warehouse_dir)
    with staged(read_sheets(spark, data_dir)) as batch:
        load_dimensions(interrupted_warehouse, batch)

    restarted_warehouse = Warehouse(spark, interrupted_warehouse.root)
    inserted_lines = load_sheets(
        restarted_warehouse, read_sheets(spark, data_dir)
    ).lines

    # New line ids are greater than all existing ones.
    is_new = F.col("line_id") >= inserted_lines.agg(F.min("line_id")).scalar()
    return (
        restarted_warehouse.snapshot()
        .read(LINES)
        .withColumn("is_new", is_new)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_new").alias("new_lines"),
            sum_amount("line_total").alias("revenue"),
            sum_amount("units").alias("units"),
            F.count_distinct("product_id").alias("product_count"),
            F.count_distinct("seller_id").alias("seller_count"),
        )
    )


def concurrent_imports(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Run two concurrent loads of the same uploads and return each table's row, distinct id and distinct key counts.

    The load that commits second detects the write conflict, retries, and inserts nothing.
    """
    warehouse = open_working_copy(spark, data_dir, warehouse_dir)
    before = warehouse.snapshot()

    def load() -> int:
        return (
            load_sheets(Warehouse(spark, warehouse.root), read_sheets(spark, data_dir))
            .totals.first()
            .inserted
        )

    inserted_counts = run_concurrently(spark, [load, load])
    after = warehouse.snapshot()
    count_before, count_after = run_concurrently(
        spark, [before.read(LINES).count, after.read(LINES).count]
    )
    if sum(inserted_counts) != count_after - count_before:
        raise RuntimeError(
            f"the loads report {inserted_counts} lines, but the star gained {count_after - count_before}"
        )

    def get_table_counts(
        table: Table, id_column: str, key_columns: list[str]
    ) -> DataFrame:
        counts = after.read(table).agg(
            F.count("*").alias("row_count"),
            F.count_distinct(id_column).alias("distinct_ids"),
            F.count_distinct(*key_columns).alias("distinct_keys"),
        )
        added_count = F.col("row_count") - before.read(table).agg(F.count("*")).scalar()
        return counts.select(
            F.lit(table.name).alias("table_name"),
            "row_count",
            added_count.alias("added_rows"),
            "distinct_ids",
            "distinct_keys",
        )

    lines = after.read(LINES)
    line_counts = count_distinct_numbers(lines, "line_id").select(
        F.lit(LINES.name).alias("table_name"),
        F.lit(count_after).cast("bigint").alias("row_count"),
        F.lit(count_after - count_before).cast("bigint").alias("added_rows"),
        F.col("count").alias("distinct_ids"),
        count_distinct_numbers(lines, "source_row_number", within=["source_file"])
        .scalar()
        .alias("distinct_keys"),
    )
    dimension_counts = [
        get_table_counts(dim.table, dim.id_column, [dim.name_column])
        for dim in DIMENSIONS
    ]
    return reduce(DataFrame.union, dimension_counts, line_counts)


def count_distinct_numbers(
    df: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return a single row whose ``count`` is exactly ``count_distinct(*within, column)``.

    Line ids and row numbers are mostly consecutive, so each task holds one bitmap per block instead of
    one entry per row.
    """
    blocks = df.dropna(subset=[*within, column]).groupBy(*within, bitmap_block(column))
    return blocks.agg(F.bit_count(bitmap_agg(column)).alias("count")).agg(
        total("count", "bigint").alias("count")
    )


def undo_import(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the uploads, roll back those marked as wrong in ``undo_requests``, and load their replacements.

    Returns each line, dimension name and log entry written by either load, with its ``fate``: kept, removed or added.
    The job is idempotent: rerunning it on the same warehouse changes nothing.
    """
    warehouse = open_working_copy(spark, data_dir, warehouse_dir)
    sheets = read_sheets(spark, data_dir)
    requests = read_table(spark, data_dir, UNDO_REQUESTS)
    rollback_ids = requests.selectExpr("wrong_upload_id AS upload_id")
    replacement_ids = requests.selectExpr("right_upload_id AS upload_id").join(
        rollback_ids, "upload_id", "left_anti"
    )

    processed_ids = [
        warehouse.snapshot().read(table).select("upload_id")
        for table in (IMPORT_LOG, UNDONE_ITEMS)
    ]
    load_sheets(
        warehouse,
        sheets.picked(
            reduce(DataFrame.union, processed_ids, replacement_ids), "left_anti"
        ),
    )
    undo_uploads(warehouse, rollback_ids, sheets.picked(replacement_ids, "left_semi"))

    snapshot = warehouse.snapshot()
    active_items = find_written_items(
        snapshot, snapshot.read(IMPORT_LEDGER), snapshot.read(IMPORT_LOG)
    )
    active_items = active_items.withColumn(
        "fate",
        F.when(F.col("run_id").startswith(RELOAD_RUN_PREFIX), "added").otherwise(
            "kept"
        ),
    )
    removed_items = snapshot.read(UNDONE_ITEMS).withColumn("fate", F.lit("removed"))
    columns = ["item", "fate", "name", "upload_id", "source_row_number", "line_total"]
    return active_items.select(columns).union(removed_items.select(columns))


def import_after_repairs(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Purge duplicate lines and merge product variants, then load the workbooks without reintroducing either.

    Returns each valid row of a valid workbook with its ``outcome`` (purged, skipped or inserted), and the
    product and total now stored under its source key.
    """
    warehouse = open_working_copy(spark, data_dir, warehouse_dir)
    purge_cross_file_duplicates(warehouse)
    merge_variants(warehouse)

    files = read_table(spark, data_dir, WORKBOOK_FILES).withColumnRenamed(
        "file_id", "upload_id"
    )
    files = files.withColumn("location", F.col("upload_id").cast("string"))
    batch = stage_sheets(
        decode_workbooks(files, files.drop("content"), get_current_scratch_dir(spark)),
        get_current_scratch_dir(spark),
    )

    def load(txn: Transaction) -> tuple[int, DataFrame]:
        first_line_id = get_next_line_id(txn)
        # Loads are append-only, so one lookup by workbook file name serves both the load and the outcomes.
        columns = [*SOURCE_KEY, "line_id", "product_id", "line_total"]
        existing_lines = batch.scratch.keep(
            find_existing_lines(txn, batch.sound_uploads).select(columns)
        )
        inserted_lines = insert_new_lines(txn, batch, stored=existing_lines).lines
        return first_line_id, existing_lines.union(inserted_lines.select(columns))

    first_line_id, lines = warehouse.commit("import", load)
    snapshot = warehouse.snapshot()
    is_inserted = F.col("line.line_id") == F.col("serial") + first_line_id
    enriched_lines = lines.join(snapshot.read(PRODUCTS), "product_id", "left")
    stored_lines = enriched_lines.groupBy(*SOURCE_KEY).agg(
        F.min(F.struct("line_id", "product_code", "line_total")).alias("line")
    )
    purged_keys = (
        snapshot.read(PURGED_LINES)
        .select(*SOURCE_KEY, F.lit(True).alias("is_purged"))
        .distinct()
    )
    return (
        batch.accepted_rows.join(purged_keys, SOURCE_KEY, "left")
        .join(stored_lines, SOURCE_KEY, "left")
        .withColumn("line", F.when(F.isnull("is_purged"), F.col("line")))
        .select(
            F.col("upload_id").alias("file_id"),
            "source_row_number",
            "source_file",
            F.when(F.col("is_purged"), "purged")
            .when(is_inserted, "inserted")
            .otherwise("skipped")
            .alias("outcome"),
            "line.product_code",
            "line.line_total",
        )
    )
