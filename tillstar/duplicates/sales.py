"""Detect duplicate sales and purge those loaded from a copied file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_safe_join
from tillstar.schema import LINES, PURGED_LINES
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.tables import open_working_copy
from tillstar.sources.warehouse import Transaction, Warehouse

# Lines that match on these columns are the same sale. Shipping is excluded because it is often filled in later.
SALE_KEY = ["sale_time", "product_id", "seller_id", "unit_price", "units", "line_total"]


def find_duplicate_candidates(lines: DataFrame) -> DataFrame:
    """Return the lines that may be duplicates, with ``in_other_file`` flagging possible cross-file matches.

    Most sales are unique and are filtered out by hash, which shuffles only a few bytes per line.
    Hash collisions only add false positives, since callers then compare the full ``SALE_KEY``.
    """
    hashed = lines.withColumn("sale_hash", F.xxhash64(*SALE_KEY))
    file_hash = F.xxhash64("source_file")
    duplicate_hashes = (
        hashed.groupBy("sale_hash")
        .agg(
            F.count("*").alias("count"),
            (F.min(file_hash) != F.max(file_hash)).alias("in_other_file"),
        )
        .filter("count > 1")
        .drop("count")
    )
    return materialize(
        hashed.join(materialize(duplicate_hashes), "sale_hash").drop("sale_hash")
    )


def find_cross_file_duplicates(lines: DataFrame) -> DataFrame:
    """Return the lines whose sale was first ingested from another file, with the original line's id and file.

    Identical lines within the original file are not duplicates, since the item may really have been sold twice.
    """
    candidates = find_duplicate_candidates(lines).filter("in_other_file")
    originals = candidates.groupBy(*SALE_KEY).agg(
        F.min(F.struct("ingested_at", "line_id", "source_file")).alias("original")
    )
    return (
        skew_safe_join(candidates, originals, SALE_KEY)
        .filter("source_file != original.source_file")
        .selectExpr(
            *lines.columns,
            "original.line_id AS kept_line_id",
            "original.source_file AS kept_source_file",
        )
    )


def purge_cross_file_duplicates(warehouse: Warehouse) -> DataFrame:
    """Move all cross-file duplicates from the fact table to ``purged_lines`` in one commit, and return them.

    Later loads skip their source keys, so a copied file left in the inbox does not reintroduce them.
    """

    def purge(txn: Transaction) -> DataFrame:
        with scratch_scope(txn.spark):
            duplicates = find_cross_file_duplicates(txn.read(LINES))
            purged = txn.append(
                PURGED_LINES, duplicates.withColumn("purged_at", F.current_timestamp())
            )
        txn.delete(LINES, purged.select("line_id", "sale_date"))
        return purged

    return warehouse.commit("purge copied lines", purge)


def purge_copied_lines(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """In a working copy of the fact table, remove the sales counted twice; return the removed lines."""
    purged = purge_cross_file_duplicates(
        open_working_copy(spark, data_dir, warehouse_dir, [LINES])
    )
    return purged.select(
        "line_id",
        "source_file",
        "sale_date",
        "line_total",
        "kept_line_id",
        "kept_source_file",
    )
