"""Entity resolution for duplicate dimension rows that exact matching misses: product variants and seller aliases."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.hashing import fingerprint
from tillstar.functions.measures import line_measures, coalesce_zero, total
from tillstar.operators.components import find_connected_components
from tillstar.operators.joins import skew_safe_join
from tillstar.schema import LINES, PRODUCT_MERGES, PRODUCTS, SELLERS
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.tables import read_tables, open_working_copy
from tillstar.sources.warehouse import Transaction, Warehouse


def find_product_variants(products: DataFrame) -> DataFrame:
    """Return the products that are variants of an older one, with the oldest product's id as ``surviving_id``.

    Codes are variants if they match when ASCII case, spaces and hyphens are ignored.
    """
    normalized = products.withColumn(
        "folded", F.translate("product_code", ascii_uppercase + " -", ascii_lowercase)
    )
    oldest_id = F.min_by("product_id", F.struct("created_at", "product_id")).alias(
        "surviving_id"
    )
    return (
        skew_safe_join(
            normalized, normalized.groupBy("folded").agg(oldest_id), "folded"
        )
        .filter("product_id != surviving_id")
        .select("product_id", "product_code", "surviving_id")
    )


def merge_variants(warehouse: Warehouse) -> DataFrame:
    """Remap the variants' lines to the surviving products and delete the variants, in one commit.

    Returns the rows this run added to ``product_merges``, the persistent mapping from deleted to surviving ids.
    """

    def merge(txn: Transaction) -> DataFrame:
        variants = materialize(find_product_variants(txn.read(PRODUCTS)))
        # A single scan of the fact table gives both the number of lines to remap and the files to rewrite.
        affected_lines = txn.locate(LINES, variants.select("product_id"))
        file_counts = materialize(
            affected_lines.groupBy("product_id", "file_path").count()
        )
        line_counts = file_counts.groupBy("product_id").agg(
            F.sum("count").alias("count")
        )
        audit_columns = {
            "moved_lines": F.zeroifnull("count"),
            "merged_at": F.current_timestamp(),
        }
        merges = txn.append(
            PRODUCT_MERGES,
            variants.join(line_counts, "product_id", "left").withColumns(audit_columns),
        )

        def remap_product_ids(lines: DataFrame) -> DataFrame:
            mapped = lines.join(
                merges.select("product_id", "surviving_id"), "product_id", "left"
            )
            return mapped.withColumn(
                "product_id", F.coalesce("surviving_id", "product_id")
            )

        variant_ids = merges.select("product_id")
        run_concurrently(
            txn.spark,
            [
                lambda: txn.rewrite(LINES, file_counts, remap_product_ids),
                lambda: txn.delete(PRODUCTS, variant_ids),
            ],
        )
        return merges

    with scratch_scope(warehouse.spark):
        return warehouse.commit("merge product variants", merge)


def merge_product_variants(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge product variants in a working copy and return each surviving product with its merge counts and totals."""
    warehouse = open_working_copy(spark, data_dir, warehouse_dir, [LINES, PRODUCTS])
    merge_counts = (
        merge_variants(warehouse)
        .groupBy(F.col("surviving_id").alias("product_id"))
        .agg(
            F.count("*").alias("merged_products"),
            F.sum("moved_lines").alias("moved_lines"),
        )
    )
    snapshot = warehouse.snapshot()
    totals = snapshot.read(LINES).groupBy("product_id").agg(*line_measures())
    return (
        snapshot.read(PRODUCTS)
        .join(merge_counts, "product_id", "left")
        .join(totals, "product_id", "left")
        .select(
            "product_id",
            "product_code",
            *(
                F.zeroifnull(column).alias(column)
                for column in ("merged_products", "moved_lines", "line_count")
            ),
            coalesce_zero("revenue").alias("revenue"),
        )
    )


def find_single_edit_edges(names: DataFrame) -> DataFrame:
    """Return edges between the ``id`` values of distinct ``name`` rows that connect all names at edit distance 1.

    Each name generates blocking keys by placing a wildcard at every character and every insertion point.
    Names that share a key are one edit apart, so each is linked to the block's lowest id instead of to
    every other name. Block size is bounded by the number of characters that can fill the wildcard.
    """
    positions = names.selectExpr(
        "id", "name", "explode(sequence(0, 2 * length(name))) AS blank"
    )
    blocking_key = fingerprint(
        F.expr("left(name, blank DIV 2)"), F.expr("substr(name, (blank + 1) DIV 2 + 1)")
    )
    min_id = F.min("id").over(Window.partitionBy("high", "low")).alias("first_id")
    return (
        positions.select("id", blocking_key.alias("form"))
        .select("id", "form.*")
        .select("id", min_id)
        .filter("id != first_id")
    )


def group_seller_aliases(sellers: DataFrame) -> DataFrame:
    """Add an ``alias_group`` id shared by sellers whose names are connected by ASCII case or single-character edits."""
    normalized = sellers.withColumn(
        "name", F.translate("seller_name", ascii_uppercase, ascii_lowercase)
    )
    names = normalized.groupBy("name").agg(F.min("seller_id").alias("id"))
    components = find_connected_components(find_single_edit_edges(names))
    return (
        skew_safe_join(normalized, names, "name")
        .join(components, F.col("id") == F.col("node"), "left")
        .select(*sellers.columns, F.coalesce("leader", "id").alias("alias_group"))
    )


def seller_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller with the oldest member, size and total revenue of its alias group."""
    sellers, lines = read_tables(spark, data_dir, SELLERS, LINES)
    grouped_sellers = materialize(group_seller_aliases(sellers))
    seller_totals = lines.groupBy("seller_id").agg(*line_measures())
    groups = (
        grouped_sellers.join(seller_totals, "seller_id", "left")
        .groupBy("alias_group")
        .agg(
            F.min(F.struct("created_at", "seller_id", "seller_name")).alias("oldest"),
            F.count("*").alias("group_size"),
            total("revenue").alias("group_revenue"),
        )
    )
    return skew_safe_join(grouped_sellers, groups, "alias_group").selectExpr(
        "seller_id",
        "oldest.seller_id AS group_seller_id",
        "oldest.seller_name AS group_name",
        "group_size",
        "group_revenue",
    )
