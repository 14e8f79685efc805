"""Detect imported files that contain the same sales, such as renamed, truncated or carried-over copies.

A file may have been copied thousands of times. To limit pairwise comparisons, files with the same
distinct sale count and the same shared sales form an *equivalence group*, and only each group's
representative (its first file by name) is compared with others. Likewise, sales that occur in the same
set of files are collapsed into a single weighted item.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.duplicates.sales import SALE_KEY, find_duplicate_candidates
from tillstar.functions.hashing import set_fingerprint
from tillstar.operators.components import find_connected_components
from tillstar.operators.joins import skew_safe_join
from tillstar.operators.overlaps import shared_item_counts
from tillstar.params import ParameterError, require_at_least
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_lines

MIN_SIMILARITY = 0.5
MIN_SHARED_SALES = 2


class FileOverlapGroups(NamedTuple):
    """Equivalence groups of the files that share at least one sale with another file.

    ``files`` has one row per file with its ``line_count``, distinct sale count (``sales``), number of sales
    also found in other files (``common_sales``), group representative (``first_twin``) and group size
    (``twins``). ``members`` has one row per representative (``owner``) and shared sale (``item``).
    """

    files: DataFrame
    members: DataFrame

    def overlaps(self, need: Column) -> DataFrame:
        """Count the sales ``shared`` by two files from groups ``owner_a <= owner_b``.

        The result includes every pair that meets the minimum overlap ``need``.
        """
        multi_file_groups = self.files.filter("source_file = first_twin AND twins > 1")
        owner_sets = self.members.groupBy("item").agg(
            set_fingerprint(F.col("owner")).alias("owners")
        )
        weights = (
            owner_sets.groupBy("owners")
            .agg(F.min("item").alias("item"), F.count("*").alias("weight"))
            .drop("owners")
        )
        return shared_item_counts(
            materialize(self.members.join(weights, "item").withColumn("need", need))
        ).union(multi_file_groups.select("first_twin", "source_file", "common_sales"))


def find_file_overlap_groups(lines: DataFrame) -> FileOverlapGroups:
    candidates = find_duplicate_candidates(lines.select("source_file", *SALE_KEY))
    file_sales = candidates.groupBy("source_file", *SALE_KEY, "in_other_file").count()
    common_sale = F.when(F.col("in_other_file"), F.struct(*SALE_KEY))
    files = (
        file_sales.groupBy("source_file")
        .agg(
            F.sum(F.col("count") - 1).alias("surplus_lines"),
            F.count(common_sale).alias("common_sales"),
            set_fingerprint(common_sale).alias("fingerprint"),
        )
        .filter("common_sales > 0")
        .join(
            lines.groupBy("source_file").agg(F.count("*").alias("line_count")),
            "source_file",
        )
        .withColumn("sales", F.expr("line_count - surplus_lines"))
    )
    files = materialize(files)
    group_keys = ["fingerprint", "common_sales", "sales"]
    groups = files.groupBy(*group_keys).agg(
        F.min("source_file").alias("first_twin"), F.count("*").alias("twins")
    )
    files = materialize(
        skew_safe_join(files, groups, group_keys).drop("fingerprint", "surplus_lines")
    )
    members = (
        file_sales.filter("in_other_file")
        .join(files.filter("source_file = first_twin"), "source_file")
        .select(
            F.col("source_file").alias("owner"),
            F.struct(*SALE_KEY).alias("item"),
            "sales",
        )
    )
    return FileOverlapGroups(files, materialize(members))


def find_similar_files(
    lines: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return all file pairs whose sets of sales have an exact Jaccard similarity of at least ``min_similarity``."""
    if not 0 < min_similarity <= 1:
        raise ParameterError(
            f"similarity must be above 0 and at most 1, got {min_similarity!r}"
        )
    groups = find_file_overlap_groups(lines)
    # A match must contain at least that fraction of a file's sales; the epsilon allows for floating-point error.
    pairs = groups.overlaps(need=F.ceil(F.col("sales") * (min_similarity - 1e-12)))

    representatives = groups.files.filter("source_file = first_twin")
    for side in "ab":
        sale_counts = representatives.selectExpr(
            f"first_twin AS owner_{side}", f"sales AS sales_{side}"
        )
        pairs = pairs.join(sale_counts, f"owner_{side}")
    pairs = pairs.withColumn(
        "similarity", F.expr("shared / (sales_a + sales_b - shared)")
    )
    pairs = pairs.filter(F.col("similarity") >= min_similarity)
    for side in "ab":
        group_files = groups.files.selectExpr(
            f"first_twin AS owner_{side}", f"source_file AS {side}"
        )
        # The join fans out to one row per file in the group; rebalance so a large group does not skew one task.
        pairs = pairs.join(group_files, f"owner_{side}").hint("rebalance")
    return pairs.filter("owner_a < owner_b OR a < b").selectExpr(
        "least(a, b) AS file_a",
        "greatest(a, b) AS file_b",
        "shared AS shared_sales",
        "similarity",
    )


def find_file_clusters(
    lines: DataFrame, min_shared: int = MIN_SHARED_SALES
) -> DataFrame:
    """Return the files linked by at least ``min_shared`` common sales, each with its connected component."""
    require_at_least(1, min_shared=min_shared)
    groups = find_file_overlap_groups(lines)
    edges = materialize(
        groups.overlaps(need=F.lit(min_shared))
        .filter(F.col("shared") >= min_shared)
        .drop("shared")
    )

    group_sizes = groups.files.filter("source_file = first_twin").selectExpr(
        "first_twin AS partner", "twins"
    )
    linked_groups = (
        edges.selectExpr(
            "stack(2, owner_a, owner_b, owner_b, owner_a) AS (node, partner)"
        )
        .distinct()
        .join(group_sizes, "partner")
        .groupBy("node")
        .agg(F.expr("sum(IF(node = partner, twins - 1, twins))").alias("linked_files"))
        .join(find_connected_components(edges), "node", "left")
        .selectExpr(
            "node AS first_twin",
            "linked_files",
            "coalesce(leader, node) AS family_file",
        )
    )
    linked_groups = materialize(linked_groups)

    files = groups.files.join(linked_groups, "first_twin")
    common_counts = (
        groups.members.join(linked_groups, F.col("owner") == F.col("first_twin"))
        .groupBy("family_file")
        .agg(F.count_distinct("item").alias("common"))
    )
    clusters = files.groupBy("family_file").agg(
        F.count("*").alias("family_size"),
        F.sum("line_count").alias("family_lines"),
        F.expr("sum(sales - common_sales)").alias("unique"),
    )
    return skew_safe_join(
        files, clusters.join(common_counts, "family_file"), "family_file"
    ).selectExpr(
        "source_file",
        "linked_files",
        "family_file",
        "family_size",
        "family_lines",
        "unique + common AS family_sales",
    )


def similar_source_files(
    spark: SparkSession, data_dir: str, *, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return pairs of imported files with largely the same sales, which suggests a renamed or truncated copy."""
    return find_similar_files(read_lines(spark, data_dir), min_similarity)


def copied_file_families(
    spark: SparkSession, data_dir: str, *, min_shared: int = MIN_SHARED_SALES
) -> DataFrame:
    """Cluster imported files by shared sales so that related files can be reviewed together."""
    return find_file_clusters(read_lines(spark, data_dir), min_shared)
