"""Market basket analysis. A purchase (basket) is the set of lines with the same seller and sale time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_safe_join
from tillstar.operators.overlaps import shared_item_counts
from tillstar.params import require_at_least
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_lines


def products_sold_together(
    spark: SparkSession, data_dir: str, *, min_purchases: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_purchases`` purchases, with no limit on basket size.

    ``lift`` is the ratio of observed co-occurrences to those expected if products were bought independently.
    """
    require_at_least(1, min_purchases=min_purchases)
    basket_items_df = materialize(
        read_lines(spark, data_dir)
        .filter("units > 0")
        .select("seller_id", "sale_time", "product_id")
        .distinct()
    )
    product_baskets_df = basket_items_df.select(
        F.col("product_id").alias("owner"),
        F.struct("seller_id", "sale_time").alias("item"),
        F.lit(min_purchases).alias("need"),
    )
    pairs_df = shared_item_counts(product_baskets_df).filter(
        F.col("shared") >= min_purchases
    )
    product_counts_df = basket_items_df.groupBy("product_id").count()
    for side in "ab":
        pairs_df = skew_safe_join(
            pairs_df,
            product_counts_df.toDF(f"owner_{side}", f"count_{side}"),
            f"owner_{side}",
        )
    return pairs_df.withColumn(
        "purchases",
        basket_items_df.agg(F.count_distinct("seller_id", "sale_time")).scalar(),
    ).selectExpr(
        "owner_a AS product_id_a",
        "owner_b AS product_id_b",
        "shared AS pair_count",
        "count_a",
        "count_b",
        "double(shared) * purchases / (double(count_a) * count_b) AS lift",
    )
