"""Exact set overlap counts without a full self-join on shared items.

Pairing an item's owners is quadratic in their number. That is cheap for a regular item but prohibitive
for a *hot* one, such as a purchase of the whole catalogue. Hot items use prefix filtering
(Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006): an owner that requires ``k``
shared items can defer its ``k - 1`` most frequent ones and is still guaranteed to match each
qualifying partner on another item. Deferred items are then looked up only for the resulting
candidate pairs, so no qualifying pair is missed and every count is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.ordering import with_running_totals
from tillstar.sources.scratch import materialize

# Items with more owners than this are treated as hot keys.
HOT_ITEM_THRESHOLD = 128

_PAIR_KEY = ["owner_a", "owner_b"]


def shared_item_counts(
    members: DataFrame, crowd: int = HOT_ITEM_THRESHOLD
) -> DataFrame:
    """Count the items ``shared`` by pairs of owners, with ``owner_a < owner_b``.

    ``members`` has one row per ``owner`` and ``item``, plus ``need``: the minimum overlap that the owner
    requires of a partner. An optional ``weight`` column sets how much each item counts. The DataFrame
    is read several times, so it should be materialized. ``crowd`` is the hot item threshold.
    Every pair that meets both owners' minimum overlap is returned; pairs below it may also be included.
    """
    weight = F.col("weight") if "weight" in members.columns else F.lit(1)
    members = members.withColumn(
        "item", F.struct("item", weight.cast("bigint").alias("weight"))
    )
    owner_counts_df = members.groupBy("item").agg(F.count("*").alias("owners"))
    hot_items_df = materialize(owner_counts_df.filter(F.col("owners") > crowd))
    if hot_items_df.isEmpty():
        return _sum_pair_weights(_generate_regular_item_pairs(members))

    hot_members_df = members.join(hot_items_df, "item")
    hot_members_df = with_running_totals(
        hot_members_df,
        [F.desc("owners"), "item"],
        {"so_far": F.col("item.weight")},
        ["owner"],
    )
    hot_members_df = materialize(
        hot_members_df.withColumn("held", F.col("so_far") < F.col("need"))
    )
    regular_pairs_df = _generate_regular_item_pairs(
        members.join(hot_items_df, "item", "left_anti")
    )
    candidates_df = materialize(
        _sum_pair_weights(
            regular_pairs_df.union(
                _generate_hot_item_pairs(hot_members_df.filter("NOT held"), crowd)
            )
        )
    )
    partial_counts_df = candidates_df.union(
        _sum_pair_weights(_generate_deferred_item_pairs(candidates_df, hot_members_df))
    )
    return partial_counts_df.groupBy(*_PAIR_KEY).agg(F.sum("shared").alias("shared"))


def _sum_pair_weights(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy(*_PAIR_KEY).agg(F.sum("weight").alias("shared"))


def _canonicalize_pairs(pairs_df: DataFrame) -> DataFrame:
    pair_columns = "owner", "partner"
    return pairs_df.select(
        F.least(*pair_columns), F.greatest(*pair_columns), "item.weight"
    ).toDF(*_PAIR_KEY, "weight")


def _generate_regular_item_pairs(members: DataFrame) -> DataFrame:
    # Grouping by the unwrapped item would reuse the upstream join's partitioning and prevent AQE from splitting its hot key.
    return (
        members.groupBy(F.struct("item").alias("key"))
        .agg(F.sort_array(F.collect_list("owner")).alias("owners"))
        .filter(F.size("owners") > 1)
        .select(
            "key.item.weight",
            "owners",
            F.posexplode("owners").alias("place", "owner_b"),
        )
        .select(
            F.explode(F.slice("owners", 1, F.col("place"))).alias("owner_a"),
            "owner_b",
            "weight",
        )
    )


def _generate_hot_item_pairs(members: DataFrame, block_size: int) -> DataFrame:
    """Pair the owners of non-deferred hot items with a blocked self-join that spreads the work across tasks."""
    block_counts_df = materialize(
        members.groupBy("item").agg(F.ceil(F.count("*") / block_size).alias("blocks"))
    )
    owner_blocks_df = (
        members.join(block_counts_df, "item")
        .groupBy("item", "blocks", F.pmod(F.xxhash64("owner"), "blocks").alias("block"))
        .agg(F.collect_list("owner").alias("owners"))
    )
    left_df = owner_blocks_df.selectExpr(
        "item", "block AS i", "explode(sequence(block, blocks - 1)) AS j", "owners"
    )
    right_df = owner_blocks_df.selectExpr(
        "item", "explode(sequence(0, block)) AS i", "block AS j", "owners AS partners"
    )
    pairs_df = (
        left_df.join(right_df.hint("merge"), ["item", "i", "j"])
        .withColumn("owner", F.explode("owners"))
        .withColumn("partner", F.explode("partners"))
    )
    return _canonicalize_pairs(pairs_df.filter("i < j OR owner < partner"))


def _generate_deferred_item_pairs(
    candidates_df: DataFrame, hot_members_df: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared item that at least one of the two owners deferred."""
    symmetric_pairs_df = candidates_df.selectExpr(
        "stack(2, owner_a, owner_b, owner_b, owner_a) AS (owner, partner)"
    )
    matches_df = symmetric_pairs_df.join(
        hot_members_df.filter("held").select("owner", "item"), "owner"
    ).join(
        hot_members_df.selectExpr("owner AS partner", "item", "held AS held_by_both"),
        ["partner", "item"],
    )
    return _canonicalize_pairs(matches_df.filter("owner < partner OR NOT held_by_both"))
