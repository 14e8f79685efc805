"""Helpers for joining rows to per-key aggregates and controlling the join strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstar.session import get_shuffle_partitions


def skew_safe_join(
    skewed_df: DataFrame, per_key_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to one with a single row per join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle.
    A side just aggregated by the join key is already partitioned and skips that shuffle, which silently
    sends the entire hot key to one task. ``coalesce`` hides that partitioning at no cost of its own.
    """
    return skewed_df.join(
        per_key_df.coalesce(get_shuffle_partitions(skewed_df.sparkSession)), on, how
    )


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast when both grow at a similar rate.

    A broadcast would save little shuffling there, and would send an entire side through the driver on every load.
    """
    return df.hint("merge")
