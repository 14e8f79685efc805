"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of
any length converges in a logarithmic number of iterations, and the edge count never grows. Each node's
minimum neighbour is aggregated and joined back, so no task holds a high-degree node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import skew_safe_join
from tillstar.sources.scratch import materialize


def find_connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``leader``, the smallest node in its connected component.

    ``raw_edges_df`` has two columns of the same orderable type. Leaders have no row of their own.
    """
    endpoint_columns = raw_edges_df.columns
    edges_df = raw_edges_df.select(
        F.greatest(*endpoint_columns).alias("high"),
        F.least(*endpoint_columns).alias("low"),
    )
    edges_df = materialize(edges_df.filter("high != low").distinct())
    while not _has_converged(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "leader")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if the neighbour is smaller."""
    min_neighbours_df = (
        edges_df.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    )
    joined_df = skew_safe_join(edges_df, min_neighbours_df, "low", "left")
    return joined_df.select(
        "high", F.coalesce("smallest", "low").alias("low")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        skew_safe_join(edges_df, min_neighbours_df, "high")
        .select(new_high, "smallest")
        .toDF("high", "low")
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_high").alias("is_high")
    )
    return degrees_df.filter("is_high = 1 AND degree > 1").isEmpty()
