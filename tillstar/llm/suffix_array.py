"""Build a distributed suffix array over document symbol sequences and use it to find repeated substrings.

1. A unique symbol cannot be part of a repeat, so it only delimits segments (``stretch``). Suffixes end with their segment.
2. Prefix doubling (Manber and Myers, 1993) ranks the suffixes by their first 1, 2, 4, ... symbols. Fully ranked
   segments drop out of later iterations, so one long document does not keep the whole corpus in the loop.
3. Identical suffixes are deduplicated into one entry, which gets its longest common prefix (LCP) with the previous one.
4. The minimum LCP between two entries is the depth of the LCP interval that contains both. The deepest interval
   that contains an earlier suffix gives the longest repeat (Crochemore and Ilie, 2008).

A suffix's ``rank`` is the number of smaller suffixes plus one. Ranks are running totals of aggregated counts, and the
array is scanned in slices, so neither a very frequent symbol nor a heavily duplicated text skews a single task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.ordering import with_running_totals
from tillstar.sources.scratch import materialize


def find_longest_previous_matches(symbols: DataFrame, slice_suffixes: int) -> DataFrame:
    """Return the ``length`` of the longest earlier match for each ``doc_id`` and ``pos`` that has one.

    ``symbols`` has columns ``doc_id``, ``pos`` and ``symbol``. Occurrences are ordered by id, then by position.
    """
    suffixes = build_suffix_array(symbols)
    entries = build_lcp_array(suffixes).withColumns(
        {"matched": F.lit(0), "at_edge": F.lit(True)}
    )
    local_matches = entries.groupBy(F.expr(f"rank div {slice_suffixes}")).applyInPandas(
        _scan_lcp_intervals, entries.schema
    )
    local_matches = materialize(local_matches)
    boundary_matches = (
        local_matches.where("at_edge")
        .groupBy("first_symbol")
        .applyInPandas(_scan_lcp_intervals, entries.schema)
    )
    first_occurrences = (
        local_matches.where("NOT at_edge")
        .union(boundary_matches)
        .select("doc_id", "pos", "matched")
    )
    # A suffix that is not its entry's first occurrence matches an earlier one over its full length.
    matches = suffixes.join(first_occurrences, ["doc_id", "pos"], "left")
    return matches.select(
        "doc_id", "pos", F.coalesce("matched", "length").alias("length")
    ).where("length > 0")


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's ``doc_id``, ``pos``, ``length``, ``rank``, and the rank of its ``first_symbol``.

    ``shared`` is the prefix length known to match when the suffix's rank diverged from the previous entry's.
    """
    symbol_counts = materialize(symbols.groupBy("symbol").count().where("count > 1"))
    cumulative_counts = with_running_totals(
        symbol_counts, ["symbol"], {"through": F.col("count")}
    )
    doc_window = Window.partitionBy("doc_id").orderBy("pos")
    segment_window = Window.partitionBy("doc_id", "stretch")
    suffixes = materialize(
        symbols.join(
            cumulative_counts.selectExpr("symbol", "through - count + 1 AS rank"),
            "symbol",
        )
        .withColumn("stretch", F.col("pos") - F.row_number().over(doc_window))
        .select(
            "doc_id",
            "pos",
            (F.max("pos").over(segment_window) - F.col("pos") + 1).alias("length"),
            F.count("*").over(segment_window).alias("stretch_length"),
            F.col("rank").alias("first_symbol"),
            "rank",
            F.lit(0).alias("shared"),
        )
    )

    finished = []
    prefix_length = 1
    max_length = suffixes.agg(F.max("length")).first()[0] or 0
    while prefix_length < max_length:
        is_finished = F.col("stretch_length") < prefix_length
        finished.append(suffixes.where(is_finished))
        suffixes = materialize(
            _prefix_doubling_step(suffixes.where(~is_finished), prefix_length)
        )
        prefix_length *= 2
    return reduce(DataFrame.union, finished, suffixes).drop("stretch_length")


def _prefix_doubling_step(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Break ties between suffixes with the same first ``prefix_length`` symbols using the rank at that offset."""
    next_rank = F.lead("rank", prefix_length).over(
        Window.partitionBy("doc_id").orderBy("pos")
    )
    paired = suffixes.withColumn(
        "next_rank", F.when(F.col("length") > prefix_length, next_rank).otherwise(0)
    )
    pair_counts = paired.groupBy("rank", "next_rank").count()
    pair_counts = with_running_totals(
        pair_counts, ["next_rank"], {"through": F.col("count")}, ["rank"]
    )
    rank_offset = F.col("through") - F.col("count")
    updates = {
        "rank": F.col("rank") + rank_offset,
        "shared": F.when(rank_offset > 0, prefix_length).otherwise(F.col("shared")),
    }
    return (
        paired.join(pair_counts, ["rank", "next_rank"])
        .withColumns(updates)
        .select(suffixes.columns)
    )


def build_lcp_array(suffixes: DataFrame) -> DataFrame:
    """Return one entry per distinct suffix: ``rank``, ``first_symbol``, earliest ``doc_id`` and ``pos``, and ``lcp``.

    Prefix doubling guarantees ``shared <= lcp < 2 * shared``, so only that range is compared. Adjacent entries whose
    match starts inside another pair's match end at the same symbol, so a long match is compared only once.
    """
    first_occurrence = F.min(
        F.struct("doc_id", "pos", "length", "first_symbol", "shared")
    ).alias("first")
    entries = suffixes.groupBy("rank").agg(
        first_occurrence, F.count("*").alias("count")
    )
    entries = materialize(entries.select("rank", "count", "first.*"))
    predecessors = entries.selectExpr("rank + count", "doc_id", "pos", "length")
    predecessors = predecessors.toDF("rank", "other_id", "other_pos", "other_length")

    alignment_window = Window.partitionBy(
        "doc_id", "other_id", F.col("pos") - F.col("other_pos")
    ).orderBy("pos")
    known_match_end = F.max(F.col("pos") + F.col("shared")).over(
        alignment_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    adjacent_pairs = materialize(
        entries.where("shared > 1")
        .join(predecessors, "rank")
        .withColumn(
            "match",
            F.when(F.col("pos") >= F.zeroifnull(known_match_end), F.col("rank")),
        )
        .withColumn("match", F.last("match", ignorenulls=True).over(alignment_window))
    )

    symbols = suffixes.select("doc_id", "pos", "first_symbol")
    match_ends = (
        adjacent_pairs.where("match = rank")
        .withColumn("limit", F.least(2 * F.col("shared") - 1, "length", "other_length"))
        .withColumn("step", F.explode(F.sequence("shared", "limit")))
        .withColumns(
            {
                col_name: F.col(col_name) + F.col("step")
                for col_name in ("pos", "other_pos")
            }
        )
        .select("match", "doc_id", "pos", "other_id", "other_pos", "step", "limit")
        .join(symbols, ["doc_id", "pos"], "left")
        .join(
            symbols.toDF("other_id", "other_pos", "other_symbol"),
            ["other_id", "other_pos"],
            "left",
        )
        .where("step = limit OR first_symbol != other_symbol")
        .groupBy("match")
        .agg(F.min("pos").alias("end"))
    )
    exact_lcps = adjacent_pairs.join(match_ends, "match").selectExpr(
        "rank", "end - pos AS lcp"
    )
    lcp = F.coalesce("lcp", "shared").alias("lcp")
    return entries.join(exact_lcps, "rank", "left").select(
        "rank", "first_symbol", "doc_id", "pos", lcp
    )


def _scan_lcp_intervals(entries: pd.DataFrame) -> pd.DataFrame:
    """Update ``matched`` with each entry's maximum LCP with any earlier-occurring entry in this group.

    An entry is ``at_edge`` if one side has no earlier entry; usually only O(log n) are. Their ``lcp`` is recomputed
    against the previous edge entry, so a second pass needs to scan only the edge entries of all slices.
    """
    entries = entries.sort_values("rank", ignore_index=True)
    positions = list(zip(entries.doc_id.tolist(), entries.pos.tolist()))
    lcp = entries.lcp.to_numpy(copy=True)
    left_lcp = _lcp_with_nearest_earlier(positions, lcp.tolist())
    right_lcp = _lcp_with_nearest_earlier(positions[::-1], [0, *lcp[:0:-1].tolist()])[
        ::-1
    ]
    at_edge = (left_lcp < 0) | (right_lcp < 0)
    lcp[at_edge] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(at_edge)[:-1] + 1)
    )
    return entries.assign(
        lcp=lcp,
        matched=np.max([entries.matched, left_lcp, right_lcp], axis=0),
        at_edge=at_edge,
    )


def _lcp_with_nearest_earlier(
    positions: list[tuple[int, int]], lcps: list[int]
) -> np.ndarray:
    """Return each entry's LCP with the nearest preceding entry that has an earlier position, or -1 if there is none."""
    result, stack = [], []
    for position, lcp in zip(positions, lcps):
        while stack and stack[-1][0] > position:
            lcp = min(lcp, stack.pop()[1])
        result.append(lcp if stack else -1)
        stack.append((position, lcp))
    return np.array(result)
