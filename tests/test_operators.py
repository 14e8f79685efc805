"""Tests for the generic DataFrame operators against brute-force reference results, using skewed data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.tables import collect_by_key, collect_rows
from tillstar.operators.components import find_connected_components
from tillstar.operators.joins import skew_safe_join
from tillstar.operators.ordering import (
    top_n_per_group,
    with_position,
    with_previous_row,
    with_running_totals,
)
from tillstar.operators.overlaps import shared_item_counts
from tillstar.operators.periods import sum_over_periods


@pytest.fixture(params=["one slice", "many slices"])
def grouped_rows(request, spark):
    """Return a DataFrame of ``grp``, ``id`` and ``amount``, and the same rows as per-group lists sorted by ID."""
    if request.param == "many slices":
        request.getfixturevalue("as_if_large")
    rng = Random(1)
    rows = [
        (rng.choice([5] * 9 + list(range(9))), id_, rng.randint(-9, 9))
        for id_ in range(600)
    ]
    rng.shuffle(rows)
    groups = [list(group) for _, group in groupby(sorted(rows), lambda row: row[0])]
    return spark.createDataFrame(rows, "grp int, id int, amount int"), groups


def test_with_running_totals(grouped_rows):
    df, groups = grouped_rows
    expected = {
        row[1]: total
        for rows in groups
        for row, total in zip(rows, accumulate(row[2] for row in rows))
    }
    assert (
        collect_by_key(
            with_running_totals(df, ["id"], {"up_to": F.col("amount")}, ["grp"]),
            "id",
            "up_to",
        )
        == expected
    )


def test_with_previous_row(grouped_rows):
    df, groups = grouped_rows
    expected = {
        id_: previous_id
        for rows in groups
        for previous_id, id_ in pairwise([None, *(row[1] for row in rows)])
    }
    result_df = with_previous_row(df, ["id"], ["id"], ["grp"]).selectExpr(
        "id", "previous.id AS earlier"
    )
    assert collect_by_key(result_df, "id", "earlier") == expected


def test_global_row_numbering_is_distributed_across_partitions(spark, as_if_large):
    ranked_df = with_position(spark.range(4_000), [F.desc("id")]).withColumn(
        "task", F.spark_partition_id()
    )
    rows = collect_rows(ranked_df)
    assert all(id_ + position == 4_000 for id_, position, _ in rows)
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 1_000


def test_top_n_per_group(grouped_rows):
    df, groups = grouped_rows
    expected = {
        row[1]: position for rows in groups for position, row in enumerate(rows[:3], 1)
    }
    assert (
        collect_by_key(top_n_per_group(df, ["id"], 3, ["grp"]), "id", "position")
        == expected
    )


def test_connected_components_of_paths_stars_and_cycles(spark):
    rng = Random(2)
    path = rng.sample(range(100), 40)
    spokes = range(100, 160)
    cycle = [203, 201, 202]
    edges = [
        *pairwise(path),
        *((130, spoke) for spoke in spokes),
        *pairwise([*cycle, cycle[0]]),
        (300, 300),
    ]
    expected = {
        node: min(nodes)
        for nodes in (path, spokes, cycle)
        for node in nodes
        if node != min(nodes)
    }
    assert (
        collect_by_key(
            find_connected_components(spark.createDataFrame(edges * 2, "a int, b int")),
            "node",
            "leader",
        )
        == expected
    )


@pytest.mark.parametrize("crowd", [3, 1_000])
def test_shared_item_counts_are_exact_for_pairs_meeting_min_overlap(spark, crowd):
    rng = Random(3)
    items = {
        owner: {0, *rng.sample(range(1, 6), 2), *rng.sample(range(6, 60), 3)}
        for owner in range(40)
    }
    min_overlap = {owner: rng.randint(1, 4) for owner in items}
    rows = [
        (owner, item, min_overlap[owner], item % 2 + 1)
        for owner in items
        for item in items[owner]
    ]

    counts = collect_rows(
        shared_item_counts(
            spark.createDataFrame(rows, "owner int, item int, need int, weight int"),
            crowd,
        )
    )

    exact_counts = {
        (a, b, sum(item % 2 + 1 for item in items[a] & items[b]))
        for a, b in combinations(items, 2)
    }
    assert len(counts) == len(set(counts))
    assert (
        {
            (a, b, overlap)
            for a, b, overlap in exact_counts
            if overlap >= max(min_overlap[a], min_overlap[b])
        }
        <= set(counts)
        <= exact_counts
    )


def test_item_shared_by_all_owners_generates_no_extra_pairs(spark):
    owner_items_df = spark.range(5_000).selectExpr(
        "id AS owner", "explode(array(-1, id DIV 2)) AS item", "2 AS need"
    )
    assert sorted(collect_rows(shared_item_counts(owner_items_df))) == [
        (owner, owner + 1, 2) for owner in range(0, 5_000, 2)
    ]


def test_sums_over_overlapping_periods(spark):
    rng = Random(4)
    days = [date(2023, 12, 20) + timedelta(days=offset) for offset in range(110)]
    daily_amounts = [(day, rng.randint(1, 99)) for day in days if rng.random() < 0.8]
    periods = [(rng.choice(days), rng.choice(days)) for _ in range(60)]
    periods += [
        periods[0],
        (date(2024, 2, 1), date(2024, 2, 29)),
        (date(1900, 1, 1), date(2199, 12, 31)),
    ]

    expected = defaultdict(int)
    for start, end in set(periods):
        for amount in (amount for day, amount in daily_amounts if start <= day <= end):
            expected[start, end] += amount
    sums_df = sum_over_periods(
        spark.createDataFrame(periods, "start_date date, end_date date"),
        spark.createDataFrame(daily_amounts, "sale_date date, amount int"),
        ["amount"],
    )
    assert {
        (start, end): amount for start, end, amount in collect_rows(sums_df)
    } == expected


def test_hot_key_is_split_when_joined_to_its_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 5 = 0, id, 1) AS key"
    )
    joined_df = skew_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    ).withColumn("task", F.spark_partition_id())
    hot_key_rows = [
        row
        for row in collect_rows(joined_df, "key", "id", "count", "task")
        if row[0] == 1
    ]
    assert {count for _, _, count, _ in hot_key_rows} == {80_000}
    assert len({partition_id for *_, partition_id in hot_key_rows}) > 1
