"""Tests for warehouse commits, snapshots, scratch storage and maintenance."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace
from urllib.parse import unquote

import pytest

from tests.tables import instant, collect_by_key, line, collect_rows, write_star_schema
from tillstar.maintenance.compaction import (
    compact_and_verify,
    compact_tables,
    get_file_stats,
)
from tillstar.maintenance.rollups import (
    DAILY_ROLLUP,
    WEEKLY_ROLLUP,
    refresh_rollups,
    rollup_incremental_refresh,
)
from tillstar.maintenance.setup import create_star_schema, reset_star_schema
from tillstar.params import ParameterError, Period
from tillstar.reports.summaries import daily_sales, weekly_sales
from tillstar.schema import LINES, STAR_TABLES, Table
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize, scratch_scope, get_shared_dir
from tillstar.sources.tables import (
    StarSchema,
    read_lines,
    read_star_schema,
    open_working_copy,
)
from tillstar.sources.warehouse import CommitConflict, Manifest, Snapshot

NUMBERS_TABLE = Table("numbers", {"id": "bigint"})
THREE_MONTH_LINES = [
    line("2025-05-31 23:59"),
    line("2025-06-01", price=20),
    line("2025-06-02"),
    line("2025-07-20"),
]


def append(warehouse, start, stop):
    warehouse.commit(
        "append",
        lambda txn: txn.append(NUMBERS_TABLE, warehouse.spark.range(start, stop)),
    )


def numbers(snapshot):
    return sorted(number for number, in collect_rows(snapshot.read(NUMBERS_TABLE)))


def get_table_files(warehouse, table=LINES):
    return set(warehouse.snapshot().read(table).inputFiles())


@pytest.fixture
def star(spark, warehouse, tmp_path):
    create_star_schema(
        warehouse,
        read_star_schema(spark, write_star_schema(tmp_path, THREE_MONTH_LINES)),
    )
    return warehouse


def test_snapshot_is_isolated_from_later_commits(warehouse):
    append(warehouse, 0, 2)
    old_snapshot = warehouse.snapshot()
    append(warehouse, 2, 3)
    assert (numbers(old_snapshot), numbers(warehouse.snapshot())) == ([0, 1], [0, 1, 2])


def test_failed_transaction_rolls_back(spark, warehouse, tmp_path):
    def append_then_fail(txn):
        txn.append(NUMBERS_TABLE, spark.range(3))
        assert (numbers(txn), numbers(warehouse.snapshot())) == ([0, 1, 2], [])
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        warehouse.commit("append", append_then_fail)
    assert warehouse.snapshot().version == 0
    assert not list(tmp_path.rglob("*.parquet"))


def test_conflicting_commit_retries_on_latest_snapshot(spark, warehouse):
    row_counts = []

    def add_next_number(txn):
        row_counts.append(len(numbers(txn)))
        if len(row_counts) == 1:
            append(warehouse, 0, 1)
        txn.append(NUMBERS_TABLE, spark.range(row_counts[-1], row_counts[-1] + 1))

    warehouse.commit("add next", add_next_number)
    assert (row_counts, numbers(warehouse.snapshot())) == ([0, 1], [0, 1])


def test_concurrent_writers_do_not_lose_updates(spark, warehouse):
    num_writers = 5
    barrier = Barrier(num_writers)

    def increment_counter(txn):
        if txn.version == 1:
            barrier.wait(timeout=60)
        txn.manifest.marks["count"] = txn.manifest.marks.get("count", 0) + 1
        return txn.manifest.marks["count"]

    counts = run_concurrently(
        spark, [lambda: warehouse.commit("count", increment_counter)] * num_writers
    )
    assert (
        sorted(counts) == [1, 2, 3, 4, 5]
        and warehouse.snapshot().version == num_writers
    )


def test_commit_raises_conflict_when_retries_are_exhausted(warehouse):
    def create_with_conflict(txn):
        warehouse.commit(
            "rival", lambda other_txn: other_txn.claim_batch("rival", other_txn.version)
        )
        txn.create(NUMBERS_TABLE)

    with pytest.raises(CommitConflict):
        warehouse.commit("create", create_with_conflict)
    assert not warehouse.snapshot().has(NUMBERS_TABLE)


def test_manifest_is_backward_compatible_with_first_release():
    paths = {
        LINES.name: ["lines/month=2026-01"],
        NUMBERS_TABLE.name: ["numbers/month=all"],
    }
    manifest_json = json.dumps(
        {
            "schemas": {LINES.name: LINES.ddl, NUMBERS_TABLE.name: NUMBERS_TABLE.ddl},
            "paths": paths,
        }
    )
    assert Snapshot(None, Manifest.parse(manifest_json)).tables() == [
        replace(LINES, listed_by=None),
        NUMBERS_TABLE,
    ]


def test_setup_is_idempotent(spark, star, tmp_path):
    source_tables = read_star_schema(spark, str(tmp_path / "data"))
    create_star_schema(star, source_tables)
    assert star.snapshot().version == 1
    for table, source_df in zip(STAR_TABLES, source_tables):
        assert sorted(collect_rows(star.snapshot().read(table))) == sorted(
            collect_rows(source_df)
        )


def test_period_filter_prunes_month_partitions(spark, star):
    june_df = read_lines(spark, star.root, Period.parse("2025-06-02", "2025-06-30"))
    assert collect_rows(june_df, "line_id") == [(3,)]
    assert all("month=2025-06" in file for file in june_df.inputFiles())


def test_registered_views_are_queryable_with_sql(spark, star):
    star.snapshot().register_views()
    weekly_df = spark.sql(
        "SELECT string(week_start_monday) AS week, revenue FROM vw_weekly_sales"
    )
    assert collect_by_key(weekly_df, "week", "revenue") == {
        "2025-05-26": 30,
        "2025-06-02": 10,
        "2025-07-14": 10,
    }


def test_delete_rewrites_only_files_with_matching_keys(spark, star):
    files_before = get_table_files(star)
    star.commit(
        "delete", lambda txn: txn.delete(LINES, spark.range(2, 3).toDF("line_id"))
    )
    assert sorted(collect_rows(star.snapshot().read(LINES), "line_id")) == [
        (1,),
        (3,),
        (4,),
    ]
    assert {
        file for file in files_before if "month=2025-06" not in file
    } == files_before & get_table_files(star)


def test_delete_prunes_partitions_when_keys_include_dates(star):
    keys_df = materialize(
        star.snapshot()
        .read(LINES)
        .filter("line_id != 4")
        .select("line_id", "sale_date")
    )
    # This partition does not exist, so the delete fails unless it is pruned.
    star.commit(
        "attach", lambda txn: txn.attach(LINES, [f"{star.root}/absent/month=2024-01"])
    )
    star.commit("delete", lambda txn: txn.delete(LINES, keys_df))
    assert collect_rows(
        star.snapshot().read(LINES, Period.parse("2025-01-01", "2025-12-31")), "line_id"
    ) == [(4,)]


def test_delete_preserves_order_of_remaining_rows(
    spark, warehouse, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr("tillstar.sources.warehouse.BITMAPS_PER_PASS", 2)
    history_dir = str(tmp_path / "old numbers")
    spark.range(599, -1, -1, 3).selectExpr("id DIV 2 AS id").write.parquet(history_dir)
    warehouse.commit(
        "attach", lambda txn: txn.attach(NUMBERS_TABLE, [f"file:{history_dir}"])
    )
    append(warehouse, 300, 310)
    warehouse.commit(
        "delete", lambda txn: txn.delete(NUMBERS_TABLE, spark.range(0, 310, 7))
    )
    snapshot = warehouse.snapshot()
    assert numbers(snapshot) == sorted(n for n in [*range(300), *range(310)] if n % 7)
    attached_rows = [
        collect_rows(snapshot.scan(NUMBERS_TABLE, [path]))
        for path in snapshot.paths(NUMBERS_TABLE)
        if "month=" not in path
    ]
    assert len(attached_rows) == 3 and all(
        rows == sorted(rows, reverse=True) for rows in attached_rows
    )


def test_reset_truncates_tables_and_preserves_schemas(star):
    reset_star_schema(star)
    for table in STAR_TABLES:
        truncated_df = star.snapshot().read(table)
        assert (dict(truncated_df.dtypes), truncated_df.count()) == (table.columns, 0)


def test_compaction_merges_only_fragmented_partitions_across_tables_and_is_idempotent(
    star,
):
    for number in range(2):
        star.commit(
            "again",
            lambda txn: txn.append(
                LINES, star.snapshot(1).read(LINES).filter("line_id = 4")
            ),
        )
        append(star, number, number + 1)
    rows_before = sorted(collect_rows(star.snapshot().read(LINES)))
    files_before = get_table_files(star)
    compact_tables(star)
    assert (
        sorted(collect_rows(star.snapshot().read(LINES))),
        numbers(star.snapshot()),
    ) == (rows_before, [0, 1])
    assert (
        len(files_before),
        len(get_table_files(star)),
        len(files_before & get_table_files(star)),
    ) == (5, 3, 2)
    assert len(get_table_files(star, NUMBERS_TABLE)) == 1

    version = star.snapshot().version
    report_df = compact_and_verify(star, StarSchema.of(star.snapshot(1))).filter(
        "period != 'all'"
    )
    assert star.snapshot().version == version
    assert collect_by_key(
        report_df, "period", "row_count", "id_sum", "changed_rows", "files_after"
    ) == {
        "2025-05": (1, 1, 0, 1),
        "2025-06": (2, 5, 0, 1),
        "2025-07": (3, 12, 1, 1),
    }


def scatter(warehouse, lines_df):
    """Append the lines twice to fragment the month partitions, without populating the month list."""
    for _ in range(2):
        warehouse.commit(
            "scatter",
            lambda txn: txn.append(replace(LINES, listed_by=None), lines_df, files=1),
        )
    warehouse.commit("declare", lambda txn: txn.create(LINES))


def test_compaction_builds_month_list_once_and_does_not_rescan_small_files(
    spark, as_if_large, warehouse, tmp_path, plans_run
):
    scatter(
        warehouse, read_lines(spark, write_star_schema(tmp_path, THREE_MONTH_LINES))
    )
    small_files = get_table_files(warehouse)
    report_df = compact_and_verify(
        warehouse, read_star_schema(spark, str(tmp_path / "data"))
    )
    assert sum("AS sale_month" in plan for plan in plans_run) == 1
    assert small_files.isdisjoint(report_df.inputFiles())
    months = collect_rows(warehouse.snapshot().read(LINES.month_list))
    assert sorted(months) == [("stored.xlsx", f"2025-0{month}") for month in (5, 6, 7)]

    version = warehouse.snapshot().version
    compact_tables(warehouse)
    assert warehouse.snapshot().version == version


def test_compaction_preserves_duplicates_and_null_keys(spark, warehouse, tmp_path):
    # Simulate corrupt data: every line is duplicated, and some have a null ID, file name or date.
    dirty_lines = [
        line(),
        line(line_id=None),
        line(source_file=None),
        line(sale_date=None),
    ]
    scatter(warehouse, read_lines(spark, write_star_schema(tmp_path, dirty_lines)))
    original = StarSchema.of(warehouse.snapshot())
    report_df = compact_and_verify(warehouse, original)
    assert sorted(collect_rows(warehouse.snapshot().read(LINES)), key=str) == sorted(
        collect_rows(original.lines), key=str
    )
    assert collect_by_key(
        report_df,
        "period",
        "row_count",
        "id_sum",
        "changed_rows",
        "files_before",
        "files_after",
    ) == {
        "2025-06": (6, 8, 0, 2, 1),
        None: (2, 8, 0, None, None),
    }


def test_compaction_reports_null_files_before_for_attached_history(spark, tmp_path):
    data_dir = write_star_schema(tmp_path, THREE_MONTH_LINES)
    report_df = compact_and_verify(
        open_working_copy(spark, data_dir), read_star_schema(spark, data_dir)
    )
    assert (
        collect_rows(report_df, "changed_rows", "files_before", "files_after")
        == [(0, None, 1)] * 6
    )


def test_compaction_respects_target_file_size(warehouse):
    warehouse.commit(
        "scatter",
        lambda txn: txn.append(NUMBERS_TABLE, txn.spark.range(100_000), files=40),
    )
    total_bytes = get_file_stats(warehouse.snapshot(), NUMBERS_TABLE).first().bytes
    compact_tables(warehouse, target_bytes=total_bytes // 4)
    assert len(get_table_files(warehouse, NUMBERS_TABLE)) == 4 and numbers(
        warehouse.snapshot()
    ) == list(range(100_000))


def test_working_copy_does_not_modify_source(spark, tmp_path):
    data_dir = write_star_schema(tmp_path, THREE_MONTH_LINES)
    contents_before = {path: path.read_bytes() for path in Path(data_dir).iterdir()}
    working_copy = open_working_copy(spark, data_dir)
    working_copy.commit(
        "delete", lambda txn: txn.delete(LINES, spark.range(3).toDF("line_id"))
    )
    assert working_copy.snapshot().read(LINES).count() == 2
    with pytest.raises(ParameterError):
        open_working_copy(spark, data_dir, warehouse_dir=data_dir)
    assert {
        path: path.read_bytes() for path in Path(data_dir).iterdir()
    } == contents_before


def test_rollup_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, warehouse, tmp_path
):
    late_line = line("2025-05-31", price="0.01", ingested_at=instant("2025-08-01"))
    lines_df = read_lines(
        spark, write_star_schema(tmp_path, [*THREE_MONTH_LINES, late_line])
    )
    assert refresh_rollups(warehouse, lines_df, before=date(2025, 8, 1))
    files_before = get_table_files(warehouse, DAILY_ROLLUP)

    assert refresh_rollups(warehouse, lines_df)
    assert not refresh_rollups(warehouse, lines_df)

    assert all(
        "month=2025-05" in file
        for file in files_before ^ get_table_files(warehouse, DAILY_ROLLUP)
    )
    weekly_df = warehouse.snapshot().read(WEEKLY_ROLLUP).orderBy("period_start")
    assert collect_rows(weekly_df, "revenue", "line_count", "last_batch") == [
        (Decimal("30.01"), 3, 1),
        (10, 1, 0),
        (10, 1, 0),
    ]


def test_incremental_rollups_match_full_recompute_across_reruns(
    spark, warehouse, tmp_path
):
    new_line = line("2025-09-01")
    late_line = line("2025-06-01", price=7, ingested_at=instant("2025-09-02"))
    scenarios = {
        "first": (THREE_MONTH_LINES, ["2025-06-02"]),
        "added cutoffs": (
            THREE_MONTH_LINES,
            ["2025-06-01", "2025-06-02", "2025-07-01"],
        ),
        "new and late lines": ([*THREE_MONTH_LINES, new_line, late_line], []),
        "backdated line": (
            [*THREE_MONTH_LINES, new_line, late_line, line("2025-01-01")],
            [],
        ),
        "removed lines": ([new_line, late_line], []),
    }
    for name, (lines, cutoffs) in scenarios.items():
        data_dir = write_star_schema(tmp_path / name, lines)
        rollups_df = rollup_incremental_refresh(
            spark, data_dir, cutoffs=cutoffs, warehouse_dir=warehouse.root
        )
        expected = collect_rows(daily_sales(spark, data_dir)) + collect_rows(
            weekly_sales(spark, data_dir)
        )
        assert [row[1:-1] for row in sorted(collect_rows(rollups_df))] == expected, name


def test_materialize_writes_to_shared_dir_and_cleans_up_on_scope_exit(spark):
    with scratch_scope(spark):
        file = Path(
            unquote(materialize(spark.range(1)).inputFiles()[0]).removeprefix("file://")
        )
        assert (
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and file.exists()
        )
    assert not file.exists()


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
