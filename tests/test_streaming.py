"""Tests that streaming queries produce the same tables regardless of micro-batch boundaries and restarts."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql
from tests.tables import (
    HEADERS,
    instant,
    collect_by_key,
    line,
    collect_rows,
    make_sheet_row,
    make_upload,
    write_star_schema,
)
from tests.workbooks import write_workbook
from tillstar.ingest.loading import IMPORT_LOG
from tillstar.params import ParameterError
from tillstar.quality.sql import FLAGGED_LINES
from tillstar.schema import LINES, UPLOADS
from tillstar.sources.files import without_wildcards
from tillstar.sources.tables import read_sheets
from tillstar.streaming import alerts, figures, sql, uploads
from tillstar.streaming.runner import replay, replay_batches
from tillstar.streaming.watching import InboxWatcher, watch_workbook_folder


def run_available_now(writer):
    writer.trigger(availableNow=True).start().awaitTermination()


def read_table_stream(spark, data_dir, table):
    reader = spark.readStream.schema(table.ddl).option(
        "pathGlobFilter", f"{table.name}.parquet"
    )
    return reader.parquet(without_wildcards(data_dir))


def run_with_restart(writer, warehouse, monkeypatch, committed):
    """Fail a stream just before or just after its first batch is committed to the warehouse, then restart it."""
    original_commit = warehouse.commit

    def failing_commit(*args):
        if committed:
            original_commit(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(warehouse, "commit", failing_commit)
        run_available_now(writer)
    run_available_now(writer)


@pytest.mark.parametrize("committed", [False, True])
def test_retried_batch_is_counted_once(
    spark, warehouse, awkward_dir, monkeypatch, committed
):
    writer = figures.keep_daily_sales(
        read_table_stream(spark, awkward_dir, LINES), warehouse
    )
    run_with_restart(writer, warehouse, monkeypatch, committed)
    assert_matches_sql(
        warehouse.snapshot().read(figures.LIVE_DAILY_SALES),
        awkward_dir,
        sql.FINAL_DAILY_SALES,
    )


def test_retried_batch_emits_each_alert_once(
    spark, warehouse, awkward_dir, monkeypatch
):
    writer = alerts.build_quality_status_writer(
        read_table_stream(spark, awkward_dir, LINES), warehouse
    )
    run_with_restart(writer, warehouse, monkeypatch, committed=True)

    snapshot = warehouse.snapshot()
    assert_matches_sql(
        snapshot.read(alerts.LIVE_DAILY_QUALITY), awkward_dir, sql.DAILY_QUALITY
    )
    alerts_df = snapshot.read(alerts.QUALITY_ALERTS).select("line_id", "diff")
    assert_matches_sql(
        alerts_df, awkward_dir, f"SELECT line_id, diff FROM ({FLAGGED_LINES})"
    )


def test_retried_upload_batch_is_idempotent(spark, warehouse, tmp_path, monkeypatch):
    data_dir = write_star_schema(
        tmp_path,
        uploads=[make_upload(1)],
        rows=[make_sheet_row(1, 2), make_sheet_row(1, 3), make_sheet_row(2, 4)],
    )
    rows_df = read_sheets(spark, data_dir).rows
    writer = uploads.keep_importing(
        read_table_stream(spark, data_dir, UPLOADS), lambda _: rows_df, warehouse
    )
    run_with_restart(writer, warehouse, monkeypatch, committed=True)
    assert collect_rows(warehouse.snapshot().read(IMPORT_LOG), "inserted") == [(2,)]
    assert warehouse.snapshot().read(LINES).count() == 2


def test_upload_status_ignores_arrival_order_and_duplicates_across_batches(
    spark, warehouse, awkward_dir
):
    uploads_df, rows_df = read_sheets(spark, awkward_dir)
    duplicated_df = rows_df.withColumn("copy", F.explode(F.lit([0, 1])))
    arrival_order = F.xxhash64("source_row_number", "copy")
    replay(
        duplicated_df,
        arrival_order,
        lambda stream: uploads.build_upload_status_writer(
            stream, uploads_df, warehouse
        ),
        batches=2,
    )
    assert_matches_sql(
        warehouse.snapshot().read(uploads.LIVE_UPLOAD_STATUS),
        awkward_dir,
        sql.UPLOAD_STATUS,
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_price_jumps_are_independent_of_batch_boundaries(spark, awkward_dir, batches):
    assert_matches_sql(
        alerts.stream_price_jumps(spark, awkward_dir, batches=batches),
        awkward_dir,
        sql.PRICE_JUMPS,
    )


def test_refund_promotes_next_seller_to_leaderboard(spark, tmp_path):
    sales = [
        line("2025-06-02", seller=seller, price=100 - seller) for seller in range(1, 12)
    ]
    refunds = [line("2025-06-03", seller=1, price=5, units=-1)] * 5
    data_dir = write_star_schema(tmp_path, sales + refunds, sellers=list("ABCDEFGHIJK"))
    leaderboard_df = figures.stream_weekly_seller_leaders(spark, data_dir, batches=2)
    assert collect_by_key(leaderboard_df, "position", "seller_name") == dict(
        enumerate("BCDEFGHIJK", 1)
    )


def test_upload_batch_prunes_row_partitions_by_arrival_date(spark, scratch, tmp_path):
    upload_records = [
        make_upload(day, received=f"2026-02-0{day}") for day in (1, 2, 3, 4)
    ]
    sheets = read_sheets(
        spark,
        write_star_schema(
            tmp_path,
            uploads=upload_records,
            rows=[make_sheet_row(n, 2) for n in (1, 2, 3)],
        ),
    )
    rows_df = uploads.partition_rows_by_arrival_date(sheets, scratch)(
        sheets.uploads.filter("upload_id IN (2, 4)")
    )
    assert (
        collect_rows(rows_df, "upload_id") == [(2,)] and len(rows_df.inputFiles()) == 1
    )


def test_small_batch_rewrites_one_file_per_upload_table(
    spark, as_if_large, warehouse, tmp_path
):
    sheets = read_sheets(
        spark,
        write_star_schema(
            tmp_path,
            rows=[make_sheet_row(n, 2) for n in range(80)] + [make_sheet_row(7, 3)],
        ),
    )
    rows_df = sheets.rows.withColumn("batch", F.col("source_row_number"))
    replay_batches(
        rows_df,
        lambda stream: uploads.build_upload_status_writer(
            stream, sheets.uploads, warehouse
        ),
    )
    for table in (uploads.LIVE_UPLOAD_BLOCKS, uploads.LIVE_UPLOAD_STATUS):
        files_before, files_after = (
            set(warehouse.snapshot(version).read(table).inputFiles())
            for version in (1, 2)
        )
        assert (len(files_before), len(files_before - files_after)) == (8, 1)


def test_last_prices_are_append_only_until_compaction(
    spark, warehouse, awkward_dir, monkeypatch
):
    monkeypatch.setattr(alerts, "BATCHES_PER_FOLD", 3)
    jumps_df = alerts.stream_price_jumps(
        spark, awkward_dir, warehouse_dir=warehouse.root, batches=4
    )
    assert_matches_sql(jumps_df, awkward_dir, sql.PRICE_JUMPS)
    v1_paths, v2_paths, v3_paths, v4_paths = (
        set(warehouse.snapshot(version).paths(alerts.LAST_PRICES))
        for version in (1, 2, 3, 4)
    )
    assert v1_paths < v2_paths < v3_paths and len(v4_paths) == 2
    with pytest.raises(ParameterError, match="already has"):
        alerts.stream_price_jumps(spark, awkward_dir, warehouse_dir=warehouse.root)


SALE_ROW = ["2026-01-19", "P1", "Ann", 2, 3, 6, None]


def test_watcher_loads_new_and_appended_workbooks_once(warehouse, tmp_path):
    def poll_inbox():
        report = InboxWatcher(warehouse, str(tmp_path / "inbox")).look()
        return report and collect_by_key(
            report.log, "source_file", "inserted", "skipped"
        )

    write_workbook(tmp_path / "inbox" / "Sales.xlsx", [HEADERS, SALE_ROW])
    assert poll_inbox() == {"Sales.xlsx": (1, 0)}
    write_workbook(
        tmp_path / "inbox" / "Sales.xlsx", [HEADERS, SALE_ROW, SALE_ROW, SALE_ROW]
    )
    os.utime(
        write_workbook(
            tmp_path / "inbox" / "archive" / "old one.xlsx", [HEADERS, SALE_ROW]
        ),
        (10**9, 10**9),
    )
    assert poll_inbox() == {"Sales.xlsx": (2, 1), "old one.xlsx": (1, 0)}

    snapshot = warehouse.snapshot()
    assert poll_inbox() is None and warehouse.snapshot().version == snapshot.version
    assert len(set(collect_rows(snapshot.read(LINES), "product_id", "seller_id"))) == 1


def test_watcher_runs_as_streaming_query(warehouse, tmp_path):
    write_workbook(tmp_path / "inbox" / "Sales.xlsx", [HEADERS, SALE_ROW])
    query = (
        InboxWatcher(warehouse, str(tmp_path / "inbox"))
        .keep_looking()
        .trigger(processingTime="1 hour")
        .start()
    )
    while query.isActive and not query.lastProgress:
        time.sleep(0.1)
    query.stop()
    assert warehouse.snapshot().read(LINES).count() == 1


def test_workbook_versions_are_replayed_in_order_and_logged_once(
    spark, warehouse, tmp_path
):
    def make_workbook_version(file_id, path, received, *rows):
        content = (
            write_workbook(tmp_path / f"{file_id}.xlsx", [HEADERS, *rows]).read_bytes()
            if rows
            else b""
        )
        return make_upload(file_id, path, received) | {"content": content}

    non_iso_time_row = ["1/5/2026 9:05:07.25+02:00", *SALE_ROW[1:]]
    workbook_versions = [
        make_workbook_version(9, "a/_s.xlsx", "2026-02-01", SALE_ROW),
        make_workbook_version(
            8,
            "a/_s.xlsx",
            "2026-02-02",
            SALE_ROW,
            SALE_ROW,
            non_iso_time_row,
            [SALE_ROW[0]],
        ),
        # Arrives last, but as the first version at its path it is loaded before the second version above.
        make_workbook_version(7, "C:\\b\\_s.xlsx", "2026-02-03", SALE_ROW, SALE_ROW),
        make_workbook_version(6, "../~$s.xlsx", "2026-02-01"),
        make_workbook_version(5, "x" * 300, "2026-02-01", ["soon", *SALE_ROW[1:]]),
    ]
    data_dir = write_star_schema(tmp_path, workbooks=workbook_versions)
    sale_time = instant(SALE_ROW[0])
    non_iso_sale_time = instant("2026-01-05 07:05:07.25")
    for _ in range(2):
        assert sorted(
            collect_rows(
                watch_workbook_folder(spark, data_dir, warehouse_dir=warehouse.root)
            )
        ) == [
            (5, 1, "x" * 300, "bad_time", 0, 0, 0, 0, None, None),
            (6, 1, "~$s.xlsx", "damaged", 0, 0, 0, 0, None, None),
            (7, 1, "_s.xlsx", "imported", 0, 1, 1, 6, sale_time, sale_time),
            (
                8,
                2,
                "_s.xlsx",
                "imported",
                1,
                2,
                1,
                6,
                non_iso_sale_time,
                non_iso_sale_time,
            ),
            (9, 1, "_s.xlsx", "imported", 0, 0, 1, 6, sale_time, sale_time),
        ]
