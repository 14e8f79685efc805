"""Tests for the warehouse state after each load mode, including reruns, failures and rollbacks."""

from datetime import UTC, date, datetime

import pytest
from pyspark import TaskContext

from tests.compare import assert_matches_sql
from tests.tables import (
    HEADERS,
    collect_by_key,
    line,
    collect_rows,
    make_sheet_row,
    make_upload,
    write_star_schema,
)
from tillstar.ingest import keys
from tillstar.ingest.corrections import merge_latest, replace_files
from tillstar.ingest.loading import load_sheets, denormalize_lines
from tillstar.ingest.quarantine import QUARANTINE, load_with_quarantine
from tillstar.ingest.stored import find_existing_lines
from tillstar.ingest.undo import undo_uploads
from tillstar.maintenance.compaction import compact_tables
from tillstar.maintenance.setup import create_star_schema
from tillstar.plans.imports import dimension_upsert, import_and_reissue_reports
from tillstar.plans.recovery import concurrent_imports, count_distinct_numbers
from tillstar.plans.sql import DIMENSION_MEMBERS
from tillstar.quality.audits import check_integrity
from tillstar.reports.reissue import start_tracking
from tillstar.schema import LINES, PRODUCTS, STAR_TABLES
from tillstar.sources.tables import (
    Sheets,
    StarSchema,
    read_sheets,
    read_star_schema,
    open_working_copy,
)

# Product 9 is an orphaned foreign key: it has no row in the product dimension.
EXISTING_LINES = [line(), line(price=20), line(product=9)]
UPLOADS = [
    make_upload(5, "a/new.xlsx", "2026-02-01"),
    make_upload(4, "b\\new.xlsx", "2026-02-02"),
    make_upload(3, "stored.xlsx"),
    make_upload(2, "faulty.xlsx"),
    make_upload(1, "short.xlsx", headers=HEADERS[:-1]),
]
ROWS = [
    *[make_sheet_row(5, 2, product=" Fresh ", total_price="11", shipping_company="")]
    * 2,
    make_sheet_row(5, 3, seller=None),
    make_sheet_row(4, 2, product="Shadowed"),
    make_sheet_row(4, 3, product="p1", time_text="2025-07-01"),
    make_sheet_row(3, 2),
    make_sheet_row(3, 3, time_text="2025-08-04", unit_price="25", total_price="25"),
    make_sheet_row(2, 2, product="Refused"),
    make_sheet_row(2, 3, units="0", product="Faulty"),
    make_sheet_row(1, 2, shipping_company=None),
    make_sheet_row(99, 2),
]


@pytest.fixture
def waiting(tmp_path):
    return write_star_schema(tmp_path, EXISTING_LINES, uploads=UPLOADS, rows=ROWS)


@pytest.fixture
def sheets(spark, waiting):
    return read_sheets(spark, waiting)


@pytest.fixture
def star(spark, waiting):
    return open_working_copy(spark, waiting)


def collect_table_rows(warehouse, tables=STAR_TABLES):
    return [
        sorted(collect_rows(warehouse.snapshot().read(table)), key=str)
        for table in tables
    ]


def get_integrity_violations(warehouse):
    return collect_by_key(
        check_integrity(StarSchema.of(warehouse.snapshot())).filter("NOT passed"),
        "check_name",
        "violations",
    )


def get_product_ids(warehouse):
    return collect_by_key(
        warehouse.snapshot().read(PRODUCTS), "product_code", "product_id"
    )


def test_standard_load(star, sheets):
    rows_before = collect_table_rows(star)
    started_at = datetime.now(UTC)
    report = load_sheets(star, sheets)

    inserted_df = denormalize_lines(star, report.lines, "line_id", "ingested_at")
    assert collect_by_key(
        inserted_df, "source_row_number", "source_file", "product_code", "company_name"
    ) == {
        2: ("new.xlsx", "Fresh", None),
        3: ("new.xlsx", "p1", "Swift"),
    }
    assert all(
        line_id > 3 and ingested_at >= started_at
        for line_id, ingested_at in collect_rows(inserted_df, "line_id", "ingested_at")
    )
    assert collect_by_key(
        report.refused, "upload_id", "status", "missing_columns", "first_faulty_row"
    ) == {
        1: ("bad_header", ["Shipping Company"], None),
        2: ("violation", [], 3),
    }
    assert collect_rows(
        report.price_warnings, "upload_id", "source_row_number", "calc", "total"
    ) == [(5, 2, 10, 11)]
    assert report.totals.first().asDict() == dict(
        uploads=5, refused=2, row_count=9, dropped=1, warned=1, inserted=2, skipped=3
    )
    assert {
        code for code, product_id in get_product_ids(star).items() if product_id > 9
    } == {"Fresh", "p1", "Shadowed"}
    assert all(
        set(old) <= set(new) for old, new in zip(rows_before, collect_table_rows(star))
    )
    assert get_integrity_violations(star) == {"unmatched_product": 1}


@pytest.mark.parametrize(
    "load", [load_sheets, load_with_quarantine, merge_latest, replace_files]
)
def test_load_is_idempotent(star, sheets, load):
    load(star, sheets)
    rows_after_first_load = collect_table_rows(star, [*STAR_TABLES, QUARANTINE])
    load(star, sheets)
    assert collect_table_rows(star, [*STAR_TABLES, QUARANTINE]) == rows_after_first_load


def test_failure_after_dimension_writes_commits_nothing(star, sheets, monkeypatch):
    def fail(*_):
        raise OSError("stopped")

    rows_before = collect_table_rows(star)
    monkeypatch.setattr(keys, "as_lines", fail)
    with pytest.raises(OSError, match="stopped"):
        load_sheets(star, sheets)
    assert collect_table_rows(star) == rows_before


def test_load_is_correct_after_task_retries(star, sheets):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    flaky_df = sheets.rows.repartition(3).mapInArrow(
        fail_on_first_attempt, sheets.rows.schema
    )
    totals_df = load_sheets(star, Sheets(sheets.uploads, flaky_df)).totals
    assert collect_rows(totals_df, "row_count", "inserted", "skipped") == [(9, 2, 3)]


def test_concurrent_imports_count_duplicate_and_null_keys(spark, tmp_path):
    # Synthetic bad data: a duplicate ID, a duplicate source key, null keys, and duplicate and null product codes.
    invalid_lines = [
        line(line_id=1),
        line(source_row_number=2),
        line(line_id=None),
        line(source_file=None),
    ]
    tables = dict(
        products=["P1", "P1", None],
        uploads=UPLOADS,
        rows=[*ROWS, make_sheet_row(5, None, product="Fresh")],
    )
    counts_df = concurrent_imports(
        spark, write_star_schema(tmp_path, [*EXISTING_LINES, *invalid_lines], **tables)
    )
    assert sorted(collect_rows(counts_df)) == [
        ("dim_product", 6, 3, 6, 4),
        ("dim_seller", 3, 0, 3, 3),
        ("dim_shipping_company", 3, 0, 3, 3),
        # A null row number matches no existing key, so both loads insert that row.
        ("fact_sales_line", 11, 4, 9, 7),
    ]


@pytest.mark.parametrize(
    "numbers",
    [[], [None], [None, 0, 0, 63, 64, -1, -64, 2**63 - 1, -(2**63), *range(128, 192)]],
)
def test_count_distinct_numbers_is_exact(spark, numbers):
    df = spark.createDataFrame(
        [(name, n) for name in ("a", "", None) for n in numbers],
        "name string, n bigint",
    )
    distinct_count = len(set(numbers) - {None})
    assert collect_rows(count_distinct_numbers(df, "n")) == [(distinct_count,)]
    assert collect_rows(count_distinct_numbers(df, "n", within=["name"])) == [
        (2 * distinct_count,)
    ]


def test_line_ids_are_not_reused_after_undo(star, sheets):
    rows_before = collect_table_rows(star)
    first_load_ids = collect_rows(load_sheets(star, sheets).lines, "line_id")
    undo_uploads(star, sheets.uploads)
    assert collect_table_rows(star) == rows_before
    assert min(collect_rows(load_sheets(star, sheets).lines, "line_id")) > max(
        first_load_ids
    )


def search(warehouse, source_file):
    """Return the number of existing lines for a source file and the number of data files scanned to find them."""
    existing_df = find_existing_lines(
        warehouse.snapshot(),
        warehouse.spark.sql("SELECT ? AS source_file", [source_file]),
    )
    return existing_df.count(), len(existing_df.inputFiles())


def test_load_prunes_month_partitions_by_source_file(spark, warehouse, waiting, sheets):
    create_star_schema(warehouse, read_star_schema(spark, waiting))
    assert (search(warehouse, "stored.xlsx"), search(warehouse, "new.xlsx")) == (
        (3, 1),
        (0, 0),
    )

    assert collect_rows(
        load_sheets(warehouse, sheets).totals, "inserted", "skipped"
    ) == [(2, 3)]
    assert (search(warehouse, "stored.xlsx"), search(warehouse, "new.xlsx")) == (
        (3, 2),
        (2, 3),
    )

    compact_tables(warehouse)
    working_copy = open_working_copy(spark, warehouse.root)
    assert (search(working_copy, "stored.xlsx"), search(working_copy, "new.xlsx")) == (
        (3, 1),
        (2, 2),
    )


def test_only_first_load_fully_scans_attached_history(star, sheets):
    load_sheets(star, sheets)
    assert (search(star, "stored.xlsx")[0], search(star, "other.xlsx")) == (3, (0, 0))


def test_sale_date_depends_on_sheet_time_zone(star, sheets):
    lines_df = load_sheets(star, sheets, "Asia/Tokyo").lines
    assert collect_by_key(lines_df, "source_row_number", "sale_date") == {
        2: date(2025, 6, 2),
        3: date(2025, 6, 30),
    }


def test_quarantined_rows_keep_raw_cells_and_add_no_dimension_members(star, sheets):
    load_with_quarantine(star, sheets)
    assert collect_by_key(
        star.snapshot().read(QUARANTINE), "upload_id", "reason", "source_file", "units"
    ) == {
        5: ("incomplete", "new.xlsx", "1"),
        2: ("violation", "faulty.xlsx", "0"),
        1: ("bad_header", "short.xlsx", "1"),
        99: ("no_upload", None, "1"),
    }
    assert {"Refused", "Faulty"} & set(get_product_ids(star)) == {"Refused"}


def test_merge_moves_corrected_line_to_new_sale_date(star, sheets):
    first_line, _, third_line = collect_table_rows(star, [LINES])[0]
    merge_latest(star, sheets)
    lines_df = star.snapshot().read(LINES)
    assert collect_rows(lines_df.filter("line_id = 2"), "sale_date", "line_total") == [
        (date(2025, 8, 4), 25)
    ]
    assert {first_line, third_line} <= set(collect_rows(lines_df))
    assert get_integrity_violations(star) == {"unmatched_product": 1}


def test_replace_files_deletes_rows_missing_from_latest_upload(star, sheets):
    replace_files(star, sheets)
    lines_df = denormalize_lines(star, star.snapshot().read(LINES))
    assert sorted(
        collect_rows(
            lines_df, "source_file", "source_row_number", "product_code", "line_total"
        )
    ) == [
        ("new.xlsx", 2, "Shadowed", 10),
        ("new.xlsx", 3, "p1", 10),
        ("stored.xlsx", 2, "P1", 10),
        ("stored.xlsx", 3, "P1", 25),
    ]


def test_scheduled_run_reissues_reports_pending_from_interrupted_run(
    spark, waiting, star, sheets
):
    start_tracking(star)
    load_sheets(star, sheets)

    reissued_df = import_and_reissue_reports(spark, waiting, warehouse_dir=star.root)
    assert collect_by_key(
        reissued_df, "week_start_monday", "revenue_before", "revenue"
    ) == {
        date(2025, 6, 2): (40, 51),
        date(2025, 6, 30): (0, 10),
    }
    assert import_and_reissue_reports(spark, waiting, warehouse_dir=star.root).isEmpty()


def test_dimension_upsert_preserves_existing_ids_and_assigns_higher_new_ids(
    spark, data_dir
):
    members_df = dimension_upsert(spark, data_dir)
    assert_matches_sql(members_df.drop("member_id"), data_dir, DIMENSION_MEMBERS)

    rows = collect_rows(members_df, "dimension", "stored_id", "member_id")
    assert len({(dimension, member_id) for dimension, _, member_id in rows}) == len(
        rows
    )
    for dimension, stored_id, member_id in rows:
        max_stored_id = max(
            other_id or 0
            for other_dimension, other_id, _ in rows
            if other_dimension == dimension
        )
        assert member_id == stored_id if stored_id else member_id > max_stored_id


def test_replace_files_deduplicates_without_shuffling_all_uploads(
    spark, tmp_path, monkeypatch
):
    uploads = [
        make_upload(1, "a.xlsx", "2026-02-01"),
        make_upload(2, "a.xlsx", "2026-02-02"),
    ]
    rows = [
        make_sheet_row(upload_id, row_number)
        for upload_id, row_number in [(1, 2), (1, 3), (1, 4), (2, 2), (2, 3)] * 2
    ]
    data_dir = write_star_schema(tmp_path, uploads=uploads, rows=rows)
    monkeypatch.setattr(Sheets, "without_repeats", None)
    replaced_files_df = replace_files(
        open_working_copy(spark, data_dir), read_sheets(spark, data_dir)
    )
    assert collect_rows(
        replaced_files_df, "upload_id", "lines_before", "lines_after"
    ) == [(2, 0, 2)]
