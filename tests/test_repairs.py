"""Tests that repairs and undos persist: later loads do not restore data removed from the star schema."""

import re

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
from tillstar.duplicates.names import merge_variants
from tillstar.duplicates.sales import purge_cross_file_duplicates
from tillstar.ingest.corrections import merge_latest, replace_files
from tillstar.ingest.loading import load_sheets
from tillstar.ingest.quarantine import load_with_quarantine
from tillstar.ingest.undo import undo_uploads
from tillstar.plans.recovery import import_after_repairs, undo_import
from tillstar.schema import LINES, PRODUCT_MERGES, PRODUCTS
from tillstar.sources.tables import read_sheets, open_working_copy

# The second line duplicates the first, and "p-3" is a later spelling variant of "P3".
EXISTING_LINES = [
    line(),
    line(
        source_file="copy.xlsx", ingested_at=instant("2025-07-01"), source_row_number=2
    ),
]
PRODUCT_CODES = ["P1", "p-3", "P3"]


def get_product_codes(warehouse):
    return set(
        collect_by_key(
            warehouse.snapshot().read(PRODUCTS), "product_code", "product_id"
        )
    )


def test_import_after_repairs_does_not_restore_purged_lines_or_merged_codes(
    spark, warehouse, tmp_path
):
    def make_workbook_upload(file_id, name, *codes):
        rows = [
            ["2025-06-03", code, "Ann", price, 1, price, None]
            for price, code in enumerate(codes, 1)
        ]
        return make_upload(file_id, name) | {
            "content": write_workbook(tmp_path / name, [HEADERS, *rows]).read_bytes()
        }

    workbooks = [
        make_workbook_upload(1, "copy.xlsx", "P1", "p-3", "p 3"),
        make_workbook_upload(2, "stored.xlsx", "P3"),
    ]
    data_dir = write_star_schema(
        tmp_path, EXISTING_LINES, products=PRODUCT_CODES, workbooks=workbooks
    )
    for outcome in ("inserted", "skipped"):
        assert sorted(
            collect_rows(
                import_after_repairs(spark, data_dir, warehouse_dir=warehouse.root)
            )
        ) == [
            (1, 2, "copy.xlsx", "purged", None, None),
            (1, 3, "copy.xlsx", outcome, "P3", 2),
            # Only exact matches of removed codes are remapped. A new variant is kept until the next merge.
            (1, 4, "copy.xlsx", outcome, "p 3" if outcome == "inserted" else "P3", 3),
            (2, 2, "stored.xlsx", "skipped", "P1", 10),
        ]
        assert "p-3" not in get_product_codes(warehouse)


def test_repairs_scan_lines_once_for_variants_and_once_for_file_names(
    spark, tmp_path, plans_run
):
    content = write_workbook(
        tmp_path / "a.xlsx", [HEADERS, ["2025-08-03", "P1", "Ann", 1, 1, 1, None]]
    ).read_bytes()
    workbooks = [make_upload(1, "stored.xlsx") | {"content": content}]
    data_dir = write_star_schema(
        tmp_path,
        [*EXISTING_LINES, line(product=2)],
        products=PRODUCT_CODES,
        workbooks=workbooks,
    )
    assert [row.outcome for row in import_after_repairs(spark, data_dir).collect()] == [
        "skipped"
    ]
    scan_schemas = re.findall(
        rf"FileScan .*/{LINES.name}[-.].* ReadSchema: struct<(.*)>",
        "\n".join(plans_run),
    )
    assert scan_schemas.count("product_id:bigint") == 1
    assert sum(schema.endswith("source_row_number:int") for schema in scan_schemas) == 1


def test_import_after_repairs_handles_duplicate_and_null_keys(
    spark, warehouse, tmp_path
):
    # Synthetic bad data: two lines with the same ID and source key, null keys, and a retained line with a purged line's key.
    invalid_lines = [
        *[line(product=2, price=3, line_id=7, source_row_number=3)] * 2,
        line(product=None, price=4, source_row_number=4),
        line(product=2, price=5, source_file=None),
        line(price=6, line_id=8, source_file="copy.xlsx", source_row_number=2),
    ]
    row = ["2025-06-03", "p-3", "Ann", 1, 1, 1, None]
    workbooks = [
        make_upload(row_count, name)
        | {
            "content": write_workbook(
                tmp_path / name, [HEADERS, *[row] * row_count]
            ).read_bytes()
        }
        for row_count, name in [(1, "copy.xlsx"), (4, "stored.xlsx")]
    ]
    data_dir = write_star_schema(
        tmp_path,
        [*EXISTING_LINES, *invalid_lines],
        products=[*PRODUCT_CODES, None, "p 1"],
        workbooks=workbooks,
    )
    assert sorted(
        collect_rows(
            import_after_repairs(spark, data_dir, warehouse_dir=warehouse.root)
        )
    ) == [
        (1, 2, "copy.xlsx", "purged", None, None),
        (4, 2, "stored.xlsx", "skipped", "P1", 10),
        (4, 3, "stored.xlsx", "skipped", "P3", 3),
        (4, 4, "stored.xlsx", "skipped", None, 4),
        (4, 5, "stored.xlsx", "inserted", "P3", 1),
    ]
    assert collect_by_key(
        warehouse.snapshot().read(PRODUCT_MERGES), "product_code", "moved_lines"
    ) == {"p-3": 3, "p 1": 0}


def test_merges_variants_in_warehouse_without_lines(spark, tmp_path):
    working_copy = open_working_copy(
        spark, write_star_schema(tmp_path, products=PRODUCT_CODES), tables=[PRODUCTS]
    )
    assert collect_rows(
        merge_variants(working_copy), "product_code", "moved_lines"
    ) == [("p-3", 0)]


def test_other_load_modes_preserve_repairs(spark, tmp_path):
    sheet_data = dict(
        uploads=[make_upload(1, "copy.xlsx")],
        rows=[make_sheet_row(1, 2), make_sheet_row(1, 3, product="p-3")],
    )
    data_dir = write_star_schema(
        tmp_path, EXISTING_LINES, products=PRODUCT_CODES, **sheet_data
    )
    repaired = open_working_copy(spark, data_dir)
    purge_cross_file_duplicates(repaired)
    merge_variants(repaired)
    for load in (merge_latest, replace_files, load_with_quarantine):
        working_copy = open_working_copy(spark, repaired.root)
        load(working_copy, read_sheets(spark, data_dir))
        lines = collect_by_key(
            working_copy.snapshot().read(LINES),
            "source_file",
            "source_row_number",
            "product_id",
        )
        assert (lines, get_product_codes(working_copy)) == (
            {"stored.xlsx": (2, 1), "copy.xlsx": (3, 3)},
            {"P1", "P3"},
        )


def test_undo_keeps_dimension_member_referenced_by_later_load(spark, tmp_path):
    rows = [
        make_sheet_row(1, 2, product="Shared"),
        make_sheet_row(1, 3, product="Wrong"),
        make_sheet_row(2, 2, product="Shared"),
    ]
    data_dir = write_star_schema(
        tmp_path,
        uploads=[make_upload(1, "a.xlsx"), make_upload(2, "b.xlsx")],
        rows=rows,
    )
    working_copy = open_working_copy(spark, data_dir)
    sheets = read_sheets(spark, data_dir)
    uploads_to_undo = sheets.uploads.filter("upload_id = 1")
    load_sheets(working_copy, sheets.picked(uploads_to_undo, "left_semi"))
    later_lines = collect_rows(
        load_sheets(working_copy, sheets.picked(uploads_to_undo, "left_anti")).lines
    )
    undo_uploads(working_copy, uploads_to_undo)
    assert (
        collect_rows(working_copy.snapshot().read(LINES)),
        get_product_codes(working_copy),
    ) == (later_lines, {"P1", "P2", "P3", "Shared"})


def test_undo_and_reload_are_idempotent(spark, warehouse, awkward_dir):
    def run_undo():
        items = collect_rows(
            undo_import(spark, awkward_dir, warehouse_dir=warehouse.root)
        )
        return sorted(items, key=str), warehouse.snapshot().version

    items, version = run_undo()
    assert {outcome for item_type, outcome, *_ in items if item_type == "line"} == {
        "kept",
        "removed",
        "added",
    }
    assert run_undo() == (items, version)
