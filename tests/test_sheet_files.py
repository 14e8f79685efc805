"""Tests for reading folders of CSV, XLSX, JSON and Parquet sheets. The corrupt files are synthetic."""

import csv
import gzip
import json
from datetime import datetime
from decimal import Decimal
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.tables import HEADER_LINE, HEADERS, instant, collect_by_key, collect_rows
from tests.workbooks import write_workbook
from tillstar.functions.cells import extract_file_name
from tillstar.ingest.batch import stage_sheets
from tillstar.plans.folders import READERS, import_folder
from tillstar.schema import SHEET_HEADERS
from tillstar.sources import csv_sheets, named_sheets
from tillstar.sources.inbox import Inbox
from tillstar.sources.tables import StarSchema

SALE_ROW = ["2026-01-19", "P1", "Ann", "2", "3", "6", "Swift"]
SALE_CSV_LINE = ",".join(SALE_ROW)


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box 100%"
    folder.mkdir()
    return folder


@pytest.fixture
def read(spark, scratch, inbox):
    return lambda file_format, path=inbox: READERS[file_format](
        spark, str(path), scratch
    )


def collect_sheet_rows(sheets):
    rows_df = sheets.rows.join(sheets.uploads, "upload_id").withColumn(
        "name", extract_file_name("source_path")
    )
    return sorted(
        collect_rows(rows_df, "name", "source_row_number", *SHEET_HEADERS.values()),
        key=lambda row: row[:2],
    )


def collect_verdicts(sheets, scratch):
    validated_df = stage_sheets(sheets, scratch).uploads
    return collect_by_key(
        validated_df.withColumn("verdict", F.concat_ws(": ", "verdict", "damage")),
        "source_file",
        "verdict",
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_rows_are_parsed_across_arbitrary_split_boundaries(
    read, inbox, configure, line_end
):
    rng = Random(5)
    cell_values = [
        "plain",
        "",
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "\n\n\n",
        "c\r\nd",
        "back\\",
        " é ",
        "long\n" * 150,
    ]
    records = [rng.choices(cell_values, [30, *[3] * 9, 1], k=7) for _ in range(120)]
    with open(inbox / "big.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [HEADERS, [], *records[:60], [], [], *records[60:]]
        )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "601",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )

    expected = [
        ("big.csv", row_number, *(text or None for text in cells))
        for row_number, cells in enumerate(records, 2)
    ]
    assert collect_sheet_rows(read("csv")) == expected


def test_csv_columns_are_mapped_by_each_files_header(read, inbox):
    (inbox / "deep").mkdir()
    (inbox / "deep" / "a 1+%.CSV").write_text(
        f"Note,{','.join(reversed(HEADERS))}\nx,{','.join(reversed(SALE_ROW))}"
    )
    (inbox / "b.csv").write_text(
        f"{HEADER_LINE},Units\n{SALE_CSV_LINE},99,surplus\n2026-01-20\n"
    )
    (inbox / "c.csv.gz").write_bytes(
        gzip.compress(f"{HEADER_LINE}\n{SALE_CSV_LINE}".encode())
    )
    (inbox / "notes.txt").write_text("no sheet")
    assert collect_sheet_rows(read("csv")) == [
        ("a 1+%.CSV", 2, *SALE_ROW),
        ("b.csv", 2, *SALE_ROW),
        ("b.csv", 3, "2026-01-20", *[None] * 6),
        ("c.csv.gz", 2, *SALE_ROW),
    ]


def test_malformed_csv_is_rejected_without_affecting_other_files(read, inbox, scratch):
    (inbox / "sound.csv").write_text(f"{HEADER_LINE}\n{SALE_CSV_LINE}\n")
    (inbox / "unclosed.csv").write_text(
        f'{HEADER_LINE}\n2026-01-19,"P1,Ann,2,3,6,Swift\n{SALE_CSV_LINE}\n'
    )
    (inbox / "stray.csv").write_text(
        f'{HEADER_LINE}\n2026-01-19,"P"1,Ann,2,3,6,Swift\n'
    )
    (inbox / "lower.csv").write_text(f"{HEADER_LINE.lower()}\n{SALE_CSV_LINE}\n")
    (inbox / "latin.csv").write_bytes(
        f"{HEADER_LINE}\n{SALE_CSV_LINE}\n".replace("Ann", "Zoë").encode("latin-1")
    )
    assert collect_verdicts(read("csv"), scratch) == {
        "sound.csv": "sound",
        "unclosed.csv": "damaged: unclosed quote",
        "stray.csv": "damaged: stray quote",
        "lower.csv": "bad_header",
        "latin.csv": "damaged: not UTF-8",
    }


def test_long_quoted_record_is_parsed_across_splits(read, inbox, configure):
    multiline_value = f"{SALE_CSV_LINE}\n" * 100
    (inbox / "a.csv").write_text(
        f'{HEADER_LINE}\n2026-01-19,"{multiline_value}",Ann,2,3,6,Swift\n{SALE_CSV_LINE}'
    )
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert collect_sheet_rows(read("csv")) == [
        ("a.csv", 2, SALE_ROW[0], multiline_value, *SALE_ROW[2:]),
        ("a.csv", 3, *SALE_ROW),
    ]


def test_malformed_record_lines_are_not_reassembled(
    read, inbox, configure, monkeypatch
):
    quoted_lines = f"{SALE_CSV_LINE}\n" * 100
    joined_line_counts = []
    original_join = csv_sheets._joined
    (inbox / "a.csv").write_text(f'{HEADER_LINE}\n2026-01-19,"P1\n{quoted_lines}')
    (inbox / "b.csv").write_text(
        f'{HEADER_LINE}\n2026-01-19,lamp 9"\n{quoted_lines}lamp 12",Ann,2,3,6,\n{SALE_CSV_LINE}'
    )
    monkeypatch.setattr(
        csv_sheets,
        "_joined",
        lambda lines, *key: joined_line_counts.append(lines.count())
        or original_join(lines, *key),
    )
    configure({"spark.sql.files.maxPartitionBytes": "1000"})
    assert collect_sheet_rows(read("csv")) == [
        ("a.csv", 2, *[None] * 7),
        ("b.csv", 2, *[None] * 7),
        ("b.csv", 3, *SALE_ROW),
    ]
    assert joined_line_counts == [0, 0]


def test_file_arriving_mid_read_is_deferred_to_next_read(
    read, inbox, scratch, monkeypatch
):
    original_numbered_records = csv_sheets.numbered_records

    def add_file_during_read(*args):
        (inbox / "late.csv").write_text(f"{HEADER_LINE}\n{SALE_CSV_LINE}")
        return original_numbered_records(*args)

    (inbox / "early.csv").write_text(f"{HEADER_LINE}\n{SALE_CSV_LINE}")
    (inbox / "just created.csv").touch()
    monkeypatch.setattr(csv_sheets, "numbered_records", add_file_during_read)
    assert collect_verdicts(read("csv"), scratch) == {
        "early.csv": "sound",
        "just created.csv": "bad_header",
    }


def test_single_file_can_be_read(read, inbox):
    for name in ("a.csv", "[a].csv"):
        (inbox / name).write_text(f"{HEADER_LINE}\n{SALE_CSV_LINE}")
    assert collect_sheet_rows(read("csv", inbox / "[a].csv")) == [
        ("[a].csv", 2, *SALE_ROW)
    ]


@pytest.mark.parametrize("file_format", READERS)
def test_empty_inbox_returns_no_sheets_and_missing_inbox_raises(
    read, inbox, file_format
):
    sheets = read(file_format)
    assert (sheets.uploads.count(), sheets.rows.count()) == (0, 0)
    with pytest.raises(FileNotFoundError):
        read(file_format, inbox / "absent")


def test_workbook_cells_are_read_as_strings(read, inbox):
    sale = [
        datetime(2026, 1, 19, 23, 59, 59),
        7,
        " A&n_x000D_n",
        2.675,
        3,
        "8.03",
        None,
    ]
    write_workbook(inbox / "a.xlsx", [HEADERS, sale, [None], [None]])
    write_workbook(
        inbox / "b.xlsx",
        [[None, *reversed(HEADERS)], [None, *reversed(sale)]],
        from_1904=True,
    )
    expected_cells = (
        "2026-01-19 23:59:59",
        "7",
        " A&n\rn",
        "2.6749999999999998",
        "3",
        "8.03",
        None,
    )
    assert collect_sheet_rows(read("xlsx")) == [
        ("a.xlsx", 2, *expected_cells),
        ("b.xlsx", 2, *expected_cells),
    ]


def test_corrupt_workbook_is_rejected_without_affecting_other_files(
    read, inbox, scratch
):
    write_workbook(inbox / "sound.xlsx", [HEADERS, SALE_ROW])
    write_workbook(inbox / "gap.xlsx", [HEADERS, SALE_ROW, [None], SALE_ROW])
    (inbox / "cut.xlsx").write_bytes((inbox / "sound.xlsx").read_bytes()[:300])
    (inbox / "~$sound.xlsx").write_text("lock")
    (inbox / "empty.xlsx").touch()
    assert collect_verdicts(read("xlsx"), scratch) == {
        "sound.xlsx": "sound",
        "gap.xlsx": "bad_time",
        "cut.xlsx": "damaged: File is not a zip file",
        "~$sound.xlsx": "damaged: File is not a zip file",
        "empty.xlsx": "damaged: the file is empty",
    }


def test_error_cells_are_null_and_skipped_row_numbers_yield_no_rows(warehouse, inbox):
    product_error_row = [SALE_ROW[0], ValueError("#REF!"), "Bo", *SALE_ROW[3:]]
    total_error_row = [SALE_ROW[0], "P2", *SALE_ROW[2:5], ValueError("#DIV/0!"), "Slow"]
    write_workbook(
        inbox / "a.xlsx",
        [
            HEADERS,
            SALE_ROW,
            None,
            SALE_ROW,
            product_error_row,
            total_error_row,
            ["", ""],
        ],
    )
    write_workbook(inbox / "b.xlsx", [HEADERS, SALE_ROW, [ValueError("#N/A")]])
    report = import_folder(warehouse, str(inbox), "xlsx")
    outcomes = collect_by_key(report.log, "source_file", "status", "dropped")
    assert outcomes == {"a.xlsx": ("imported", 2), "b.xlsx": ("bad_time", 0)}
    assert sorted(collect_rows(report.lines, "source_row_number")) == [(2,), (4,)]
    assert sorted(
        collect_rows(StarSchema.of(warehouse.snapshot()).members(), "name")
    ) == [("Ann",), ("P1",), ("Swift",)]


def test_all_formats_are_loaded_or_logged_regardless_of_file_name(warehouse, inbox):
    (inbox / "_held back").mkdir()
    sale = dict(zip(HEADERS, SALE_ROW))
    names = ["_jan", ".feb", "~mar", "_held back/apr", "may"]
    for name in names:
        write_workbook(inbox / f"{name}.xlsx", [HEADERS, SALE_ROW])
        (inbox / f"{name}.csv").write_text(f"{HEADER_LINE}\n{SALE_CSV_LINE}")
        (inbox / f"{name}.jsonl").write_text(json.dumps(sale))
        pq.write_table(pa.Table.from_pylist([sale]), inbox / f"{name}.parquet")
    suffixes = ["xlsx", "csv", "jsonl", "parquet"]
    parquet_bytes = (inbox / "may.parquet").read_bytes()
    for suffix in suffixes:
        (inbox / f"empty.{suffix}").touch()
    (inbox / "cut.parquet").write_bytes(parquet_bytes[:100])
    (inbox / "garbled.parquet").write_bytes(
        parquet_bytes[:4] + bytes(60) + parquet_bytes[64:]
    )

    report = import_folder(warehouse, str(inbox), ",".join(READERS))
    assert collect_by_key(report.log, "source_file", "status", "inserted") == {
        **{
            f"{name.rpartition('/')[2]}.{suffix}": ("imported", 1)
            for name in names
            for suffix in suffixes
        },
        **dict.fromkeys(["empty.csv", "empty.jsonl"], ("bad_header", 0)),
        **dict.fromkeys(
            ["empty.xlsx", "empty.parquet", "cut.parquet", "garbled.parquet"],
            ("damaged", 0),
        ),
    }


def test_json_fields_are_mapped_by_name(read, inbox, scratch):
    sale = dict(zip(HEADERS, SALE_ROW))
    sale_without_company = {name: sale[name] for name in reversed(HEADERS[:-1])} | {
        "Units": 3
    }
    (inbox / "a.jsonl").write_text(
        f"{json.dumps(sale)}\n\n{json.dumps(sale_without_company)}\n"
    )
    (inbox / "b.jsonl").write_text(json.dumps(sale_without_company))
    (inbox / "c.jsonl").write_text(f'{json.dumps(sale)}\n{{"Time": ')
    sheets = read("json")
    assert collect_sheet_rows(sheets)[:2] == [
        ("a.jsonl", 2, *SALE_ROW),
        ("a.jsonl", 3, *SALE_ROW[:-1], None),
    ]
    assert collect_verdicts(sheets, scratch) == {
        "a.jsonl": "sound",
        "b.jsonl": "bad_header",
        "c.jsonl": "damaged: a line is no JSON object",
    }


def test_parquet_row_numbers_are_preserved_across_row_groups(
    read, inbox, scratch, configure
):
    timestamp = instant("2026-01-19 23:30")
    rows = [
        [timestamp, "P1", "Ann", Decimal("2.50"), units, 5.0, "Swift"]
        for units in range(2, 30)
    ]
    table = pa.Table.from_pylist([dict(zip(HEADERS, row)) for row in rows])
    pq.write_table(table, inbox / "a.parquet", row_group_size=5)
    pq.write_table(table.drop_columns("Seller"), inbox / "b.parquet")
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    sheets = read("parquet")
    assert collect_sheet_rows(sheets) == [
        (
            "a.parquet",
            units,
            "2026-01-19 23:30:00",
            "P1",
            "Ann",
            "2.50",
            str(units),
            "5.0",
            "Swift",
        )
        for units in range(2, 30)
    ]
    assert collect_verdicts(sheets, scratch) == {
        "a.parquet": "sound",
        "b.parquet": "bad_header",
    }


@pytest.mark.parametrize("piece_bytes", [1, 333])
def test_json_files_are_read_in_chunks_without_inbox_scan(
    read, inbox, monkeypatch, piece_bytes
):
    sales = [[SALE_ROW[0], "é" * n, *SALE_ROW[2:]] for n in range(1, 12)]
    text = "\r\n\n".join(
        json.dumps(dict(zip(HEADERS, sale)), ensure_ascii=False) for sale in sales
    )
    (inbox / "a.jsonl").write_bytes(text.encode("utf-8-sig"))
    (inbox / "b.jsonl.gz").write_bytes(gzip.compress(text.encode()))
    monkeypatch.setattr(Inbox, "scan", None)
    monkeypatch.setattr(named_sheets, "JSON_PIECE_BYTES", piece_bytes)
    expected = [
        (name, row_number, *sale)
        for name in ("a.jsonl", "b.jsonl.gz")
        for row_number, sale in enumerate(sales, 2)
    ]
    assert collect_sheet_rows(read("json")) == expected


def test_parquet_files_are_read_with_per_file_schema_without_inbox_scan(
    read, inbox, monkeypatch
):
    timestamp = "2026-01-19 23:30:00"
    time_columns = [
        pa.array([value])
        for value in (
            instant(timestamp),
            datetime.fromisoformat(timestamp),
            timestamp.encode(),
            timestamp,
        )
    ]
    for n, time_column in enumerate(
        [*time_columns, time_columns[-1].dictionary_encode()]
    ):
        table = pa.table(
            [time_column, *([cell] for cell in SALE_ROW[1:-1]), [None]], HEADERS
        )
        pq.write_table(
            table, inbox / f"{n}.parquet", use_deprecated_int96_timestamps=n == 0
        )
    monkeypatch.setattr(Inbox, "scan", None)
    assert collect_sheet_rows(read("parquet")) == [
        (f"{n}.parquet", 2, timestamp, *SALE_ROW[1:-1], None) for n in range(5)
    ]
