"""Tests for report row order, parameters and output files. Metric values are checked in ``test_against_sql``."""

import csv
from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from tests.compare import assert_matches_sql
from tests.tables import HEADERS, collect_by_key, line, collect_rows, write_star_schema
from tillstar.ingest.loading import denormalize_lines
from tillstar.maintenance.setup import reset_star_schema
from tillstar.params import ParameterError
from tillstar.plans.folders import import_folder
from tillstar.quality.audits import check_integrity, find_row_gaps
from tillstar.quality.period import data_quality_report, data_quality_samples
from tillstar.reports.dashboard import dashboard_refresh
from tillstar.reports.export import export_lines_csv
from tillstar.reports.rankings import seller_ranking, shipping_breakdown, top_products
from tillstar.reports.sql import WEEKLY_REPORT_BUNDLE
from tillstar.reports.summaries import (
    daily_sales,
    period_summary,
    period_summary_null_on_empty,
    weekly_sales,
)
from tillstar.reports.weekly import (
    SHEET_LABELS,
    weekly_report_backfill,
    weekly_report_bundle,
    weekly_report_digest,
)
from tillstar.sources import workbook_reports
from tillstar.sources.files import without_wildcards
from tillstar.sources.outputs import publish_table
from tillstar.sources.tables import read_lines, read_star_schema, open_working_copy
from tillstar.sources.workbook_reports import read_workbook, write_workbook
from tillstar.sources.xlsx_decoding import sheet_rows

JUNE_WEEK_RANGE = {"start_date": "2025-06-02", "end_date": "2025-06-08"}
SALES_LINES = [
    line("2025-06-02 00:00", seller=2, price=10, units="2.5"),
    line(
        "2025-06-08 23:59:59", product=2, company=None, price=12, units=2, total="24.06"
    ),
    line("2025-06-09 00:00", seller=3, company=3, price=100),
]


@pytest.fixture
def sales(tmp_path):
    return write_star_schema(tmp_path, SALES_LINES)


@pytest.mark.parametrize(
    "job",
    [
        daily_sales,
        weekly_sales,
        seller_ranking,
        top_products,
        shipping_breakdown,
        data_quality_samples,
    ],
)
def test_report_is_sorted_by_first_column(spark, as_if_large, awkward_dir, job):
    first_column = [row[0] for row in collect_rows(job(spark, awkward_dir))]
    assert len(first_column) > 3 and first_column == sorted(first_column)


def test_period_bounds_are_inclusive(spark, sales):
    assert collect_rows(period_summary(spark, sales, **JUNE_WEEK_RANGE)) == [
        (date(2025, 6, 2), date(2025, 6, 8), Decimal("49.06"), Decimal("4.5"), 2)
    ]


def test_summary_distinguishes_zero_sum_from_empty_period(spark, tmp_path):
    data_dir = write_star_schema(
        tmp_path, [line("2025-06-02"), line("2025-06-02", units=-1)]
    )
    summaries = period_summary_null_on_empty(
        spark, data_dir, periods=[("2025-06-02",) * 2, ("2025-06-03",) * 2]
    )
    assert collect_rows(summaries, "revenue", "units", "line_count") == [
        (0, 0, 2),
        (None, None, 0),
    ]


def test_company_named_unknown_is_grouped_with_null_company(spark, sales):
    assert collect_rows(shipping_breakdown(spark, sales)) == [
        (1, "UNKNOWN", Decimal("124.06"), 2),
        (2, "Swift", 25, 1),
    ]


def test_digest_text(spark, sales):
    assert weekly_report_digest(spark, sales, **JUNE_WEEK_RANGE).first().msg.split(
        "\n"
    ) == [
        "Weekly Sales Report (2025-06-02 ~ 2025-06-08)",
        "- Total Revenue: $49.06",
        "- Total Units: 4",
        "- Line Items: 2",
        "- Top Seller: Bo  Revenue $25.00",
        "- Top Product: P1  Revenue $25.00 (Units 2)",
        "",
        "(Details attached: outputs/weekly_report_2025-06-02_to_2025-06-08)",
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_rerun_overwrites_weekly_report(spark, sales, empty_dir, tmp_path, file_format):
    options = JUNE_WEEK_RANGE | {
        "output_dir": str(tmp_path / "out [1]"),
        "file_format": file_format,
    }
    assert weekly_report_bundle(spark, sales, **options).count() == 7
    assert collect_rows(weekly_report_bundle(spark, empty_dir, **options)) == [
        ("Summary", 1, None, 0, 0, 0)
    ]

    report_dir = tmp_path / "out [1]" / "weekly_report_2025-06-02_to_2025-06-08"
    assert {table.name for table in report_dir.iterdir()} == set(SHEET_LABELS)
    summary = spark.read.load(
        without_wildcards(str(report_dir / "Summary")), file_format, header=True
    ).first()
    assert {
        "start_date": str(summary.start_date),
        "end_date": str(summary.end_date),
    } == JUNE_WEEK_RANGE


def test_workbook_round_trips_tables_and_enforces_row_limit(
    spark, tmp_path, monkeypatch
):
    names = ["<a&b>", " _x0041_\r\n\x01", "", None, "=1+1"]
    tables = {
        "Period": spark.createDataFrame(
            [(date(2026, 1, 19), Decimal("-0.10"))], "day date, total decimal(22,2)"
        ),
        "Names": spark.createDataFrame(
            list(enumerate(names, 1))[::-1], "position bigint, name string"
        ),
    }
    write_workbook(tables, str(tmp_path), "report")
    monkeypatch.setattr(workbook_reports, "SHEET_ROW_LIMIT", 4)
    with pytest.raises(ParameterError, match="at most 4 rows"):
        write_workbook(tables, str(tmp_path), "too long")

    assert [path.name for path in tmp_path.iterdir()] == ["report.xlsx"]
    rows = dict(sheet_rows((tmp_path / "report.xlsx").read_bytes(), sheet_index=1))
    assert (rows[1], rows[4], rows[5]) == (
        {0: "position", 1: "name"},
        {0: "3", 1: ""},
        {0: "4"},
    )
    for sheet, written_df in read_workbook(tables, str(tmp_path)).items():
        assert sorted(collect_rows(written_df)) == sorted(collect_rows(tables[sheet]))


def test_weekly_report_round_trips_through_xlsx(spark, data_dir):
    assert_matches_sql(
        weekly_report_bundle(spark, data_dir, file_format="xlsx"),
        data_dir,
        WEEKLY_REPORT_BUNDLE,
    )


def test_failed_publish_preserves_previous_output(spark, tmp_path):
    previous_df = publish_table(spark.range(2), str(tmp_path / "report"))
    with pytest.raises(Exception, match="broken"):
        publish_table(
            spark.range(1).selectExpr("bigint(raise_error('broken')) AS id"),
            str(tmp_path / "report"),
        )
    assert sorted(collect_rows(previous_df)) == [(0,), (1,)]


def test_single_week_backfill_preserves_other_weeks(spark, sales, tmp_path):
    output_dir = str(tmp_path / "outputs")
    weekly_report_backfill(spark, sales, output_dir=output_dir)
    corrected_dir = write_star_schema(
        tmp_path / "corrected",
        [line("2025-06-03", price=7), line("2025-06-10", price=8)],
    )
    weekly_report_backfill(
        spark, corrected_dir, week_of="2025-06-08", output_dir=output_dir
    )

    ranking_df = spark.read.parquet(f"{output_dir}/weekly_reports/Seller_Ranking")
    assert collect_by_key(ranking_df, "week_start_monday", "revenue") == {
        date(2025, 6, 2): 7,
        date(2025, 6, 9): 100,
    }


def test_dashboard_reads_snapshot_from_start_of_refresh(spark, sales):
    warehouse = open_working_copy(spark, sales)
    panels = dashboard_refresh(
        spark, warehouse.root, last_day="2025-06-08", top_count=1, tolerance=0
    )
    reset_star_schema(warehouse)
    assert collect_by_key(panels.filter("position = 1"), "panel", "label") == {
        "summary": "all",
        "sellers": "Bo",
        "products": "P1",
        "shipping": "Swift",
        "quality": "mismatched",
        "samples": "P2",
    }


@pytest.mark.parametrize(
    "tolerance, status, sample_ids", [("0.05", "warn", [2]), ("0.06", "ok", [])]
)
def test_quality_report_writes_samples(
    spark, sales, tmp_path, tolerance, status, sample_ids
):
    report = data_quality_report(
        spark, sales, **JUNE_WEEK_RANGE, tolerance=tolerance, output_dir=str(tmp_path)
    ).first()
    assert (
        report.status,
        report.missing_shipping_company_count,
        report.sample_line_ids,
    ) == (status, 1, sample_ids)
    assert report.mismatch_rule.endswith(f"> {tolerance}")

    samples_df = spark.read.parquet(
        str(tmp_path / "data_quality_2025-06-02_to_2025-06-08" / "Samples")
    )
    sample_rows = collect_rows(
        samples_df,
        "product_code",
        "seller_name",
        "shipping_company",
        "expected_total",
        "diff",
    )
    assert sample_rows == [("P2", "Ann", "UNKNOWN", 24, Decimal("0.06"))] * len(
        sample_ids
    )


def test_export_preserves_special_character_combinations(spark, tmp_path):
    special_chars = [
        "",
        "a",
        '"',
        ",",
        "\r",
        "\n",
        "\\",
        " ",
        "\0",
        "#",
        "\N{BYTE ORDER MARK}",
    ]
    names = sorted({"".join(chars) for chars in product(special_chars, repeat=3)})
    data_dir = write_star_schema(
        tmp_path,
        [line(product=product_id) for product_id in range(1, len(names) + 2)],
        products=names,
    )
    assert collect_by_key(
        export_lines_csv(spark, data_dir), "line_id", "product_code"
    ) == dict(enumerate([*names, None], 1))


def test_export_can_be_reimported(spark, warehouse, tmp_path):
    data_dir = write_star_schema(
        tmp_path,
        [*SALES_LINES, line("2025-07-01")],
        products=['12" lamp, red', "007\n2", "P3"],
    )
    exported_df = export_lines_csv(spark, data_dir, output_dir=str(tmp_path))

    with open(
        next((tmp_path / "sales_lines" / "sale_month=2025-07").glob("*.csv")),
        newline="",
    ) as file:
        assert list(csv.reader(file)) == [
            ["line_id", *HEADERS],
            [
                "4",
                "2025-07-01 00:00:00",
                '12" lamp, red',
                "Ann",
                "10.00",
                "1.00",
                "10.00",
                "Swift",
            ],
        ]
    imported_df = denormalize_lines(
        warehouse, import_folder(warehouse, str(tmp_path / "sales_lines"), "csv").lines
    )
    value_columns = exported_df.drop("line_id", "sale_month").columns
    assert sorted(collect_rows(imported_df, *value_columns)) == sorted(
        collect_rows(exported_df, *value_columns)
    )


def test_integrity_check_detects_violations_of_unenforced_constraints(spark, tmp_path):
    lines = [line(line_id=7, source_row_number=2)] * 3 + [
        line(sale_date=date(2025, 6, 3))
    ]
    star = read_star_schema(
        spark, write_star_schema(tmp_path, lines, products=["Ann", "  ", "\t"])
    )
    star_with_duplicate_seller = star._replace(
        sellers=star.sellers.union(star.sellers.filter("seller_id = 1"))
    )
    assert collect_by_key(
        check_integrity(star_with_duplicate_seller).filter("NOT passed"),
        "check_name",
        "violations",
    ) == {
        "duplicate_line_id": 2,
        "duplicate_source_key": 2,
        "wrong_sale_date": 1,
        "duplicate_dimension_id": 1,
        "duplicate_dimension_name": 1,
        "blank_dimension_name": 1,
    }


def test_finds_row_gaps_across_blocks_and_partitions(spark, as_if_large, tmp_path):
    row_numbers = [0, 3, 4, 6, 17, 19, 63, *range(64, 192), 193, 900, 2**31 - 1]
    lines = read_lines(
        spark,
        write_star_schema(
            tmp_path, [line(source_row_number=number) for number in row_numbers]
        ),
    )
    gaps = collect_rows(find_row_gaps(lines), "first_missing", "last_missing")
    assert sorted(gaps) == [
        (2, 2),
        (5, 5),
        (7, 16),
        (18, 18),
        (20, 62),
        (192, 192),
        (194, 899),
        (901, 2**31 - 2),
    ]
