"""End-to-end CLI tests, from importing a directory of workbooks to running reports."""

import re
from pathlib import Path

import pytest

from tests.tables import HEADER_LINE, HEADERS
from tests.workbooks import write_workbook
from tillstar.cli import find_jobs, main

SALE_ROW = ["2026-01-20 09:30", "P1", "Ann", 2.5, 4, 10, "Swift"]


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command and returns its exit code and captured output."""

    def run_command(*args):
        try:
            main([str(arg) for arg in args])
        except SystemExit as exc:
            return exc.code, "".join(capsys.readouterr())
        return 0, capsys.readouterr().out

    return run_command


def test_import_report_compact_and_reset_end_to_end(run, tmp_path):
    warehouse_dir = tmp_path / "star"
    inbox = tmp_path / "inbox"
    write_workbook(inbox / "sound.xlsx", [HEADERS, SALE_ROW, SALE_ROW])
    write_workbook(inbox / "short.xlsx", [HEADERS[1:], SALE_ROW[1:]])
    write_workbook(inbox / "vague.xlsx", [HEADERS, ["last Tuesday", *SALE_ROW[1:]]])

    exit_code, output = run("import", warehouse_dir, inbox)
    assert exit_code == 1 and "short.xlsx" in output.partition("Refused files")[2]
    assert "last Tuesday" in output.partition("Unreadable times")[2]
    assert (
        "\n- Top Seller: Ann  Revenue $20.00\n"
        in run("weekly_report_digest", warehouse_dir)[1]
    )

    run(
        "top_products",
        warehouse_dir,
        "--end-date",
        "2026-01-31",
        "--save",
        tmp_path / "top",
        "--save-format",
        "csv",
    )
    (csv_path,) = (tmp_path / "top").glob("*.csv")
    assert (
        csv_path.read_text() == "position,product_code,revenue,units\n1,P1,20.00,8.00\n"
    )

    query = "SELECT concat('days: ', count(*)) FROM vw_daily_sales"
    assert (
        run("compact", warehouse_dir, "--target-mib", 1)[0] == 0
        and "days: 1" in run("sql", warehouse_dir, query)[1]
    )
    run("reset", warehouse_dir)
    assert "days: 0" in run("sql", warehouse_dir, query)[1]


def test_watched_file_can_be_undone_and_replaced(run, tmp_path):
    warehouse_dir = tmp_path / "star"
    write_workbook(tmp_path / "inbox" / "sales.xlsx", [HEADERS, SALE_ROW])
    corrected_path = write_workbook(
        tmp_path / "sales.xlsx", [HEADERS, ["1/5/2026 9:05", *SALE_ROW[1:]]]
    )
    run("watch", warehouse_dir, tmp_path / "inbox")
    upload_id = re.search(
        r"-?\d+", run("sql", warehouse_dir, "SELECT upload_id FROM import_log")[1]
    )[0]
    assert (
        "log_entry"
        in run(
            "undo",
            warehouse_dir,
            upload_id,
            "--replace-with",
            corrected_path,
            "--time-forms",
            "loose",
        )[1]
    )
    run("watch", warehouse_dir, tmp_path / "inbox")
    assert re.findall(r"2026-\d\d-\d\d", run("daily_sales", warehouse_dir)[1]) == [
        "2026-01-05"
    ]


def test_quarantine_mode_prints_row_outcomes(run, tmp_path):
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_text(
        f"{HEADER_LINE}\n2026-01-20,P1,Ann,1,1,1,\nnever,P1,Ann,1,1,1,\n"
    )
    exit_code, output = run(
        "import", tmp_path / "star", csv_path, "--format", "csv", "--mode", "quarantine"
    )
    assert exit_code == 0 and "inserted" in output and "bad_time" in output


def test_staged_sheets_can_be_validated_then_loaded_in_place(run, tmp_path):
    warehouse_dir = tmp_path / "star"
    workbook_path = tmp_path / "sheet.xlsx"
    write_workbook(
        workbook_path, [HEADERS, SALE_ROW, [*SALE_ROW[:2], None, *SALE_ROW[3:]]]
    )
    run("receive", warehouse_dir, workbook_path)
    assert (
        "[Seller]" in run("dropped_rows", warehouse_dir)[1]
        and "2026-01-20" not in run("daily_sales", warehouse_dir)[1]
    )
    run("import_sheets", warehouse_dir, "--warehouse-dir", warehouse_dir)
    assert "2026-01-20" in run("daily_sales", warehouse_dir)[1]


def test_missing_input_is_reported_before_anything_is_written(run, tmp_path):
    for command in (
        ["import", tmp_path / "star"],
        ["watch", tmp_path / "star"],
        ["daily_sales"],
        ["reset"],
    ):
        exit_code, output = run(*command, tmp_path / "absent")
        assert exit_code == 2 and "absent" in output
    assert not list(tmp_path.iterdir())


def test_invalid_parameter_prints_concise_error(run, empty_dir):
    assert run("top_products", empty_dir, "--limit", 51) == (
        2,
        "tillstar: limit must be a whole number from 1 to 50, got 51\n",
    )


def test_every_job_has_docs_entry_and_help_text(run):
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for name, job in find_jobs().items():
        assert f"| `{name}` |" in job_docs
        exit_code, output = run(name, "--help")
        assert exit_code == 0 and job.__doc__.split()[0] in output
