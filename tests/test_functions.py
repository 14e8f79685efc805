"""Tests for cell parsing, date, sum and data quality functions on literal values. Malformed cells are synthetic."""

from datetime import date
from decimal import Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.tables import instant, collect_rows, to_money, make_sheet_row
from tillstar.functions import cells, dates, faults
from tillstar.functions.measures import sum_amount
from tillstar.ingest.cleaning import clean_rows
from tillstar.params import ParameterError
from tillstar.schema import SHEET_ROWS


def assert_column_outputs(spark, column_fn, expected):
    """Assert that a column function maps each input string in ``expected`` to its expected value."""
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(
            collect_rows(
                input_df.select("text", column_fn(F.col("text")).alias("result"))
            )
        )
        == expected
    )


def test_cell_text_strips_only_whitespace(spark):
    characters = [chr(code) for code in [*range(0x3100), 0xFEFF, 0x1F600]]
    texts = [
        text for char in characters for text in (f"{char}x", f"x{char}", f"x{char}x")
    ]
    assert_column_outputs(
        spark, cells.cell_text, {text: text.strip() for text in texts}
    )


def test_na_marker_is_null_only_when_not_padded(spark):
    expected = {
        None: None,
        "": None,
        " \t": None,
        "NA": None,
        "#N/A N/A": None,
        " NA ": "NA",
        "na": "na",
        "~~": "~~",
    }
    assert_column_outputs(
        spark, lambda text: cells.parse_name(cells.cell_text(text)), expected
    )


def test_parses_supported_timestamp_formats(spark):
    valid = {
        "2024-02-29": "2024-02-29 00:00:00",
        "2026/01/20 23:59": "2026-01-20 23:59:00",
        "01/02/2026T08:00:59": "2026-01-02 08:00:59",
        "1900-01-01": "1900-01-01 00:00:00",
    }
    invalid = [
        "2025-02-29",
        "2200-01-01",
        "2026-1-19",
        "2026-01-19 24:00",
        "2026-01-19T10:00Z",
        "13/01/2026",
        "2026",
    ]
    assert_column_outputs(
        spark,
        lambda text: cells.parse_timestamp_ntz(text).cast("string"),
        valid | dict.fromkeys(invalid),
    )


def test_loose_timestamp_parsing_is_opt_in(spark):
    valid = {
        "2026-01-19 10:00": "2026-01-19 01:00",
        "1/5/2026 9:05": "2026-01-05 00:05",
        "2026-1-9": "2026-01-08 15:00",
        "2026/12/1T23:59:59.5": "2026-12-01 14:59:59.5",
        "2026-01-19T10:00Z": "2026-01-19 10:00",
        "1969-12-31 20:00:00.000001-03:30": "1969-12-31 23:30:00.000001",
        "2026-01-19 10:00+14:00": "2026-01-18 20:00",
    }
    invalid_suffixes = [
        "Z",
        " 10:00+14:01",
        " 10:00+99:00",
        " 10:5",
        " 24:00",
        " 10:00.5",
        " 10:00:00.1234567",
        " 10:00 Z",
    ]
    texts = [
        *valid,
        "2/30/2026",
        "1/5/26",
        *(f"2026-01-19{suffix}" for suffix in invalid_suffixes),
    ]
    raw_df = spark.createDataFrame(
        [make_sheet_row(1, n, time_text=text) for n, text in enumerate(texts)],
        SHEET_ROWS.ddl,
    )

    def parse_sale_times(parse_mode):
        cleaned_df = clean_rows(raw_df, "Asia/Tokyo", parse_mode).dropna(
            subset="sale_time"
        )
        return dict(collect_rows(cleaned_df, "cells.time_text", "sale_time"))

    assert parse_sale_times("loose") == {
        text: instant(time) for text, time in valid.items()
    }
    assert list(parse_sale_times("strict")) == texts[:1]


def test_amounts_round_exactly(spark):
    valid = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        ".5": "0.5",
        "2.": "2",
        "+1.2E+2": "120",
        "0e99": "0",
        "-0.004": "0",
    }
    invalid = [
        "9999999999.995",
        "1e12",
        "1d",
        "1,000",
        "Infinity",
        "1e100",
        ".",
        "0x10",
    ]
    expected = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys(invalid)
    assert_column_outputs(
        spark,
        lambda text: cells.parse_amount(cells.validate_number_text(text)),
        expected,
    )


def test_amounts_of_any_length_match_decimal_arithmetic(spark):
    rng = Random(9)

    def random_digits():
        return "".join(
            rng.choices("0000599991234", k=rng.choice([1, 2, 3, 10, 11, 45]))
        )

    texts = [
        f"{rng.choice('+-')}{random_digits()}.{random_digits()}e{rng.randint(-50, 20)}"
        for _ in range(5_000)
    ]
    with localcontext(prec=200):
        expected = {
            text: to_money(text) if abs(to_money(text)) < 10**10 else None
            for text in texts
        }
    assert_column_outputs(
        spark,
        lambda text: cells.parse_amount(cells.validate_number_text(text)),
        expected,
    )


def test_row_condition_uses_first_matching_rule(spark):
    cases = [
        ("bad_time", {"time_text": None, "product": None}),
        ("incomplete", {"seller": "  ", "units": "many"}),
        ("bad_number", {"units": " ", "unit_price": "1e12"}),
        ("overflow", {"unit_price": "1e10", "units": "0"}),
        ("violation", {"units": "0.004"}),
        (
            "good",
            {"unit_price": "-0.004", "shipping_company": None, "total_price": "99"},
        ),
    ]
    rows = [
        make_sheet_row(1, row_number, **overrides)
        for row_number, (_, overrides) in enumerate(cases)
    ]
    cleaned_df = clean_rows(spark.createDataFrame(rows, SHEET_ROWS.ddl))
    assert collect_rows(cleaned_df, "row_condition") == [
        (condition,) for condition, _ in cases
    ]


def test_converts_local_times_around_dst_transitions(spark):
    expected = {
        "2025-03-09 02:30": instant("2025-03-09 07:30"),
        "2025-11-02 01:30": instant("2025-11-02 05:30"),
        "2026-01-18 20:30": instant("2026-01-19 01:30"),
    }
    assert_column_outputs(
        spark,
        lambda text: dates.to_instant(text.cast("timestamp_ntz"), "America/New_York"),
        expected,
    )


def test_rejects_unknown_time_zone(spark):
    with pytest.raises(ParameterError):
        dates.to_instant(F.col("wall_clock"), "Mars/Olympus")


def test_utc_date_rolls_over_at_utc_midnight(spark):
    days = ["1900-01-01", "1969-12-31", "1970-01-01", "2199-12-31"]
    expected = {
        f"{day} {time}Z": date.fromisoformat(day)
        for day in days
        for time in ("00:00:00", "23:59:59.999999")
    }
    assert_column_outputs(
        spark, lambda text: dates.to_utc_date(text.cast("timestamp")), expected
    )


def test_sum_amount_is_exact_beyond_bigint_range(spark):
    row_count = 10_000_000
    amount_expr = "CAST(IF(id = 0, -0.01, 9999999999.99) AS decimal(12,2)) AS amount"
    total_df = (
        spark.range(row_count)
        .selectExpr(amount_expr)
        .agg(sum_amount("amount").alias("total"))
    )
    assert collect_rows(total_df) == [
        (Decimal("9999999999.99") * (row_count - 1) - Decimal("0.01"),)
    ]


@pytest.mark.parametrize(
    "tolerance, flagged",
    [(0, 4), ("0.049999", 4), ("0.05", 2), ("0.059", 2), ("1e40", 0)],
)
def test_flags_mismatch_only_above_tolerance(spark, tolerance, flagged):
    # 0.25 times 4.5 is 1.125, which rounds to 1.13.
    lines = [
        (to_money(0.25), to_money(4.5), to_money(total))
        for total in (1.13, 1.18, 1.08, 1.19, 1.07)
    ]
    df = spark.createDataFrame(
        lines, "unit_price decimal(12,2), units decimal(12,2), line_total decimal(12,2)"
    )
    assert df.filter(faults.mismatched(tolerance)).count() == flagged
