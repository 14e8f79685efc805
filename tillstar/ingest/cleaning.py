"""Parsing of raw sheet rows into typed values, with row-level and upload-level validation.

A row's ``row_condition`` is the first of these that matches:

``bad_time``    the timestamp is missing or invalid
``incomplete``  the product, seller, price, units or total is missing
``bad_number``  the price, units or total is not numeric
``overflow``    an amount does not fit ``decimal(12,2)``
``violation``   after rounding, the price or total is negative or the units are not positive
``good``        none of the above

Incomplete rows are simply dropped. The other faults are *fatal*: an upload is valid (``sound``) only
if it is not damaged, has all required headers and has no row with a fatal condition.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions import cells
from tillstar.functions.bitmaps import bitmap_agg, bitmap_block
from tillstar.functions.conditions import with_pushdown_barrier, first_matching_label
from tillstar.functions.dates import to_instant
from tillstar.operators.joins import skew_safe_join, with_shuffle_hint
from tillstar.params import ParameterError
from tillstar.schema import SHEET_HEADERS, SHEET_ROWS

CONDITION_GOOD = "good"
CONDITION_INCOMPLETE = "incomplete"
FATAL_CONDITIONS = ("bad_time", "bad_number", "overflow", "violation")
VERDICT_SOUND = "sound"
VERDICT_DAMAGED = "damaged"
VERDICT_BAD_HEADER = "bad_header"
VERDICT_NO_UPLOAD = "no_upload"

# Map the raw name and amount columns to their cleaned column names.
NAME_COLUMN_MAP = {
    "product": "product_code",
    "seller": "seller_name",
    "shipping_company": "company_name",
}
AMOUNT_COLUMN_MAP = {
    "unit_price": "unit_price",
    "units": "units",
    "total_price": "line_total",
}
VALUE_COLUMNS = ["sale_time", *NAME_COLUMN_MAP.values(), *AMOUNT_COLUMN_MAP.values()]

# For each required field, a SQL predicate that is true when the value is missing.
MISSING_VALUE_PREDICATES = {
    "Product": "product_code IS NULL",
    "Seller": "seller_name IS NULL",
    "Unit Price": "unit_price_stripped IS NULL",
    "Units": "units_stripped IS NULL",
    "Total Price": "total_price_stripped IS NULL",
}
# For each amount cell, a SQL predicate that is true when the value is out of range.
VIOLATION_PREDICATES = {
    "unit_price": "unit_price < 0",
    "units": "units <= 0",
    "total_price": "line_total < 0",
}

PRICE_WARNING_TOLERANCE = 0.05
TIME_PARSING_MODES = ("strict", "loose")


def clean_rows(
    df: DataFrame, zone: str = "UTC", time_forms: str = "strict"
) -> DataFrame:
    """Clean each raw row independently, interpreting timestamps as wall-clock time in ``zone``.

    ``time_forms`` is ``strict``, or ``loose`` to also accept ``1/5/2026 9:05``, fractional seconds and offsets.

    The result contains the row key, the cleaned ``VALUE_COLUMNS``, ``row_condition`` and ``price_warning``.
    Intermediate columns are included for debugging: the raw ``cells``, the ``wall_clock`` time,
    ``<cell>_stripped`` for each cell, ``<cell>_number`` for each amount, and the floating-point
    ``calc`` and ``total``. Select only the columns you need; Spark prunes the rest.
    """
    if time_forms not in TIME_PARSING_MODES:
        raise ParameterError(
            f"time forms must be {' or '.join(TIME_PARSING_MODES)}, got {time_forms!r}"
        )
    raw_df = df.select(*SHEET_ROWS.columns)
    cleaned_df = reduce(
        lambda acc, step: acc.withColumns(step),
        _build_cleaning_steps(zone, time_forms == "loose"),
        raw_df,
    )
    return cleaned_df.drop(
        *(cell for cell in SHEET_HEADERS.values() if cell not in VALUE_COLUMNS)
    )


@cache
def _build_cleaning_steps(zone: str, loose: bool) -> tuple[dict[str, Column], ...]:
    """Return the columns each step adds. Cached because they are slow to build and every micro-batch needs them."""
    stripped_cols = {
        "cells": F.struct(*SHEET_HEADERS.values()),
        **{
            f"{cell}_stripped": cells.cell_text(F.col(cell))
            for cell in SHEET_HEADERS.values()
        },
    }
    time_text = F.col("time_text_stripped")
    wall_clock = F.col("wall_clock")
    parsed_cols = {
        "wall_clock": cells.parse_timestamp_ntz(
            cells.normalize_loose_time(time_text) if loose else time_text
        ),
        **{
            name: cells.parse_name(F.col(f"{cell}_stripped"))
            for cell, name in NAME_COLUMN_MAP.items()
        },
        **{
            f"{cell}_number": cells.validate_number_text(F.col(f"{cell}_stripped"))
            for cell in AMOUNT_COLUMN_MAP
        },
    }
    typed_cols = {
        "sale_time": (
            cells.parse_loose_instant(time_text, wall_clock, zone)
            if loose
            else to_instant(wall_clock, zone)
        ),
        **{
            amount: cells.parse_amount(F.col(f"{cell}_number"))
            for cell, amount in AMOUNT_COLUMN_MAP.items()
        },
        "calc": F.expr("double(unit_price_number) * double(units_number)"),
        "total": F.expr("double(total_price_number)"),
    }
    validation_cols = {
        "row_condition": with_pushdown_barrier(_classify_row()),
        "price_warning": F.expr("abs(calc - total)") > PRICE_WARNING_TOLERANCE,
    }
    return stripped_cols, parsed_cols, typed_cols, validation_cols


def _classify_row() -> Column:
    rules = {
        "bad_time": ["wall_clock IS NULL"],
        CONDITION_INCOMPLETE: MISSING_VALUE_PREDICATES.values(),
        "bad_number": [f"{cell}_number IS NULL" for cell in AMOUNT_COLUMN_MAP],
        "overflow": [f"{amount} IS NULL" for amount in AMOUNT_COLUMN_MAP.values()],
        "violation": VIOLATION_PREDICATES.values(),
    }
    return first_matching_label(
        {name: F.expr(" OR ".join(predicates)) for name, predicates in rules.items()},
        CONDITION_GOOD,
    )


def has_condition(*conditions: str) -> Column:
    return F.col("row_condition").isin(*conditions)


def count_rows_per_block(
    cleaned_df: DataFrame, counts: dict[str, Column], first_rows: dict[str, Column]
) -> DataFrame:
    """Compute distinct row counts and minimum row numbers per upload and ``block`` of 64 row numbers.

    ``counts`` and ``first_rows`` both map an output column to a row predicate. Counting uses bitmaps,
    so duplicates count once without shuffling individual rows.
    """
    row_number_col = "source_row_number"
    return cleaned_df.groupBy("upload_id", bitmap_block(row_number_col)).agg(
        *(
            F.bit_count(bitmap_agg(row_number_col, predicate)).alias(name)
            for name, predicate in counts.items()
        ),
        *(
            F.min(F.when(predicate, F.col(row_number_col))).alias(name)
            for name, predicate in first_rows.items()
        ),
    )


def check_headers(uploads_df: DataFrame) -> DataFrame:
    """Add ``source_file``, ``missing_columns`` and ``header_ok`` to each upload."""
    missing_columns = cells.find_missing_headers("header_cells")
    return uploads_df.withColumns(
        {
            "source_file": cells.extract_file_name("source_path"),
            "missing_columns": missing_columns,
            "header_ok": F.size(missing_columns) == 0,
        }
    )


def validate_uploads(uploads_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Add a ``verdict`` and distinct row counts to each upload.

    The verdict is the first match of ``damaged``, ``bad_header`` and the fatal row conditions, otherwise ``sound``.
    """
    counts = {
        "row_count": F.lit(True),
        "dropped": has_condition(CONDITION_INCOMPLETE),
        "good_rows": has_condition(CONDITION_GOOD),
        "warned": has_condition(CONDITION_GOOD) & F.col("price_warning"),
    }
    block_stats_df = count_rows_per_block(
        cleaned_df, counts, {fault: has_condition(fault) for fault in FATAL_CONDITIONS}
    )
    upload_stats_df = block_stats_df.groupBy("upload_id").agg(
        *(F.sum(name).alias(name) for name in counts),
        *(F.min(fault).alias(fault) for fault in FATAL_CONDITIONS),
    )
    rejection_rules = {
        VERDICT_DAMAGED: F.isnotnull("damage"),
        VERDICT_BAD_HEADER: F.expr("NOT header_ok"),
    }
    rejection_rules |= {fault: F.isnotnull(fault) for fault in FATAL_CONDITIONS}
    return (
        check_headers(uploads_df)
        .join(with_shuffle_hint(upload_stats_df), "upload_id", "left")
        .fillna(0, list(counts))
        .withColumns(
            {
                "verdict": first_matching_label(rejection_rules, VERDICT_SOUND),
                "first_faulty_row": F.least(*FATAL_CONDITIONS),
            }
        )
        .drop(*FATAL_CONDITIONS)
    )


def sound_uploads(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(f"verdict = '{VERDICT_SOUND}'").select(
        "upload_id", "source_path", "source_file", "received_at"
    )


def accepted_rows(cleaned_df: DataFrame, valid_uploads_df: DataFrame) -> DataFrame:
    """Return the good rows of valid uploads, joined with each upload's path, file name and arrival time."""
    return skew_safe_join(
        cleaned_df.filter(has_condition(CONDITION_GOOD)), valid_uploads_df, "upload_id"
    )
