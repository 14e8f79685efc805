"""Parse spreadsheet cell text into nulls, names, timestamps and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.functions.dates import to_instant
from tillstar.schema import AMOUNT_TYPE, SHEET_HEADERS

# Unicode White_Space and the separators U+001C to U+001F, in code point order.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Null markers written by spreadsheet tools. They only match without surrounding whitespace.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

YEAR_PATTERN = r"(?:19|20|21)\d\d"
_DATE_PATTERN = (
    rf"{YEAR_PATTERN}-\d\d-\d\d|{YEAR_PATTERN}/\d\d/\d\d|\d\d/\d\d/{YEAR_PATTERN}"
)
_TIME_PATTERN = (
    rf"\A(?:{_DATE_PATTERN})(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?\z"
)
_LOOSE_DATE_PATTERN = (
    rf"{YEAR_PATTERN}-\d\d?-\d\d?|{YEAR_PATTERN}/\d\d?/\d\d?|\d\d?/\d\d?/{YEAR_PATTERN}"
)
_OFFSET_PATTERN = r"Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00)"
_LOOSE_TIME_OF_DAY_PATTERN = (
    rf"[ T]\d\d?:\d\d(?::\d\d(?:\.\d{{1,6}})?)?(?:{_OFFSET_PATTERN})?"
)
_NUMBER_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d\d?)?\z"


def cell_text(cell: Column) -> Column:
    """Trim leading and trailing whitespace from a cell, or return null if it is missing."""
    # Trimming with a custom character set is slow, so skip it when both ends are visible ASCII.
    last_byte = F.substring(cell.cast("binary"), -1, 1)
    is_trimmed = cell.between("!", "~") & last_byte.between(b"!", b"~")
    return (
        F.when(cell.isin(*MISSING_MARKERS), None)
        .when(is_trimmed, cell)
        .otherwise(F.btrim(cell, F.lit(WHITESPACE)))
    )


def parse_name(text: Column) -> Column:
    """Return the name, or null if trimming left it empty."""
    return F.nullif(text, F.lit(""))


def parse_timestamp_ntz(text: Column) -> Column:
    """Parse text as a timestamp without time zone, or return null if it is invalid or outside 1900 to 2199.

    Dates are ``yyyy-MM-dd``, ``yyyy/MM/dd`` or ``MM/dd/yyyy``, optionally followed by ``HH:mm`` or ``HH:mm:ss``.
    """
    year_first = F.regexp_replace(text, r"\A(\d\d/\d\d)/(\d{4})", "$2/$1")
    iso = F.replace(year_first, F.lit("/"), F.lit("-"))
    return F.when(text.rlike(_TIME_PATTERN), iso.try_cast("timestamp_ntz"))


def normalize_loose_time(text: Column) -> Column:
    """Normalize a *loose* timestamp for :func:`parse_timestamp_ntz`, dropping its fractional seconds and offset.

    The loose format allows a single-digit month, day and hour, up to six fractional digits, and a trailing
    ``Z`` or UTC offset of up to 14 hours after the time. Returns null if the text does not match.
    """
    stripped = F.regexp_replace(text, rf"(?:\.\d+)?(?:{_OFFSET_PATTERN})?\z", "")
    padded = F.regexp_replace(stripped, r"(?<!\d)\d(?!\d)", "0$0")
    return F.when(
        text.rlike(rf"\A(?:{_LOOSE_DATE_PATTERN})(?:{_LOOSE_TIME_OF_DAY_PATTERN})?\z"),
        padded,
    )


def parse_loose_instant(text: Column, local_ts: Column, zone: str) -> Column:
    """Convert a loose timestamp to an instant, given its local time in whole seconds as ``local_ts``.

    An explicit offset in the text takes precedence over ``zone``.
    """
    offset = F.regexp_extract(text, rf"(?:{_OFFSET_PATTERN})\z", 0)
    utc_ts = F.convert_timezone(offset, F.lit("UTC"), local_ts)
    base_instant = F.when(offset != "", to_instant(utc_ts, "UTC")).otherwise(
        to_instant(local_ts, zone)
    )
    micros = F.rpad(F.regexp_extract(text, r"\.(\d+)", 1), 6, "0").cast("bigint")
    return F.timestamp_micros(F.unix_micros(base_instant) + micros)


def validate_number_text(text: Column) -> Column:
    """Return the text if it is a plain decimal number, otherwise null. Spark's casts alone would accept ``1d``."""
    return F.when(text.rlike(_NUMBER_PATTERN), text)


def parse_amount(number_text: Column) -> Column:
    """Parse a numeric string as a decimal rounded to cents (half away from zero), or return null on overflow."""
    # The decimal cast fails on a large exponent even when all digits are zero, as in 0e99.
    zero_fallback = F.when(
        number_text.try_cast("double") == 0, F.lit(0).cast(AMOUNT_TYPE)
    )
    return F.coalesce(number_text.try_cast(AMOUNT_TYPE), zero_fallback)


def extract_file_name(path: Column | str) -> Column:
    """Return the part of an uploaded file's path after the last slash or backslash."""
    return F.substring_index(F.translate(path, "\\", "/"), "/", -1)


def find_missing_headers(header_cells: Column | str) -> Column:
    """Return the required headers with no exact match in ``header_cells``, in ``SHEET_HEADERS`` order."""
    return F.array_except(F.lit(list(SHEET_HEADERS)), header_cells)
