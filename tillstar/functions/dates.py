"""Date and time expressions, all independent of the session time zone."""

from __future__ import annotations

from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.params import ParameterError

WEEK_COLUMN = "week_start_monday"
MONTH_COLUMN = "month_start"

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SECONDS_PER_DAY = 86_400


def week_start(date_col: Column | str = "sale_date") -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date_col, "week").alias(WEEK_COLUMN)


def month_start(date_col: Column | str = "sale_date") -> Column:
    return F.trunc(date_col, "month").alias(MONTH_COLUMN)


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def format_month(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(F.col(date_col).cast("string"), 1, len("yyyy-MM"))


def to_utc_timestamp_ntz(instant: Column | str) -> Column:
    """Convert an instant to its UTC date and time, as a timestamp without time zone."""
    return F.expr(_EPOCH_SQL) + F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(
        instant
    )


def to_utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def format_utc_timestamp(instant: Column | str, separator: str = " ") -> Column:
    """Format an instant as a UTC date and time, with six fractional digits only if the fraction is nonzero."""
    text = F.overlay(
        to_utc_timestamp_ntz(instant).cast("string"),
        F.lit(separator),
        len("yyyy-MM-dd "),
    )
    padded = F.rpad(text, len("yyyy-MM-dd HH:mm:ss.SSSSSS"), "0")
    return F.when(text.contains("."), padded).otherwise(text)


def to_instant(local_ts: Column, zone: str) -> Column:
    """Convert a local timestamp in ``zone`` to an instant, in whole seconds.

    An ambiguous time (DST overlap) resolves to the earlier instant; a nonexistent one shifts forward by the gap.
    """
    if zone != "UTC":
        try:
            ZoneInfo(zone)
        except (ZoneInfoNotFoundError, ValueError, OSError) as error:
            raise ParameterError(f"unknown time zone {zone!r}") from error
        local_ts = F.convert_timezone(F.lit(zone), F.lit("UTC"), local_ts)
    return F.timestamp_seconds((local_ts - F.expr(_EPOCH_SQL)).cast("bigint"))
