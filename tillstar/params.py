"""Report parameters: periods, row limits and tolerances, with their defaults and bounds."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = date | str
Tolerance = Decimal | float | str


class ParameterError(ValueError):
    """Raised when a job receives a malformed or out-of-range parameter."""


def require_at_least(lower_bound: int, **parameters: int) -> None:
    for name, value in parameters.items():
        if value < lower_bound:
            raise ParameterError(
                f"{name} must be at least {lower_bound}, got {value!r}"
            )


def parse_date(value: DateLike) -> date:
    """Parse a valid calendar date from a ``date`` or a strict ``YYYY-MM-DD`` string."""
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", str(value)):
        raise ParameterError(f"expected a date as YYYY-MM-DD, got {value!r}")
    try:
        return date.fromisoformat(str(value))
    except ValueError as error:
        raise ParameterError(f"{value!r} is no calendar date") from error


def date_literal(day: date) -> Column:
    """Return a date literal column. Building it from a string keeps years before 1582 on the ISO calendar."""
    return F.expr(f"DATE '{day}'")


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. A reversed period is empty, not an error."""

    start: date
    end: date

    @classmethod
    def parse(cls, start: DateLike, end: DateLike) -> Period:
        return cls(parse_date(start), parse_date(end))

    @classmethod
    def trailing(cls, days: int, last_day: DateLike | None = None) -> Period:
        """Return the period of ``days`` days ending on ``last_day``, which defaults to today in UTC."""
        end = datetime.now(UTC).date() if last_day is None else parse_date(last_day)
        return cls(end - timedelta(days=days - 1), end)

    def holds(self, column: str = "sale_date") -> Column:
        return F.col(column).between(date_literal(self.start), date_literal(self.end))

    def bounds(self) -> list[Column]:
        """Return the period's ``start_date`` and ``end_date`` as literal columns for report output."""
        return [
            date_literal(self.start).alias("start_date"),
            date_literal(self.end).alias("end_date"),
        ]


@dataclass(frozen=True)
class LimitRule:
    """Validation rule for a row limit between 1 and ``most``, inclusive."""

    default: int
    most: int

    def check(self, limit: int) -> int:
        if (
            isinstance(limit, bool)
            or not isinstance(limit, int)
            or not 1 <= limit <= self.most
        ):
            raise ParameterError(
                f"limit must be a whole number from 1 to {self.most}, got {limit!r}"
            )
        return limit


@dataclass(frozen=True)
class ToleranceRule:
    """Validation rule for a non-negative mismatch tolerance in dollars, with ``most`` as an optional upper bound."""

    default: Decimal
    most: Decimal | None = None

    def check(self, tolerance: Tolerance) -> Decimal:
        try:
            value = Decimal(str(tolerance))
        except InvalidOperation as error:
            raise ParameterError(
                f"tolerance must be a number, got {tolerance!r}"
            ) from error
        if not value.is_finite() or value < 0:
            raise ParameterError(
                f"tolerance must be finite and not negative, got {tolerance!r}"
            )
        if self.most is not None and value > self.most:
            raise ParameterError(
                f"tolerance must be at most {self.most}, got {tolerance!r}"
            )
        return value


DEFAULT_YEAR = Period.parse("2025-01-01", "2025-12-31")
DEFAULT_TOLERANCE = Decimal("0.05")

PRODUCT_LIMIT = LimitRule(default=12, most=50)
SAMPLE_LIMIT = LimitRule(default=20, most=200)
CAPPED_TOLERANCE = ToleranceRule(DEFAULT_TOLERANCE, most=Decimal(5))
UNCAPPED_TOLERANCE = ToleranceRule(DEFAULT_TOLERANCE)
