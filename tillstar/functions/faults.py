"""Data quality rules for stored sales lines, evaluated with exact decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.params import UNCAPPED_TOLERANCE, Tolerance

# Maps each fault type to its count column in the reports.
FAULT_COUNT_COLUMNS = {
    "mismatched": "mismatched_total_count",
    "nonpositive_units": "nonpositive_units_count",
    "negative_amount": "negative_amount_count",
    "missing_shipping": "missing_shipping_company_count",
}
# Missing shipping is counted, but never marks a line as faulty or triggers a warning for a period.
WARNING_FAULTS = ("mismatched", "nonpositive_units", "negative_amount")

DIFF_TOTAL_TYPE = "decimal(34,2)"
_DIFF_UPPER_BOUND = Decimal(10) ** 21
_EXPECTED_TOTAL_SQL = "round(unit_price * units, 2)"


def expected_total() -> Column:
    """Return unit price times units, rounded to cents with ties away from zero."""
    return F.expr(f"CAST({_EXPECTED_TOTAL_SQL} AS decimal(24,2))")


def total_diff() -> Column:
    """Return the charged total minus the expected total."""
    return F.expr(f"CAST(line_total - {_EXPECTED_TOTAL_SQL} AS decimal(24,2))")


def mismatched(tolerance: Tolerance) -> Column:
    # Differences are whole cents, so flooring the tolerance to cents gives the same result and always fits a decimal.
    max_diff = min(UNCAPPED_TOLERANCE.check(tolerance), _DIFF_UPPER_BOUND).quantize(
        Decimal("0.01"), ROUND_FLOOR
    )
    return F.expr(f"abs(line_total - {_EXPECTED_TOTAL_SQL}) > {max_diff:f}")


def fault_flags(tolerance: Tolerance) -> dict[str, Column]:
    """Return a predicate for each fault type. A line can match more than one."""
    return {
        "mismatched": mismatched(tolerance),
        "nonpositive_units": F.expr("units <= 0"),
        "negative_amount": F.expr("unit_price < 0 OR line_total < 0"),
        "missing_shipping": F.isnull("shipping_company_id"),
    }


def is_faulty(tolerance: Tolerance) -> Column:
    flags = fault_flags(tolerance)
    return F.greatest(*(flags[fault] for fault in WARNING_FAULTS))


def fault_counts(tolerance: Tolerance) -> list[Column]:
    """Return aggregate expressions that count the lines with each fault type."""
    return [
        F.count_if(flag).alias(FAULT_COUNT_COLUMNS[fault])
        for fault, flag in fault_flags(tolerance).items()
    ]


def quality_status() -> Column:
    """Derive a ``warn`` or ``ok`` status from the :func:`fault_counts` columns."""
    max_fault_count = F.greatest(
        *(FAULT_COUNT_COLUMNS[fault] for fault in WARNING_FAULTS)
    )
    return F.when(max_fault_count > 0, "warn").otherwise("ok").alias("status")
