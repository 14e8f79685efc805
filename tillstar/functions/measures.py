"""Measures shared by all sales reports. Monetary results are always exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schema import TOTAL_TYPE

MEASURE_TYPES = {"revenue": TOTAL_TYPE, "units": TOTAL_TYPE, "line_count": "bigint"}

# Summing this many low bits of each amount in cents separately lets two bigints hold any decimal(22,2).
_LOW_BITS = 12


def coalesce_zero(value: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    return F.coalesce(value, F.lit(0)).cast(data_type)


def total(value: Column | str, data_type: str = TOTAL_TYPE) -> Column:
    """Sum ``value`` and cast to ``data_type``, returning 0 instead of null for empty input."""
    return coalesce_zero(F.sum(value), data_type)


def sum_amount(amount_col: str, where: str = "true") -> Column:
    """The exact :func:`total` of a ``decimal(12,2)`` column, over the rows ``where`` an SQL condition holds.

    Spark keeps a sum of over 18 digits as bytes that it converts for every row. Adding whole cents as
    integers instead halves the time of a grouped report.
    """
    cents = f"IF({where}, bigint({amount_col} * 100), 0)"
    high = f"sum({cents} >> {_LOW_BITS})"
    low = f"sum({cents} & {2**_LOW_BITS - 1})"
    return F.expr(
        f"CAST(coalesce(CAST({high} AS decimal(19,0)) * {2**_LOW_BITS} + {low}, 0) * 0.01 AS {TOTAL_TYPE})"
    )


def line_measures() -> list[Column]:
    """Return the ``revenue``, ``units`` and ``line_count`` aggregates for sales lines. Spark prunes unused ones."""
    return [
        sum_amount("line_total").alias("revenue"),
        sum_amount("units").alias("units"),
        F.count("*").alias("line_count"),
    ]


def rollup_measures() -> list[Column]:
    """Return aggregates that roll up :func:`line_measures` results to a coarser grain."""
    return [
        total(name, data_type).alias(name) for name, data_type in MEASURE_TYPES.items()
    ]
