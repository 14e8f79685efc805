"""Turning named conditions into labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matching_labels(conditions: dict[str, Column]) -> Column:
    """The array of those names whose condition holds, in the given order."""
    return F.array_compact(
        F.array(*(F.when(holds, name) for name, holds in conditions.items()))
    )


def first_matching_label(
    conditions: dict[str, Column], otherwise: Column | str | None = None
) -> Column:
    """The first name whose condition holds."""
    return F.coalesce(
        *(F.when(holds, name) for name, holds in conditions.items()), F.lit(otherwise)
    )


def with_pushdown_barrier(label: Column) -> Column:
    """The same value, as a column that later filters cannot be pushed through.

    Pushing a filter down copies the column's whole expression into it, with every parsing step that
    led there repeated at each use. A filter never passes the generator that makes its column.
    """
    return F.explode(F.array(label))
