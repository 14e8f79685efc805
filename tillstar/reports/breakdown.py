"""Totals by seller, product and shipping company, computed in a single scan of the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.measures import MEASURE_TYPES, line_measures, rollup_measures
from tillstar.schema import DIMENSIONS
from tillstar.sources.scratch import materialize


class Breakdown:
    """Pre-aggregated totals shared by the sheets or panels of a report.

    The totals are materialized once, so all sheets reflect the same lines and none rescans the fact table.
    ``within`` holds additional named grouping expressions, such as the week.
    """

    def __init__(self, lines: DataFrame, *within: Column):
        self.within = lines.select(*within).columns
        id_columns = [dimension.id_column for dimension in DIMENSIONS]
        unpivoted = lines.select(*within, *id_columns, "line_total", "units").unpivot(
            [*self.within, "line_total", "units"], id_columns, "id_column", "id"
        )
        self._totals = materialize(
            unpivoted.groupBy(*self.within, "id_column", "id").agg(*line_measures())
        )

    def by(self, id_column: str) -> DataFrame:
        """Return the totals grouped by one of the three dimension id columns, including the null group."""
        totals = self._totals.filter(F.col("id_column") == id_column)
        return totals.select(*self.within, F.col("id").alias(id_column), *MEASURE_TYPES)

    def overall(self) -> DataFrame:
        """Return the totals across all lines. Without ``within``, the result is one row even for empty input."""
        return (
            self.by("shipping_company_id").groupBy(*self.within).agg(*rollup_measures())
        )
