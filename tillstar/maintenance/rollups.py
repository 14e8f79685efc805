"""Materialized daily and weekly rollups, refreshed incrementally without rescanning the fact table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import week_start
from tillstar.functions.measures import MEASURE_TYPES, line_measures, rollup_measures
from tillstar.params import DateLike, parse_date
from tillstar.schema import Table
from tillstar.session import run_concurrently
from tillstar.sources.scratch import ScratchDir
from tillstar.sources.tables import open_warehouse, read_lines
from tillstar.sources.warehouse import Transaction, Warehouse

_ROLLUP_COLUMNS = {"period_start": "date", **MEASURE_TYPES, "last_batch": "int"}
DAILY_ROLLUP = Table("daily_rollup", _ROLLUP_COLUMNS, dated_by="period_start")
WEEKLY_ROLLUP = Table("weekly_rollup", _ROLLUP_COLUMNS, dated_by="period_start")

# Manifest keys for the watermark (the latest ``ingested_at`` rolled up, in microseconds) and the last batch number.
_WATERMARK_KEY = "rollups:reached"
_LAST_BATCH_KEY = "rollups:last_batch"


def refresh_rollups(
    warehouse: Warehouse,
    lines: DataFrame,
    before: date | None = None,
    min_batch: int = 0,
) -> bool:
    """Roll up the lines ingested since the last refresh and ``before`` a UTC date. Return False if there are none.

    The ``ingested_at`` watermark is committed atomically with both rollups, so a refresh that is repeated, restarted
    or run with different cutoffs never double-counts a line. Batch numbers increase and are at least ``min_batch``.
    """
    if before:
        lines = lines.filter(
            F.col("ingested_at") < F.lit(datetime.combine(before, time(), UTC))
        )

    def refresh(change: Transaction) -> bool:
        watermark = change.manifest.marks.get(_WATERMARK_KEY)
        new_lines = (
            lines if watermark is None else lines.filter(_ingested_after(watermark))
        )
        with ScratchDir(change.spark) as scratch:
            daily_deltas = scratch.keep(
                _aggregate_daily(
                    new_lines, F.max(F.unix_micros("ingested_at")).alias("reached")
                )
            )
            if (watermark := daily_deltas.agg(F.max("reached")).first()[0]) is None:
                return False
            change.manifest.marks[_WATERMARK_KEY] = watermark
            _apply_batch(change, daily_deltas.drop("reached"), min_batch)
        return True

    return warehouse.commit("refresh rollups", refresh)


def reconcile_rollups(warehouse: Warehouse, lines: DataFrame) -> bool:
    """Correct periods whose lines were deleted or arrived behind the watermark. Return False if there are none.

    Drift is detected by counting the lines up to the watermark. They are re-aggregated only if that count is off.
    """

    def reconcile(change: Transaction) -> bool:
        if (watermark := change.manifest.marks.get(_WATERMARK_KEY)) is None:
            return False
        covered_lines = lines.filter(~_ingested_after(watermark))
        daily_rollup = change.read(DAILY_ROLLUP)
        # Counting all lines reads only file footers, and counting the newer ones skips files that contain none.
        n_covered = lines.count() - lines.filter(_ingested_after(watermark)).count()
        if n_covered == daily_rollup.agg(F.zeroifnull(F.sum("line_count"))).first()[0]:
            return False
        negated_rollup = daily_rollup.select(
            "period_start", *(-F.col(measure) for measure in MEASURE_TYPES)
        )
        deltas = (
            _aggregate_daily(covered_lines)
            .union(negated_rollup)
            .groupBy("period_start")
            .agg(*rollup_measures())
        )
        with ScratchDir(change.spark) as scratch:
            _apply_batch(
                change,
                scratch.keep(
                    deltas.filter(" OR ".join(f"{name} != 0" for name in MEASURE_TYPES))
                ),
            )
        return True

    return warehouse.commit("reconcile rollups", reconcile)


def _ingested_after(microseconds: int) -> Column:
    return F.col("ingested_at") > F.timestamp_micros(F.lit(microseconds))


def _aggregate_daily(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    return lines.groupBy(F.col("sale_date").alias("period_start")).agg(
        *line_measures(), *extra_aggs
    )


def _apply_batch(
    change: Transaction, daily_deltas: DataFrame, min_batch: int = 0
) -> None:
    marks = change.manifest.marks
    marks[_LAST_BATCH_KEY] = max(min_batch, marks.get(_LAST_BATCH_KEY, -1) + 1)
    daily_deltas = daily_deltas.withColumn("last_batch", F.lit(marks[_LAST_BATCH_KEY]))
    weekly_deltas = daily_deltas.withColumn("period_start", week_start("period_start"))
    run_concurrently(
        change.spark,
        [
            partial(_merge_into_rollup, change, DAILY_ROLLUP, daily_deltas),
            partial(_merge_into_rollup, change, WEEKLY_ROLLUP, weekly_deltas),
        ],
    )


def _merge_into_rollup(
    change: Transaction, rollup: Table, additions: DataFrame
) -> None:
    def merge(existing: DataFrame) -> DataFrame:
        last_batch = F.max("last_batch").alias("last_batch")
        merged = (
            existing.unionByName(additions)
            .groupBy("period_start")
            .agg(*rollup_measures(), last_batch)
        )
        return merged.filter("line_count > 0")

    change.rewrite(rollup, additions.select("period_start"), merge)


def rollup_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[DateLike] = ("2026-01-01", "2026-01-19"),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Build and return both rollups, batching lines by ingestion time at ``cutoffs`` (UTC midnight).

    The last batch is submitted twice to simulate a scheduler retrying a run that had already finished. Rerunning
    the job on the same warehouse adds only the lines ingested since the previous run.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    lines = read_lines(spark, data_dir)
    for batch, cutoff in enumerate([*sorted(map(parse_date, cutoffs)), None, None]):
        refresh_rollups(warehouse, lines, cutoff, batch)
    reconcile_rollups(warehouse, lines)

    snapshot = warehouse.snapshot()
    daily_rollup = snapshot.read(DAILY_ROLLUP).selectExpr("'day' AS grain", "*")
    return daily_rollup.union(
        snapshot.read(WEEKLY_ROLLUP).selectExpr("'week' AS grain", "*")
    )
