"""Monitor the stream of stored sales lines for data quality faults and sudden price jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions import faults
from tillstar.operators.ordering import top_n_per_group, with_previous_row
from tillstar.params import DEFAULT_TOLERANCE, Tolerance
from tillstar.quality.worklists import flag_lines
from tillstar.schema import AMOUNT_TYPE, LINES, Table
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_lines
from tillstar.sources.warehouse import Transaction, Warehouse
from tillstar.streaming.runner import (
    DEFAULT_REPLAY_BATCHES,
    build_warehouse_writer,
    replay,
    open_replay_warehouse,
    ingestion_time,
)

PRICE_JUMP_FACTOR = 2

# Each micro-batch only appends to last_prices. After this many, the table is compacted to drop superseded prices.
BATCHES_PER_FOLD = 30

_ARRIVAL_ORDER_COLUMNS = ["ingested_at", "line_id"]

LIVE_DAILY_QUALITY = Table(
    "live_daily_quality",
    {
        "sale_date": "date",
        "line_count": "bigint",
        **dict.fromkeys(faults.FAULT_COUNT_COLUMNS.values(), "bigint"),
        "status": "string",
    },
)
QUALITY_ALERTS = Table(
    "quality_alerts",
    {
        **LINES.columns,
        "expected_total": "decimal(24,2)",
        "diff": "decimal(24,2)",
        **dict.fromkeys(faults.WARNING_FAULTS, "boolean"),
    },
)
_PRICE_COLUMN_TYPES = {
    "line_id": "bigint",
    "product_id": "bigint",
    "unit_price": AMOUNT_TYPE,
}
LAST_PRICES = Table("last_prices", {**_PRICE_COLUMN_TYPES, "version": "bigint"})
PRICE_JUMPS = Table(
    "price_jumps",
    {
        **_PRICE_COLUMN_TYPES,
        "previous_line_id": "bigint",
        "previous_price": AMOUNT_TYPE,
    },
)


def build_quality_status_writer(
    lines: DataFrame, warehouse: Warehouse, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataStreamWriter:
    """Build a writer that merges counts into ``live_daily_quality`` and appends faulty lines to ``quality_alerts``.

    Both tables are updated in one commit per micro-batch, so a day with a warning status always has its alerts.
    """
    count_columns = ["line_count", *faults.FAULT_COUNT_COLUMNS.values()]

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        daily_counts = batch.groupBy("sale_date").agg(
            F.count("*").alias("line_count"), *faults.fault_counts(tolerance)
        )

        def merge_daily_counts(existing_counts: DataFrame) -> DataFrame:
            grouped = (
                existing_counts.drop("status")
                .unionByName(daily_counts)
                .groupBy("sale_date")
            )
            return grouped.agg(
                *(F.sum(column).alias(column) for column in count_columns)
            ).select("*", faults.quality_status())

        run_concurrently(
            txn.spark,
            [
                lambda: txn.rewrite(
                    LIVE_DAILY_QUALITY,
                    daily_counts.select("sale_date"),
                    merge_daily_counts,
                ),
                lambda: txn.append(QUALITY_ALERTS, flag_lines(batch, tolerance)),
            ],
        )

    return build_warehouse_writer(
        lines, warehouse, "quality_monitor", process_batch, output_mode="append"
    )


def find_price_jumps(lines: DataFrame) -> DataFrame:
    """Return the lines priced at over twice, or under half, the product's previous price in ingestion order."""
    return (
        with_previous_row(
            lines,
            _ARRIVAL_ORDER_COLUMNS,
            ["line_id", "unit_price"],
            within=["product_id"],
        )
        .selectExpr(
            "*",
            "previous.line_id AS previous_line_id",
            "previous.unit_price AS previous_price",
        )
        .filter(
            f"unit_price > {PRICE_JUMP_FACTOR} * previous_price OR {PRICE_JUMP_FACTOR} * unit_price < previous_price"
        )
    )


def build_price_jumps_writer(
    lines: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that appends each price jump to ``price_jumps``, however old the previous price is.

    A per-key stateful operator would send all lines of a hot product to one task. To avoid that skew, the last
    prices are stored in a table committed with the alerts, and each micro-batch is sorted in slices.
    """

    def get_latest_prices(prices: DataFrame) -> DataFrame:
        return top_n_per_group(
            prices, [F.desc("version")], 1, within=["product_id"]
        ).drop("position")

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        if len(txn.paths(LAST_PRICES)) >= BATCHES_PER_FOLD:
            compacted_prices = get_latest_prices(txn.read(LAST_PRICES))
            txn.truncate(LAST_PRICES)
            txn.append(LAST_PRICES, compacted_prices)
        latest_lines = materialize(
            top_n_per_group(
                batch,
                [F.desc(column) for column in _ARRIVAL_ORDER_COLUMNS],
                1,
                within=["product_id"],
            )
        )
        # Stored prices get a null ingested_at in the union, so they sort before the batch's lines.
        stored_prices = get_latest_prices(
            txn.read(LAST_PRICES).join(latest_lines, "product_id", "left_semi")
        )
        price_history = batch.unionByName(stored_prices, allowMissingColumns=True)
        run_concurrently(
            txn.spark,
            [
                lambda: txn.append(PRICE_JUMPS, find_price_jumps(price_history)),
                lambda: txn.append(
                    LAST_PRICES, latest_lines.withColumn("version", F.lit(txn.version))
                ),
            ],
        )

    priced_lines = lines.filter("unit_price > 0").select(
        "ingested_at", *_PRICE_COLUMN_TYPES
    )
    return build_warehouse_writer(
        priced_lines, warehouse, "price_jumps", process_batch, output_mode="append"
    )


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    tolerance: Tolerance = DEFAULT_TOLERANCE,
    batches: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Replay the sales lines as a stream and return the fault counts and status for each sale date."""
    warehouse = open_replay_warehouse(spark, warehouse_dir, LIVE_DAILY_QUALITY)
    lines = read_lines(spark, data_dir)
    replay(
        lines,
        ingestion_time(),
        lambda stream: build_quality_status_writer(stream, warehouse, tolerance),
        batches,
    )
    return warehouse.snapshot().read(LIVE_DAILY_QUALITY)


def stream_price_jumps(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Replay the sales lines as a stream and return the price jump alerts, each with the previous line's id and price."""
    warehouse = open_replay_warehouse(spark, warehouse_dir, PRICE_JUMPS)
    lines = read_lines(spark, data_dir).select("ingested_at", *_PRICE_COLUMN_TYPES)
    replay(
        lines,
        ingestion_time(),
        lambda stream: build_price_jumps_writer(stream, warehouse),
        batches,
    )
    return warehouse.snapshot().read(PRICE_JUMPS)
