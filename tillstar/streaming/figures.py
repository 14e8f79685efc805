"""Streaming sales aggregates computed from the fact table's sales lines.

There is no watermark because lines can arrive months late and must still be counted. The state stays
small because it holds only daily or weekly totals, never individual lines.

Each ``keep_*`` function takes any stream with the fact table's columns and returns an unstarted writer.
Each ``stream_*`` job replays a data directory's lines through one of them into ``warehouse_dir``, or a new warehouse.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillstar.functions.dates import WEEK_COLUMN, week_start
from tillstar.functions.measures import MEASURE_TYPES, line_measures, rollup_measures
from tillstar.reports.dashboard import TRAILING_DAYS
from tillstar.reports.rankings import get_top_sellers, with_shipping_label
from tillstar.schema import COMPANIES, LINES, SELLERS, TOTAL_TYPE, Table
from tillstar.sources.tables import read_lines, read_tables
from tillstar.sources.warehouse import Transaction, Warehouse
from tillstar.streaming.runner import (
    DEFAULT_REPLAY_BATCHES,
    build_warehouse_writer,
    replay,
    open_replay_warehouse,
    ingestion_time,
)

LEADERBOARD_SIZE = 10

# Partition count for state that has only a few rows per calendar day, regardless of input volume.
_DAILY_STATE_PARTITIONS = 2

LIVE_DAILY_SALES = Table(
    "live_daily_sales",
    {"sale_date": "date", **MEASURE_TYPES, "last_ingested_at": "timestamp"},
)
LIVE_SELLER_WEEKS = Table(
    "live_seller_weeks",
    {WEEK_COLUMN: "date", "seller_id": "bigint", **MEASURE_TYPES},
    dated_by=WEEK_COLUMN,
)
LIVE_SELLER_BOARDS = Table(
    "live_seller_boards",
    {
        WEEK_COLUMN: "date",
        "position": "bigint",
        "seller_name": "string",
        **MEASURE_TYPES,
    },
)
LIVE_TRAILING_SHIPPING = Table(
    "live_trailing_shipping",
    {
        "end_date": "date",
        "shipping_company": "string",
        "revenue": TOTAL_TYPE,
        "line_count": "bigint",
    },
)


def keep_daily_sales(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch's updated daily totals into ``live_daily_sales``."""
    daily_totals = lines.groupBy("sale_date").agg(
        *line_measures(), F.max("ingested_at").alias("last_ingested_at")
    )
    return build_warehouse_writer(
        daily_totals,
        warehouse,
        "daily_sales",
        lambda txn, updates: txn.upsert(LIVE_DAILY_SALES, updates, ["sale_date"]),
    )


def keep_seller_boards(
    lines: DataFrame, sellers: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a writer that recomputes the top ten sellers in ``live_seller_boards`` for each updated week.

    Weekly totals are also stored for all sellers, because a refund can move a lower-ranked seller into the top ten.
    """

    def update_leaderboards(txn: Transaction, updates: DataFrame) -> None:
        txn.upsert(LIVE_SELLER_WEEKS, updates, [WEEK_COLUMN, "seller_id"])
        # Safe to broadcast: at most one row per calendar week.
        updated_weeks = F.broadcast(updates.select(WEEK_COLUMN).distinct())
        stored_totals = txn.scan(
            LIVE_SELLER_WEEKS, txn.paths_near(LIVE_SELLER_WEEKS, updates)
        )
        affected_totals = stored_totals.join(updated_weeks, WEEK_COLUMN, "left_semi")
        txn.replace(
            LIVE_SELLER_BOARDS,
            updated_weeks,
            get_top_sellers(affected_totals, sellers, LEADERBOARD_SIZE, [WEEK_COLUMN]),
        )

    weekly_totals = lines.groupBy(week_start(), "seller_id").agg(*line_measures())
    return build_warehouse_writer(
        weekly_totals, warehouse, "seller_boards", update_leaderboards
    )


def keep_trailing_shipping(
    lines: DataFrame, companies: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Return a writer that maintains the trailing seven-day shipping breakdown in ``live_trailing_shipping``.

    The state has one row per day and carrier regardless of input volume, so each micro-batch rebuilds the
    whole table from it. The daily totals, rather than the lines, are exploded into their seven sliding windows.
    """

    def rebuild_table(txn: Transaction, totals: DataFrame) -> None:
        end_date = F.explode(
            F.sequence("sale_date", F.date_add("sale_date", TRAILING_DAYS - 1))
        )
        exploded = with_shipping_label(totals, companies).withColumn(
            "end_date", end_date
        )
        txn.truncate(LIVE_TRAILING_SHIPPING)
        txn.append(
            LIVE_TRAILING_SHIPPING,
            exploded.groupBy("end_date", "shipping_company").agg(*rollup_measures()),
        )

    daily_totals = lines.groupBy("sale_date", "shipping_company_id").agg(
        *line_measures()
    )
    return build_warehouse_writer(
        daily_totals,
        warehouse,
        "trailing_shipping",
        rebuild_table,
        output_mode="complete",
    )


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Replay the sales lines and return the daily rollup. Late-arriving lines update earlier days."""
    warehouse = open_replay_warehouse(spark, warehouse_dir, LIVE_DAILY_SALES)
    lines = read_lines(spark, data_dir).select(
        "sale_date", "line_total", "units", "ingested_at"
    )
    replay(
        lines,
        ingestion_time(),
        partial(keep_daily_sales, warehouse=warehouse),
        batches,
        _DAILY_STATE_PARTITIONS,
    )
    return warehouse.snapshot().read(LIVE_DAILY_SALES)


def stream_weekly_seller_leaders(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Replay the sales lines and return the top ten sellers for each week."""
    warehouse = open_replay_warehouse(spark, warehouse_dir, LIVE_SELLER_BOARDS)
    lines, sellers = read_tables(spark, data_dir, LINES, SELLERS)
    lines = lines.select("sale_date", "seller_id", "line_total", "units", "ingested_at")
    replay(
        lines,
        ingestion_time(),
        partial(keep_seller_boards, sellers=sellers, warehouse=warehouse),
        batches,
    )
    return warehouse.snapshot().read(LIVE_SELLER_BOARDS)


def stream_trailing_shipping(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    batches: int = DEFAULT_REPLAY_BATCHES,
) -> DataFrame:
    """Replay the sales lines and return the trailing seven-day shipping breakdown for each end date."""
    warehouse = open_replay_warehouse(spark, warehouse_dir, LIVE_TRAILING_SHIPPING)
    lines, companies = read_tables(spark, data_dir, LINES, COMPANIES)
    lines = lines.select(
        "sale_date", "shipping_company_id", "line_total", "units", "ingested_at"
    )
    consumer = partial(keep_trailing_shipping, companies=companies, warehouse=warehouse)
    replay(lines, ingestion_time(), consumer, batches, _DAILY_STATE_PARTITIONS)
    return warehouse.snapshot().read(LIVE_TRAILING_SHIPPING)
