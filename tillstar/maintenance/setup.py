"""Create, load and truncate the star schema tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.measures import total
from tillstar.ingest.keys import reset_id_counters
from tillstar.schema import COMPANION_TABLES, DIMENSIONS, LINES, STAR_TABLES, TOTAL_TYPE
from tillstar.session import run_concurrently
from tillstar.sources.tables import StarSchema, open_warehouse, read_star_schema
from tillstar.sources.warehouse import Transaction, Warehouse

VIEWS = {
    "vw_daily_sales": """
        SELECT sale_date, sum(line_total) AS revenue, sum(units) AS units, count(*) AS line_count
        FROM {fact_sales_line}
        GROUP BY ALL
    """,
    "vw_weekly_sales": f"""
        SELECT trunc(sale_date, 'week') AS week_start_monday, CAST(sum(revenue) AS {TOTAL_TYPE}) AS revenue,
               CAST(sum(units) AS {TOTAL_TYPE}) AS units, sum(line_count) AS line_count
        FROM {{vw_daily_sales}}
        GROUP BY ALL
    """,
}


def create_star_schema(warehouse: Warehouse, history: StarSchema | None = None) -> None:
    """Create the four tables and two views if they do not exist. Idempotent.

    If all star schema tables are empty, ``history`` is loaded unchanged, including its ids and any invalid lines.
    """

    def create(change: Transaction) -> None:
        for table in STAR_TABLES:
            change.create(table)
        for name, query in VIEWS.items():
            change.manifest.views.setdefault(name, query)
        if history and not any(change.paths(table) for table in STAR_TABLES):
            run_concurrently(
                change.spark,
                [partial(change.append, *pair) for pair in zip(STAR_TABLES, history)],
            )
            reset_id_counters(change)

    warehouse.commit("set up", create)


def reset_star_schema(warehouse: Warehouse, restart_ids: bool = True) -> None:
    """Truncate the fact table, the dimensions and their repair records in a single commit.

    Schemas, views and the import log are preserved.
    """

    def reset(change: Transaction) -> None:
        for table in STAR_TABLES:
            for target_table in (
                table,
                *filter(change.has, COMPANION_TABLES.get(table.name, ())),
            ):
                change.truncate(target_table)
        if restart_ids:
            reset_id_counters(change)

    warehouse.commit("reset", reset)


def create_warehouse(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Set up a warehouse with the historical data and return the row count and revenue of each table and view.

    Setup runs twice, as it would on a redeployment, so the result also shows that it is idempotent.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    history = read_star_schema(spark, data_dir)
    create_star_schema(warehouse, history)
    create_star_schema(warehouse, history)

    snapshot = warehouse.snapshot()
    revenue_exprs = {
        LINES.name: total("line_total"),
        **{
            dimension.table.name: F.lit(None).cast(TOTAL_TYPE)
            for dimension in DIMENSIONS
        },
        **dict.fromkeys(VIEWS, total("revenue")),
    }
    inventory = [
        snapshot.sql(f"SELECT * FROM {{{name}}}").agg(
            F.lit(name).alias("object_name"),
            F.count("*").alias("row_count"),
            revenue.alias("revenue"),
        )
        for name, revenue in revenue_exprs.items()
    ]
    return reduce(DataFrame.union, inventory)
