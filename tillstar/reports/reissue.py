"""Incrementally recompute and reissue the figures for weeks with new lines since the last run."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import WEEK_COLUMN, week_start
from tillstar.functions.measures import MEASURE_TYPES, sum_amount
from tillstar.ingest.keys import get_next_line_id
from tillstar.params import Period
from tillstar.reports.breakdown import Breakdown
from tillstar.reports.rankings import get_top_products, get_top_sellers
from tillstar.schema import LINES, TOTAL_TYPE, Table
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.tables import StarSchema
from tillstar.sources.warehouse import Transaction, Warehouse

REISSUED_WEEKS = Table(
    "reissued_weekly_figures",
    {
        WEEK_COLUMN: "date",
        "added_lines": "bigint",
        "revenue_before": TOTAL_TYPE,
        **MEASURE_TYPES,
        "top_seller": "string",
        "top_product": "string",
        "issued_at": "timestamp",
    },
)

# Line ids increase monotonically across loads, so a single watermark separates reported lines from new ones.
_FIRST_UNREPORTED_ID_KEY = "id:first_unreported_line"


def start_tracking(warehouse: Warehouse) -> None:
    """Initialize the watermark if it is not set, treating all existing lines as reported."""
    warehouse.commit(
        "track reissues",
        lambda txn: txn.manifest.marks.setdefault(
            _FIRST_UNREPORTED_ID_KEY, get_next_line_id(txn)
        ),
    )


def reissue_changed_weeks(warehouse: Warehouse) -> DataFrame:
    """Append and return the figures for each week with unreported lines, and advance the watermark."""

    def reissue(txn: Transaction) -> DataFrame:
        watermarks = txn.manifest.marks
        unreported_lines = txn.read(LINES).filter(
            F.col("line_id") >= watermarks.get(_FIRST_UNREPORTED_ID_KEY, 0)
        )
        watermarks[_FIRST_UNREPORTED_ID_KEY] = get_next_line_id(txn)
        with scratch_scope(txn.spark):
            weekly_deltas = materialize(
                unreported_lines.groupBy(week_start()).agg(
                    F.count("*").alias("added_lines"),
                    sum_amount("line_total").alias("added_revenue"),
                )
            )
            first_week, last_week = weekly_deltas.agg(
                F.min(WEEK_COLUMN), F.max(WEEK_COLUMN)
            ).first()
            if first_week is None:
                return txn.scan(REISSUED_WEEKS, [])
            star = StarSchema.of(txn, Period(first_week, last_week + timedelta(days=6)))
            return txn.append(
                REISSUED_WEEKS, _compute_weekly_figures(star, weekly_deltas)
            )

    return warehouse.commit("reissue weekly figures", reissue).drop("issued_at")


def _compute_weekly_figures(star: StarSchema, weekly_deltas: DataFrame) -> DataFrame:
    # Small enough to broadcast: at most one row per calendar week.
    changed_weeks = F.broadcast(weekly_deltas.select(WEEK_COLUMN))
    totals = Breakdown(
        star.lines.select("*", week_start()).join(
            changed_weeks, WEEK_COLUMN, "left_semi"
        ),
        F.col(WEEK_COLUMN),
    )
    top_seller = get_top_sellers(totals.by("seller_id"), star.sellers, 1, [WEEK_COLUMN])
    top_product = get_top_products(
        totals.by("product_id"), star.products, 1, [WEEK_COLUMN]
    )
    return (
        weekly_deltas.join(totals.overall(), WEEK_COLUMN)
        .join(
            top_seller.selectExpr(WEEK_COLUMN, "seller_name AS top_seller"),
            WEEK_COLUMN,
            "left",
        )
        .join(
            top_product.selectExpr(WEEK_COLUMN, "product_code AS top_product"),
            WEEK_COLUMN,
            "left",
        )
        .withColumns(
            {
                "revenue_before": F.expr("revenue - added_revenue"),
                "issued_at": F.current_timestamp(),
            }
        )
    )
