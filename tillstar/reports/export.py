"""Export stored sales lines in the sales sheet format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import (
    MONTH_COLUMN,
    month_start,
    format_month,
    format_utc_timestamp,
)
from tillstar.session import get_shuffle_partitions
from tillstar.sources.outputs import resolve_output_dir, publish_table
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_star_schema

# Maps each export header after line_id and Time to its source column.
EXPORT_COLUMNS = {
    "Product": "product_code",
    "Seller": "seller_name",
    "Unit Price": "unit_price",
    "Units": "units",
    "Total Price": "line_total",
    "Shipping Company": "company_name",
}


def export_lines_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all lines to CSV with dimension names and UTC timestamps, and return the rows read back from the files.

    Files are written to ``<output_dir>/sales_lines/sale_month=<yyyy-MM>``, and a rerun overwrites all partitions.
    They include the seven required sheet headers, so they can be reimported.
    """
    star = read_star_schema(spark, data_dir)
    export_df = star.with_names(star.lines).select(
        "line_id",
        format_utc_timestamp("sale_time").alias("Time"),
        *(F.col(column).alias(header) for header, column in EXPORT_COLUMNS.items()),
        format_month("sale_date").alias("sale_month"),
    )
    output_path = resolve_output_dir(spark, output_dir, "sales_lines")
    published_df = publish_table(
        _repartition_by_month(export_df, star.lines), output_path, "csv", "sale_month"
    )
    return published_df.withColumnsRenamed(EXPORT_COLUMNS).select(
        "line_id",
        "sale_month",
        F.concat("Time", F.lit("Z")).cast("timestamp").alias("sale_time"),
        *(
            "product_code",
            "seller_name",
            "company_name",
            "unit_price",
            "units",
            "line_total",
        ),
    )


def _repartition_by_month(export_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign each month a disjoint range of partitions, proportional to its line count.

    Spark names output files by task, and the import treats files with the same name as the same sheet.
    If one task wrote two months, one of its files would be skipped on reimport.
    """
    num_partitions = get_shuffle_partitions(export_df.sparkSession)
    # Small enough to broadcast: one row per calendar month.
    month_allocations = materialize(
        lines.groupBy(month_start())
        .count()
        .withColumn(
            "tasks", F.ceil(F.expr("count / sum(count) OVER ()") * num_partitions)
        )
        .withColumns(
            {
                "sale_month": format_month(MONTH_COLUMN),
                "end": F.expr(f"sum(tasks) OVER (ORDER BY {MONTH_COLUMN})"),
            }
        )
    )
    partition_id = F.expr("int(end - 1 - pmod(xxhash64(line_id), tasks))")
    repartitioned_df = export_df.join(
        F.broadcast(month_allocations), "sale_month"
    ).repartitionById(num_partitions + month_allocations.count(), partition_id)
    return repartitioned_df.select(*export_df.columns)
