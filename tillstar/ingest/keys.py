"""Surrogate key management: reserving ids, inserting dimension rows and resolving names to ids for fact lines."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import to_utc_date
from tillstar.operators.joins import with_shuffle_hint
from tillstar.schema import (
    DIMENSIONS,
    LINES,
    PRODUCT_MERGES,
    PRODUCTS,
    STAR_TABLES,
    Dimension,
)
from tillstar.session import run_concurrently
from tillstar.sources.warehouse import Transaction, Snapshot

ID_COLUMNS = ("line_id", *(dimension.id_column for dimension in DIMENSIONS))

# The last id reserved for a column is stored in the manifest marks under this prefix plus the column name.
ID_COUNTER_PREFIX = "id:last_"

# Set once the counters are known to cover all stored ids.
_COUNTERS_CHECKED_KEY = "id:checked"

FirstIds = dict[str, int]


def reserve_ids(txn: Transaction, count: int) -> FirstIds:
    """Reserve ``count`` unused values for each id column and return the first id of each range.

    The counters are committed with the rows that use them, so concurrent writers never share an id.
    Only the first load into a warehouse needs to scan the stored ids.
    """
    marks = txn.manifest.marks
    max_ids = (
        dict.fromkeys(ID_COLUMNS, 0)
        if _COUNTERS_CHECKED_KEY in marks
        else _get_max_ids(txn)
    )
    last_ids = {
        column: max(max_ids[column], marks.get(ID_COUNTER_PREFIX + column, 0))
        for column in ID_COLUMNS
    }
    marks.update(
        {
            ID_COUNTER_PREFIX + column: last_id + count
            for column, last_id in last_ids.items()
        }
        | {_COUNTERS_CHECKED_KEY: 1}
    )
    return {column: last_id + 1 for column, last_id in last_ids.items()}


def get_next_line_id(txn: Transaction) -> int:
    """Return the first line id that the next load will reserve."""
    return reserve_ids(txn, 0)["line_id"]


def reset_id_counters(txn: Transaction) -> None:
    """Remove all id marks from the manifest so that the next load continues from the maximum stored ids."""
    txn.manifest.marks = {
        key: value
        for key, value in txn.manifest.marks.items()
        if not key.startswith("id:")
    }


def _get_max_ids(snapshot: Snapshot) -> dict[str, int]:
    """Return the maximum of each id column, including fact foreign keys so new members never reuse an orphaned id."""
    table_dfs = [snapshot.read(table) for table in STAR_TABLES]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    )
    max_ids = union_df.agg(
        *(F.max(column).alias(column) for column in ID_COLUMNS)
    ).first()
    return {column: max(max_ids[column] or 0, 0) for column in ID_COLUMNS}


def get_dimension_lookup(snapshot: Snapshot, dimension: Dimension) -> DataFrame:
    """Return the name-to-id lookup for a dimension. Merged product codes map to the surviving product's id."""
    members_df = snapshot.read(dimension.table).select(
        dimension.id_column, dimension.name_column
    )
    if dimension.table is PRODUCTS:
        return members_df.union(
            snapshot.read(PRODUCT_MERGES).select("surviving_id", "product_code")
        )
    return members_df


def insert_dimension_rows(
    txn: Transaction, rows: DataFrame, first_ids: FirstIds
) -> list[DataFrame]:
    """Insert a dimension row for each new name in the staged ``rows`` and return the new rows per dimension."""

    def insert_new_members(dimension: Dimension) -> DataFrame:
        name_col = dimension.name_column
        existing_df = get_dimension_lookup(txn, dimension).select(
            name_col, F.lit(True).alias("is_known")
        )
        # Spark would push an anti join below the aggregation, sorting all rows of a frequent name in one task.
        new_members_df = (
            rows.filter(F.isnotnull(name_col))
            .groupBy(name_col)
            .agg(
                (F.min("serial") + first_ids[dimension.id_column]).alias(
                    dimension.id_column
                )
            )
            .join(with_shuffle_hint(existing_df), name_col, "left")
            .filter(F.isnull("is_known"))
        )
        return txn.append(
            dimension.table,
            new_members_df.withColumn("created_at", F.current_timestamp()),
        )

    return run_concurrently(
        txn.spark, [partial(insert_new_members, dimension) for dimension in DIMENSIONS]
    )


def as_lines(snapshot: Snapshot, rows: DataFrame, first_ids: FirstIds) -> DataFrame:
    """Convert staged rows to new fact table lines. All names must already exist in their dimensions."""
    for dimension in DIMENSIONS:
        rows = rows.join(
            get_dimension_lookup(snapshot, dimension), dimension.name_column, "left"
        )
    derived_cols = {
        "line_id": F.col("serial") + first_ids["line_id"],
        "sale_date": to_utc_date("sale_time"),
        "ingested_at": F.current_timestamp(),
    }
    return rows.withColumns(derived_cols).select(*LINES.columns)
