"""Integer sets encoded as bitmaps, in blocks of 64 values.

Row numbers and line ids are mostly consecutive, so grouping by block greatly reduces the data to
shuffle. Setting a bit is idempotent, so duplicates are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bitmap_block(column: str) -> Column:
    return F.expr(f"{column} >> 6 AS block")


def bitmap_agg(column: str, where: Column | None = None) -> Column:
    """Aggregate one block's values into a bitmap, one bit per value. Null counts as a value in its own block."""
    bit = F.expr(f"1L << int(coalesce({column}, 0) & 63)")
    return F.bit_or(bit if where is None else F.when(where, bit).otherwise(0))


def bitmap_to_array(bitmap: str) -> Column:
    """Decode ``bitmap`` into an ascending array of the values it represents in the row's ``block``."""
    return F.expr(
        f"filter(sequence(block * 64, block * 64 + 63), number -> bit_get({bitmap}, number & 63) = 1)"
    )
