"""128-bit hash fingerprints, with negligible collision risk even across trillions of values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_HALVES = ("high", "low")


def fingerprint(*values: Column) -> Column:
    return F.struct(
        *(F.xxhash64(F.lit(half), *values).alias(half) for half in _HASH_HALVES)
    )


def set_fingerprint(value: Column) -> Column:
    """Aggregate already distinct values into an order-independent fingerprint, ignoring nulls."""
    hashes = {
        half: F.when(value.isNotNull(), F.xxhash64(F.lit(half), value))
        for half in _HASH_HALVES
    }
    return F.struct(*(F.bit_xor(hashed).alias(half) for half, hashed in hashes.items()))
