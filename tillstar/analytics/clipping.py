"""Sigma clipping of one product's prices. Runs inside tasks, since the exact test outgrows 38 digits."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from math import isqrt

import pyarrow as pa

SIGMA_THRESHOLD = 3

RESULT_SCHEMA = pa.schema(
    {
        "product_id": pa.int64(),
        "settled": pa.bool_(),
        "rounds": pa.int32(),
        "offered": pa.int64(),
        "kept": pa.int64(),
        "low": pa.int64(),
        "high": pa.int64(),
        "mean_price": pa.float64(),
    }
)


def sigma_clip_product(product: dict) -> dict:
    """Clip as far as the listed prices allow.

    ``product`` has the number of ``lines``, the ``total`` and the sum of ``squares`` of their prices in
    cents, and its ``lowest`` and ``highest`` prices as ascending pairs of cents and count. The result is
    ``settled`` if nothing more would be discarded. Otherwise a cut fell among unlisted prices, and
    clipping has to go on with those from ``low`` to ``high``.
    """
    lines = product["lines"]
    total = int(product["total"])
    squares = int(product["squares"])
    listed = deque(sorted(dict(product["lowest"] + product["highest"]).items()))
    complete = sum(count for _, count in listed) == lines
    result = {"product_id": product["product_id"], "offered": lines, "rounds": 0}
    while True:
        # A price stays if |lines * price - total| <= SIGMAS * sqrt(lines * squares - total^2).
        reach = isqrt(SIGMA_THRESHOLD**2 * (lines * squares - total**2))
        low = max(-((reach - total) // lines), listed[0][0])
        high = min((total + reach) // lines, listed[-1][0])
        result |= {"low": low, "high": high}
        if (low, high) == (listed[0][0], listed[-1][0]):
            return result | {
                "settled": True,
                "kept": lines,
                "mean_price": total / (100 * lines),
            }
        result["rounds"] += 1
        if not complete and (
            low > product["lowest"][-1][0] or high < product["highest"][0][0]
        ):
            return result | {"settled": False}
        while listed[0][0] < low or listed[-1][0] > high:
            price, count = listed.popleft() if listed[0][0] < low else listed.pop()
            lines = lines - count
            total = total - count * price
            squares = squares - count * price**2


def clip_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [sigma_clip_product(product) for product in batch.to_pylist()],
            schema=RESULT_SCHEMA,
        )
