"""Tests for sigma-clipped price bands against a brute-force reference, and for screening sheet prices with them."""

from fractions import Fraction
from statistics import mean, pvariance

import pytest

from tests.tables import (
    collect_by_key,
    line,
    collect_rows,
    make_sheet_row,
    read_fact_lines,
    write_star_schema,
)
from tillstar.analytics.prices import (
    sigma_clip_prices,
    clipped_price_bands,
    screen_sheet_prices,
)
from tillstar.sources.tables import read_lines


def brute_force_sigma_clip(prices):
    remaining, iterations = [Fraction(price) for price in prices], 0
    while True:
        mean_price, variance = mean(remaining), pvariance(remaining)
        inliers = [
            price for price in remaining if (price - mean_price) ** 2 <= 9 * variance
        ]
        if inliers == remaining:
            return (
                len(remaining),
                len(prices) - len(remaining),
                iterations,
                min(remaining),
                max(remaining),
                float(mean_price),
            )
        remaining, iterations = inliers, iterations + 1


def assert_bands_match_reference(bands_df, data_dir):
    lines = read_fact_lines(data_dir)
    prices_by_product = lines[lines.unit_price > 0].groupby("product_id").unit_price
    assert collect_by_key(bands_df, *bands_df.columns) == {
        product: brute_force_sigma_clip(group) for product, group in prices_by_product
    }


def test_bands_match_reference(spark, data_dir):
    assert_bands_match_reference(clipped_price_bands(spark, data_dir), data_dir)


@pytest.mark.parametrize("prices_per_end", [2, 100])
def test_bands_match_reference_on_edge_cases(spark, tmp_path, prices_per_end):
    prices_by_product = {
        # The highest price is exactly three standard deviations from the mean, which floating point cannot resolve.
        1: ["9999999999.98"] * 9 + ["9999999999.99"],
        2: ["9999999999.98"] * 10 + ["9999999999.99"],
        3: [10, 11, 12] * 30 + [20, 100, 1_000, 1_001, 1_002, 10**6],
        4: [*range(1_000, 1_060), 1, 2, 3, 2_000, 0, -5],
        5: [7],
    }
    data_dir = write_star_schema(
        tmp_path,
        [
            line(product=id_, price=price)
            for id_ in prices_by_product
            for price in prices_by_product[id_]
        ],
    )
    assert_bands_match_reference(
        sigma_clip_prices(read_lines(spark, data_dir), prices_per_end), data_dir
    )


def test_screening_flags_prices_far_outside_band_with_enough_history(spark, tmp_path):
    history = [line(price=price) for price in [10, 12] * 10 + [1_000]] + [
        line(product=2)
    ] * 19
    prices = {2: "15.00", 3: "15.01", 4: "8.00", 5: "7.99"}
    rows = [
        make_sheet_row(1, row_number, unit_price=price)
        for row_number, price in prices.items()
    ] * 2
    rows += [
        make_sheet_row(1, 6, product="P2", unit_price="99"),
        make_sheet_row(1, 7, unit_price="99", units="0"),
    ]

    flagged_df = screen_sheet_prices(
        spark, write_star_schema(tmp_path, history, rows=rows)
    )
    assert sorted(
        collect_rows(
            flagged_df, "source_row_number", "low_price", "high_price", "direction"
        )
    ) == [
        (3, 10, 12, "high"),
        (5, 10, 12, "low"),
    ]
