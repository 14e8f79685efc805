"""Compare sketch estimates with exact results, including on a dataset large enough to force approximation."""

import numpy as np
import pytest

from tests.compare import run_sql
from tests.tables import line, collect_rows, write_star_schema
from tillstar.analytics.estimates import (
    approx_active_counts,
    approx_frequent_products,
    approx_line_total_quantiles,
)
from tillstar.reports.sql import SALES_CTE


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write one month of sales with some products near the frequency threshold and a long tail of rare products."""
    rng = np.random.default_rng(6)
    n_lines = 60_000
    products = rng.integers(100, 10**6, n_lines)
    injected_products = np.repeat(range(1, 12), [n_lines // 3, *[300] * 5, *[239] * 5])
    products[rng.permutation(n_lines)[: len(injected_products)]] = injected_products
    rows = zip(
        rng.integers(10, 20, n_lines),
        products,
        rng.integers(1, 9_000, n_lines),
        rng.pareto(1.5, n_lines),
    )
    lines = [
        line(f"2025-06-{day}", product, seller, price=100 * price)
        for day, product, seller, price in rows
    ]
    return write_star_schema(tmp_path_factory.mktemp("crowded"), lines)


@pytest.fixture(params=["sample", "awkward", "empty", "crowded"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_dir")


def query_exact_results(data_dir, query):
    """Run a query against the ``sales`` CTE and return its rows keyed by the first two columns."""
    rows = [
        tuple(row.values())
        for row in run_sql(data_dir, f"WITH {SALES_CTE} {query}").to_pylist()
    ]
    return {row[:2]: row[2:] for row in rows}


def test_distinct_counts_are_within_five_percent(spark, folder):
    count_exprs = "count(*), count(DISTINCT product_id), count(DISTINCT seller_id), count(DISTINCT (seller_id, product_id))"
    expected = query_exact_results(
        folder,
        f"""SELECT 'day', sale_date, {count_exprs} FROM sales GROUP BY 2
            UNION ALL SELECT 'week', week_start_monday, {count_exprs} FROM sales GROUP BY 2
            UNION ALL SELECT 'month', month_start, {count_exprs} FROM sales GROUP BY 2
            UNION ALL SELECT 'all', min(sale_date), {count_exprs} FROM sales HAVING count(*) > 0""",
    )
    estimates = collect_rows(approx_active_counts(spark, folder))

    assert sorted(row[:3] for row in estimates) == sorted(
        (*period, values[0]) for period, values in expected.items()
    )
    for row in estimates:
        assert row[3:] == pytest.approx(expected[row[:2]][1:], rel=0.05, abs=2)


def test_quantiles_are_observed_totals_within_rank_error_bound(spark, folder):
    expected = query_exact_results(
        folder,
        "SELECT month_start, shipping_company, list(line_total) FROM sales GROUP BY ALL",
    )
    estimates = collect_rows(approx_line_total_quantiles(spark, folder))

    assert sorted(row[:2] for row in estimates) == sorted(expected)
    for month, company, count, *quantiles in estimates:
        (totals,) = expected[month, company]
        assert count == len(totals) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in totals
            assert (
                sum(total < value for total in totals)
                <= (probability + 0.001) * count + 1
            )
            assert (
                sum(total <= value for total in totals)
                >= (probability - 0.001) * count - 1
            )


def test_finds_all_frequent_products_and_excludes_rare_products(spark, folder):
    expected = query_exact_results(
        folder,
        """SELECT month_start, product_id, count(*), (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT
           FROM sales GROUP BY 1, 2""",
    )
    estimates = collect_rows(approx_frequent_products(spark, folder))

    assert {
        key
        for key, (count, month_count) in expected.items()
        if 200 * count >= month_count
    } <= {row[:2] for row in estimates}
    for month, product, estimate, reported_month_count in estimates:
        count, month_count = expected[month, product]
        assert (
            reported_month_count == month_count
            and 250 * count >= month_count
            and abs(estimate - count) <= month_count / 1000
        )
