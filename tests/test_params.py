"""Tests that periods, limits and tolerances are validated before any data is read."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tillstar.params import (
    UNCAPPED_TOLERANCE,
    CAPPED_TOLERANCE,
    PRODUCT_LIMIT,
    SAMPLE_LIMIT,
    ParameterError,
    Period,
)
from tillstar.quality.audits import audit_sample
from tillstar.quality.period import data_quality_report, data_quality_samples
from tillstar.reports.dashboard import dashboard_refresh
from tillstar.reports.rankings import seller_ranking, shipping_breakdown, top_products
from tillstar.reports.summaries import period_summary
from tillstar.reports.weekly import weekly_report_bundle, weekly_report_digest


@pytest.mark.parametrize(
    "text",
    ["2025-02-29", "2025-1-01", "20250101", "2025-W01-1", " 2025-01-01", "", None],
)
def test_rejects_malformed_date(text):
    with pytest.raises(ParameterError):
        Period.parse(text, "2025-12-31")


def test_trailing_period_includes_end_date():
    assert Period.trailing(7, "2026-01-03") == Period(
        date(2025, 12, 28), date(2026, 1, 3)
    )


def test_trailing_period_ends_today_by_default():
    assert (
        datetime.now(UTC).date() <= Period.trailing(7).end <= datetime.now(UTC).date()
    )


@pytest.mark.parametrize("rule, most", [(PRODUCT_LIMIT, 50), (SAMPLE_LIMIT, 200)])
def test_limit_bounds_are_inclusive(rule, most):
    assert (rule.check(1), rule.check(most)) == (1, most)
    for limit in (0, most + 1, 2.0, "3", True):
        with pytest.raises(ParameterError):
            rule.check(limit)


def test_tolerance_is_parsed_as_exact_decimal():
    assert CAPPED_TOLERANCE.check(0.1) == Decimal("0.1")
    assert (
        CAPPED_TOLERANCE.check(0),
        CAPPED_TOLERANCE.check("5"),
        UNCAPPED_TOLERANCE.check(600),
    ) == (0, 5, 600)


@pytest.mark.parametrize(
    "job, options",
    [
        (period_summary, {"start_date": "01/01/2025"}),
        (seller_ranking, {"end_date": "2025-13-01"}),
        (shipping_breakdown, {"end_date": "soon"}),
        (top_products, {"limit": 51}),
        (data_quality_report, {"tolerance": "5.01"}),
        (data_quality_report, {"limit": 0}),
        (data_quality_samples, {"tolerance": -0.01}),
        (data_quality_samples, {"tolerance": "NaN"}),
        (data_quality_samples, {"limit": 201}),
        (dashboard_refresh, {"last_day": "today"}),
        (dashboard_refresh, {"top_count": 0}),
        (weekly_report_bundle, {"file_format": "pdf"}),
        (weekly_report_digest, {"start_date": "2026-01-32"}),
        (audit_sample, {"interval": 0}),
    ],
)
def test_job_rejects_invalid_parameter(spark, empty_dir, job, options):
    with pytest.raises(ParameterError):
        job(spark, empty_dir, **options)
