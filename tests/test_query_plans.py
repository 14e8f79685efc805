"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest

from tests.compare import assert_matches_sql
from tillstar.analytics.mix import top_products_per_seller
from tillstar.ingest.batch import deduplicate_by_source_key, stage_sheets
from tillstar.ingest.cleaning import clean_rows
from tillstar.ingest.loading import select_new_rows, load_dimensions
from tillstar.plans.recovery import concurrent_imports
from tillstar.quality.audits import audit_sample, with_running_revenue
from tillstar.quality.period import data_quality_samples
from tillstar.reports import requests
from tillstar.reports.rankings import shipping_breakdown, top_products
from tillstar.reports.summaries import period_summary
from tillstar.sources.csv_sheets import read_csv_sheets
from tillstar.sources.tables import read_lines, read_sheets, open_working_copy

# The JVM does not JIT-compile methods larger than this; they are interpreted, which is several times slower.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", [period_summary, top_products, shipping_breakdown, data_quality_samples]
)
def test_date_filter_is_pushed_down_and_columns_are_pruned(
    spark, sample_dir, plan_of, job
):
    plan = plan_of(job(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(sale_date,2025-01-01), LessThanOrEqual(sale_date,2025-12-31)"
        in plan
    )
    assert "source_file" not in plan


@pytest.mark.parametrize("job", [top_products, data_quality_samples])
def test_top_n_report_avoids_global_sort(spark, sample_dir, plan_of, job):
    plan = plan_of(job(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "job", [top_products, data_quality_samples, top_products_per_seller]
)
def test_large_dimensions_are_not_broadcast(
    spark, as_if_large, sample_dir, plan_of, job
):
    assert "Broadcast" not in plan_of(job(spark, sample_dir))


@pytest.mark.parametrize(
    "job",
    [
        requests.requested_summaries,
        requests.requested_top_products,
        requests.requested_shipping_breakdowns,
        requests.requested_quality_summaries,
        requests.requested_quality_samples,
    ],
)
def test_requests_share_one_scan_and_avoid_range_join(spark, sample_dir, plan_of, job):
    plan = plan_of(job(spark, sample_dir))
    assert plan.count("fact_sales_line.parquet") == 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_deduplication_applies_partial_window_limit_before_shuffle(
    spark, awkward_dir, scratch, plan_of
):
    accepted_df = stage_sheets(read_sheets(spark, awkward_dir), scratch).accepted_rows
    assert "row_number(), 1, Partial" in plan_of(deduplicate_by_source_key(accepted_df))


def test_load_does_not_broadcast_existing_lines(spark, awkward_dir, scratch, plan_of):
    new_rows_df = select_new_rows(
        open_working_copy(spark, awkward_dir).snapshot(),
        stage_sheets(read_sheets(spark, awkward_dir), scratch),
    )
    assert not re.search(
        r"BroadcastExchange\nInput .*source_row_number", plan_of(new_rows_df)
    )


def test_names_are_aggregated_before_dimension_join(
    spark, awkward_dir, scratch, plans_run
):
    load_dimensions(
        open_working_copy(spark, awkward_dir),
        stage_sheets(read_sheets(spark, awkward_dir), scratch),
    )
    join_subplans = [
        plan.partition("SortMergeJoin")[2]
        for plan in plans_run
        if "partial_min(serial" in plan
    ]
    assert len(join_subplans) == 3 and all(
        "partial_min(serial" in subplan for subplan in join_subplans
    )


def test_distinct_id_and_key_counts_do_not_expand_fact_rows(
    spark, awkward_dir, plan_of
):
    assert not re.search(
        r"Expand\nInput .*line_id", plan_of(concurrent_imports(spark, awkward_dir))
    )


def test_cleaning_uses_no_python_udf_or_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(clean_rows(read_sheets(spark, sample_dir).rows))
    assert "Python" not in plan and "Exchange" not in plan


def test_csv_cleaning_codegen_stays_within_jit_limit(
    spark, tmp_path, scratch, configure, plan_of
):
    (tmp_path / "sheet.csv").write_text("Time\n2026-01-19")
    raw_df = read_csv_sheets(spark, str(tmp_path), scratch).rows
    configure({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        plan_of(clean_rows(raw_df, "Europe/Paris"), "codegen"),
    )
    assert max(map(int, method_sizes)) <= MAX_JIT_METHOD_BYTES


def test_audit_sample_shuffles_lines_once(spark, as_if_large, sample_dir, plan_of):
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*line_id",
                plan_of(audit_sample(spark, sample_dir)),
            )
        )
        == 1
    )


def test_splitting_skewed_hours_preserves_running_totals(
    spark, as_if_large, awkward_dir
):
    totals_df = with_running_revenue(read_lines(spark, awkward_dir), lines_per_bucket=3)
    query = "SELECT line_id, (sum(line_total) OVER (ORDER BY sale_time, line_id))::DECIMAL(22,2) t FROM fact_sales_line"
    assert_matches_sql(
        totals_df.selectExpr("line_id", "CAST(running_total AS decimal(22,2)) t"),
        awkward_dir,
        query,
    )
