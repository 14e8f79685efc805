"""Check that every job expressible in SQL matches its reference query on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, assert_tables_equal, run_sql
from tillstar.analytics import baskets, mix, prices, trends
from tillstar.analytics import sql as analytics_sql
from tillstar.duplicates import files, names, sales
from tillstar.duplicates import sql as duplicates_sql
from tillstar.ingest import checks, conflicts
from tillstar.ingest import sql as ingest_sql
from tillstar.maintenance import rollups, setup
from tillstar.maintenance import sql as maintenance_sql
from tillstar.models import demand
from tillstar.models import sql as models_sql
from tillstar.plans import folders, imports, recovery
from tillstar.plans import sql as plans_sql
from tillstar.quality import audits, period, worklists
from tillstar.quality import sql as quality_sql
from tillstar.reports import dashboard, export, rankings, requests, summaries, weekly
from tillstar.reports import sql as reports_sql
from tillstar.sources.scratch import scratch_scope
from tillstar.streaming import alerts, figures, uploads
from tillstar.streaming import sql as streaming_sql

EXPECTED_SQL_BY_JOB = {
    setup.create_warehouse: maintenance_sql.WAREHOUSE_INVENTORY,
    rollups.rollup_incremental_refresh: maintenance_sql.REFRESHED_ROLLUPS,
    imports.import_sheets: plans_sql.INSERTED_LINES,
    imports.import_run_log: plans_sql.IMPORT_RUN_LOG,
    imports.import_with_quarantine: plans_sql.QUARANTINE_OUTCOMES,
    imports.merge_corrections: plans_sql.MERGED_CORRECTIONS,
    imports.reload_source_files: plans_sql.RELOADED_FILE_TOTALS,
    imports.import_and_reissue_reports: plans_sql.REISSUED_WEEKS,
    folders.import_csv_folder: plans_sql.LINES_FROM_CSV_FILES,
    folders.csv_row_lineage: plans_sql.CSV_ROW_LINEAGE,
    recovery.import_restart_after_stop: plans_sql.FILE_TOTALS_AFTER_IMPORT,
    recovery.concurrent_imports: plans_sql.TABLE_COUNTS_AFTER_IMPORT,
    recovery.undo_import: plans_sql.UNDONE_AND_RELOADED_ITEMS,
    recovery.reset_and_rebuild: plans_sql.REBUILT_MEMBERS,
    checks.csv_header_check: ingest_sql.CSV_HEADER_CHECK,
    checks.clean_sheet_rows: ingest_sql.CLEAN_SHEET_ROWS,
    checks.refused_uploads: ingest_sql.REFUSED_UPLOADS,
    checks.bad_time_samples: ingest_sql.BAD_TIME_SAMPLES,
    checks.dropped_rows: ingest_sql.DROPPED_ROWS,
    checks.amount_faults: ingest_sql.AMOUNT_FAULTS,
    checks.price_warnings: ingest_sql.PRICE_WARNINGS,
    checks.local_time_to_sale_date: ingest_sql.LOCAL_TIME_TO_SALE_DATE,
    checks.sheet_column_profile: ingest_sql.SHEET_COLUMN_PROFILE,
    conflicts.resent_row_drift: ingest_sql.RESENT_ROW_DRIFT,
    conflicts.file_name_collisions: ingest_sql.FILE_NAME_COLLISIONS,
    summaries.period_summary: reports_sql.PERIOD_SUMMARY,
    summaries.period_summary_null_on_empty: reports_sql.PERIOD_SUMMARY_NULL_ON_EMPTY,
    summaries.daily_sales: reports_sql.DAILY_SALES,
    summaries.weekly_sales: reports_sql.WEEKLY_SALES,
    rankings.seller_ranking: reports_sql.SELLER_RANKING,
    rankings.top_products: reports_sql.TOP_PRODUCTS,
    rankings.shipping_breakdown: reports_sql.SHIPPING_BREAKDOWN,
    weekly.weekly_report_bundle: reports_sql.WEEKLY_REPORT_BUNDLE,
    weekly.weekly_report_digest: reports_sql.WEEKLY_REPORT_DIGEST,
    weekly.weekly_report_backfill: reports_sql.WEEKLY_REPORT_BACKFILL,
    dashboard.dashboard_refresh: reports_sql.DASHBOARD_PANELS,
    export.export_lines_csv: reports_sql.EXPORTED_LINES,
    requests.request_validation: reports_sql.REQUEST_VERDICTS,
    requests.requested_summaries: reports_sql.REQUESTED_SUMMARIES,
    requests.requested_top_products: reports_sql.REQUESTED_TOP_PRODUCTS,
    requests.requested_quality_summaries: reports_sql.REQUESTED_QUALITY_SUMMARIES,
    requests.requested_seller_rankings: reports_sql.REQUESTED_SELLER_RANKINGS,
    requests.requested_shipping_breakdowns: reports_sql.REQUESTED_SHIPPING_BREAKDOWNS,
    requests.requested_quality_samples: reports_sql.REQUESTED_QUALITY_SAMPLES,
    period.data_quality_report: quality_sql.DATA_QUALITY_REPORT,
    period.data_quality_samples: quality_sql.DATA_QUALITY_SAMPLES,
    worklists.flagged_lines: quality_sql.FLAGGED_LINES,
    worklists.unmatched_ids: quality_sql.UNMATCHED_IDS,
    worklists.quality_by_source_file: quality_sql.QUALITY_BY_SOURCE_FILE,
    worklists.tolerance_sweep: quality_sql.TOLERANCE_SWEEP,
    audits.star_integrity_audit: quality_sql.INTEGRITY_VIOLATIONS,
    audits.report_tie_out: quality_sql.REPORT_TIE_OUT,
    audits.source_row_gaps: quality_sql.SOURCE_ROW_GAPS,
    audits.audit_sample: quality_sql.AUDIT_SAMPLE,
    sales.purge_copied_lines: duplicates_sql.COPIED_LINES,
    files.similar_source_files: duplicates_sql.SIMILAR_SOURCE_FILES,
    files.copied_file_families: duplicates_sql.COPIED_FILE_FAMILIES,
    names.merge_product_variants: duplicates_sql.MERGED_PRODUCTS,
    names.seller_alias_groups: duplicates_sql.SELLER_ALIAS_GROUPS,
    trends.weekly_restatements: analytics_sql.WEEKLY_RESTATEMENTS,
    trends.seller_rank_moves: analytics_sql.SELLER_RANK_MOVES,
    trends.seller_revenue_spikes: analytics_sql.SELLER_REVENUE_SPIKES,
    trends.trailing_week_series: analytics_sql.TRAILING_WEEK_SERIES,
    trends.seller_cohort_retention: analytics_sql.SELLER_COHORT_RETENTION,
    mix.top_products_per_seller: analytics_sql.TOP_PRODUCTS_PER_SELLER,
    mix.revenue_subtotals: analytics_sql.REVENUE_SUBTOTALS,
    mix.product_abc_classes: analytics_sql.PRODUCT_ABC_CLASSES,
    mix.price_volume_bridge: analytics_sql.PRICE_VOLUME_BRIDGE,
    baskets.products_sold_together: analytics_sql.PRODUCTS_SOLD_TOGETHER,
    prices.price_outliers: analytics_sql.PRICE_OUTLIERS,
    prices.product_price_history: analytics_sql.PRODUCT_PRICE_HISTORY,
    demand.price_elasticity: models_sql.PRICE_ELASTICITY,
    uploads.stream_import: plans_sql.INSERTED_LINES,
    uploads.stream_upload_validation: streaming_sql.UPLOAD_STATUS,
    figures.stream_daily_sales: streaming_sql.FINAL_DAILY_SALES,
    figures.stream_weekly_seller_leaders: streaming_sql.WEEKLY_SELLER_LEADERS,
    figures.stream_trailing_shipping: streaming_sql.TRAILING_SHIPPING,
    alerts.stream_quality_monitor: streaming_sql.DAILY_QUALITY,
    alerts.stream_price_jumps: streaming_sql.PRICE_JUMPS,
}


@pytest.fixture(scope="class")
def results(request, session, data_dirs):
    """Yield a future for each selected test case. Cases run concurrently, as one small job leaves most cores idle."""

    def run_job(job, data_dir):
        with scratch_scope(session):
            return job(session, data_dir).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    cases = [
        (params["job"], data_dirs[params["data_dir"]]) for params in selected_params
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_job, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


class TestEveryJob:
    @pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
    def test_matches_reference_sql(self, results, data_dir, job):
        assert_tables_equal(
            results[job, data_dir].result(), run_sql(data_dir, EXPECTED_SQL_BY_JOB[job])
        )


@pytest.mark.parametrize(
    "job",
    [
        imports.import_sheets,
        rankings.seller_ranking,
        trends.seller_rank_moves,
        mix.product_abc_classes,
        prices.price_outliers,
        audits.audit_sample,
        alerts.stream_price_jumps,
    ],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql_when_groups_span_many_tasks(
    spark, as_if_large, awkward_dir, job
):
    assert_matches_sql(job(spark, awkward_dir), awkward_dir, EXPECTED_SQL_BY_JOB[job])
