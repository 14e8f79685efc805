"""DuckDB reference queries that give tests the expected results of warehouse setup and the rollup refresh."""

from tillstar.reports.sql import MEASURES, REVENUE

WAREHOUSE_INVENTORY = f"""
SELECT 'fact_sales_line' AS object_name, count(*) AS row_count, {REVENUE} FROM fact_sales_line
UNION ALL SELECT 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'dim_seller', count(*), NULL FROM dim_seller
UNION ALL SELECT 'dim_shipping_company', count(*), NULL FROM dim_shipping_company
UNION ALL SELECT 'vw_daily_sales', count(DISTINCT sale_date), {REVENUE} FROM fact_sales_line
UNION ALL SELECT 'vw_weekly_sales', count(DISTINCT date_trunc('week', sale_date)), {REVENUE} FROM fact_sales_line
"""

REFRESHED_ROLLUPS = f"""
WITH batches AS (
    SELECT *, CASE WHEN ingested_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 0
                   WHEN ingested_at < TIMESTAMPTZ '2026-01-19 00:00:00+00' THEN 1 ELSE 2 END AS batch
    FROM fact_sales_line
)
SELECT 'day' AS grain, sale_date AS period_start, {MEASURES}, max(batch) AS last_batch FROM batches GROUP BY 2
UNION ALL SELECT 'week', date_trunc('week', sale_date)::DATE, {MEASURES}, max(batch) FROM batches GROUP BY 2
"""
