"""DuckDB reference queries that give tests the expected final contents of each streaming job's tables."""

from tillstar.ingest.sql import build_sheet_ctes
from tillstar.reports.sql import (
    MEASURES,
    REVENUE,
    SALES_CTE,
    fault_counts_sql,
    ranking_sql,
)

FINAL_DAILY_SALES = f"""
SELECT sale_date, {MEASURES}, max(ingested_at) AS last_ingested_at FROM fact_sales_line GROUP BY 1
"""

WEEKLY_SELLER_LEADERS = f"WITH {SALES_CTE} SELECT * FROM {ranking_sql('seller_name', weekly=True)} WHERE position <= 10"

TRAILING_SHIPPING = f"""
WITH {SALES_CTE}
SELECT end_date, shipping_company, {REVENUE}, count(*) AS line_count
FROM (SELECT shipping_company, line_total, sale_date + unnest([0, 1, 2, 3, 4, 5, 6]) AS end_date FROM sales)
GROUP BY ALL
"""

DAILY_QUALITY = f"WITH {SALES_CTE} SELECT sale_date, count(*) AS line_count, {fault_counts_sql()} FROM sales GROUP BY sale_date"

PRICE_JUMPS = """
SELECT line_id, product_id, unit_price,
       lag(line_id) OVER arrival AS previous_line_id, lag(unit_price) OVER arrival AS previous_price
FROM fact_sales_line
WHERE unit_price > 0
WINDOW arrival AS (PARTITION BY product_id ORDER BY ingested_at, line_id)
QUALIFY unit_price > 2 * previous_price OR 2 * unit_price < previous_price
"""

UPLOAD_STATUS = f"""
WITH {build_sheet_ctes()}
SELECT upload_id,
       CASE WHEN u.status IS NULL THEN 'no_upload' WHEN u.status = 'bad_header' THEN 'bad_header'
            WHEN u.status = 'imported' THEN 'sound' ELSE 'faulty' END AS status,
       count(*) AS row_count, count(*) FILTER (row_condition = 'good') AS good_rows,
       count(*) FILTER (row_condition = 'incomplete') AS incomplete_rows,
       row_count - good_rows - incomplete_rows AS faulty_rows,
       min(source_row_number) FILTER (row_condition NOT IN ('good', 'incomplete')) AS first_faulty_row
FROM cleaned LEFT JOIN uploads u USING (upload_id)
GROUP BY upload_id, u.status
"""
