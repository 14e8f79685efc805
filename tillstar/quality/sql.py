"""DuckDB reference queries for the quality reports and audits, used by the tests to verify the Spark jobs."""

from tillstar.reports.sql import IN_2025, REVENUE, SALES_CTE, fault_counts_sql

_SAMPLE_FILTER = "faulty AND product_code IS NOT NULL AND seller_name IS NOT NULL"

DATA_QUALITY_REPORT = f"""
WITH {SALES_CTE}
SELECT DATE '2026-01-12' AS start_date, DATE '2026-01-18' AS end_date, count(*) AS rows_in_range, {fault_counts_sql()},
       'abs(line_total - round(unit_price*units,2)) > 0.05' AS mismatch_rule, 20 AS sample_limit,
       coalesce(list(line_id ORDER BY sale_time, line_id) FILTER ({_SAMPLE_FILTER}), [])[1:20] AS sample_line_ids
FROM sales
WHERE sale_date BETWEEN '2026-01-12' AND '2026-01-18'
"""

DATA_QUALITY_SAMPLES = f"""
WITH {SALES_CTE}
SELECT row_number() OVER (ORDER BY s.sale_time, line_id) AS position, line_id,
       replace(strftime(timezone('UTC', s.sale_time), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS sale_time,
       sale_date::VARCHAR AS sale_date, product_code, seller_name, shipping_company,
       unit_price, units, line_total, expected_total, diff, count(*) OVER () AS sample_count
FROM (FROM sales WHERE {IN_2025} AND {_SAMPLE_FILTER} ORDER BY sale_time, line_id LIMIT 20) s
"""

FLAGGED_LINES = f"""
WITH {SALES_CTE}
SELECT line_id, source_file, source_row_number, sale_date, product_code, seller_name, expected_total, diff,
       mismatched, nonpositive_units, negative_amount
FROM sales
WHERE faulty
"""

UNMATCHED_IDS = f"""
WITH {SALES_CTE},
unmatched (dimension, member_id, line_total, sale_date) AS (
    SELECT 'product', product_id, line_total, sale_date FROM sales WHERE product_code IS NULL
    UNION ALL SELECT 'seller', seller_id, line_total, sale_date FROM sales WHERE seller_name IS NULL
    UNION ALL SELECT 'shipping_company', shipping_company_id, line_total, sale_date FROM sales
              WHERE company_name IS NULL AND NOT missing_shipping
)
SELECT dimension, member_id, count(*) AS line_count, {REVENUE},
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM unmatched
GROUP BY ALL
"""

QUALITY_BY_SOURCE_FILE = f"""
WITH {SALES_CTE}
SELECT source_file, count(*) AS line_count, {fault_counts_sql()},
       sum(if(diff > 0.05, diff, 0))::DECIMAL(34,2) AS overcharged,
       sum(if(diff < -0.05, -diff, 0))::DECIMAL(34,2) AS undercharged
FROM sales
GROUP BY source_file
"""

TOLERANCE_SWEEP = f"""
WITH {SALES_CTE}
SELECT month_start, tol, count(*) AS line_count, count(*) FILTER (abs(diff) > tol) AS mismatched_count,
       sum(if(abs(diff) > tol, abs(diff), 0))::DECIMAL(34,2) AS gap_sum
FROM (SELECT month_start, diff, unnest([0, 0.01, 0.05, 0.10, 0.50, 1, 5])::DECIMAL(3,2) AS tol FROM sales)
GROUP BY month_start, tol
"""

INTEGRITY_VIOLATIONS = """
WITH members (dimension, id, name) AS (
    SELECT 1, product_id, product_code FROM dim_product
    UNION ALL SELECT 2, seller_id, seller_name FROM dim_seller
    UNION ALL SELECT 3, shipping_company_id, company_name FROM dim_shipping_company
), lines AS (FROM fact_sales_line),
checks (check_name, violations) AS (
    SELECT 'unmatched_product', count(product_id) FROM lines ANTI JOIN dim_product USING (product_id)
    UNION ALL SELECT 'unmatched_seller', count(seller_id) FROM lines ANTI JOIN dim_seller USING (seller_id)
    UNION ALL SELECT 'unmatched_shipping_company', count(shipping_company_id)
              FROM lines ANTI JOIN dim_shipping_company USING (shipping_company_id)
    UNION ALL SELECT 'negative_unit_price', count(*) FROM lines WHERE unit_price < 0
    UNION ALL SELECT 'nonpositive_units', count(*) FROM lines WHERE units <= 0
    UNION ALL SELECT 'negative_line_total', count(*) FROM lines WHERE line_total < 0
    UNION ALL SELECT 'wrong_sale_date', count(*) FROM lines
              WHERE sale_date IS DISTINCT FROM timezone('UTC', sale_time)::DATE
    UNION ALL SELECT 'duplicate_line_id', count(*) - count(DISTINCT [line_id]) FROM lines
    UNION ALL SELECT 'duplicate_source_key', count(*) - count(DISTINCT (source_file, source_row_number)) FROM lines
    UNION ALL SELECT 'duplicate_dimension_id', count(*) - count(DISTINCT (dimension, id)) FROM members
    UNION ALL SELECT 'duplicate_dimension_name', count(*) - count(DISTINCT (dimension, name)) FROM members
    UNION ALL SELECT 'blank_dimension_name', count(*) FROM members WHERE replace(name, ' ', '') = ''
)
SELECT *, violations = 0 AS passed FROM checks
"""

REPORT_TIE_OUT = f"""
WITH {SALES_CTE}
SELECT week_start_monday, sum(line_total)::DECIMAL(22,2) AS summary_revenue,
       sum(if(seller_name IS NULL, 0, line_total))::DECIMAL(22,2) AS seller_revenue,
       sum(if(product_code IS NULL, 0, line_total))::DECIMAL(22,2) AS product_revenue,
       sum(if(shipping_company = 'UNKNOWN', 0, line_total))::DECIMAL(22,2) AS named_shipping_revenue,
       sum(if(shipping_company = 'UNKNOWN', line_total, 0))::DECIMAL(22,2) AS unknown_shipping_revenue,
       count(*) FILTER (seller_name IS NULL OR product_code IS NULL) AS lost_lines, lost_lines = 0 AS tied
FROM sales
GROUP BY week_start_monday
"""

SOURCE_ROW_GAPS = """
SELECT source_file,
       lag(source_row_number, 1, 1) OVER (PARTITION BY source_file ORDER BY source_row_number) + 1 AS first_missing,
       source_row_number - 1 AS last_missing, (last_missing - first_missing + 1)::BIGINT AS missing_rows
FROM fact_sales_line
WHERE source_row_number >= 2
QUALIFY missing_rows > 0
"""

AUDIT_SAMPLE = """
SELECT *, ((running_total * 100)::HUGEINT // 1000000 - ((running_total - line_total) * 100)::HUGEINT // 1000000)::BIGINT
          AS hits
FROM (
    SELECT line_id, source_file, source_row_number, line_total,
           (sum(line_total) OVER (ORDER BY sale_time, line_id))::DECIMAL(22,2) AS running_total
    FROM fact_sales_line WHERE line_total > 0
)
WHERE hits > 0
"""
