"""Reference implementations of the sales reports in DuckDB SQL, used by the tests to verify the Spark jobs."""

REVENUE = "coalesce(sum(line_total), 0)::DECIMAL(22,2) AS revenue"
UNITS = "coalesce(sum(units), 0)::DECIMAL(22,2) AS units"
MEASURES = f"{REVENUE}, {UNITS}, count(line_total) AS line_count"

# Sales lines enriched with dimension names, week and month starts, expected totals and fault flags.
SALES_CTE = """
sales AS (
    SELECT f.*, product_code, seller_name, company_name, coalesce(company_name, 'UNKNOWN') AS shipping_company,
           date_trunc('week', sale_date)::DATE AS week_start_monday,
           date_trunc('month', sale_date)::DATE AS month_start,
           round(unit_price::DECIMAL(24,2) * units, 2)::DECIMAL(24,2) AS expected_total,
           (line_total - expected_total)::DECIMAL(24,2) AS diff,
           abs(diff) > 0.05 AS mismatched, units <= 0 AS nonpositive_units,
           unit_price < 0 OR line_total < 0 AS negative_amount, f.shipping_company_id IS NULL AS missing_shipping,
           mismatched OR nonpositive_units OR negative_amount AS faulty
    FROM fact_sales_line f
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_seller USING (seller_id)
    LEFT JOIN dim_shipping_company USING (shipping_company_id)
)"""

IN_2025 = "sale_date BETWEEN '2025-01-01' AND '2025-12-31'"
_REPORT_WEEK = "sale_date BETWEEN '2026-01-19' AND '2026-01-23'"


def fault_counts_sql(mismatch_predicate: str = "mismatched") -> str:
    return f"""count(*) FILTER ({mismatch_predicate}) AS mismatched_total_count,
       count(*) FILTER (nonpositive_units) AS nonpositive_units_count,
       count(*) FILTER (negative_amount) AS negative_amount_count,
       count(*) FILTER (missing_shipping) AS missing_shipping_company_count,
       if(bool_or({mismatch_predicate} OR nonpositive_units OR negative_amount), 'warn', 'ok') AS status"""


def ranking_sql(
    label_column: str, predicate: str = "true", weekly: bool = False
) -> str:
    """Build a subquery that ranks the values of ``label_column`` in ``sales`` by revenue, overall or per week."""
    week_prefix, partition_clause = (
        ("week_start_monday,", "PARTITION BY week_start_monday") if weekly else ("", "")
    )
    return f"""(
    SELECT {week_prefix} row_number() OVER ({partition_clause} ORDER BY sum(line_total) DESC, {label_column}) AS position,
           {label_column}, {MEASURES}
    FROM sales WHERE {label_column} IS NOT NULL AND {predicate} GROUP BY {week_prefix} {label_column}
)"""


def _report_sheets_sql(predicate: str, weekly: bool) -> str:
    week_prefix = "week_start_monday," if weekly else ""
    return f"""
WITH {SALES_CTE}
SELECT {week_prefix} 'Summary' AS sheet, 1::BIGINT AS position, NULL::VARCHAR AS label, revenue, units, line_count
FROM (SELECT {week_prefix} {MEASURES} FROM sales WHERE {predicate} GROUP BY ALL)
UNION ALL SELECT {week_prefix} 'Seller_Ranking', position, seller_name, revenue, units, line_count
FROM {ranking_sql("seller_name", predicate, weekly)}
UNION ALL SELECT {week_prefix} 'Top_Products', position, product_code, revenue, units, NULL
FROM {ranking_sql("product_code", predicate, weekly)} WHERE position <= 10
UNION ALL SELECT {week_prefix} 'Shipping_Share', position, shipping_company, revenue, NULL, line_count
FROM {ranking_sql("shipping_company", predicate, weekly)}
"""


PERIOD_SUMMARY = f"""
SELECT DATE '2025-01-01' AS start_date, DATE '2025-12-31' AS end_date, {MEASURES} FROM fact_sales_line WHERE {IN_2025}
"""

PERIOD_SUMMARY_NULL_ON_EMPTY = """
SELECT start_date, end_date, sum(line_total)::DECIMAL(22,2) AS revenue, sum(units)::DECIMAL(22,2) AS units,
       count(line_id) AS line_count
FROM (VALUES (DATE '2026-01-12', DATE '2026-01-18'), (DATE '2025-08-11', DATE '2025-08-17'),
             (DATE '2026-01-18', DATE '2026-01-12')) periods (start_date, end_date)
LEFT JOIN fact_sales_line ON sale_date BETWEEN start_date AND end_date
GROUP BY ALL
"""

DAILY_SALES = f"SELECT sale_date, {MEASURES} FROM fact_sales_line GROUP BY 1"

WEEKLY_SALES = (
    f"WITH {SALES_CTE} SELECT week_start_monday, {MEASURES} FROM sales GROUP BY 1"
)

SELLER_RANKING = f"WITH {SALES_CTE} SELECT * FROM {ranking_sql('seller_name', IN_2025)}"

TOP_PRODUCTS = f"""
WITH {SALES_CTE} SELECT * EXCLUDE (line_count) FROM {ranking_sql("product_code", IN_2025)} WHERE position <= 12
"""

SHIPPING_BREAKDOWN = f"WITH {SALES_CTE} SELECT * EXCLUDE (units) FROM {ranking_sql('shipping_company', IN_2025)}"

WEEKLY_REPORT_BUNDLE = _report_sheets_sql(_REPORT_WEEK, weekly=False)

WEEKLY_REPORT_BACKFILL = _report_sheets_sql("true", weekly=True)

WEEKLY_REPORT_DIGEST = f"""
WITH {SALES_CTE}
SELECT concat_ws(chr(10),
    'Weekly Sales Report (2026-01-19 ~ 2026-01-23)',
    '- Total Revenue: $' || revenue,
    '- Total Units: ' || round_even(units, 0)::HUGEINT,
    '- Line Items: ' || line_count,
    (SELECT '- Top Seller: ' || seller_name || '  Revenue $' || revenue
     FROM {ranking_sql("seller_name", _REPORT_WEEK)} WHERE position = 1),
    (SELECT '- Top Product: ' || product_code || '  Revenue $' || revenue
            || ' (Units ' || round_even(units, 0)::HUGEINT || ')'
     FROM {ranking_sql("product_code", _REPORT_WEEK)} WHERE position = 1),
    '',
    '(Details attached: outputs/weekly_report_2026-01-19_to_2026-01-23)') AS msg
FROM (SELECT {MEASURES} FROM sales WHERE {_REPORT_WEEK})
"""

_LAST_WEEK = "sale_date > (SELECT max(sale_date) - 7 FROM fact_sales_line)"

DASHBOARD_PANELS = f"""
WITH {SALES_CTE}, recent AS (FROM sales WHERE {_LAST_WEEK})
SELECT 'summary' AS panel, 1::BIGINT AS position, 'all' AS label, {MEASURES} FROM recent
UNION ALL SELECT 'sellers', * FROM {ranking_sql("seller_name", _LAST_WEEK)}
UNION ALL SELECT 'products', * FROM {ranking_sql("product_code", _LAST_WEEK)} WHERE position <= 12
UNION ALL SELECT 'shipping', * FROM {ranking_sql("shipping_company", _LAST_WEEK)}
UNION ALL SELECT 'quality', 1, 'mismatched', {MEASURES} FROM recent WHERE mismatched
UNION ALL SELECT 'quality', 2, 'nonpositive_units', {MEASURES} FROM recent WHERE nonpositive_units
UNION ALL SELECT 'quality', 3, 'negative_amount', {MEASURES} FROM recent WHERE negative_amount
UNION ALL SELECT 'quality', 4, 'missing_shipping', {MEASURES} FROM recent WHERE missing_shipping
UNION ALL SELECT 'samples', row_number() OVER (ORDER BY sale_time, line_id) AS place, product_code, line_total, units, 1
FROM recent WHERE faulty AND product_code IS NOT NULL AND seller_name IS NOT NULL QUALIFY place <= 12
"""

EXPORTED_LINES = f"""
WITH {SALES_CTE}
SELECT line_id, strftime(sale_date, '%Y-%m') AS sale_month, sale_time, product_code, seller_name, company_name,
       unit_price, units, line_total
FROM sales
"""

_REQUESTS_CTES = r"""
parsed AS (
    SELECT request_id, report_name,
           if(start_date SIMILAR TO '(19|20|21)\d\d-\d\d-\d\d', TRY_CAST(start_date AS DATE), NULL) AS first_day,
           if(end_date SIMILAR TO '(19|20|21)\d\d-\d\d-\d\d', TRY_CAST(end_date AS DATE), NULL) AS last_day,
           report_name = 'top-products' AS is_top,
           report_name IN ('data-quality', 'data-quality-samples') AS is_quality,
           CASE WHEN row_limit IS NULL THEN if(is_top, 12, 20)
                WHEN regexp_full_match(row_limit, '\d{1,9}') THEN TRY_CAST(row_limit AS INT) END AS wanted,
           CASE WHEN tol IS NULL THEN 0.05
                WHEN regexp_full_match(tol, '\d{1,9}(\.\d{1,6})?') THEN TRY_CAST(tol AS DECIMAL(15,6)) END AS allowed
    FROM report_requests
), requests AS (
    SELECT *, CASE
        WHEN NOT (is_top OR is_quality OR report_name IN ('weekly-summary', 'seller-ranking', 'shipping-breakdown'))
            THEN 'unknown_report'
        WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
        WHEN (is_top OR is_quality) AND coalesce(wanted, 0) NOT BETWEEN 1 AND if(is_top, 50, 200) THEN 'bad_limit'
        WHEN is_quality AND (allowed IS NULL OR (report_name = 'data-quality' AND allowed > 5)) THEN 'bad_tol'
        ELSE 'ok' END AS verdict
    FROM parsed
)"""

REQUEST_VERDICTS = f"""
WITH {_REQUESTS_CTES}
SELECT request_id, verdict, if(verdict = 'ok' AND (is_top OR is_quality), wanted, NULL) AS effective_limit,
       if(verdict = 'ok' AND is_quality, allowed, NULL) AS effective_tol
FROM requests
"""

REQUESTED_SUMMARIES = f"""
WITH {_REQUESTS_CTES}
SELECT request_id, first_day AS start_date, last_day AS end_date, {MEASURES}
FROM requests LEFT JOIN fact_sales_line ON sale_date BETWEEN first_day AND last_day
WHERE verdict = 'ok' AND report_name = 'weekly-summary'
GROUP BY ALL
"""

REQUESTED_TOP_PRODUCTS = f"""
WITH {_REQUESTS_CTES}, {SALES_CTE}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY sum(line_total) DESC, product_code) AS position,
       product_code, {REVENUE}, {UNITS}
FROM requests JOIN sales ON sale_date BETWEEN first_day AND last_day
WHERE verdict = 'ok' AND is_top AND product_code IS NOT NULL
GROUP BY request_id, wanted, product_code
QUALIFY position <= wanted
"""

REQUESTED_QUALITY_SUMMARIES = f"""
WITH {_REQUESTS_CTES}, {SALES_CTE}
SELECT request_id, allowed AS tol, count(line_id) AS rows_in_range, {fault_counts_sql("abs(diff) > allowed")}
FROM requests LEFT JOIN sales ON sale_date BETWEEN first_day AND last_day
WHERE verdict = 'ok' AND report_name = 'data-quality'
GROUP BY request_id, allowed
"""

REQUESTED_SELLER_RANKINGS = f"""
WITH {_REQUESTS_CTES}, {SALES_CTE}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY sum(line_total) DESC, seller_name) AS position,
       seller_name, {MEASURES}
FROM requests JOIN sales ON sale_date BETWEEN first_day AND last_day
WHERE verdict = 'ok' AND report_name = 'seller-ranking' AND seller_name IS NOT NULL
GROUP BY request_id, seller_name
"""

REQUESTED_SHIPPING_BREAKDOWNS = f"""
WITH {_REQUESTS_CTES}, {SALES_CTE}
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY sum(line_total) DESC, shipping_company) AS position,
       shipping_company, {REVENUE}, count(*) AS line_count
FROM requests JOIN sales ON sale_date BETWEEN first_day AND last_day
WHERE verdict = 'ok' AND report_name = 'shipping-breakdown'
GROUP BY request_id, shipping_company
"""

REQUESTED_QUALITY_SAMPLES = f"""
WITH {_REQUESTS_CTES}, {SALES_CTE}
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY sale_time, line_id) AS position,
       line_id, sale_time, sale_date, product_code, seller_name, shipping_company,
       unit_price, units, line_total, expected_total, diff
FROM requests JOIN sales ON sale_date BETWEEN first_day AND last_day
WHERE verdict = 'ok' AND report_name = 'data-quality-samples' AND product_code IS NOT NULL AND seller_name IS NOT NULL
  AND (abs(diff) > allowed OR nonpositive_units OR negative_amount)
QUALIFY position <= wanted
"""
