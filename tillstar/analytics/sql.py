"""DuckDB reference queries for the sales history analytics, used by the tests to verify the Spark jobs."""

from tillstar.reports.sql import MEASURES, REVENUE, SALES_CTE, UNITS, ranking_sql

WEEKLY_RESTATEMENTS = f"""
WITH {SALES_CTE}
SELECT week_start_monday,
       count(*) FILTER (NOT late) AS reported_lines, sum(if(late, 0, line_total))::DECIMAL(22,2) AS reported_revenue,
       count(*) FILTER (late) AS late_lines, sum(if(late, line_total, 0))::DECIMAL(22,2) AS late_revenue,
       sum(line_total)::DECIMAL(22,2) AS final_revenue,
       max(timezone('UTC', ingested_at)::DATE - sale_date)::INT AS max_lag_days
FROM (SELECT *, timezone('UTC', ingested_at) >= week_start_monday + INTERVAL 8 DAY AS late FROM sales)
GROUP BY week_start_monday
"""

SELLER_RANK_MOVES = f"""
WITH {SALES_CTE}, league AS {ranking_sql("seller_name", weekly=True)}
SELECT this.week_start_monday, this.seller_name, this.revenue, this.position, prior.position AS previous_position,
       prior.position - this.position AS places_gained, (this.revenue - prior.revenue)::DECIMAL(22,2) AS revenue_change
FROM league this
LEFT JOIN league prior ON prior.seller_name = this.seller_name AND prior.week_start_monday = this.week_start_monday - 7
"""

SELLER_REVENUE_SPIKES = f"""
WITH days AS (SELECT seller_id, sale_date, {REVENUE} FROM fact_sales_line GROUP BY ALL)
SELECT d.seller_id, d.sale_date, d.revenue, count(*) AS prior_days, sum(p.revenue)::DECIMAL(22,2) AS prior_revenue
FROM days d JOIN days p ON p.seller_id = d.seller_id AND d.sale_date - p.sale_date BETWEEN 1 AND 28
GROUP BY d.seller_id, d.sale_date, d.revenue
HAVING prior_days >= 7 AND prior_revenue > 0 AND d.revenue * prior_days > 5 * prior_revenue
"""

TRAILING_WEEK_SERIES = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS end_date
    FROM fact_sales_line
), periods AS (
    SELECT end_date, {MEASURES}, count(DISTINCT seller_id) AS active_sellers
    FROM calendar LEFT JOIN fact_sales_line ON sale_date BETWEEN end_date - 6 AND end_date
    GROUP BY end_date
)
SELECT *, lag(revenue, 7, 0) OVER (ORDER BY end_date) AS previous_revenue FROM periods
"""

SELLER_COHORT_RETENTION = f"""
WITH {SALES_CTE},
lines AS (SELECT *, min(month_start) OVER (PARTITION BY seller_id) AS first_month FROM sales),
grid AS (
    SELECT cohort_month, cohort_size,
           unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month_start) FROM sales))))::INT
               AS months_since
    FROM (SELECT first_month AS cohort_month, count(DISTINCT seller_id) AS cohort_size FROM lines GROUP BY 1)
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT seller_id) AS active_sellers, {REVENUE}
FROM grid LEFT JOIN lines ON first_month = cohort_month AND date_diff('month', first_month, month_start) = months_since
GROUP BY ALL
"""

TOP_PRODUCTS_PER_SELLER = f"""
WITH {SALES_CTE}
SELECT seller_name,
       row_number() OVER (PARTITION BY seller_name ORDER BY sum(line_total) DESC, product_code) AS position,
       product_code, {REVENUE}, {UNITS},
       sum(line_total) / nullif(sum(sum(line_total)) OVER (PARTITION BY seller_name), 0) AS revenue_share
FROM sales
WHERE seller_name IS NOT NULL AND product_code IS NOT NULL
GROUP BY seller_name, product_code
QUALIFY position <= 10
"""

REVENUE_SUBTOTALS = f"""
WITH {SALES_CTE}
SELECT month_start, seller_name, shipping_company, {MEASURES}
FROM sales
WHERE seller_name IS NOT NULL
GROUP BY CUBE (month_start, seller_name, shipping_company)
HAVING line_count > 0
"""

PRODUCT_ABC_CLASSES = f"""
WITH ranked AS (
    SELECT product_code, row_number() OVER best_first AS position, revenue,
           (sum(greatest(revenue, 0)) OVER best_first - greatest(revenue, 0))::DECIMAL(22,2) AS revenue_ahead,
           sum(greatest(revenue, 0)) OVER () AS whole
    FROM (SELECT product_code, {REVENUE} FROM dim_product LEFT JOIN fact_sales_line USING (product_id) GROUP BY 1)
    WINDOW best_first AS (ORDER BY revenue DESC, product_code)
)
SELECT * EXCLUDE (whole),
       CASE WHEN revenue <= 0 THEN 'N' WHEN 100 * revenue_ahead < 80 * whole THEN 'A'
            WHEN 100 * revenue_ahead < 95 * whole THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

PRICE_VOLUME_BRIDGE = f"""
WITH {SALES_CTE},
this AS (
    SELECT product_id, month_start, sum(line_total) AS r1, sum(units) AS u1
    FROM sales WHERE units > 0 AND line_total >= 0 GROUP BY ALL
), prior AS (SELECT product_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, r1 AS r0, u1 AS u0 FROM this)
SELECT month_start, sum(r1)::DECIMAL(22,2) AS revenue, coalesce(sum(r0), 0)::DECIMAL(22,2) AS previous_revenue,
       sum(if(r0 IS NULL, r1, 0))::DECIMAL(22,2) AS gained_revenue,
       sum(if(r1 IS NULL, r0, 0))::DECIMAL(22,2) AS lost_revenue,
       coalesce(sum((u1 - u0) * r0 / u0), 0) AS volume_effect, coalesce(sum(r1 - u1 * r0 / u0), 0) AS price_effect
FROM this FULL JOIN prior USING (product_id, month_start)
GROUP BY month_start
HAVING count(r1) > 0
"""

PRODUCTS_SOLD_TOGETHER = """
WITH bought AS (SELECT DISTINCT seller_id, sale_time, product_id FROM fact_sales_line WHERE units > 0),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS purchases FROM bought)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS pair_count,
       a.purchases AS count_a, b.purchases AS count_b,
       count(*) * (SELECT count(DISTINCT (seller_id, sale_time)) FROM bought) / (a.purchases * b.purchases) AS lift
FROM counted a JOIN counted b USING (seller_id, sale_time)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.purchases, b.purchases
HAVING count(*) >= 3
"""

PRICE_OUTLIERS = """
WITH medians AS (
    SELECT product_id, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price,
           count(*) AS product_lines
    FROM fact_sales_line WHERE unit_price > 0 GROUP BY product_id
)
SELECT line_id, product_id, unit_price, median_price, product_lines,
       if(unit_price > median_price, 'high', 'low') AS direction
FROM fact_sales_line JOIN medians USING (product_id)
WHERE unit_price > 0 AND product_lines >= 5 AND (unit_price > 3 * median_price OR 3 * unit_price < median_price)
"""

PRODUCT_PRICE_HISTORY = """
WITH days AS (
    SELECT product_id, sale_date, unit_price
    FROM fact_sales_line WHERE unit_price > 0 AND units > 0 GROUP BY product_id, sale_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_id, sale_date ORDER BY count(*) DESC, unit_price DESC) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY sale_date)
              - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY sale_date) AS run
    FROM days
)
SELECT product_id, min(sale_date) AS valid_from,
       lead(min(sale_date)) OVER (PARTITION BY product_id ORDER BY min(sale_date)) AS valid_until,
       unit_price, count(*) AS selling_days
FROM runs
GROUP BY product_id, unit_price, run
"""
