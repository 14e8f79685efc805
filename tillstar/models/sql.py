"""DuckDB reference SQL used by the tests for price elasticity, the only model with a unique exact solution."""

PRICE_ELASTICITY = """
SELECT product_id, count(*) AS line_count,
       if(count(DISTINCT units) = 1, 0, regr_slope(ln(units), ln(unit_price))) AS elasticity,
       regr_intercept(ln(units), ln(unit_price)) AS intercept
FROM fact_sales_line
WHERE units > 0 AND unit_price > 0
GROUP BY product_id
HAVING count(*) >= 20 AND count(DISTINCT unit_price) >= 3
"""
