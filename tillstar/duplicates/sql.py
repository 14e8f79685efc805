"""Brute-force DuckDB reference queries for duplicate detection. They compare all pairs, so use them only in tests."""

from string import ascii_lowercase, ascii_uppercase

from tillstar.reports.sql import REVENUE

_SALE_KEY = "sale_time, product_id, seller_id, unit_price, units, line_total"

_FILE_OVERLAP_CTES = f"""
holdings AS (SELECT DISTINCT source_file, ({_SALE_KEY}) AS sale FROM fact_sales_line),
sized AS (SELECT *, count(*) OVER (PARTITION BY source_file) AS size FROM holdings),
file_pairs AS (
    SELECT a.source_file AS file_a, b.source_file AS file_b, count(*) AS shared_sales,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.sale = b.sale AND a.source_file <> b.source_file
    GROUP BY a.source_file, b.source_file, a.size, b.size
)"""

COPIED_LINES = f"""
SELECT line_id, source_file, sale_date, line_total,
       first(line_id) OVER same_sale AS kept_line_id, first(source_file) OVER same_sale AS kept_source_file
FROM fact_sales_line
WINDOW same_sale AS (PARTITION BY {_SALE_KEY} ORDER BY ingested_at, line_id)
QUALIFY source_file <> kept_source_file
"""

SIMILAR_SOURCE_FILES = f"WITH {_FILE_OVERLAP_CTES} SELECT * FROM file_pairs WHERE file_a < file_b AND similarity >= 0.5"

COPIED_FILE_FAMILIES = f"""
WITH RECURSIVE {_FILE_OVERLAP_CTES},
links AS (FROM file_pairs WHERE shared_sales >= 2),
reach (source_file, other) AS (
    SELECT file_a, file_a FROM links
    UNION SELECT source_file, file_b FROM reach JOIN links ON other = file_a
), members AS (SELECT source_file, min(other) AS family_file FROM reach GROUP BY 1),
families AS (
    SELECT family_file, count(DISTINCT source_file) AS family_size, count(*) AS family_lines,
           count(DISTINCT ({_SALE_KEY})) AS family_sales
    FROM members JOIN fact_sales_line USING (source_file) GROUP BY 1
)
SELECT source_file, (SELECT count(*) FROM links WHERE file_a = source_file) AS linked_files, families.*
FROM members JOIN families USING (family_file)
"""

MERGED_PRODUCTS = f"""
WITH survivors AS (
    SELECT product_id, first(product_id) OVER variants AS kept_id, first(product_code) OVER variants AS kept_code
    FROM dim_product
    WINDOW variants AS (
        PARTITION BY translate(product_code, '{ascii_uppercase} -', '{ascii_lowercase}')
        ORDER BY created_at, product_id)
)
SELECT kept_id AS product_id, kept_code AS product_code, count(DISTINCT s.product_id) - 1 AS merged_products,
       count(line_id) FILTER (s.product_id <> kept_id) AS moved_lines, count(line_id) AS line_count, {REVENUE}
FROM survivors s LEFT JOIN fact_sales_line f ON s.product_id = f.product_id
GROUP BY kept_id, kept_code
"""

# DuckDB's levenshtein operates on bytes, so single code point edits are matched explicitly.
SELLER_ALIAS_GROUPS = f"""
WITH RECURSIVE folded AS (
    SELECT seller_id, translate(seller_name, '{ascii_uppercase}', '{ascii_lowercase}') AS name FROM dim_seller
), shortened AS (
    SELECT seller_id, place, left(name, place) || substr(name, place + 2) AS name
    FROM (SELECT *, unnest(range(length(name))) AS place FROM folded)
), links (a, b) AS (
    SELECT a.seller_id, b.seller_id FROM shortened a JOIN shortened b USING (place, name)
    UNION SELECT a.seller_id, b.seller_id FROM shortened a JOIN folded b USING (name)
    UNION SELECT a.seller_id, b.seller_id FROM folded a JOIN shortened b USING (name)
), reach (origin, other) AS (
    SELECT seller_id, seller_id FROM dim_seller
    UNION SELECT origin, b FROM reach JOIN links ON other = a
)
SELECT origin AS seller_id, first(other ORDER BY created_at, other) AS group_seller_id,
       first(seller_name ORDER BY created_at, other) AS group_name, count(*) AS group_size,
       coalesce(sum(revenue), 0)::DECIMAL(22,2) AS group_revenue
FROM reach
JOIN dim_seller s ON other = s.seller_id
LEFT JOIN (SELECT seller_id, {REVENUE} FROM fact_sales_line GROUP BY 1) r ON other = r.seller_id
GROUP BY origin
"""
