"""DuckDB reference queries that give the expected result of each import job in the tests."""

from tillstar.ingest.sql import CSV_CTES, STORED_WITH_NAMES_CTE, build_sheet_ctes
from tillstar.reports.sql import MEASURES

_LINE_COLUMNS = """source_file, source_row_number, sale_time, sale_date, product_code, seller_name, company_name,
           unit_price, units, line_total"""

_IMPORT_CTES = f"""{build_sheet_ctes()}, {STORED_WITH_NAMES_CTE},
inserted AS (FROM accepted ANTI JOIN fact_sales_line USING (source_file, source_row_number) WHERE arrival = 1),
afterwards AS (
    SELECT {_LINE_COLUMNS}, false AS is_new, product_id, seller_id FROM stored
    UNION ALL SELECT {_LINE_COLUMNS}, true, NULL, NULL FROM inserted
), mentions (dimension, name, arrival, line_total) AS (
    SELECT 'product', product_code, arrival, line_total FROM accepted
    UNION ALL SELECT 'seller', seller_name, arrival, line_total FROM accepted
    UNION ALL SELECT 'shipping_company', company_name, arrival, line_total FROM accepted WHERE company_name IS NOT NULL
), members (dimension, name, stored_id) AS (
    SELECT 'product', product_code, product_id FROM dim_product
    UNION ALL SELECT 'seller', seller_name, seller_id FROM dim_seller
    UNION ALL SELECT 'shipping_company', company_name, shipping_company_id FROM dim_shipping_company
)"""

INSERTED_LINES = f"WITH {_IMPORT_CTES} SELECT {_LINE_COLUMNS} FROM inserted"

LINES_FROM_CSV_FILES = f"""
WITH {CSV_CTES}, {build_sheet_ctes("csv_uploads", "csv_rows")}
SELECT {_LINE_COLUMNS} FROM accepted WHERE arrival = 1
"""

CSV_ROW_LINEAGE = rf"""
WITH {CSV_CTES}
SELECT upload_id AS file_id, regexp_extract(source_path, '[^/\\]*$') AS source_file, r.* EXCLUDE (upload_id)
FROM csv_rows r JOIN csv_uploads USING (upload_id)
"""

IMPORT_RUN_LOG = f"""
WITH {_IMPORT_CTES}
SELECT upload_id, u.source_file, u.status, count(c.row_condition) AS row_count,
       count(*) FILTER (u.status = 'imported' AND c.row_condition = 'incomplete') AS dropped,
       count(*) FILTER (abs(a.calc - a.total) > 0.05::DOUBLE) AS warned,
       count(i.arrival) AS inserted, count(a.arrival) - count(i.arrival) AS skipped
FROM uploads u
LEFT JOIN cleaned c USING (upload_id)
LEFT JOIN accepted a USING (upload_id, source_row_number)
LEFT JOIN inserted i USING (upload_id, source_row_number)
GROUP BY ALL
"""

# member_id is excluded because a new surrogate key can be any unused value.
DIMENSION_MEMBERS = f"""
WITH {_IMPORT_CTES}
SELECT dimension, name, stored_id, count(arrival) AS row_count
FROM members FULL JOIN mentions USING (dimension, name)
GROUP BY ALL
"""

QUARANTINE_OUTCOMES = f"""
WITH {_IMPORT_CTES},
outcomes AS (
    SELECT upload_id, source_row_number, u.source_file,
           CASE WHEN u.status IS NULL THEN 'no_upload'
                WHEN u.status = 'bad_header' THEN 'bad_header'
                WHEN row_condition <> 'good' THEN row_condition END AS reason,
           received_at, line_total
    FROM cleaned LEFT JOIN uploads u USING (upload_id)
)
SELECT upload_id, source_row_number, source_file, reason AS outcome, NULL::DECIMAL(12,2) AS stored_total
FROM outcomes WHERE reason IS NOT NULL
UNION ALL
SELECT upload_id, source_row_number, source_file,
       if(f.line_id IS NULL AND row_number() OVER same_key = 1, 'inserted', 'skipped'),
       coalesce(f.line_total, first(o.line_total) OVER same_key)
FROM outcomes o LEFT JOIN fact_sales_line f USING (source_file, source_row_number)
WHERE reason IS NULL
WINDOW same_key AS (PARTITION BY source_file, source_row_number ORDER BY received_at, upload_id)
"""

MERGED_CORRECTIONS = f"""
WITH {_IMPORT_CTES}
SELECT a.*, if(line_id IS NULL, 'inserted', 'updated') AS action, line_id AS kept_line_id
FROM (SELECT {_LINE_COLUMNS} FROM accepted WHERE arrival = arrivals) a
LEFT JOIN stored s USING (source_file, source_row_number)
WHERE line_id IS NULL OR a.sale_time <> s.sale_time
   OR a.product_code IS DISTINCT FROM s.product_code OR a.seller_name IS DISTINCT FROM s.seller_name
   OR a.company_name IS DISTINCT FROM s.company_name OR (shipping_company_id IS NOT NULL AND s.company_name IS NULL)
   OR a.unit_price <> s.unit_price OR a.units <> s.units OR a.line_total <> s.line_total
"""

RELOADED_FILE_TOTALS = f"""
WITH {_IMPORT_CTES}
SELECT source_file, upload_id,
       coalesce(b.line_count, 0) AS lines_before, coalesce(b.revenue, 0) AS revenue_before,
       coalesce(a.line_count, 0) AS lines_after, coalesce(a.revenue, 0) AS revenue_after
FROM uploads
LEFT JOIN (SELECT source_file, {MEASURES} FROM fact_sales_line GROUP BY 1) b USING (source_file)
LEFT JOIN (SELECT upload_id, {MEASURES} FROM accepted GROUP BY 1) a USING (upload_id)
WHERE status = 'imported'
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY received_at DESC, upload_id DESC) = 1
"""

REISSUED_WEEKS = f"""
WITH {_IMPORT_CTES},
weekly AS (SELECT *, date_trunc('week', sale_date)::DATE AS week_start_monday FROM afterwards),
sellers AS (
    SELECT week_start_monday, seller_name AS top_seller FROM weekly WHERE seller_name IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY week_start_monday ORDER BY sum(line_total) DESC, seller_name) = 1
), products AS (
    SELECT week_start_monday, product_code AS top_product FROM weekly WHERE product_code IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY week_start_monday ORDER BY sum(line_total) DESC, product_code) = 1
)
SELECT week_start_monday, count(*) FILTER (is_new) AS added_lines,
       sum(if(is_new, 0, line_total))::DECIMAL(22,2) AS revenue_before, {MEASURES}, top_seller, top_product
FROM weekly JOIN sellers USING (week_start_monday) JOIN products USING (week_start_monday)
GROUP BY ALL
HAVING added_lines > 0
"""

FILE_TOTALS_AFTER_IMPORT = f"""
WITH {_IMPORT_CTES}
SELECT source_file, count(*) AS line_count, count(*) FILTER (is_new) AS new_lines,
       sum(line_total)::DECIMAL(22,2) AS revenue, sum(units)::DECIMAL(22,2) AS units,
       count(DISTINCT coalesce('name ' || product_code, 'id ' || product_id)) AS product_count,
       count(DISTINCT coalesce('name ' || seller_name, 'id ' || seller_id)) AS seller_count
FROM afterwards
GROUP BY source_file
"""

TABLE_COUNTS_AFTER_IMPORT = f"""
WITH {_IMPORT_CTES},
all_rows (table_name, is_new) AS (
    SELECT 'fact_sales_line', is_new FROM afterwards
    UNION ALL SELECT 'dim_' || dimension, stored_id IS NULL
    FROM members FULL JOIN (SELECT DISTINCT dimension, name FROM mentions) USING (dimension, name)
    UNION ALL SELECT unnest(['fact_sales_line', 'dim_product', 'dim_seller', 'dim_shipping_company']), NULL
)
SELECT table_name, count(is_new) AS row_count, count(*) FILTER (is_new) AS added_rows,
       count(is_new) AS distinct_ids, count(is_new) AS distinct_keys
FROM all_rows
GROUP BY table_name
"""

REBUILT_MEMBERS = f"""
WITH {_IMPORT_CTES}
SELECT dimension, name, count(*) FILTER (arrival = 1) AS line_count,
       sum(if(arrival = 1, line_total, 0))::DECIMAL(22,2) AS revenue
FROM mentions
GROUP BY ALL
"""

_UPLOADED_NAMES = """SELECT upload_id, unnest(['product', 'seller', 'shipping_company']) AS item,
                   unnest([product_code, seller_name, company_name]) AS name"""

UNDONE_AND_RELOADED_ITEMS = f"""
WITH {_IMPORT_CTES},
fates AS (
    SELECT upload_id, source_file,
           CASE WHEN upload_id IN (SELECT wrong_upload_id FROM undo_requests) THEN 'removed'
                WHEN upload_id IN (SELECT right_upload_id FROM undo_requests) THEN 'added' ELSE 'kept' END AS fate
    FROM uploads
), winners AS (
    SELECT fate, source_file, upload_id, source_row_number, line_total
    FROM accepted JOIN fates USING (upload_id, source_file)
    ANTI JOIN fact_sales_line USING (source_file, source_row_number)
    QUALIFY row_number() OVER (PARTITION BY source_file, source_row_number, fate = 'added' ORDER BY arrival) = 1
), new_names AS (
    SELECT DISTINCT item, fate, name
    FROM ({_UPLOADED_NAMES} FROM accepted) JOIN fates USING (upload_id)
    ANTI JOIN (SELECT dimension AS item, name FROM members) USING (item, name)
    WHERE name IS NOT NULL
)
SELECT 'line' AS item, fate, source_file AS name, upload_id, source_row_number, line_total FROM winners
QUALIFY fate = 'kept' OR NOT bool_or(fate = 'kept') OVER (PARTITION BY source_file, source_row_number)
UNION ALL SELECT 'log_entry', fate, source_file, upload_id, NULL, NULL FROM fates
UNION ALL SELECT item, fate, name, NULL, NULL, NULL FROM new_names
QUALIFY fate = 'kept' OR NOT bool_or(fate = 'kept') OVER (PARTITION BY item, name)
"""
