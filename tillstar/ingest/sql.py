"""DuckDB SQL reference implementations of the sheet checks, used by the tests to verify the Spark jobs.

The queries intentionally duplicate the validation rules and share no code with the jobs under test.
"""

_REQUIRED_HEADERS = "['Time', 'Product', 'Seller', 'Unit Price', 'Units', 'Total Price', 'Shipping Company']"
_MISSING_MARKERS = """('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None',
               'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
_WHITESPACE_PATTERN = r"[\x09-\x0d\x1c-\x20\x{85}\p{Z}]"
_FILE_NAME_SQL = r"regexp_extract(source_path, '[^/\\]*$')"


def _stripped(cell: str) -> str:
    return f"CASE WHEN {cell} NOT IN {_MISSING_MARKERS} THEN regexp_replace({cell}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g') END"


def _is_number_sql(text: str) -> str:
    return rf"regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9][0-9]?)?')"


def _parse_amount_sql(text: str) -> str:
    return f"""CASE WHEN NOT {_is_number_sql(text)} THEN NULL
                    WHEN abs(TRY_CAST({text} AS DOUBLE)) < 0.001 THEN 0::DECIMAL(12,2)
                    WHEN abs(TRY_CAST({text} AS DECIMAL(38,2))) < 10000000000
                    THEN TRY_CAST({text} AS DECIMAL(38,2))::DECIMAL(12,2) END"""


def _parse_time_sql(text: str) -> str:
    date_formats = ("%Y-%m-%d", "%Y/%m/%d", "%m/%d/%Y")
    time_formats = ("", " %H:%M", " %H:%M:%S", "T%H:%M", "T%H:%M:%S")
    parsed = f"try_strptime({text}, {[date_fmt + time_fmt for date_fmt in date_formats for time_fmt in time_formats]})"
    pattern = r"(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d/\d\d/\d{4})([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND year({parsed}) BETWEEN 1900 AND 2199 THEN {parsed} END"


def build_sheet_ctes(
    uploads_table: str = "sheet_uploads", rows_table: str = "sheet_rows"
) -> str:
    """Build the CTEs for ``cleaned`` rows, ``uploads`` with their validation status, and ``accepted`` rows."""
    return f"""
texts AS MATERIALIZED (
    SELECT upload_id, source_row_number, time_text, product, seller,
           unit_price AS price_cell, units AS units_cell, total_price AS total_cell,
           {_stripped("time_text")} AS t, {_stripped("unit_price")} AS p,
           {_stripped("units")} AS u, {_stripped("total_price")} AS x,
           nullif({_stripped("product")}, '') AS product_code, nullif({_stripped("seller")}, '') AS seller_name,
           nullif({_stripped("shipping_company")}, '') AS company_name
    FROM (SELECT DISTINCT * FROM {rows_table})
), typed AS MATERIALIZED (
    SELECT *, {_parse_time_sql("t")} AS wall_clock, {_parse_amount_sql("p")} AS unit_price, {_parse_amount_sql("u")} AS units,
           {_parse_amount_sql("x")} AS line_total,
           TRY_CAST(p AS DOUBLE) * TRY_CAST(u AS DOUBLE) AS calc, TRY_CAST(x AS DOUBLE) AS total
    FROM texts
), cleaned AS MATERIALIZED (
    SELECT *, timezone('UTC', wall_clock) AS sale_time, wall_clock::DATE AS sale_date,
           CASE WHEN wall_clock IS NULL THEN 'bad_time'
                WHEN (product_code || seller_name || p || u || x) IS NULL THEN 'incomplete'
                WHEN NOT ({_is_number_sql("p")} AND {_is_number_sql("u")} AND {_is_number_sql("x")}) THEN 'bad_number'
                WHEN unit_price IS NULL OR units IS NULL OR line_total IS NULL THEN 'overflow'
                WHEN unit_price < 0 OR units <= 0 OR line_total < 0 THEN 'violation'
                ELSE 'good' END AS row_condition
    FROM typed
), uploads AS MATERIALIZED (
    SELECT upload_id, source_path, received_at, {_FILE_NAME_SQL} AS source_file,
           CASE WHEN NOT list_has_all(header_cells, {_REQUIRED_HEADERS}) THEN 'bad_header'
                WHEN list_contains(conditions, 'bad_time') THEN 'bad_time'
                WHEN list_contains(conditions, 'bad_number') THEN 'bad_number'
                WHEN list_contains(conditions, 'overflow') THEN 'overflow'
                WHEN list_contains(conditions, 'violation') THEN 'violation'
                ELSE 'imported' END AS status
    FROM {uploads_table}
    LEFT JOIN (SELECT upload_id, list(DISTINCT row_condition) AS conditions FROM cleaned GROUP BY 1) USING (upload_id)
), accepted AS MATERIALIZED (
    SELECT *,
           row_number() OVER (PARTITION BY source_file, source_row_number ORDER BY received_at, upload_id) AS arrival,
           count(*) OVER (PARTITION BY source_file, source_row_number) AS arrivals
    FROM cleaned JOIN uploads USING (upload_id)
    WHERE status = 'imported' AND row_condition = 'good'
)"""


STORED_WITH_NAMES_CTE = """
stored AS (
    SELECT f.*, product_code, seller_name, company_name
    FROM fact_sales_line f
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_seller USING (seller_id)
    LEFT JOIN dim_shipping_company USING (shipping_company_id)
)"""

CSV_CTES = rf"""
csv_records AS (
    SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1)::INT AS source_row_number
    FROM (
        SELECT file_id, list_filter(
            regexp_extract_all(regexp_replace(file_text, '^\x{{FEFF}}', ''), '("[^"]*"|[^"\n])+'),
            lambda record: record <> chr(13)) AS records
        FROM csv_files
    )
), csv_cells AS MATERIALIZED (
    SELECT file_id, source_row_number, list_transform(
        regexp_extract_all(regexp_replace(record, '\r$', '') || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda cell: CASE WHEN cell[1] = '"' THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS cells
    FROM csv_records
), csv_uploads AS (
    SELECT file_id AS upload_id, source_path, received_at, coalesce(cells, []) AS header_cells
    FROM csv_files LEFT JOIN (FROM csv_cells WHERE source_row_number = 1) USING (file_id)
), csv_rows AS (
    SELECT upload_id, source_row_number,
           nullif(cells[list_position(header_cells, 'Time')], '') AS time_text,
           nullif(cells[list_position(header_cells, 'Product')], '') AS product,
           nullif(cells[list_position(header_cells, 'Seller')], '') AS seller,
           nullif(cells[list_position(header_cells, 'Unit Price')], '') AS unit_price,
           nullif(cells[list_position(header_cells, 'Units')], '') AS units,
           nullif(cells[list_position(header_cells, 'Total Price')], '') AS total_price,
           nullif(cells[list_position(header_cells, 'Shipping Company')], '') AS shipping_company
    FROM csv_cells JOIN csv_uploads ON file_id = upload_id
    WHERE source_row_number > 1 AND list_has_all(header_cells, {_REQUIRED_HEADERS})
)"""

CSV_HEADER_CHECK = f"""
WITH {CSV_CTES}
SELECT upload_id AS file_id, {_FILE_NAME_SQL} AS source_file, header_cells AS found_columns,
       list_filter({_REQUIRED_HEADERS}, lambda name: NOT list_contains(header_cells, name)) AS missing_columns,
       list_has_all(header_cells, {_REQUIRED_HEADERS}) AS header_ok
FROM csv_uploads
"""

CLEAN_SHEET_ROWS = f"""
WITH {build_sheet_ctes()}
SELECT upload_id, source_row_number, sale_time, product_code, seller_name, company_name,
       unit_price, units, line_total, row_condition
FROM cleaned
"""

REFUSED_UPLOADS = f"""
WITH {build_sheet_ctes()}
SELECT upload_id, u.source_path, status AS reason,
       list_filter({_REQUIRED_HEADERS}, lambda name: NOT list_contains(header_cells, name)) AS missing_columns,
       first_faulty_row, coalesce(row_count, 0) AS row_count
FROM uploads u JOIN sheet_uploads USING (upload_id)
LEFT JOIN (
    SELECT upload_id, count(*) AS row_count,
           min(source_row_number) FILTER (row_condition NOT IN ('good', 'incomplete')) AS first_faulty_row
    FROM cleaned GROUP BY upload_id
) USING (upload_id)
WHERE status <> 'imported'
"""

BAD_TIME_SAMPLES = f"""
WITH {build_sheet_ctes()}
SELECT upload_id, source_file, source_row_number, time_text, product, seller,
       count(*) OVER (PARTITION BY upload_id) AS bad_time_count
FROM cleaned JOIN uploads USING (upload_id)
WHERE status = 'bad_time' AND row_condition = 'bad_time'
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY source_row_number) <= 20
"""

DROPPED_ROWS = f"""
WITH {build_sheet_ctes()}
SELECT upload_id, source_file, source_row_number,
       list_filter([if(product_code IS NULL, 'Product', NULL), if(seller_name IS NULL, 'Seller', NULL),
                    if(p IS NULL, 'Unit Price', NULL), if(u IS NULL, 'Units', NULL),
                    if(x IS NULL, 'Total Price', NULL)], lambda name: name IS NOT NULL) AS missing_fields,
       count(*) OVER (PARTITION BY upload_id) AS dropped_in_upload
FROM cleaned JOIN uploads USING (upload_id)
WHERE status = 'imported' AND row_condition = 'incomplete'
"""

AMOUNT_FAULTS = f"""
WITH {build_sheet_ctes()},
judged AS (FROM cleaned WHERE row_condition NOT IN ('bad_time', 'incomplete')),
amounts (upload_id, source_row_number, field, cell_text, stripped, amount) AS (
    SELECT upload_id, source_row_number, 'Unit Price', price_cell, p, unit_price FROM judged
    UNION ALL SELECT upload_id, source_row_number, 'Units', units_cell, u, units FROM judged
    UNION ALL SELECT upload_id, source_row_number, 'Total Price', total_cell, x, line_total FROM judged
)
SELECT upload_id, source_row_number, field, cell_text,
       CASE WHEN NOT {_is_number_sql("stripped")} THEN 'bad_number'
            WHEN amount IS NULL THEN 'overflow'
            WHEN field = 'Units' AND amount <= 0 THEN 'nonpositive'
            WHEN amount < 0 THEN 'negative' END AS fault
FROM amounts
WHERE fault IS NOT NULL
"""

PRICE_WARNINGS = f"""
WITH {build_sheet_ctes()}
SELECT upload_id, source_row_number, calc, total
FROM cleaned
WHERE row_condition IN ('good', 'violation') AND abs(calc - total) > 0.05::DOUBLE
"""

LOCAL_TIME_TO_SALE_DATE = f"""
WITH {build_sheet_ctes()},
zoned AS (SELECT *, timezone('America/New_York', wall_clock) AS later FROM cleaned WHERE wall_clock IS NOT NULL),
instants AS (
    SELECT upload_id, source_row_number, wall_clock::DATE AS local_date,
           if(timezone('America/New_York', later - INTERVAL 1 HOUR) = wall_clock, later - INTERVAL 1 HOUR, later)
               AS sale_time
    FROM zoned
)
SELECT *, timezone('UTC', sale_time)::DATE AS sale_date,
       date_trunc('week', local_date) <> date_trunc('week', sale_date) AS week_moved
FROM instants
"""

SHEET_COLUMN_PROFILE = f"""
WITH names AS (
    SELECT unnest(['time_text', 'product', 'seller', 'unit_price', 'units', 'total_price', 'shipping_company'])
        AS column_name
), cells AS (
    SELECT upload_id, column_name, cell, column_name IN ('product', 'seller', 'shipping_company') AS is_name,
           {_stripped("cell")} AS stripped, if(is_name, nullif(stripped, ''), stripped) AS kept
    FROM (SELECT DISTINCT * FROM sheet_rows)
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (time_text, product, seller, unit_price, units, total_price, shipping_company))
)
SELECT column_name, count(upload_id) AS row_count, count(upload_id) - count(kept) AS missing_count,
       count(*) FILTER (kept <> cell) AS padded_count,
       count(kept) FILTER (if(column_name = 'time_text', {_parse_time_sql("kept")} IS NULL,
                              NOT is_name AND NOT {_is_number_sql("kept")})) AS invalid_count,
       count(DISTINCT kept) AS distinct_count, max(length(kept))::INT AS max_length
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""

RESENT_ROW_DRIFT = f"""
WITH {build_sheet_ctes()}, {STORED_WITH_NAMES_CTE}
SELECT upload_id, source_row_number, source_file, line_id,
       list_filter([if(a.sale_time <> s.sale_time, 'sale_time', NULL),
                    if(a.product_code IS DISTINCT FROM s.product_code, 'product_code', NULL),
                    if(a.seller_name IS DISTINCT FROM s.seller_name, 'seller_name', NULL),
                    if(a.company_name IS DISTINCT FROM s.company_name, 'company_name', NULL),
                    if(a.unit_price <> s.unit_price, 'unit_price', NULL),
                    if(a.units <> s.units, 'units', NULL),
                    if(a.line_total <> s.line_total, 'line_total', NULL)],
                   lambda name: name IS NOT NULL) AS changed_fields,
       (a.line_total - s.line_total)::DECIMAL(22,2) AS total_change
FROM accepted a JOIN stored s USING (source_file, source_row_number)
WHERE len(changed_fields) > 0
"""

FILE_NAME_COLLISIONS = f"""
WITH {build_sheet_ctes()},
judged AS (
    SELECT upload_id, line_total, source_path <> first(source_path) OVER (
        PARTITION BY source_file, source_row_number ORDER BY arrival) AS shadowed
    FROM accepted
)
SELECT source_file, count(DISTINCT source_path) AS path_count, count(DISTINCT upload_id) AS upload_count,
       count(line_total) AS good_rows, count(*) FILTER (shadowed) AS shadowed_rows,
       coalesce(sum(line_total) FILTER (shadowed), 0)::DECIMAL(22,2) AS shadowed_revenue
FROM uploads LEFT JOIN judged USING (upload_id)
WHERE status = 'imported'
GROUP BY source_file
HAVING path_count > 1
"""
