"""DuckDB SQL stating what the quality queries return, over views named like the inputs."""

from tickerhouse.plans.market_sql import MARKET_CTES

CHECK_PRIMARY_KEYS_SQL = MARKET_CTES + r"""
SELECT 'listing_rows' AS check_name, stock_symbol AS key_value, count(*) AS rows
FROM (SELECT regexp_replace(stock_symbol, '^\s+|\s+$', '', 'g') AS stock_symbol FROM listing_rows)
GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL
SELECT 'clean_bars', stock_symbol || '|' || strftime(date, '%Y-%m-%d'), count(*)
FROM bars GROUP BY stock_symbol, date HAVING count(*) > 1
UNION ALL
SELECT 'clean_revenue', company_code || '|' || year || '|' || quarter, count(*)
FROM revenue GROUP BY company_code, year, quarter HAVING count(*) > 1
UNION ALL
SELECT 'message_records', CAST(message_id AS VARCHAR), count(*)
FROM message_records WHERE message_id IS NOT NULL GROUP BY message_id HAVING count(*) > 1
"""

CHECK_FOREIGN_KEYS_SQL = MARKET_CTES + f"""
, children AS (
    SELECT 'raw_bars' AS child, regexp_replace(file_name, '\\.csv$', '') AS stock_symbol FROM raw_bars
    UNION ALL SELECT 'revenue_manifest', stock_symbol FROM revenue_manifest
    UNION ALL SELECT 'message_records', stock_code FROM message_records
    UNION ALL SELECT 'message_pages',
        CASE WHEN ltrim(symbol) LIKE '[%' AND json_array_length(try_cast(symbol AS JSON)) = 1
             THEN json_extract_string(symbol, '$[0]') ELSE symbol END
    FROM message_pages
)
SELECT child, stock_symbol, count(*) AS rows FROM children
WHERE stock_symbol IS NULL OR stock_symbol NOT IN (SELECT stock_symbol FROM companies)
GROUP BY child, stock_symbol
"""

PREVIEW_ROWS_SQL = MARKET_CTES + """
SELECT quarter, revenue, year, company_code FROM revenue
ORDER BY company_code, year, quarter, revenue LIMIT 6
"""

LOAD_REPORT_SQL = MARKET_CTES + """
SELECT 'location' AS table_name, count(*) AS new_rows, count(*) AS total_rows, 0 AS rejected FROM location
UNION ALL SELECT 'company', count(*), count(*), 0 FROM company
UNION ALL SELECT 'stock_sale', count(*), count(*),
    (SELECT count(*) FROM listed_bars
     WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) FROM bars
UNION ALL SELECT 'company_revenue', count(*), count(*), 0 FROM company_revenue
UNION ALL SELECT 'message', count(*), count(*), 0 FROM message_records
"""

PROFILE_COLUMNS_SQL = """
SELECT 'message_id' AS column_name, count(*) AS rows, count(message_id) AS non_null,
       count(DISTINCT message_id) AS distinct_values, CAST(min(message_id) AS VARCHAR) AS min_value,
       CAST(max(message_id) AS VARCHAR) AS max_value FROM message_records
UNION ALL SELECT 'stock_code', count(*), count(stock_code), count(DISTINCT stock_code),
       min(stock_code), max(stock_code) FROM message_records
UNION ALL SELECT 'stock_title', count(*), count(stock_title), count(DISTINCT stock_title),
       min(stock_title), max(stock_title) FROM message_records
UNION ALL SELECT 'body', count(*), count(body), count(DISTINCT body), min(body), max(body) FROM message_records
UNION ALL SELECT 'created_at', count(*), count(created_at), count(DISTINCT created_at),
       min(created_at), max(created_at) FROM message_records
UNION ALL SELECT 'sentiment', count(*), count(sentiment), count(DISTINCT sentiment),
       min(sentiment), max(sentiment) FROM message_records
UNION ALL SELECT 'published_at', count(*), count(published_at), count(DISTINCT published_at),
       CAST(min(published_at) AS VARCHAR), CAST(max(published_at) AS VARCHAR) FROM message_records
"""

CHECK_DOMAINS_SQL = r"""
WITH listing AS (
    SELECT regexp_replace(stock_symbol, '^\s+|\s+$', '', 'g') AS stock_symbol,
           regexp_replace(security, '^\s+|\s+$', '', 'g') AS security,
           regexp_replace(sector, '^\s+|\s+$', '', 'g') AS sector,
           regexp_replace(industry, '^\s+|\s+$', '', 'g') AS industry,
           regexp_replace(headquarters, '^\s+|\s+$', '', 'g') AS hq
    FROM listing_rows
), places AS (
    SELECT *,
           CASE WHEN hq IS NULL THEN '' WHEN strpos(hq, ', ') > 0
                THEN substr(hq, 1, strpos(hq, ', ') - 1) ELSE hq END AS city,
           CASE WHEN hq IS NULL THEN '' WHEN strpos(hq, ', ') > 0
                THEN substr(hq, strpos(hq, ', ') + 2) ELSE '' END AS state
    FROM listing
), bars AS (
    SELECT regexp_replace(file_name, '\.csv$', '') AS stock_symbol,
           try_cast(Open AS DOUBLE) AS o, try_cast(High AS DOUBLE) AS h,
           try_cast(Low AS DOUBLE) AS l, try_cast(Close AS DOUBLE) AS c,
           nullif(Open, 'null') AS raw_o, nullif(High, 'null') AS raw_h, nullif(Low, 'null') AS raw_l,
           nullif(Close, 'null') AS raw_c, nullif(Volume, 'null') AS raw_v
    FROM raw_bars
), revenue AS (
    SELECT CASE WHEN m.in_millions THEN c.value / 1000 ELSE c.value END AS revenue
    FROM revenue_cells c JOIN revenue_manifest m USING (file_name)
), counts AS (
    SELECT 'listing_rows' AS table_name, 'stock_symbol' AS column_name, 'not_null' AS rule,
           count(*) FILTER (WHERE stock_symbol IS NULL) AS violations FROM places
    UNION ALL SELECT 'listing_rows', 'stock_symbol', 'max_length_5', count(*) FILTER (WHERE length(stock_symbol) > 5) FROM places
    UNION ALL SELECT 'listing_rows', 'security', 'not_null', count(*) FILTER (WHERE security IS NULL) FROM places
    UNION ALL SELECT 'listing_rows', 'security', 'max_length_100', count(*) FILTER (WHERE length(security) > 100) FROM places
    UNION ALL SELECT 'listing_rows', 'sector', 'max_length_100', count(*) FILTER (WHERE length(sector) > 100) FROM places
    UNION ALL SELECT 'listing_rows', 'industry', 'max_length_100', count(*) FILTER (WHERE length(industry) > 100) FROM places
    UNION ALL SELECT 'listing_rows', 'city', 'max_length_100', count(*) FILTER (WHERE length(city) > 100) FROM places
    UNION ALL SELECT 'listing_rows', 'state', 'max_length_100', count(*) FILTER (WHERE length(state) > 100) FROM places
    UNION ALL SELECT 'listing_rows', 'sector', 'not_null', count(*) FILTER (WHERE sector IS NULL) FROM places
    UNION ALL SELECT 'listing_rows', 'industry', 'not_null', count(*) FILTER (WHERE industry IS NULL) FROM places
    UNION ALL SELECT 'raw_bars', 'stock_symbol', 'max_length_5', count(*) FILTER (WHERE length(stock_symbol) > 5) FROM bars
    UNION ALL SELECT 'raw_bars', 'Open', 'fits_decimal_11_6', count(*) FILTER (WHERE o IS NOT NULL AND try_cast(o AS DECIMAL(11,6)) IS NULL) FROM bars
    UNION ALL SELECT 'raw_bars', 'High', 'fits_decimal_11_6', count(*) FILTER (WHERE h IS NOT NULL AND try_cast(h AS DECIMAL(11,6)) IS NULL) FROM bars
    UNION ALL SELECT 'raw_bars', 'Low', 'fits_decimal_11_6', count(*) FILTER (WHERE l IS NOT NULL AND try_cast(l AS DECIMAL(11,6)) IS NULL) FROM bars
    UNION ALL SELECT 'raw_bars', 'Close', 'fits_decimal_11_6', count(*) FILTER (WHERE c IS NOT NULL AND try_cast(c AS DECIMAL(11,6)) IS NULL) FROM bars
    UNION ALL SELECT 'raw_bars', 'Open', 'not_null', count(*) FILTER (WHERE raw_o IS NULL) FROM bars
    UNION ALL SELECT 'raw_bars', 'High', 'not_null', count(*) FILTER (WHERE raw_h IS NULL) FROM bars
    UNION ALL SELECT 'raw_bars', 'Low', 'not_null', count(*) FILTER (WHERE raw_l IS NULL) FROM bars
    UNION ALL SELECT 'raw_bars', 'Close', 'not_null', count(*) FILTER (WHERE raw_c IS NULL) FROM bars
    UNION ALL SELECT 'raw_bars', 'Volume', 'not_null', count(*) FILTER (WHERE raw_v IS NULL) FROM bars
    UNION ALL SELECT 'revenue_cells', 'value', 'fits_decimal_6_2', count(*) FILTER (WHERE revenue IS NOT NULL AND try_cast(revenue AS DECIMAL(6,2)) IS NULL) FROM revenue
    UNION ALL SELECT 'message_records', 'stock_code', 'max_length_5', count(*) FILTER (WHERE length(stock_code) > 5) FROM message_records
    UNION ALL SELECT 'message_records', 'stock_title', 'max_length_100', count(*) FILTER (WHERE length(stock_title) > 100) FROM message_records
    UNION ALL SELECT 'message_records', 'body', 'not_null', count(*) FILTER (WHERE body IS NULL) FROM message_records
    UNION ALL SELECT 'message_records', 'created_at', 'not_null', count(*) FILTER (WHERE created_at IS NULL) FROM message_records
    UNION ALL SELECT 'message_records', 'sentiment', 'not_null', count(*) FILTER (WHERE sentiment IS NULL) FROM message_records
    UNION ALL SELECT 'message_records', 'stock_code', 'not_null', count(*) FILTER (WHERE stock_code IS NULL) FROM message_records
    UNION ALL SELECT 'message_records', 'stock_title', 'not_null', count(*) FILTER (WHERE stock_title IS NULL) FROM message_records
)
SELECT * FROM counts WHERE violations > 0
"""
