"""DuckDB SQL stating what the market queries return, over views named like the inputs.

Used as an independent second implementation in the test suite. Each constant is
a complete query; they share the cleaning chain in ``MARKET_CTES``.
"""

MARKET_CTES = r"""
WITH listing AS (
    SELECT position,
           regexp_replace(stock_symbol, '^\s+|\s+$', '', 'g') AS stock_symbol,
           regexp_replace(security, '^\s+|\s+$', '', 'g') AS security,
           regexp_replace(sector, '^\s+|\s+$', '', 'g') AS sector,
           regexp_replace(industry, '^\s+|\s+$', '', 'g') AS industry,
           regexp_replace(headquarters, '^\s+|\s+$', '', 'g') AS hq
    FROM listing_rows
),
first_listing AS (
    SELECT * FROM listing
    QUALIFY row_number() OVER (PARTITION BY stock_symbol ORDER BY position) = 1
),
split_listing AS (
    SELECT stock_symbol, security AS company_name, sector, industry,
           CASE WHEN hq IS NULL THEN '' WHEN strpos(hq, ', ') > 0
                THEN substr(hq, 1, strpos(hq, ', ') - 1) ELSE hq END AS city,
           CASE WHEN hq IS NULL THEN '' WHEN strpos(hq, ', ') > 0
                THEN substr(hq, strpos(hq, ', ') + 2) ELSE '' END AS state,
           position
    FROM first_listing
),
companies AS (
    SELECT * FROM split_listing
    WHERE state NOT IN ('Ireland', 'United Kingdom', 'Surrey, United Kingdom', 'Kent, United Kingdom',
                        'Netherlands', 'Kingdom of the Netherlands', 'UK', 'Bermuda', 'Switzerland')
),
parsed_bars AS (
    SELECT regexp_replace(file_name, '\.csv$', '') AS stock_symbol,
           CASE WHEN regexp_matches(Date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(Date, '%Y-%m-%d') AS DATE) END AS date,
           try_cast(Open AS DECIMAL(11,6)) AS open,
           try_cast(High AS DECIMAL(11,6)) AS high,
           try_cast(Low AS DECIMAL(11,6)) AS low,
           try_cast(Close AS DECIMAL(11,6)) AS close,
           CASE WHEN vol_num = floor(vol_num) THEN try_cast(vol_num AS BIGINT) END AS volume
    FROM (SELECT *, try_cast(Volume AS DECIMAL(38,10)) AS vol_num FROM raw_bars)
),
listed_bars AS (
    SELECT * FROM parsed_bars
    WHERE date BETWEEN DATE '2017-01-01' AND DATE '2021-04-08'
      AND stock_symbol IN (SELECT stock_symbol FROM companies)
),
bars AS (
    SELECT DISTINCT stock_symbol, date, open, high, low, close, volume FROM listed_bars
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
      AND volume IS NOT NULL
),
labelled_cells AS (
    SELECT c.*, m.stock_symbol, m.in_millions,
           regexp_replace(c.label, '[^\p{L}\p{N}/]', '', 'g') AS cleaned
    FROM revenue_cells c JOIN revenue_manifest m USING (file_name)
),
revenue AS (
    SELECT CAST(regexp_extract(cleaned, '^Q([1-4])([0-9]{2}|[0-9]{4})$', 1) AS TINYINT) AS quarter,
           CAST(round_even(CASE WHEN in_millions THEN CAST(value AS DECIMAL(30,10)) * 0.001
                                ELSE CAST(value AS DECIMAL(30,10)) END, 2) AS DECIMAL(6,2)) AS revenue,
           CAST(CASE WHEN length(regexp_extract(cleaned, '^Q([1-4])([0-9]{2}|[0-9]{4})$', 2)) = 2
                     THEN 2000 + CAST(regexp_extract(cleaned, '^Q([1-4])([0-9]{2}|[0-9]{4})$', 2) AS INT)
                     ELSE CAST(regexp_extract(cleaned, '^Q([1-4])([0-9]{2}|[0-9]{4})$', 2) AS INT)
                END AS SMALLINT) AS year,
           stock_symbol AS company_code
    FROM labelled_cells
    WHERE regexp_matches(cleaned, '^Q([1-4])([0-9]{2}|[0-9]{4})$') AND value IS NOT NULL
),
company_revenue AS (
    SELECT company_code AS stock_symbol, quarter, year, revenue FROM revenue
    WHERE company_code IN (SELECT stock_symbol FROM companies)
),
location AS (
    SELECT CAST(row_number() OVER (ORDER BY first_position) AS INT) AS location_id, city, state
    FROM (SELECT city, state, min(position) AS first_position FROM companies GROUP BY city, state)
),
company AS (
    SELECT c.stock_symbol, c.company_name, l.location_id, c.sector, c.industry
    FROM companies c JOIN location l USING (city, state)
),
dim_date AS (
    SELECT CAST(row_number() OVER (ORDER BY date) AS INT) AS date_id, date,
           CAST(day(date) AS TINYINT) AS day, CAST(strftime(date, '%U') AS TINYINT) AS week,
           CAST(month(date) AS TINYINT) AS month, CAST(quarter(date) AS TINYINT) AS quarter,
           CAST(year(date) AS SMALLINT) AS year
    FROM (SELECT DISTINCT date FROM bars)
),
dim_quarter AS (
    SELECT CAST(row_number() OVER (ORDER BY year, quarter) AS INT) AS quarter_id, quarter, year
    FROM (SELECT DISTINCT quarter, year FROM company_revenue)
),
fact_daily AS (
    SELECT d.date_id, b.stock_symbol, c.location_id,
           CAST(b.open AS DECIMAL(15,6)) AS open, CAST(b.close AS DECIMAL(15,6)) AS close,
           CAST(b.high AS DECIMAL(15,6)) AS high, CAST(b.low AS DECIMAL(15,6)) AS low,
           b.volume, CAST(NULL AS VARCHAR) AS sentiment
    FROM bars b JOIN company c USING (stock_symbol) JOIN dim_date d USING (date)
),
fact_quarterly AS (
    SELECT q.quarter_id, b.stock_symbol, c.location_id, r.revenue,
           CAST(sum(b.open) AS DECIMAL(15,6)) AS open, CAST(sum(b.close) AS DECIMAL(15,6)) AS close,
           CAST(sum(b.high) AS DECIMAL(15,6)) AS high, CAST(sum(b.low) AS DECIMAL(15,6)) AS low,
           CAST(sum(b.volume) AS BIGINT) AS volume
    FROM bars b
    JOIN company_revenue r
      ON r.stock_symbol = b.stock_symbol AND r.year = year(b.date) AND r.quarter = quarter(b.date)
    JOIN company c ON c.stock_symbol = b.stock_symbol
    JOIN dim_quarter q ON q.quarter = r.quarter AND q.year = r.year
    GROUP BY q.quarter_id, b.stock_symbol, c.location_id, r.revenue
),
agg_volume AS (
    SELECT date_id, location_id, CAST(sum(volume) AS BIGINT) AS volume
    FROM fact_daily GROUP BY date_id, location_id
),
agg_revenue AS (
    SELECT quarter_id, stock_symbol, CAST(sum(revenue) AS DECIMAL(16,2)) AS revenue
    FROM fact_quarterly GROUP BY quarter_id, stock_symbol
)
"""

CLEAN_COMPANY_LISTING_SQL = MARKET_CTES + "SELECT * FROM companies"
CLEAN_PRICE_HISTORY_SQL = MARKET_CTES + "SELECT * FROM bars"
CLEAN_QUARTERLY_REVENUE_SQL = MARKET_CTES + "SELECT * FROM revenue"
LOAD_OPERATIONAL_STORE_SQL = MARKET_CTES + "SELECT stock_symbol, quarter, year, revenue FROM company_revenue"
LOCATION_DIMENSION_SQL = MARKET_CTES + "SELECT * FROM location"
COMPANY_DIMENSION_SQL = MARKET_CTES + "SELECT * FROM company"
DATE_DIMENSION_SQL = MARKET_CTES + "SELECT * FROM dim_date"
QUARTER_DIMENSION_SQL = MARKET_CTES + "SELECT * FROM dim_quarter"
FACT_DAILY_STOCK_SQL = MARKET_CTES + "SELECT * FROM fact_daily"
FACT_QUARTERLY_STOCK_SQL = MARKET_CTES + "SELECT * FROM fact_quarterly"
AGG_STOCK_VOLUME_SQL = MARKET_CTES + "SELECT * FROM agg_volume"
AGG_QUARTERLY_REVENUE_SQL = MARKET_CTES + "SELECT * FROM agg_revenue"
BUILD_WAREHOUSE_SQL = MARKET_CTES + """
SELECT d.date, a.location_id, a.volume FROM agg_volume a JOIN dim_date d USING (date_id)
"""
VOLUME_BY_STATE_SQL = MARKET_CTES + """
SELECT l.state, CAST(sum(a.volume) AS BIGINT) AS tot_vol
FROM agg_volume a JOIN dim_date d USING (date_id) JOIN location l USING (location_id)
WHERE d.date = DATE '2017-01-03'
GROUP BY l.state ORDER BY tot_vol DESC, l.state
"""
REVENUE_BY_SECTOR_SQL = MARKET_CTES + """
SELECT c.sector, CAST(sum(a.revenue) AS DECIMAL(16,2)) AS revenue
FROM agg_revenue a JOIN dim_quarter q USING (quarter_id) JOIN company c USING (stock_symbol)
WHERE q.year = 2017 AND q.quarter = 3
GROUP BY c.sector ORDER BY revenue DESC, c.sector
"""
VOLUME_BY_GEO_PERIOD_SQL = MARKET_CTES + """
, rows AS (
    SELECT l.state, l.city, d.year, d.date, d.week, d.month, d.quarter, a.volume
    FROM agg_volume a JOIN dim_date d USING (date_id) JOIN location l USING (location_id)
), cells AS (
    SELECT g.geo_level, p.period_level, r.state,
           CASE WHEN g.geo_level = 'city' THEN r.city END AS city, r.year,
           CASE p.period_level WHEN 'day' THEN dayofyear(r.date) WHEN 'week' THEN r.week
                WHEN 'month' THEN r.month WHEN 'quarter' THEN r.quarter END AS period,
           r.volume
    FROM rows r
    CROSS JOIN (VALUES ('state'), ('city')) g(geo_level)
    CROSS JOIN (VALUES ('day'), ('week'), ('month'), ('quarter'), ('year')) p(period_level)
)
SELECT geo_level, period_level, state, city, CAST(year AS SMALLINT) AS year, CAST(period AS INT) AS period,
       CAST(sum(volume) AS BIGINT) AS volume
FROM cells GROUP BY ALL
"""
REVENUE_BY_CLASS_PERIOD_SQL = MARKET_CTES + """
, rows AS (
    SELECT c.sector, c.industry, q.year, q.quarter, a.revenue
    FROM agg_revenue a JOIN dim_quarter q USING (quarter_id) JOIN company c USING (stock_symbol)
), cells AS (
    SELECT k.class_level, p.period_level, r.sector,
           CASE WHEN k.class_level = 'industry' THEN r.industry END AS industry, r.year,
           CASE WHEN p.period_level = 'quarter' THEN r.quarter END AS quarter, r.revenue
    FROM rows r
    CROSS JOIN (VALUES ('sector'), ('industry')) k(class_level)
    CROSS JOIN (VALUES ('quarter'), ('year')) p(period_level)
)
SELECT class_level, period_level, sector, industry, CAST(year AS SMALLINT) AS year,
       CAST(quarter AS TINYINT) AS quarter, CAST(sum(revenue) AS DECIMAL(16,2)) AS revenue
FROM cells GROUP BY ALL
"""
TOP_STATES_BY_VOLUME_SQL = MARKET_CTES + """
SELECT CAST(row_number() OVER (ORDER BY tot_vol DESC, state) AS INT) AS rank, state, tot_vol
FROM (
    SELECT l.state, CAST(sum(a.volume) AS BIGINT) AS tot_vol
    FROM agg_volume a JOIN dim_date d USING (date_id) JOIN location l USING (location_id)
    WHERE d.date BETWEEN DATE '2017-01-01' AND DATE '2021-04-08'
    GROUP BY l.state
)
QUALIFY rank <= 5
"""
MONTHLY_VOLUME_LEADER_SQL = MARKET_CTES + """
, per_state AS (
    SELECT d.year, d.month, l.state, sum(a.volume) AS volume
    FROM agg_volume a JOIN dim_date d USING (date_id) JOIN location l USING (location_id)
    GROUP BY ALL
)
SELECT CAST(year AS SMALLINT) AS year, CAST(month AS TINYINT) AS month, state,
       CAST(volume AS BIGINT) AS volume,
       CAST(volume AS DOUBLE) / CAST(sum(volume) OVER (PARTITION BY year, month) AS DOUBLE) AS share
FROM per_state
QUALIFY row_number() OVER (PARTITION BY year, month ORDER BY volume DESC, state) = 1
"""
SECTOR_REVENUE_TREND_SQL = MARKET_CTES + """
, yearly AS (
    SELECT c.sector, r.year, CAST(sum(r.revenue) AS DECIMAL(16,2)) AS revenue
    FROM company_revenue r JOIN company c USING (stock_symbol) GROUP BY ALL
)
SELECT y.sector, CAST(y.year AS SMALLINT) AS year, y.revenue, p.revenue AS prev_revenue,
       CAST(y.revenue - p.revenue AS DECIMAL(17,2)) AS change
FROM yearly y LEFT JOIN yearly p ON p.sector = y.sector AND p.year = y.year - 1
"""
REFRESH_STALE_PRICE_FILES_SQL = MARKET_CTES + """
SELECT c.stock_symbol, CASE WHEN f.file_name IS NULL THEN 'missing' ELSE 'empty' END AS reason
FROM companies c LEFT JOIN bar_files f ON f.file_name = c.stock_symbol || '.csv'
WHERE f.file_name IS NULL OR f.size_bytes = 0
"""
REFRESH_PRICE_HISTORY_SQL = CLEAN_PRICE_HISTORY_SQL
SPLIT_HEADQUARTERS_SQL = r"""
SELECT DISTINCT hq AS headquarters,
       CASE WHEN strpos(hq, ', ') > 0 THEN substr(hq, 1, strpos(hq, ', ') - 1) ELSE hq END AS city,
       CASE WHEN strpos(hq, ', ') > 0 THEN substr(hq, strpos(hq, ', ') + 2) ELSE '' END AS state
FROM (SELECT regexp_replace(headquarters, '^\s+|\s+$', '', 'g') AS hq FROM listing_rows)
WHERE hq IS NOT NULL
"""
PARSE_QUARTER_LABELS_SQL = r"""
SELECT label, cleaned,
       CASE WHEN regexp_matches(cleaned, '^Q([1-4])([0-9]{2}|[0-9]{4})$')
            THEN CAST(regexp_extract(cleaned, '^Q([1-4])([0-9]{2}|[0-9]{4})$', 1) AS TINYINT) END AS quarter,
       CASE WHEN regexp_matches(cleaned, '^Q([1-4])([0-9]{2}|[0-9]{4})$')
            THEN CAST(CASE WHEN length(regexp_extract(cleaned, '^Q([1-4])([0-9]{2}|[0-9]{4})$', 2)) = 2
                           THEN 2000 + CAST(regexp_extract(cleaned, '^Q([1-4])([0-9]{2}|[0-9]{4})$', 2) AS INT)
                           ELSE CAST(regexp_extract(cleaned, '^Q([1-4])([0-9]{2}|[0-9]{4})$', 2) AS INT)
                      END AS SMALLINT) END AS year
FROM (SELECT DISTINCT label, regexp_replace(label, '[^\p{L}\p{N}/]', '', 'g') AS cleaned
      FROM revenue_cells)
"""
CLOSE_CHANGE_SQL = MARKET_CTES + """
SELECT stock_symbol, date, close, volume,
       CAST(close - coalesce(lag(close) OVER (PARTITION BY stock_symbol ORDER BY date, close, volume), 0)
            AS DECIMAL(12,6)) AS close_change
FROM bars
"""
QUARTERLY_CANDLES_SQL = MARKET_CTES + """
, keyed AS (
    SELECT stock_symbol, CAST(year(date) AS SMALLINT) AS year, CAST(quarter(date) AS TINYINT) AS quarter,
           date, open, high, low, close, volume
    FROM bars
)
SELECT k.stock_symbol, k.year, k.quarter,
       (SELECT open FROM keyed f WHERE f.stock_symbol = k.stock_symbol AND f.year = k.year
            AND f.quarter = k.quarter ORDER BY f.date, f.open LIMIT 1) AS open,
       max(k.high) AS high, min(k.low) AS low,
       (SELECT close FROM keyed l WHERE l.stock_symbol = k.stock_symbol AND l.year = k.year
            AND l.quarter = k.quarter ORDER BY l.date DESC, l.close DESC LIMIT 1) AS close,
       CAST(sum(k.volume) AS BIGINT) AS volume, count(DISTINCT k.date) AS days
FROM keyed k GROUP BY k.stock_symbol, k.year, k.quarter
"""

# Every company is set beside every market day here, as a check; the job does not.
FIND_PRICE_GAPS_SQL = MARKET_CTES + """
, market AS (SELECT date, row_number() OVER (ORDER BY date) AS number FROM (SELECT DISTINCT date FROM bars)),
spans AS (SELECT stock_symbol, min(date) AS lo, max(date) AS hi FROM bars GROUP BY stock_symbol),
missed AS (
    SELECT s.stock_symbol, m.date, m.number - row_number() OVER (PARTITION BY s.stock_symbol ORDER BY m.date) AS run,
           (s.stock_symbol, m.date) IN (SELECT (stock_symbol, date) FROM listed_bars) AS rejected
    FROM spans s JOIN market m ON m.date BETWEEN s.lo AND s.hi
    WHERE (s.stock_symbol, m.date) NOT IN (SELECT (stock_symbol, date) FROM bars)
)
SELECT stock_symbol, min(date) AS first_day, max(date) AS last_day, count(*) AS days, count_if(rejected) AS rejected_days
FROM missed GROUP BY stock_symbol, run
"""

COMPANY_SCORECARD_SQL = MARKET_CTES + r"""
, newest AS (SELECT DISTINCT ON (stock_symbol) stock_symbol, date, close FROM bars ORDER BY stock_symbol, date DESC, close DESC),
year_range AS (SELECT stock_symbol, max(high) AS year_high, min(low) AS year_low FROM bars
               WHERE date > DATE '2021-04-08' - INTERVAL 365 DAY GROUP BY stock_symbol),
restated AS (
    SELECT DISTINCT ON (stock_symbol, quarter, year) stock_symbol, quarter, year, revenue
    FROM (SELECT stock_symbol, row_num, file_name, CAST(substr(cleaned, 2, 1) AS INT) AS quarter,
                 2000 + CAST(right(cleaned, 2) AS INT) AS year,
                 CAST(round_even(CASE WHEN in_millions THEN CAST(value AS DECIMAL(30,10)) * 0.001
                                      ELSE CAST(value AS DECIMAL(30,10)) END, 2) AS DECIMAL(6,2)) AS revenue
          FROM labelled_cells WHERE regexp_matches(cleaned, '^Q[1-4](20)?[0-9]{2}$') AND value IS NOT NULL)
    WHERE make_date(year, quarter * 3, 1) + INTERVAL 1 MONTH <= DATE '2021-04-09'
    ORDER BY stock_symbol, quarter, year, row_num DESC, file_name DESC
),
latest AS (SELECT DISTINCT ON (stock_symbol) * FROM restated ORDER BY stock_symbol, year DESC, quarter DESC),
tags AS (
    SELECT stock_code AS stock_symbol, count_if(lower(sentiment) = 'bullish') AS bullish, count_if(lower(sentiment) = 'bearish') AS bearish
    FROM message_records
    WHERE try_strptime(substr(created_at, 1, 10), '%Y-%m-%d') BETWEEN DATE '2020-04-09' AND DATE '2021-04-08' GROUP BY stock_code
)
SELECT c.stock_symbol, c.company_name, c.sector, n.date AS last_date, n.close AS last_close, y.year_high, y.year_low, l.revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(l.revenue AS DOUBLE) / b.revenue - 1 END AS revenue_growth,
       coalesce(t.bullish, 0) AS bullish, coalesce(t.bearish, 0) AS bearish,
       CASE WHEN t.bullish + t.bearish > 0 THEN t.bullish / (t.bullish + t.bearish) END AS bullish_share
FROM companies c LEFT JOIN newest n USING (stock_symbol) LEFT JOIN year_range y USING (stock_symbol)
LEFT JOIN latest l USING (stock_symbol) LEFT JOIN tags t USING (stock_symbol)
LEFT JOIN restated b ON b.stock_symbol = c.stock_symbol AND b.quarter = l.quarter AND b.year = l.year - 1
"""
