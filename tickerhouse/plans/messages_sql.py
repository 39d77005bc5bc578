"""DuckDB SQL stating what the message queries return, over views named like the inputs."""

FLATTEN_MESSAGE_PAGES_SQL = r"""
WITH unboxed AS (
    SELECT file_name,
           CASE WHEN ltrim(symbol) LIKE '[%' AND json_array_length(try_cast(symbol AS JSON)) = 1
                THEN json_extract_string(symbol, '$[0]') ELSE symbol END AS stock_symbol,
           CASE WHEN ltrim(title) LIKE '[%' AND json_array_length(try_cast(title AS JSON)) = 1
                THEN json_extract_string(title, '$[0]') ELSE title END AS stock_title,
           unnest(messages) AS m
    FROM message_pages
)
SELECT file_name, m.id AS message_id, stock_symbol, stock_title, m.body AS body,
       m.created_at AS created_at, coalesce(m.entities.sentiment.basic, '') AS sentiment
FROM unboxed
"""
CLEAN_MESSAGE_TEXT_SQL = r"""
SELECT m.id AS message_id, regexp_replace(m.body, '[^a-zA-Z0-9 .,?$:/()]', '', 'g') AS cleaned
FROM (SELECT unnest(messages) AS m FROM message_pages)
"""
SENTIMENT_COUNTS_SQL = """
SELECT stock_code AS stock_symbol,
       CAST(count(*) FILTER (WHERE lower(sentiment) = 'bearish') AS BIGINT) AS bearish,
       CAST(count(*) FILTER (WHERE lower(sentiment) = 'bullish') AS BIGINT) AS bullish,
       CAST(count(*) FILTER (WHERE sentiment = '') AS BIGINT) AS unemotional
FROM message_records GROUP BY stock_code
"""
DAILY_TAG_MIX_SQL = r"""
WITH dated AS (
    SELECT CASE WHEN regexp_matches(substr(created_at, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(substr(created_at, 1, 10), '%Y-%m-%d') AS DATE) END AS date,
           stock_code, sentiment
    FROM message_records
), counts AS (
    SELECT date, stock_code AS stock_symbol,
           CAST(count(*) FILTER (WHERE lower(sentiment) = 'bearish') AS BIGINT) AS bearish,
           CAST(count(*) FILTER (WHERE lower(sentiment) = 'bullish') AS BIGINT) AS bullish,
           CAST(count(*) FILTER (WHERE sentiment = '') AS BIGINT) AS unemotional,
           CAST(count(*) AS BIGINT) AS total
    FROM dated WHERE date IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN bullish + bearish > 0 THEN bullish / (bullish + bearish) END AS bullish_share
FROM counts
"""
DISTINCT_MESSAGES_SQL = "SELECT DISTINCT body, created_at, stock_code FROM message_records"
MESSAGES_PER_DAY_SQL = r"""
SELECT date, stock_code AS company_code, CAST(count(*) AS BIGINT) AS messages
FROM (
    SELECT DISTINCT body, created_at, stock_code,
           CASE WHEN regexp_matches(substr(created_at, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                THEN CAST(try_strptime(substr(created_at, 1, 10), '%Y-%m-%d') AS DATE) END AS date
    FROM message_records
)
WHERE date IS NOT NULL GROUP BY ALL
"""
MESSAGE_CODEC_ROUND_TRIP_SQL = """
SELECT message_id, stock_code, stock_title, body, created_at, sentiment FROM message_records
"""
INGEST_MESSAGE_STREAM_SQL = """
SELECT message_id, body AS tweet_text, created_at, sentiment AS basic_sentiment,
       stock_code AS stock_symbol, stock_title
FROM message_records
"""
FETCH_NEW_MESSAGES_SQL = f"""
WITH flat AS ({FLATTEN_MESSAGE_PAGES_SQL})
SELECT DISTINCT f.stock_symbol, f.message_id
FROM flat f LEFT JOIN fetch_cursors c USING (stock_symbol)
WHERE c.last_message_id IS NULL OR f.message_id > c.last_message_id
"""
ARCHIVE_MESSAGE_PAGES_SQL = r"""
WITH pages AS (
    SELECT CASE WHEN ltrim(symbol) LIKE '[%' AND json_array_length(try_cast(symbol AS JSON)) = 1
                THEN json_extract_string(symbol, '$[0]') ELSE symbol END AS stock_symbol,
           messages[len(messages)].id AS page_id, CAST(len(messages) AS INT) AS message_count,
           fetched_at
    FROM message_pages WHERE len(messages) > 0
)
SELECT stock_symbol, page_id, message_count FROM pages
QUALIFY row_number() OVER (PARTITION BY stock_symbol, page_id ORDER BY fetched_at DESC) = 1
"""
PROCESS_PENDING_PAGES_SQL = f"""
WITH flat AS ({FLATTEN_MESSAGE_PAGES_SQL})
SELECT file_name, message_id, stock_symbol, body, created_at, sentiment FROM flat
WHERE file_name NOT IN (SELECT file_name FROM done_markers)
"""
STREAM_SENTIMENT_SNAPSHOTS_SQL = SENTIMENT_COUNTS_SQL
LATEST_SENTIMENT_SQL = SENTIMENT_COUNTS_SQL
STREAM_DAILY_TAG_COUNTS_SQL = f"""
SELECT date, stock_symbol, bearish, bullish, unemotional FROM ({DAILY_TAG_MIX_SQL})
"""
PUBLISH_MESSAGE_PAGES_SQL = f"""
SELECT message_id, stock_symbol AS stock_code, stock_title,
       regexp_replace(body, '[^a-zA-Z0-9 .,?$:/()]', '', 'g') AS body, created_at, sentiment
FROM ({FLATTEN_MESSAGE_PAGES_SQL})
"""

RUN_SENTIMENT_FEED_SQL = f"""
SELECT stock_symbol, count_if(lower(sentiment) = 'bearish') AS bearish, count_if(lower(sentiment) = 'bullish') AS bullish,
       count_if(sentiment = '') AS unemotional
FROM ({FLATTEN_MESSAGE_PAGES_SQL}) GROUP BY stock_symbol
"""

FOLLOW_MESSAGE_FETCH_SQL = f"""
WITH found AS (SELECT stock_symbol, message_id FROM ({FLATTEN_MESSAGE_PAGES_SQL}) WHERE message_id IS NOT NULL)
SELECT stock_symbol, count(DISTINCT message_id) FILTER (WHERE last_message_id IS NULL OR message_id > last_message_id) AS new_messages,
       greatest(max(last_message_id), max(message_id)) AS last_message_id,
       CASE WHEN max(last_message_id) IS NOT NULL THEN coalesce(bool_or(message_id <= last_message_id), false) END AS caught_up
FROM found FULL JOIN fetch_cursors USING (stock_symbol) GROUP BY stock_symbol
"""
