"""Declared schemas of the raw inputs and of message records.

Inputs are always read with these schemas, never inferred, so a drifting file
fails loudly instead of silently changing types.
"""

# Raw inputs, as the feeds deliver them.
LISTING_ROWS = (
    "position bigint, stock_symbol string, security string, filings string, sector string, "
    "industry string, headquarters string, date_added string, cik string, founded string"
)
RAW_BARS = (
    "file_name string, Date string, Open string, High string, Low string, Close string, "
    "Adj_Close string, Volume string"
)
BAR_FILES = "file_name string, size_bytes bigint, modified_at timestamp_ntz"
REVENUE_MANIFEST = "file_name string, stock_symbol string, in_millions boolean"
REVENUE_CELLS = "file_name string, row_num int, label string, value double"
MESSAGE_RECORDS = (
    "message_id bigint, stock_code string, stock_title string, body string, created_at string, "
    "sentiment string, published_at timestamp_ntz"
)
PAGE_MESSAGE = (
    "struct<id:bigint,body:string,created_at:string,"
    "entities:struct<sentiment:struct<basic:string>>>"
)
MESSAGE_PAGES = (
    f"file_name string, symbol string, title string, messages array<{PAGE_MESSAGE}>, "
    "fetched_at timestamp_ntz"
)
DONE_MARKERS = "file_name string, marked_at timestamp_ntz"
FETCH_CURSORS = "stock_symbol string, last_message_id bigint, saved_at timestamp_ntz"
WORD_SCORES = "word string, score int"
WORD_LABELS = "lexicon string, word string, label string"

INPUTS = {
    "listing_rows": LISTING_ROWS,
    "raw_bars": RAW_BARS,
    "bar_files": BAR_FILES,
    "revenue_manifest": REVENUE_MANIFEST,
    "revenue_cells": REVENUE_CELLS,
    "message_records": MESSAGE_RECORDS,
    "message_pages": MESSAGE_PAGES,
    "done_markers": DONE_MARKERS,
    "fetch_cursors": FETCH_CURSORS,
    "word_scores": WORD_SCORES,
    "word_labels": WORD_LABELS,
}

# One encoded message on the message stream.
STREAM_RECORD = (
    "stock_code string, stock_title string, body string, created_at string, "
    "sentiment string, message_id bigint"
)

# The table of loaded messages.
MESSAGE = (
    "message_id bigint, tweet_text string, created_at string, basic_sentiment string, "
    "stock_symbol string, stock_title string"
)

# Column limits of the target tables (characters, and decimal precision, scale).
SYMBOL_MAX_CHARS = 5
NAME_MAX_CHARS = 100
PRICE_DECIMAL = (11, 6)
REVENUE_DECIMAL = (6, 2)
