"""A small hand-built input set with known answers; every value is made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tickerhouse import schemas

LISTING = [
    (1, "AAA", "Alpha, Inc.", "reports", "Tech", "Software", "Austin, Texas", None, "0000000001", "1990"),
    (2, "BBB", "Beta Corp", "reports", "Tech", "Hardware", " San Jose, California ", None, "0000000002", None),
    (3, "CC.B", "Gamma Co", "reports", "Energy", "Oil", "Austin, Texas", "2001-02-03", "0000000003", "1901 (1950)"),
    (4, "DDD", "Delta plc", "reports", "Health", "Pharma", "Dublin, Ireland", None, "0000000004", None),
    (5, "EEE", "Epsilon Ltd", "reports", "Finance", "Insurance", "Bermuda", None, "0000000005", None),
    (6, "AAA", "Alpha again", "reports", "Tech", "Software", "Boston, Massachusetts", None, "0000000001", None),
]

RAW_BARS = [
    ("AAA.csv", "2016-12-30", "9", "9", "9", "9", "9", "10"),
    ("AAA.csv", "2018-01-02", "10", "12", "9", "11", "11", "100"),
    ("AAA.csv", "2018-01-03", "11", "13", "10", "12", "12", "300"),
    ("AAA.csv", "2018-01-03", "11", "13", "10", "12", "11.5", "300"),
    ("AAA.csv", "2018-01-04", "12", "12", "9", "10", "10", "2e+02"),
    ("AAA.csv", "2018-01-05", "10", "15", "10", "14", "14", "500"),
    ("AAA.csv", "2018-04-02", "14", "16", "13", "15", "15", "400"),
    ("BBB.csv", "2018-01-02", "20", "21", "19", "20", "20", "250"),
    ("BBB.csv", "2018-01-03", "null", "null", "null", "null", "null", "null"),
    ("CC.B.csv", "2018-01-02", "5", "6", "4", "5", "5", "50"),
    ("ZZZ.csv", "2018-01-02", "1", "1", "1", "1", "1", "1"),
]

BAR_FILES = [
    ("AAA.csv", 500, dt.datetime(2021, 4, 9)),
    ("BBB.csv", 120, dt.datetime(2021, 4, 9)),
    ("CC.B.csv", 60, dt.datetime(2021, 4, 9)),
    ("EEE.csv", 0, dt.datetime(2021, 4, 9)),
    ("ZZZ.csv", 40, dt.datetime(2021, 4, 9)),
]

REVENUE_MANIFEST = [
    ("a.xlsx", "AAA", False), ("b.xlsx", "BBB", False), ("c.xlsx", "CC.B", True),
    ("d.xlsx", "DDD", False), ("m.xlsx", "MISSING", False),
]

REVENUE_CELLS = [
    ("a.xlsx", 6, "Q1 2018", 1.5),
    ("b.xlsx", 6, "Q1 '18", 2.0),
    ("b.xlsx", 7, "Q1 '18", 2.0),
    ("b.xlsx", 8, " Q1 2018*", 3.0),
    ("b.xlsx", 9, "Source: made-up footnote", None),
    ("c.xlsx", 6, "Q4 '17", -250.0),
    ("c.xlsx", 7, "Q3 '17", 1125.0),
    ("d.xlsx", 6, "Q1 2018", 9.0),
    ("x.xlsx", 6, "Q1 2018", 5.0),
]

_T = "2018-01-02T10:00:00Z"
MESSAGE_RECORDS = [
    (1, "AAA", "Alpha, Inc.", "Good good $AAA!", _T, "Bullish", dt.datetime(2018, 1, 2, 10)),
    (2, "AAA", "Alpha, Inc.", "Good good $AAA!", _T, "bullish", dt.datetime(2018, 1, 2, 10)),
    (3, "AAA", "Alpha, Inc.", "no view", "2018-01-02T11:00:00Z", "", dt.datetime(2018, 1, 2, 11)),
    (4, "AAA", "Alpha, Inc.", "flat day", "2018-01-03T09:00:00Z", "", dt.datetime(2018, 1, 3, 9)),
    (5, "AAA", "Alpha, Inc.", "still flat", "2018-01-03T10:00:00Z", "", dt.datetime(2018, 1, 3, 10)),
    (6, "AAA", "Alpha, Inc.", "bad loss -5%", "2018-01-04T09:00:00Z", "BEARISH", dt.datetime(2018, 1, 4, 9)),
    (7, "AAA", "Alpha, Inc.", "win-win", "2018-01-05T23:59:59Z", "Bullish", dt.datetime(2018, 1, 6)),
    (8, "BBB", "Beta Corp", "can't say", "2018-01-02T12:00:00Z", "", dt.datetime(2018, 1, 2, 12)),
    (None, "BBB", "Beta Corp", "old producer", "2018-01-02T13:00:00Z", "Neutral", dt.datetime(2018, 1, 2, 13)),
    (9, "BBB", "Beta Corp", "no tag at all", "", None, dt.datetime(2018, 1, 2, 14)),
]


def _msg(mid, body, created, entities):
    return {"id": mid, "body": body, "created_at": created, "entities": entities}


MESSAGE_PAGES = [
    ("AAA/2.json", '["AAA"]', '["Alpha, Inc."]',
     [_msg(1, "Good good $AAA!", _T, {"sentiment": {"basic": "Bullish"}}),
      _msg(2, "Good good $AAA!", _T, {"sentiment": {"basic": "Bullish"}})], dt.datetime(2021, 1, 1)),
    ("AAA/4.json", '["AAA"]', '["Alpha, Inc."]',
     [_msg(2, "Good good $AAA!", _T, {"sentiment": {"basic": "Bullish"}}),
      _msg(3, "no view", "2018-01-02T11:00:00Z", {"sentiment": None}),
      _msg(4, "flat day", "2018-01-03T09:00:00Z", None)], dt.datetime(2021, 1, 2)),
    ("AAA/4b.json", '["AAA"]', '["Alpha, Inc."]',
     [_msg(4, "flat day", "2018-01-03T09:00:00Z", None)], dt.datetime(2021, 1, 3)),
    ("BBB/8.json", "BBB", "Beta Corp",
     [_msg(8, "can’t say — ok\n🚀", "2018-01-02T12:00:00Z", {"sentiment": {"basic": None}})],
     dt.datetime(2021, 1, 1)),
    ("BBB/empty.json", "BBB", "Beta Corp", [], dt.datetime(2021, 1, 1)),
]

DONE_MARKERS = [("AAA/2.json", dt.datetime(2021, 2, 1)), ("GONE/1.json", dt.datetime(2021, 2, 1))]
FETCH_CURSORS = [("AAA", 2, dt.datetime(2021, 1, 1))]
WORD_SCORES = [("good", 3), ("bad", -3), ("loss", -2), ("win", 4), ("win-win", 9)]
WORD_LABELS = [
    ("polarity", "good", "positive"), ("polarity", "bad", "negative"), ("polarity", "loss", "negative"),
    ("polarity", "win", "positive"),
    ("emotion", "good", "joy"), ("emotion", "good", "positive"), ("emotion", "bad", "negative"),
    ("emotion", "bad", "anger"), ("emotion", "loss", "sadness"), ("emotion", "loss", "negative"),
    ("emotion", "win", "positive"),
]

TABLES = {
    "listing_rows": LISTING, "raw_bars": RAW_BARS, "bar_files": BAR_FILES,
    "revenue_manifest": REVENUE_MANIFEST, "revenue_cells": REVENUE_CELLS,
    "message_records": MESSAGE_RECORDS, "message_pages": MESSAGE_PAGES,
    "done_markers": DONE_MARKERS, "fetch_cursors": FETCH_CURSORS,
    "word_scores": WORD_SCORES, "word_labels": WORD_LABELS,
}


def write_inputs(spark: SparkSession, root: str) -> str:
    """Write every golden table as ``<root>/<name>.parquet``."""
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, schemas.INPUTS[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root
