"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickerhouse.functions import calendar, parsing, text


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_sunday_weeks(spark):
    cases = {dt.date(2017, 1, 1): 1, dt.date(2017, 12, 31): 53, dt.date(2018, 12, 31): 52,
             dt.date(2021, 1, 1): 0, dt.date(2018, 1, 2): 0, dt.date(2018, 4, 2): 13}
    df = spark.createDataFrame([(d,) for d in cases], "d date")
    got = {r["d"]: r["w"] for r in df.select("d", calendar.sunday_week("d").alias("w")).collect()}
    assert got == cases


def test_parse_day_takes_the_first_ten_characters(spark):
    assert _one(spark, calendar.parse_day, "2021-04-04T23:49:40Z") == dt.date(2021, 4, 4)
    assert _one(spark, calendar.parse_day, "") is None
    assert _one(spark, calendar.parse_day, "not a date") is None


def test_split_location(spark):
    rows = [("Austin, Texas", "Austin", "Texas"), ("Bermuda", "Bermuda", ""),
            ("Surrey, United Kingdom", "Surrey", "United Kingdom"), ("A, B, C", "A", "B, C"),
            (None, "", "")]
    df = spark.createDataFrame([(r[0],) for r in rows], "hq string")
    got = df.select(parsing.split_city(F.col("hq")), parsing.split_state(F.col("hq"))).collect()
    assert [tuple(r) for r in got] == [(r[1], r[2]) for r in rows]


def test_quarter_labels(spark):
    cases = {"Q3 '17": (3, 2017), "Q1 2010": (1, 2010), " Q4 2020*": (4, 2020), "q3 2017": (None, None),
             "Q5 2017": (None, None), "Q1 201": (None, None), "Source: made-up note": (None, None)}
    df = spark.createDataFrame([(k,) for k in cases], "label string")
    cleaned = parsing.clean_label(F.col("label"))
    got = {r["label"]: (r["q"], r["y"]) for r in df.select(
        "label", parsing.label_quarter(cleaned).alias("q"), parsing.label_year(cleaned).alias("y")).collect()}
    assert got == cases
    assert _one(spark, parsing.quarter_number, "Q3") == 3
    assert _one(spark, parsing.quarter_number, "Qx") is None


def test_scale_revenue_rounds_half_even(spark):
    df = spark.createDataFrame([(1125.0, True), (1135.0, True), (-250.0, True), (1.5, False), (2.675, False)],
                               "v double, m boolean")
    got = [r[0] for r in df.select(parsing.scale_revenue(F.col("v"), F.col("m"))).collect()]
    assert got == [Decimal("1.12"), Decimal("1.14"), Decimal("-0.25"), Decimal("1.50"), Decimal("2.68")]


def test_prices_and_volumes(spark):
    df = spark.createDataFrame([("84.165354", "3.4e+05"), ("null", "100"), ("123456.1", "1.5"),
                                ("1", "9.3e18"), (" 2.5 ", "1e+05")], "p string, v string")
    got = [tuple(r) for r in df.select(parsing.parse_price(F.col("p")), parsing.parse_volume(F.col("v"))).collect()]
    assert got == [(Decimal("84.165354"), 340000), (None, 100), (None, None), (Decimal("1.000000"), None),
                   (Decimal("2.500000"), 100000)]


def test_unbox(spark):
    df = spark.createDataFrame([('["ABC"]',), ("ABC",), ('["Name, Inc."]',), ("[]",), ('["a","b"]',), (None,)],
                               "s string")
    assert [r[0] for r in df.select(text.unbox("s")).collect()] == [
        "ABC", "ABC", "Name, Inc.", "[]", '["a","b"]', None]


def test_tokens_of_a_long_dotted_word(spark):
    word = "a" + ".a" * 100_000
    assert _one(spark, text.tokens, word + " b") == [word, "b"]


def test_tokens(spark):
    got = _one(spark, text.tokens, "Don't win-win 3.5 1,200 U.S. über ’x q3 🚀ok")
    assert got == ["don't", "win", "win", "3.5", "1,200", "u.s", "über", "x", "q3", "ok"]


@settings(max_examples=30, deadline=None)
@given(st.text(max_size=40))
def test_clean_text_laws(spark, s):
    once = _one(spark, text.clean_text, s)
    assert _one(spark, text.clean_text, once) == once
    assert len(once) <= len(s)
    assert all(c.isascii() and (c.isalnum() or c in " .,?$:/()") for c in once)
