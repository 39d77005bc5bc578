"""End-to-end results on the hand-built input set, one check per documented rule."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tests import golden
from tests.conftest import assert_same_rows
from tickerhouse.plans import analysis, market, market_sql


@pytest.fixture(scope="module")
def root(spark):
    return golden.write_inputs(spark, tempfile.mkdtemp(prefix="golden-") + "/in")


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_companies_and_locations(spark, root):
    companies = {r["stock_symbol"]: r for r in market.clean_company_listing(spark, root).collect()}
    assert set(companies) == {"AAA", "BBB", "CC.B", "EEE"}
    assert companies["AAA"]["company_name"] == "Alpha, Inc."
    assert (companies["BBB"]["city"], companies["BBB"]["state"]) == ("San Jose", "California")
    assert (companies["EEE"]["city"], companies["EEE"]["state"]) == ("Bermuda", "")
    assert _rows(market.location_dimension(spark, root), "location_id", "city", "state") == [
        (1, "Austin", "Texas"), (2, "San Jose", "California"), (3, "Bermuda", "")]


def test_bars_rejects_and_dates(spark, root):
    bars = market.clean_price_history(spark, root)
    assert bars.count() == 7
    assert _rows(bars.where("stock_symbol = 'AAA' and date = '2018-01-04'"), "volume") == [(200,)]
    weeks = _rows(market.date_dimension(spark, root), "date", "week")
    assert weeks[0] == (dt.date(2018, 1, 2), 0) and weeks[-1] == (dt.date(2018, 4, 2), 13)


def test_revenue_and_quarterly_facts(spark, root):
    revenue = _rows(market.clean_quarterly_revenue(spark, root), "company_code", "year", "quarter", "revenue")
    assert ("CC.B", 2017, 3, Decimal("1.12")) in revenue
    assert ("CC.B", 2017, 4, Decimal("-0.25")) in revenue
    assert len([r for r in revenue if r[0] == "BBB"]) == 3
    facts = _rows(market.fact_quarterly_stock(spark, root), "stock_symbol", "revenue", "open", "close",
                  "high", "low", "volume")
    assert facts == [
        ("AAA", Decimal("1.50"), 43, 47, 52, 38, 1100),
        ("BBB", Decimal("2.00"), 40, 40, 42, 38, 500),
        ("BBB", Decimal("3.00"), 20, 20, 21, 19, 250),
    ]


def test_olap_answers_in_order(spark, root):
    got = [tuple(r) for r in market.volume_by_state(spark, root, dt.date(2018, 1, 2)).collect()]
    assert got == [("California", 250), ("Texas", 150)]
    got = [tuple(r) for r in market.revenue_by_sector(spark, root, 2018, 1).collect()]
    assert got == [("Tech", Decimal("6.50"))]
    assert [tuple(r) for r in market.top_states_by_volume(spark, root, k=1).collect()] == [(1, "Texas", 1550)]


def test_stale_files(spark, root):
    assert _rows(market.refresh_stale_price_files(spark, root), "stock_symbol", "reason") == [("EEE", "empty")]
    assert len(market.refresh_stale_price_files(spark, root, live=True).collect()) == 4


def test_daily_sentiment_joins_on_day_not_position(spark, root):
    got = _rows(analysis.score_daily_sentiment(spark, root), "date", "company_code", "score_sum",
                "messages", "afinn_sentiment")
    assert got == [
        (dt.date(2018, 1, 2), "AAA", 6, 2, 300.0),
        (dt.date(2018, 1, 4), "AAA", -5, 1, -500.0),
        (dt.date(2018, 1, 5), "AAA", 8, 1, 800.0),
    ]


def test_statistics(spark, root):
    row = analysis.correlate_sentiment_with_prices(spark, root).collect()
    assert len(row) == 1 and row[0]["n"] == 3
    r = row[0]
    assert round(r["r_close"], 6) == 0.915724
    assert round(r["r_volume"], 6) == 0.622693
    assert round(r["r_close_change"], 6) == 0.531291
    assert round(r["slope"], 6) == 0.197674 and round(r["intercept"], 6) == 227.131783
    changes = _rows(analysis.close_change(spark, root).where("stock_symbol = 'AAA'"), "date", "close_change")
    assert changes[0] == (dt.date(2018, 1, 2), Decimal("11.000000"))


def test_operational_store_matches_sql(spark, root):
    assert_same_rows(market.load_operational_store(spark, root), root,
                     market_sql.LOAD_OPERATIONAL_STORE_SQL)
    assert_same_rows(market.build_warehouse(spark, root), root, market_sql.BUILD_WAREHOUSE_SQL)


def test_refresh_replaces_only_refreshed_symbols(spark, root):
    """A refreshed AAA file (made-up lines) replaces AAA's bars whole; other symbols keep theirs."""
    from tickerhouse import schemas
    from tickerhouse.operators import cleaning
    out = tempfile.mkdtemp(prefix="refresh-")
    companies = cleaning.clean_company_listing(spark.read.parquet(f"{root}/listing_rows.parquet"))
    raw = spark.read.parquet(f"{root}/raw_bars.parquet")
    existing = cleaning.clean_price_history(raw, companies)
    refreshed = spark.createDataFrame([
        ("AAA.csv", "2018-02-01", "1", "2", "1", "2", "2", "10"),
        ("AAA.csv", "2018-02-02", "bad", "2", "1", "2", "2", "10"),
        ("CC.B.csv", "2018-02-02", "null", "null", "null", "null", "null", "null"),
    ], schemas.RAW_BARS)
    want = sorted(map(tuple, cleaning.refresh_bars(existing, refreshed, companies).collect()))
    existing.write.partitionBy("stock_symbol").parquet(f"{out}/bars")
    market.apply_price_refresh(spark, f"{out}/bars", f"{out}/rejects", refreshed, companies)
    got = market.read_bar_table(spark, f"{out}/bars").select(*existing.columns)
    assert sorted(map(tuple, got.collect())) == want
    assert [r["stock_symbol"] for r in got.where("stock_symbol = 'AAA'").collect()] == ["AAA"]
    assert got.where("stock_symbol = 'BBB'").count() == 1
    assert got.where("stock_symbol = 'CC.B'").count() == 0
    assert spark.read.parquet(f"{out}/rejects").count() == 2
    market.apply_price_refresh(spark, f"{out}/bars", f"{out}/rejects", refreshed, companies)
    again = market.read_bar_table(spark, f"{out}/bars").select(*existing.columns)
    assert sorted(map(tuple, again.collect())) == want
    assert market.read_rejected_lines(spark, f"{out}/bars", f"{out}/rejects").count() == 2
    clean = refreshed.where("Open = '1'")
    market.apply_price_refresh(spark, f"{out}/bars", f"{out}/rejects", clean, companies)
    left = market.read_rejected_lines(spark, f"{out}/bars", f"{out}/rejects")
    assert {r["stock_symbol"] for r in left.collect()} == {"CC.B"}
