"""Market queries agree with independent DuckDB SQL over the same input tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from tickerhouse.plans import market, market_sql

CASES = [
    ("clean_company_listing", market_sql.CLEAN_COMPANY_LISTING_SQL),
    ("clean_price_history", market_sql.CLEAN_PRICE_HISTORY_SQL),
    ("clean_quarterly_revenue", market_sql.CLEAN_QUARTERLY_REVENUE_SQL),
    ("load_operational_store", market_sql.LOAD_OPERATIONAL_STORE_SQL),
    ("build_warehouse", market_sql.BUILD_WAREHOUSE_SQL),
    ("location_dimension", market_sql.LOCATION_DIMENSION_SQL),
    ("company_dimension", market_sql.COMPANY_DIMENSION_SQL),
    ("date_dimension", market_sql.DATE_DIMENSION_SQL),
    ("quarter_dimension", market_sql.QUARTER_DIMENSION_SQL),
    ("agg_stock_volume", market_sql.AGG_STOCK_VOLUME_SQL),
    ("agg_quarterly_revenue", market_sql.AGG_QUARTERLY_REVENUE_SQL),
    ("volume_by_state", market_sql.VOLUME_BY_STATE_SQL),
    ("revenue_by_sector", market_sql.REVENUE_BY_SECTOR_SQL),
    ("volume_by_geo_period", market_sql.VOLUME_BY_GEO_PERIOD_SQL),
    ("revenue_by_class_period", market_sql.REVENUE_BY_CLASS_PERIOD_SQL),
    ("top_states_by_volume", market_sql.TOP_STATES_BY_VOLUME_SQL),
    ("monthly_volume_leader", market_sql.MONTHLY_VOLUME_LEADER_SQL),
    ("sector_revenue_trend", market_sql.SECTOR_REVENUE_TREND_SQL),
    ("refresh_stale_price_files", market_sql.REFRESH_STALE_PRICE_FILES_SQL),
    ("refresh_price_history", market_sql.REFRESH_PRICE_HISTORY_SQL),
    ("split_headquarters", market_sql.SPLIT_HEADQUARTERS_SQL),
    ("parse_quarter_labels", market_sql.PARSE_QUARTER_LABELS_SQL),
    ("quarterly_candles", market_sql.QUARTERLY_CANDLES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf01, name, sql):
    assert_same_rows(getattr(market, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,sql", [
    ("fact_daily_stock", market_sql.FACT_DAILY_STOCK_SQL),
    ("fact_quarterly_stock", market_sql.FACT_QUARTERLY_STOCK_SQL),
], ids=["fact_daily_stock", "fact_quarterly_stock"])
def test_facts_match_sql_without_ids(spark, sf01, name, sql):
    df = getattr(market, name)(spark, sf01).drop("fact_id")
    assert_same_rows(df, sf01, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows_match_sql(spark, odd, name, sql):
    """The small table copy with nulls, repeated rows and repeated keys."""
    assert_same_rows(getattr(market, name)(spark, odd), odd, sql)
