"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import bisect

import os

import pytest

from tests.conftest import data_root, duck
from tickerhouse.plans import market, market_sql


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_volume_quantile_ranks_within_one_percent(spark, tables):
    rows = duck(tables).execute(market_sql.MARKET_CTES + """
        SELECT c.state, b.volume FROM bars b JOIN companies c USING (stock_symbol)""").fetchall()
    by_state = {}
    for state, volume in rows:
        by_state.setdefault(state, []).append(volume)
    got = {r["state"]: r for r in market.approx_volume_quantiles(spark, tables).collect()}
    assert set(got) == set(by_state)
    for state, volumes in by_state.items():
        volumes.sort()
        n = len(volumes)
        assert got[state]["bars"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            lo = bisect.bisect_left(volumes, got[state][col])
            hi = bisect.bisect_right(volumes, got[state][col])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
