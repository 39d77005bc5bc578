"""Physical plan shape: pruned scans, broadcast lookups, symbol-partitioned windows."""

from __future__ import annotations

from tickerhouse.plans import analysis, market


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_joins_are_broadcast(spark, sf01):
    plan = _executed(market.volume_by_state(spark, sf01))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_close_change_window_is_per_symbol_year(spark, sf01):
    """A symbol holding a large share of bars is still split into one task per year."""
    df = analysis.close_change(spark, sf01)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Window [lag(close" in plan
    assert "hashpartitioning(stock_symbol#" in plan and "_year#" in plan
    assert "SinglePartition" not in plan


def test_quarterly_facts_join_sums_not_bars(spark, sf01):
    plan = market.fact_quarterly_stock(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    assert join_at >= 0 and "Aggregate [stock_symbol" in plan[join_at:]
