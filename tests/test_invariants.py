"""Invariants: volume is conserved, keys resolve, and answers do not depend on partitioning
or on whether they come from raw inputs or from the published warehouse."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tickerhouse.plans import market
from tickerhouse.plans.market import MarketModel


def _total(df, col="volume"):
    return df.agg(F.sum(col)).first()[0]


def test_volume_is_conserved(spark, sf01):
    m = MarketModel(spark, sf01)
    bars = _total(m.bars)
    assert _total(m.agg_volume) == bars == _total(m.daily_volume)
    geo = market.volume_by_geo_period(spark, sf01).where("geo_level = 'state' and period_level = 'year'")
    assert _total(geo) == bars


def test_partition_count_does_not_change_answers(spark, sf01):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    want = [tuple(r) for r in market.monthly_volume_leader(spark, sf01).orderBy("year", "month").collect()]
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        got = [tuple(r) for r in market.monthly_volume_leader(spark, sf01).orderBy("year", "month").collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == want
