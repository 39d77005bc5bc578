"""Messages on trading days, unusual days, price gaps, learned words and predictions against plain loops."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_root, duck, normalize, spark_rows
from tests.test_sentiment_bruteforce import TOKEN, _daily_scores, _lexicon
from tickerhouse.operators import next_move, sentiment
from tickerhouse.plans import analysis, market_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    return f"{data_root()}/{request.param}"


def plain_days(root) -> dict:
    """Per symbol its trading days in order: [date, close, volume, messages, score sum]."""
    bars = {}
    for symbol, day, close, volume in duck(root).execute(
            market_sql.MARKET_CTES + "SELECT stock_symbol, date, close, volume FROM bars").fetchall():
        bars.setdefault(symbol, {})[day] = max((close, volume), bars.get(symbol, {}).get(day, (-1, -1)))
    days = {s: [[d, *bar, 0, 0] for d, bar in sorted(own.items())] for s, own in bars.items()}
    sums, _, counts = _daily_scores(root)
    for (day, symbol), messages in counts.items():
        own = days.get(symbol, [])
        if own and own[0][0] <= day <= own[-1][0]:
            row = next(r for r in own if r[0] >= day)
            row[3] += messages
            row[4] += sums[(day, symbol)]
    return days


def changes(rows) -> list:
    return [None] + [float(b[1]) / float(a[1]) - 1 if a[1] else None for a, b in zip(rows, rows[1:])]


def test_trading_day_sentiment(spark, root):
    want = [(s, d, close, change, n, score, score / n * 100 if n else None)
            for s, rows in plain_days(root).items() for (d, close, _, n, score), change in zip(rows, changes(rows))]
    assert any(row[4] for row in want)
    assert spark_rows(analysis.trading_day_sentiment(spark, root)) == normalize(want)


def test_unusual_days(spark, root):
    want = []
    for symbol, rows in plain_days(root).items():
        gaps = [1] + [(b[0] - a[0]).days for a, b in zip(rows, rows[1:])]
        daily = [row[3] / gap for row, gap in zip(rows, gaps)]
        for i in range(20, len(rows)):
            d, _, volume, n, score = rows[i]
            means = sum(r[2] for r in rows[i - 20:i]) / 20, sum(daily[i - 20:i]) / 20
            ratios = [x / mean if mean else None for x, mean in zip((volume, daily[i]), means)]
            if any(r is not None and round(r, 6) > 3 for r in ratios):
                want.append((symbol, d, volume, ratios[0], n, ratios[1], changes(rows)[i], score / n * 100 if n else None))
    assert want and spark_rows(analysis.find_unusual_days(spark, root)) == normalize(want)


def test_price_gaps(spark, root):
    assert_same_rows(analysis.find_price_gaps(spark, root), root, market_sql.FIND_PRICE_GAPS_SQL)


def test_learned_word_scores(spark, root):
    rows = {(b, c, s, t.lower()) for b, c, s, t in duck(root).execute(
        "SELECT body, created_at, stock_code, sentiment FROM message_records").fetchall() if t and t.lower() in ("bullish", "bearish")}
    held, total, general = collections.defaultdict(collections.Counter), collections.Counter(), _lexicon(root)
    for body, _, _, tag in rows:
        total[tag] += 1
        for token in set(TOKEN.findall((body or "").lower())):
            held[token][tag] += 1
    share = lambda counts, tag: (counts[tag] + 1) / (total[tag] + 2)
    want = [(t, c["bullish"], c["bearish"], math.log(share(c, "bullish") / share(c, "bearish")), general.get(t)) for t, c in held.items()]
    assert spark_rows(analysis.learn_word_scores(spark, root)) == normalize(want)


def test_swapped_tags_flip_word_scores(spark):
    # Made-up messages.
    rows = [("to the moon", "1", "A", "Bullish"), ("moon soon", "2", "A", "bullish"), ("sell the top", "3", "A", "BEARISH"), ("", "4", "A", "Bearish")]
    columns, words = "body string, created_at string, stock_code string, sentiment string", spark.createDataFrame([], "word string, score int")
    swapped = [(*r[:3], "bearish" if r[3].lower() == "bullish" else "bullish") for r in rows]
    one, other = ({r.token: r.score for r in sentiment.learn_word_scores(spark.createDataFrame(r, columns), words).collect()} for r in (rows, swapped))
    assert one["moon"] > 0 > one["sell"] and other == {t: pytest.approx(-s) for t, s in one.items()}


def test_predictions_do_not_look_ahead(spark, sf01):
    days = analysis.trading_day_sentiment(spark, sf01).withColumn("volume", F.lit(1)).cache()
    predicted = {(r.stock_symbol, r.date): r for r in next_move.predict_next_move(next_move.with_facts(days)).collect()}
    assert len(predicted) == days.where("date > '2019-12-31'").count() and all(0 < r.p_rise < 1 for r in predicted.values())
    cut = dt.date(2020, 6, 30)
    later = F.col("date") > F.lit(cut)
    changed = days.where(~later | (F.dayofmonth("date") > 9)).withColumns({
        "close": F.when(later, F.col("close") * 3).otherwise(F.col("close")), "change": F.when(later, F.lit(0.5)).otherwise(F.col("change")),
        "messages": F.when(later, F.lit(77)).otherwise(F.col("messages"))})
    for row in next_move.predict_next_move(next_move.with_facts(changed)).where(F.col("date") <= F.lit(cut)).collect():
        assert row.p_rise == pytest.approx(predicted[row.stock_symbol, row.date].p_rise, abs=1e-8)
    share = days.sparkSession.createDataFrame(
        [(bool(r.rose),) for r in next_move.with_facts(days).where("next_date <= '2019-12-31'").collect()], "rose boolean").agg(
            F.avg(F.col("rose").cast("int"))).first()[0]
    known = [r for r in predicted.values() if r.rose is not None]
    loss = lambda p, rose: -math.log(p if rose else 1 - p)
    assert sum(loss(r.p_rise, r.rose) - loss(share, r.rose) for r in known) <= 0.05 * len(known)


def test_predictions_without_two_outcomes(spark):
    rows = [("A", dt.date(2020, 1, n), n, None, 0, None) for n in (2, 3, 4)]
    days = spark.createDataFrame(rows, "stock_symbol string, date date, close int, change double, messages long, sentiment double")
    assert {r.p_rise for r in next_move.predict_next_move(next_move.with_facts(days)).collect()} == {0.5}
