"""Lexicon scoring and statistics against a plain-Python recomputation of the same rules."""

from __future__ import annotations

import collections
import datetime as dt

import numpy as np
import pytest
import regex

from tests.conftest import duck, normalize, spark_rows
from tickerhouse.functions.text import TOKEN_PATTERN
from tickerhouse.plans import analysis, market_sql

TOKEN = regex.compile(TOKEN_PATTERN)


def _day(created_at):
    try:
        return dt.date.fromisoformat(created_at[:10]) if created_at and len(created_at) >= 10 else None
    except ValueError:
        return None


def _messages(root):
    rows = duck(root).execute(
        "SELECT DISTINCT body, created_at, stock_code FROM message_records").fetchall()
    return [(b, c, s, _day(c)) for b, c, s in rows]


def _lexicon(root):
    return dict(duck(root).execute("SELECT word, score FROM word_scores").fetchall())


def _labels(root, lexicon):
    out = collections.defaultdict(set)
    for word, label in duck(root).execute(
            f"SELECT word, label FROM word_labels WHERE lexicon = '{lexicon}'").fetchall():
        out[word].add(label)
    return out


def _daily_scores(root):
    lex = _lexicon(root)
    sums, matches, counts = collections.Counter(), collections.Counter(), collections.Counter()
    for body, _, sym, day in _messages(root):
        if day is None:
            continue
        counts[(day, sym)] += 1
        for tok in TOKEN.findall(body.lower()):
            if tok in lex:
                sums[(day, sym)] += lex[tok]
                matches[(day, sym)] += 1
    return sums, matches, counts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request):
    from tests.conftest import data_root
    import os
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_tokenize_messages(spark, root):
    occ, msgs = collections.Counter(), collections.Counter()
    for body, _, _, _ in _messages(root):
        toks = TOKEN.findall(body.lower())
        occ.update(toks)
        msgs.update(set(toks))
    want = normalize([(t, occ[t], msgs[t]) for t in occ])
    assert spark_rows(analysis.tokenize_messages(spark, root)) == want


def test_lexicon_and_daily_scores(spark, root):
    sums, matches, counts = _daily_scores(root)
    want = normalize([(d, s, sums[(d, s)], matches[(d, s)]) for (d, s) in matches])
    assert spark_rows(analysis.lexicon_score(spark, root)) == want
    want = normalize([(d, s, sums[(d, s)], counts[(d, s)], sums[(d, s)] / counts[(d, s)] * 100)
                      for (d, s) in matches])
    assert spark_rows(analysis.score_daily_sentiment(spark, root)) == want


def test_emotion_and_polarity(spark, root):
    emotion, polarity = _labels(root, "emotion"), _labels(root, "polarity")
    names = ["anger", "anticipation", "disgust", "fear", "joy", "negative", "positive",
             "sadness", "surprise", "trust"]
    per_day, per_quarter = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    day_msgs, quarter_msgs = collections.Counter(), collections.Counter()
    for body, _, sym, day in _messages(root):
        if day is None:
            continue
        q = (day.year, (day.month - 1) // 3 + 1, sym)
        day_msgs[(day, sym)] += 1
        quarter_msgs[q] += 1
        for tok in TOKEN.findall(body.lower()):
            for lab in emotion.get(tok, ()):
                per_day[(day, sym)][lab] += 1
            for lab in polarity.get(tok, ()):
                per_quarter[q][lab] += 1
    want = normalize([(d, s, *[c[n] for n in names], (c["positive"] - c["negative"]) / day_msgs[(d, s)] * 100)
                      for (d, s), c in per_day.items()])
    assert spark_rows(analysis.emotion_scores(spark, root)) == want
    want = normalize([(y, q, s, c["positive"], c["negative"], quarter_msgs[(y, q, s)],
                       (c["positive"] - c["negative"]) / quarter_msgs[(y, q, s)] * 100)
                      for (y, q, s), c in per_quarter.items()])
    assert spark_rows(analysis.polarity_score(spark, root)) == want


def _panel(root):
    sums, matches, counts = _daily_scores(root)
    bars = duck(root).execute(market_sql.MARKET_CTES + """
        SELECT stock_symbol, date, open, high, low, close, volume FROM bars
        WHERE date BETWEEN DATE '2018-01-01' AND DATE '2018-11-19'""").fetchall()
    panel = collections.defaultdict(list)
    for sym, day, o, h, lo, c, v in bars:
        if (day, sym) in matches:
            panel[sym].append((day, float(c), v, float(o), float(h), float(lo),
                               sums[(day, sym)] / counts[(day, sym)] * 100))
    for sym, rows in panel.items():
        rows.sort(key=lambda r: (r[0], r[1], r[2]))
    return panel


def _r(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    if len(x) < 2 or np.var(x) == 0 or np.var(y) == 0:
        return None
    return float(np.corrcoef(x, y)[0, 1])


def _fit(x, y):
    x, y = np.asarray(x, float), np.asarray(y, float)
    if len(x) < 2 or np.var(x) == 0:
        return None, None
    slope = float(((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum())
    return slope, float(y.mean() - slope * x.mean())


def _close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(a), abs(b))


def test_correlations_and_fit(spark, root):
    panel = _panel(root)
    got = {r["stock_symbol"]: r for r in analysis.correlate_sentiment_with_prices(spark, root).collect()}
    assert set(got) == set(panel)
    for sym, rows in panel.items():
        close = [r[1] for r in rows]
        change = [c - (close[i - 1] if i else 0.0) for i, c in enumerate(close)]
        s = [r[6] for r in rows]
        v = [r[2] for r in rows]
        g = got[sym]
        assert g["n"] == len(rows)
        assert _close(g["r_close"], _r(s, close))
        assert _close(g["r_volume"], _r(s, v))
        assert _close(g["r_close_change"], _r(s, change), 1e-5)
        slope, intercept = _fit(s, v)
        assert _close(g["slope"], slope) and _close(g["intercept"], intercept)


def _columns(rows):
    """The panel's columns of one symbol, by name."""
    _, close, volume, opened, high, low, sentiment = map(list, zip(*rows))
    change = [c - (close[i - 1] if i else 0.0) for i, c in enumerate(close)]
    return {"open": opened, "high": high, "low": low, "close": close, "volume": volume,
            "afinn_sentiment": sentiment, "close_change": change}


def test_single_pair_statistics(spark, root):
    panel = _panel(root)
    correlations = {r["stock_symbol"]: r["r"] for r in analysis.pearson_correlation(spark, root).collect()}
    lines = {r["stock_symbol"]: (r["slope"], r["intercept"]) for r in analysis.linear_fit(spark, root).collect()}
    points = collections.defaultdict(list)
    for r in analysis.fitted_points(spark, root).collect():
        points[r["stock_symbol"]].append((r["date"], r["volume"], r["fitted"]))
    assert set(correlations) == set(lines) == set(points) == set(panel)
    for sym, rows in panel.items():
        columns = _columns(rows)
        slope, intercept = _fit(columns["afinn_sentiment"], columns["volume"])
        assert _close(correlations[sym], _r(columns["afinn_sentiment"], columns["close"]))
        assert _close(lines[sym][0], slope) and _close(lines[sym][1], intercept)
        want = sorted((r[0], r[2], None if slope is None else intercept + slope * r[6]) for r in rows)
        for got, point in zip(sorted(points[sym]), want, strict=True):
            assert got[:2] == point[:2] and _close(got[2], point[2])


def test_compare_lexicons(spark, root):
    lex = _lexicon(root)
    emotion, polarity = _labels(root, "emotion"), _labels(root, "polarity")
    acc = collections.defaultdict(lambda: collections.Counter())
    day_msgs = collections.Counter()
    for body, _, sym, day in _messages(root):
        if day is None:
            continue
        key = (day, sym)
        day_msgs[key] += 1
        for tok in TOKEN.findall(body.lower()):
            if tok in lex:
                acc[key]["afinn_n"] += 1
                acc[key]["score"] += lex[tok]
            for lab in polarity.get(tok, ()):
                acc[key]["pol_n"] += 1
                acc[key][f"pol_{lab}"] += 1
            for lab in emotion.get(tok, ()):
                acc[key]["emo_n"] += 1
                acc[key][f"emo_{lab}"] += 1
    want = []
    for key, c in acc.items():
        if c["afinn_n"] and c["pol_n"] and c["emo_n"]:
            n = day_msgs[key]
            want += [(*key, "afinn", c["score"] / n * 100),
                     (*key, "polarity", (c["pol_positive"] - c["pol_negative"]) / n * 100),
                     (*key, "emotion", (c["emo_positive"] - c["emo_negative"]) / n * 100)]
    assert spark_rows(analysis.compare_lexicons(spark, root)) == normalize(want)


def test_tag_sentiment_agreement(spark, root):
    sums, matches, counts = _daily_scores(root)
    tags = collections.Counter()
    for code, created, tag in duck(root).execute(
            "SELECT stock_code, created_at, lower(sentiment) FROM message_records").fetchall():
        day = _day(created)
        if day is not None and tag in ("bullish", "bearish"):
            tags[(day, code)] += 1 if tag == "bullish" else -1
    per_month = collections.defaultdict(lambda: [0, 0])
    for (day, sym) in matches:
        lex = np.sign(sums[(day, sym)])
        tag = np.sign(tags.get((day, sym), 0))
        if lex != 0 and tag != 0:
            cell = per_month[(sym, day.year, day.month)]
            cell[0] += 1
            cell[1] += int(lex == tag)
    want = normalize([(s, y, m, d, a, a / d) for (s, y, m), (d, a) in per_month.items()])
    assert spark_rows(analysis.tag_sentiment_agreement(spark, root)) == want
