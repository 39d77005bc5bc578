"""Benchmark hits equal those of comparing every window with every place of a text."""

from __future__ import annotations

import hashlib
import re

import pytest

from tests.llm.conftest import DOCUMENTS, prose
from tickerhouse.llm import decontamination
from tickerhouse.llm.common import read_table
from tickerhouse.llm.decontamination import contamination_report, with_benchmark_hits


def plain_words(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_report(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = plain_words(text)
        for i in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    sizes, rows = {len(w) for w in windows}, []
    for doc, text in docs:
        words, hit, found = plain_words(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (ids := windows.get(tuple(words[i:i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found |= ids
        names = sorted(str(i) for i in found if i is not None)
        rows.append((doc, len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("letters", [decontamination.PASS_LETTERS, 4_000])  # at 4,000 the benchmark takes several passes
def test_equals_plain_search(spark, sf01, monkeypatch, letters):
    monkeypatch.setattr(decontamination, "PASS_LETTERS", letters)
    docs, items = read_table(spark, sf01, "documents"), read_table(spark, sf01, "benchmark")
    expected = plain_report(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert any(row[-1] for row in expected)
    assert sorted(map(tuple, contamination_report(docs, items).collect()), key=str) == expected


def test_odd_rows(spark, odd_documents, no_documents):
    # Made-up items: short, repeated, without id, without words.
    items = [(1, "ONE"), (1, prose(2, 80)), (2, prose(2, 80)), (None, prose(3, 40)), (3, None), (4, " ?! "), (10, prose(1, 30_000)[9_000:9_500])]
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, contamination_report(odd_documents, benchmark).collect()), key=str) == plain_report(rows, items)
    assert contamination_report(no_documents, benchmark).count() == 0
    assert contamination_report(odd_documents, benchmark.limit(0)).where("contaminated").count() == 0


def test_spans_lead_back_to_the_text(spark):
    docs = spark.createDataFrame([(1, "Ä😀 -- Was IST,\nein Ärger? nein", "de", "a", 9)], DOCUMENTS).selectExpr("*", "'mine' AS hit_items")
    row = with_benchmark_hits(docs, spark.createDataFrame([("q", "was ist ein Ärger")], "item_id string, text string")).first()
    (span,) = row.hit_spans
    assert row.text[span.start:span.end] == "Was IST,\nein Ärger" and row.hit_items == ["q"] and (span.first_word, span.last_word) == (1, 5)
