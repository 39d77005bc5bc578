"""Document frequencies and followers equal plain recounts, whatever the order of the rows."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tickerhouse.llm import lexicon_prints
from tickerhouse.llm.lexicon_prints import (
    document_frequencies, fingerprint, packed, terms_in_band, with_fingerprints, with_likeness, with_next)


def test_exact_document_frequencies(odd_documents, odd_rows, no_documents):
    plain = Counter(w for row in odd_rows for w in set((row[1] or "").encode().lower().split()))
    found = {r.term % (1 << 64): r.docs for r in document_frequencies(odd_documents).collect()}
    assert found == {xxhash.xxh64_intdigest(word): rows for word, rows in plain.items()}
    held_twice = {xxhash.xxh64_intdigest(word) for word, rows in plain.items() if 2 <= rows <= 3}
    assert set(terms_in_band(odd_documents, (2 / len(odd_rows), 3 / len(odd_rows))).tolist()) == held_twice
    assert len(terms_in_band(no_documents)) == 0


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_followers(spark, odd_documents, odd_rows, no_documents, parts):
    """Odd rows: repeated ids with equal and other texts, null ids and texts."""
    more = spark.createDataFrame([(2, "other", "en", "b", 5), (None, "third", "en", "b", 5)], odd_documents.schema)
    docs = odd_documents.unionByName(more).withColumn("range", F.lit("mine"))
    hashes = {r.text: r.h for r in docs.select("text", F.xxhash64("text").alias("h")).collect()}
    rows = sorted((r.doc_id is None, r.doc_id or 0, hashes[r.text], r.text) for r in docs.collect())
    expected = Counter((row[3], after[3]) for row, after in zip(rows, rows[1:] + rows[:1]))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        for order in ("text", "n_chars"):
            found = with_next(docs.repartition(4).sortWithinPartitions(order), ["text"])
            assert Counter((r.text, r.next_text) for r in found.collect()) == expected
        assert with_next(no_documents, ["text"]).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_equal_texts_have_equal_fingerprints(odd_documents):
    prints: dict = {}
    for row in with_fingerprints(odd_documents, terms_in_band(odd_documents)).collect():
        prints.setdefault(row.text or "", set()).add(row.fingerprint)
    assert all(len(found) == 1 for found in prints.values())


def test_texts_move_compressed(odd_documents):
    plan = with_next(odd_documents, ["text"])._jdf.queryExecution().analyzed()
    while plan.nodeName() != "Window":
        plan = plan.children().apply(0)
    moved = plan.children().apply(0).schema().simpleString()
    assert "packed:binary" in moved and "text:string" not in moved
    texts = odd_documents.where("text is not null")
    sizes = packed(texts).selectExpr("sum(octet_length(packed))").first()[0], texts.selectExpr("sum(octet_length(text))").first()[0]
    assert sizes[0] < 0.7 * sizes[1]


def test_steps_share_python_workers(odd_documents):
    """Each Python step in the plan is one more worker beside every running task."""
    def python_steps(df) -> int:
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        return plan.count("ArrowEvalPython") + plan.count("MapInArrow")

    prints = with_fingerprints(odd_documents, terms_in_band(odd_documents))
    assert python_steps(packed(prints)) == 1
    pairs = odd_documents.select(F.col("lang").alias("a"), F.col("source").alias("b"))
    assert python_steps(with_likeness(with_likeness(pairs, "a", "b", "one"), "b", "a", "other")) == 1


def test_long_texts_need_little_memory(monkeypatch):
    text = " ".join(map(str, range(50_000)))
    in_band = lexicon_prints.term_hashes(text)
    tracemalloc.start()
    try:
        plain = fingerprint(text, in_band)
        assert tracemalloc.get_traced_memory()[1] < 20e6
    finally:
        tracemalloc.stop()
    monkeypatch.setattr(lexicon_prints, "AT_ONCE", 1 << 20)
    assert fingerprint(text, in_band) == plain
    assert fingerprint(text, np.empty(0, np.uint64)) == plain
