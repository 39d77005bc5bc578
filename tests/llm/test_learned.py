"""Quality and toxicity scores by held-out accuracy, and their handling of odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.conftest import prose
from tickerhouse.llm.common import read_table
from tickerhouse.llm.quality import good_documents, quality_report
from tickerhouse.llm.toxicity import chance_sizes, learn_terms, toxicity_report


def data(spark, root):
    return read_table(spark, root, "documents"), read_table(spark, root, "labels")


def test_quality_of_unseen_documents(spark, sf01):
    docs, labels = data(spark, sf01)
    rows = quality_report(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_toxicity_of_unseen_documents(spark):
    """On made-up texts: some hold one of a few made-up insults."""
    words = F.array(*map(F.lit, ["river", "stone", "garden", "window", "paper", "morning", "yellow", "distance", "engine"]))
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: F.concat(
        words[F.pmod(F.xxhash64("doc_id", i), F.lit(9)).cast("int")], F.pmod(F.xxhash64(i, "doc_id"), F.lit(50)).cast("string"))))
    insult = F.array(F.lit("blorfhead"), F.lit("snargface"), F.lit("wumptoad"))[(F.col("doc_id") % 3).cast("int")]
    docs = spark.range(900).select(F.col("id").alias("doc_id"), (F.xxhash64("id") % 6 == 0).cast("int").alias("toxic")).withColumn(
        "text", F.when(F.col("toxic") == 1, F.concat(text, F.lit(" you "), insult)).otherwise(text))
    rows = toxicity_report(docs.drop("toxic"), docs).join(docs, "doc_id").where("held_out").collect()
    assert {r.toxic for r in rows} == {0, 1}
    assert all(r.predicted == r.toxic for r in rows)


def test_odd_rows(spark, sf01, odd_documents, no_documents, clashing):
    labels = spark.createDataFrame([(1, 1, 1), (2, 0, 0), (3, None, None), (None, 1, 0), (7, 0, 1)], "doc_id long, quality int, toxic int")
    for report in (quality_report, toxicity_report):
        rows = report(odd_documents, labels).collect()
        assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
        assert report(no_documents, labels).count() == 0
        assert report(odd_documents, labels.limit(0)).count() == odd_documents.count()
    assert good_documents(clashing, labels, 0.0).columns == clashing.columns


def test_terms_of_texts_that_share_a_long_word(spark):
    """On made-up texts, of which 25 are copies of one with a word of their own at the end."""
    copied = prose(0, 300) + " xylographs"

    def short(seed: int) -> str:
        return " ".join(word[:8] for word in prose(seed, 30).split()) + " yesterday"

    toxic = [short(i) + " you blorf" * (i % 4 == 0) for i in range(1, 41)]
    toxic += [f"{copied} {prose(-i, 1)}" for i in range(1, 26)]
    clean = [short(i) for i in range(100, 300)]
    rows = [(i, text, int(i < len(toxic))) for i, text in enumerate(toxic + clean)]
    found = learn_terms(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert "blorf" in found and "xylographs" not in found


def test_many_rare_insults(spark):
    """On made-up texts: each toxic one holds one of 125 made-up insults, which no other word confirms."""
    draw = random.Random(5)
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8))) for _ in range(2000)]
    insults = ["".join(draw.choices("bcdfghjkpqvwxyz", k=7)) for _ in range(125)]
    rows = [(i, " ".join(draw.choices(words, k=30) + [insults[i // 6 % 125]] * (i % 6 == 0)), int(i % 6 == 0)) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity_report(docs.drop("toxic"), docs).join(docs, "doc_id").where("held_out").collect()
    assert not any(r.predicted for r in found if not r.toxic)
    toxic = [r.predicted for r in found if r.toxic]
    assert sum(toxic) >= 0.7 * len(toxic)


def test_rare_insults_among_as_many_clean_texts(spark):
    """On made-up texts: 400 made-up insults, each in ten toxic texts, and as many clean texts as toxic ones."""
    draw = random.Random(6)
    words = ["".join(draw.choices("aeioulmnrst", k=draw.randint(2, 8))) for _ in range(2000)]
    insults = ["".join(draw.choices("bcdfghjkpqvwxyz", k=7)) for _ in range(400)]
    rows = [(i, " ".join(draw.choices(words, k=30) + [insults[i // 2 % 400]] * (i % 2)), i % 2) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity_report(docs.drop("toxic"), docs).join(docs, "doc_id").where("held_out").collect()
    assert not any(r.predicted for r in found if not r.toxic)
    toxic = [r.predicted for r in found if r.toxic]
    assert sum(toxic) >= 0.9 * len(toxic)


def test_words_pure_by_chance():
    """Many words of eight texts without a leaning make the pure ones among them doubtful; insults alone do not."""
    even = [(8, k, 100, 100 * (k == 8)) for k in range(9)]
    assert chance_sizes(even, 0.5) == [8] and chance_sizes([(8, 8, 40, 40)], 0.5) == []
