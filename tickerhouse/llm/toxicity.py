"""Toxicity scores from weak supervision.

Terms (whole words, and patterns that match how a word begins) which point to toxic
texts vote on every document. A generative label model estimates from their agreement
how often each voter fires on toxic and on clean texts and how far voters repeat each
other. Its posteriors are the labels of a linear classifier over the same terms.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.llm.common import fold, map_batches, written
from tickerhouse.llm.learning import summed
from tickerhouse.llm.simhash import near_duplicates

SAMPLE = {1: 8_000, 0: 16_000}  # labelled toxic and clean rows from which terms are learned, at most
RARE = 5  # toxic texts that hold a term, at least
PURE = 0.95  # purity of a term, at least
BY_CHANCE = 0.02  # share of accepted terms that are pure only by chance, at most, as far as can be told
FREQUENT = 60  # texts from which on a term is not that pure by chance
PREFIXES = (4, 5, 6)  # letters of a pattern
LETTERS = re.compile(r"[^\W\d_]+")
DEPENDENT = 0.7  # likeness from which voters count as repeating each other
SIGNS = 128  # numbers that sum up where a voter fires, to compare voters by
SETTLED = 5  # rounds of the label model
PULL = 0.05  # documents that speak against each weight of the classifier


def terms(word: str) -> list[str]:
    """The terms that a lower-case word matches: itself, and ``xxxx*`` for its beginnings."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) >= n)]


def learn_terms(sample: DataFrame) -> dict[str, float]:
    """Terms of ``sample`` (``text``, ``toxic``) that mark toxic texts, with the share of clean texts that hold each, one text added.

    A term's purity is the share of toxic texts among those that hold it if both classes
    were equally common. Every pure term of ``RARE`` toxic texts counts, unless so many
    equally rare words show no leaning that it may be pure by chance. A group of near
    duplicates counts once for each term that any of them holds, or the rare words of much
    copied texts would look toxic.
    """
    sample = sample.withColumn("text_hash", F.xxhash64("text"))
    groups = near_duplicates(sample).select("text_hash", "component").distinct()
    sample = written(sample.dropDuplicates(["toxic", "text_hash"]).join(groups, "text_hash"), "toxicity_groups")
    size = sample.select("toxic", "component").distinct().agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    if not size.toxic:
        return {}
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    found = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array_compact(F.array(
        w, *(F.when(F.length(w) >= n, F.concat(F.substring(w, 1, n), F.lit("*"))) for n in PREFIXES))))))
    counts = written(sample.select("toxic", "component", F.explode(found).alias("term")).distinct().groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).where(F.col("toxic") + F.col("clean") >= RARE), "toxicity_counts")
    rate, wrong = F.col("toxic") / size.toxic, F.col("clean") / max(size.clean, 1)
    pure = (F.col("toxic") >= RARE) & (rate >= PURE * (rate + wrong))
    texts = F.col("toxic") + F.col("clean")
    rare = counts.where(texts < FREQUENT).groupBy(texts.alias("texts"), "toxic").agg(
        F.count("*").alias("terms"), F.count_if(pure).alias("pure")).collect()
    doubtful = chance_sizes([tuple(row) for row in rare], size.toxic / (size.toxic + size.clean))
    return {row.term: (row.clean + 1) / (size.clean + 1) for row in counts.where(pure & ~texts.isin(doubtful)).orderBy("term").collect()}


def chance_sizes(rare: list[tuple[int, int, int, int]], toxic_share: float) -> list[int]:
    """Numbers of texts at which terms are too often pure by chance.

    ``rare`` lists texts, toxic texts, terms and pure terms. Terms without a leaning fall
    evenly to both sides of their expected toxic texts. Those below it are counted and
    tell how many there are in all, and so how many must look pure.
    """
    out = []
    for texts in {row[0] for row in rare}:
        own = [row for row in rare if row[0] == texts]
        chance = [comb(texts, k) * toxic_share ** k * (1 - toxic_share) ** (texts - k) for k in range(texts + 1)]
        middle = int(texts * toxic_share)
        without = sum(terms for _, toxic, terms, _ in own if toxic <= middle) / max(sum(chance[:middle + 1]), 1e-9)
        accepted = sum(pure for *_, pure in own)
        least = min((toxic for _, toxic, _, pure in own if pure), default=texts + 1)
        if accepted and without * sum(chance[least:]) > BY_CHANCE * accepted:
            out.append(texts)
    return out


def matched_terms(docs: DataFrame, known: Iterable[str]) -> DataFrame:
    """``doc_id`` and ``hits``: the positions in ``known`` of the terms that each text holds."""
    place = {term: i for i, term in enumerate(known)}
    schema = docs.select("doc_id", F.array(F.lit(0)).alias("hits")).schema

    def start():
        seen: dict[str, list[int]] = {}

        def hits(text: str | None) -> list[int]:
            if len(seen) > 500_000:
                seen.clear()
            out: set[int] = set()
            for word in set(LETTERS.findall((text or "").lower())):
                at = seen.get(word)
                if at is None:
                    at = seen[word] = [place[t] for t in terms(word) if t in place]
                if at:
                    out.update(at)
            return sorted(out)

        return lambda ids, texts: {"doc_id": ids, "hits": [hits(text) for text in texts]}

    return map_batches(docs, ["doc_id", "text"], schema, start)


def summed_hits(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """For each list of positions the sum of their weights."""
    rows = np.repeat(np.arange(len(column)), np.diff(column.offsets.to_numpy()))
    return np.bincount(rows, weights[column.flatten().to_numpy()], len(column))


@dataclass
class LabelModel:
    """How often voters fire on toxic and on clean texts, and what each adds to the others.

    Where any voter fires, the silence of the others counts half: toxic texts hold some
    insults out of many, so voters are not as independent as the sum takes them to be.
    """
    prior: float
    toxic: np.ndarray
    clean: np.ndarray
    share: np.ndarray

    def posterior(self, hits: pa.Array) -> np.ndarray:
        fired = summed_hits(hits, self.share * np.log(self.toxic / self.clean))
        silence = (self.share * np.log((1 - self.toxic) / (1 - self.clean))).sum()
        logit = np.log(self.prior / (1 - self.prior)) + fired + silence * np.where(hits.value_lengths().to_numpy() > 0, 0.5, 1)
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def repeats(where: np.ndarray) -> np.ndarray:
    """For each voter how many voters fire where it does, itself included, from the signed sums of ``where``."""
    length = np.sqrt((where ** 2).sum(axis=1, keepdims=True))
    unit, out = where / np.maximum(length, 1e-9), []
    for block in np.array_split(unit, len(unit) // 1000 + 1):
        alike = block @ unit.T
        out.append(np.where(alike >= DEPENDENT, alike, 0).sum(axis=1))
    return np.maximum(np.concatenate(out), 1)


def fit_label_model(patterns: DataFrame, wrong_at_most: np.ndarray, prior: float) -> LabelModel:
    """Expectation maximisation over all documents, starting from the texts on which any voter fires.

    ``patterns`` holds each set of ``hits`` once, with its number of ``texts``. Voters that
    fire on the same toxic texts repeat each other: each one's votes count by one over the
    sum of its likeness to all voters. Likeness comes from sums of random signs, one
    row of signs for each set of hits, so its size grows with the voters, not with their
    pairs. Rare voters seldom meet others that could confirm them, so none is taken to fire on
    more clean texts than ``wrong_at_most``, its share among labelled ones.
    """
    model, voters = None, len(wrong_at_most)
    odd = np.random.default_rng(7).integers(1, 1 << 63, SIGNS, dtype=np.uint64) | np.uint64(1)
    for _ in range(SETTLED):
        def expected(batch: pa.RecordBatch, model: LabelModel | None = model) -> np.ndarray:
            hits, texts, name = batch.column(0), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)
            sizes, at = np.diff(hits.offsets.to_numpy()), hits.flatten().to_numpy()
            q = model.posterior(hits) if model else (sizes > 0) * 0.95
            toxic, rows = texts * q, np.repeat(np.arange(len(hits)), sizes)
            signs = 1.0 - 2.0 * ((name[:, None] * odd) >> np.uint64(63)).astype(float)
            where = np.zeros((voters, SIGNS))
            np.add.at(where, at, (np.sqrt(toxic)[:, None] * signs)[rows])
            return np.r_[texts.sum(), toxic.sum(), np.bincount(at, toxic[rows], voters), np.bincount(at, (texts - toxic)[rows], voters), where.ravel()]

        sums = summed(patterns.select("hits", "texts", "name"), expected)
        rows, toxic = sums[:2]
        fired, wrong = sums[2:2 + voters], sums[2 + voters:2 + 2 * voters]
        a = (fired + 0.5) / (toxic + 1)
        b = np.minimum((wrong + 0.5) / (rows - toxic + 1), wrong_at_most)
        b = np.minimum(b, a * 0.9)  # a voter never speaks for clean texts
        balance = np.clip((toxic + 1) / (rows + 2), prior / 2, min(0.5, prior * 2))  # stays near the labels' share
        model = LabelModel(balance, np.clip(a, 1e-6, 1 - 1e-6), np.clip(b, 1e-7, 1 - 1e-6),
                           1 / repeats(sums[2 + 2 * voters:].reshape(voters, SIGNS)))
    return model


def fit_classifier(patterns: DataFrame, labels: LabelModel) -> np.ndarray:
    """Weights (a constant last) of a sparse logistic regression on the label model's posteriors."""
    def posteriors(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(labels.posterior(batch.column(0)))], ["hits", "texts", "q"])

    judged = patterns.select("hits", "texts").mapInArrow(posteriors, "hits array<int>, texts long, q double")
    sides = F.array(*(F.struct(F.lit(side).alias("label"), (F.col("texts") * share).alias("weight")) for side, share in (
        (1.0, F.col("q")), (0.0, 1 - F.col("q")))))
    rows = written(judged.select(F.col("hits").cast("array<string>").alias("hits"), F.inline(sides)), "toxicity_labels")
    voters = len(labels.toxic)
    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(voters)], inputCol="hits", outputCol="features")
    total = rows.agg(F.sum("weight")).first()[0]
    model = LogisticRegression(weightCol="weight", regParam=PULL / total, standardization=False, maxIter=60, tol=1e-7).fit(vectors.transform(rows))
    return np.r_[model.coefficients.toArray(), model.intercept]


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Scores every row of ``docs``, with terms learned from the labels of the folds 1 and up.

    Returns ``doc_id``, ``held_out`` (fold 0, whose labels stay unseen) and ``score``
    (0 to 1, the likelihood that the text is toxic). Null and empty texts hold no terms
    and get the lowest score. Without toxic labels every score is 0. Null labels are
    left out.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(
        F.col("toxic").isNotNull() & (fold(folds=folds) != 0))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    drawn = [known.where(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for side, rows in SAMPLE.items()]
    # A bounded number of keys, so the texts need not move to meet them.
    sample = written(docs.select("doc_id", "text").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id"), "toxicity_sample")
    known_terms = learn_terms(sample)
    if not known_terms:
        return docs.select("doc_id", (fold(folds=folds) == 0).alias("held_out"), F.lit(0.0).alias("score"))
    hits = written(matched_terms(docs, known_terms), "toxicity_terms")
    # Most documents hold no term or the same few, so there are far fewer sets of hits than documents.
    patterns = written(hits.groupBy("hits").agg(F.count("*").alias("texts")).withColumn("name", F.xxhash64("hits")), "toxicity_patterns")
    model = fit_label_model(patterns, np.array(list(known_terms.values())), float(np.clip(prior, 1e-4, 0.5)))
    weights = fit_classifier(patterns, model)
    schema = hits.select("doc_id", F.lit(0.0).alias("score")).schema

    def run(batches):
        for batch in batches:
            logit = summed_hits(batch.column(1), weights[:-1]) + weights[-1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30))))],
                                             ["doc_id", "score"])

    return hits.mapInArrow(run, schema).select("doc_id", (fold(folds=folds) == 0).alias("held_out"), "score")


def toxicity_report(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """Every document's score and whether it counts as toxic (``predicted`` 1)."""
    return toxicity_scores(docs, labels).withColumn("predicted", (F.col("score") >= least).cast("int"))
