"""Quality scores from document statistics.

Statistics of a whole text (character classes, word lengths, repetition) are mapped to
random Fourier features, whose inner products approximate a Gaussian kernel. Ridge
regression on them is fitted from normal equations that every partition sums up, and
isotonic regression turns its output into the share of good documents.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.llm.common import fold, map_batches, written
from tickerhouse.llm.learning import column_matrix, isotonic, summed

FEATURES = 384  # random Fourier features
KERNEL_WIDTH = 4.0  # in standard deviations of a statistic
STATISTICS = 25  # of a text
RIDGE = 1e-4  # per labelled row
BINS = 400  # of ridge scores, for the calibration

# Byte classes: lower case, upper case, digits, spaces, line feeds, sentence marks,
# brackets and quotes, symbols, bytes of non-ASCII characters.
CLASSES = np.full(256, 7, np.uint8)
for number, members in enumerate([b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t",
                                  b"\r\n", b".,;:?", b"()[]\"'`-", b"", bytes(range(128, 256))]):
    CLASSES[list(members)] = number


def statistics(text: str | None) -> list[float]:
    """Statistics of one text; an empty text has zeros."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * STATISTICS
    shares = np.bincount(CLASSES[np.frombuffer(data, np.uint8)], minlength=9) / len(data)
    lengths = np.fromiter(map(len, words), np.float64, len(words))
    counts = Counter(words)
    pairs = len(set(zip(words, words[1:])))
    lines = data.split(b"\n")
    ends = Counter(word[-1] for word in words)
    marked = sum(n for byte, n in ends.items() if CLASSES[byte] == 7)
    loud = sum(word.isupper() and len(word) > 1 for word in words)
    dull = sum(1 for a, b in zip(words, words[1:]) if a == b)
    n = len(words)
    return [*shares.tolist(), np.sqrt(shares[7]), np.sqrt(shares[1]), np.log1p(n), lengths.mean(), lengths.std(),
            np.log(lengths.max()), len(counts) / n, np.log(len(counts)) / np.log(n + 1), max(counts.values()) / n,
            pairs / max(1, n - 1), np.log1p(pairs) / np.log(n + 1), len(set(lines)) / len(lines),
            np.log1p(n / len(lines)), marked / n, loud / n, dull / n]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x`` (array of statistics) of every row."""
    schema = docs.select("doc_id", F.array(F.lit(0.0)).alias("x")).schema
    return map_batches(docs, ["doc_id", "text"], schema, lambda: lambda ids, texts: {
        "doc_id": ids, "x": [statistics(text) for text in texts]})


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    ridge_scores: np.ndarray
    shares: np.ndarray

    def lift(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, with a constant."""
        angles = (x - self.mean) / self.scale @ self.directions + self.offsets
        return np.c_[np.sqrt(2 / len(self.offsets)) * np.cos(angles), np.ones(len(x))]

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.lift(x) @ self.weights, self.ridge_scores, self.shares)


def fit_quality(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on all rows of ``labelled`` (``x``, ``good`` 0/1). Without rows every score is 0.5.

    Both labels weigh the same in the regression, so that a rare one shapes it too; the
    calibration counts every row once.
    """
    def moments(batch: pa.RecordBatch) -> np.ndarray:
        x, y = column_matrix(batch.column(0)), batch.column(1).to_numpy()
        return np.r_[len(x), y.sum(), x.sum(axis=0), (x ** 2).sum(axis=0)]

    labelled = labelled.select("x", F.col("good").cast("double"))
    sums = summed(labelled, moments)
    if sums is None:
        return QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros((STATISTICS, 1)), np.zeros(1), np.zeros(2),
                            np.zeros(1), np.full(1, 0.5))
    rows, good = sums[:2]
    mean, square = sums[2:].reshape(2, -1) / rows
    scale = np.sqrt(np.maximum(square - mean ** 2, 1e-12))
    scale[scale < 1e-5] = 1.0
    random = np.random.default_rng(seed)
    model = QualityModel(mean, scale, random.normal(size=(len(mean), FEATURES)) / KERNEL_WIDTH,
                         random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))
    worth = np.array([rows / max(1.0, rows - good), rows / max(1.0, good)]) / 2

    def equations(batch: pa.RecordBatch) -> np.ndarray:
        z, y = model.lift(column_matrix(batch.column(0))), batch.column(1).to_numpy()
        weighted = z * worth[y.astype(int)][:, None]
        return np.r_[(weighted.T @ z).ravel(), weighted.T @ y]

    sums = summed(labelled, equations)
    size = FEATURES + 1
    model.weights = np.linalg.solve(sums[:size * size].reshape(size, size) + RIDGE * rows * np.eye(size), sums[size * size:])

    def histogram(batch: pa.RecordBatch) -> np.ndarray:
        raw, y = model.lift(column_matrix(batch.column(0))) @ model.weights, batch.column(1).to_numpy()
        bins = np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
        return np.r_[np.bincount(bins, minlength=BINS), np.bincount(bins, raw, BINS), np.bincount(bins, y, BINS)]

    count, raw, y = summed(labelled, histogram).reshape(3, BINS)
    some = count > 0
    model.ridge_scores, model.shares = isotonic(raw[some] / count[some], count[some], y[some] / count[some])
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Scores every row of ``docs`` by the labels of the folds 1 and up; fold 0 stays unseen.

    Returns ``doc_id``, ``held_out`` and ``score`` (0 to 1, the likelihood that the
    document is good). Only statistics of the text enter a score. Null and empty texts
    get the score of a text without words. Label rows that repeat count repeatedly;
    null labels are left out.
    """
    known = written(document_statistics(docs), "document_statistics")
    training = known.join(labels.select("doc_id", F.col("quality").alias("good")).where("good is not null"), "doc_id")
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(training.where(fold(folds=folds) != 0)))
    schema = known.select("doc_id", F.lit(0.0).alias("score")).schema

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.score(column_matrix(batch.column(1))))],
                                             ["doc_id", "score"])

    scored = known.mapInArrow(run, schema)
    return scored.select("doc_id", (fold(folds=folds) == 0).alias("held_out"), "score")


def good_documents(docs: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``; columns stay as they are."""
    known = document_statistics(docs)
    training = known.join(labels.select("doc_id", F.col("quality").alias("good")).where("good is not null"), "doc_id")
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(written(training, "quality_training")))

    def run(batches):
        for batch in batches:
            x = np.array([statistics(text) for text in batch.column("text").to_pylist()]).reshape(len(batch), -1)
            yield batch.filter(pa.array(model.value.score(x) >= least)) if len(batch) else batch

    return docs.mapInArrow(run, docs.schema)


def quality_report(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Every document's score and whether it passes as good (``predicted`` 1)."""
    return quality_scores(docs, labels).withColumn("predicted", (F.col("score") >= least).cast("int"))
