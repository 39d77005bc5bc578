"""A bullish/bearish tag classifier for message text, trained with Spark ML.

Tokens come from the project tokenizer, are hashed into a sparse term-frequency
vector and weighted by IDF; a logistic regression is fitted by distributed
gradient steps. Training and scoring both run as Spark jobs over partitions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.functions.text import tokens

LABELS = ("bearish", "bullish")


def labelled(records: DataFrame) -> DataFrame:
    """Records tagged Bullish or Bearish (ignoring case) with label 1.0 for Bullish."""
    tag = F.lower(F.col("sentiment"))
    return records.where(tag.isin(*LABELS)).select(
        "message_id", "body", (tag == "bullish").cast("double").alias("label"))


def unlabelled(records: DataFrame) -> DataFrame:
    """Records without a Bullish/Bearish tag, one per message id (null ids excluded)."""
    tag = F.lower(F.col("sentiment"))
    rest = records.where(~F.coalesce(tag.isin(*LABELS), F.lit(False)) & F.col("message_id").isNotNull())
    return rest.groupBy("message_id").agg(F.min("body").alias("body"))


def _features(df: DataFrame) -> DataFrame:
    return df.withColumn("words", tokens(F.coalesce(F.col("body"), F.lit(""))))


def fit(train: DataFrame, num_features: int = 1 << 18, reg: float = 0.01,
        max_iter: int = 50) -> PipelineModel:
    """Fit the tokenizer-hash-IDF-logistic pipeline on labelled records."""
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
    ])
    return pipeline.fit(_features(train))


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Predicted tag and probability of Bullish for each row."""
    scored = model.transform(_features(rows))
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "message_id", F.when(p >= 0.5, F.lit("Bullish")).otherwise(F.lit("Bearish")).alias("predicted"),
        p.alias("p_bullish"))


def holdout_accuracy(records: DataFrame, fraction: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """(accuracy, majority-class rate) on a random held-out share of labelled records."""
    train, test = labelled(records).randomSplit([1 - fraction, fraction], seed)
    scored = fit(train).transform(_features(test))
    hit = ((vector_to_array(F.col("probability"))[1] >= 0.5).cast("double") == F.col("label"))
    stats = scored.agg(F.avg(hit.cast("double")).alias("acc"), F.avg("label").alias("bull")).first()
    majority = max(stats["bull"], 1 - stats["bull"])
    return float(stats["acc"]), float(majority)
