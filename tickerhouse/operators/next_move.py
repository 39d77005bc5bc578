"""Whether a stock closes higher on its next trading day: learned from the past, predicted for later days."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLIT = date(2019, 12, 31)
FEATURES = ["today", "yesterday", "week", "mood", "talk"]
PULL = 0.1  # strength of the pull towards the plain share of rises


def with_facts(days: DataFrame) -> DataFrame:
    """``days`` (``trading_day_sentiment``) with what is known at each day's close, and what came next.

    Facts look at the day itself and the five before it. ``rose`` is null for a symbol's
    last day.
    """
    by_day = Window.partitionBy("stock_symbol").orderBy("date")
    change = F.coalesce("change", F.lit(0.0))
    bounded = lambda c, limit: F.greatest(F.lit(-limit), F.least(F.lit(limit), c))
    talk = F.log1p("messages") - F.avg(F.log1p("messages")).over(by_day.rowsBetween(-5, -1))
    return days.withColumns({
        "today": bounded(change, 0.2), "yesterday": bounded(F.coalesce(F.lag(change).over(by_day), F.lit(0.0)), 0.2),
        "week": bounded(F.avg(change).over(by_day.rowsBetween(-4, 0)), 0.2),
        "mood": bounded(F.coalesce("sentiment", F.lit(0.0)) / 100, 5.0), "talk": F.coalesce(talk, F.lit(0.0)),
        "next_date": F.lead("date").over(by_day), "rose": F.lead("close").over(by_day) > F.col("close")})


def predict_next_move(facts: DataFrame, split: date = SPLIT) -> DataFrame:
    """``p_rise``, the probability that the next close is higher, for every row of ``facts`` after ``split``.

    Learns from rows whose next trading day is no later than ``split``, so no prediction
    knows anything from after its own day. With fewer than two outcomes to learn from,
    all rows get the smoothed share of rises.
    """
    known, later = facts.where(F.col("next_date") <= F.lit(split)), facts.where(F.col("date") > F.lit(split))
    seen = known.agg(F.count("*").alias("rows"), F.count_if("rose").alias("rises")).first()
    if seen.rises in (0, seen.rows):
        return later.select("stock_symbol", "date", "rose", F.lit((seen.rises + 1) / (seen.rows + 2)).alias("p_rise"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="facts")
    learner = LogisticRegression(featuresCol="facts", labelCol="label", regParam=PULL, maxIter=30)
    model = learner.fit(vectors.transform(known.withColumn("label", F.col("rose").cast("double"))))
    chance = F.round(vector_to_array("probability")[1], 9)
    return model.transform(vectors.transform(later)).select(
        "stock_symbol", "date", "rose", F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), chance)).alias("p_rise"))
