"""Sentiment analysis jobs: lexicon scores per day and their relation to prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerhouse.operators import cleaning, messages, next_move, scorecard, sentiment, stats, trading_days
from tickerhouse.plans.market import MarketModel
from tickerhouse.session import apply_job_conf, new_run_dir
from tickerhouse.sources.files import sink_csv, sink_table
from tickerhouse.sources.tables import Inputs


def _distinct(spark: SparkSession, root: str) -> DataFrame:
    return messages.distinct_messages(Inputs(spark, root).message_records)


def tokenize_messages(spark: SparkSession, root: str) -> DataFrame:
    """Token occurrence and message counts over distinct messages."""
    return sentiment.token_counts(_distinct(spark, root))


def lexicon_score(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon score sums and matches per symbol and day."""
    return sentiment.lexicon_score(_distinct(spark, root), Inputs(spark, root).word_scores)


def _daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return sentiment.score_daily_sentiment(_distinct(spark, root), Inputs(spark, root).word_scores)


def score_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Daily lexicon sentiment per symbol; also written as a CSV hand-off file."""
    apply_job_conf(spark)
    out = new_run_dir(spark, "score_daily_sentiment")
    sink_table(_daily_sentiment(spark, root), f"{out}/daily_sentiment")
    table = spark.read.parquet(f"{out}/daily_sentiment")
    sink_csv(table.select("date", "company_code", F.col("afinn_sentiment").alias("afinnSentiment")),
             f"{out}/daily_sentiment_csv")
    return table


def polarity_score(spark: SparkSession, root: str) -> DataFrame:
    """Positive minus negative words per symbol and quarter, per 100 messages."""
    return sentiment.polarity_score(_distinct(spark, root), Inputs(spark, root).word_labels)


def emotion_scores(spark: SparkSession, root: str) -> DataFrame:
    """Emotion category counts and net score per symbol and day."""
    return sentiment.emotion_scores(_distinct(spark, root), Inputs(spark, root).word_labels)


def compare_lexicons(spark: SparkSession, root: str) -> DataFrame:
    """The three lexicon scores side by side in long form."""
    inputs = Inputs(spark, root)
    return sentiment.compare_lexicons(_distinct(spark, root), inputs.word_scores, inputs.word_labels)


def _panel(spark: SparkSession, root: str) -> DataFrame:
    apply_job_conf(spark)
    return stats.sentiment_panel(_daily_sentiment(spark, root), MarketModel(spark, root).bars)


def correlate_sentiment_with_prices(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: correlations of sentiment with close, volume, close change; volume fit."""
    return stats.correlate_sentiment_with_prices(_panel(spark, root))


def pearson_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: correlation of daily sentiment and close."""
    return stats.pearson_correlation(_panel(spark, root))


def linear_fit(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: least-squares line of volume on sentiment."""
    return stats.linear_fit(_panel(spark, root))


def fitted_points(spark: SparkSession, root: str) -> DataFrame:
    """Panel points with fitted volume."""
    return stats.fitted_points(_panel(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol: correlations among prices, volume and sentiment."""
    return stats.correlation_matrix(_panel(spark, root))


def pair_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and pair: correlation and trend line."""
    return stats.pair_statistics(_panel(spark, root))


def close_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day close change per symbol over all clean bars."""
    apply_job_conf(spark)
    bars = MarketModel(spark, root).bars
    return stats.close_change(bars).select("stock_symbol", "date", "close", "volume", "close_change")


def tag_sentiment_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per symbol and month, the share of days where lexicon sentiment and tags agree in sign."""
    records = Inputs(spark, root).message_records
    return sentiment.tag_sentiment_agreement(_daily_sentiment(spark, root), messages.daily_tag_mix(records))


def learn_word_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every word of tagged messages with the score that the tags give it, beside the general lexicon's."""
    inputs = Inputs(spark, root)
    return sentiment.learn_word_scores(inputs.message_records, inputs.word_scores)


def _trading_days(spark: SparkSession, root: str) -> DataFrame:
    apply_job_conf(spark)
    return trading_days.trading_day_sentiment(MarketModel(spark, root).bars, _distinct(spark, root), Inputs(spark, root).word_scores)


def trading_day_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Each message on the first trading day that it can affect, beside that day's price change."""
    return _trading_days(spark, root).drop("volume")


def find_unusual_days(spark: SparkSession, root: str, window: int = 20, factor: float = 3.0) -> DataFrame:
    """Days on which trading or talk about a stock jumps far above its recent level."""
    return trading_days.unusual_days(_trading_days(spark, root), window, factor)


def find_price_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of trading days missing from price histories, to be fetched again."""
    apply_job_conf(spark)
    return trading_days.price_gaps(MarketModel(spark, root).parsed_bars)


def predict_next_move(spark: SparkSession, root: str, split: date = next_move.SPLIT) -> DataFrame:
    """Chance of a higher next close for every trading day after ``split``, learned from the days up to it."""
    path = f"{new_run_dir(spark, 'predict_next_move')}/facts"
    facts = next_move.with_facts(_trading_days(spark, root))
    sink_table(facts, path)  # the learner reads it many times
    return next_move.predict_next_move(spark.read.schema(facts.schema).parquet(path), split)


def company_scorecard(spark: SparkSession, root: str, as_of: date = cleaning.CLEAN_TO) -> DataFrame:
    """Latest price, the year's range, revenue growth and investors' tags of every company."""
    apply_job_conf(spark)
    model = MarketModel(spark, root)
    revenue = cleaning.parse_revenue(model.inputs.revenue_cells, model.inputs.revenue_manifest)
    return scorecard.company_scorecard(model.companies, model.bars, revenue, model.inputs.message_records, as_of)
