"""Lexicon scoring of message text: tokens, word scores, polarity and emotion labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.functions.calendar import parse_day
from tickerhouse.functions.text import tokens
from tickerhouse.operators.messages import messages_per_day

EMOTION_LABELS = ["anger", "anticipation", "disgust", "fear", "joy", "negative", "positive",
                  "sadness", "surprise", "trust"]


def message_tokens(distinct: DataFrame) -> DataFrame:
    """One row per token occurrence of each distinct dated message."""
    dated = distinct.select(parse_day("created_at").alias("date"),
                            F.col("stock_code").alias("company_code"), "body")
    return (dated.where(F.col("date").isNotNull())
            .select("date", "company_code", F.explode(tokens("body")).alias("token")))


def token_counts(distinct: DataFrame) -> DataFrame:
    """Per distinct token: all occurrences and the number of distinct messages containing it.

    Each message is tokenized once and emits (token, 1, 0) per occurrence and
    (token, 0, 1) per distinct token; the aggregation is keyed by token only, so the
    shuffle carries partial counts, never message text.
    """
    toks = distinct.select(tokens("body").alias("t"))
    cells = F.concat(F.transform("t", lambda x: F.struct(x.alias("token"), F.lit(1).alias("occ"),
                                                         F.lit(0).alias("msg"))),
                     F.transform(F.array_distinct("t"), lambda x: F.struct(
                         x.alias("token"), F.lit(0).alias("occ"), F.lit(1).alias("msg"))))
    return (toks.select(F.inline(cells)).groupBy("token")
            .agg(F.sum("occ").cast("bigint").alias("occurrences"),
                 F.sum("msg").cast("bigint").alias("messages")))


def lexicon_score(distinct: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Per (date, symbol) with a lexicon token: the score sum and the number of matches."""
    scored = message_tokens(distinct).join(
        word_scores.select(F.col("word").alias("token"), "score"), "token")
    return (scored.groupBy("date", "company_code")
            .agg(F.sum("score").cast("bigint").alias("score_sum"),
                 F.count(F.lit(1)).alias("matches")))


def score_daily_sentiment(distinct: DataFrame, word_scores: DataFrame) -> DataFrame:
    """Lexicon score per (date, symbol) normalised per 100 distinct messages of that day."""
    sums = lexicon_score(distinct, word_scores)
    counts = messages_per_day(distinct)
    joined = sums.join(counts, ["date", "company_code"])
    return joined.select(
        "date", "company_code", "score_sum", "messages",
        (F.col("score_sum").cast("double") / F.col("messages").cast("double") * 100.0)
        .alias("afinn_sentiment"))


def polarity_score(distinct: DataFrame, word_labels: DataFrame) -> DataFrame:
    """Positive minus negative words per (year, quarter, symbol), per 100 distinct messages."""
    lex = word_labels.where(F.col("lexicon") == "polarity").select(
        F.col("word").alias("token"), "label").distinct()
    matched = message_tokens(distinct).join(lex, "token").select(
        F.year("date").cast("smallint").alias("year"), F.quarter("date").cast("tinyint").alias("quarter"),
        "company_code", "label")
    counts = matched.groupBy("year", "quarter", "company_code").agg(
        F.count_if(F.col("label") == "positive").alias("positive"),
        F.count_if(F.col("label") == "negative").alias("negative"))
    per_quarter = (messages_per_day(distinct)
                   .groupBy(F.year("date").cast("smallint").alias("year"),
                            F.quarter("date").cast("tinyint").alias("quarter"), "company_code")
                   .agg(F.sum("messages").cast("bigint").alias("messages")))
    joined = counts.join(per_quarter, ["year", "quarter", "company_code"])
    return joined.select(
        "year", "quarter", "company_code", "positive", "negative", "messages",
        ((F.col("positive") - F.col("negative")).cast("double") / F.col("messages") * 100.0)
        .alias("polarity"))


def daily_label_counts(distinct: DataFrame, word_labels: DataFrame, lexicon: str,
                       labels: list[str]) -> DataFrame:
    """Per (date, symbol) with a match: one count per label (a word counts for each label)."""
    lex = word_labels.where(F.col("lexicon") == lexicon).select(
        F.col("word").alias("token"), "label").distinct()
    matched = message_tokens(distinct).join(lex, "token")
    return matched.groupBy("date", "company_code").agg(
        *[F.count_if(F.col("label") == lab).alias(lab) for lab in labels])


def emotion_scores(distinct: DataFrame, word_labels: DataFrame) -> DataFrame:
    """Per (date, symbol): emotion category counts and the net score per 100 messages."""
    counts = daily_label_counts(distinct, word_labels, "emotion", EMOTION_LABELS)
    joined = counts.join(messages_per_day(distinct), ["date", "company_code"])
    net = (F.col("positive") - F.col("negative")).cast("double") / F.col("messages") * 100.0
    return joined.select("date", "company_code", *EMOTION_LABELS, net.alias("net"))


def compare_lexicons(distinct: DataFrame, word_scores: DataFrame, word_labels: DataFrame) -> DataFrame:
    """Word-score, polarity and emotion sentiment side by side, in long form.

    Messages are tokenized once and matched against one combined lexicon
    (scores, polarity labels, emotion labels), then all three measures come out of
    one aggregation per (date, symbol). Only keys scored by all three are kept.
    """
    lexicon = word_scores.select(F.col("word").alias("token"), F.lit("afinn").alias("lexicon"),
                                 F.lit(None).cast("string").alias("label"), "score").unionByName(
        word_labels.where(F.col("lexicon").isin("polarity", "emotion")).select(
            F.col("word").alias("token"), "lexicon", "label", F.lit(None).cast("int").alias("score"))
        .distinct())
    matched = message_tokens(distinct).join(lexicon, "token")
    lex, lab = F.col("lexicon"), F.col("label")
    sums = matched.groupBy("date", "company_code").agg(
        F.count_if(lex == "afinn").alias("afinn_matches"),
        F.sum(F.when(lex == "afinn", F.col("score"))).alias("score_sum"),
        F.count_if(lex == "polarity").alias("polarity_matches"),
        F.count_if((lex == "polarity") & (lab == "positive")).alias("pol_pos"),
        F.count_if((lex == "polarity") & (lab == "negative")).alias("pol_neg"),
        F.count_if(lex == "emotion").alias("emotion_matches"),
        F.count_if((lex == "emotion") & (lab == "positive")).alias("emo_pos"),
        F.count_if((lex == "emotion") & (lab == "negative")).alias("emo_neg"))
    scored = sums.where((F.col("afinn_matches") > 0) & (F.col("polarity_matches") > 0)
                        & (F.col("emotion_matches") > 0))
    per100 = lambda c: c.cast("double") / F.col("messages").cast("double") * 100.0
    wide = scored.join(messages_per_day(distinct), ["date", "company_code"]).select(
        "date", "company_code",
        per100(F.col("score_sum")).alias("afinn"),
        per100(F.col("pol_pos") - F.col("pol_neg")).alias("polarity"),
        per100(F.col("emo_pos") - F.col("emo_neg")).alias("emotion"))
    return wide.unpivot(["date", "company_code"], ["afinn", "polarity", "emotion"], "variable", "value")


def tag_sentiment_agreement(daily_sentiment: DataFrame, tag_mix: DataFrame) -> DataFrame:
    """Per symbol and month: how often the lexicon's daily sign matches the investors' tags.

    A day is compared when its lexicon score and its bullish-minus-bearish tag count
    are both non-zero; it agrees when their signs are equal. Both inputs are
    per-(day, symbol) summaries, so the join never sees individual messages.
    """
    tags = tag_mix.select("date", F.col("stock_symbol").alias("company_code"),
                          F.signum(F.col("bullish") - F.col("bearish")).alias("tag_sign"))
    scores = daily_sentiment.select("date", "company_code", F.signum("afinn_sentiment").alias("lexicon_sign"))
    both = scores.join(tags, ["date", "company_code"]).where(
        (F.col("tag_sign") != 0) & (F.col("lexicon_sign") != 0))
    return (both.groupBy(F.col("company_code").alias("stock_symbol"),
                         F.year("date").cast("smallint").alias("year"),
                         F.month("date").cast("tinyint").alias("month"))
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count_if(F.col("tag_sign") == F.col("lexicon_sign")).alias("agreeing_days"))
            .withColumn("agreement", F.col("agreeing_days") / F.col("days")))


def learn_word_scores(records: DataFrame, word_scores: DataFrame) -> DataFrame:
    """A word lexicon from investors' own tags: positive scores for words of bullish messages.

    Counts the distinct tagged messages that hold a token and compares both tags' shares by
    smoothed log odds, so rare words stay close to 0. ``general_score`` is the word's
    score in ``word_scores``.
    """
    tag = F.lower("sentiment")
    tagged = records.where(tag.isin("bullish", "bearish")).select(
        "body", "created_at", "stock_code", (tag == "bullish").alias("up")).distinct()
    # '' is no token: it stands in every message, so its counts are those of all messages.
    held = tagged.select("up", F.explode(F.array_union(F.array(F.lit("")), F.coalesce(tokens("body"), F.array()))).alias("token"))
    counts = held.groupBy("token").agg(F.count_if("up").alias("bullish"), F.count_if(~F.col("up")).alias("bearish"))
    everything = counts.where("token = ''")
    share = lambda held_by, of_all: (F.col(held_by) + 1) / (everything.select(of_all).scalar() + 2)
    scored = counts.where("token <> ''").withColumn("score", F.ln(share("bullish", "bullish") / share("bearish", "bearish")))
    general = word_scores.select(F.col("word").alias("token"), F.col("score").alias("general_score"))
    return scored.join(general, "token", "left").select("token", "bullish", "bearish", "score", "general_score")
