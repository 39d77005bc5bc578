"""Investor messages: flattening fetched pages, tags, counts, cursors, codecs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerhouse import schemas
from tickerhouse.functions.calendar import parse_day
from tickerhouse.functions.text import clean_text, unbox

STREAM_FIELDS = ["stock_code", "stock_title", "body", "created_at", "sentiment", "message_id"]


def sentiment_tag(message: Column) -> Column:
    """``entities.sentiment.basic`` of a page message, or '' when any level is null."""
    return F.coalesce(message["entities"]["sentiment"]["basic"], F.lit(""))


def flatten_message_pages(pages: DataFrame) -> DataFrame:
    """One row per message of every page, with the page's unboxed symbol and title.

    Empty pages give no rows; a message repeated on two pages gives one row per page.
    """
    exploded = pages.select("file_name", unbox("symbol").alias("stock_symbol"),
                            unbox("title").alias("stock_title"), F.explode("messages").alias("m"))
    return exploded.select(
        "file_name",
        F.col("m.id").alias("message_id"),
        "stock_symbol", "stock_title",
        F.col("m.body").alias("body"),
        F.col("m.created_at").alias("created_at"),
        sentiment_tag(F.col("m")).alias("sentiment"),
    )


def clean_message_text(pages: DataFrame) -> DataFrame:
    """Page message bodies run through the publisher's cleaner."""
    return flatten_message_pages(pages).select("message_id", clean_text("body").alias("cleaned"))


def stream_records(pages: DataFrame) -> DataFrame:
    """Page messages as cleaned stream records, ready to publish."""
    flat = flatten_message_pages(pages)
    return flat.select(
        F.col("stock_symbol").alias("stock_code"), "stock_title",
        clean_text("body").alias("body"), "created_at", "sentiment", "message_id")


def encode_records(records: DataFrame) -> DataFrame:
    """One JSON object per stream record, in a ``value`` column; every key is there, null or not."""
    return records.select(F.to_json(F.struct(*STREAM_FIELDS), {"ignoreNullFields": "false"}).alias("value"))


def decode_records(values: DataFrame) -> DataFrame:
    """Parse JSON stream values back into record columns."""
    parsed = values.select(F.from_json(F.col("value").cast("string"), schemas.STREAM_RECORD).alias("r"))
    return parsed.select(*[F.col(f"r.{c}").alias(c) for c in
                           ["message_id", "stock_code", "stock_title", "body", "created_at", "sentiment"]])


def to_message_table(records: DataFrame) -> DataFrame:
    """Stream records mapped onto the operational message table's columns."""
    return records.select(
        "message_id", F.col("body").alias("tweet_text"), "created_at",
        F.col("sentiment").alias("basic_sentiment"), F.col("stock_code").alias("stock_symbol"),
        "stock_title")


def tag_counts(tag: Column) -> list[Column]:
    """Bearish and bullish (ignoring case) and untagged ('' exactly) counts of a tag column."""
    low = F.lower(tag)
    return [
        F.count_if(low == "bearish").alias("bearish"),
        F.count_if(low == "bullish").alias("bullish"),
        F.count_if(tag == "").alias("unemotional"),
    ]


def sentiment_counts(records: DataFrame, symbol: str = "stock_code", tag: str = "sentiment") -> DataFrame:
    """Per symbol, bearish, bullish and untagged counts over all records (repeats count)."""
    return records.groupBy(F.col(symbol).alias("stock_symbol")).agg(*tag_counts(F.col(tag)))


def daily_tag_mix(records: DataFrame) -> DataFrame:
    """Per symbol and day, tag counts, all records of the day and the bullish share."""
    dated = records.select(parse_day("created_at").alias("date"),
                           F.col("stock_code").alias("stock_symbol"), "sentiment")
    counts = (dated.where(F.col("date").isNotNull()).groupBy("date", "stock_symbol")
              .agg(*tag_counts(F.col("sentiment")), F.count(F.lit(1)).alias("total")))
    share = F.try_divide(F.col("bullish").cast("double"),
                         (F.col("bullish") + F.col("bearish")).cast("double"))
    return counts.withColumn("bullish_share", F.when((F.col("bullish") + F.col("bearish")) > 0, share))


def distinct_messages(records: DataFrame) -> DataFrame:
    """Messages distinct by exact (body, created_at, stock_code)."""
    return records.select("body", "created_at", "stock_code").distinct()


def messages_per_day(distinct: DataFrame) -> DataFrame:
    """Distinct messages per (day, symbol); messages without a valid day are dropped."""
    dated = distinct.select(parse_day("created_at").alias("date"),
                            F.col("stock_code").alias("company_code"))
    return (dated.where(F.col("date").isNotNull()).groupBy("date", "company_code")
            .agg(F.count(F.lit(1)).alias("messages")))


def new_messages(flat: DataFrame, cursors: DataFrame) -> DataFrame:
    """Distinct (symbol, message id) of page messages newer than the symbol's cursor."""
    joined = flat.select("stock_symbol", "message_id").join(
        cursors.select("stock_symbol", "last_message_id"), "stock_symbol", "left")
    fresh = joined.where(F.col("last_message_id").isNull()
                         | (F.col("message_id") > F.col("last_message_id")))
    return fresh.select("stock_symbol", "message_id").distinct()


def advance_cursors(cursors: DataFrame, fresh: DataFrame) -> DataFrame:
    """Cursors moved to the largest new id per symbol; symbols with nothing new keep theirs."""
    newest = fresh.groupBy("stock_symbol").agg(F.max("message_id").alias("new_id"))
    merged = cursors.select("stock_symbol", "last_message_id", "saved_at").join(
        newest, "stock_symbol", "full_outer")
    moved = F.col("new_id").isNotNull()
    return merged.select(
        "stock_symbol",
        F.when(moved, F.col("new_id")).otherwise(F.col("last_message_id")).alias("last_message_id"),
        F.when(moved, F.current_timestamp().cast("timestamp_ntz")).otherwise(F.col("saved_at"))
        .alias("saved_at"))


def archive_entries(pages: DataFrame) -> DataFrame:
    """Non-empty pages keyed by (symbol, id of the last message); the later fetch wins.

    Pages of one id lie in one of as many partitions as the session shuffles into, however
    few bytes they have: what each page costs is its own file.
    """
    partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    nonempty = pages.where(F.size("messages") > 0).select(
        unbox("symbol").alias("stock_symbol"),
        F.element_at("messages", -1)["id"].alias("page_id"),
        F.struct("fetched_at", "file_name", "title", "messages").alias("page"))
    return (nonempty.repartition(partitions, "page_id").groupBy("stock_symbol", "page_id")
            .agg(F.max_by("page", F.col("page.fetched_at")).alias("page"))
            .select("stock_symbol", "page_id",
                    F.size("page.messages").cast("int").alias("message_count"),
                    F.col("page.title").alias("title"), F.col("page.messages").alias("messages"),
                    F.col("page.fetched_at").alias("fetched_at")))


def pending_pages(pages: DataFrame, done: DataFrame) -> DataFrame:
    """Pages whose file has no done marker (exact file name match)."""
    return pages.join(done.select("file_name"), "file_name", "left_anti")


def approx_distinct_bodies(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per symbol, a HyperLogLog++ estimate of the distinct message bodies.

    With rsd 0.01 the estimate is within 2% for 95% of symbols; the sketches merge
    across partitions, so a symbol holding a large share of records is not one task.
    """
    return (records.groupBy(F.col("stock_code").alias("stock_symbol"))
            .agg(F.approx_count_distinct("body", rsd).cast("bigint").alias("distinct_bodies")))
