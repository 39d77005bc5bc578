"""Cleaning of the raw company listing, daily price files and quarterly revenue sheets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerhouse.functions import parsing
from tickerhouse.functions.text import strip_space

CLEAN_FROM = date(2017, 1, 1)
CLEAN_TO = date(2021, 4, 8)

_LISTING_TEXT = ["stock_symbol", "security", "filings", "sector", "industry", "headquarters",
                 "date_added", "cik", "founded"]


def trim_listing(listing_rows: DataFrame) -> DataFrame:
    """Every text cell of the listing without surrounding white space."""
    return listing_rows.select(
        "position", *[strip_space(c).alias(c) for c in _LISTING_TEXT])


def split_headquarters(listing_rows: DataFrame) -> DataFrame:
    """Distinct trimmed headquarters values with their city and state parts."""
    hq = trim_listing(listing_rows).select("headquarters").where(F.col("headquarters").isNotNull())
    return hq.distinct().select(
        "headquarters",
        parsing.split_city(F.col("headquarters")).alias("city"),
        parsing.split_state(F.col("headquarters")).alias("state"),
    )


def clean_company_listing(listing_rows: DataFrame,
                          foreign_states: list[str] | None = None) -> DataFrame:
    """The clean US company list.

    One row per symbol (exact, after trimming) from its smallest position; the
    headquarters splits at the first ", " into city and state; rows whose state is a
    foreign place are dropped (a missing state, '', passes).
    """
    excluded = parsing.FOREIGN_STATES if foreign_states is None else foreign_states
    rows = trim_listing(listing_rows)
    # The smallest struct is the row at the smallest (unique) position. Keeping position
    # inside the one aggregate lets every use of the company list share one shuffle.
    first = rows.groupBy("stock_symbol").agg(
        F.min(F.struct("position", "security", "sector", "industry", "headquarters")).alias("r"))
    hq = F.col("r.headquarters")
    companies = first.select(
        "stock_symbol",
        F.col("r.security").alias("company_name"),
        F.col("r.sector").alias("sector"),
        F.col("r.industry").alias("industry"),
        parsing.split_city(hq).alias("city"),
        parsing.split_state(hq).alias("state"),
        F.col("r.position").alias("position"),
    )
    return companies.where(~F.col("state").isin(excluded))


def symbol_of_file(file_name: F.Column) -> F.Column:
    """Symbol of a ``<SYMBOL>.csv`` price file (dots inside the symbol stay)."""
    return F.regexp_replace(file_name, r"\.csv$", "")


_RAW_BAR_TEXT = ["Date", "Open", "High", "Low", "Close", "Adj_Close", "Volume"]


def parse_bars(raw_bars: DataFrame, companies: DataFrame,
               lo: date = CLEAN_FROM, hi: date = CLEAN_TO) -> DataFrame:
    """Typed price lines of listed companies inside the date range, before rejection.

    Keeps each raw cell as ``raw_<name>`` and adds ``bad`` (true when a price or the
    volume does not parse).
    """
    listed = companies.select("stock_symbol")
    lines = raw_bars.select(
        symbol_of_file(F.col("file_name")).alias("stock_symbol"),
        F.try_to_date(F.col("Date"), "yyyy-MM-dd").alias("date"),
        "file_name", *[F.col(c).alias(f"raw_{c.lower()}") for c in _RAW_BAR_TEXT],
    )
    lines = lines.where(F.col("date").between(F.lit(lo), F.lit(hi)))
    lines = lines.join(listed, "stock_symbol", "left_semi")
    typed = lines.select(
        "*",
        parsing.parse_price(F.col("raw_open")).alias("open"),
        parsing.parse_price(F.col("raw_high")).alias("high"),
        parsing.parse_price(F.col("raw_low")).alias("low"),
        parsing.parse_price(F.col("raw_close")).alias("close"),
        parsing.parse_volume(F.col("raw_volume")).alias("volume"),
    )
    bad = (F.col("open").isNull() | F.col("high").isNull() | F.col("low").isNull()
           | F.col("close").isNull() | F.col("volume").isNull())
    return typed.withColumn("bad", bad)


def clean_bars_from(parsed: DataFrame) -> DataFrame:
    """Bars that parsed, distinct over all seven columns."""
    return (parsed.where(~F.col("bad"))
            .select("stock_symbol", "date", "open", "high", "low", "close", "volume")
            .distinct())


def rejected_lines_from(parsed: DataFrame) -> DataFrame:
    """Lines in range that failed to parse, with their raw text."""
    return parsed.where(F.col("bad")).select(
        "stock_symbol", "file_name", *[F.col(f"raw_{c.lower()}").alias(c) for c in _RAW_BAR_TEXT])


def clean_price_history(raw_bars: DataFrame, companies: DataFrame,
                        lo: date = CLEAN_FROM, hi: date = CLEAN_TO) -> DataFrame:
    """Clean bars: typed, de-duplicated bars of listed companies in the date range."""
    return clean_bars_from(parse_bars(raw_bars, companies, lo, hi))


def parse_quarter_labels(revenue_cells: DataFrame) -> DataFrame:
    """Distinct sheet labels with their cleaned text, quarter and year (null if not a quarter)."""
    labels = revenue_cells.select("label").distinct()
    cleaned = parsing.clean_label(F.col("label"))
    return labels.select(
        "label",
        cleaned.alias("cleaned"),
        parsing.label_quarter(cleaned).alias("quarter"),
        parsing.label_year(cleaned).alias("year"),
    )


def parse_revenue(revenue_cells: DataFrame, manifest: DataFrame) -> DataFrame:
    """Sheet rows of manifest workbooks that hold a quarter and a value, with the value as delivered.

    ``revenue`` is null where the value does not fit the revenue column.
    """
    cells = revenue_cells.join(manifest, "file_name")
    cleaned = parsing.clean_label(F.col("label"))
    return cells.select(
        parsing.label_quarter(cleaned).alias("quarter"),
        parsing.scale_revenue(F.col("value"), F.col("in_millions")).alias("revenue"),
        parsing.label_year(cleaned).alias("year"),
        F.col("stock_symbol").alias("company_code"), "file_name", "row_num", "label", "value",
    ).where(F.col("quarter").isNotNull() & F.col("value").isNotNull())


def clean_quarterly_revenue(revenue_cells: DataFrame, manifest: DataFrame) -> DataFrame:
    """Quarterly revenue in billions from every manifest workbook's sheet rows.

    Footnote labels and null values are dropped; repeated quarters all stay; values that
    do not fit are in ``rejected_revenue``. The rows are unordered; the cleaning job
    sorts what it delivers, so pipelines built on this table carry no global sort.
    """
    return parse_revenue(revenue_cells, manifest).where(F.col("revenue").isNotNull()).select(
        "quarter", "revenue", "year", "company_code")


def rejected_revenue(revenue_cells: DataFrame, manifest: DataFrame) -> DataFrame:
    """Sheet rows whose revenue is too large for the revenue column, as delivered."""
    return parse_revenue(revenue_cells, manifest).where(F.col("revenue").isNull()).select(
        "file_name", "company_code", "year", "quarter", "label", "value")


def stale_price_files(companies: DataFrame, bar_files: DataFrame, live: bool = False) -> DataFrame:
    """Clean companies whose price file is missing or empty; every company in live mode."""
    if live:
        return companies.select("stock_symbol", F.lit("live").alias("reason"))
    wanted = companies.select(
        "stock_symbol", F.concat(F.col("stock_symbol"), F.lit(".csv")).alias("file_name"))
    joined = wanted.join(bar_files.select("file_name", "size_bytes"), "file_name", "left")
    reason = (F.when(F.col("size_bytes").isNull(), F.lit("missing"))
              .when(F.col("size_bytes") == 0, F.lit("empty")))
    return joined.select("stock_symbol", reason.alias("reason")).where(F.col("reason").isNotNull())


def refresh_bars(existing: DataFrame, refreshed_raw: DataFrame, companies: DataFrame,
                 lo: date = CLEAN_FROM, hi: date = CLEAN_TO) -> DataFrame:
    """Replace each refreshed symbol's bars whole with the clean bars of its new file.

    A symbol counts as refreshed when its new file has at least one line; other symbols
    keep their existing bars.
    """
    refreshed_symbols = refreshed_raw.select(
        symbol_of_file(F.col("file_name")).alias("stock_symbol")).distinct()
    kept = existing.join(refreshed_symbols, "stock_symbol", "left_anti")
    fresh = clean_price_history(refreshed_raw, companies, lo, hi)
    return kept.unionByName(fresh)
