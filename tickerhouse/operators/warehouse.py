"""The operational layer and the star-schema warehouse built from clean inputs.

Dimension ids are numbered after the data has been reduced to its distinct keys
(places, traded days, revenue quarters), so the one ordered numbering step only ever
sees a dimension-sized set, never fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerhouse.functions.calendar import date_parts

PRICE_COLS = ["open", "close", "high", "low"]
REVENUE_ROW = ["stock_symbol", "quarter", "year", "revenue"]


def number_rows(keys: DataFrame, order: list, name: str, after: int = 0) -> DataFrame:
    """Number the rows of a dimension-sized set 1, 2, ... in the given order, or on from ``after``."""
    return keys.withColumn(name, (F.row_number().over(Window.orderBy(*order)) + after).cast("int"))


def location_dimension(companies: DataFrame) -> DataFrame:
    """Distinct (city, state) places of clean companies, numbered by first listing position."""
    places = companies.groupBy("city", "state").agg(F.min("position").alias("first_position"))
    return number_rows(places, ["first_position"], "location_id").select("location_id", "city", "state")


def company_table(companies: DataFrame, location: DataFrame) -> DataFrame:
    """Clean companies with the id of their headquarters place."""
    return companies.join(location, ["city", "state"]).select(
        "stock_symbol", "company_name", "location_id", "sector", "industry")


def company_dimension(company: DataFrame) -> DataFrame:
    """The warehouse company dimension: the company table without its location."""
    return company.select("stock_symbol", "company_name", "sector", "industry")


def stock_sale(clean_bars: DataFrame) -> DataFrame:
    """Operational bar rows with a unique (not dense) id."""
    return clean_bars.select(
        F.monotonically_increasing_id().alias("stock_sale_id"),
        "stock_symbol", "date", "open", "close", "high", "low", "volume")


def company_revenue(clean_revenue: DataFrame, companies: DataFrame) -> DataFrame:
    """Clean revenue of clean companies; revenue of unlisted symbols is dropped."""
    known = clean_revenue.join(
        companies.select(F.col("stock_symbol").alias("company_code")), "company_code", "left_semi")
    return known.select(
        F.monotonically_increasing_id().alias("company_revenue_id"),
        F.col("company_code").alias("stock_symbol"), "quarter", "year", "revenue")


def date_dimension(bars: DataFrame) -> DataFrame:
    """One row per traded date, numbered in date order, with Sunday-based weeks."""
    days = bars.select("date").distinct()
    return number_rows(days, ["date"], "date_id").select(
        "date_id", "date", *date_parts(F.col("date")))


def quarter_dimension(revenue: DataFrame) -> DataFrame:
    """Distinct (quarter, year) of operational revenue, numbered in time order."""
    quarters = revenue.select("quarter", "year").distinct()
    return number_rows(quarters, ["year", "quarter"], "quarter_id").select("quarter_id", "quarter", "year")


def _require(key: F.Column, what: str) -> F.Column:
    return F.when(key.isNull(), F.raise_error(F.lit(f"no {what} id for a fact row"))).otherwise(key)


def fact_daily_stock(sales: DataFrame, company: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One fact per bar with its date and location keys; fails if a date has no id."""
    facts = (sales.join(company.select("stock_symbol", "location_id"), "stock_symbol")
             .join(dim_date.select("date", "date_id"), "date", "left"))
    return facts.select(
        F.monotonically_increasing_id().alias("fact_id"),
        _require(F.col("date_id"), "date").alias("date_id"),
        "stock_symbol", "location_id",
        *[F.col(c).cast("decimal(15,6)").alias(c) for c in PRICE_COLS],
        "volume",
        F.lit(None).cast("string").alias("sentiment"),
        F.year("date").cast("smallint").alias("year"),
    )


def quarterly_bar_sums(sales: DataFrame) -> DataFrame:
    """Per (symbol, year, calendar quarter): sums of the daily prices and volume."""
    return (sales.groupBy("stock_symbol",
                          F.year("date").cast("smallint").alias("year"),
                          F.quarter("date").cast("tinyint").alias("quarter"))
            .agg(*[F.sum(c).alias(c) for c in PRICE_COLS], F.sum("volume").alias("volume")))


def quarterly_facts(sales: DataFrame, revenue: DataFrame, company: DataFrame | None = None) -> DataFrame:
    """Quarterly facts keyed by (quarter, year, symbol, revenue), plus location when given.

    Every bar is paired with every revenue row of its symbol and calendar quarter, so
    different revenues for a quarter give separate rows and two identical revenue rows
    double every sum. Bars are summed per symbol and quarter first; pairing each sum
    with every revenue row and summing again gives the same totals, while the join
    sees one row per symbol-quarter instead of one per bar. A company has one
    location, so adding it does not change the groups.
    """
    sums = quarterly_bar_sums(sales)
    paired = sums.join(revenue.select("stock_symbol", "year", "quarter", "revenue"),
                       ["stock_symbol", "year", "quarter"])
    keys = ["quarter", "year", "stock_symbol", "revenue"]
    if company is not None:
        paired = paired.join(company.select("stock_symbol", "location_id"), "stock_symbol")
        keys = ["quarter", "year", "stock_symbol", "location_id", "revenue"]
    grouped = paired.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in PRICE_COLS],
                                        F.sum("volume").alias("volume"))
    return grouped.select(
        *keys, *[F.col(c).cast("decimal(15,6)").alias(c) for c in PRICE_COLS],
        F.col("volume").cast("bigint").alias("volume"))


def fact_quarterly_stock(sales: DataFrame, company: DataFrame, revenue: DataFrame,
                         dim_quarter: DataFrame) -> DataFrame:
    """Quarterly facts with their quarter key; fails if a quarter has no id."""
    keyed = quarterly_facts(sales, revenue, company).join(dim_quarter, ["quarter", "year"], "left")
    return keyed.select(
        F.monotonically_increasing_id().alias("fact_id"),
        _require(F.col("quarter_id"), "quarter").alias("quarter_id"),
        "stock_symbol", "location_id", "revenue", *PRICE_COLS, "volume", "year")


def daily_place_volume(sales: DataFrame, companies: DataFrame) -> DataFrame:
    """Volume per (date, city, state): the daily volume summary by its natural keys.

    A location id stands for exactly one (city, state), so this holds the same
    totals as the id-keyed summary without numbering places first. Filters on the
    date push down through the aggregate to the bar scan.
    """
    return (sales.join(companies.select("stock_symbol", "city", "state"), "stock_symbol")
            .groupBy("date", "city", "state").agg(F.sum("volume").cast("bigint").alias("volume")))


def place_volume(agg_volume: DataFrame, dim_date: DataFrame, dim_location: DataFrame) -> DataFrame:
    """A published id-keyed volume summary re-keyed by (date, city, state).

    The join also matches the year partition column, so a date filter on the
    dimension prunes the summary's year folders at run time (dynamic partition pruning).
    """
    days = dim_date.select("date_id", "date", F.col("year").cast("int").alias("year"))
    return (agg_volume.join(days, ["date_id", "year"])
            .join(dim_location, "location_id").select("date", "city", "state", "volume"))


def quarterly_company_revenue(facts: DataFrame) -> DataFrame:
    """Revenue per (year, quarter, company) over quarterly facts: the revenue summary by natural key."""
    return (facts.groupBy("year", "quarter", "stock_symbol")
            .agg(F.sum("revenue").cast("decimal(16,2)").alias("revenue")))


def revenue_with_quarters(agg_revenue: DataFrame, dim_quarter: DataFrame) -> DataFrame:
    """A published quarter-keyed revenue summary re-keyed by (year, quarter)."""
    quarters = dim_quarter.select("quarter_id", "quarter", F.col("year").cast("int").alias("year"))
    return agg_revenue.join(quarters, ["quarter_id", "year"]).select(
        F.col("year").cast("smallint").alias("year"), "quarter", "stock_symbol", "revenue")


def repeated_revenue_quarters(revenue: DataFrame) -> DataFrame:
    """(symbol, year, quarter) keys with more than one revenue row, to warn about."""
    return (revenue.groupBy("stock_symbol", "year", "quarter").count()
            .where(F.col("count") > 1).withColumnRenamed("count", "rows"))


def agg_stock_volume(fact_daily: DataFrame) -> DataFrame:
    """Summary of daily volume per (date, location), carrying the facts' year partition key.

    A date id belongs to exactly one year, so keeping ``year`` does not change the
    groups; it lets the stored summary be partitioned like the facts.
    """
    return (fact_daily.groupBy("date_id", "location_id", "year")
            .agg(F.sum("volume").cast("bigint").alias("volume")))


def agg_quarterly_revenue(fact_quarterly: DataFrame) -> DataFrame:
    """Summary of revenue per (quarter, company) over the quarterly facts, with their year."""
    return (fact_quarterly.groupBy("quarter_id", "stock_symbol", "year")
            .agg(F.sum("revenue").cast("decimal(16,2)").alias("revenue")))
