"""Market jobs: cleaning, the operational store, the warehouse and its OLAP questions.

``MarketModel`` wires the whole chain lazily from the raw inputs, so a query only
runs the part of the chain it needs and Catalyst prunes columns and pushes filters
down to the Parquet scans. Jobs with write steps publish tables and return what they
published, read back from storage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerhouse.operators import cleaning, integrity, olap, warehouse
from tickerhouse.session import apply_job_conf, new_run_dir
from tickerhouse.functions import parsing
from tickerhouse.sources import files
from tickerhouse.sources.files import sink_csv, sink_table
from tickerhouse.sources.layers import publish_layer, published_path, published_reader
from tickerhouse.sources.tables import Inputs

log = logging.getLogger(__name__)


@dataclass
class MarketModel:
    """The cleaned inputs, operational tables and warehouse, as lazy DataFrames."""

    spark: SparkSession
    root: str
    clean_from: date = cleaning.CLEAN_FROM
    clean_to: date = cleaning.CLEAN_TO

    @cached_property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.root)

    @cached_property
    def companies(self) -> DataFrame:
        return cleaning.clean_company_listing(self.inputs.listing_rows)

    @cached_property
    def parsed_bars(self) -> DataFrame:
        return cleaning.parse_bars(self.inputs.raw_bars, self.companies, self.clean_from, self.clean_to)

    @cached_property
    def bars(self) -> DataFrame:
        return cleaning.clean_bars_from(self.parsed_bars)

    @cached_property
    def rejects(self) -> DataFrame:
        return cleaning.rejected_lines_from(self.parsed_bars)

    @cached_property
    def revenue(self) -> DataFrame:
        return cleaning.clean_quarterly_revenue(self.inputs.revenue_cells, self.inputs.revenue_manifest)

    @cached_property
    def location(self) -> DataFrame:
        return warehouse.location_dimension(self.companies)

    @cached_property
    def company(self) -> DataFrame:
        return warehouse.company_table(self.companies, self.location)

    @cached_property
    def stock_sale(self) -> DataFrame:
        return warehouse.stock_sale(self.bars)

    @cached_property
    def company_revenue(self) -> DataFrame:
        return warehouse.company_revenue(self.revenue, self.companies)

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.date_dimension(self.bars)

    @cached_property
    def dim_quarter(self) -> DataFrame:
        return warehouse.quarter_dimension(self.company_revenue)

    @cached_property
    def dim_company(self) -> DataFrame:
        return warehouse.company_dimension(self.company)

    @cached_property
    def fact_daily(self) -> DataFrame:
        return warehouse.fact_daily_stock(self.bars, self.company, self.dim_date)

    @cached_property
    def fact_quarterly(self) -> DataFrame:
        return warehouse.fact_quarterly_stock(self.bars, self.company, self.company_revenue,
                                              self.dim_quarter)

    @cached_property
    def daily_volume(self) -> DataFrame:
        return warehouse.daily_place_volume(self.bars, self.companies)

    @cached_property
    def quarterly_revenue(self) -> DataFrame:
        return warehouse.quarterly_company_revenue(
            warehouse.quarterly_facts(self.bars, self.company_revenue))

    @cached_property
    def agg_volume(self) -> DataFrame:
        return warehouse.agg_stock_volume(self.fact_daily)

    @cached_property
    def agg_revenue(self) -> DataFrame:
        return warehouse.agg_quarterly_revenue(self.fact_quarterly)


class PublishedWarehouse:
    """The OLAP inputs read from a published warehouse layer instead of raw inputs.

    Offers the same summaries as ``MarketModel`` (``daily_volume``,
    ``quarterly_revenue``, ``company``), so every OLAP operator runs on either.
    Facts are partitioned by year, so year filters prune whole folders.
    """

    def __init__(self, spark: SparkSession, layer_dir: str):
        self.table = published_reader(spark, layer_dir)

    @cached_property
    def daily_volume(self) -> DataFrame:
        return warehouse.place_volume(self.table("agg_stock_volume"), self.table("dim_date"),
                                      self.table("dim_location"))

    @cached_property
    def quarterly_revenue(self) -> DataFrame:
        return warehouse.revenue_with_quarters(self.table("agg_quarterly_revenue"), self.table("dim_quarter"))

    @cached_property
    def company(self) -> DataFrame:
        return self.table("dim_company")


def _model(spark: SparkSession, root: str) -> MarketModel:
    apply_job_conf(spark)
    return MarketModel(spark, root)


# ---------------------------------------------------------------- cleaning jobs

def clean_company_listing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the listing: write the clean company table and a quoted CSV; return the table."""
    m = _model(spark, root)
    out = out or new_run_dir(spark, "clean_company_listing")
    sink_table(m.companies, f"{out}/companies")
    table = spark.read.parquet(f"{out}/companies")
    sink_csv(table.select(
        "stock_symbol", F.col("company_name").alias("Company"), F.col("sector").alias("Sector"),
        F.col("industry").alias("Industry"), "city", F.col("state").alias("location")),
        f"{out}/companies_csv", quote_all=True)
    return table


def clean_price_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the price files: write rejects, the bar table by year and a combined CSV.

    Rejects and bars each scan the raw lines (parsing is a projection), which costs
    less than staging every parsed raw line for both.
    """
    m = _model(spark, root)
    out = out or new_run_dir(spark, "clean_price_history")
    sink_table(m.rejects, f"{out}/rejects")
    sink_table(m.bars.withColumn("year", F.year("date")), f"{out}/bars", partition_by=["year"])
    table = spark.read.parquet(f"{out}/bars").drop("year")
    sink_csv(table.select(F.col("date").alias("Date"), F.col("open").alias("Open"),
                          F.col("high").alias("High"), F.col("low").alias("Low"),
                          F.col("close").alias("Close"), F.col("volume").alias("Volume"),
                          F.col("stock_symbol").alias("symbol_code")), f"{out}/prices_csv")
    return table.select("stock_symbol", "date", "open", "high", "low", "close", "volume")


def clean_quarterly_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the revenue sheets: write the clean revenue table, its CSV and the values too large for it."""
    m = _model(spark, root)
    out = out or new_run_dir(spark, "clean_quarterly_revenue")
    sink_table(m.revenue, f"{out}/revenue")
    sink_table(cleaning.rejected_revenue(m.inputs.revenue_cells, m.inputs.revenue_manifest), f"{out}/rejects")
    table = spark.read.parquet(f"{out}/revenue")
    sink_csv(table.select(F.concat(F.lit("Q"), F.col("quarter")).alias("quarter"), "revenue", "year",
                          "company_code"), f"{out}/revenue_csv")
    return table.orderBy("company_code", "year", "quarter")


def parse_quarter_labels(spark: SparkSession, root: str) -> DataFrame:
    """Revenue sheet labels with their quarter and year, null when not a quarter."""
    return cleaning.parse_quarter_labels(Inputs(spark, root).revenue_cells)


def split_headquarters(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listing headquarters split into city and state."""
    return cleaning.split_headquarters(Inputs(spark, root).listing_rows)


def refresh_stale_price_files(spark: SparkSession, root: str, live: bool = False) -> DataFrame:
    """Clean companies whose price file is missing or empty (all of them in live mode)."""
    m = _model(spark, root)
    return cleaning.stale_price_files(m.companies, m.inputs.bar_files, live)


def apply_price_refresh(spark: SparkSession, table_path: str, rejects_path: str,
                        refreshed_raw: DataFrame, companies: DataFrame) -> None:
    """Overwrite the bar partitions of every refreshed symbol with its new clean bars.

    The bar table is partitioned by symbol and written with dynamic partition
    overwrite, so only refreshed symbols' partitions are replaced and rerunning the
    same refresh rewrites the same partitions. Rejected lines are quarantined the
    same way, per symbol; ``read_rejected_lines`` shows those of each symbol's latest
    refresh. Rows are gathered by symbol before a write, a hot symbol in several files. Every refreshed symbol is also logged in the table's
    ``_refreshes`` folder with whether its new file gave any bar: an overwrite with
    no rows cannot replace a partition, so ``read_bar_table`` hides the old bars of
    a symbol whose latest refresh gave none.
    """
    apply_job_conf(spark)
    parsed = cleaning.parse_bars(refreshed_raw, companies)
    sink_table(cleaning.rejected_lines_from(parsed).hint("rebalance", "stock_symbol"), rejects_path,
               partition_by=["stock_symbol"])
    sink_table(cleaning.clean_bars_from(parsed).hint("rebalance", "stock_symbol"), table_path, partition_by=["stock_symbol"])
    refreshed = (refreshed_raw.select(cleaning.symbol_of_file(F.col("file_name")).alias("stock_symbol"))
                 .distinct().join(companies.select("stock_symbol"), "stock_symbol", "left_semi"))
    with_bars = (parsed.where(~F.col("bad")).select("stock_symbol").distinct()
                 .withColumn("has", F.lit(True)))
    with_rejects = parsed.where("bad").select("stock_symbol").distinct().withColumn("rejects", F.lit(True))
    log = refreshed.join(with_bars, "stock_symbol", "left").join(with_rejects, "stock_symbol", "left").select(
        "stock_symbol", F.coalesce("has", F.lit(False)).alias("has_bars"),
        F.coalesce("rejects", F.lit(False)).alias("has_rejects"),
        F.current_timestamp().alias("refreshed_at"))
    sink_table(log, f"{table_path}/_refreshes", mode="append")


def read_bar_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The refreshed bar table, without symbols whose latest refresh gave no bar."""
    bars = spark.read.parquet(table_path)
    try:
        log = spark.read.parquet(f"{table_path}/_refreshes")
    except AnalysisException:
        return bars
    latest = log.groupBy("stock_symbol").agg(F.max_by("has_bars", "refreshed_at").alias("has_bars"))
    return bars.join(latest.where(~F.col("has_bars")).select("stock_symbol"), "stock_symbol", "left_anti")


def read_rejected_lines(spark: SparkSession, table_path: str, rejects_path: str) -> DataFrame:
    """Rejected price lines, without symbols whose latest refresh rejected none."""
    log = spark.read.parquet(f"{table_path}/_refreshes")
    latest = log.groupBy("stock_symbol").agg(F.max_by("has_rejects", "refreshed_at").alias("has_rejects"))
    return spark.read.parquet(rejects_path).join(latest.where("has_rejects"), "stock_symbol", "left_semi")


def refresh_price_history(spark: SparkSession, root: str, refreshed_root: str | None = None) -> DataFrame:
    """Upsert refreshed price files into the clean bar table.

    The table starts as the clean bars of ``root``; the refreshed batch is the raw price
    files under ``refreshed_root`` (by default the same files, which must leave the
    table unchanged). A refreshed symbol whose new file yields no valid bar ends with
    no bars (see ``read_bar_table``).
    """
    m = _model(spark, root)
    out = new_run_dir(spark, "refresh_price_history")
    table_path = f"{out}/bars"
    sink_table(m.bars.hint("rebalance", "stock_symbol"), table_path, partition_by=["stock_symbol"])
    refreshed_raw = Inputs(spark, refreshed_root or root).raw_bars
    apply_price_refresh(spark, table_path, f"{out}/rejects", refreshed_raw, m.companies)
    return read_bar_table(spark, table_path).select(
        "stock_symbol", "date", "open", "high", "low", "close", "volume")


# ---------------------------------------------------------------- operational store

def _odb_checks(read):
    location, company = read("location"), read("company")
    sale, revenue = read("stock_sale"), read("company_revenue")
    return {
        "location_id": integrity.repeated_keys(location, ["location_id"]),
        "location_place": integrity.repeated_keys(location, ["city", "state"]),
        "company_symbol": integrity.repeated_keys(company, ["stock_symbol"]),
        "stock_sale_id": integrity.repeated_keys(sale, ["stock_sale_id"]),
        "company_revenue_id": integrity.repeated_keys(revenue, ["company_revenue_id"]),
        "company_location": integrity.orphans(company, location, "location_id"),
        "sale_company": integrity.orphans(sale, company, "stock_symbol"),
        "revenue_company": integrity.orphans(revenue, company, "stock_symbol"),
    }


def publish_operational_store(m: MarketModel, layer_dir: str) -> str:
    """Write location, company, stock_sale and company_revenue as one checked version."""
    tables = {
        "location": (m.location, None),
        "company": (m.company, None),
        "stock_sale": (m.stock_sale.withColumn("year", F.year("date")), ["year"]),
        "company_revenue": (m.company_revenue, None),
    }
    return publish_layer(m.spark, layer_dir, tables, _odb_checks)


def load_operational_store(spark: SparkSession, root: str) -> DataFrame:
    """Load the operational store and return its company revenue rows (without ids)."""
    m = _model(spark, root)
    layer = f"{new_run_dir(spark, 'operational_store')}"
    publish_operational_store(m, layer)
    published = published_path(spark, layer)
    for name in ("location", "company", "stock_sale", "company_revenue"):
        log.info("operational table %s: %d rows", name, spark.read.parquet(f"{published}/{name}").count())
    return spark.read.parquet(f"{published}/company_revenue").select(
        "stock_symbol", "quarter", "year", "revenue")


def operational_inputs_from_files(spark: SparkSession, companies_csv: str, prices_csv: str,
                                  revenue_csv: str) -> MarketModel:
    """A market model whose clean inputs come from the CSV hand-off files of the cleaning jobs.

    This is the load path for teams that exchange cleaned files rather than tables:
    the company file restores empty states, the price file is typed on read and the
    revenue file's ``Q3`` labels become quarter numbers. Revenue of unlisted symbols
    is dropped by the operational store as usual.
    """
    model = MarketModel(spark, "")
    companies = files.scan_companies(spark, companies_csv)
    model.__dict__["companies"] = companies.select(
        "stock_symbol", F.col("Company").alias("company_name"), F.col("Sector").alias("sector"),
        F.col("Industry").alias("industry"), "city", F.col("location").alias("state"),
        F.monotonically_increasing_id().alias("position"))
    prices = files.scan_prices(spark, prices_csv)
    model.__dict__["bars"] = prices.select(
        F.col("symbol_code").alias("stock_symbol"), F.col("Date").alias("date"),
        F.col("Open").alias("open"), F.col("High").alias("high"), F.col("Low").alias("low"),
        F.col("Close").alias("close"), F.col("Volume").alias("volume"))
    revenue = files.scan_revenue(spark, revenue_csv)
    model.__dict__["revenue"] = revenue.select(
        parsing.quarter_number(F.col("quarter")).alias("quarter"), "revenue", "year", "company_code")
    return model


# ---------------------------------------------------------------- warehouse

def _dw_checks(read):
    fact_d, fact_q = read("fact_daily_stock"), read("fact_quarterly_stock")
    return {
        "dim_date_id": integrity.repeated_keys(read("dim_date"), ["date_id"]),
        "dim_quarter_id": integrity.repeated_keys(read("dim_quarter"), ["quarter_id"]),
        "daily_date": integrity.orphans(fact_d, read("dim_date"), "date_id"),
        "daily_location": integrity.orphans(fact_d, read("dim_location"), "location_id"),
        "daily_company": integrity.orphans(fact_d, read("dim_company"), "stock_symbol"),
        "quarterly_quarter": integrity.orphans(fact_q, read("dim_quarter"), "quarter_id"),
        "quarterly_company": integrity.orphans(fact_q, read("dim_company"), "stock_symbol"),
    }


def report_repeated_quarters(spark: SparkSession, revenue: DataFrame) -> DataFrame:
    """Write every company quarter with several revenue rows to a table and log their number; return the table."""
    repeated = warehouse.repeated_revenue_quarters(revenue)
    path = f"{new_run_dir(spark, 'repeated_revenue_quarters')}/quarters"
    sink_table(repeated, path)
    written = spark.read.schema(repeated.schema).parquet(path)
    if count := written.count():
        log.warning("%s repeated revenue quarters split quarterly facts; listed in %s", count, path)
    return written


def publish_warehouse(spark: SparkSession, odb_dir: str, layer_dir: str) -> str:
    """Build the star schema from a published operational store and publish it checked.

    Dimensions are written first; the facts read the written dimensions, and the two
    summaries read the written facts, all inside one layer version.
    """
    odb = published_path(spark, odb_dir)
    location = spark.read.parquet(f"{odb}/location")
    company = spark.read.parquet(f"{odb}/company")
    sale = spark.read.parquet(f"{odb}/stock_sale").drop("year")
    revenue = spark.read.parquet(f"{odb}/company_revenue")
    report_repeated_quarters(spark, revenue)
    dims = {
        "dim_date": (warehouse.date_dimension(sale), None),
        "dim_quarter": (warehouse.quarter_dimension(revenue), None),
        "dim_location": (location.select("location_id", "city", "state"), None),
        "dim_company": (warehouse.company_dimension(company), None),
        # The revenue rows that the facts are made of, by which an update knows what is new.
        "loaded_revenue": (revenue.select(*warehouse.REVENUE_ROW), None),
    }
    facts = {
        "fact_daily_stock": (
            lambda read: warehouse.fact_daily_stock(sale, company, read("dim_date")), ["year"]),
        "fact_quarterly_stock": (
            lambda read: warehouse.fact_quarterly_stock(sale, company, revenue, read("dim_quarter")),
            ["year"]),
    }
    summaries = {
        "agg_stock_volume": (
            lambda read: warehouse.agg_stock_volume(read("fact_daily_stock")), ["year"]),
        "agg_quarterly_revenue": (
            lambda read: warehouse.agg_quarterly_revenue(read("fact_quarterly_stock")), ["year"]),
    }
    tables = [dims, facts, summaries]
    return publish_layer(spark, layer_dir, tables, _dw_checks)


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Load the operational store, build and publish the warehouse; return volume per day and place."""
    m = _model(spark, root)
    run = new_run_dir(spark, "warehouse")
    publish_operational_store(m, f"{run}/odb")
    publish_warehouse(spark, f"{run}/odb", f"{run}/dw")
    dw = published_path(spark, f"{run}/dw")
    agg = spark.read.parquet(f"{dw}/agg_stock_volume")
    dim_date = spark.read.parquet(f"{dw}/dim_date")
    return agg.join(dim_date.select("date_id", "date"), "date_id").select(
        "date", "location_id", "volume")


# ---------------------------------------------------------------- warehouse tables as queries

def location_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Headquarters places of clean companies, numbered in listing order."""
    return _model(spark, root).location


def company_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Clean companies with the id of their place."""
    return _model(spark, root).company


def date_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Calendar rows of every traded date."""
    return _model(spark, root).dim_date


def quarter_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Revenue quarters numbered in time order."""
    return _model(spark, root).dim_quarter


def fact_daily_stock(spark: SparkSession, root: str) -> DataFrame:
    """One daily fact per clean bar (the surrogate fact id is left out)."""
    return _model(spark, root).fact_daily.drop("year", "fact_id")


def fact_quarterly_stock(spark: SparkSession, root: str) -> DataFrame:
    """Quarterly facts per company quarter and reported revenue value."""
    m = _model(spark, root)
    report_repeated_quarters(spark, m.company_revenue)
    return m.fact_quarterly.drop("year", "fact_id")


def agg_stock_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume per date id and location."""
    return _model(spark, root).agg_volume.drop("year")


def agg_quarterly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per quarter id and company."""
    return _model(spark, root).agg_revenue.drop("year")


# ---------------------------------------------------------------- OLAP

def volume_by_state(spark: SparkSession, root: str, day: date = date(2017, 1, 3)) -> DataFrame:
    """Total traded volume by headquarters state on one day, largest first."""
    m = _model(spark, root)
    return olap.volume_by_state(m.daily_volume, day)


def revenue_by_sector(spark: SparkSession, root: str, year: int = 2017, quarter: int = 3) -> DataFrame:
    """Revenue by sector in one calendar quarter, largest first."""
    m = _model(spark, root)
    return olap.revenue_by_sector(m.quarterly_revenue, m.company, year, quarter)


def volume_by_geo_period(spark: SparkSession, root: str) -> DataFrame:
    """Volume by state or city and by day, week, month, quarter or year."""
    m = _model(spark, root)
    return olap.volume_by_geo_period(m.daily_volume)


def revenue_by_class_period(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by sector or industry and by quarter or year."""
    m = _model(spark, root)
    return olap.revenue_by_class_period(m.quarterly_revenue, m.company)


def top_states_by_volume(spark: SparkSession, root: str, lo: date | None = cleaning.CLEAN_FROM,
                         hi: date | None = cleaning.CLEAN_TO, k: int = 5) -> DataFrame:
    """The k states with the most volume over a date range."""
    m = _model(spark, root)
    return olap.top_states_by_volume(m.daily_volume, lo, hi, k)


def monthly_volume_leader(spark: SparkSession, root: str) -> DataFrame:
    """The leading state of every month by traded volume."""
    m = _model(spark, root)
    return olap.monthly_volume_leader(m.daily_volume)


def sector_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue per sector with the change from the year before."""
    m = _model(spark, root)
    return olap.sector_revenue_trend(m.company_revenue, m.company)


def approx_volume_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of daily volume per state."""
    m = _model(spark, root)
    return olap.approx_volume_quantiles(m.bars, m.companies)


def quarterly_candles(spark: SparkSession, root: str) -> DataFrame:
    """Open, high, low, close and volume of every company quarter from clean bars."""
    return olap.quarterly_candles(_model(spark, root).bars)
