"""Every job as a function of ``(spark, source_dir)``.

``source_dir`` holds the landed tables as ``<name>.parquet``. Each job reads
what it needs with declared schemas, uses the library's defaults (benchmark
series 12 as ``CDI``, rates from 2022, bars from 2022-01-03, Brazilian listings
with the ``.SA`` suffix, question year 2022, top 1) and returns a lazy
DataFrame. Jobs that write tables (staging, publishing, quarantine, streams)
return what they read back. Those that publish or stream take a ``place``: a
second run with the same one replaces, or continues, what the first has left
there. Without it they write under a fresh folder in the shared root of
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas, streaming
from tickerlake.plans import dividends as div
from tickerlake.plans import bars, etl, investing, performance, prices, profiles, quality, questions, registry, returns, sectors
from tickerlake.session import fresh_path, materialize
from tickerlake.sinks.publishing import Publication, compare_releases, describe_published, open_published, publish
from tickerlake.sinks.tables import schema_violations as violations_of, write_report
from tickerlake.sources import landed, staging

QUESTION_YEAR = 2022
#: Bars fetched from here on count as news in ``republish_changes``.
REPUBLISH_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
TOP_K = 1


class Sources:
    """Landed tables of one source folder and the frames the jobs share.

    With ``last_year``, bars and rates after that year are not read. Earlier
    ones are, because a year's first return needs the close before it.
    """

    def __init__(self, spark: SparkSession, root: str, last_year: int | None = None):
        self.spark = spark
        self.root = root
        self.last_day = dt.date(last_year, 12, 31) if last_year else None

    def table(self, name: str) -> DataFrame:
        rows = landed.read_landed(self.spark, self.root, name)
        return self._bounded(rows, "Date") if name == "price_history" else rows

    def _bounded(self, rows: DataFrame, date: str) -> DataFrame:
        return rows.where(F.col(date) <= F.lit(self.last_day)) if self.last_day else rows

    @cached_property
    def listings(self) -> DataFrame:
        return landed.scan_listings(self.table("stock_listings"))

    @cached_property
    def first_listings(self) -> DataFrame:
        return registry.dedupe_listings(self.listings)

    @cached_property
    def profiles(self) -> DataFrame:
        return landed.scan_profiles(self.table("company_profiles"), self.listings)

    @cached_property
    def bars(self) -> DataFrame:
        """Bars from the start date of every ticker; joined to listings only after aggregating."""
        return landed.landed_bars(self.table("price_history"))

    @cached_property
    def history(self) -> DataFrame:
        return landed.scan_history(self.table("price_history"), self.listings)

    @cached_property
    def rates(self) -> DataFrame:
        return self._bounded(landed.normalize_rates(self.table("rate_records")), "date")

    @cached_property
    def stacked(self) -> DataFrame:
        return prices.union_prices(self.history, self.rates)

    @cached_property
    def kept(self) -> DataFrame:
        return prices.kept_landed_prices(self.table("price_history"), self.listings, self.rates)

    @cached_property
    def prices(self) -> DataFrame:
        """Internal price table, ``date`` as a DATE, hash-partitioned by ticker."""
        return prices.with_returns(self.kept)

    @cached_property
    def registry(self) -> DataFrame:
        return registry.build_registry(self.listings, self.profiles)

    @cached_property
    def members(self) -> DataFrame:
        """Sector memberships, materialised: several branches of a sector job read them."""
        return materialize(registry.sector_members(self.registry))

    @cached_property
    def period_returns(self) -> DataFrame:
        """One row per ticker and year, materialised once so that the benchmark
        lookups and the asset branches do not each recompute the price table."""
        return materialize(returns.period_returns(self.prices))

    @cached_property
    def monthly_returns(self) -> DataFrame:
        """One row per ticker and month, materialised like the period returns."""
        return materialize(returns.monthly_returns(self.prices))

    @cached_property
    def excess_returns(self) -> DataFrame:
        return returns.excess_returns(self.period_returns)

    @cached_property
    def dividends(self) -> DataFrame:
        return self.table("dividend_events")

    def landed(self) -> etl.Landed:
        """The four ETL sources, each checked against its declared schema before reading."""
        return etl.Landed(
            *[
                landed.read_landed(self.spark, self.root, name, check=True)
                for name in ("rate_records", "stock_listings", "company_profiles", "price_history")
            ]
        )


def _price_view(df: DataFrame, *columns: str) -> DataFrame:
    return prices.format_prices(df).select(*columns)


# Sources and staging.


def scan_listings(spark: SparkSession, root: str) -> DataFrame:
    """Brazilian listings with their exchange ticker (symbol + '.SA'); repeats kept."""
    return Sources(spark, root).listings


def scan_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Parsed location and sector fields of the usable profile payloads of listed tickers."""
    return Sources(spark, root).profiles


def scan_history(spark: SparkSession, root: str) -> DataFrame:
    """Bars of listed tickers from 2022-01-03, lower-case names, NaN as NULL; repeats kept."""
    return Sources(spark, root).history


def scan_rate_series(spark: SparkSession, root: str, series_code: int = landed.BENCHMARK_SERIES) -> DataFrame:
    """One rate series (default 12), all years: day-first dates and the rate in percent."""
    return landed.scan_rate_series(Sources(spark, root).table("rate_records"), series_code)


def normalize_rates(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark rows: series 12 from 2022 as daily fractions under ticker CDI."""
    return Sources(spark, root).rates


def stage_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Stage the scanned listings as headed CSV in a fresh folder and read them back."""
    folder = fresh_path(spark, "staging")
    staging.stage_dataset(Sources(spark, root).listings, folder, etl.LISTINGS_DATASET)
    return staging.read_staged(spark, folder, etl.LISTINGS_DATASET, schemas.LISTINGS)


def extract_and_stage(spark: SparkSession, root: str) -> DataFrame:
    """Stage the four scanned sources as headed CSV; row counts read back per dataset."""
    return etl.extract_and_stage(spark, Sources(spark, root).landed(), fresh_path(spark, "staging"))


# Registry.


def duplicate_listings(spark: SparkSession, root: str) -> DataFrame:
    """Every listing row of a ticker listed more than once, with its copy count."""
    return registry.duplicate_listings(Sources(spark, root).listings)


def dedupe_listings(spark: SparkSession, root: str) -> DataFrame:
    """The first listing (smallest seq) of each ticker, whole."""
    return Sources(spark, root).first_listings


def build_registry(spark: SparkSession, root: str) -> DataFrame:
    """The company registry: first listing of each ticker left-joined to its parsed profiles."""
    return Sources(spark, root).registry


def repeated_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Tickers with two or more parsed profiles and their number of sector values."""
    return registry.repeated_profiles(Sources(spark, root).profiles)


def failed_profile_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Listed tickers without a parsed profile: not fetched, invalid payload or failed fetch."""
    s = Sources(spark, root)
    return quality.failed_profile_tickers(s.listings, s.table("company_profiles"))


def malformed_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the fetches whose payload is present but unusable; rows read back from the quarantine table."""
    bad = quality.malformed_profiles(Sources(spark, root).table("company_profiles"))
    return write_report(bad, fresh_path(spark, "quarantine/profiles"))


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each listed company's profile and the time span in which it held."""
    s = Sources(spark, root)
    return profiles.profile_history(landed.scan_profiles(s.table("company_profiles"), s.listings, "fetched_at", "payload"))


# Price table.


def union_prices(spark: SparkSession, root: str) -> DataFrame:
    """Scanned bars and benchmark rates stacked by column name, tagged with their source."""
    return Sources(spark, root).stacked


def duplicate_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every stacked price row whose (date, ticker) occurs more than once, with its copy count."""
    s = Sources(spark, root)
    return prices.duplicate_landed_prices(s.table("price_history"), s.listings, s.rates)


def dedupe_prices(spark: SparkSession, root: str) -> DataFrame:
    """One row per (date, ticker): bars before rates, then the first arrival."""
    return Sources(spark, root).kept


def build_prices(spark: SparkSession, root: str) -> DataFrame:
    """The published price table with returns, ordered by ticker and date."""
    s = Sources(spark, root)
    return prices.build_landed_prices(s.table("price_history"), s.listings, s.rates)


def weekly_bars(spark: SparkSession, root: str) -> DataFrame:
    """One bar per listed ticker and week from its first-arrived daily bars."""
    s = Sources(spark, root)
    return bars.weekly_bars(s.table("price_history"), s.listings)


def quarantine_bars(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Part sound bars from contradictory or incomplete ones; every rule that a quarantined bar breaks."""
    s = Sources(spark, root)
    return bars.quarantine_bars(spark, s.table("price_history"), s.listings, place or fresh_path(spark, "bars"))


def prev_close(spark: SparkSession, root: str) -> DataFrame:
    """Each daily row with the close of the ticker's previous row."""
    return _price_view(Sources(spark, root).prices, "date", "ticker", "close", "prev_close")


def daily_factor(spark: SparkSession, root: str) -> DataFrame:
    """Each daily row's price ratio to the previous row, or 1 where it is missing."""
    return _price_view(Sources(spark, root).prices, "date", "ticker", "close", "prev_close", "daily_factor")


def daily_variation(spark: SparkSession, root: str) -> DataFrame:
    """Each daily row's fractional change, and the benchmark's daily rate."""
    return _price_view(Sources(spark, root).prices, "date", "ticker", "daily_variation")


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each daily row's ISO date text and its year, month and day."""
    return _price_view(Sources(spark, root).prices, "date", "ticker", "year", "month", "day")


def month_to_date_returns(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date compounded returns in percent per ticker and day."""
    return _price_view(
        Sources(spark, root).prices,
        "date",
        "ticker",
        "year",
        "month",
        "daily_variation",
        "month_accumulated_variation",
    )


def year_to_date_returns(spark: SparkSession, root: str) -> DataFrame:
    """Year-to-date compounded returns in percent per ticker and day."""
    return _price_view(
        Sources(spark, root).prices, "date", "ticker", "year", "daily_variation", "year_accumulated_variation"
    )


def schema_violations(spark: SparkSession, root: str) -> DataFrame:
    """How the built price table departs from the load step's declared schema."""
    return violations_of(build_prices(spark, root), schemas.DECLARED_LOAD_PRICES)


def replace_prices_table(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Publish the price table, replace it with a second release of its rows, and read back the one copy."""
    place = place or fresh_path(spark, "published")
    publish(spark, place, {"prices": Publication(build_prices(spark, root), schemas.PRICES)})
    publish(spark, place, {"prices": Publication(open_published(spark, place, "prices"), schemas.PRICES)})
    return open_published(spark, place, "prices")


def publish_tables(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Publish registry and prices, checked while they are written; row counts read back."""
    s = Sources(spark, root)
    return etl.publish_tables(s.registry, build_prices(spark, root), place or fresh_path(spark, "published"))


def republish_changes(
    spark: SparkSession, root: str, place: str | None = None, cutoff: dt.datetime = REPUBLISH_CUTOFF
) -> DataFrame:
    """Publish the prices as of ``cutoff``, then as of now; every row that was added, removed or changed."""
    place, s = place or fresh_path(spark, "published"), Sources(spark, root)
    landed_bars = s.table("price_history")
    for seen in (landed_bars.where(F.col("fetched_at") < F.lit(cutoff)), landed_bars):
        table = prices.build_landed_prices(seen, s.listings, s.rates)
        publish(spark, place, {"prices": Publication(table, schemas.PRICES)})
    shown = {"close": "close", "month_accumulated_variation": "month_variation", "year_accumulated_variation": "year_variation"}
    sides = [F.col(side)[c].alias(f"{side}_{short}") for c, short in shown.items() for side in ("old", "new")]
    changes = compare_releases(spark, place, "prices", ["ticker", "date"], within=["year", "month"])
    return changes.select("ticker", "date", "change", *sides)


def describe_published_tables(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Publish registry and prices; each column's type and description, and how well it is filled."""
    place, s = place or fresh_path(spark, "published"), Sources(spark, root)
    publish(spark, place, etl.market_tables(s.registry, build_prices(spark, root)))
    return describe_published(spark, place, ["registry", "prices"])


def answer_stated_questions(
    spark: SparkSession, root: str, place: str | None = None, year: int = QUESTION_YEAR
) -> DataFrame:
    """Publish registry, prices and dividends once and answer the stated questions from them."""
    place, s = place or fresh_path(spark, "published"), Sources(spark, root)
    publish(spark, place, etl.market_tables(s.registry, build_prices(spark, root), s.dividends))
    return ask_published(spark, place, year)


def ask_published(spark: SparkSession, place: str, year: int = QUESTION_YEAR) -> DataFrame:
    """The stated questions for any year, from tables that are already published at ``place``."""
    tables = (open_published(spark, place, name) for name in ("registry", "prices", "dividends"))
    return questions.stated_answers(*tables, year)


def full_etl(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """The whole job: stage, build from the staged data, report, validate and publish."""
    return etl.full_etl(spark, Sources(spark, root).landed(), place or fresh_path(spark, "etl"))


# Data quality.


def quote_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Price keys whose repeated deliveries disagree on the close."""
    s = Sources(spark, root)
    revised = quality.quote_revisions(s.bars)
    return revised.join(landed.listed_tickers(s.listings).distinct(), "ticker", "inner").select(*revised.columns)


def price_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker, kept rows with missing or zero closes and volumes, and the date span."""
    return quality.price_quality_report(Sources(spark, root).kept)


def refetch_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Per listed ticker, the runs of trading days without a landed closing price."""
    s = Sources(spark, root)
    return bars.refetch_ranges(s.bars, s.listings)


def listings_without_history(spark: SparkSession, root: str) -> DataFrame:
    """Kept listings without any bar from the start date."""
    s = Sources(spark, root)
    return quality.listings_without_history(s.first_listings, s.bars)


def history_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Tickers with bars from the start date but no listing."""
    s = Sources(spark, root)
    return quality.history_orphans(s.table("price_history"), s.listings)


def registry_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per kept listing: profiles, distinct trading days and span, dividend rows."""
    s = Sources(spark, root)
    return quality.registry_coverage(s.first_listings, s.profiles, s.bars, s.dividends)


def benchmark_calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading dates on which the benchmark has no row or a NULL rate."""
    return quality.benchmark_calendar_gaps(Sources(spark, root).kept)


def rate_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive benchmark days with an unchanged daily rate."""
    return quality.rate_regimes(Sources(spark, root).rates)


def approx_active_tickers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month, exact bar count and estimated distinct tickers."""
    return quality.approx_active_tickers_by_month(Sources(spark, root).table("price_history"))


# Returns against the benchmark.


def period_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's return per calendar year: its last known year-to-date return."""
    return Sources(spark, root).period_returns


def monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's return per calendar month, and its trading days."""
    return Sources(spark, root).monthly_returns


def excess_returns(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's yearly return against the benchmark's."""
    return Sources(spark, root).excess_returns


def count_outperformers(spark: SparkSession, root: str, year: int = QUESTION_YEAR) -> DataFrame:
    """For one year (2022): the benchmark's return, assets with a return and how many beat it."""
    return returns.count_outperformers(Sources(spark, root, year).period_returns, year)


def outperformers(spark: SparkSession, root: str, year: int = QUESTION_YEAR) -> DataFrame:
    """The assets that beat the benchmark in 2022, with the margin."""
    return returns.outperformers(Sources(spark, root, year).period_returns, year)


def outperformers_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year: assets with a return, how many beat the benchmark, and the share."""
    return returns.outperformers_by_year(Sources(spark, root).period_returns)


def monthly_outperformers(spark: SparkSession, root: str) -> DataFrame:
    """Per month: assets with a month return and how many beat the benchmark's."""
    return returns.monthly_outperformers(Sources(spark, root).monthly_returns)


def return_extremes(spark: SparkSession, root: str, year: int = QUESTION_YEAR, k: int = TOP_K) -> DataFrame:
    """The best and the worst asset of 2022."""
    return returns.return_extremes(Sources(spark, root, year).period_returns, year, k)


def return_extremes_by_year(spark: SparkSession, root: str) -> DataFrame:
    """For every year, the best and the worst asset."""
    return returns.return_extremes_by_year(Sources(spark, root).period_returns)


def latest_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's latest known close with its date, volume and year-to-date return."""
    return returns.latest_quotes(Sources(spark, root).prices)


def daily_market_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Per trading date, assets that rose, fell, stayed flat or had no variation."""
    return returns.daily_market_breadth(Sources(spark, root).prices)


def max_drawdown_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and year, the deepest fall below the running peak close."""
    return returns.max_drawdown_by_year(Sources(spark, root).prices)


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and day, the annualised volatility of the last 21 daily variations."""
    return returns.rolling_volatility(Sources(spark, root).prices)


def approx_return_percentiles(spark: SparkSession, root: str, year: int = QUESTION_YEAR) -> DataFrame:
    """Approximate percentiles of the assets' 2022 returns."""
    return returns.approx_return_percentiles(Sources(spark, root, year).period_returns, year)


def benchmark_relative_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's month return against the benchmark's, with a running count of the months it won."""
    return performance.benchmark_relative_monthly(Sources(spark, root).monthly_returns)


def momentum_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the mean return of the assets grouped by their return of the month before."""
    return performance.momentum_deciles(Sources(spark, root).monthly_returns)


def risk_adjusted_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per asset and year, the mean daily gain over the benchmark against its fluctuation (Sharpe ratio)."""
    return performance.risk_adjusted_returns(Sources(spark, root).prices)


def total_returns_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's yearly return with its dividends reinvested, next to the price-only return."""
    s = Sources(spark, root)
    table = materialize(s.prices.select("date", "ticker", "close", "year", "year_accumulated_variation"))
    return performance.total_returns_by_year(returns.period_returns(table), table, s.dividends)


def market_index(spark: SparkSession, root: str) -> DataFrame:
    """The daily index of all assets, weighted by last month's traded value, next to the benchmark."""
    return investing.market_index(Sources(spark, root).prices)


def savings_plan(spark: SparkSession, root: str) -> DataFrame:
    """What 100 a month in each asset, dividends reinvested, or at the benchmark's rate has grown to."""
    s = Sources(spark, root)
    return investing.savings_plan(materialize(s.prices.select("date", "ticker", "close", "daily_variation")), s.dividends)


def holding_period_odds(spark: SparkSession, root: str) -> DataFrame:
    """How often each asset beat the benchmark over 1, 6, 12 and 24 months, whatever the day of purchase."""
    return investing.holding_period_odds(materialize(Sources(spark, root).prices.select("date", "ticker", "close", "daily_variation")))


# Dividends.


def dividend_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's dividends per share per calendar year."""
    return div.dividend_totals(Sources(spark, root).dividends)


def top_dividend_payers(spark: SparkSession, root: str) -> DataFrame:
    """The asset that paid the most dividends per share over all dates."""
    return div.top_dividend_payers(Sources(spark, root).dividends, TOP_K)


def top_dividend_payers_by_year(spark: SparkSession, root: str) -> DataFrame:
    """For every year, the asset that paid the most dividends per share."""
    return div.top_dividend_payers_by_year(Sources(spark, root).dividends, TOP_K)


def dividend_yield(spark: SparkSession, root: str) -> DataFrame:
    """Yearly dividends per share against the year-end close, in percent."""
    s = Sources(spark, root)
    return div.dividend_yield(div.dividend_totals(s.dividends), s.prices)


# Sectors.


def rank_sectors_by_asset_count(spark: SparkSession, root: str) -> DataFrame:
    """Sectors ranked by member tickers."""
    return sectors.rank_sectors_by_asset_count(Sources(spark, root).members)


def rank_sectors_by_mean_return(spark: SparkSession, root: str, year: int = QUESTION_YEAR) -> DataFrame:
    """Sectors ranked by the mean 2022 return of their members."""
    s = Sources(spark, root, year)
    return sectors.rank_sectors_by_mean_return(s.members, s.period_returns, year)


def rank_sectors_by_outperformers(spark: SparkSession, root: str, year: int = QUESTION_YEAR) -> DataFrame:
    """Sectors ranked by members beating the benchmark in 2022."""
    s = Sources(spark, root, year)
    return sectors.rank_sectors_by_outperformers(s.members, s.excess_returns, s.period_returns, year)


def sector_leaders(spark: SparkSession, root: str, year: int = QUESTION_YEAR) -> DataFrame:
    """For each measure (assets, outperformers, mean return, dividends), the leading sector."""
    s = Sources(spark, root, year)
    paid = div.sector_dividend_totals(s.members, s.dividends)
    return sectors.sector_leaders(s.members, s.period_returns, s.excess_returns, paid, year)


def sector_return_extremes(spark: SparkSession, root: str, year: int = QUESTION_YEAR) -> DataFrame:
    """Per sector, its best and worst member in 2022."""
    s = Sources(spark, root, year)
    return sectors.sector_return_extremes(s.members, s.period_returns, year)


def return_rank_within_sector(spark: SparkSession, root: str, year: int = QUESTION_YEAR) -> DataFrame:
    """Each member's 2022 return rank within its sector."""
    s = Sources(spark, root, year)
    return sectors.return_rank_within_sector(s.members, s.period_returns, year)


def sector_dividend_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per sector, the dividends per share paid by its members over all dates."""
    s = Sources(spark, root)
    return div.sector_dividend_totals(s.members, s.dividends)


def sector_monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per sector and month, the mean month return of its members."""
    s = Sources(spark, root)
    return sectors.sector_monthly_returns(s.members, s.monthly_returns)


def approx_sector_median_returns(spark: SparkSession, root: str, year: int = QUESTION_YEAR) -> DataFrame:
    """Per sector, member count and approximate median 2022 return."""
    s = Sources(spark, root, year)
    return sectors.approx_sector_median_returns(s.members, s.period_returns, year)


# Streams over the landed bars.


def _streamed(spark: SparkSession, root: str, place: str | None, **parts: bool) -> streaming.StreamTables:
    s = Sources(spark, root)
    tables = streaming.StreamTables(place or fresh_path(spark, "streams"))
    wanted = {"keep": False, "count": False, "prices": False, "quotes": False} | parts
    streaming.run_bar_streams(spark, f"{root.rstrip('/')}/price_history.parquet", s.listings, s.rates, tables, **wanted)
    return tables


def stream_history_dedupe(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Stream the bars into a table of the first-arrived bar per key; read back when done."""
    return streaming.read_kept_bars(spark, _streamed(spark, root, place, keep=True))


def stream_duplicate_prices(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Stream the bars into a report of keys delivered more than once; read back when done."""
    return streaming.read_duplicate_keys(spark, _streamed(spark, root, place, count=True))


def stream_build_prices(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Stream the bars into the price table, late bars included; read back when done."""
    return streaming.read_stream_prices(spark, _streamed(spark, root, place, keep=True, prices=True))


def stream_latest_quotes(spark: SparkSession, root: str, place: str | None = None) -> DataFrame:
    """Stream the bars into a table of each asset's latest known close; read back when done."""
    return streaming.read_latest_quotes(spark, _streamed(spark, root, place, keep=True, quotes=True))
