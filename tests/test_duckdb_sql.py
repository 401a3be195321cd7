"""Every job that has DuckDB SQL stating its result returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tickerlake import jobs
from tickerlake.plans import duckdb_sql as ref

CASES = {
    "scan_listings": (jobs.scan_listings, ref.SCAN_LISTINGS_SQL),
    "scan_profiles": (jobs.scan_profiles, ref.SCAN_PROFILES_SQL),
    "scan_history": (jobs.scan_history, ref.SCAN_HISTORY_SQL),
    "scan_rate_series": (jobs.scan_rate_series, ref.SCAN_RATE_SERIES_SQL),
    "normalize_rates": (jobs.normalize_rates, ref.NORMALIZE_RATES_SQL),
    "stage_csv_round_trip": (jobs.stage_csv_round_trip, ref.STAGE_CSV_ROUND_TRIP_SQL),
    "extract_and_stage": (jobs.extract_and_stage, ref.EXTRACT_AND_STAGE_SQL),
    "duplicate_listings": (jobs.duplicate_listings, ref.DUPLICATE_LISTINGS_SQL),
    "dedupe_listings": (jobs.dedupe_listings, ref.DEDUPE_LISTINGS_SQL),
    "build_registry": (jobs.build_registry, ref.BUILD_REGISTRY_SQL),
    "repeated_profiles": (jobs.repeated_profiles, ref.REPEATED_PROFILES_SQL),
    "failed_profile_tickers": (jobs.failed_profile_tickers, ref.FAILED_PROFILE_TICKERS_SQL),
    "malformed_profiles": (jobs.malformed_profiles, ref.MALFORMED_PROFILES_SQL),
    "union_prices": (jobs.union_prices, ref.UNION_PRICES_SQL),
    "duplicate_prices": (jobs.duplicate_prices, ref.DUPLICATE_PRICES_SQL),
    "dedupe_prices": (jobs.dedupe_prices, ref.DEDUPE_PRICES_SQL),
    "build_prices": (jobs.build_prices, ref.BUILD_PRICES_SQL),
    "prev_close": (jobs.prev_close, ref.PREV_CLOSE_SQL),
    "daily_factor": (jobs.daily_factor, ref.DAILY_FACTOR_SQL),
    "daily_variation": (jobs.daily_variation, ref.DAILY_VARIATION_SQL),
    "calendar_parts": (jobs.calendar_parts, ref.CALENDAR_PARTS_SQL),
    "month_to_date_returns": (jobs.month_to_date_returns, ref.MONTH_TO_DATE_RETURNS_SQL),
    "year_to_date_returns": (jobs.year_to_date_returns, ref.YEAR_TO_DATE_RETURNS_SQL),
    "schema_violations": (jobs.schema_violations, ref.SCHEMA_VIOLATIONS_SQL),
    "replace_table": (jobs.replace_prices_table, ref.REPLACE_TABLE_SQL),
    "publish_tables": (jobs.publish_tables, ref.PUBLISH_TABLES_SQL),
    "full_etl": (jobs.full_etl, ref.FULL_ETL_SQL),
    "quote_revisions": (jobs.quote_revisions, ref.QUOTE_REVISIONS_SQL),
    "price_quality_report": (jobs.price_quality_report, ref.PRICE_QUALITY_REPORT_SQL),
    "listings_without_history": (jobs.listings_without_history, ref.LISTINGS_WITHOUT_HISTORY_SQL),
    "history_orphans": (jobs.history_orphans, ref.HISTORY_ORPHANS_SQL),
    "registry_coverage": (jobs.registry_coverage, ref.REGISTRY_COVERAGE_SQL),
    "benchmark_calendar_gaps": (jobs.benchmark_calendar_gaps, ref.BENCHMARK_CALENDAR_GAPS_SQL),
    "rate_regimes": (jobs.rate_regimes, ref.RATE_REGIMES_SQL),
    "period_returns": (jobs.period_returns, ref.PERIOD_RETURNS_SQL),
    "monthly_returns": (jobs.monthly_returns, ref.MONTHLY_RETURNS_SQL),
    "excess_returns": (jobs.excess_returns, ref.EXCESS_RETURNS_SQL),
    "count_outperformers": (jobs.count_outperformers, ref.COUNT_OUTPERFORMERS_SQL),
    "outperformers": (jobs.outperformers, ref.OUTPERFORMERS_SQL),
    "outperformers_by_year": (jobs.outperformers_by_year, ref.OUTPERFORMERS_BY_YEAR_SQL),
    "monthly_outperformers": (jobs.monthly_outperformers, ref.MONTHLY_OUTPERFORMERS_SQL),
    "return_extremes": (jobs.return_extremes, ref.RETURN_EXTREMES_SQL),
    "return_extremes_by_year": (jobs.return_extremes_by_year, ref.RETURN_EXTREMES_BY_YEAR_SQL),
    "latest_quotes": (jobs.latest_quotes, ref.LATEST_QUOTES_SQL),
    "max_drawdown_by_year": (jobs.max_drawdown_by_year, ref.MAX_DRAWDOWN_BY_YEAR_SQL),
    "rolling_volatility": (jobs.rolling_volatility, ref.ROLLING_VOLATILITY_SQL),
    "daily_market_breadth": (jobs.daily_market_breadth, ref.DAILY_MARKET_BREADTH_SQL),
    "dividend_totals": (jobs.dividend_totals, ref.DIVIDEND_TOTALS_SQL),
    "top_dividend_payers": (jobs.top_dividend_payers, ref.TOP_DIVIDEND_PAYERS_SQL),
    "top_dividend_payers_by_year": (jobs.top_dividend_payers_by_year, ref.TOP_DIVIDEND_PAYERS_BY_YEAR_SQL),
    "dividend_yield": (jobs.dividend_yield, ref.DIVIDEND_YIELD_SQL),
    "rank_sectors_by_asset_count": (jobs.rank_sectors_by_asset_count, ref.RANK_SECTORS_BY_ASSET_COUNT_SQL),
    "rank_sectors_by_mean_return": (jobs.rank_sectors_by_mean_return, ref.RANK_SECTORS_BY_MEAN_RETURN_SQL),
    "rank_sectors_by_outperformers": (
        jobs.rank_sectors_by_outperformers,
        ref.RANK_SECTORS_BY_OUTPERFORMERS_SQL,
    ),
    "sector_return_extremes": (jobs.sector_return_extremes, ref.SECTOR_RETURN_EXTREMES_SQL),
    "return_rank_within_sector": (jobs.return_rank_within_sector, ref.RETURN_RANK_WITHIN_SECTOR_SQL),
    "sector_dividend_totals": (jobs.sector_dividend_totals, ref.SECTOR_DIVIDEND_TOTALS_SQL),
    "sector_monthly_returns": (jobs.sector_monthly_returns, ref.SECTOR_MONTHLY_RETURNS_SQL),
    "sector_leaders": (jobs.sector_leaders, ref.SECTOR_LEADERS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_sql(spark, name, folder):
    job, sql = CASES[name]
    root = data_dir(folder)
    assert_same_rows(job(spark, root), root, sql)


STREAM_CASES = {
    "stream_latest_quotes": (jobs.stream_latest_quotes, ref.STREAM_LATEST_QUOTES_SQL),
    "stream_history_dedupe": (jobs.stream_history_dedupe, ref.STREAM_HISTORY_DEDUPE_SQL),
    "stream_duplicate_prices": (jobs.stream_duplicate_prices, ref.STREAM_DUPLICATE_PRICES_SQL),
    "stream_build_prices": (jobs.stream_build_prices, ref.STREAM_BUILD_PRICES_SQL),
}


@pytest.mark.parametrize("name", sorted(STREAM_CASES))
def test_stream_matches_its_sql(spark, name):
    job, sql = STREAM_CASES[name]
    root = data_dir("odd")
    assert_same_rows(job(spark, root), root, sql)
