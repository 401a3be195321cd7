"""Scans of the landed market data and the CSV staging format."""

from tickerlake.sources.landed import (
    landed_bars,
    listed_tickers,
    lower_case_columns,
    normalize_rates,
    parse_profiles,
    with_parsed_profile,
    read_landed,
    read_rate_json,
    scan_history,
    scan_listings,
    scan_profiles,
    scan_rate_series,
)
from tickerlake.sources.staging import read_staged, stage_dataset

__all__ = [
    "landed_bars",
    "listed_tickers",
    "lower_case_columns",
    "normalize_rates",
    "parse_profiles",
    "with_parsed_profile",
    "read_landed",
    "read_rate_json",
    "read_staged",
    "scan_history",
    "scan_listings",
    "scan_profiles",
    "scan_rate_series",
    "stage_dataset",
]
