"""The whole job: extract and stage, build, validate, publish.

``extract_and_stage`` scans the four landed sources with declared schemas and
stages each as a headed CSV dataset. ``full_etl`` builds the registry and the
price table from the staged datasets and publishes both together: they are
checked against their declared schemas while they are written, and replace the
old tables only if both are sound. A run stopped at any point can be restarted
from the beginning, and a completed rerun leaves the same datasets and tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.plans.prices import build_prices, duplicate_prices, union_prices
from tickerlake.plans.quality import failed_profile_tickers
from tickerlake.plans.registry import build_registry, duplicate_listings
from tickerlake.sinks.publishing import Publication, open_published, publish
from tickerlake.sinks.tables import write_report
from tickerlake.sources.landed import normalize_rates, scan_history, scan_listings, scan_profiles
from tickerlake.sources.staging import read_staged, stage_dataset

# Staged dataset names, after the collectors that produced them.
RATES_DATASET = "get_cdi"
LISTINGS_DATASET = "get_stocks"
PROFILES_DATASET = "get_stocks_info"
HISTORY_DATASET = "get_stocks_historic"

STAGED_SCHEMAS = {
    RATES_DATASET: schemas.RATES,
    LISTINGS_DATASET: schemas.LISTINGS,
    PROFILES_DATASET: schemas.PROFILES,
    HISTORY_DATASET: schemas.HISTORY,
}


@dataclass(frozen=True)
class Landed:
    """The four landed sources, each already read with its declared schema."""

    rate_records: DataFrame
    stock_listings: DataFrame
    company_profiles: DataFrame
    price_history: DataFrame


def scanned_datasets(landed: Landed) -> dict[str, DataFrame]:
    """The scanned form of each source, keyed by staged dataset name."""
    listings = scan_listings(landed.stock_listings)
    return {
        RATES_DATASET: normalize_rates(landed.rate_records),
        LISTINGS_DATASET: listings,
        PROFILES_DATASET: scan_profiles(landed.company_profiles, listings),
        HISTORY_DATASET: scan_history(landed.price_history, listings),
    }


def _counts(spark: SparkSession, staging_root: str) -> DataFrame:
    counts = [
        read_staged(spark, staging_root, name, schema)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("dataset"), "row_count")
        for name, schema in STAGED_SCHEMAS.items()
    ]
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


def extract_and_stage(spark: SparkSession, landed: Landed, staging_root: str) -> DataFrame:
    """Stage the four scanned sources as headed CSV under ``staging_root``.

    Also writes the report of listed tickers without a parsed profile to
    ``<staging_root>/reports/failed_profiles``. Returns ``(dataset,
    row_count)`` read back from the staged files.
    """
    datasets = scanned_datasets(landed)
    for name, df in datasets.items():
        stage_dataset(df.select(*STAGED_SCHEMAS[name].fieldNames()), staging_root, name)
    failed = failed_profile_tickers(datasets[LISTINGS_DATASET], landed.company_profiles)
    write_report(failed, f"{staging_root.rstrip('/')}/reports/failed_profiles")
    return _counts(spark, staging_root)


def read_staged_datasets(spark: SparkSession, staging_root: str) -> dict[str, DataFrame]:
    """The four staged datasets, each read back with its declared schema."""
    return {name: read_staged(spark, staging_root, name, schema) for name, schema in STAGED_SCHEMAS.items()}


def market_tables(registry: DataFrame, prices: DataFrame, dividends: DataFrame | None = None) -> dict[str, Publication]:
    """What is published: the registry, the prices with a folder a year, and the dividends if given."""
    tables = {
        "registry": Publication(registry, schemas.REGISTRY),
        "prices": Publication(prices.sortWithinPartitions("year", "ticker", "date"), schemas.PRICES, ["year"]),
    }
    return tables if dividends is None else tables | {"dividends": Publication(dividends, schemas.DIVIDENDS)}


def publish_tables(registry: DataFrame, prices: DataFrame, target_root: str) -> DataFrame:
    """Replace the published ``registry`` and ``prices`` at ``target_root`` together (see ``sinks.publishing``).

    Each is written once and checked on the way; if one is invalid, both old
    tables stay. Returns ``(table_name, row_count, required_nulls)`` read back
    from the written tables.
    """
    spark, tables = registry.sparkSession, market_tables(registry, prices)
    publish(spark, target_root, tables)
    summaries = []
    for name, table in tables.items():
        nulls = sum((F.count_if(F.col(c).isNull()) for c in schemas.required_columns(table.declared)), F.lit(0))
        written = open_published(spark, target_root, name)
        summaries.append(
            written.agg(F.count(F.lit(1)).alias("row_count"), nulls.cast("bigint").alias("required_nulls")).select(
                F.lit(name).alias("table_name"), "row_count", "required_nulls"
            )
        )
    return summaries[0].unionByName(summaries[1])


def full_etl(spark: SparkSession, landed: Landed, run_root: str) -> DataFrame:
    """Extract and stage, build registry and prices from the staged data, report, validate and publish.

    Layout under ``run_root``: ``staging/df_<dataset>.csv``,
    ``staging/reports/failed_profiles``, ``reports/duplicate_listings``,
    ``reports/duplicate_prices``, and the published ``tables/registry`` and
    ``tables/prices``. Returns ``(table_name, row_count)`` read back.
    """
    root = run_root.rstrip("/")
    staging = f"{root}/staging"
    extract_and_stage(spark, landed, staging)
    staged = read_staged_datasets(spark, staging)
    listings, profiles = staged[LISTINGS_DATASET], staged[PROFILES_DATASET]
    history, rates = staged[HISTORY_DATASET], staged[RATES_DATASET]
    write_report(duplicate_listings(listings), f"{root}/reports/duplicate_listings")
    write_report(duplicate_prices(union_prices(history, rates)), f"{root}/reports/duplicate_prices")
    published = publish_tables(build_registry(listings, profiles), build_prices(history, rates), f"{root}/tables")
    return published.select("table_name", "row_count")
