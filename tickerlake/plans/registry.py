"""The company registry: first listing per ticker, enriched with its profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.dedupe import duplicate_rows, keep_first

LISTING_COLUMNS = ["seq", "country", "name", "full_name", "isin", "currency", "ticker"]
PROFILE_FIELDS = ("city", "state", "industry", "sector")
REGISTRY_COLUMNS = [
    "country",
    "name",
    "full_name",
    "isin",
    "currency",
    "ticker",
    "city",
    "state",
    "industry",
    "sector",
]


def duplicate_listings(listings: DataFrame) -> DataFrame:
    """Every listing row of a ticker listed more than once, the first copy included."""
    return duplicate_rows(listings, ["ticker"]).select("seq", "ticker", "name", "copies")


def dedupe_listings(listings: DataFrame) -> DataFrame:
    """One whole listing per ticker: the one with the smallest ``seq``."""
    return keep_first(listings, ["ticker"], order="seq").select(*LISTING_COLUMNS)


def build_registry(listings: DataFrame, profiles: DataFrame) -> DataFrame:
    """First listing of each ticker, left-joined to every parsed profile of that ticker.

    Listing columns win: the profile's ``country`` is discarded, with no
    fallback when the listing has none. A ticker with two profiles gives two
    rows, a listing without one gives a row of NULL profile fields, and
    profiles of unlisted tickers give nothing.

    The left join is written as an inner join plus the listings without a
    profile. Adaptive execution can split a skewed partition on either side of
    an inner join but not the right side of a left join, and a ticker may have
    been fetched very many times; the unmatched listings come from an anti
    join against the distinct profiled tickers, which are combined map-side.
    """
    firsts = dedupe_listings(listings).drop("seq")
    fields = profiles.drop("country")
    matched = firsts.join(fields, "ticker", "inner").select(*REGISTRY_COLUMNS)
    profiled = fields.select("ticker").distinct()
    unmatched = firsts.join(profiled, "ticker", "left_anti").select(
        *[F.lit(None).cast("string").alias(c) if c in PROFILE_FIELDS else F.col(c) for c in REGISTRY_COLUMNS]
    )
    return matched.unionByName(unmatched)


def sector_members(registry: DataFrame) -> DataFrame:
    """Distinct ``(sector, ticker)`` pairs; a NULL sector is its own group.

    A ticker whose profiles name two sectors belongs to both, and a ticker
    with several registry rows in one sector counts once.
    """
    return registry.select("sector", "ticker").distinct()


def repeated_profiles(profiles: DataFrame) -> DataFrame:
    """Tickers with two or more parsed profiles and how many sector values they carry."""
    return (
        profiles.groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("profiles"),
            (
                F.count_distinct("sector")
                + F.max(F.when(F.col("sector").isNull(), 1).otherwise(0))
            ).alias("distinct_sectors"),
        )
        .where(F.col("profiles") >= 2)
        .select("ticker", "profiles", F.col("distinct_sectors").cast("bigint"))
    )
