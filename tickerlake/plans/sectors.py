"""Sector questions over the registry's ``(sector, ticker)`` memberships.

Sector text is compared exactly and a NULL sector is its own group. Members
are joined to per-ticker results (returns, dividends), which are already one
row per ticker and year, and then aggregated per sector with map-side
combining; rankings over sectors use the distributed ``position_within``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.ranking import position_within
from tickerlake.plans.returns import PERCENTILE_ACCURACY


def _returns_in(returns: DataFrame, year: int) -> DataFrame:
    return returns.where(F.col("year") == F.lit(year)).select("ticker", "period_return")


def rank_sectors_by_asset_count(members: DataFrame) -> DataFrame:
    """Sectors by number of member tickers, most first; ties by sector text, NULL last."""
    counts = members.groupBy("sector").agg(F.count(F.lit(1)).alias("assets"))
    ranked = position_within(counts, [], [("assets", False), ("sector", True)])
    return ranked.select("rank", "sector", "assets")


def rank_sectors_by_mean_return(members: DataFrame, returns: DataFrame, year: int) -> DataFrame:
    """Sectors by the mean period return of their members in ``year``, highest first."""
    joined = members.join(_returns_in(returns, year), "ticker", "inner")
    means = joined.groupBy("sector").agg(
        F.count(F.lit(1)).alias("assets"), F.avg("period_return").alias("mean_return")
    )
    ranked = position_within(means, [], [("mean_return", False), ("sector", True)])
    return ranked.select("rank", "sector", "assets", "mean_return")


def rank_sectors_by_outperformers(
    members: DataFrame, excess: DataFrame, returns: DataFrame, year: int
) -> DataFrame:
    """Every registry sector by members beating the benchmark in ``year``, then by members with a return."""
    beats = excess.where(F.col("year") == F.lit(year)).select("ticker", "beats")
    joined = members.join(_returns_in(returns, year), "ticker", "left").join(beats, "ticker", "left")
    counts = joined.groupBy("sector").agg(
        F.count("period_return").alias("assets"),
        F.count_if(F.coalesce(F.col("beats"), F.lit(False))).alias("outperformers"),
    )
    ranked = position_within(
        counts, [], [("outperformers", False), ("assets", False), ("sector", True)]
    )
    return ranked.select("rank", "sector", "assets", "outperformers")


def sector_return_extremes(members: DataFrame, returns: DataFrame, year: int) -> DataFrame:
    """Per sector, its best and worst member by period return in ``year``; ties to the lower ticker.

    One aggregation of ordered structs, combined map-side, so a very large
    sector never gathers in one task.
    """
    joined = members.join(_returns_in(returns, year), "ticker", "inner")
    r, t = F.col("period_return"), F.col("ticker")
    extremes = joined.groupBy("sector").agg(
        F.min(F.struct((-r).alias("k"), t.alias("t"), r.alias("v"))).alias("_best"),
        F.min(F.struct(r.alias("k"), t.alias("t"), r.alias("v"))).alias("_worst"),
    )
    return extremes.select(
        "sector",
        F.col("_best.t").alias("best_ticker"),
        F.col("_best.v").alias("best_return"),
        F.col("_worst.t").alias("worst_ticker"),
        F.col("_worst.v").alias("worst_return"),
    )


def return_rank_within_sector(members: DataFrame, returns: DataFrame, year: int) -> DataFrame:
    """Each member's position by period return in its sector in ``year``, with the sector's size."""
    joined = members.join(_returns_in(returns, year), "ticker", "inner")
    ranked = position_within(
        joined, ["sector"], [("period_return", False), ("ticker", True)], size="sector_size"
    )
    return ranked.select("sector", "ticker", "period_return", "rank", "sector_size")


def sector_monthly_returns(members: DataFrame, monthly: DataFrame) -> DataFrame:
    """Per sector and month, the mean month return of its members that have one."""
    joined = members.join(monthly.select("ticker", "year", "month", "month_return"), "ticker", "inner")
    return joined.groupBy("sector", "year", "month").agg(
        F.count(F.lit(1)).alias("assets"), F.avg("month_return").alias("mean_return")
    )


def approx_sector_median_returns(
    members: DataFrame, returns: DataFrame, year: int, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Per sector, the exact member count and an approximate median period return in ``year``."""
    joined = members.join(_returns_in(returns, year), "ticker", "inner")
    return joined.groupBy("sector").agg(
        F.count(F.lit(1)).alias("assets"),
        F.percentile_approx("period_return", 0.5, accuracy).alias("median_return"),
    )


def sector_leaders(
    members: DataFrame,
    returns: DataFrame,
    excess: DataFrame,
    dividends_by_sector: DataFrame,
    year: int,
) -> DataFrame:
    """Which sector shows the most of each measure: one row per measure with the leading sector.

    Measures: ``assets`` (member tickers), ``outperformers`` (members beating
    the benchmark in ``year``), ``mean_return`` (mean period return in
    ``year``) and ``dividends`` (total dividends per share over all dates).
    Ties go to the lower sector text, NULL last.
    """
    by_count = rank_sectors_by_asset_count(members).select(
        F.lit("assets").alias("measure"), "rank", "sector", F.col("assets").cast("double").alias("value")
    )
    by_beating = rank_sectors_by_outperformers(members, excess, returns, year).select(
        F.lit("outperformers").alias("measure"),
        "rank",
        "sector",
        F.col("outperformers").cast("double").alias("value"),
    )
    by_return = rank_sectors_by_mean_return(members, returns, year).select(
        F.lit("mean_return").alias("measure"), "rank", "sector", F.col("mean_return").alias("value")
    )
    paid = dividends_by_sector.where(F.col("total_amount").isNotNull())
    by_dividends = position_within(paid, [], [("total_amount", False), ("sector", True)]).select(
        F.lit("dividends").alias("measure"), "rank", "sector", F.col("total_amount").cast("double").alias("value")
    )
    leaders = by_count.unionByName(by_beating).unionByName(by_return).unionByName(by_dividends)
    return leaders.where(F.col("rank") == 1).select(
        "measure", "sector", "value", F.lit(year).cast("bigint").alias("year")
    )
