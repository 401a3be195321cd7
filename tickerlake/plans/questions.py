"""The questions the published tables exist for, answered from those tables alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.plans.dividends import top_dividend_payers
from tickerlake.plans.registry import sector_members
from tickerlake.plans.returns import count_outperformers, period_returns, return_extremes
from tickerlake.session import materialize

QUESTIONS = ("best_return", "worst_return", "outperformers", "top_dividend_payer", "top_sector")


def stated_answers(registry: DataFrame, prices: DataFrame, dividends: DataFrame, year: int) -> DataFrame:
    """One row per question: ``question``, ``answer`` (a ticker or sector) and ``value``.

    The best and worst return of ``year`` among all assets, how many assets beat
    the benchmark in it (no ``answer``), the asset with the largest dividends
    per share over all years, and the sector with the most listed assets. A
    question without candidates has NULLs. With prices in a folder a year, only
    that year's folder is read.
    """
    # Two questions read the year's returns: one row a ticker.
    returns = materialize(period_returns(prices.where(F.col("year") == year)))
    extremes = return_extremes(returns, year).select(F.concat("direction", F.lit("_return")), "ticker", "period_return")
    beaten = count_outperformers(returns, year).select(F.lit("outperformers"), F.lit(None).cast("string"), F.col("outperformers").cast("double"))
    payer = top_dividend_payers(dividends).select(F.lit("top_dividend_payer"), "ticker", F.col("total_amount").cast("double"))
    sectors = sector_members(registry).groupBy("sector").agg(F.count("*").cast("double").alias("assets"))
    largest = sectors.orderBy(F.desc("assets"), F.asc_nulls_last("sector")).limit(1).select(F.lit("top_sector"), "sector", "assets")
    answers = extremes.union(beaten).union(payer).union(largest).toDF("question", "answer", "value")
    asked = registry.sparkSession.createDataFrame([(q,) for q in QUESTIONS], "question string")
    return asked.join(answers, "question", "left")
