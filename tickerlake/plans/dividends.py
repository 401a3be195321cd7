"""Dividend questions: totals per asset and year, top payers, yields.

Amounts are DECIMAL(18,6) per share and are summed exactly; Spark widens the
sum to DECIMAL(28,6). Totals are aggregated per ticker (and year) before any
join, so joins see one row per key instead of one per payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.ranking import top_k, top_k_per_group
from tickerlake.sources.landed import BENCHMARK_TICKER

TOTAL_TYPE = "decimal(28,6)"


def _paid(dividends: DataFrame) -> DataFrame:
    return dividends.where(F.col("amount").isNotNull())


def dividend_totals(dividends: DataFrame) -> DataFrame:
    """``(ticker, year, total_amount, payments, payment_dates)`` over non-null amounts.

    Every row counts, exact repeats included; tickers with no non-null
    amount in a year are left out.
    """
    return (
        _paid(dividends)
        .groupBy("ticker", F.year("date").cast("bigint").alias("year"))
        .agg(
            F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
            F.count(F.lit(1)).alias("payments"),
            F.count_distinct("date").alias("payment_dates"),
        )
    )


def ticker_dividend_totals(dividends: DataFrame) -> DataFrame:
    """``(ticker, total_amount, payments)`` over all dates."""
    return (
        _paid(dividends)
        .groupBy("ticker")
        .agg(F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"), F.count(F.lit(1)).alias("payments"))
    )


def top_dividend_payers(dividends: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` tickers with the largest total; equal totals go to the lower ticker."""
    ranked = top_k(ticker_dividend_totals(dividends), [("total_amount", False), ("ticker", True)], k)
    return ranked.select("rank", "ticker", "total_amount", "payments")


def top_dividend_payers_by_year(dividends: DataFrame, k: int = 1) -> DataFrame:
    """For each year, the ``k`` tickers with the largest total."""
    totals = dividend_totals(dividends)
    ranked = top_k_per_group(totals, ["year"], [("total_amount", False), ("ticker", True)], k)
    return ranked.select("year", "rank", "ticker", "total_amount", "payments")


def year_end_closes(prices: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """``(ticker, year, year_end_close)``: the close of the latest day with a known close."""
    known = prices.where((F.col("ticker") != F.lit(benchmark)) & F.col("close").isNotNull())
    return known.groupBy("ticker", "year").agg(F.max_by("close", "date").alias("year_end_close"))


def dividend_yield(totals: DataFrame, prices: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Yearly dividends per share against the year-end close, in percent; +Infinity on a zero close."""
    joined = totals.join(year_end_closes(prices, benchmark), ["ticker", "year"], "inner")
    close = F.col("year_end_close")
    ratio = F.when(close == 0, F.lit(float("inf"))).otherwise(
        F.col("total_amount").cast("double") / close * F.lit(100.0)
    )
    return joined.select(
        "ticker", "year", F.col("total_amount").alias("dividends"), "year_end_close", ratio.alias("yield_percent")
    )


def sector_dividend_totals(members: DataFrame, dividends: DataFrame) -> DataFrame:
    """Per registry sector: the exact total paid by its members over all dates, and the payers."""
    per_member = members.join(ticker_dividend_totals(dividends), "ticker", "left")
    return per_member.groupBy("sector").agg(
        F.sum("total_amount").cast(TOTAL_TYPE).alias("total_amount"),
        F.count("total_amount").alias("payers"),
    )
