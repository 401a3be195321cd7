"""Assets compared over time: against the benchmark, for their risk, with dividends, and by momentum.

Inputs are the internal price table (``plans.prices.price_table``) and the
period and monthly returns made from it (``plans.returns``). Benchmark rows are
joined by broadcast: there is at most one per day or month. Windows over one
ticker hold its days or months, which the calendar bounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.ranking import position_within
from tickerlake.plans.returns import TRADING_DAYS_PER_YEAR
from tickerlake.sources.landed import BENCHMARK_TICKER

#: Below this volatility (percent a year) a ratio to it says nothing.
LEAST_VOLATILITY = 1e-9


def _finite(column: str):
    # NaN compares above infinity.
    return F.abs(F.col(column)) < F.lit(math.inf)


def _benchmark_months(monthly: DataFrame, benchmark: str) -> DataFrame:
    rows = monthly.where(F.col("ticker") == F.lit(benchmark))
    return F.broadcast(rows.select("year", "month", F.col("month_return").alias("benchmark_return")))


def benchmark_relative_monthly(monthly: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Each asset's month return minus the benchmark's, and in how many months so far it was higher.

    Months without a benchmark return are left out.
    """
    so_far = Window.partitionBy("ticker").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    assets = monthly.where(F.col("ticker") != F.lit(benchmark))
    return assets.join(_benchmark_months(monthly, benchmark), ["year", "month"]).select(
        "ticker",
        "year",
        "month",
        "month_return",
        "benchmark_return",
        (F.col("month_return") - F.col("benchmark_return")).alias("relative_return"),
        F.sum((F.col("month_return") > F.col("benchmark_return")).cast("bigint")).over(so_far).alias("months_beaten"),
    )


def momentum_deciles(monthly: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Mean returns of each month's assets in ten groups by the return of the month before.

    Assets need a finite return in both months. Group 10 holds the best of the
    month before; equal returns (to 6 decimals) are ordered by ticker.
    """
    serial = F.col("year") * 12 + F.col("month")
    history = Window.partitionBy("ticker").orderBy("year", "month")
    assets = monthly.where((F.col("ticker") != F.lit(benchmark)) & _finite("month_return"))
    both = assets.select(
        "ticker",
        "year",
        "month",
        "month_return",
        F.lag("month_return").over(history).alias("prior"),
        (serial - F.lag(serial).over(history)).alias("months_since"),
    ).where("months_since = 1")
    ranked = position_within(
        both.withColumn("rounded", F.round("prior", 6)), ["year", "month"], [("rounded", True), ("ticker", True)], size="n"
    )
    decile = F.floor(10 * (F.col("rank") - 1) / F.col("n")) + 1
    groups = ranked.groupBy("year", "month", decile.cast("bigint").alias("decile")).agg(
        F.count("*").alias("assets"), F.avg("prior").alias("prior_return"), F.avg("month_return").alias("mean_return")
    )
    return groups.join(_benchmark_months(monthly, benchmark), ["year", "month"], "left")


def risk_adjusted_returns(prices: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Per asset and year, mean and deviation of its daily gain over the benchmark, in percent a year, and their ratio.

    Days without a finite variation or without a benchmark rate do not count; a
    year needs two days. The ratio is NULL for an asset that does not fluctuate.
    """
    rates = prices.where((F.col("ticker") == F.lit(benchmark)) & F.col("daily_variation").isNotNull())
    rates = F.broadcast(rates.select("date", F.col("daily_variation").alias("rate")))
    days = prices.where((F.col("ticker") != F.lit(benchmark)) & _finite("daily_variation")).join(rates, "date")
    excess = F.col("daily_variation") - F.col("rate")
    yearly = days.groupBy("ticker", "year").agg(
        F.count("*").alias("days"),
        (F.avg(excess) * TRADING_DAYS_PER_YEAR * 100).alias("excess_return"),
        (F.stddev_samp(excess) * math.sqrt(TRADING_DAYS_PER_YEAR) * 100).alias("volatility"),
    )
    ratio = F.when(F.col("volatility") >= LEAST_VOLATILITY, F.col("excess_return") / F.col("volatility"))
    return yearly.where("days >= 2").withColumn("sharpe_ratio", ratio)


def total_returns_by_year(
    returns: DataFrame, prices: DataFrame, dividends: DataFrame, benchmark: str = BENCHMARK_TICKER
) -> DataFrame:
    """Each asset's period return, and the same with every dividend reinvested.

    A dividend buys shares at the first close above 0 on or after its date and
    counts in that close's year. Dividends up to the ticker's first such close,
    or after its last, are left out: nobody could hold or buy the share then.
    """
    closes = prices.where((F.col("ticker") != F.lit(benchmark)) & (F.col("close") > 0)).select(
        "ticker", "date", F.struct("date", "close").alias("bar"), F.lit(None).cast("double").alias("amount"), F.lit(0).alias("n")
    )
    paid = dividends.where("amount IS NOT NULL").groupBy("ticker", "date").agg(F.sum("amount").alias("amount"), F.count("*").alias("n"))
    paid = paid.select("ticker", "date", F.lit(None).cast(closes.schema["bar"].dataType).alias("bar"), F.col("amount").cast("double"), "n")
    # Backwards in time, the last close seen is the next one to trade at; on the same day the close comes first.
    backwards = (
        Window.partitionBy("ticker")
        .orderBy(F.desc("date"), F.col("bar").isNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = closes.unionByName(paid).select(
        "*",
        F.last("bar", ignorenulls=True).over(backwards).alias("next"),
        F.min("bar.date").over(Window.partitionBy("ticker")).alias("first_close"),
    )
    reinvested = placed.where("bar IS NULL AND next IS NOT NULL AND date > first_close").groupBy("ticker", "next")
    growth = reinvested.agg((1 + F.sum("amount") / F.col("next.close")).alias("factor"), F.sum("n").alias("n"))
    by_year = growth.groupBy("ticker", F.year("next.date").cast("bigint").alias("year")).agg(
        F.product("factor").alias("growth"), F.sum("n").alias("dividends")
    )
    assets = returns.where(F.col("ticker") != F.lit(benchmark)).join(by_year, ["ticker", "year"], "left")
    total = ((1 + F.col("period_return") / 100) * F.coalesce("growth", F.lit(1.0)) - 1) * 100
    return assets.select(
        "ticker",
        "year",
        F.col("period_return").alias("price_return"),
        total.alias("total_return"),
        F.coalesce("dividends", F.lit(0)).cast("bigint").alias("dividends"),
    )
