"""Questions over the price table: period and monthly returns against the benchmark.

Inputs are the internal price table of ``plans.prices.price_table`` (``date``
as a DATE). A ticker's *period return* for a year is its last non-null
year-to-date return in that year; its *month return* is the same within a
month. The benchmark's return per year (or month) is at most one row per
period, so joining it to the assets is a broadcast of a table bounded by the
calendar, never by the number of assets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import iso_date
from tickerlake.operators.ranking import best_per_group, top_k
from tickerlake.sources.landed import BENCHMARK_TICKER

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# Rolling volatility: 21 trading days (about one month), annualised over 252.
VOLATILITY_DAYS = 21
TRADING_DAYS_PER_YEAR = 252
# percentile_approx accuracy: the rank error is at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def period_returns(prices: DataFrame) -> DataFrame:
    """``(ticker, year, period_return, as_of)`` for each year with a known year-to-date return."""
    known = prices.where(F.col("year_accumulated_variation").isNotNull())
    return known.groupBy("ticker", "year").agg(
        F.max_by("year_accumulated_variation", "date").alias("period_return"),
        F.max("date").alias("as_of"),
    )


def monthly_returns(prices: DataFrame) -> DataFrame:
    """``(ticker, year, month, month_return, trading_days)``, benchmark included.

    The return is the month-to-date value of the latest day that has one, so a
    NULL on the last day does not blank the month; ``trading_days`` counts all
    of the month's rows.
    """
    mtd = F.col("month_accumulated_variation")
    known_date = F.when(mtd.isNotNull(), F.col("date"))
    monthly = prices.groupBy("ticker", "year", "month").agg(
        F.max_by(mtd, known_date).alias("month_return"),
        F.max(known_date).alias("_known"),
        F.count(F.lit(1)).alias("trading_days"),
    )
    return monthly.where(F.col("_known").isNotNull()).drop("_known")


def _benchmark(returns: DataFrame, keys: list[str], value: str, benchmark: str) -> DataFrame:
    # One row per period: bounded by the calendar, so broadcasting it is safe.
    rows = returns.where(F.col("ticker") == F.lit(benchmark)).select(
        *keys, F.col(value).alias("benchmark_return")
    )
    return F.broadcast(rows)


def excess_returns(returns: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Each asset's period return against the benchmark's in the same year."""
    assets = returns.where(F.col("ticker") != F.lit(benchmark))
    joined = assets.join(_benchmark(returns, ["year"], "period_return", benchmark), "year", "inner")
    return joined.select(
        "ticker",
        "year",
        "period_return",
        "benchmark_return",
        (F.col("period_return") - F.col("benchmark_return")).alias("excess_return"),
        (F.col("period_return") > F.col("benchmark_return")).alias("beats"),
    )


def outperformers(returns: DataFrame, year: int, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Assets whose return beat the benchmark's in ``year``, with the margin."""
    beaten = excess_returns(returns.where(F.col("year") == F.lit(year)), benchmark)
    return beaten.where("beats").select("ticker", "period_return", "benchmark_return", "excess_return")


def count_outperformers(returns: DataFrame, year: int, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """One row for ``year``: the benchmark's return, the assets with a return and how many beat it.

    ``outperformers`` is NULL when the benchmark has no return that year.
    It is a global aggregation, so there is exactly one row even for a year
    without data.
    """
    in_year = returns.where(F.col("year") == F.lit(year))
    rows = in_year.join(_benchmark(in_year, ["year"], "period_return", benchmark), "year", "left")
    is_asset = F.col("ticker") != F.lit(benchmark)
    summary = rows.agg(
        F.max(F.when(~is_asset, F.col("period_return"))).alias("benchmark_return"),
        F.count_if(is_asset).alias("assets"),
        F.count_if(is_asset & (F.col("period_return") > F.col("benchmark_return"))).alias("_beat"),
    )
    return summary.select(
        F.lit(year).cast("bigint").alias("year"),
        "benchmark_return",
        "assets",
        F.when(F.col("benchmark_return").isNotNull(), F.col("_beat")).alias("outperformers"),
    )


def outperformers_by_year(returns: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Per year with a benchmark return: assets with a return, how many beat it, and the share."""
    rows = returns.join(_benchmark(returns, ["year"], "period_return", benchmark), "year", "inner")
    is_asset = F.col("ticker") != F.lit(benchmark)
    counted = rows.groupBy("year").agg(
        F.max("benchmark_return").alias("benchmark_return"),
        F.count_if(is_asset).alias("assets"),
        F.count_if(is_asset & (F.col("period_return") > F.col("benchmark_return"))).alias("outperformers"),
    )
    return counted.withColumn(
        "share",
        F.when(F.col("assets") > 0, F.col("outperformers").cast("double") / F.col("assets")),
    )


def monthly_outperformers(monthly: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Per month with a benchmark return: assets with a month return and how many beat it."""
    keys = ["year", "month"]
    rows = monthly.join(_benchmark(monthly, keys, "month_return", benchmark), keys, "inner")
    is_asset = F.col("ticker") != F.lit(benchmark)
    return rows.groupBy(*keys).agg(
        F.max("benchmark_return").alias("benchmark_return"),
        F.count_if(is_asset).alias("assets"),
        F.count_if(is_asset & (F.col("month_return") > F.col("benchmark_return"))).alias("outperformers"),
    )


def return_extremes(
    returns: DataFrame, year: int, k: int = 1, benchmark: str = BENCHMARK_TICKER
) -> DataFrame:
    """The ``k`` best and ``k`` worst assets of ``year``; ties go to the lower ticker."""
    candidates = returns.where((F.col("year") == F.lit(year)) & (F.col("ticker") != F.lit(benchmark)))
    columns = ["direction", "rank", "ticker", "period_return"]
    best = top_k(candidates, [("period_return", False), ("ticker", True)], k).withColumn(
        "direction", F.lit("best")
    )
    worst = top_k(candidates, [("period_return", True), ("ticker", True)], k).withColumn(
        "direction", F.lit("worst")
    )
    return best.select(*columns).unionByName(worst.select(*columns))


def return_extremes_by_year(returns: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """For every year, the best and the worst asset; ties go to the lower ticker."""
    candidates = returns.where(F.col("ticker") != F.lit(benchmark))
    columns = ["year", "direction", "ticker", "period_return"]
    best = best_per_group(candidates, ["year"], "period_return", True, "ticker")
    worst = best_per_group(candidates, ["year"], "period_return", False, "ticker")
    return best.withColumn("direction", F.lit("best")).select(*columns).unionByName(
        worst.withColumn("direction", F.lit("worst")).select(*columns)
    )


def latest_quotes(prices: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Each asset's latest row with a known close: its date, close, volume and year-to-date return."""
    known = prices.where((F.col("ticker") != F.lit(benchmark)) & F.col("close").isNotNull())
    latest = known.groupBy("ticker").agg(
        F.max("date").alias("date"),
        F.max_by("close", "date").alias("close"),
        F.max_by("volume", "date").alias("volume"),
        F.max_by("year_accumulated_variation", "date").alias("year_accumulated_variation"),
    )
    return latest.select(
        "ticker", iso_date("date").alias("date"), "close", "volume", "year_accumulated_variation"
    )


def daily_market_breadth(prices: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Per trading date, how many assets rose, fell, stayed flat or had no variation."""
    stocks = prices.where(F.col("ticker") != F.lit(benchmark))
    v = F.col("daily_variation")
    breadth = stocks.groupBy("date").agg(
        F.count_if(v > 0).alias("advancers"),
        F.count_if(v < 0).alias("decliners"),
        F.count_if(v == 0).alias("unchanged"),
        F.count_if(v.isNull()).alias("missing"),
    )
    return breadth.select(iso_date("date").alias("date"), "advancers", "decliners", "unchanged", "missing")


def approx_return_percentiles(
    returns: DataFrame,
    year: int,
    percentiles: tuple[int, ...] = PERCENTILES,
    benchmark: str = BENCHMARK_TICKER,
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Approximate percentiles of the assets' period returns in ``year``.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the
    whole distribution is never gathered in one place; every value it returns
    is one of the input returns, within a rank error of ``n / accuracy``.
    """
    values = returns.where((F.col("year") == F.lit(year)) & (F.col("ticker") != F.lit(benchmark)))
    fractions = [p / 100.0 for p in percentiles]
    summary = values.agg(F.percentile_approx("period_return", fractions, accuracy).alias("_q"))
    labels = F.array(*[F.lit(p) for p in percentiles])
    exploded = summary.select(F.posexplode("_q").alias("_i", "value"))
    return exploded.select(F.element_at(labels, F.col("_i") + 1).cast("int").alias("percentile"), "value")


def max_drawdown_by_year(prices: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """Per asset and year, the deepest fall of the close below its running peak, in percent.

    Over the asset's rows of the year with a known close, in date order, the
    running peak is the highest close so far and the drawdown is
    ``(close / peak - 1) * 100`` (not defined while the peak is not positive).
    ``max_drawdown`` is the lowest drawdown (0 when the close never falls),
    ``trough_date`` the earliest day it is reached, and ``peak_close`` and
    ``trough_close`` the peak and the close on that day. The running peak
    uses the same ticker-and-year window order as the year-to-date returns,
    and the pick per year is an aggregation of ordered structs.
    """
    known = prices.where((F.col("ticker") != F.lit(benchmark)) & F.col("close").isNotNull())
    so_far = Window.partitionBy("ticker", "year").orderBy("month", "date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    peaked = known.withColumn("_peak", F.max("close").over(so_far))
    drawdown = F.when(F.col("_peak") > 0, (F.col("close") / F.col("_peak") - F.lit(1.0)) * F.lit(100.0))
    falls = peaked.withColumn("_drawdown", drawdown).where(F.col("_drawdown").isNotNull())
    deepest = falls.groupBy("ticker", "year").agg(
        F.min(F.struct("_drawdown", "date", "_peak", "close")).alias("_deepest")
    )
    return deepest.select(
        "ticker",
        "year",
        F.col("_deepest._drawdown").alias("max_drawdown"),
        F.col("_deepest.date").alias("trough_date"),
        F.col("_deepest._peak").alias("peak_close"),
        F.col("_deepest.close").alias("trough_close"),
    )


def rolling_volatility(
    prices: DataFrame, days: int = VOLATILITY_DAYS, benchmark: str = BENCHMARK_TICKER
) -> DataFrame:
    """Per asset and trading day, the annualised volatility of the last ``days`` daily variations, in percent.

    The sample standard deviation of the daily variations of the row and the
    ``days - 1`` rows before it, times ``sqrt(252) * 100``; NULL unless all
    ``days`` of them are known and finite. The frame is bounded and uses the
    ticker window order of the price table, so it adds no shuffle or sort.
    """
    stocks = prices.where(F.col("ticker") != F.lit(benchmark))
    v = F.col("daily_variation")
    finite = F.when(F.abs(v) != F.lit(float("inf")), v)
    recent = (
        Window.partitionBy("ticker").orderBy("year", "month", "date").rowsBetween(-(days - 1), Window.currentRow)
    )
    measured = stocks.select(
        "date",
        "ticker",
        "daily_variation",
        F.count(finite).over(recent).alias("_known"),
        F.stddev_samp(finite).over(recent).alias("_spread"),
    )
    scale = float(TRADING_DAYS_PER_YEAR) ** 0.5 * 100.0
    return measured.select(
        iso_date("date").alias("date"),
        "ticker",
        "daily_variation",
        F.when(F.col("_known") == F.lit(days), F.col("_spread") * F.lit(scale)).alias("volatility"),
    )
