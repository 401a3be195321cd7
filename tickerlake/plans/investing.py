"""What holding shares would have brought: a market index, saving every month, and the odds of beating the benchmark.

Inputs are the internal price table (``plans.prices.with_returns``): one row
per ticker and day. A close is usable if it is above 0. Windows hold one
ticker's days, or one row per day of the whole market; the calendar bounds
both. The benchmark's growth is one row per day and is joined by broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.sources.landed import BENCHMARK_TICKER


#: A task that follows tickers through time gets about so many rows.
ROWS_PER_TASK = 100_000


def _by_ticker(rows: DataFrame) -> DataFrame:
    """Bring each ticker's rows together, in a number of tasks that grows with the rows.

    Such a task sorts its rows more than once. So its memory depends on
    ``ROWS_PER_TASK``, not on the size of the market. The rows are counted first.
    """
    return rows.repartition(1 + rows.count() // ROWS_PER_TASK, "ticker")


def _up_to_here(*order):
    return Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def benchmark_growth(prices: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """For each day in ``prices``, what 1 put into the benchmark before the first rate has grown to.

    The growth between two days is the ratio of their values; rates lie above -100%.
    """
    rate = F.when(F.col("ticker") == F.lit(benchmark), F.col("daily_variation"))
    days = prices.groupBy("date").agg(F.max(rate).alias("rate"))
    return days.select("date", F.coalesce(F.product(1 + F.col("rate")).over(_up_to_here("date")), F.lit(1.0)).alias("growth"))


def _closes(prices: DataFrame, benchmark: str) -> DataFrame:
    return prices.where((F.col("ticker") != F.lit(benchmark)) & (F.col("close") > 0)).select("ticker", "date", "close")


def market_index(prices: DataFrame, base: float = 100.0, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """A daily index of all assets, weighted by the value traded in the calendar month before.

    The benchmark's level starts at ``base`` with the rate of the index's first
    day. Days on which no asset has both a return and a weight have no row.
    """
    month_before = Window.partitionBy("ticker").orderBy("serial").rangeBetween(-1, -1)
    is_asset = F.col("ticker") != F.lit(benchmark)
    weighted = prices.withColumn("serial", F.col("year") * 12 + F.col("month")).select(
        "date",
        "daily_variation",
        is_asset.alias("is_asset"),
        (is_asset & (F.col("close") > 0) & (F.col("prev_close") > 0)).alias("has_return"),
        F.sum(F.col("close") * F.col("volume")).over(month_before).alias("weight"),
    )
    counts = F.col("has_return") & (F.col("weight") > 0)
    weight = F.when(counts, F.col("weight"))
    days = weighted.groupBy("date").agg(
        F.count_if(counts).alias("assets"),
        (F.sum(weight * F.col("daily_variation")) / F.sum(weight)).alias("mean"),
        F.max(F.when(~F.col("is_asset"), F.col("daily_variation"))).alias("rate"),
    )
    so_far = _up_to_here("date")
    started = days.withColumn("started", F.max(F.col("assets") > 0).over(so_far))
    levels = started.select(
        "date",
        "assets",
        (F.col("mean") * 100).alias("daily_return"),
        (base * F.product(1 + F.col("mean")).over(so_far)).alias("index_level"),
        (base * F.coalesce(F.product(F.when(F.col("started"), 1 + F.col("rate"))).over(so_far), F.lit(1.0))).alias("benchmark_level"),
    )
    return levels.where("assets > 0")


def savings_plan(prices: DataFrame, dividends: DataFrame, deposit: float = 100.0, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """What ``deposit`` a month in each asset has grown to, and the same deposits at the benchmark's rate.

    Shares are bought at a month's first usable close. A dividend buys more of
    them at the first usable close on or after its date, before that day's
    deposit; without such a close it is left out.
    """
    closes = _closes(prices, benchmark).withColumn("amount", F.lit(None).cast("double"))
    paid = dividends.where("amount IS NOT NULL").groupBy("ticker", "date").agg(F.sum("amount").cast("double").alias("amount"))
    events = _by_ticker(closes.unionByName(paid.withColumn("close", F.lit(None).cast("double"))))
    # Backwards in time, the last close seen is the next one to trade at; on the same day the close comes first.
    later = Window.partitionBy("ticker").orderBy(F.desc("date"), F.col("close").isNull())
    bar = F.when(F.col("close").isNotNull(), F.struct("date", "close"))
    placed = events.withColumn("bar", F.last(bar, ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    days = placed.where("bar IS NOT NULL").groupBy("ticker", "bar").agg(F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"))
    days = days.select("ticker", "bar.date", "bar.close", (1 + F.col("amount") / F.col("bar.close")).alias("factor"))
    later = Window.partitionBy("ticker").orderBy(F.desc("date"))
    month = F.trunc("date", "month")
    held = days.select(
        "*",
        # What a share bought on this day has become by reinvesting: the dividends of all later days.
        F.coalesce(F.product("factor").over(later.rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)).alias("becomes"),
        (~month.eqNullSafe(F.lead(month).over(later))).alias("buys"),
    ).join(F.broadcast(benchmark_growth(prices, benchmark)), "date")
    bought = lambda value: F.sum(F.when(F.col("buys"), value))
    return held.groupBy("ticker").agg(
        F.count_if("buys").alias("deposits"),
        F.max("date").alias("as_of"),
        (bought(deposit / F.col("close") * F.col("becomes")) * F.max_by("close", "date")).alias("final_value"),
        (bought(deposit / F.col("growth")) * F.max_by("growth", "date")).alias("benchmark_value"),
    )


def holding_period_odds(prices: DataFrame, months: Sequence[int] = (1, 6, 12, 24), benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """How often each asset beat the benchmark, whichever day it was bought, for some holding periods.

    Every usable close starts a period of each length. It ends at the latest
    usable close up to the day it is due, and counts only if the asset still
    trades on that day or later.
    """
    closes = _by_ticker(_closes(prices, benchmark)).join(F.broadcast(benchmark_growth(prices, benchmark)), "date")
    traded = closes.select("ticker", "date", F.struct("close", "growth").alias("bar"), F.max("date").over(Window.partitionBy("ticker")).alias("last_date"))
    # Each close appears on its own day (0 months) and on the days its periods are due.
    points = traded.select("ticker", "date", "bar", "last_date", F.explode(F.array(*map(F.lit, (0, *months)))).alias("months"))
    points = points.withColumn("date", F.add_months("date", F.col("months"))).where("date <= last_date")
    so_far = Window.partitionBy("ticker").orderBy("date", "months").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ended = points.withColumn("end", F.last(F.when(F.col("months") == 0, F.col("bar")), ignorenulls=True).over(so_far)).where("months > 0")
    gains = ended.select(
        "ticker",
        "months",
        (F.col("end.close") / F.col("bar.close") - 1).alias("gain"),
        (F.col("end.growth") / F.col("bar.growth") - 1).alias("benchmark_gain"),
    )
    return gains.groupBy("ticker", "months").agg(
        F.count("*").alias("periods"),
        F.count_if(F.col("gain") > F.col("benchmark_gain")).alias("beaten"),
        (F.avg(F.col("gain") - F.col("benchmark_gain")) * 100).alias("mean_excess"),
    )
