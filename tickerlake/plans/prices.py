"""The unified daily price table: stock bars plus benchmark rates, with returns.

Plan shape. Keep-first (``dedupe_prices``, and ``kept_landed_prices`` for raw
bars) is one hash aggregation on ``(date, ticker)``, combined map-side, so
repeated deliveries of a bar collapse before the shuffle; raw bars are joined
to the listed tickers only after it. ``with_returns`` then needs every row of a ticker in date order. All its
windows are keyed by ``ticker`` (alone, with ``year``, or with ``year`` and
``month``) and ordered by ``(year, month, date)`` inside their partition, which
sorts the same way as ``date``; so the three window specs share one exchange on
``ticker`` and one sort. After deduplication a ticker holds one row per trading
day, so window partitions are bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import calendar_part, growth, growth_to_percent, iso_date, price_ratio
from tickerlake.operators.dedupe import count_copies, duplicate_rows, keep_first
from tickerlake.sources.landed import BENCHMARK_TICKER, START_DATE, landed_bars, listed_tickers

HISTORY_SOURCE = "history"
RATES_SOURCE = "rates"

PRICE_COLUMNS = [
    "date",
    "ticker",
    "close",
    "volume",
    "daily_variation",
    "prev_close",
    "daily_factor",
    "year",
    "month",
    "day",
    "month_accumulated_variation",
    "year_accumulated_variation",
]


def union_prices(history: DataFrame, rates: DataFrame) -> DataFrame:
    """Stack scanned bars and benchmark rates by column name, tagging each row's ``source``.

    History rows get a NULL ``daily_variation``; rate rows get NULL
    ``close``, ``volume`` and ``seq``. Nothing is removed.
    """
    bars = history.select(
        "date",
        "ticker",
        "close",
        "volume",
        F.lit(None).cast("double").alias("daily_variation"),
        "seq",
        F.lit(HISTORY_SOURCE).alias("source"),
    )
    benchmark = rates.select(
        "date",
        "ticker",
        F.lit(None).cast("double").alias("close"),
        F.lit(None).cast("double").alias("volume"),
        "daily_variation",
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(RATES_SOURCE).alias("source"),
    )
    return bars.unionByName(benchmark)


def duplicate_prices(stacked: DataFrame) -> DataFrame:
    """Every stacked row whose ``(date, ticker)`` occurs twice or more, with ``copies``."""
    return duplicate_rows(stacked, ["date", "ticker"]).select("date", "ticker", "seq", "copies")


def duplicate_landed_prices(
    price_history: DataFrame, listings: DataFrame, rates: DataFrame, start: dt.date = START_DATE
) -> DataFrame:
    """``duplicate_prices`` of the scanned bars and the rates, counted before the listing join.

    Copies per key are counted on the raw bars from ``start`` (combined
    map-side), restricted to listed tickers, added to the rate rows' counts,
    and the repeated keys are joined back to the bar and rate rows. The rows of
    a very frequent key are spread over tasks by adaptive skew-join splitting.
    """
    bars = landed_bars(price_history, start).select("date", "ticker", "seq")
    listed = listed_tickers(listings).distinct()
    bar_counts = count_copies(bars, ["date", "ticker"]).join(listed, "ticker", "inner")
    rate_rows = rates.select("date", "ticker", F.lit(None).cast("bigint").alias("seq"))
    counts = bar_counts.unionByName(count_copies(rate_rows, ["date", "ticker"]))
    repeated = counts.groupBy("date", "ticker").agg(F.sum("copies").alias("copies")).where(F.col("copies") > 1)
    rows = bars.unionByName(rate_rows)
    return rows.join(repeated, ["date", "ticker"], "inner").select("date", "ticker", "seq", "copies")


def dedupe_prices(stacked: DataFrame) -> DataFrame:
    """One whole row per ``(date, ticker)``: history rows first, then the smallest ``seq``.

    History rows always carry a ``seq`` and rate rows never do, so ordering by
    ``seq`` with unordered rows last is exactly "history before rates, then
    first arrival".
    """
    kept = keep_first(stacked.drop("source"), ["date", "ticker"], order="seq")
    return kept.select("date", "ticker", "close", "volume", "daily_variation", "seq")


def kept_landed_prices(
    price_history: DataFrame,
    listings: DataFrame,
    rates: DataFrame,
    start: dt.date = START_DATE,
    benchmark: str = BENCHMARK_TICKER,
) -> DataFrame:
    """``dedupe_prices`` of the scanned bars and the rates, planned for skewed raw bars.

    The same rows as ``dedupe_prices(union_prices(scan_history(...), rates))``,
    in a different order of work: bars from ``start`` are deduplicated first,
    combined map-side, and only then joined to the listed tickers. A ticker
    polled many times a day therefore reaches the join as one row per day,
    whether the listed side is broadcast or shuffled; joining first would
    shuffle every raw delivery by ticker, putting all of a hot ticker's rows in
    one task. An inner join to the distinct listed tickers is used because a
    semi join would be pushed back below the aggregation. Rate rows are added
    for the dates on which no bar of the benchmark ticker exists ("history
    before rates").
    """
    bars = landed_bars(price_history, start)
    # seq is never NULL in landed bars, so the keep-first needs no fallback order.
    firsts = keep_first(bars, ["date", "ticker"], order="seq", order_nullable=False)
    listed = listed_tickers(listings).distinct()
    kept_bars = firsts.join(listed, "ticker", "inner")
    benchmark_days = kept_bars.where(F.col("ticker") == F.lit(benchmark)).select("date", "ticker")
    # A day's rate may have landed twice, its date spelt in two ways; it must not compound twice.
    daily = rates.groupBy("date").agg(F.min("ticker").alias("ticker"), F.min("daily_variation").alias("daily_variation"))
    rate_rows = daily.join(benchmark_days, ["date", "ticker"], "left_anti")
    return kept_bars.select(
        "date", "ticker", "close", "volume", F.lit(None).cast("double").alias("daily_variation"), "seq"
    ).unionByName(
        rate_rows.select(
            "date",
            "ticker",
            F.lit(None).cast("double").alias("close"),
            F.lit(None).cast("double").alias("volume"),
            "daily_variation",
            F.lit(None).cast("bigint").alias("seq"),
        )
    )


def with_returns(
    kept: DataFrame, benchmark: str = BENCHMARK_TICKER, ordered: bool = False
) -> DataFrame:
    """Add previous close, daily factor and variation, calendar parts and compounded returns.

    ``kept`` has one row per ``(date, ticker)`` with ``date`` as a DATE. The
    previous close is the previous row's close (not the previous calendar
    day), across month and year ends and without skipping NULLs. The
    benchmark keeps its given rate as ``daily_variation`` and a factor of 1.
    Month- and year-to-date returns compound the non-null variations in percent.

    Without ``ordered`` Spark adds the hash exchange on ``ticker`` the windows
    need, or reuses the input's partitioning when it is already by ticker
    (after a shuffled join on ticker). With ``ordered`` the rows are
    range-partitioned by ticker instead, so the single shuffle that feeds the
    windows also leaves the output globally ordered by ticker and date.
    """
    staged = kept.select(
        "date",
        "ticker",
        "close",
        "volume",
        F.col("daily_variation").alias("_given_variation"),
        calendar_part("year", "date").alias("year"),
        calendar_part("month", "date").alias("month"),
        calendar_part("day", "date").alias("day"),
    )
    if ordered:
        staged = staged.repartitionByRange("ticker")
    by_ticker = Window.partitionBy("ticker").orderBy("year", "month", "date")
    stepped = staged.withColumn("prev_close", F.lag("close").over(by_ticker))
    ratio = price_ratio("close", "prev_close")
    is_benchmark = F.col("ticker") == F.lit(benchmark)
    stepped = stepped.select(
        "*",
        F.when(is_benchmark, F.lit(1.0)).otherwise(F.coalesce(ratio, F.lit(1.0))).alias("daily_factor"),
        F.when(is_benchmark, F.col("_given_variation"))
        .otherwise(ratio - F.lit(1.0))
        .alias("daily_variation"),
    ).drop("_given_variation")
    month_to_date = (
        Window.partitionBy("ticker", "year", "month")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    year_to_date = (
        Window.partitionBy("ticker", "year")
        .orderBy("month", "date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    grown = stepped.select(
        "*",
        growth("daily_variation", month_to_date).alias("_month_growth"),
        growth("daily_variation", year_to_date).alias("_year_growth"),
    )
    # The windows leave each partition sorted by (ticker, year, month, date),
    # which is (ticker, date) order, so the ordered output needs no extra sort.
    return grown.select(
        "date",
        "ticker",
        "close",
        "volume",
        "daily_variation",
        "prev_close",
        "daily_factor",
        "year",
        "month",
        "day",
        growth_to_percent("daily_variation", "_month_growth").alias("month_accumulated_variation"),
        growth_to_percent("daily_variation", "_year_growth").alias("year_accumulated_variation"),
    )


def format_prices(prices: DataFrame) -> DataFrame:
    """The published shape: ``date`` as ``yyyy-MM-dd`` text, columns in table order."""
    return prices.select(*[iso_date("date").alias("date") if c == "date" else c for c in PRICE_COLUMNS])


def price_table(
    history: DataFrame, rates: DataFrame, benchmark: str = BENCHMARK_TICKER, ordered: bool = False
) -> DataFrame:
    """Deduplicated stock and benchmark rows with returns; ``date`` stays a DATE."""
    return with_returns(dedupe_prices(union_prices(history, rates)), benchmark, ordered)


def build_prices(history: DataFrame, rates: DataFrame, benchmark: str = BENCHMARK_TICKER) -> DataFrame:
    """The published price table from scanned bars, ordered by ticker and then date."""
    return format_prices(price_table(history, rates, benchmark, ordered=True))


def build_landed_prices(
    price_history: DataFrame, listings: DataFrame, rates: DataFrame, benchmark: str = BENCHMARK_TICKER
) -> DataFrame:
    """The published price table straight from the landed bars (see ``kept_landed_prices``)."""
    kept = kept_landed_prices(price_history, listings, rates, benchmark=benchmark)
    return format_prices(with_returns(kept, benchmark, ordered=True))
