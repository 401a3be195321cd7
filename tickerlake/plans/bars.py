"""Jobs on the landed daily bars themselves: weekly bars, contradictory bars, and which days to fetch again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions.columns import nan_to_null
from tickerlake.operators.dedupe import keep_first
from tickerlake.schemas import PRICE_HISTORY
from tickerlake.session import materialize
from tickerlake.sinks.publishing import Publication, open_published, publish
from tickerlake.sources.landed import START_DATE, listed_tickers, lower_case_columns


def weekly_bars(price_history: DataFrame, listings: DataFrame, start: dt.date = START_DATE) -> DataFrame:
    """One bar per listed ticker and week (Monday to Sunday) with a known close.

    Of a repeated daily bar the first arrival counts. Open and close come from
    the first and last day that has one; prices are taken as supplied.
    """
    values = ["open", "high", "low", "close", "volume"]
    landed = lower_case_columns(price_history.where(F.col("Date") >= F.lit(start)))
    daily = keep_first(
        landed.select("seq", "date", "ticker", *[nan_to_null(c).alias(c) for c in values]),
        ["date", "ticker"],
        order="seq",
        order_nullable=False,
    )
    known = lambda column: F.when(F.col(column).isNotNull(), F.col("date"))
    weekly = daily.groupBy("ticker", F.date_trunc("week", "date").cast("date").alias("week_start")).agg(
        F.min_by("open", known("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", known("close")).alias("close"),
        F.sum("volume").alias("volume"),
        F.count("close").alias("days"),
    )
    return weekly.where("days > 0").join(listed_tickers(listings).distinct(), "ticker").select(*weekly.columns)


def refetch_ranges(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listed ticker, each unbroken run of trading days without a close.

    Trading days are the days on which any listed ticker has a bar. ``kind``
    tells whether the run lies before the ticker's first close (``leading``),
    after its last (``trailing``), between two (``inner``), or is all there is
    (``whole``). Only the gaps between priced days are formed, never all
    tickers times all days.
    """
    listed = listed_tickers(listings).distinct()
    days = bars.groupBy("date", "ticker").agg(F.count("close").alias("closes")).join(listed, "ticker")
    # One row per trading day, numbered from 1: bounded by the calendar.
    number = F.row_number().over(Window.orderBy("date"))
    calendar = materialize(
        days.select("date").distinct().select("date", number.alias("day"), F.count("*").over(Window.partitionBy()).alias("n_days"))
    )
    priced = days.where("closes > 0").join(F.broadcast(calendar), "date").select("ticker", "day")
    # A row without a day closes each ticker's last run.
    marks = priced.unionByName(listed.withColumn("day", F.lit(None).cast("int")))
    before = F.lag("day", 1, 0).over(Window.partitionBy("ticker").orderBy(F.asc_nulls_last("day")))
    gaps = marks.select("ticker", "day", (before + 1).alias("first"))
    starts = calendar.select(F.col("day").alias("first"), F.col("date").alias("first_date"), "n_days")
    ends = calendar.select(F.col("day").alias("last"), F.col("date").alias("last_date"))
    runs = gaps.join(F.broadcast(starts), "first").withColumn("last", F.coalesce(F.col("day") - 1, F.col("n_days").cast("int")))
    kind = (
        F.when((F.col("first") == 1) & F.col("day").isNull(), "whole")
        .when(F.col("first") == 1, "leading")
        .when(F.col("day").isNull(), "trailing")
        .otherwise("inner")
    )
    return runs.where("last >= first").join(F.broadcast(ends), "last").select(
        "ticker", "first_date", "last_date", (F.col("last") - F.col("first") + 1).cast("bigint").alias("trading_days"), kind.alias("kind")
    )


def broken_rules() -> Column:
    """The names of the rules that a landed bar breaks, as an array.

    A missing close breaks a rule; a comparison with any other missing value breaks none.
    """
    value = {c: nan_to_null(c) for c in ("Open", "High", "Low", "Close", "Volume")}
    outside = lambda c: F.coalesce(value[c] > value["High"], F.lit(False)) | F.coalesce(value[c] < value["Low"], F.lit(False))
    rules = {
        "no_close": value["Close"].isNull(),
        # The least of several values is the least of those that are known.
        "not_positive": F.least(*[value[c] for c in ("Open", "High", "Low", "Close")]) <= 0,
        "negative_volume": value["Volume"] < 0,
        "high_below_low": value["High"] < value["Low"],
        "open_outside": outside("Open"),
        "close_outside": outside("Close"),
    }
    return F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))


def quarantine_bars(
    spark: SparkSession, price_history: DataFrame, listings: DataFrame, place: str, start: dt.date = START_DATE
) -> DataFrame:
    """Publish the listed tickers' bars at ``place``, sound ones as ``sound_bars`` and others as ``quarantined_bars``.

    Every bar goes to one of the two tables, unchanged. Returns ``seq``,
    ``ticker``, ``date`` and ``rule`` for each rule that a quarantined bar breaks.
    """
    bars = price_history.where(F.col("Date") >= F.lit(start)).join(listed_tickers(listings).withColumnRenamed("ticker", "Ticker"), "Ticker", "left_semi")
    sound = F.size(broken_rules()) == 0
    tables = {"sound_bars": bars.where(sound), "quarantined_bars": bars.where(~sound)}
    publish(spark, place, {name: Publication(rows, PRICE_HISTORY) for name, rows in tables.items()})
    quarantined = open_published(spark, place, "quarantined_bars")
    return quarantined.select("seq", F.col("Ticker").alias("ticker"), F.col("Date").alias("date"), F.explode(broken_rules()).alias("rule"))
