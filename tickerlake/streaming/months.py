"""Returns kept month by month, so that a late bar touches one month of one ticker.

A month's rows are measured on their own: each close against the one before it
in the month, compounded from the month's first row. What crosses into a month
is small: the last close before it and the growth of the year so far. Both
follow from one summary a month, so they are added when the table is read, and
nothing that was written for other months has to change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.columns import calendar_part, price_ratio

MONTH = ["ticker", "year", "month"]
#: ``ratio`` and ``growth`` start anew each month: the first row has no ratio and a growth of 1.
_MONTH_KEY = T.StructType().add("ticker", "string").add("year", "long").add("month", "long")
#: ``ratio`` and ``growth`` start anew each month: the first row has no ratio and a growth of 1.
_MEASURED = T.StructType().add("date", "date").add("close", "double").add("ratio", "double").add("growth", "double").add("first", "boolean")
MONTH_ROWS = T.StructType([*_MONTH_KEY, *_MEASURED]).add("volume", "double").add("prev_close", "double")
SUMMARIES = T.StructType([*_MONTH_KEY]).add("first_close", "double").add("last_close", "double").add("growth", "double").add("known", _MEASURED)
QUOTES = T.StructType().add("ticker", "string").add("date", "date").add("close", "double").add("year_accumulated_variation", "double")


def month_rows(kept: DataFrame) -> DataFrame:
    """Measure whole months of kept bars (``date``, ``ticker``, ``close``, ``volume``) by themselves."""
    order = Window.partitionBy(*MONTH).orderBy("date")
    rows = kept.select("*", calendar_part("year", "date").alias("year"), calendar_part("month", "date").alias("month"))
    rows = rows.withColumns({"prev_close": F.lag("close").over(order), "first": F.row_number().over(order) == 1})
    rows = rows.withColumn("ratio", price_ratio("close", "prev_close"))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("growth", F.coalesce(F.product("ratio").over(upto), F.lit(1.0))).select(*MONTH_ROWS.fieldNames())


def summarize_months(rows: DataFrame) -> DataFrame:
    """One row a month: its outer closes, its growth and its latest row with a known close."""
    row = F.struct(*_MEASURED.fieldNames())
    return rows.groupBy(*MONTH).agg(
        F.min_by("close", "date").alias("first_close"),
        F.max_by("close", "date").alias("last_close"),
        F.max_by("growth", "date").alias("growth"),
        F.max_by(row, F.when(F.col("close").isNotNull(), F.col("date"))).alias("known"),
    )


def carried(summaries: DataFrame) -> DataFrame:
    """Add to each month ``before``, the last close before it, ``entry``, the ratio across its start, and ``carry``.

    ``carry`` is the growth of the year before the month. A ticker has one row a
    month, so its window is bounded by the calendar.
    """
    order = Window.partitionBy("ticker").orderBy("year", "month")
    months = summaries.withColumn("before", F.lag("last_close").over(order))
    months = months.withColumn("entry", price_ratio("first_close", "before"))
    earlier = Window.partitionBy("ticker", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.coalesce("entry", F.lit(1.0)) * F.col("growth")
    return months.withColumn("carry", F.coalesce(F.product(whole).over(earlier), F.lit(1.0)))


def _percent(growth: Column, ratio: Column) -> Column:
    return F.when(ratio.isNotNull() & ~F.isnan(growth), (growth - 1) * 100)


def prices_from_months(rows: DataFrame, summaries: DataFrame) -> DataFrame:
    """The price table with its returns, ``date`` as a DATE."""
    months = carried(summaries).select(*MONTH, "before", "entry", "carry")
    joined = rows.join(months, MONTH)
    ratio = F.when(F.col("first"), F.col("entry")).otherwise(F.col("ratio"))
    in_month = F.coalesce("entry", F.lit(1.0)) * F.col("growth")
    return joined.select(
        "date",
        "ticker",
        "close",
        "volume",
        (ratio - 1).alias("daily_variation"),
        F.when(F.col("first"), F.col("before")).otherwise(F.col("prev_close")).alias("prev_close"),
        F.coalesce(ratio, F.lit(1.0)).alias("daily_factor"),
        "year",
        "month",
        calendar_part("day", "date").alias("day"),
        _percent(in_month, ratio).alias("month_accumulated_variation"),
        _percent(F.col("carry") * in_month, ratio).alias("year_accumulated_variation"),
    )


def quotes_from_months(summaries: DataFrame) -> DataFrame:
    """Each ticker's latest known close, with its date and year-to-date return."""
    months = carried(summaries).where("known.date IS NOT NULL")
    ratio = F.when(F.col("known.first"), F.col("entry")).otherwise(F.col("known.ratio"))
    growth = F.col("carry") * F.coalesce("entry", F.lit(1.0)) * F.col("known.growth")
    quote = F.struct("known.date", "known.close", _percent(growth, ratio).alias("year_accumulated_variation"))
    return months.groupBy("ticker").agg(F.max_by(quote, "known.date").alias("quote")).select("ticker", "quote.*")
