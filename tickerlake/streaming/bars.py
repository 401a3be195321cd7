"""Daily bars as a stream: kept bars, repeated keys, prices and quotes, late bars included.

Bars may arrive in any order and in many micro-batches. Two stateful
aggregations keyed by ``(date, ticker)`` carry the running answer in the
state store:

- the kept bar of each key: ``min(seq)`` and the close and volume of that row
  (``min_by``), so a late copy with a smaller ``seq`` replaces the kept one and
  a later copy never does;
- the delivery count and the first and last ``seq`` of each key.

Both run in update mode over the bars of every ticker (repeats are combined
before any shuffle), and ``foreachBatch`` writes the changed keys of listed
tickers to tables that accept repeated batches (see ``tables``). So the tables
hold no lost or doubled rows after a stop and restart from the checkpoint.

Prices and quotes follow the kept bars. A batch measures the months it touched
anew and leaves all others alone (see ``months``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake import schemas
from tickerlake.functions.columns import calendar_part, iso_date
from tickerlake.plans.prices import PRICE_COLUMNS, dedupe_prices, format_prices, union_prices, with_returns
from tickerlake.sources.landed import START_DATE, landed_bars, listed_tickers
from tickerlake.streaming.months import (
    MONTH,
    MONTH_ROWS,
    QUOTES,
    SUMMARIES,
    month_rows,
    prices_from_months,
    quotes_from_months,
    summarize_months,
)
from tickerlake.streaming.tables import KeyedTable

KEPT = T.StructType([*schemas.HISTORY]).add("year", "long").add("month", "long")
DUPLICATES = T.StructType().add("date", "date").add("ticker", "string").add("copies", "long").add("first_seq", "long").add("last_seq", "long")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamTables:
    """One streaming deployment: its checkpoint and its tables under ``root``."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def kept(self) -> str:
        return f"{self.root}/kept_bars"

    @property
    def benchmark(self) -> str:
        return f"{self.root}/benchmark_prices"

    @cached_property
    def kept_bars(self) -> KeyedTable:
        """The bar of each date and ticker, with a folder for each month of the calendar."""
        return KeyedTable(self.kept, KEPT, ["date", "ticker"], partition_by=["year", "month"])

    @cached_property
    def duplicate_keys(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/duplicate_keys", DUPLICATES, ["date", "ticker"])

    @cached_property
    def month_rows(self) -> KeyedTable:
        """Daily rows, replaced a month of a ticker at a time."""
        return KeyedTable(f"{self.root}/month_rows", MONTH_ROWS, MONTH, groups=True)

    @cached_property
    def summaries(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/month_summaries", SUMMARIES, MONTH)

    @cached_property
    def quotes(self) -> KeyedTable:
        return KeyedTable(f"{self.root}/latest_quotes", QUOTES, ["ticker"])


def stream_source_path(path: str) -> str:
    """A file-stream path for a landed table given as a file or a folder.

    Spark's file stream source needs a folder or a glob; a one-character
    class on the last letter turns the name into a glob that matches exactly
    this entry, whether it is a single file or a folder of part files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def bar_stream(
    spark: SparkSession,
    price_history_path: str,
    start: dt.date = START_DATE,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming scan of landed bars from ``start`` on, lower-case names, NaN as NULL.

    The stream is not restricted to listed tickers: the stateful aggregations
    combine repeated deliveries first, and each micro-batch's changed keys are
    joined to the listings afterwards, so a hot ticker is never shuffled raw.
    """
    reader = spark.readStream.schema(schemas.PRICE_HISTORY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(stream_source_path(price_history_path))
    return landed_bars(raw, start)


def _kept_state(bars: DataFrame) -> DataFrame:
    return bars.groupBy("date", "ticker").agg(
        F.min("seq").alias("seq"),
        F.min_by("close", "seq").alias("close"),
        F.min_by("volume", "seq").alias("volume"),
    )


def _copies_state(bars: DataFrame) -> DataFrame:
    return bars.groupBy("date", "ticker").agg(
        F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )


def read_kept_bars(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """One row per ``(date, ticker)``: the bar with the smallest ``seq`` delivered so far."""
    return tables.kept_bars.read(spark).select("seq", "date", "ticker", "close", "volume")


def read_duplicate_keys(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Keys delivered two or more times, with their count and first and last ``seq``."""
    return tables.duplicate_keys.read(spark).where(F.col("copies") >= 2)


def read_stream_prices(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """The streamed price table, benchmark included."""
    stocks = format_prices(prices_from_months(tables.month_rows.read(spark), tables.summaries.read(spark)))
    benchmark = spark.read.parquet(tables.benchmark).select(*PRICE_COLUMNS)
    return stocks.unionByName(benchmark)


def read_latest_quotes(spark: SparkSession, tables: StreamTables) -> DataFrame:
    """Each asset's latest known close with its date and year-to-date return."""
    return tables.quotes.read(spark).withColumn("date", iso_date("date"))


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def _publish_benchmark(rates: DataFrame, tables: StreamTables, benchmark: str) -> None:
    """The benchmark rows do not depend on the bars; write them once per run, replacing any copy."""
    stacked = union_prices(_empty(rates.sparkSession, schemas.HISTORY), rates)
    rows = with_returns(dedupe_prices(stacked), benchmark)
    format_prices(rows).write.mode("overwrite").parquet(tables.benchmark)


def _listed(changed: DataFrame, listed: DataFrame) -> DataFrame:
    return changed.join(listed, "ticker", "inner").select(*changed.columns)


def _keep_batch(tables: StreamTables, listed: DataFrame, prices: bool, quotes: bool):
    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        parts = {part: calendar_part(part, "date") for part in ("year", "month")}
        tables.kept_bars.update(_listed(changed, listed).withColumns(parts), batch_id)
        if not (prices or quotes):
            return
        # Read back what was written instead of using ``changed`` again, which
        # would run the stateful aggregation of this batch a second time.
        touched = tables.kept_bars.batch(spark, batch_id).select(*MONTH).distinct()
        # At most the months of the calendar; the folders of all others are left unread.
        calendar = [(r["year"], r["month"]) for r in touched.select("year", "month").distinct().collect()]
        if not calendar:
            return
        in_calendar = F.struct("year", "month").isin([F.struct(F.lit(y).cast("bigint"), F.lit(m).cast("bigint")) for y, m in calendar])
        years = F.col("year").isin(sorted({y for y, _ in calendar})) & F.col("month").isin(sorted({m for _, m in calendar}))
        kept = tables.kept_bars.read(spark, batch_id).where(years & in_calendar).join(touched, MONTH, "left_semi")
        rows = month_rows(kept.drop("year", "month"))
        if prices:
            tables.month_rows.update(rows, batch_id)
            rows = tables.month_rows.batch(spark, batch_id)
        tables.summaries.update(summarize_months(rows), batch_id)
        if quotes:
            summaries = tables.summaries.read(spark, batch_id).join(touched.select("ticker").distinct(), "ticker", "left_semi")
            tables.quotes.update(quotes_from_months(summaries), batch_id)

    return apply


def run_bar_streams(
    spark: SparkSession,
    price_history_path: str,
    listings: DataFrame,
    rates: DataFrame,
    tables: StreamTables,
    benchmark: str = "CDI",
    max_files_per_trigger: int | None = None,
    keep: bool = True,
    count: bool = True,
    prices: bool = True,
    quotes: bool = False,
) -> None:
    """Run (or resume) the stateful streams until the bars available now are processed.

    ``keep`` runs the kept-bars stream, which with ``prices`` and ``quotes`` also
    maintains the price table and the latest quotes; ``count`` runs the repeated-keys stream. Progress is committed in
    ``tables.checkpoint``: a stopped run restarted with the same ``tables``
    continues after the last committed batch. The state store is RocksDB,
    which keeps state on the executors' local disks with changelog
    checkpoints, so a large key count does not live on the heap.
    """
    callers_provider = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB_PROVIDER)
    bars = bar_stream(spark, price_history_path, max_files_per_trigger=max_files_per_trigger)
    listed = listed_tickers(listings).distinct()
    queries = []
    if keep:
        if prices:
            _publish_benchmark(rates, tables, benchmark)
        queries.append(
            _kept_state(bars)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{tables.checkpoint}/kept")
            .foreachBatch(_keep_batch(tables, listed, prices, quotes))
            .trigger(availableNow=True)
            .start()
        )
    if count:
        queries.append(
            _copies_state(bars)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{tables.checkpoint}/copies")
            .foreachBatch(lambda df, batch_id: tables.duplicate_keys.update(_listed(df, listed), batch_id))
            .trigger(availableNow=True)
            .start()
        )
    # A started stream keeps the settings it began with.
    if callers_provider is None:
        spark.conf.unset(STATE_STORE)
    else:
        spark.conf.set(STATE_STORE, callers_provider)
    for query in queries:
        query.awaitTermination()
