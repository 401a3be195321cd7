"""Streams over bars that arrive shuffled, in many batches, with a stop and restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tickerlake import jobs, streaming
from tickerlake.plans import duckdb_sql as ref
from tickerlake.plans.prices import with_returns
from tickerlake.sources.landed import read_landed
from tickerlake.streaming import months
from tickerlake.streaming.tables import KeyedTable


def _shuffled_parts(spark, root: str, parts: int) -> list[str]:
    scratch = tempfile.mkdtemp(prefix="tickerlake-landing-")
    bars = read_landed(spark, root, "price_history")
    bars.repartition(parts, F.rand(7)).write.parquet(f"{scratch}/parts")
    return sorted(glob.glob(f"{scratch}/parts/part-*.parquet"))


def test_streams_survive_restart_and_any_arrival_order(spark):
    root = data_dir("odd")
    files = _shuffled_parts(spark, root, 6)
    landing = tempfile.mkdtemp(prefix="tickerlake-landed-")
    target = f"{landing}/price_history.parquet"
    os.makedirs(target)
    sources = jobs.Sources(spark, root)
    tables = streaming.StreamTables(tempfile.mkdtemp(prefix="tickerlake-streams-"))

    for name in files[:3]:
        shutil.copy(name, target)
    streaming.run_bar_streams(spark, target, sources.listings, sources.rates, tables, max_files_per_trigger=1)
    first_batches = len(glob.glob(f"{tables.kept}/batch_id=*"))
    assert first_batches == 3

    # The stream stops; the rest of the bars land; a new run resumes from the checkpoint.
    for name in files[3:]:
        shutil.copy(name, target)
    streaming.run_bar_streams(spark, target, sources.listings, sources.rates, tables, max_files_per_trigger=1)
    assert len(glob.glob(f"{tables.kept}/batch_id=*")) == 6

    assert_same_rows(streaming.read_kept_bars(spark, tables), root, ref.STREAM_HISTORY_DEDUPE_SQL)
    assert_same_rows(streaming.read_duplicate_keys(spark, tables), root, ref.STREAM_DUPLICATE_PRICES_SQL)
    assert_same_rows(streaming.read_stream_prices(spark, tables), root, ref.STREAM_BUILD_PRICES_SQL)


def test_rerunning_with_nothing_new_changes_nothing(spark):
    root = data_dir("sf0.001")
    files = _shuffled_parts(spark, root, 2)
    landing = tempfile.mkdtemp(prefix="tickerlake-landed-")
    target = f"{landing}/price_history.parquet"
    os.makedirs(target)
    for name in files:
        shutil.copy(name, target)
    sources = jobs.Sources(spark, root)
    tables = streaming.StreamTables(tempfile.mkdtemp(prefix="tickerlake-streams-"))
    streaming.run_bar_streams(spark, target, sources.listings, sources.rates, tables)
    before = sorted(streaming.read_stream_prices(spark, tables).collect())
    streaming.run_bar_streams(spark, target, sources.listings, sources.rates, tables)
    assert sorted(streaming.read_stream_prices(spark, tables).collect()) == before


def test_quotes_survive_restart_late_bars_and_merged_batches(spark):
    root = data_dir("odd")
    files = _shuffled_parts(spark, root, 7)
    target = tempfile.mkdtemp(prefix="tickerlake-landed-") + "/price_history.parquet"
    os.makedirs(target)
    sources = jobs.Sources(spark, root)
    place = tempfile.mkdtemp(prefix="tickerlake-streams-")
    for part in (files[:4], files[4:]):
        for name in part:
            shutil.copy(name, target)
        # A restart knows nothing but the folder.
        tables = streaming.StreamTables(place)
        for table in (tables.kept_bars, tables.summaries, tables.quotes, tables.month_rows):
            table.merge_every = 2
        streaming.run_bar_streams(
            spark, target, sources.listings, sources.rates, tables, max_files_per_trigger=1, count=False, quotes=True
        )
    assert_same_rows(streaming.read_latest_quotes(spark, tables), root, ref.STREAM_LATEST_QUOTES_SQL)
    assert_same_rows(streaming.read_stream_prices(spark, tables), root, ref.STREAM_BUILD_PRICES_SQL)


def _bars(spark, rows):
    return spark.createDataFrame([(dt.date.fromisoformat(d), t, c, 1.0) for d, t, c in rows], "date date, ticker string, close double, volume double")


def test_months_measured_apart_give_the_returns_of_the_whole(spark):
    closes = {"A": [None, 10.0, 0.0, 5.0, 6.0, None, 7.0, 7.5, 8.0], "B": [4.0, 5.0, 6.0, None, None, 2.0, 3.0, 3.3, None], "C": [0.0, 0.0, 1.0, 2.0, 0.0, 1.0, 2.0, 0.0, 0.0]}
    days = ["2022-11-30", "2022-12-01", "2022-12-02", "2022-12-30", "2023-01-02", "2023-01-31", "2023-02-01", "2023-02-02", "2023-04-03"]
    kept = _bars(spark, [(d, t, c) for t, own in closes.items() for d, c in zip(days, own)])
    rows = months.month_rows(kept)
    summaries = months.summarize_months(rows)
    found = {(r.date, r.ticker): r for r in months.prices_from_months(rows, summaries).collect()}
    whole = with_returns(kept.withColumn("daily_variation", F.lit(None).cast("double"))).collect()
    assert len(whole) == len(found) == 27
    for r in whole:
        other = found[r.date, r.ticker]
        for column in r.asDict():
            assert other[column] == pytest.approx(r[column]), (r.date, r.ticker, column)
    quotes = {r.ticker: r for r in months.quotes_from_months(summaries).collect()}
    for ticker, own in closes.items():
        last = max((r for r in whole if r.ticker == ticker and r.close is not None), key=lambda r: r.date)
        assert quotes[ticker].year_accumulated_variation == pytest.approx(last.year_accumulated_variation)
        assert (quotes[ticker].date, quotes[ticker].close) == (last.date, last.close)


def test_a_keyed_table_of_many_batches_stays_small(spark, tmp_path):
    table = KeyedTable(f"{tmp_path}/t", T.StructType().add("k", "long").add("v", "long"), ["k"], merge_every=3)
    assert table.read(spark).count() == 0
    for batch in range(12):
        for _ in range(2):  # every batch runs twice
            table.update(spark.range(5).selectExpr("id + 1 AS k", f"{batch} AS v").where(f"k != {batch % 4 + 1}"), batch)
        held = {r.k: r.v for r in table.read(spark).collect()}
        assert all(held[k] == (batch if k != batch % 4 + 1 else batch - 1) for k in held) and len(held) == (4 if batch == 0 else 5)
    stored = spark.read.parquet(*glob.glob(f"{tmp_path}/t/*=*")).count()
    assert stored <= 5 * 6 and len(glob.glob(f"{tmp_path}/t/snapshot=*")) <= 2


def test_a_stream_without_bars_leaves_empty_tables(spark):
    target = tempfile.mkdtemp(prefix="tickerlake-landed-") + "/price_history.parquet"
    os.makedirs(target)
    sources = jobs.Sources(spark, data_dir("sf0.001"))
    tables = streaming.StreamTables(tempfile.mkdtemp(prefix="tickerlake-streams-"))
    streaming.run_bar_streams(spark, target, sources.listings, sources.rates, tables, quotes=True)
    assert streaming.read_latest_quotes(spark, tables).count() == streaming.read_duplicate_keys(spark, tables).count() == 0
    assert streaming.read_stream_prices(spark, tables).where("ticker != 'CDI'").count() == 0
