"""Published tables: replaced together or not at all, compared between releases, described and asked."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.compare import assert_same_rows
from tests.conftest import data_dir
from tickerlake import jobs
from tickerlake.plans import duckdb_sql as ref
from tickerlake.sinks import Publication, compare_releases, compare_rows, open_published, publish
from tickerlake.sinks.publishing import differing_parts

SCHEMA = T.StructType([T.StructField("k", T.LongType(), False, {"comment": "The key"}), T.StructField("v", T.DoubleType()), T.StructField("y", T.LongType(), True, {"comment": "The year"})])


def table(spark, rows, schema="k long, v double, y long") -> Publication:
    return Publication(spark.createDataFrame(rows, schema), SCHEMA, ["y"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_between_two_publications(spark, folder, tmp_path):
    root = data_dir(folder)
    assert_same_rows(jobs.republish_changes(spark, root, place=f"{tmp_path}/p"), root, ref.REPUBLISH_CHANGES_SQL)
    # What is left behind is the second run's table, whole.
    assert_same_rows(open_published(spark, f"{tmp_path}/p", "prices"), root, ref.BUILD_PRICES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_columns_are_described_and_counted(spark, folder):
    root = data_dir(folder)
    described = jobs.describe_published_tables(spark, root)
    assert_same_rows(described.drop("description"), root, ref.PUBLISHED_COLUMNS_SQL)
    texts = {(r.table_name, r.column_name): r.description for r in described.collect()}
    assert len(texts) == 22 and all(t and t.strip() for t in texts.values())
    assert "percent" in texts["prices", "year_accumulated_variation"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stated_questions_are_answered_from_published_tables(spark, folder, tmp_path):
    root = data_dir(folder)
    first = jobs.answer_stated_questions(spark, root, place=f"{tmp_path}/p")
    assert_same_rows(first, root, ref.ANSWER_STATED_QUESTIONS_SQL)
    later = {r.question: r for r in jobs.ask_published(spark, f"{tmp_path}/p", 2023).collect()}
    best = jobs.return_extremes(spark, root, year=2023).where("direction = 'best'").first()
    assert (later["best_return"].answer, later["best_return"].value) == (best.ticker, pytest.approx(best.period_return))
    none = {r.question: (r.answer, r.value) for r in jobs.ask_published(spark, f"{tmp_path}/p", 1990).collect()}
    assert none["best_return"] == none["worst_return"] == none["outperformers"] == (None, None)
    assert none["top_sector"] == (later["top_sector"].answer, later["top_sector"].value)


def test_a_year_is_read_from_its_own_folder(spark, tmp_path):
    jobs.publish_tables(spark, data_dir("sf0.001"), place=f"{tmp_path}/p")
    in_year = open_published(spark, f"{tmp_path}/p", "prices").where(F.col("year") == 2023).select("ticker")
    plan = in_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "ReadSchema: struct<ticker:string>" in plan
    files = [f for f in in_year.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]]
    assert files and all("year=2023" in f for f in files)


def test_a_release_replaces_whole_tables_and_keeps_the_one_before(spark, tmp_path):
    place = f"{tmp_path}/p"
    assert publish(spark, place, {"a": table(spark, [(1, 1.0, 2022), (2, float("inf"), None), (3, None, 1)])}) == 1
    assert publish(spark, place, {"a": table(spark, [(2, float("inf"), None), (3, 0.0, 1), (4, None, 1)])}) == 2
    read = open_published(spark, place, "a")
    assert read.count() == 3 and [f.metadata.get("comment") for f in read.schema] == ["The key", None, "The year"]
    assert sorted((r.k, r.change) for r in compare_releases(spark, place, "a", ["k"]).collect()) == [(1, "removed"), (3, "changed"), (4, "added")]
    assert publish(spark, place, {"a": table(spark, [])}) == 3
    assert open_published(spark, place, "a").count() == 0 and open_published(spark, place, "a", 1).count() == 3
    with pytest.raises(LookupError):
        open_published(spark, place, "b")


def test_only_parts_that_differ_are_compared_row_by_row(spark):
    rows = [(k, float(k), y) for k in range(5000) for y in (2022, 2023)]
    changed = {(7, 2022): (7, None, 2022), (8, 2023): (8, 8.5, 2023)}
    old = spark.createDataFrame(rows, "k long, v double, y long")
    new = spark.createDataFrame([changed.get((k, y), (k, v, y)) for k, v, y in rows if k != 9] + [(5000, 1.0, 2023)], old.schema)
    parts = differing_parts(old, new, ["k", "y"], within=["y"])
    assert all(0 < part.count() < 100 for part in parts)
    found = sorted((r.k, r.y, r.change) for r in compare_rows(*parts, ["k", "y"]).collect())
    assert found == [(7, 2022, "changed"), (8, 2023, "changed"), (9, 2022, "removed"), (9, 2023, "removed"), (5000, 2023, "added")]


def test_a_value_that_moves_to_another_column_is_a_change(spark, tmp_path):
    declared = T.StructType([T.StructField("k", T.LongType(), False), T.StructField("a", T.DoubleType()), T.StructField("b", T.DoubleType())])
    for row in [(1, 5.0, None), (1, None, 5.0)]:
        publish(spark, f"{tmp_path}/p", {"t": Publication(spark.createDataFrame([row], "k long, a double, b double"), declared)})
    assert [(r.k, r.change) for r in compare_releases(spark, f"{tmp_path}/p", "t", ["k"]).collect()] == [(1, "changed")]


def test_doubles_are_compared_with_a_tolerance(spark):
    pairs = [(1.0, 1.0 + 1e-10), (1e12, 1e12 + 100), (1.0, 1.1), (float("inf"), 1.0), (float("inf"), float("inf")), (None, None), (0.0, None), (float("-inf"), float("inf"))]
    old = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(pairs)], "k long, v double")
    new = spark.createDataFrame([(i, b) for i, (_, b) in enumerate(pairs)], "k long, v double")
    assert sorted(r.k for r in compare_rows(old, new, ["k"]).collect()) == [2, 3, 6, 7]


def test_only_bars_fetched_later_count_as_news(spark, tmp_path):
    root = data_dir("sf0.001")
    everything = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    assert jobs.republish_changes(spark, root, cutoff=everything).count() == 0
