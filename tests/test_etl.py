"""The whole job: exact staging round trips and reruns that leave the same tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tickerlake import jobs
from tickerlake.plans import etl, prices, registry
from tickerlake import schemas
from tickerlake.sources import staging


def _rows(df):
    return sorted((tuple(repr(v) for v in row) for row in df.collect()))


def test_staged_datasets_read_back_exactly(spark):
    sources = jobs.Sources(spark, data_dir("odd"))
    root = tempfile.mkdtemp(prefix="tickerlake-etl-")
    counts = {r.dataset: r.row_count for r in etl.extract_and_stage(spark, sources.landed(), root).collect()}
    scanned = etl.scanned_datasets(sources.landed())
    staged = etl.read_staged_datasets(spark, root)
    for name, df in scanned.items():
        expected = df.select(*etl.STAGED_SCHEMAS[name].fieldNames())
        assert _rows(staged[name]) == _rows(expected), name
        assert counts[name] == expected.count()


def test_a_large_staged_file_is_read_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 50_000, 1, 1).select("id", F.concat(F.lit("two\nlines "), "id").alias("name"))
    staging.stage_dataset(rows, str(tmp_path), "quotes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        read = staging.read_staged(spark, str(tmp_path), "quotes", rows.schema)
        tasks = read.groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) > 1 and sum(t["count"] for t in tasks) == 50_000
        assert read.exceptAll(rows).isEmpty()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
