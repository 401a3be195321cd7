"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from tests.conftest import data_dir
from tickerlake.__main__ import job_names, main


def test_every_job_is_runnable_by_name():
    names = job_names()
    assert "build_prices" in names and "full_etl" in names and len(names) >= 60


def test_writes_a_job_result(spark):
    out = tempfile.mkdtemp(prefix="tickerlake-cli-") + "/result"
    main(["count_outperformers", data_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == 1
