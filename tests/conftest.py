"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding the scale folders (``sf0.001``, ``sf0.01``, ``sf0.1``) and
the small irregular copy ``odd`` is taken from the ``TEST_DATA_DIR``
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01, sf0.1 and odd")
    return root.rstrip("/")


def data_dir(name: str) -> str:
    return f"{data_root()}/{name}"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickerlake-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tickerlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
