"""CSV staging round trips, schema checks and whole-table replacement."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tickerlake import schemas
from tickerlake.plans.etl import publish_tables
from tickerlake.sources.staging import read_staged, stage_dataset

AWKWARD = [
    # Invented listing text with the characters CSV tends to break.
    (1, "brazil", "Comma, Inc", 'Say "hi" S.A.', "BR1", "BRL", "AAA3.SA"),
    (2, "brazil", "  padded  ", "Ação Ltda. ", None, "BRL", "BBB3.SA"),
    (3, "brazil", "", "line\nbreak", "NA", "BRL", "CCC3.SA"),
    (4, "brazil", "back\\slash", "x" * 5000, "null", "BRL", "DDD3.SA"),
    (4, "brazil", "back\\slash", "x" * 5000, "null", "BRL", "DDD3.SA"),
    (5, "brazil", "\0", "\\n \\\\s \\\n\r\n\r\0\\", "\\0", "BRL", "\n"),
]


def test_csv_staging_reads_back_exactly(spark):
    df = spark.createDataFrame(AWKWARD, schemas.LISTINGS)
    root = tempfile.mkdtemp(prefix="tickerlake-stage-")
    stage_dataset(df, root, "get_stocks")
    stage_dataset(df, root, "get_stocks")
    back = read_staged(spark, root, "get_stocks", schemas.LISTINGS)
    assert sorted(back.collect()) == sorted(df.collect())
