"""The documented table and the JSON rate-series scan."""

from __future__ import annotations

import json
import tempfile

import pytest

from tests.conftest import data_dir
from tickerlake.sinks.dictionary import DICTIONARY_SCHEMA, create_documented_table, data_dictionary
from tickerlake.sources.landed import normalize_rates, read_landed, read_rate_json


def test_documented_table_keeps_descriptions_and_refuses_to_be_replaced(spark):
    path = tempfile.mkdtemp(prefix="tickerlake-dictionary-") + "/table"
    create_documented_table(spark, "documented_columns", path)
    columns = {r.column_name: r for r in data_dictionary(spark, "documented_columns").collect()}
    assert list(columns) == DICTIONARY_SCHEMA.fieldNames()
    assert len(columns) == 21
    assert all(r.description for r in columns.values())
    assert spark.table("documented_columns").count() == 0
    with pytest.raises(Exception):
        create_documented_table(spark, "documented_columns", path)


def test_json_extract_normalises_like_the_landed_table(spark):
    root = data_dir("odd")
    landed = read_landed(spark, root, "rate_records")
    records = [{"data": r.data, "valor": r.valor} for r in landed.where("series_code = 12").collect()]
    path = tempfile.mkdtemp(prefix="tickerlake-json-") + "/series.json"
    with open(path, "w") as out:
        json.dump(records, out)
    from_json = normalize_rates(read_rate_json(spark, path))
    assert sorted(from_json.collect()) == sorted(normalize_rates(landed).collect())
