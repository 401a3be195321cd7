"""Scans: day-first dates, series filters, profile payloads and listings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tickerlake import schemas
from tickerlake.plans.registry import build_registry, dedupe_listings, duplicate_listings
from tickerlake.sources.landed import (
    LandedSchemaError,
    normalize_rates,
    read_landed,
    scan_listings,
    scan_rate_series,
)


def _rates(spark, rows):
    return spark.createDataFrame(rows, schemas.RATE_RECORDS)


def test_day_first_dates_with_and_without_padding(spark):
    rows = [(12, "03/01/2022", "0.034749"), (12, "4/1/2022", "0.034749"), (12, "31/12/2021", "0.1")]
    got = sorted((r.date, r.daily_variation) for r in normalize_rates(_rates(spark, rows)).collect())
    assert got == [(dt.date(2022, 1, 3), 0.034749 / 100), (dt.date(2022, 1, 4), 0.034749 / 100)]


def test_impossible_date_stops_the_job(spark):
    with pytest.raises(PySparkException):
        normalize_rates(_rates(spark, [(12, "31/02/2022", "0.03")])).collect()


def test_other_series_are_ignored_even_when_malformed(spark):
    rows = [(12, "3/1/2022", None), (11, "99/99/2022", "1.0"), (4389, "3/1/2022", "13.65")]
    assert [(r.date, r.daily_variation) for r in normalize_rates(_rates(spark, rows)).collect()] == [
        (dt.date(2022, 1, 3), None)
    ]
    assert [r.rate for r in scan_rate_series(_rates(spark, rows), 4389).collect()] == [13.65]
    assert scan_rate_series(_rates(spark, rows), 99).count() == 0


PAYLOADS = [
    # Invented profile payloads for the test.
    ("A.SA", '{"symbol": "A.SA", "city": "S\\u00e3o Paulo", "sector": "Energy ", "extra": [1, 2]}'),
    ("B.SA", '{"sector": "Utilities", "symbol": "B.SA", "state": null}'),
    ("C.SA", '{"symbol": "C.SA", "city": "Rio", "sec'),
    ("D.SA", "[1, 2, 3]"),
    ("E.SA", '{"symbol": 5, "city": "x"}'),
    ("F.SA", '{"city": "no symbol"}'),
    ("G.SA", None),
]


LISTINGS = [
    # Invented listings: seq, country, name, full_name, isin, currency, symbol.
    (1, "brazil", "first", "Alpha, \"Holding\" S.A.", "BR0000000001", "BRL", "AAA3"),
    (2, "brazil", "second", "Alpha Again", "BR0000000001", "BRL", "AAA3"),
    (3, "brazil", "Beta ", "Beta S.A.", None, "BRL", "BBB4"),
    (4, "brazil", "Gamma", "Gamma S.A.", "BR0000000003", "BRL", "CCC11"),
    (5, "chile", "Foreign", "Foreign S.A.", "CL0000000001", "CLP", "FFF"),
    (6, None, "Nowhere", "Nowhere S.A.", None, "BRL", "NNN3"),
]


def test_listings_scan_registry_and_reports(spark):
    listings = scan_listings(spark.createDataFrame(LISTINGS, schemas.STOCK_LISTINGS))
    assert sorted(r.ticker for r in listings.collect()) == ["AAA3.SA", "AAA3.SA", "BBB4.SA", "CCC11.SA"]
    firsts = {r.ticker: r for r in dedupe_listings(listings).collect()}
    assert firsts["AAA3.SA"].name == "first" and firsts["BBB4.SA"].name == "Beta "
    assert sorted((r.seq, r.copies) for r in duplicate_listings(listings).collect()) == [(1, 2), (2, 2)]
    profiles = spark.createDataFrame(
        [
            ("Sao Paulo", "SP", "Brazil", "Oil", "Energy", "AAA3.SA"),
            ("Rio", "RJ", "Brazil", "Power", "Utilities", "CCC11.SA"),
            ("Niteroi", "RJ", "Brazil", "Power", "Utilities ", "CCC11.SA"),
            ("Recife", "PE", "Brazil", "Bank", "Financial", "EEE3.SA"),
        ],
        schemas.PROFILES,
    )
    registry = build_registry(listings, profiles).collect()
    assert sorted(r.ticker for r in registry) == ["AAA3.SA", "BBB4.SA", "CCC11.SA", "CCC11.SA"]
    aaa = [r for r in registry if r.ticker == "AAA3.SA"][0]
    assert (aaa.country, aaa.name, aaa.sector) == ("brazil", "first", "Energy")
    bbb = [r for r in registry if r.ticker == "BBB4.SA"][0]
    assert (bbb.city, bbb.state, bbb.industry, bbb.sector) == (None, None, None, None)


def test_listing_country_wins_even_when_null(spark):
    listings = spark.createDataFrame([(1, None, "n", "f", None, "BRL", "DDD3.SA")], schemas.LISTINGS)
    profiles = spark.createDataFrame([("c", "s", "Brazil", "i", "x", "DDD3.SA")], schemas.PROFILES)
    (row,) = build_registry(listings, profiles).collect()
    assert row.country is None and row.city == "c"


def test_a_landed_table_missing_a_declared_column_fails(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([(1, "brazil")], "seq bigint, country string").write.parquet(f"{root}/stock_listings.parquet")
    with pytest.raises(LandedSchemaError, match="symbol missing"):
        read_landed(spark, root, "stock_listings", check=True)


def test_a_landed_column_of_another_type_fails(spark, tmp_path):
    root = str(tmp_path)
    columns = "series_code bigint, data string, valor double"
    spark.createDataFrame([(12, "3/1/2022", 0.05)], columns).write.parquet(f"{root}/rate_records.parquet")
    with pytest.raises(LandedSchemaError, match="valor is double"):
        read_landed(spark, root, "rate_records", check=True)
