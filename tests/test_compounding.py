"""The benchmark's returns compound its daily rates within each year."""

from __future__ import annotations

import datetime as dt

import pytest

from tickerlake import schemas
from tickerlake.plans.prices import build_landed_prices, build_prices

#: An invented rate, the same on every day.
RATE = 0.0004


def _rates(spark, days):
    return spark.createDataFrame([(day, "CDI", RATE) for day in days], schemas.RATES)


def test_a_constant_rate_grows_as_its_power(spark):
    days = [dt.date(2022, 1, 3) + dt.timedelta(days=i) for i in range(500)]
    history = spark.createDataFrame([], schemas.HISTORY)
    last = {}
    for row in build_prices(history, _rates(spark, days)).collect():
        last[row.year] = max(last.get(row.year, 0.0), row.year_accumulated_variation)
    for year, growth in last.items():
        n = sum(day.year == year for day in days)
        assert growth == pytest.approx(100 * ((1 + RATE) ** n - 1), rel=1e-12)


def test_a_rate_that_landed_twice_compounds_once(spark):
    days = [dt.date(2022, 1, 3), dt.date(2022, 1, 3), dt.date(2022, 1, 4)]
    bars, listings = spark.createDataFrame([], schemas.PRICE_HISTORY), spark.createDataFrame([], schemas.LISTINGS)
    rows = build_landed_prices(bars, listings, _rates(spark, days)).collect()
    assert [r.date for r in rows] == ["2022-01-03", "2022-01-04"]
    assert rows[-1].year_accumulated_variation == pytest.approx(100 * ((1 + RATE) ** 2 - 1))
