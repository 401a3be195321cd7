"""The skew-safe plans over raw bars give the same rows as the plain union-then-dedupe plans."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tickerlake import jobs
from tickerlake.plans import prices


def _rows(df):
    return sorted(tuple(repr(v) for v in row) for row in df.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_raw_bar_plans_equal_the_scanned_plans(spark, folder):
    s = jobs.Sources(spark, data_dir(folder))
    stacked = prices.union_prices(s.history, s.rates)
    raw = s.table("price_history")
    assert _rows(prices.kept_landed_prices(raw, s.listings, s.rates)) == _rows(prices.dedupe_prices(stacked))
    assert _rows(prices.duplicate_landed_prices(raw, s.listings, s.rates)) == _rows(prices.duplicate_prices(stacked))
    assert _rows(prices.build_landed_prices(raw, s.listings, s.rates)) == _rows(prices.build_prices(s.history, s.rates))
