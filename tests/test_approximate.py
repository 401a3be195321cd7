"""Approximate answers stay within their stated error against exact DuckDB answers."""

from __future__ import annotations

import math

import pytest

from tests.compare import duckdb_rows
from tests.conftest import data_dir
from tickerlake import jobs
from tickerlake.plans import duckdb_sql as ref

EXACT_ACTIVE = """SELECT CAST(year("Date") AS BIGINT) AS year, CAST(month("Date") AS BIGINT) AS month,
  count(*) AS rows, count(DISTINCT "Ticker") AS active
FROM price_history GROUP BY 1, 2"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_tickers_within_three_percent(spark, folder):
    root = data_dir(folder)
    _, exact = duckdb_rows(root, EXACT_ACTIVE)
    want = {(y, m): (rows, active) for y, m, rows, active in exact}
    estimated = jobs.approx_active_tickers_by_month(spark, root).collect()
    got = {(r.year, r.month): (r.rows, r.active_tickers) for r in estimated}
    assert set(got) == set(want)
    for key, (rows, estimate) in got.items():
        exact_rows, exact_active = want[key]
        assert rows == exact_rows
        assert abs(estimate - exact_active) <= max(2, 0.03 * exact_active)


def _within_rank(value, ordered, j):
    n = len(ordered)
    slack = math.ceil(0.01 * n)
    return any(ordered[i - 1] == value for i in range(max(1, j - slack), min(n, j + slack) + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_return_percentiles_within_one_percent_of_rank(spark, folder):
    root = data_dir(folder)
    _, rows = duckdb_rows(root, ref.PERIOD_RETURNS_SQL)
    values = sorted(r[2] for r in rows if r[1] == 2022 and r[0] != "CDI")
    got = {r.percentile: r.value for r in jobs.approx_return_percentiles(spark, root).collect()}
    assert set(got) == {1, 5, 25, 50, 75, 95, 99}
    for p, value in got.items():
        j = max(1, math.ceil(p * len(values) / 100))
        assert _within_rank(value, values, j), (p, value)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sector_medians_within_one_percent_of_rank(spark, folder):
    root = data_dir(folder)
    _, rows = duckdb_rows(root, ref.SECTOR_MEMBER_RETURNS_SQL)
    by_sector: dict = {}
    for sector, value in rows:
        by_sector.setdefault(sector, []).append(value)
    got = {r.sector: (r.assets, r.median_return) for r in jobs.approx_sector_median_returns(spark, root).collect()}
    assert set(got) == set(by_sector)
    for sector, (assets, median) in got.items():
        values = sorted(by_sector[sector])
        assert assets == len(values)
        assert _within_rank(median, values, math.ceil(len(values) / 2)), sector
