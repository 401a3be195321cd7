"""Physical plan shapes: shuffles, sorts, pushed filters, and no Python in any job."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import data_dir
from tickerlake import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_price_table_uses_two_shuffles_and_one_sort(spark):
    plan = _plan(jobs.build_prices(spark, data_dir("sf0.01")))
    main = plan.split("BroadcastExchange")[0]
    # One keep-first shuffle for the bars, and one for the benchmark's own bars,
    # whose scan is reduced to that ticker by a pushed filter.
    assert len(re.findall(r"Exchange hashpartitioning\(date#\d+, ticker", plan)) == 2
    assert "EqualTo(Ticker,CDI)" in plan
    assert len(re.findall(r"Exchange rangepartitioning\(ticker", plan)) == 1
    assert len(re.findall(r"\+- Sort \[", main)) == 1
    assert plan.count("Window [") == 3


def test_bar_scan_pushes_the_date_filter_and_prunes_columns(spark):
    plan = _plan(jobs.scan_history(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(Date), GreaterThanOrEqual(Date,2022-01-03)" in plan
    assert "ReadSchema: struct<seq:bigint,Date:date,Ticker:string,Close:double,Volume:double>" in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.build_prices,
        jobs.build_registry,
        jobs.quote_revisions,
        jobs.daily_market_breadth,
        jobs.top_dividend_payers_by_year,
        jobs.sector_return_extremes,
        jobs.failed_profile_tickers,
        jobs.approx_active_tickers_by_month,
    ],
)
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
