"""Hand-worked cases for weekly bars, refetch ranges and the comparisons over time."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pytest

from tests.conftest import data_dir
from tickerlake import jobs, schemas
from tickerlake.plans import bars, performance

D = dt.date
MONTHLY = "ticker string, year bigint, month bigint, month_return double"


def _rows(df, *keys):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in df.collect()}


def test_relative_months_count_on_over_gaps(spark):
    monthly = spark.createDataFrame(
        [
            ("CDI", 2022, 11, 1.0), ("CDI", 2022, 12, 1.0), ("CDI", 2023, 2, 1.0),
            ("A", 2022, 11, 3.0), ("A", 2022, 12, 1.0), ("A", 2023, 1, 9.0), ("A", 2023, 2, math.inf),
        ],
        MONTHLY,
    )
    got = _rows(performance.benchmark_relative_monthly(monthly), "ticker", "year", "month")
    assert got == {
        ("A", 2022, 11): (3.0, 1.0, 2.0, 1),
        ("A", 2022, 12): (1.0, 1.0, 0.0, 1),
        ("A", 2023, 2): (math.inf, 1.0, math.inf, 2),
    }


def test_momentum_groups_by_the_month_before(spark):
    names = [f"T{i:02d}" for i in range(12)]
    rows = [(t, 2022, 12, float(i // 2)) for i, t in enumerate(names)] + [(t, 2023, 1, float(i)) for i, t in enumerate(names)]
    rows += [("NEW", 2023, 1, 5.0), ("GAP", 2022, 11, 5.0), ("GAP", 2023, 1, 5.0), ("INF", 2022, 12, math.inf), ("INF", 2023, 1, 1.0)]
    got = _rows(performance.momentum_deciles(spark.createDataFrame(rows, MONTHLY)), "year", "month", "decile")
    want = {}
    for i in range(12):
        want.setdefault((2023, 1, 1 + 10 * i // 12), []).append(i)
    assert got == {
        k: (len(v), sum(i // 2 for i in v) / len(v), sum(v) / len(v), None) for k, v in want.items()
    }


def test_sharpe_ratio_skips_unusable_days(spark):
    days = [D(2022, 1, d) for d in (3, 4, 5, 6)]
    rows = [("CDI", d, 2022, 0.001) for d in days[:3]]
    rows += list(zip("AAAA", days, [2022] * 4, [0.011, 0.031, None, 0.5]))
    rows += list(zip("BBB", days, [2022] * 3, [0.0, 0.0, math.inf])) + [("C", days[0], 2022, 0.1)]
    prices = spark.createDataFrame(rows, "ticker string, date date, year bigint, daily_variation double")
    got = _rows(performance.risk_adjusted_returns(prices), "ticker", "year")
    assert set(got) == {("A", 2022), ("B", 2022)}
    volatility = 0.01 * math.sqrt(2) * math.sqrt(252) * 100
    assert got[("A", 2022)] == pytest.approx((2, 504.0, volatility, 504.0 / volatility))
    assert got[("B", 2022)] == pytest.approx((2, -25.2, 0.0, None))


def test_dividends_are_reinvested_at_the_next_usable_close(spark):
    closes = [(D(2022, 1, 3), 10.0), (D(2022, 6, 1), 20.0), (D(2022, 6, 2), 0.0), (D(2023, 1, 2), 10.0), (D(2023, 1, 3), None)]
    prices = spark.createDataFrame([("A", d, c) for d, c in closes], "ticker string, date date, close double")
    returns = spark.createDataFrame([("A", 2022, 100.0), ("A", 2023, -50.0), ("B", 2022, 1.0), ("CDI", 2022, 9.0)], "ticker string, year bigint, period_return double")
    one = decimal.Decimal(1)
    paid = [D(2022, 1, 3), D(2022, 5, 31), D(2022, 6, 1), D(2022, 6, 2), D(2023, 1, 3)]
    events = spark.createDataFrame([("A", d, one) for d in paid] + [("A", D(2022, 6, 1), None)], schemas.DIVIDEND_EVENTS)
    got = _rows(performance.total_returns_by_year(returns, prices, events), "ticker", "year")
    assert got[("A", 2022)] == pytest.approx((100.0, 120.0, 2))
    assert got[("A", 2023)] == pytest.approx((-50.0, -45.0, 1))
    assert got[("B", 2022)] == pytest.approx((1.0, 1.0, 0)) and len(got) == 3


def _history(spark, rows):
    return spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)],
        "seq bigint, Date date, Ticker string, Open double, High double, Low double, Close double, Volume double",
    )


def test_weekly_bars_cross_the_year_and_skip_missing_values(spark):
    nan = math.nan
    history = _history(
        spark,
        [
            (D(2022, 12, 30), "A.SA", None, 12.0, 9.0, 10.0, 5.0),
            (D(2022, 12, 30), "A.SA", 1.0, 99.0, 1.0, 1.0, 1.0),
            (D(2022, 12, 28), "A.SA", 8.0, nan, 7.0, nan, None),
            (D(2023, 1, 1), "A.SA", 11.0, 11.0, 11.0, None, 2.0),
            (D(2023, 1, 2), "A.SA", 1.0, 1.0, 1.0, None, 1.0),
            (D(2023, 1, 2), "X.SA", 1.0, 1.0, 1.0, 1.0, 1.0),
        ],
    )
    listings = spark.createDataFrame([("A.SA",), ("A.SA",)], "ticker string")
    got = _rows(bars.weekly_bars(history, listings), "ticker", "week_start")
    assert got == {("A.SA", D(2022, 12, 26)): (8.0, 12.0, 7.0, 10.0, 7.0, 1)}


def test_refetch_ranges_split_at_priced_days(spark):
    day = lambda d: D(2022, 3, d)
    closes = {"ALL": {1: 1.0, 2: 0.0, 7: 1.0, 8: 1.0, 9: 1.0}, "GAPS": {2: 1.0, 8: 2.0, 7: None}, "ORPHAN": {5: 1.0}}
    rows = [(t, day(d), c) for t, own in closes.items() for d, c in own.items()]
    landed = spark.createDataFrame(rows, "ticker string, date date, close double")
    listings = spark.createDataFrame([("ALL",), ("GAPS",), ("GAPS",), ("NONE",)], "ticker string")
    got = _rows(bars.refetch_ranges(landed, listings), "ticker", "first_date")
    assert got == {
        ("GAPS", day(1)): (day(1), 1, "leading"),
        ("GAPS", day(7)): (day(7), 1, "inner"),
        ("GAPS", day(9)): (day(9), 1, "trailing"),
        ("NONE", day(1)): (day(9), 5, "whole"),
    }


@pytest.mark.parametrize("year", [2022, 2023])
def test_year_questions_read_no_later_bars(spark, year):
    root = data_dir("sf0.001")
    some, every = jobs.Sources(spark, root, year), jobs.Sources(spark, root)
    assert f"LessThanOrEqual(Date,{year}-12-31)" in some.kept._jdf.queryExecution().toString()
    bounded = _rows(some.period_returns, "ticker", "year")
    whole = {k: v for k, v in _rows(every.period_returns, "ticker", "year").items() if k[1] <= year}
    assert bounded.keys() == whole.keys() and len(whole) > 0
    assert all(bounded[k] == pytest.approx(whole[k]) for k in whole)
