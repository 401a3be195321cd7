"""Hand-built cases for the return, dividend and sector questions."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from tickerlake import schemas
from tickerlake.plans import dividends, returns, sectors

D = dt.date
INF = math.inf
RETURNS = "ticker string, year bigint, period_return double, as_of date"


def _returns(spark, rows):
    return spark.createDataFrame([(t, y, r, D(y, 12, 30)) for t, y, r in rows], RETURNS)


def test_outperformer_counts_ties_and_missing_benchmark(spark):
    pr = _returns(
        spark,
        [("CDI", 2022, 10.0), ("A", 2022, 10.0), ("B", 2022, 12.0), ("C", 2022, INF), ("A", 2023, 5.0), ("CDI", 2024, 3.0)],
    )
    (row,) = returns.count_outperformers(pr, 2022).collect()
    assert (row.year, row.benchmark_return, row.assets, row.outperformers) == (2022, 10.0, 3, 2)
    (row,) = returns.count_outperformers(pr, 2023).collect()
    assert (row.benchmark_return, row.assets, row.outperformers) == (None, 1, None)
    (row,) = returns.count_outperformers(pr, 2030).collect()
    assert (row.year, row.assets, row.outperformers) == (2030, 0, None)
    by_year = {r.year: (r.assets, r.outperformers, r.share) for r in returns.outperformers_by_year(pr).collect()}
    assert by_year == {2022: (3, 2, 2 / 3), 2024: (0, 0, None)}
    assert {r.ticker for r in returns.outperformers(pr, 2022).collect()} == {"B", "C"}


def test_extremes_prefer_lower_ticker_and_infinity(spark):
    pr = _returns(spark, [("B", 2022, 5.0), ("A", 2022, 5.0), ("C", 2022, INF), ("D", 2022, -100.0), ("CDI", 2022, 50.0)])
    got = {(r.direction, r.rank): r.ticker for r in returns.return_extremes(pr, 2022, k=2).collect()}
    assert got == {("best", 1): "C", ("best", 2): "A", ("worst", 1): "D", ("worst", 2): "A"}
    few = returns.return_extremes(_returns(spark, [("A", 2022, 1.0)]), 2022, k=3).collect()
    assert sorted((r.direction, r.rank, r.ticker) for r in few) == [("best", 1, "A"), ("worst", 1, "A")]
    by_year = {(r.year, r.direction): r.ticker for r in returns.return_extremes_by_year(pr).collect()}
    assert by_year == {(2022, "best"): "C", (2022, "worst"): "D"}


PRICES = (
    "date date, ticker string, close double, volume double, daily_variation double, year bigint, "
    "month bigint, month_accumulated_variation double, year_accumulated_variation double"
)


def test_month_and_latest_skip_trailing_nulls(spark):
    rows = [
        (D(2022, 1, 28), "A", 10.0, 1.0, 0.1, 2022, 1, 10.0, 10.0),
        (D(2022, 1, 31), "A", None, None, None, 2022, 1, None, None),
        (D(2022, 2, 1), "A", 11.0, 2.0, 0.1, 2022, 2, 10.0, 21.0),
        (D(2022, 2, 2), "A", None, None, None, 2022, 2, None, None),
    ]
    prices = spark.createDataFrame(rows, PRICES)
    months = {(r.month): (r.month_return, r.trading_days) for r in returns.monthly_returns(prices).collect()}
    assert months == {1: (10.0, 2), 2: (10.0, 2)}
    (latest,) = returns.latest_quotes(prices).collect()
    assert (latest.date, latest.close, latest.volume) == ("2022-02-01", 11.0, 2.0)
    (period,) = returns.period_returns(prices).collect()
    assert (period.period_return, period.as_of) == (21.0, D(2022, 2, 1))


def test_dividends_totals_ties_and_yield(spark):
    amount = decimal.Decimal
    rows = [
        ("A", D(2022, 3, 1), amount("1.500000")),
        ("A", D(2022, 3, 1), amount("1.500000")),
        ("A", D(2022, 6, 1), None),
        ("B", D(2022, 5, 1), amount("3.000000")),
        ("C", D(2023, 1, 2), None),
    ]
    events = spark.createDataFrame(rows, schemas.DIVIDEND_EVENTS)
    totals = {(r.ticker, r.year): (r.total_amount, r.payments, r.payment_dates) for r in dividends.dividend_totals(events).collect()}
    assert totals == {("A", 2022): (amount("3.000000"), 2, 1), ("B", 2022): (amount("3.000000"), 1, 1)}
    (top,) = dividends.top_dividend_payers(events, 1).collect()
    assert (top.rank, top.ticker, top.payments) == (1, "A", 2)
    closes = spark.createDataFrame(
        [(D(2022, 12, 29), "A", 30.0, 2022), (D(2022, 12, 30), "A", None, 2022), (D(2022, 12, 30), "B", 0.0, 2022)],
        "date date, ticker string, close double, year bigint",
    )
    yields = {r.ticker: r.yield_percent for r in dividends.dividend_yield(dividends.dividend_totals(events), closes).collect()}
    assert yields == {"A": 10.0, "B": INF}


def test_sector_questions_with_null_and_shared_sectors(spark):
    members = spark.createDataFrame(
        [("Energy", "A"), ("Energy", "B"), (None, "C"), ("energy", "D"), ("Energy", "D")], "sector string, ticker string"
    )
    pr = _returns(spark, [("A", 2022, 5.0), ("B", 2022, 7.0), ("C", 2022, 1.0), ("D", 2022, 7.0), ("CDI", 2022, 6.0)])
    excess = returns.excess_returns(pr)
    counts = [(r.rank, r.sector, r.assets) for r in sectors.rank_sectors_by_asset_count(members).collect()]
    assert sorted(counts) == [(1, "Energy", 3), (2, "energy", 1), (3, None, 1)]
    ranked = {(r.sector, r.ticker): (r.rank, r.sector_size) for r in sectors.return_rank_within_sector(members, pr, 2022).collect()}
    assert ranked[("Energy", "B")] == (1, 3) and ranked[("Energy", "D")] == (2, 3) and ranked[(None, "C")] == (1, 1)
    beating = {r.sector: (r.rank, r.outperformers) for r in sectors.rank_sectors_by_outperformers(members, excess, pr, 2022).collect()}
    assert beating["Energy"] == (1, 2) and beating[None][1] == 0
    extremes = {r.sector: (r.best_ticker, r.worst_ticker) for r in sectors.sector_return_extremes(members, pr, 2022).collect()}
    assert extremes == {"Energy": ("B", "A"), "energy": ("D", "D"), None: ("C", "C")}
