"""Hand-derived cases for the price table: duplicates, gaps, NULL, zero and infinite prices."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tickerlake import schemas
from tickerlake.plans.prices import build_prices, dedupe_prices, duplicate_prices, union_prices

D = dt.date
RATE = 0.00034749

# Bars of two invented tickers: (seq, date, ticker, close, volume).
BARS = [
    (1, D(2022, 1, 28), "AAA.SA", 100.0, 10.0),
    (2, D(2022, 1, 31), "AAA.SA", 110.0, 10.0),
    (3, D(2022, 2, 1), "AAA.SA", 121.0, 10.0),
    (4, D(2022, 2, 2), "AAA.SA", None, None),
    (5, D(2022, 2, 3), "AAA.SA", 100.0, 10.0),
    (6, D(2022, 2, 4), "AAA.SA", 50.0, 10.0),
    (7, D(2023, 1, 2), "AAA.SA", 75.0, 10.0),
    (8, D(2022, 1, 28), "ZZZ.SA", 10.0, 1.0),
    (9, D(2022, 1, 31), "ZZZ.SA", 0.0, 1.0),
    (10, D(2022, 2, 1), "ZZZ.SA", 0.0, 1.0),
    (11, D(2022, 2, 2), "ZZZ.SA", 5.0, 1.0),
    # A late redelivery of an existing key: the first arrival (seq 2) must win.
    (12, D(2022, 1, 31), "AAA.SA", 999.0, 10.0),
]
RATES = [(D(2022, 1, 28), "CDI", RATE), (D(2022, 1, 31), "CDI", RATE), (D(2022, 2, 1), "CDI", RATE)]

INF = math.inf
# ticker, date: prev_close, daily_factor, daily_variation, month-to-date %, year-to-date %
EXPECTED = {
    ("AAA.SA", "2022-01-28"): (None, 1.0, None, None, None),
    ("AAA.SA", "2022-01-31"): (100.0, 1.1, 0.1, 10.0, 10.0),
    ("AAA.SA", "2022-02-01"): (110.0, 1.1, 0.1, 10.0, 21.0),
    ("AAA.SA", "2022-02-02"): (121.0, 1.0, None, None, None),
    ("AAA.SA", "2022-02-03"): (None, 1.0, None, None, None),
    ("AAA.SA", "2022-02-04"): (100.0, 0.5, -0.5, -45.0, -39.5),
    ("AAA.SA", "2023-01-02"): (50.0, 1.5, 0.5, 50.0, 50.0),
    ("CDI", "2022-01-28"): (None, 1.0, RATE, 0.034749, 0.034749),
    ("CDI", "2022-01-31"): (None, 1.0, RATE, 0.069510, 0.069510),
    ("CDI", "2022-02-01"): (None, 1.0, RATE, 0.034749, 0.104283),
    ("ZZZ.SA", "2022-01-28"): (None, 1.0, None, None, None),
    ("ZZZ.SA", "2022-01-31"): (10.0, 0.0, -1.0, -100.0, -100.0),
    ("ZZZ.SA", "2022-02-01"): (0.0, 1.0, None, None, None),
    ("ZZZ.SA", "2022-02-02"): (0.0, INF, INF, INF, None),
}


@pytest.fixture()
def stacked(spark):
    history = spark.createDataFrame(BARS, schemas.HISTORY)
    rates = spark.createDataFrame(RATES, schemas.RATES)
    return history, rates, union_prices(history, rates)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, abs_tol=5e-7)


def test_price_table_matches_hand_derived_rows(stacked):
    history, rates, _ = stacked
    rows = build_prices(history, rates).collect()
    assert len(rows) == len(EXPECTED)
    for row in rows:
        want = EXPECTED[(row.ticker, row.date)]
        got = (
            row.prev_close,
            row.daily_factor,
            row.daily_variation,
            row.month_accumulated_variation,
            row.year_accumulated_variation,
        )
        assert all(_close(g, w) for g, w in zip(got, want)), (row.ticker, row.date, got, want)


def test_first_arrival_wins_and_is_kept_whole(stacked):
    _, _, union = stacked
    kept = {(r.ticker, r.date): r for r in dedupe_prices(union).collect()}
    assert kept[("AAA.SA", D(2022, 1, 31))].close == 110.0
    assert kept[("AAA.SA", D(2022, 1, 31))].seq == 2
    assert kept[("CDI", D(2022, 1, 28))].seq is None


def test_dedupe_is_idempotent(stacked):
    _, _, union = stacked
    once = dedupe_prices(union)
    twice = dedupe_prices(once.withColumn("source", once.seq.isNull().cast("string")))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_duplicate_report_lists_every_copy(stacked):
    _, _, union = stacked
    report = sorted((r.ticker, r.date, r.seq, r.copies) for r in duplicate_prices(union).collect())
    assert report == [("AAA.SA", D(2022, 1, 31), 2, 2), ("AAA.SA", D(2022, 1, 31), 12, 2)]


def test_output_is_ordered_by_ticker_then_date(stacked):
    history, rates, _ = stacked
    keys = [(r.ticker, r.date) for r in build_prices(history, rates).collect()]
    assert keys == sorted(keys)


def test_history_wins_over_a_rate_row_of_the_same_key(spark):
    history = spark.createDataFrame([(5, D(2022, 1, 3), "CDI", 1.0, 1.0)], schemas.HISTORY)
    rates = spark.createDataFrame([(D(2022, 1, 3), "CDI", 0.5)], schemas.RATES)
    kept = dedupe_prices(union_prices(history, rates)).collect()
    assert [(r.close, r.daily_variation, r.seq) for r in kept] == [(1.0, None, 5)]


def test_compounding_equals_price_ratio_with_positive_closes(spark):
    closes = [10.0, 10.5, 9.8, 11.2, 12.0, 11.1]
    days = [D(2022, 3, 1) + dt.timedelta(days=i) for i in range(len(closes))]
    history = spark.createDataFrame(
        [(i, d, "PPP.SA", c, 1.0) for i, (d, c) in enumerate(zip(days, closes))], schemas.HISTORY
    )
    rates = spark.createDataFrame([], schemas.RATES)
    last = build_prices(history, rates).collect()[-1]
    assert math.isclose(last.year_accumulated_variation, (closes[-1] / closes[0] - 1) * 100, rel_tol=1e-12)
