"""The market index, savings plan, holding periods, profile versions and quarantined bars against plain Python."""

from __future__ import annotations

import calendar
import datetime as dt
import json
import math
from collections import defaultdict

import pytest

from tests.conftest import data_dir
from tickerlake import jobs
from tickerlake.plans import investing
from tickerlake.schemas import COMPANY_PROFILES
from tickerlake.sinks.publishing import open_published
from tickerlake.sources.landed import parse_profiles

FOLDERS = ("odd", "sf0.001")


@pytest.fixture(scope="module", params=FOLDERS)
def market(spark, request):
    """The folder, its price rows by ticker in order of date, and the benchmark's known rates."""
    folder, by_ticker = data_dir(request.param), defaultdict(list)
    for row in sorted(jobs.Sources(spark, folder).prices.collect(), key=lambda r: r.date):
        by_ticker[row.ticker].append(row)
    rates = [(r.date, r.daily_variation) for r in by_ticker.pop("CDI", []) if r.daily_variation is not None]
    return folder, by_ticker, rates


def _grown(rates, after, upto):
    return math.prod(1 + rate for day, rate in rates if after < day <= upto)


def _same(got, want):
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values, rel=1e-9, abs=1e-9), key


def _usable(rows):
    return [r for r in rows if r.close is not None and r.close > 0]


def test_market_index(spark, market):
    folder, by_ticker, rates = market
    traded, returns = defaultdict(float), defaultdict(list)
    for ticker, rows in by_ticker.items():
        for r in rows:
            if r.close is not None and r.volume is not None:
                traded[ticker, r.year * 12 + r.month] += r.close * r.volume
        for r in _usable(rows):
            weight = traded.get((ticker, r.year * 12 + r.month - 1), 0)
            if r.prev_close is not None and r.prev_close > 0 and weight > 0:
                returns[r.date].append((weight, r.daily_variation))
    want, level = {}, 100.0
    for day in sorted(returns):
        mean = sum(w * v for w, v in returns[day]) / sum(w for w, _ in returns[day])
        level *= 1 + mean
        want[day] = (len(returns[day]), mean * 100, level, 100 * _grown(rates, min(returns) - dt.timedelta(1), day))
    _same({r[0]: tuple(r)[1:] for r in jobs.market_index(spark, folder).collect()}, want)


def test_savings_plan(spark, market):
    folder, by_ticker, rates = market
    dividends = defaultdict(list)
    for row in jobs.Sources(spark, folder).dividends.where("amount IS NOT NULL").collect():
        dividends[row.ticker].append((row.date, float(row.amount)))
    want = {}
    for ticker, rows in by_ticker.items():
        shares, deposits, before = 0.0, [], None
        for r in _usable(rows):
            paid = sum(a for day, a in dividends[ticker] if day <= r.date and (before is None or day > before))
            shares *= 1 + paid / r.close
            if before is None or (before.year, before.month) != (r.date.year, r.date.month):
                shares += 100 / r.close
                deposits.append(r.date)
            before, close = r.date, r.close
        if deposits:
            want[ticker] = (len(deposits), shares * close, sum(100 * _grown(rates, day, before) for day in deposits))
    got = {r.ticker: r for r in jobs.savings_plan(spark, folder).collect()}
    _same({t: (r.deposits, r.final_value, r.benchmark_value) for t, r in got.items()}, want)
    assert all(r.as_of == _usable(by_ticker[t])[-1].date for t, r in got.items())


def _due(day, months):
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def test_holding_period_odds(spark, market):
    folder, by_ticker, rates = market
    level, growth = 1.0, {}
    known = dict(rates)
    for day in sorted({r.date for rows in by_ticker.values() for r in rows} | set(known)):
        growth[day] = level = level * (1 + known.get(day, 0))
    want = defaultdict(list)
    for ticker, rows in by_ticker.items():
        closes = _usable(rows)
        for months in (1, 6, 12, 24):
            end = 0
            for start in closes:
                due = _due(start.date, months)
                if closes[-1].date < due:
                    break
                while end + 1 < len(closes) and closes[end + 1].date <= due:
                    end += 1
                want[ticker, months].append((closes[end].close / start.close - 1, growth[closes[end].date] / growth[start.date] - 1))
    want = {k: (len(v), sum(a > b for a, b in v), 100 * sum(a - b for a, b in v) / len(v)) for k, v in want.items()}
    _same({(r[0], r[1]): tuple(r)[2:] for r in jobs.holding_period_odds(spark, folder).collect()}, want)


@pytest.mark.parametrize("plan", ["savings_plan", "holding_period_odds"])
def test_a_larger_market_has_more_tasks(spark, monkeypatch, plan):
    bars = [(dt.date(2022, 1, 3) + dt.timedelta(3 * i), f"T{t}", 10.0 + (i * t) % 7, None) for t in range(60) for i in range(20)]
    rates = [(dt.date(2022, 1, 3) + dt.timedelta(3 * i), "CDI", None, 0.001) for i in range(20)]
    prices = spark.createDataFrame(bars + rates, "date date, ticker string, close double, daily_variation double")
    dividends = spark.createDataFrame([("T1", dt.date(2022, 1, 20), 1)], "ticker string, date date, amount int")
    run = lambda: getattr(investing, plan)(prices, *([dividends] if plan == "savings_plan" else []))
    want = sorted(run().collect())
    monkeypatch.setattr(investing, "ROWS_PER_TASK", 50, raising=False)
    assert run().rdd.getNumPartitions() >= len(bars) // 50
    assert sorted(run().collect()) == want and len(want) >= 60


def _broken(bar):
    known = lambda v: None if v is None or math.isnan(v) else v
    o, h, l, c, v = (known(bar[x]) for x in ("Open", "High", "Low", "Close", "Volume"))
    below = lambda a, b: a is not None and b is not None and a < b
    return {
        name
        for name, broken in {
            "no_close": c is None,
            "not_positive": any(x is not None and x <= 0 for x in (o, h, l, c)),
            "negative_volume": below(v, 0),
            "high_below_low": below(h, l),
            "open_outside": below(h, o) or below(o, l),
            "close_outside": below(h, c) or below(c, l),
        }.items()
        if broken
    }


@pytest.mark.parametrize("name", FOLDERS)
def test_quarantined_bars(spark, tmp_path, name):
    sources = jobs.Sources(spark, data_dir(name))
    listed = {r.ticker for r in sources.listings.collect()}
    bars = [r for r in sources.table("price_history").collect() if r.Date and r.Date >= dt.date(2022, 1, 3) and r.Ticker in listed]
    found = jobs.quarantine_bars(spark, data_dir(name), str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted((b.seq, b.Ticker, b.Date, rule) for b in bars for rule in _broken(b))
    kept = {t: open_published(spark, str(tmp_path), t).collect() for t in ("sound_bars", "quarantined_bars")}
    assert sorted(map(repr, kept["sound_bars"])) == sorted(repr(b) for b in bars if not _broken(b))
    assert sorted(map(repr, kept["quarantined_bars"])) == sorted(repr(b) for b in bars if _broken(b))


def _payload(sector, **more):
    return json.dumps({"symbol": "AAA3.SA", "sector": sector} | more)


def test_profile_versions(spark, tmp_path):
    at = lambda day: dt.datetime(2023, 1, day)
    # Invented fetches: a change, a change back, an empty fetch, a missing sector and two at one moment.
    fetches = [
        (1, _payload("Mining")), (2, _payload("Mining", phone="1")), (3, None), (4, _payload("Energy")), (4, _payload("Banks")),
        (5, _payload("Mining")), (6, _payload(None)), (7, '{"symbol": "AAA3.SA"}'),
    ]
    rows = [("AAA3.SA", at(day), payload) for day, payload in reversed(fetches)]
    spark.createDataFrame(rows, COMPANY_PROFILES).write.parquet(f"{tmp_path}/company_profiles.parquet")
    listing = [(1, "brazil", "A", "A", None, "BRL", "AAA3")] * 2
    spark.createDataFrame(listing, jobs.schemas.STOCK_LISTINGS).write.parquet(f"{tmp_path}/stock_listings.parquet")
    found = jobs.profile_history(spark, str(tmp_path)).orderBy("valid_from").collect()
    day = lambda t: t and t.day
    assert [(day(r.valid_from), day(r.valid_to), r.sector, r.fetches) for r in found] == [
        (1, 4, "Mining", 2), (4, 5, "Banks", 1), (5, 6, "Mining", 1), (6, None, None, 2),
    ]


def test_profiles_that_no_variant_can_hold(spark):
    big = "x" * (17 << 20)
    # Invented payloads: repeated keys, an oversized description, and unusable relatives of both.
    payloads = {
        "repeated": '{"symbol": "A", "city": "old", "city": "S\\u00e3o Paulo", "note": {"a": 1, "a": 2}}',
        "large": json.dumps({"symbol": "B", "about": big, "city": "Rio"}),
        "followed": '{"symbol": "C", "city": "x", "city": "y"} {}',
        "listed": '{"symbol": "C", "city": "x", "city": "y"}, {}',
        "cut": '{"symbol": "D", "city": "x", "city": "y"',
        "number": '{"symbol": 5, "city": "x", "city": "y"}',
        "array": '[{"symbol": "E", "city": "x", "city": "y"}]',
    }
    rows = spark.createDataFrame([(k, None, v) for k, v in payloads.items()], COMPANY_PROFILES)
    found = {r.requested_ticker: (r.ticker, r.city) for r in parse_profiles(rows, "requested_ticker").collect()}
    assert found == {"repeated": ("A", "São Paulo"), "large": ("B", "Rio")}
