"""Distributed ranking operators against brute-force rankings on small random inputs."""

from __future__ import annotations

import random

from tickerlake.operators.ranking import best_per_group, position_within, top_k, top_k_per_group


def _rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    groups = ["a", "b", None, "c "]
    rows = []
    for i in range(n):
        value = rng.choice([None, float(rng.randint(-5, 5)), rng.uniform(-100, 100), float("inf")])
        rows.append((rng.choice(groups), f"T{i:04d}", value))
    return rows


def _brute(rows, desc=True):
    def key(r):
        missing = r[2] is None
        v = 0.0 if missing else (-r[2] if desc else r[2])
        return (missing, v, r[1])

    ranked = {}
    for g in {r[0] for r in rows}:
        members = sorted([r for r in rows if r[0] == g], key=key)
        for i, r in enumerate(members, 1):
            ranked[(g, r[1])] = (i, len(members))
    return ranked


def test_position_within_matches_brute_force(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "sector string, ticker string, value double")
    got = position_within(df, ["sector"], [("value", False), ("ticker", True)], size="n", buckets=8).collect()
    assert {(r.sector, r.ticker): (r.rank, r.n) for r in got} == _brute(rows)


def test_position_without_groups(spark):
    rows = [(None, t, v) for _, t, v in _rows(2, 200)]
    df = spark.createDataFrame(rows, "sector string, ticker string, value double")
    got = position_within(df, [], [("value", True), ("ticker", True)], buckets=4).collect()
    assert {(None, r.ticker): r.rank for r in got} == {k: v[0] for k, v in _brute(rows, desc=False).items()}


def test_top_k_per_group_and_best(spark):
    rows = [r for r in _rows(3) if r[2] is not None]
    df = spark.createDataFrame(rows, "sector string, ticker string, value double")
    brute = _brute(rows)
    got = top_k_per_group(df, ["sector"], [("value", False), ("ticker", True)], 3, buckets=4).collect()
    assert {(r.sector, r.ticker): r.rank for r in got} == {k: v[0] for k, v in brute.items() if v[0] <= 3}
    best = {r.sector: r.ticker for r in best_per_group(df, ["sector"], "value", True, "ticker").collect()}
    assert best == {k[0]: k[1] for k, v in brute.items() if v[0] == 1}
    top = top_k(df, [("value", True), ("ticker", True)], 2).collect()
    expected = sorted(rows, key=lambda r: (r[2], r[1]))[:2]
    assert [(r.ticker, r.rank) for r in top] == [(expected[0][1], 1), (expected[1][1], 2)]
