"""Hard negatives against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import hard_negatives
from tickerlake.llm.hard_negatives import Vectors, mine_hard_negatives, summarize

SCHEMA = "vec_id long, embedding array<double>, label int"


def expected(rows: list[tuple], every: int) -> list[tuple]:
    usable = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[1])]
    scaled = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in usable]
    out = []
    for anchor, v, label in scaled:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in scaled if i != anchor)
        for p, positive in [(-s, i) for s, i, other in scored if other == label][:5]:
            near = [(-s, i) for s, i, other in scored if other != label and 80 * p <= -100 * s <= 100 * p][:5]
            out += [(anchor, positive, k + 1, i, p, s) for k, (s, i) in enumerate(near)]
    return sorted(out)


@pytest.mark.parametrize(("dims", "spread"), [(24, 0.3), (3, 1.0), (40, 0.05)])
def test_negatives_equal_brute_force(spark, monkeypatch, dims, spread):
    monkeypatch.setattr(hard_negatives, "ROWS", 64)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(4, dims))
    rows = [(i, (centres[i % 4] + rng.normal(scale=spread, size=dims)).tolist(), int(rng.integers(4)) if i % 5 == 0 else i % 4) for i in range(500)]
    # Copies, a label with few rows, and rows that take no part.
    rows += [(500 + i, rows[0][1], i % 2) for i in range(40)] + [(600, rows[1][1], 9), (605, rows[1][1], 9)]
    rows += [(700, None, 1), (710, rows[2][1], None), (720, [None] * dims, 1), (730, [math.nan] * dims, 1), (740, [0.0] * dims, 1)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10)


def test_bounds_hold_and_tighten():
    x = np.floor(256 * np.random.default_rng(1).normal(size=(80, 21)))
    rows = Vectors(np.arange(80), np.zeros(80), x, summarize(x))
    scores, widths = x @ x.T, []
    for low, high in hard_negatives._bounds(rows, rows):
        assert (low <= scores).all() and (scores <= high).all()
        widths.append((high - low).mean())
    assert widths == sorted(widths, reverse=True)


def test_short_vectors_and_empty_tables(spark):
    rows = [(0, [1.0, 1.0], 0), (1, [1.0], 0), (2, [0.9], 1), (None, [1.0], 1), (3, [], 1)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 2, 256 * 256, 256 * 230)]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).count() == 0
