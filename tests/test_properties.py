"""Properties of deduplication and compounding on generated inputs."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickerlake import schemas
from tickerlake.operators.dedupe import duplicate_rows, keep_first
from tickerlake.plans.prices import build_prices

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

bars = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=4),  # day offset
        st.sampled_from(["AAA.SA", "BBB.SA", "CCC.SA"]),
        st.one_of(st.none(), st.floats(min_value=0, max_value=100, allow_nan=False)),
    ),
    min_size=1,
    max_size=40,
)


def _frame(spark, rows, partitions):
    day = dt.date(2022, 3, 1)
    data = [(seq, day + dt.timedelta(days=d), t, c, 1.0) for seq, (d, t, c) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.HISTORY).repartition(partitions), data


@SETTINGS
@given(rows=bars, partitions=st.integers(min_value=1, max_value=5))
def test_keep_first_is_brute_force_first_and_idempotent(spark, rows, partitions):
    df, data = _frame(spark, rows, partitions)
    expected = {}
    for row in sorted(data, key=lambda r: r[0]):
        expected.setdefault((row[1], row[2]), row)
    kept = keep_first(df, ["date", "ticker"])
    got = {(r.date, r.ticker): tuple(r) for r in kept.collect()}
    assert got == expected
    again = keep_first(kept.repartition(partitions + 1), ["date", "ticker"])
    assert sorted(again.collect()) == sorted(kept.collect())


@SETTINGS
@given(rows=bars)
def test_duplicate_rows_are_every_copy_of_a_repeated_key(spark, rows):
    df, data = _frame(spark, rows, 3)
    counts = {}
    for row in data:
        counts[(row[1], row[2])] = counts.get((row[1], row[2]), 0) + 1
    expected = sorted(row[0] for row in data if counts[(row[1], row[2])] > 1)
    assert sorted(r.seq for r in duplicate_rows(df, ["date", "ticker"]).collect()) == expected


@SETTINGS
@given(closes=st.lists(st.floats(min_value=0.5, max_value=500, allow_nan=False), min_size=2, max_size=30))
def test_year_to_date_is_close_over_base_with_positive_closes(spark, closes):
    day = dt.date(2022, 1, 3)
    data = [(i, day + dt.timedelta(days=i), "PPP.SA", c, 1.0) for i, c in enumerate(closes)]
    history = spark.createDataFrame(data, schemas.HISTORY)
    rates = spark.createDataFrame([], schemas.RATES)
    rows = build_prices(history, rates).collect()
    for row, close in zip(rows[1:], closes[1:]):
        expected = (close / closes[0] - 1) * 100
        assert math.isclose(row.year_accumulated_variation, expected, rel_tol=1e-9, abs_tol=1e-9)
