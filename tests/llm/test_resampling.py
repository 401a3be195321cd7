"""Importance resampling against plain Python."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.test_operators import sentence
from tickerlake.llm.resampling import rank_highest, resample

WORDS = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def features(text: str | None, longest: int) -> list[int]:
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(rows: list[tuple], target: list[str | None], percent: int, longest: int) -> list[tuple]:
    source = Counter(f for _, text in rows for f in features(text, longest))
    wanted = Counter(f for text in target for f in features(text, longest))
    gain = lambda f: math.floor(
        1000 * math.log((wanted[f] + 1) * (source.total() + 10_000) / ((source[f] + 1) * (wanted.total() + 10_000)))
    )
    out = []
    for doc_id, text in rows:
        own = features(text, longest)
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        out.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    order = sorted(
        (r for r, (_, text) in zip(out, rows) if len(features(text, 1)) >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0)
    )
    for i, row in enumerate(order[: percent * len(order) // 100]):
        row[4] = i + 1
    return sorted(map(tuple, out), key=str)


@pytest.mark.parametrize(("percent", "longest"), [(10, 1), (60, 2), (100, 1)])
def test_weights_and_ranks_equal_plain_python(spark, percent, longest):
    rng = random.Random(percent)
    rows = [(i, " ".join(sentence(rng, rng.randint(0, 90)))) for i in range(300)]
    rows += [(None, None), (None, " ".join(sentence(rng, 40))), (301, ""), (302, "É-é_1 ÀB c" * 30), (303, "x" * 100_000), rows[7], (7, "w " * 25)]
    target = [None, "", " ".join(sentence(rng, 500)), rows[3][1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, longest_run=longest)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows, target, percent, longest)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b " * 20)], "doc_id long, text string")
    assert resample(none, some).count() == resample(none, none).count() == 0
    assert [r.rank for r in resample(some, none, percent=100).collect()] == [1]


def test_equal_scores_are_ranked_in_several_segments(spark):
    rows = [(i, 5 if i % 3 else 9) for i in range(2000)]
    ranked = rank_highest(spark.createDataFrame(rows, "doc_id long, score long").repartition(7), 900, n_segments=5).collect()
    order = [i for i, _ in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert [r.doc_id for r in sorted((r for r in ranked if r.rank), key=lambda r: r.rank)] == order[:900]
    assert len(ranked) == 2000
