"""Importance resampling: draw the documents that look most like a target collection.

Words are hashed to buckets. Each bucket's gain says how much more frequent it
is in the target than in the collection; a document's weight is the sum of the
gains of its features, looked up in one array. Random noise with a Gumbel
distribution turns the highest scores into a draw without replacement.

The scores are ranked by parallel sorting with regular sampling. Every task
sorts a run and takes samples at regular distances from it. Together they give
splitters that cut all runs into segments of nearly equal size, so each task
gets one segment of every run, sorts what it got, and the segments' counts say
at which rank it begins. Segments behind the last rank drawn are not exchanged.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.storage import stored

#: Bytes of words: digits, letters (A-Z lower-cased) and everything beyond ASCII. The rest separates words.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: A task forgets the features it knows beyond so many, so that its memory stays bounded.
MOST_FEATURES = 1_000_000
#: Samples that each sorted run gives; segments differ in size by about one part in so many.
SAMPLES = 64
SCORES = "doc_id long, n_features long, n_words long, weight long, score long"


class _Buckets(dict):
    """The bucket of each feature, computed once."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        self[feature] = bucket = zlib.crc32(feature) % self.buckets
        return bucket


class Featurizer:
    """Texts as arrays of hashed features: all runs of one to ``longest_run`` words."""

    def __init__(self, longest_run: int, buckets: int):
        self.longest_run, self.known = longest_run, _Buckets(buckets)

    def __call__(self, text: bytes) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of every feature."""
        if len(self.known) > MOST_FEATURES:
            self.known.clear()
        words = text.translate(_WORDS).split()
        runs = [words, *(list(map(b" ".join, zip(*(words[k:] for k in range(n))))) for n in range(2, self.longest_run + 1))]
        return len(words), np.concatenate([np.fromiter(map(self.known.__getitem__, r), np.int64, len(r)) for r in runs])


def _count(longest_run: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, total = Featurizer(longest_run, buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features(text.as_py() or b"")[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return run


def count_features(texts: DataFrame, longest_run: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many features of all ``text`` values fall into each bucket."""
    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(_count(longest_run, buckets), "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most a row a bucket
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier a bucket is in the target, rounded down; counts are smoothed by one."""
    n, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (all_source + n) / ((s + 1) * (all_target + n)))) for s, t in zip(source.tolist(), target.tolist())],
        np.int64,
    )


def noise(doc_id: int | None, seed: int) -> int:
    """A thousand times a Gumbel variate that depends on the id and the seed alone, rounded down."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def _score(gains: np.ndarray, longest_run: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Featurizer(longest_run, len(gains))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n_words, own = features(text.as_py() or b"")
                weight = int(gains[own].sum())
                rows.append((len(own), n_words, weight, weight + noise(doc_id, seed)))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_features", "n_words", "weight", "score"])

    return run


def _keys(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """What rows are ranked by, as an array of records: high scores first, then small ids, rows without an id last."""
    ids = batch.column("doc_id")
    out = np.empty(len(ids), [("score", np.int64), ("none", np.int8), ("doc_id", np.int64)])
    out["score"] = -batch.column("score").to_numpy()
    out["none"] = ids.is_null().to_numpy(zero_copy_only=False)
    out["doc_id"] = ids.fill_null(0).to_numpy()
    return out


def _regular_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a sorted run ``SAMPLES`` rows at regular distances, and how many rows each stands for."""
    found = [_keys(b) for b in batches]
    if not sum(map(len, found)):
        return
    run = np.concatenate(found)
    step = -(-len(run) // SAMPLES)
    at = np.arange(0, len(run), step)
    own = run[at]
    stands_for = np.minimum(step, len(run) - at)
    yield pa.RecordBatch.from_arrays([pa.array(own[c]) for c in own.dtype.names] + [pa.array(stands_for)], [*own.dtype.names, "n"])


def _segments(splitters: np.ndarray):
    """Add the number of the segment that each row falls into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segment = np.searchsorted(splitters, _keys(batch), "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], [*batch.schema.names, "segment"])

    return run


def _number(starts: np.ndarray):
    """Ranks for sorted segments: each row's place in its segment after all rows of the segments before it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, int] = {}
        for batch in batches:
            segment = batch.column("segment").to_numpy()
            rank = np.empty(len(segment), np.int64)
            for own in np.unique(segment).tolist():
                here = segment == own
                begin, n = seen.get(own, int(starts[own])), int(here.sum())
                rank[here] = begin + 1 + np.arange(n)
                seen[own] = begin + n
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(rank)], [*batch.schema.names[:-1], "rank"])

    return run


def rank_highest(scored: DataFrame, n: int, n_segments: int | None = None) -> DataFrame:
    """Add ``rank`` to rows with ``doc_id`` and ``score``: 1, 2, ... from the highest score, NULL beyond ``n``.

    Equal scores go by ``doc_id``, smaller ones first and missing ones last;
    rows equal in both are interchangeable. ``scored`` is read several times, so
    it should be stored.
    """
    n_segments = n_segments or int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    unranked = F.lit(None).cast("long").alias("rank")
    if n <= 0:
        return scored.select("*", unranked)
    runs = scored.select("doc_id", "score").sortWithinPartitions(*order)
    # A fixed number of samples for each run.
    samples = runs.mapInArrow(_regular_samples, "score long, none byte, doc_id long, n long").toPandas()
    samples = samples.sort_values(["score", "none", "doc_id"])
    at = np.searchsorted(samples["n"].cumsum(), samples["n"].sum() * np.arange(1, n_segments) / n_segments)
    splitters = np.unique(np.array(list(samples.iloc[at][["score", "none", "doc_id"]].itertuples(index=False, name=None)), [("score", np.int64), ("none", np.int8), ("doc_id", np.int64)]))
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in scored.schema)
    cut = scored.mapInArrow(_segments(splitters), f"{columns}, segment int")
    sizes = np.zeros(len(splitters) + 1, np.int64)
    for row in cut.groupBy("segment").count().collect():  # a row a segment
        sizes[row["segment"]] = row["count"]
    starts = np.cumsum(sizes) - sizes
    needed = int(np.searchsorted(starts, n, "left"))  # segments that begin before the last rank drawn
    merged = cut.where(F.col("segment") < needed).repartitionById(needed, "segment").sortWithinPartitions("segment", *order)
    ranked = merged.mapInArrow(_number(starts), f"{columns}, rank long")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= n, F.col("rank")))
    return ranked.unionByName(cut.where(F.col("segment") >= needed).drop("segment").select("*", unranked))


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest_run: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words by their likeness to the ``target`` texts.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    A-Z lower-cased. Returns for every document ``doc_id``, ``n_features`` (runs
    of one to ``longest_run`` words), ``weight``, ``score`` and ``rank``, NULL
    for documents that are not drawn. A NULL text has no words. Documents that
    share an id share their noise and are drawn for themselves. Without target
    texts, or documents, all buckets count as equally likely there.
    """
    gains = bucket_gains(count_features(documents, longest_run, buckets), count_features(target, longest_run, buckets))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    scored = stored(rows.mapInArrow(_score(gains, longest_run, seed), SCORES), "importance-scores")
    enough = F.col("n_words") >= min_words
    eligible = scored.where(enough)
    ranked = rank_highest(eligible, percent * eligible.count() // 100)
    return ranked.unionByName(scored.where(~enough).select("*", F.lit(None).cast("long").alias("rank"))).drop("n_words")
