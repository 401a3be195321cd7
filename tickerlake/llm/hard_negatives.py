"""Hard negatives for training embeddings, found through segment summaries.

For an anchor, the rows of its own label with the highest scores are its
positives. A hard negative has another label and scores nearly as high as a
positive does. Scores are inner products of vectors of whole numbers.

Every vector is cut into segments, and each segment's mean and deviation are
stored. The product of two means, plus or minus the product of the deviations,
bounds what a segment adds to a score. Few long segments rule out some pairs,
more and shorter ones rule out others, and only what is left is scored exactly.

Each task holds a part of the rows and reads the anchors from the shared folder
block by block, so memory does not grow with either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import stored

#: Segments of each vector, from coarse to fine.
SEGMENTS = (4, 16)
#: Bytes of vectors that a task holds at once.
HELD_BYTES = 64 << 20
#: Anchors, and rows, that are compared at once.
ANCHORS, ROWS = 1024, 4096
FOUND = "anchor long, positive int, vec_id long, score long"


def summarize(vectors: np.ndarray) -> np.ndarray:
    """For each level of ``SEGMENTS`` the means, then the deviations, both scaled so that their products bound sums."""
    out = []
    for parts in SEGMENTS:
        starts = np.unique(np.arange(parts) * vectors.shape[1] // parts)
        length = np.diff(np.append(starts, vectors.shape[1]))
        mean = np.add.reduceat(vectors, starts, axis=1) / length
        off = vectors - np.repeat(mean, length, axis=1)
        out += [mean * np.sqrt(length), np.sqrt(np.add.reduceat(off * off, starts, axis=1))]
    return np.concatenate(out, axis=1)


@dataclass
class Vectors:
    """Rows of the table of vectors as arrays; anchors also carry their number and the scores of their positives."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    summaries: np.ndarray
    numbers: np.ndarray | None = None
    positives: np.ndarray | None = None

    @classmethod
    def read(cls, table: pa.Table) -> Vectors:
        matrix = lambda name: table.column(name).combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        more = [table.column("anchor").to_numpy(), matrix("positives")] if "positives" in table.schema.names else []
        return cls(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), matrix("vector"), matrix("summary"), *more)

    def part(self, at: int, n: int) -> Vectors:
        return Vectors(*(x[at : at + n] for x in (self.ids, self.labels, self.vectors, self.summaries)))


def _bounds(a: Vectors, b: Vectors) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lower and upper bounds of all scores, tighter each time, with room for rounding."""
    at, dims = 0, a.vectors.shape[1]
    for parts in SEGMENTS:
        n = min(parts, dims)
        means, deviations = (x.summaries[:, at : at + n] for x in (a, b)), (x.summaries[:, at + n : at + 2 * n] for x in (a, b))
        middle, spread = (left @ right.T for left, right in (means, deviations))
        spread += 0.5 + 1e-9 * (np.abs(middle) + spread)
        yield middle - spread, middle + spread
        at += 2 * n


def _exact(a: Vectors, b: Vectors, wanted: np.ndarray) -> np.ndarray:
    """The scores of the wanted pairs; the others get minus infinity."""
    if wanted.mean() > 0.05:  # then one product of all is faster
        return np.where(wanted, a.vectors @ b.vectors.T, -np.inf)
    out = np.full(wanted.shape, -np.inf)
    i, j = np.nonzero(wanted)
    for at in range(0, len(i), 1 << 16):
        own = slice(at, at + (1 << 16))
        out[i[own], j[own]] = np.einsum("nd,nd->n", a.vectors[i[own]], b.vectors[j[own]])
    return out


def _kth(scores: np.ndarray, k: int) -> np.ndarray:
    """Each line's k-th highest score; minus infinity if there are fewer."""
    n = scores.shape[1]
    return np.partition(scores, n - k, axis=1)[:, n - k] if n >= k else np.full(len(scores), -np.inf)


def _highest(line: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the first ``k`` of their line: high scores first, then small ids."""
    order = np.lexsort((ids, -scores, line))
    ordered = line[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered, "left") < k]


class _Best:
    """The best entries of each line, gathered tile by tile."""

    def __init__(self, k: int):
        self.k, self.found = k, []

    def add(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Take in a tile of scores; returns what a later entry must reach."""
        least = _kth(scores, self.k)
        line, at = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        own = _highest(line, ids[at], scores[line, at], self.k)
        self.found.append((line[own], ids[at[own]], scores[line[own], at[own]]))
        return least

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        line, ids, scores = (np.concatenate(x) for x in zip(*self.found))
        own = _highest(line, ids, scores, self.k)
        return line[own], ids[own], scores[own]


def _find_positives(anchors: Vectors, rows: Vectors, k: int) -> Iterator[tuple]:
    """The ``k`` best rows of each anchor's label."""
    best, least = _Best(k), np.full(len(anchors.ids), -np.inf)
    for at in range(0, len(rows.ids), ROWS):
        tile = rows.part(at, ROWS)
        wanted = (anchors.labels[:, None] == tile.labels) & (anchors.ids[:, None] != tile.ids)
        for low, high in _bounds(anchors, tile):
            least = np.maximum(least, _kth(np.where(wanted, low, -np.inf), k))
            wanted &= high >= least[:, None]
        least = np.maximum(least, best.add(_exact(anchors, tile, wanted), tile.ids))
    yield 0, *best.result()


def _find_negatives(k: int, percent: int) -> Callable:
    def run(anchors: Vectors, rows: Vectors, _: int) -> Iterator[tuple]:
        """For each positive the ``k`` best rows of other labels that score up to as high, and at least ``percent`` of it."""
        positives = anchors.positives  # NaN where an anchor has fewer
        best = [_Best(k) for _ in range(positives.shape[1])]
        lowest, highest = (pick(positives, axis=1, initial=start, where=positives >= 0) for pick, start in ((np.min, np.inf), (np.max, -np.inf)))
        for at in range(0, len(rows.ids), ROWS):
            tile = rows.part(at, ROWS)
            wanted = anchors.labels[:, None] != tile.labels
            for low, high in _bounds(anchors, tile):
                wanted &= (100 * high >= percent * lowest[:, None]) & (low <= highest[:, None])
            scores = _exact(anchors, tile, wanted)
            for own, limit in zip(best, positives.T[:, :, None]):
                own.add(np.where((scores <= limit) & (100 * scores >= percent * limit), scores, -np.inf), tile.ids)
        for number, own in enumerate(best):
            yield number, *own.result()

    return run


def _search(anchor_folder: str, find: Callable, k: int):
    """Compare the rows of a task with all anchors."""

    def blocks() -> Iterator[Vectors]:
        files, root = fs.FileSystem.from_uri(anchor_folder)
        for info in files.get_file_info(fs.FileSelector(root)):
            if info.path.endswith(".parquet"):
                with files.open_input_file(info.path) as source:
                    for batch in pq.ParquetFile(source).iter_batches(ANCHORS):
                        if batch.num_rows:
                            yield Vectors.read(pa.Table.from_batches([batch]))

    def compare(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = Vectors.read(pa.Table.from_batches(held))
        for anchors in blocks():
            for positive, line, ids, scores in find(anchors, rows, k):
                columns = [anchors.numbers[line], np.full(len(line), positive, np.int32), ids, scores.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [c.split()[0] for c in FOUND.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size > HELD_BYTES:
                yield from compare(held)
                held, size = [], 0
        if held:
            yield from compare(held)

    return run


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            own = summarize(batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1))
            offsets = pa.array(np.arange(len(own) + 1, dtype=np.int32) * own.shape[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(offsets, pa.array(own.ravel()))], [*batch.schema.names, "summary"])


def _first(found: DataFrame, k: int) -> DataFrame:
    """Of what the tasks found, the first ``k`` for each anchor and positive, numbered from 1."""
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that nearly reach the positive's score.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``; the condition
    ``is_anchor`` on ``vec_id`` picks the anchors. Components are multiplied by
    ``scale`` and rounded down, and a score is the inner product of the results,
    exact below 2 ** 53. A negative scores at most as high as the positive and
    at least ``percent`` percent of it, so positives below 0 have none. High
    scores come first, ties go to the smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a NULL id, label or
    vector, or with a component that is NULL, NaN or infinite, take no part.
    Short vectors count as padded with zeros. Rows that share an id are anchors
    of their own and never each other's positives.
    """
    doubles = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    dims = max(1, usable.agg(F.max(F.size("embedding"))).first()[0] or 0)
    whole = F.transform(doubles, lambda x: F.floor(x * scale).cast("double"))
    padded = F.when(F.size("embedding") < dims, F.concat(whole, F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("embedding")))).otherwise(whole)
    slim = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), padded.alias("vector"))
    rows = stored(slim.mapInArrow(_summaries, "vec_id long, label long, vector array<double>, summary array<double>"), "vector-summaries")

    def search(anchors: DataFrame, label: str, find: Callable, k: int) -> DataFrame:
        folder = stored(anchors, label).inputFiles()
        if not folder:
            return rows.sparkSession.createDataFrame([], FOUND)
        return stored(_first(rows.mapInArrow(_search(folder[0].rpartition("/")[0], find, k), FOUND), k), f"{label}-found")

    # Numbered once, when stored.
    anchors = stored(rows.where(is_anchor).withColumn("anchor", F.monotonically_increasing_id()), "anchors")
    none = F.array().cast("array<double>").alias("positives")
    positives = search(anchors.select("*", none), "anchors-for-positives", _find_positives, n_positives)
    limits = [F.coalesce(F.max(F.when(F.col("rank") == r + 1, F.col("score"))).cast("double"), F.lit(float("nan"))) for r in range(n_positives)]
    known = positives.groupBy("anchor").agg(F.array(*limits).alias("positives"))
    negatives = search(anchors.join(known, "anchor"), "anchors-for-negatives", _find_negatives(n_negatives, percent), n_negatives)
    chosen = positives.select("anchor", (F.col("rank") - 1).alias("positive"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (
        negatives.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        .join(chosen, ["anchor", "positive"])
        .join(anchors.select("anchor", F.col("vec_id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
