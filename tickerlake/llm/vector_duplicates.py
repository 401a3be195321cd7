"""Near duplicates among embeddings through a pivot-permutation index.

A sample of the vectors serves as pivots; no two of them are near copies, so a
large group of near copies has few pivots and its members share them. Each
vector is described by its nearest pivots in order. Vectors are filed under each of these pivots; two
vectors are compared if they share enough of them, and their exact cosine
decides. Under a pivot with many vectors, blocks of them are compared in
parallel tasks, as matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.storage import stored

#: Vectors of one pivot in a block; a task compares two blocks.
BLOCK = 1024
#: Two pivots have a cosine below the threshold less this, so that loose groups have few pivots as well.
PIVOT_MARGIN = 0.1


def _usable(embedding: str) -> Column:
    doubles = F.transform(F.col(embedding), lambda x: x.cast("double"))
    finite = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(doubles, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _apart(unit: np.ndarray, cosine: float) -> np.ndarray:
    """The rows of ``unit`` whose cosine with every earlier row chosen is below ``cosine``."""
    free, chosen = np.ones(len(unit), bool), []
    for i in range(len(unit)):
        if free[i]:
            chosen.append(i)
            free &= unit @ unit[i] < cosine
    return unit[chosen]


def _far(pivots: np.ndarray, cosine: float):
    """The vectors whose cosine with every pivot is below ``cosine``."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 4096):
                part = frame.iloc[at : at + 4096]
                yield part[(_unit(part["embedding"]) @ pivots.T < cosine).all(axis=1)]

    return run


def _draw_pivots(vectors: DataFrame, most: int, cosine: float) -> np.ndarray | None:
    """Up to ``most`` unit vectors, no two with a cosine of ``cosine`` or more; fewer only if every vector is that near to one.

    What is left out for being near another is replaced by draws from the
    vectors that are far from all pivots so far.
    """
    pivots, rest = None, vectors
    while pivots is None or len(pivots) < most:
        missing = most - (0 if pivots is None else len(pivots))
        sample = rest.orderBy(F.xxhash64("vec_id", F.lit(5)), "vec_id").limit(missing).toPandas()
        if sample.empty:
            break
        drawn = _apart(_unit(sample["embedding"]), cosine)
        pivots = drawn if pivots is None else np.concatenate((pivots, drawn))
        rest = vectors.mapInPandas(_far(pivots, cosine), vectors.schema)
    return pivots


def _file(pivots: np.ndarray, nearest: int):
    """Each vector once under each of its nearest pivots."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 4096):
                part = frame.iloc[at : at + 4096]
                x = _unit(part["embedding"])
                near = x @ pivots.T
                k = min(nearest, len(pivots))
                top = np.argpartition(-near, k - 1, axis=1)[:, :k]
                top = np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1)
                yield pd.DataFrame(
                    {
                        "vec_id": np.repeat(part["vec_id"].to_numpy(), k),
                        "pivot": top.ravel().astype(np.int32),
                        "pivots": [p for p in top.astype(np.int32) for _ in range(k)],
                        "unit": [v for v in x for _ in range(k)],
                    }
                )

    return run


def _components_within(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row it is connected to."""
    label = np.arange(len(linked))
    while True:
        lowest = np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(label, lowest)
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def _compare(n_pivots: int, shared: int, threshold: float):
    def run(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """Links between the two blocks: their number per vector, and enough of them to connect what is linked."""
        if not len(left) or not len(right):
            return pd.DataFrame({"vec_id": [], "n_links": [], "linked_to": []})
        pivot, i, j = key
        marks = []
        for side in (left, right):
            m = np.zeros((len(side), n_pivots), np.float32)
            np.put_along_axis(m, np.stack(side["pivots"].to_numpy()), 1, axis=1)
            marks.append(m)
        x, y = (np.stack(s["unit"].to_numpy()) for s in (left, right))
        a, b = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        # A pair meets under each pivot it shares; it counts under the lowest one alone.
        linked = (x @ y.T >= threshold) & (marks[0] @ marks[1].T >= shared) & (marks[0][:, :pivot] @ marks[1][:, :pivot].T == 0)
        linked &= a[:, None] != b[None, :]
        counts = [(a, linked.sum(axis=1))] + ([(b, linked.sum(axis=0))] if i != j else [])
        both = np.concatenate((a, b))
        square = np.zeros((len(both), len(both)), bool)
        square[: len(a), len(a) :] = linked
        square |= square.T
        root = both[_components_within(square)]
        out = [pd.DataFrame({"vec_id": v, "n_links": n, "linked_to": v}) for v, n in counts]
        out.append(pd.DataFrame({"vec_id": both, "n_links": 0, "linked_to": root}))
        out = pd.concat(out)
        return out[(out["n_links"] > 0) | (out["vec_id"] != out["linked_to"])]

    return run


def similar_vectors(
    embeddings: DataFrame, threshold: float = 0.9, nearest: int = 8, shared: int = 2, pivot_factor: float = 2.0, most_pivots: int = 4096
) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group what is connected.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept`` (true for
    that one). Every link found is exact in double precision; pairs that share
    fewer than ``shared`` of their ``nearest`` pivots are missed. Vectors that
    are NULL, zero, or hold a NULL, NaN or infinite component have no links.

    The number of pivots is ``pivot_factor`` times the square root of the
    number of vectors, at most ``most_pivots``, so that lists stay short as the
    collection grows. Vectors must have one length.
    """
    vectors = embeddings.select("vec_id", "embedding").where(_usable("embedding"))
    count = vectors.count()
    n_pivots = min(most_pivots, max(16, int(pivot_factor * count**0.5)))
    pivots = _draw_pivots(vectors, n_pivots, threshold - PIVOT_MARGIN)
    if pivots is None:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    shared = min(shared, len(pivots))
    filed = vectors.mapInPandas(
        _file(pivots, nearest), "vec_id long, pivot int, pivots array<int>, unit array<double>"
    )
    filed = stored(filed, "pivot-lists")
    blocks = filed.groupBy(F.col("pivot").alias("_pivot")).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    dealt = filed.join(F.broadcast(blocks), F.col("pivot") == F.col("_pivot")).withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.col("n_blocks")).cast("int")
    )
    # Block i is compared with itself and every later block.
    left = dealt.select("vec_id", "pivot", "pivots", "unit", F.col("block").alias("i"), F.explode(F.sequence("block", F.col("n_blocks") - 1)).alias("j"))
    right = dealt.select(*[F.col(c).alias(c) for c in ("vec_id", "pivot", "pivots", "unit")], F.explode(F.sequence(F.lit(0), "block")).alias("i"), F.col("block").alias("j"))
    found = stored(
        left.groupBy("pivot", "i", "j")
        .cogroup(right.groupBy("pivot", "i", "j"))
        .applyInPandas(_compare(len(pivots), shared, threshold), "vec_id long, n_links long, linked_to long"),
        "vector-links",
    )
    classes = connected_components(found.select("vec_id", "linked_to"))
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (
        embeddings.select("vec_id")
        .join(counts, "vec_id", "left")
        .join(classes, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))
    )
