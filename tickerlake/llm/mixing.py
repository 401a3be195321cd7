"""A training mix with a target share of words for every source, by Pareto order sampling.

Every document has an expected number of copies, which rises with its length
class and is scaled so that a source's expected words equal its target. Whole
copies are certain. For the remaining fraction p, a document draws a random u
and ranks by the odds of u divided by the odds of p; documents are taken in
that order until the source's missing words are reached.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Weights dealt to the sources in code point order, again and again.
SOURCE_WEIGHTS = (5, 2, 1)
#: A source's ranks are summed in so many steps before single documents are ranked.
RANK_STEPS = 4096


def source_targets(sizes: dict[str | None, int], share: float, most: float, weights=SOURCE_WEIGHTS) -> dict[str | None, float]:
    """Share ``share`` times all words among the sources by weight, none above ``most`` times its own.

    Sources take the weights in code point order, NULL last. What a source
    cannot take is shared again by weight among the others.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    left, open_, targets = share * sum(sizes.values()), set(ordered), {}
    while open_:
        each = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * each > most * sizes[s]}
        if not full:
            return targets | {s: weight[s] * each for s in open_}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
        open_ -= full
    return targets


def expected_copies(words: dict[int, int], target: float, most: float, slope: float) -> dict[int, float]:
    """Copies for each length class so that the expected words equal ``target``.

    A class of documents twice as long weighs ``2 ** slope`` times as much; no
    class exceeds ``most`` copies.
    """
    low, high = 0.0, most
    for _ in range(100):
        scale = (low + high) / 2
        if sum(min(most, scale * 2 ** (slope * c)) * n for c, n in words.items()) < target:
            low = scale
        else:
            high = scale
    return {c: min(most, high * 2 ** (slope * c)) for c in words}


def _uniform(*columns: Column) -> Column:
    """A number strictly between 0 and 1 that depends on the given values alone."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def mix_sources(
    documents: DataFrame, share: float = 1.5, most: float = 2.0, slope: float = 0.125, seed: int = 17
) -> DataFrame:
    """Choose how often the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words; 0 for a NULL text),
    ``source_size``, ``target`` (the source's words in the mix), ``copies`` and
    ``taken`` (``size`` times ``copies``). A source misses its target by at
    most half the document at which sampling stops. Reruns give the same mix.
    Repeated rows are sampled as documents of their own; documents without a
    word add none. The session's driver holds one line per source and length
    class, as it must to deal out the weights.
    """
    spark = documents.sparkSession
    sized = stored(
        documents.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).cast("long").alias("size"))
        .fillna(0, ["size"])
        .withColumn("length_class", F.floor(F.log2(F.col("size") + 1)).cast("int")),
        "mix-sizes",
    )
    classes = sized.groupBy("source", "length_class").agg(F.sum("size").alias("words")).collect()
    by_source: dict[str | None, dict[int, int]] = {}
    for r in classes:
        by_source.setdefault(r["source"], {})[r["length_class"]] = r["words"]
    sizes = {s: sum(c.values()) for s, c in by_source.items()}
    targets = source_targets(sizes, share, most)
    plan = []
    for source, words in by_source.items():
        copies = expected_copies(words, targets[source], most, slope)
        missing = targets[source] - sum(math.floor(copies[c]) * n for c, n in words.items())
        plan += [(source, c, sizes[source], float(targets[source]), math.floor(copies[c]), copies[c] % 1, missing) for c in words]
    planned = spark.createDataFrame(
        plan,
        "source string, length_class int, source_size long, target double, whole int, fraction double, missing double",
    ).withColumnsRenamed({"source": "_source", "length_class": "_class"})

    odds = lambda p: p / (1 - p)
    # The plan came from the session's driver, so its size is known to fit.
    ranked = (
        sized.join(F.broadcast(planned), F.col("source").eqNullSafe(F.col("_source")) & (F.col("length_class") == F.col("_class")))
        .drop("_source", "_class")
        .withColumn("rank", F.when(F.col("fraction") > 0, odds(_uniform(F.col("doc_id"), F.lit(seed))) / odds(F.col("fraction"))))
        .withColumn("step", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_STEPS).cast("int"))
    )
    steps = ranked.where("step IS NOT NULL").groupBy("source", "step", "missing").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("step")
    last_step = (
        steps.withColumn("before", F.sum("words").over(upto) - F.col("words"))
        .where((F.col("before") < F.col("missing")) & (F.col("before") + F.col("words") >= F.col("missing")))
        .groupBy(F.col("source").alias("_source"))
        .agg(F.min(F.struct("step", "before")).alias("last"))
    )
    # One row per source.
    placed = ranked.join(F.broadcast(last_step), F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    # Only the documents of the step that reaches the target are ranked one by one.
    on_edge = F.col("step") == F.col("last.step")
    edge_order = Window.partitionBy("source").orderBy("rank", "doc_id", "size")
    before = F.col("last.before") + F.sum("size").over(edge_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    edge = placed.where(on_edge).withColumn("extra", (before + F.col("size") / 2 < F.col("missing")).cast("int"))
    # Without a last step, either nothing is missing or every fraction is needed.
    rest = placed.where(~F.coalesce(on_edge, F.lit(False))).withColumn(
        "extra",
        F.when(F.col("step").isNull(), 0)
        .when(F.col("last").isNull(), (F.col("missing") > 0.5).cast("int"))
        .otherwise((F.col("step") < F.col("last.step")).cast("int")),
    )
    copies = F.col("whole") + F.col("extra")
    return edge.unionByName(rest).select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken")
    )


def repeat_by_mix(documents: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as many times as ``mix_sources`` takes it, with its columns as they are.

    Every row is drawn for itself, whatever its id; rows equal in all columns
    are drawn alike.
    """
    key = F.xxhash64("*").alias("key")
    mixed = mix_sources(documents.select(key.alias("doc_id"), "source", "text"), **settings).where("copies > 0")
    copies = mixed.groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
    taken = documents.select(F.struct("*").alias("row"), key).join(copies, "key")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
