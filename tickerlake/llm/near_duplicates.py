"""Near duplicates by an exact Jaccard join on word n-grams.

A text's n-grams are ordered rarest first. Two texts that are similar enough
must share some of their first few (the prefix), so only prefixes are joined.
Pairs that meet there must then pass three exact bounds on their overlap:

* length: sets of too different a size cannot be similar;
* position: what still follows the last shared prefix n-gram limits the overlap;
* suffix: the n-grams are counted by range of hash, and ranges limit the overlap;
  each n-gram also flips one of many bits, so two sets differ by at least as many
  n-grams as bits.

What is left is verified once per pair on the full sets.

Only the classes of similar texts are wanted, not all pairs. So the first rounds
look at a few prefix n-grams of each text: one that many texts share links each
of them to one text, then to one text of each class so far. Once few pairs of
different classes are left, or rounds hardly link any more, a last pass over all
prefix n-grams tests every pair that is not yet in one class.

Texts are told apart by 64-bit hashes of their n-grams and sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.hashing import LOWER, combine, hash_spans, join_texts, mix, word_bounds
from tickerlake.llm.storage import scratch, stored

#: How often n-grams occur is counted in so many cells, shared by all n-grams of the same low hash bits.
COUNT_CELLS = 1 << 18
#: Ranges of hash for the suffix bound.
RANGES = 64
#: Numbers of 64 bits whose bits the n-grams of a set flip, for the bound inside the join.
BIT_WORDS = 16
#: Prefixes are longer than needed by the size of the set divided by this. Similar texts meet that much more often,
#: so each text can do without as many n-grams: those that turn out to be the most common.
EXTRA = 10
#: The first rounds look at so many prefix n-grams of a text, or up to twice as many.
FEW_GRAMS = 8
#: The last pass starts when the rounds before it would form at most so many pairs for each shared prefix n-gram of a text.
PAIRS_PER_ROW = 4
#: It also starts once a round adds at most this share of all links.
SETTLED = 0.02
#: N-grams that at least so many sets share count as common in the join.
LONG_RUN = 16
#: So many ids at most are sent to every task instead of exchanging the texts.
MOST_BROADCAST = 1_000_000
#: Bytes of text that are hashed at once.
PIECE = 1 << 20
#: A task hands on its n-grams once it holds more than so many.
MOST_GRAMS = 100_000


def ngram_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, A-Z lower-cased.

    A text of fewer than ``width`` words has its whole sequence as one n-gram;
    one without words has none.
    """
    at = 0
    while at < len(texts):
        upto, size = at, 0
        while upto < len(texts) and (upto == at or size + len(texts[upto]) <= PIECE):
            size += len(texts[upto])
            upto += 1
        data, offsets = join_texts(texts[at:upto])
        data = LOWER[data]
        starts, ends = word_bounds(data)
        words = hash_spans(data, starts, ends)
        borders = np.searchsorted(starts, offsets)
        grams = combine(words, width)
        for first, last in zip(borders, borders[1:]):
            if last - first >= width:
                yield np.unique(grams[first : last - width + 1])
            else:
                yield combine(words[first:last], last - first) if last > first else words[:0]
        at = upto


def set_id(grams: np.ndarray) -> int:
    """A signed 64-bit hash of a whole set."""
    return int(mix(np.array([mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _sets_of(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The n-gram sets of the batch's texts; only a piece of the texts is copied at a time."""
    texts, size = [], 0
    for text in batch.column(batch.schema.get_field_index("text")):
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= PIECE:
            yield from ngram_sets(texts, width)
            texts, size = [], 0
    yield from ngram_sets(texts, width)


def _describe(width: int):
    """Per text its set's id, size and counts by range; at the end the task's n-gram counts, a slice a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(COUNT_CELLS, np.int64)
        names = ["doc_id", "owner", "set_id", "n", "ranges", "bits", "slice", "cells"]
        for batch in batches:
            ids, sizes, ranges, bits = [], [], [], []
            for grams in _sets_of(batch, width):
                np.add.at(cells, (grams & np.uint64(COUNT_CELLS - 1)).astype(np.int64), 1)
                ids.append(set_id(grams) if len(grams) else None)
                sizes.append(len(grams))
                ranges.append(np.bincount((grams >> np.uint64(58)).astype(np.int64), minlength=RANGES).astype(np.int32))
                flips = np.bincount(((grams >> np.uint64(40)) % np.uint64(64 * BIT_WORDS)).astype(np.int64), minlength=64 * BIT_WORDS)
                bits.append(np.packbits((flips & 1).astype(bool)).view(np.int64))
            n = len(ids)
            lists = lambda parts, size, kind: pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1, dtype=np.int32) * size), pa.array(np.concatenate([*parts, np.zeros(0, kind)]).astype(kind))
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("owner"),
                    pa.array(ids, pa.int64()),
                    pa.array(sizes, pa.int64()),
                    lists(ranges, RANGES, np.int32),
                    lists(bits, BIT_WORDS, np.int64),
                    pa.nulls(n, pa.int32()),
                    pa.nulls(n, pa.list_(pa.int64())),
                ],
                names,
            )
        parts = cells.reshape(-1, 4096)
        used = [i for i, p in enumerate(parts) if p.any()]
        n = len(used)
        yield pa.RecordBatch.from_arrays(
            [
                *[pa.nulls(n, pa.int64())] * 4,
                pa.nulls(n, pa.list_(pa.int32())),
                pa.nulls(n, pa.list_(pa.int64())),
                pa.array(used, pa.int32()),
                pa.array([parts[i] for i in used], pa.list_(pa.int64())),
            ],
            names,
        )

    return run


def _prefixes(width: int, percent: int, common: np.ndarray):
    """The rarest n-grams of each set, as many as a similar set must hit, with their positions from 1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, seen, held = [], set(), 0
            for grams in _sets_of(batch, width):
                n = len(grams)
                if not n or (own := set_id(grams)) in seen:
                    continue
                seen.add(own)
                order = np.argsort(common[(grams & np.uint64(COUNT_CELLS - 1)).astype(np.int64)], kind="stable")
                first = grams[order[: n - -(-percent * n // 100) + 1 + n // EXTRA]]
                k = len(first)
                out.append((first.view(np.int64), np.full(k, own), np.full(k, n, np.int32), np.arange(1, k + 1, dtype=np.int32)))
                held += k
                if held > MOST_GRAMS:
                    yield _columns(out)
                    out, held = [], 0
            if out:
                yield _columns(out)

    return run


def _columns(rows: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], ["gram", "id", "n", "at"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by n-gram and set, one of each, and only where two sets share the n-gram."""
    carried, done = None, False  # the last row so far, and whether it was given out
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if carried is None else [carried, batch]).combine_chunks()
        gram, own = (table.column(c).to_numpy() for c in ("gram", "id"))
        first_of_set = np.flatnonzero(np.concatenate(([True], (gram[1:] != gram[:-1]) | (own[1:] != own[:-1]))))
        run = gram[first_of_set]
        with_next = run[1:] == run[:-1]
        shared = np.concatenate(([False], with_next)) | np.concatenate((with_next, [False]))
        done = done and carried is not None
        chosen = first_of_set[1:][shared[1:]] if done else first_of_set[shared]
        done = bool(shared[-1]) or (done and len(run) == 1)
        carried = table.slice(first_of_set[-1], 1).combine_chunks().to_batches()[0]
        yield from table.take(pa.array(chosen)).to_batches()


class _Sets:
    """Everything known of the distinct sets, and the test of candidate pairs."""

    def __init__(self, described: DataFrame, texts: DataFrame, shared: DataFrame, width: int, percent: int):
        self.texts, self.width, self.percent = texts, width, percent
        meeting = shared.select(F.col("id").alias("set_id")).distinct()
        self.ranges = stored(
            described.join(meeting, "set_id", "left_semi")
            .groupBy("set_id")
            .agg(F.min("owner").alias("owner"), F.first("ranges").alias("ranges"), F.first("bits").alias("bits")),
            "ngram-ranges",
        )

    def grams(self, pairs: DataFrame, folder: str) -> DataFrame:
        """The full sets of the texts in ``pairs``, hashed again from the texts."""
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        owners = stored(self.ranges.join(wanted, "set_id", "left_semi").select("owner"), "candidate-texts", folder)
        if owners.count() <= MOST_BROADCAST:
            owners = F.broadcast(owners)  # else the texts are exchanged
        found = self.texts.join(owners, "owner", "left_semi").mapInArrow(_full_sets(self.width), "set_id long, grams array<long>")
        return stored(found, "ngram-sets", folder)

    def split_runs(self, rows: DataFrame) -> DataFrame:
        """The rows of those n-grams that still join texts of different classes.

        Rows of n-grams that many texts share also get their set's bits, so that
        the join itself can apply the suffix bound.
        """
        split = rows.groupBy(F.col("gram").alias("g")).agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("run")
        )
        kept = rows.join(split.where("low != high").select("g", "run"), F.col("gram") == F.col("g")).drop("g")
        bits = self.ranges.select("set_id", F.struct(*[F.get("bits", F.lit(i)).alias(f"b{i}") for i in range(BIT_WORDS)]).alias("flips"))
        return kept.join(bits, (F.col("id") == F.col("set_id")) & (F.col("run") >= LONG_RUN), "left").drop("set_id", "run")

    def pairs(self, rows: DataFrame, other: DataFrame, whole: bool, folder: str) -> DataFrame:
        """The similar pairs (``a``, ``b``) of different classes that meet at an n-gram in ``rows`` and ``other``.

        Only where both hold all shared n-grams of a pair but those left out (``whole``) does their number bound the overlap.
        """
        other = other.select(*[F.col(c).alias(f"{c}_b") for c in ("gram", "id", "n", "at", "component", "flips")])
        rest = F.least(F.col("n") - F.col("at"), F.col("n_b") - F.col("at_b"))
        need = _overlap(F.col("n"), F.col("n_b"), self.percent)
        apart = sum(F.bit_count(F.col(f"flips.b{i}").bitwiseXOR(F.col(f"flips_b.b{i}"))) for i in range(BIT_WORDS))
        met = (
            rows.join(
                other,
                (F.col("gram") == F.col("gram_b"))
                & (F.col("component") != F.col("component_b"))
                & (100 * F.least("n", "n_b") >= self.percent * F.greatest("n", "n_b"))
                & (F.least("at", "at_b") + rest >= need)
                & (F.col("flips").isNull() | (apart <= F.col("n") + F.col("n_b") - 2 * need)),
            )
            .select(
                F.least("id", "id_b").alias("a"), F.greatest("id", "id_b").alias("b"), need.alias("need"), rest.alias("rest"), "gram",
                F.floor(F.least("n", "n_b") / EXTRA).alias("left_out"),
            )
            .groupBy("a", "b", "need", "left_out")
            .agg(F.count_distinct("gram").alias("common"), F.min("rest").alias("rest"))
            .where(F.col("common") + F.col("left_out") + F.col("rest") >= F.col("need") if whole else F.lit(True))
        )
        for side in "ab":
            met = met.join(self.ranges.select(F.col("set_id").alias(side), F.col("ranges").alias(f"ranges_{side}")), side)
        met = stored(met.where(_within_ranges("ranges_a", "ranges_b") >= F.col("need")).select("a", "b", "need"), "candidate-pairs", folder)
        grams = self.grams(met, folder)
        for side in "ab":
            met = met.join(grams.select(F.col("set_id").alias(side), F.col("grams").alias(f"grams_{side}")), side)
        return met.where(F.size(F.array_intersect("grams_a", "grams_b")) >= F.col("need")).select("a", "b")


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, held = [], 0
            for grams in _sets_of(batch, width):
                sets.append(grams)
                held += len(grams)
                if held > MOST_GRAMS:
                    yield _whole(sets)
                    sets, held = [], 0
            if sets:
                yield _whole(sets)

    return run


def _whole(sets: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    flat = np.concatenate(sets).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array([set_id(s) for s in sets], pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], ["set_id", "grams"]
    )


def _overlap(na: Column, nb: Column, percent: int) -> Column:
    """The least overlap that two sets of these sizes need."""
    return F.ceil(percent * (na + nb) / (100 + percent))


def _within_ranges(a: str, b: str) -> Column:
    """The most n-grams that two sets can share, by their counts in each range of hash."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)


def _common_cells(described: DataFrame) -> np.ndarray:
    """For each cell of n-gram counts its rank: 0, or for cells well above the usual the power of two of their excess."""
    summed = (
        described.where("slice IS NOT NULL")
        .select("slice", F.posexplode("cells"))
        .where("col > 0")
        .groupBy((F.col("slice") * 4096 + F.col("pos")).alias("cell"))
        .agg(F.sum("col").alias("n"))
        .toPandas()
    )
    counts = np.zeros(COUNT_CELLS)
    counts[summed["cell"]] = summed["n"]
    usual = np.median(counts)
    return np.log2(np.maximum(1, (counts - usual) / (4 * np.sqrt(usual) + 4))).astype(np.int8)


def _pairs_between_classes(rows: DataFrame) -> tuple[int, int]:
    """How many rows there are, and how many pairs of them share an n-gram but no class."""
    by_class = rows.groupBy("gram", "component").agg(F.count("*").alias("n"))
    by_gram = by_class.groupBy("gram").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("inside"))
    total = by_gram.agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("inside")) / 2)).first()
    return total[0] or 0, total[1] or 0


def _least_common(shared: DataFrame) -> DataFrame:
    """The prefix n-grams that texts have in common, without each text's most common ones.

    Two similar texts share more than ``n // EXTRA`` n-grams of their prefixes,
    ``n`` being the size of either set. If both leave out as many, and agree on
    which are the most common, one shared n-gram still remains. A passage that
    many texts quote thus no longer brings them together, and texts that share
    only a phrase are left without n-grams.

    ``typical`` is the share of a text's n-grams that occur elsewhere: the
    least edited text of a group of copies has most, and most others link to it.
    """
    runs = shared.groupBy(F.col("gram").alias("g")).agg(F.count("*").alias("run"))
    own = Window.partitionBy("id")
    counted = shared.join(runs, F.col("gram") == F.col("g")).withColumns(
        {"met": F.count("*").over(own), "place": F.row_number().over(own.orderBy("run", "gram"))}
    )
    least = counted.where(F.col("place") <= F.col("met") - F.floor(F.col("n") / EXTRA))
    return least.withColumn("typical", F.col("met") / F.col("n")).drop("g", "run", "met", "place")


def similar_classes(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Classes of documents connected by a Jaccard similarity of at least ``percent`` on ``width``-word n-grams.

    Returns ``doc_id``, ``n_shingles`` (the size of the document's set) and
    ``component_id``, the smallest ``doc_id`` of its class. Words are runs
    without ASCII white space, A-Z lower-cased. A document of fewer words than
    ``width`` has one n-gram; one without words (or a NULL text) has none and is
    alone. Copies have equal sets and are compared as one. A document without an id
    has its class's smallest ``doc_id`` too, or NULL if no other has one.
    """
    # A text without an id is found again by its hash.
    owner = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("owner")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), owner, F.col("text").cast("binary").alias("text"))
    described = stored(
        texts.mapInArrow(
            _describe(width), "doc_id long, owner long, set_id long, n long, ranges array<int>, bits array<long>, slice int, cells array<long>"
        ),
        "ngram-summaries",
    )
    common = _common_cells(described)
    summaries = described.where("slice IS NULL")
    prefixes = texts.mapInArrow(_prefixes(width, percent, common), "gram long, id long, n int, at int")
    spark = documents.sparkSession
    with scratch(spark) as folder:
        shared = prefixes.repartition("gram").sortWithinPartitions("gram", "id").mapInArrow(_shared, prefixes.schema)
        shared = stored(_least_common(stored(shared, "shared-ngrams", folder)), "meeting-texts")
    sets = _Sets(summaries.where("n > 0"), texts, shared, width, percent)

    # A longer text keeps a smaller share of its n-grams; what it keeps, similar texts keep too.
    share = F.pow(F.lit(2), F.greatest(F.lit(0), F.floor(F.log2(F.col("n") / (4 * FEW_GRAMS))))).cast("long")
    few = stored(shared.where(F.pmod(F.xxhash64("gram"), share) == 0), "few-ngrams")
    classes = spark.createDataFrame([], "node long, component long")
    links, turn, last = None, 0, False
    while True:
        with scratch(spark) as folder:
            rows = (shared if last else few).join(classes, F.col("id") == F.col("node"), "left")
            rows = rows.withColumn("component", F.coalesce("component", "id")).drop("node")
            rows = stored(sets.split_runs(rows), "split-ngrams", folder)
            other = rows
            if not last:
                n_rows, n_pairs = _pairs_between_classes(rows)
                if n_pairs <= PAIRS_PER_ROW * n_rows:
                    last = True
                    continue
                # At first one text for each n-gram, then one of each class.
                groups = [F.col("gram").alias("_gram"), *([F.col("component").alias("_class")] if turn else [])]
                best = F.max_by(F.struct("gram", "id", "n", "at", "component", "flips"), F.struct("typical", "id"))
                other = rows.groupBy(*groups).agg(best.alias("best")).select("best.*")
            found = stored(sets.pairs(rows, other, last, folder), "similar-pairs")
        n_found = found.count()
        if n_found:
            links = found if links is None else links.unionByName(found)
            classes = stored(connected_components(links), "classes")
        if last:
            break
        last = turn > 0 and (links is None or n_found <= SETTLED * links.count())
        turn += 1
    members = summaries.join(classes, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "set_id").alias("class")
    )
    members = stored(members, "members")
    smallest = members.where("class IS NOT NULL").groupBy(F.col("class").alias("_class")).agg(F.min("doc_id").alias("first"))
    return members.join(smallest, F.col("class") == F.col("_class"), "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id")
    )


def keep_one_of_each_class(documents: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """The documents without near duplicates: exactly one row of each class stays, one with the smallest ``doc_id``.

    Ids may be missing or repeat; a NULL stays only if its class has no other id.
    Rows without words belong to no class and all stay.
    """
    # Rows of one key have the same id and text, so they are in one class.
    key = F.xxhash64("doc_id", "text").alias("key")
    keyed = documents.select(F.struct("*").alias("row"), key)
    classes = similar_classes(documents.select(key.alias("doc_id"), "text"), percent, width).where("n_shingles > 0")
    members = classes.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("class"), F.count("*").alias("n"))
    ids = documents.select(key, "doc_id").distinct()
    members = stored(members.join(ids, "key"), "class-members")
    first = members.groupBy("class").agg(F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "key")).alias("first"))
    marked = members.join(first, "class").select("key", "n", (F.col("key") == F.col("first.key")).alias("stays"))
    marked = stored(marked.where("n > 1 OR NOT stays"), "repeated-rows")
    single = keyed.join(marked, "key", "left_anti").select("row.*")
    several = marked.where("stays")
    if several.isEmpty():
        return single
    return single.unionByName(keyed.join(several, "key", "left_semi").dropDuplicates(["key"]).select("row.*"))
