"""Shards of nearly equal bytes, found by histogram sort.

Rows are ordered by a 64-bit key. The key space is cut into bins, the exact
bytes and rows of every bin are counted, and the bins that hold a shard border
are counted again in finer bins, until every border is within a tolerance of
its ideal place. Only then are the rows exchanged, once.

A bin with very many rows is refined as well, so that no task of the exchange
gets more than a small share of all rows. Everything the session's driver sees
is a histogram whose size depends on the number of shards, not on the rows.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.storage import stored

#: How many low key bits each round of counting leaves inside one bin.
LEVELS = (52, 44, 36, 28, 20, 12, 4, 0)
#: A bin with more than this share of all rows is split further.
LARGEST_BIN = 1 / 1024


@dataclass(frozen=True)
class Bin:
    """The keys whose bits above ``shift`` equal ``prefix``, with their exact totals."""

    shift: int
    prefix: int
    size: int
    rows: int

    @property
    def first_key(self) -> int:
        return self.prefix << self.shift


def copies_together_key(text: Column, row_id: Column) -> Column:
    """A sort key that mixes texts at random but keeps equal texts next to each other.

    The upper half comes from the text, the lower half from the row, so a group
    of copies too large for one shard can still be divided.
    """
    upper = F.xxhash64(text).bitwiseAND(F.lit(-(1 << 32)))
    lower = F.xxhash64(row_id).bitwiseAND(F.lit((1 << 32) - 1))
    return upper.bitwiseOR(lower)


def _count_bins(rows: DataFrame, shift: int, parents: list[Bin]) -> list[Bin]:
    if parents:
        rows = rows.where(F.shiftright("_key", parents[0].shift).isin([b.prefix for b in parents]))
    counted = rows.groupBy(F.shiftright("_key", shift).alias("prefix")).agg(
        F.sum("_size").alias("size"), F.count("*").alias("rows")
    )
    return [Bin(shift, r["prefix"], r["size"], r["rows"]) for r in counted.collect()]


def _borders(bins: list[Bin], n_shards: int, tolerance: float) -> tuple[list[int], set[Bin]]:
    """For each inner border the number of bins before it, and the bins too coarse to hold it."""
    below = [0, *accumulate(b.size for b in bins)]
    total, places, coarse = below[-1], [], set()
    for shard in range(1, n_shards):
        ideal = total * shard / n_shards
        at = min(bisect_left(below, ideal), len(bins))
        if at and ideal - below[at - 1] < below[at] - ideal:
            at -= 1
        places.append(at)
        if abs(below[at] - ideal) > tolerance * total / n_shards:
            around = bins[at - 1] if below[at] > ideal else bins[min(at, len(bins) - 1)]
            if around.shift and around.rows > 1:
                coarse.add(around)
    return places, coarse


def shard_by_size(
    rows: DataFrame, n_shards: int, key: Column, size: Column, order: list[str], tolerance: float = 0.002
) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Shards are ranges of ``key`` whose summed ``size`` differs from an equal
    share by at most ``tolerance`` of it, or by half the row on the border
    where rows are larger than that. Rows with one and the same key stay
    together. Slots follow the key, then the columns ``order``; rows equal in
    all of them are interchangeable. ``key`` and ``size`` must not be NULL. An
    empty table gives an empty result.
    """
    columns = rows.columns
    keyed = stored(rows.select("*", key.alias("_key"), size.alias("_size")), "shard-keys")
    slim = keyed.select("_key", "_size")
    bins = sorted(_count_bins(slim, LEVELS[0], []), key=lambda b: b.first_key)
    most = max(1, sum(b.rows for b in bins) * LARGEST_BIN)
    refined: dict[int, list[int]] = {}
    places: list[int] = []
    for shift, finer in zip(LEVELS, [*LEVELS[1:], None]):
        places, coarse = _borders(bins, n_shards, tolerance)
        coarse |= {b for b in bins if b.rows > most and b.shift}
        coarse = {b for b in coarse if b.shift == shift}
        if not coarse or finer is None:
            break
        refined[shift] = [b.prefix for b in coarse]
        finer_bins = _count_bins(slim, finer, sorted(coarse, key=lambda b: b.first_key))
        bins = sorted([b for b in bins if b not in coarse] + finer_bins, key=lambda b: b.first_key)

    table, shard, slot = [], 0, 0
    for i, b in enumerate(bins):
        while shard < len(places) and places[shard] <= i:
            shard, slot = shard + 1, 0
        table.append({"_shift": b.shift, "_prefix": b.prefix, "shard": shard, "_first": slot})
        slot += b.rows
    ranges = keyed.sparkSession.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(table)), "array<struct<_shift:int,_prefix:bigint,shard:int,_first:bigint>>"))
    )

    level = F.lit(LEVELS[min(len(refined), len(LEVELS) - 1)])
    for shift in sorted(refined):
        level = F.when(F.shiftright("_key", shift).isin(refined[shift]), level).otherwise(F.lit(shift))
    prefix = F.lit(None).cast("long")
    for shift in LEVELS:
        prefix = F.when(F.col("_shift") == shift, F.shiftright("_key", shift)).otherwise(prefix)
    placed = keyed.withColumn("_shift", level).withColumn("_prefix", prefix)
    within = Window.partitionBy("_shift", "_prefix").orderBy("_key", *order)
    # The table of bins is a histogram of bounded size, so every task can hold it.
    return (
        placed.join(F.broadcast(ranges), ["_shift", "_prefix"])
        .withColumn("slot", F.col("_first") + F.row_number().over(within) - 1)
        .select(*columns, "shard", "slot")
    )


def shard_documents(documents: DataFrame, n_shards: int = 40) -> DataFrame:
    """Place every document in one of ``n_shards`` shards of nearly equal bytes.

    A document counts as the UTF-8 bytes of its text (none for NULL) plus 16
    bytes for its id and length. Copies of a text come into one shard unless a
    border has to divide their group. Returns ``doc_id``, ``size``,
    ``text_crc32`` (0 for NULL), ``shard`` and ``slot``.
    """
    text = F.coalesce("text", F.lit(""))
    slim = documents.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        copies_together_key(F.col("text"), F.col("doc_id")).alias("sort_key"),
    )
    placed = shard_by_size(slim, n_shards, F.col("sort_key"), F.col("size"), ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")
