"""Ranking operators that stay distributed when one group is very large.

A window ``partitionBy(group).orderBy(...)`` sends each whole group to one task.
A sector or a year can hold a large share of all tickers, so these operators
split groups first:

- ``top_k`` keeps the k best rows overall with Spark's distributed top-k
  (each task keeps its k best, the driver merges at most k rows per task).
- ``top_k_per_group`` ranks inside ``(group, salt)`` buckets, keeps k rows per
  bucket, then ranks those few candidates per group. Exact for any k.
- ``best_per_group`` (k = 1) is a plain aggregation of ordered structs, combined
  map-side, so each task sends one row per group to the shuffle.
- ``position_within`` gives every row its exact 1-based position in its group:
  rows are bucketed by approximate quantiles of the ordering value, numbered
  inside their bucket, and offset by the sizes of the buckets before it.

Ordering is given as ``(column, ascending)`` pairs; ties are broken by the
later pairs, so the last pair should make the order total (e.g. the ticker).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import materialize

Order = Sequence[tuple[str, bool]]

SALT_BUCKETS = 64
QUANTILE_BUCKETS = 128


def _sort_exprs(order: Order) -> list[Column]:
    return [F.col(c).asc_nulls_last() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def top_k(df: DataFrame, order: Order, k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank`` (int)."""
    best = df.orderBy(*_sort_exprs(order)).limit(k)
    # At most k rows reach this window, so one partition is the intended plan.
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*_sort_exprs(order))).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    k: int,
    rank: str = "rank",
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k in ``rank`` (int).

    First each group is split into ``buckets`` hash buckets of the ordering
    columns and only the k best of each bucket survive; the final ranking then
    sees at most ``k * buckets`` rows per group, however large the group is.
    """
    group = list(group)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c, _ in order]), F.lit(buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*group, "_salt").orderBy(*_sort_exprs(order))
    candidates = (
        salted.withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_local", "_salt")
    )
    final = Window.partitionBy(*group).orderBy(*_sort_exprs(order))
    return candidates.withColumn(rank, F.row_number().over(final).cast("int")).where(F.col(rank) <= k)


def best_per_group(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    highest: bool,
    tiebreak: str,
    carry: Sequence[str] = (),
    prefix: str = "",
) -> DataFrame:
    """The row with the highest (or lowest) numeric ``value`` per group, ties to the lowest ``tiebreak``.

    Returns ``group..., <prefix><tiebreak>, <prefix><value>, <prefix><carry>...``.
    It is one aggregation of ``min(struct(key, tiebreak, ...))``; ``value`` is
    negated for "highest", so +Infinity ranks first and -Infinity last.
    """
    key = -F.col(value) if highest else F.col(value)
    packed = F.struct(
        key.alias("k"), F.col(tiebreak).alias("t"), F.col(value).alias("v"), *[F.col(c) for c in carry]
    )
    best = df.where(F.col(value).isNotNull()).groupBy(*group).agg(F.min(packed).alias("_best"))
    return best.select(
        *group,
        F.col("_best.t").alias(f"{prefix}{tiebreak}"),
        F.col("_best.v").alias(f"{prefix}{value}"),
        *[F.col(f"_best.{c}").alias(f"{prefix}{c}") for c in carry],
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL sector is a group too)."""
    keys = list(keys)
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{c}" for c in keys])


def position_within(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    position: str = "rank",
    size: str | None = None,
    buckets: int = QUANTILE_BUCKETS,
) -> DataFrame:
    """Exact unique 1-based position of each row in its group, by ``order``.

    The first ordering column must be numeric; NULLs sort last. Rows go into
    at most ``buckets`` ordered ranges of that column per group, cut at
    approximate quantiles, so no task holds more than about ``1 / buckets`` of
    a group (plus ties of the first column). Each row's position is its number
    inside its range plus the row counts of the ranges before it; the
    approximate cut points affect only balance, never the result. With
    ``size`` the group's row count is added under that name. Groups compare
    NULL-safely. The input is read by three branches (cut points, row
    numbers, range sizes), so it is materialised once first.
    """
    df = materialize(df)
    group = list(group)
    if not group:
        df = df.withColumn("_all", F.lit(0))
        group = ["_all"]
    first, ascending = order[0]
    key = (F.col(first) if ascending else -F.col(first)).cast("double")
    keyed = df.withColumn("_key", key)
    fractions = [i / buckets for i in range(1, buckets)]
    cuts = keyed.groupBy(*group).agg(F.percentile_approx("_key", fractions, 1000).alias("_cuts"))
    cuts = cuts.select(*group, F.array_distinct(F.coalesce("_cuts", F.array())).alias("_cuts"))
    # A NULL first value sorts after every range, into the bucket past the last cut.
    bucket = F.when(F.col("_key").isNull(), F.size("_cuts")).otherwise(
        F.size(F.filter("_cuts", lambda c: c < F.col("_key")))
    )
    bucketed = null_safe_join(keyed, cuts, group, "inner").withColumn("_bucket", bucket).drop("_cuts")
    inside = Window.partitionBy(*group, "_bucket").orderBy(*_sort_exprs(order))
    numbered = bucketed.withColumn("_local", F.row_number().over(inside))
    sizes = bucketed.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if size:
        offsets = offsets.withColumn(size, F.sum("_n").over(Window.partitionBy(*group)))
    offsets = offsets.drop("_n")
    result = null_safe_join(numbered, offsets, [*group, "_bucket"], "inner").withColumn(
        position, (F.col("_local") + F.col("_offset")).cast("int")
    )
    drop = ["_key", "_bucket", "_local", "_offset"] + (["_all"] if group == ["_all"] else [])
    return result.drop(*drop)
