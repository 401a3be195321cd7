"""Deterministic deduplication and duplicate reports.

``dropDuplicates`` keeps an arbitrary row, so "first" is always defined by an
explicit order column (``seq``, the file or arrival order). Both operators are
written as hash aggregations: Spark combines rows map-side before the shuffle,
so a key delivered millions of times (a ticker polled repeatedly) shrinks to one
partial row per map task instead of landing whole in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "seq",
    fallback_order: Column | None = None,
    order_nullable: bool = True,
) -> DataFrame:
    """One whole row per key: the row with the smallest ``order``.

    Values are never merged across copies: every column comes from the
    winning row, even when it is NULL there and set in a later copy. Rows whose
    ``order`` is NULL rank after all ordered rows; among those, the smallest
    ``fallback_order`` wins (by default a hash of the row, so the choice is
    deterministic). Each output column is a ``min_by`` with a fixed-width
    buffer, which keeps the aggregation hash-based with a map-side combine.
    The result is idempotent: applying it twice gives the same rows. With
    ``order_nullable=False`` the caller guarantees ``order`` is never NULL
    and the fallback aggregates are left out.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in keys]
    ordered = F.col(order)
    if not order_nullable:
        grouped = df.groupBy(*keys).agg(*[F.min_by(F.col(c), ordered).alias(f"_o_{c}") for c in values])
        return grouped.select(*[F.col(c) if c in keys else F.col(f"_o_{c}").alias(c) for c in df.columns])
    if fallback_order is None:
        fallback_order = F.xxhash64(*[F.col(c) for c in values])
    unordered = F.when(ordered.isNull(), fallback_order)
    aggs = [F.min(ordered).alias("_first_order")]
    for c in values:
        aggs.append(F.min_by(F.col(c), ordered).alias(f"_o_{c}"))
        aggs.append(F.min_by(F.col(c), unordered).alias(f"_u_{c}"))
    grouped = df.groupBy(*keys).agg(*aggs)
    has_ordered = F.col("_first_order").isNotNull()
    picked = {
        c: F.when(has_ordered, F.col(f"_o_{c}")).otherwise(F.col(f"_u_{c}")).alias(c) for c in values
    }
    return grouped.select(*[F.col(c) if c in keys else picked[c] for c in df.columns])


def count_copies(df: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """Number of rows per key, as ``(keys..., name)``; combined map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicate_rows(df: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """Every row whose key occurs in two or more rows, with the key's row count.

    All copies are reported, the first included. Copies are counted with an
    aggregation and joined back to the rows, rather than with a window, so a
    very frequent key is counted map-side and its rows are spread over tasks
    by adaptive skew-join splitting instead of being buffered in one window
    partition. Keys are compared with ``=``, so NULL keys never match.
    """
    keys = list(keys)
    repeated = count_copies(df, keys, name).where(F.col(name) > 1)
    return df.join(repeated, keys, "inner")
