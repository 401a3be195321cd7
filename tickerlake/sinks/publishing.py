"""Publishing tables to a named place, comparing releases and describing what is published.

Every table is written once. Its required columns are counted for NULLs while
the rows pass on their way into the files, so checking costs no second pass.
Only if all tables of a release are sound does the release take the place of
the one before; else its files are removed and the old tables stay current.
Earlier releases keep their files, so two releases can be compared.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.schemas import required_columns
from tickerlake.session import delete_folder
from tickerlake.sinks.releases import add_release, latest_release, published_table
from tickerlake.sinks.tables import SchemaViolation, structural_violations, violation_error


#: Releases are compared by the digests of so many groups of keys.
PARTS = 1024


@dataclass(frozen=True)
class Publication:
    """A table to publish: its rows, its declared schema and the columns whose values get folders of their own."""

    rows: DataFrame
    declared: T.StructType
    partition_by: Sequence[str] = ()


def _described(rows: DataFrame, declared: T.StructType) -> DataFrame:
    """The declared columns in order; their descriptions go into the files with them."""
    return rows.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in declared])


def _write(table: Publication, path: str) -> list[tuple[str, str, int]]:
    """Write a table and return its NULLs in required columns as violations."""
    rows, required = _described(table.rows, table.declared), required_columns(table.declared)
    nulls = Observation()
    if required:
        rows = rows.observe(nulls, *[F.count_if(F.col(c).isNull()).alias(c) for c in required])
    rows.write.partitionBy(*table.partition_by).parquet(path)
    return [(c, "nulls", n) for c, n in nulls.get.items() if n] if required else []


def publish(spark: SparkSession, place: str, tables: Mapping[str, Publication]) -> int:
    """Replace the tables published at ``place`` by ``tables``, all at once; returns the release's number.

    Raises ``SchemaViolation``, and changes nothing, if a table departs from its
    declared schema or holds a NULL in a required column.
    """
    for name, table in tables.items():
        if found := structural_violations(table.rows, table.declared):
            raise violation_error(name, found)
    folder = f"release-{uuid.uuid4().hex}"
    path = f"{place.rstrip('/')}/{folder}"
    try:
        for name, table in tables.items():
            if found := _write(table, f"{path}/{name}"):
                raise violation_error(name, found)
        return add_release(spark, place, folder, {name: table.declared for name, table in tables.items()})
    except Exception:
        delete_folder(spark, path)
        raise


def open_published(spark: SparkSession, place: str, name: str, release: int | None = None) -> DataFrame:
    """A published table of the current or the given release, with its descriptions as column comments."""
    found = published_table(spark, place, name, release)
    if found is None:
        raise LookupError(f"{place} has no published table {name}" + (f" in release {release}" if release else ""))
    path, declared = found
    return _described(spark.read.schema(declared).parquet(path), declared)


def _same(a: Column, b: Column, dtype: T.DataType, tolerance: float) -> Column:
    if not isinstance(dtype, T.DoubleType):
        return a.eqNullSafe(b)
    finite = (F.abs(a) < float("inf")) & (F.abs(b) < float("inf"))
    near = finite & (F.abs(a - b) <= tolerance * (1 + F.greatest(F.abs(a), F.abs(b))))
    return a.eqNullSafe(b) | F.coalesce(near, F.lit(False))


def compare_rows(old: DataFrame, new: DataFrame, keys: Sequence[str], tolerance: float = 1e-9) -> DataFrame:
    """The rows that differ between two states of a table: ``keys``, ``change``, ``old`` and ``new``.

    ``change`` is ``added``, ``removed`` or ``changed``; ``old`` and ``new`` hold
    the whole rows, NULL where one is missing. Doubles are the same if they are
    apart by at most ``tolerance`` times one plus the larger magnitude. ``keys``
    are unique and never NULL.
    """
    match = [F.col(f"old.{k}") == F.col(f"new.{k}") for k in keys]
    pairs = old.select(F.struct("*").alias("old")).join(new.select(F.struct("*").alias("new")), match, "full_outer")
    same = F.lit(True)
    for field in old.schema:
        if field.name not in keys:
            same &= _same(F.col("old")[field.name], F.col("new")[field.name], field.dataType, tolerance)
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(~same, "changed")
    return pairs.withColumn("change", change).where("change IS NOT NULL").select(
        *[F.coalesce(f"old.{k}", f"new.{k}").alias(k) for k in keys], "change", "old", "new"
    )


def differing_parts(old: DataFrame, new: DataFrame, keys: Sequence[str], within: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Both tables without the parts in which they hold exactly the same rows.

    A part is one of ``PARTS`` groups of the first key's values, divided by the
    columns ``within``: these have few values, and rows of equal keys agree on
    them. Parts are compared by 128-bit digests, so that only these are exchanged.
    """
    # A hash passes over NULLs; the flags tell in which columns they are.
    cells = [*old.columns, *[F.isnull(c) for c in old.columns]]
    part = F.xxhash64(F.pmod(F.xxhash64(keys[0]), F.lit(PARTS)), *within)
    digest = F.struct(F.bit_xor(F.xxhash64(*cells)), F.bit_xor(F.xxhash64(F.lit(1), *cells)))
    before, after = (t.groupBy(part.alias("_part")).agg(digest.alias(side)) for t, side in ((old, "before"), (new, "after")))
    differing = F.broadcast(before.join(after, "_part", "full_outer").where(~F.col("before").eqNullSafe(F.col("after"))).select("_part"))
    return tuple(t.join(differing, part == F.col("_part"), "left_semi") for t in (old, new))


def compare_releases(
    spark: SparkSession,
    place: str,
    name: str,
    keys: Sequence[str],
    old: int | None = None,
    new: int | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """``compare_rows`` of a published table between two releases, by default the last two.

    Only ``differing_parts`` are compared row by row. Changes often lie close
    together, as in the latest months; columns ``within`` which they do keep
    these parts small.
    """
    new = latest_release(spark, place) if new is None else new
    releases = (open_published(spark, place, name, release) for release in (new - 1 if old is None else old, new))
    return compare_rows(*differing_parts(*releases, keys, within), keys)


def describe_published(spark: SparkSession, place: str, names: Sequence[str]) -> DataFrame:
    """A line for every column of published tables: its type and description, and how well it is filled.

    ``distinct_count`` is exact, and NULL for doubles. Each table is read once:
    every value is counted where it is read, so a common value or a mostly empty
    column sends one line per task through the exchange.
    """
    described = []
    for name in names:
        table = open_published(spark, place, name)
        lines = [
            (name, i + 1, f.name, f.dataType.simpleString(), f.name in required_columns(published_table(spark, place, name)[1]), f.metadata.get("comment"))
            for i, f in enumerate(table.schema)
        ]
        columns = spark.createDataFrame(
            lines, "table_name string, position bigint, column_name string, column_type string, required boolean, description string"
        )
        value = lambda f: F.when(F.col(f.name).isNotNull(), "") if isinstance(f.dataType, T.DoubleType) else F.col(f.name).cast("string")
        cells = table.select(F.inline(F.array(*[F.struct(F.lit(i + 1).alias("place"), value(f).alias("value")) for i, f in enumerate(table.schema)])))
        counted = (
            cells.groupBy("place", "value")
            .agg(F.count("*").alias("n"))
            .groupBy("place")
            .agg(
                F.sum("n").alias("row_count"),
                F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
                F.count("value").alias("distinct_count"),
            )
        )
        filled = columns.join(counted, F.col("position") == F.col("place"), "left")
        count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
        described.append(
            filled.select(
                *columns.columns,
                count("row_count").alias("row_count"),
                count("null_count").alias("null_count"),
                F.when(F.col("column_type") != "double", count("distinct_count")).alias("distinct_count"),
            )
        )
    result = described[0]
    for more in described[1:]:
        result = result.unionByName(more)
    return result
