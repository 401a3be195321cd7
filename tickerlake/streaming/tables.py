"""Tables that a stream updates batch by batch, by key.

Each batch writes the rows of the keys it touched to a folder of its own, so a
repeated batch replaces what its first attempt left. A reader takes every key
from the latest batch that wrote it. From time to time all batches are merged
into a snapshot, and only later ones are read besides it; thus a table of many
batches holds little more than its result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.session import complete_folders, delete_folder

BATCH = "batch_id"
SNAPSHOT = "snapshot"


@dataclass
class KeyedTable:
    """A table at ``path`` whose rows belong to ``keys``, one row a key or (``groups``) several.

    ``partition_by`` columns get folders of their own, so that readers can leave
    out the rest. A snapshot follows every ``merge_every`` batches.
    """

    path: str
    schema: T.StructType
    keys: list[str]
    groups: bool = False
    partition_by: list[str] = field(default_factory=list)
    merge_every: int = 10
    _made: list[tuple[int, str]] = field(default_factory=list)

    def _folders(self, spark: SparkSession, up_to: int | None) -> tuple[int, list[tuple[int, str]]]:
        """The latest snapshot, and it and all later batches as numbers and paths."""
        found = {kind: [] for kind in (BATCH, SNAPSHOT)}
        for name in complete_folders(spark, self.path):
            kind, _, number = name.partition("=")
            if up_to is None or int(number) <= up_to:
                found[kind].append(int(number))
        merged = max(found[SNAPSHOT], default=-1)
        folders = [(merged, f"{self.path}/{SNAPSHOT}={merged}")] if merged >= 0 else []
        return merged, folders + [(n, f"{self.path}/{BATCH}={n}") for n in sorted(found[BATCH]) if n > merged]

    def read(self, spark: SparkSession, up_to: int | None = None) -> DataFrame:
        """The current rows, or those after batch ``up_to``."""
        _, folders = self._folders(spark, up_to)
        reader, columns = spark.read.schema(self.schema), self.schema.fieldNames()
        if not folders:
            return spark.createDataFrame([], self.schema)
        if len(folders) == 1:
            return reader.parquet(folders[0][1]).select(*columns)
        parts = [reader.parquet(path).select(*columns, F.lit(n).alias(BATCH)) for n, path in folders]
        changes = parts[0]
        for part in parts[1:]:
            changes = changes.unionByName(part)
        by_key = changes.groupBy(*self.keys)
        if self.groups:
            return changes.join(by_key.agg(F.max(BATCH).alias(BATCH)), [*self.keys, BATCH]).select(*columns)
        rest = [c for c in columns if c not in self.keys]
        return by_key.agg(*[F.max_by(c, BATCH).alias(c) for c in rest]).select(*columns)

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        path, rows = f"{self.path}/{kind}={batch_id}", rows.select(*self.schema.fieldNames())
        if self.partition_by:  # few files a folder; adaptive execution divides large ones
            rows = rows.hint("rebalance", *self.partition_by)
        rows.write.mode("overwrite").partitionBy(*self.partition_by).parquet(path)
        self._made.append((batch_id, path))

    def update(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the rows of every key in ``rows``; repeating a batch changes nothing."""
        spark = rows.sparkSession
        before, _ = self._folders(spark, batch_id)
        self._write(rows, BATCH, batch_id)
        if batch_id - before >= self.merge_every:
            self._write(self.read(spark, batch_id), SNAPSHOT, batch_id)
            # Readers may still use the snapshot before this one. What earlier runs wrote stays, unread.
            for old in [made for made in self._made if made[0] < before or (made[0] == before and BATCH in made[1])]:
                delete_folder(spark, old[1])
                self._made.remove(old)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What one batch wrote."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/{BATCH}={batch_id}").select(*self.schema.fieldNames())
