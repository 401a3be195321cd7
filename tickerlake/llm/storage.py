"""Intermediate tables in the folder all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickerlake.session import fresh_path


def stored(df: DataFrame, label: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the shared root, or into a ``scratch`` folder, and read it from there.

    Later steps that use the rows several times neither recompute them nor
    depend on the executors that made them.
    """
    path = f"{folder}/{label}" if folder else fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """A new folder for the tables of one step; it is deleted when the step ends."""
    folder = fresh_path(spark, "scratch")
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
