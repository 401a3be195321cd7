"""Session helpers: where jobs may write intermediate and scratch data."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or write an intermediate table put it here, so
    every executor can reach it and a lost executor does not lose the data.
    On a cluster the setting is required. A single-process ``local`` session
    without it gets a fresh folder of its own, since there all tasks share one
    file system.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise ValueError(f"{CHECKPOINT_KEY} is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tickerlake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the shared root, unique to this call."""
    return f"{shared_root(spark)}/tickerlake/{label}-{uuid.uuid4().hex}"


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path`` that Spark has finished writing."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    return [status.getPath().getParent().getName() for status in found or []]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the same run has made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used for small intermediate results (one row per ticker and year, per
    sector member) that several branches of a plan read: without it each
    branch would recompute the whole lineage down to the raw bars, since
    branches pruned to different columns do not share exchanges. The
    checkpoint is reliable storage, so a lost executor does not force a
    recomputation either.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
