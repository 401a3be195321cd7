"""The ledger of a published place: which folder holds each table in which release.

A release is a set of tables that belong together. Its folders are written
first; the release exists once its lines are in the ledger, and they arrive as
one file. So readers see the whole old release or the whole new one, also if a
run stops in between or several tables change at once.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER = T.StructType(
    [
        T.StructField("release", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("folder", T.StringType()),
        T.StructField("declared", T.StringType()),
    ]
)


def _ledger(place: str) -> str:
    return f"{place.rstrip('/')}/releases"


def read_ledger(spark: SparkSession, place: str) -> DataFrame | None:
    """Every table of every release at ``place``; None if nothing was ever published there."""
    try:
        return spark.read.schema(LEDGER).parquet(_ledger(place))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_release(spark: SparkSession, place: str) -> int:
    """The number of the current release, 0 if there is none."""
    ledger = read_ledger(spark, place)
    return 0 if ledger is None else ledger.agg(F.coalesce(F.max("release"), F.lit(0))).first()[0]


def add_release(spark: SparkSession, place: str, folder: str, declared: dict[str, T.StructType]) -> int:
    """Make the tables in ``folder`` (below ``place``) the current release and return its number.

    One job at a time may publish to a place.
    """
    release = latest_release(spark, place) + 1
    lines = [(release, name, folder, schema.json()) for name, schema in declared.items()]
    spark.createDataFrame(lines, LEDGER).coalesce(1).write.mode("append").parquet(_ledger(place))
    return release


def published_table(spark: SparkSession, place: str, name: str, release: int | None = None) -> tuple[str, T.StructType] | None:
    """Folder and declared schema of a table in the current or the given release."""
    ledger = read_ledger(spark, place)
    if ledger is None:
        return None
    number = latest_release(spark, place) if release is None else release
    line = ledger.where((F.col("release") == number) & (F.col("table_name") == name)).first()
    return line and (f"{place.rstrip('/')}/{line['folder']}/{name}", T.StructType.fromJson(json.loads(line["declared"])))
