"""How company profiles changed from fetch to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.sources.landed import PROFILE_FIELDS


def profile_history(fetches: DataFrame) -> DataFrame:
    """Every version of each company's profile, with the time from which and until which it held.

    ``fetches`` are scanned profiles with ``fetched_at`` and ``payload``. A version is a
    run of fetches that agree in all profile fields; one that comes back later
    is a new version. Of several fetches at the same moment the smallest
    payload counts. The current version has no ``valid_to``.
    """
    fields = F.struct(*PROFILE_FIELDS)
    moments = fetches.groupBy("ticker", "fetched_at").agg(F.min_by(fields, "payload").alias("profile"))
    in_time = Window.partitionBy("ticker").orderBy("fetched_at")
    # The fields never make a NULL struct, so only a first fetch has no profile before it.
    starts = ~F.col("profile").eqNullSafe(F.lag("profile").over(in_time))
    runs = moments.withColumn("starts", starts).withColumn("version", F.count_if("starts").over(in_time))
    versions = runs.groupBy("ticker", "version").agg(
        F.min("fetched_at").alias("valid_from"), F.first("profile").alias("profile"), F.count("*").alias("fetches")
    )
    until = F.lead("valid_from").over(Window.partitionBy("ticker").orderBy("version"))
    return versions.select("ticker", "valid_from", until.alias("valid_to"), "profile.*", "fetches")
