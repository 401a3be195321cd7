"""The documented table: an empty table whose columns carry their descriptions.

It lists the registry columns and the price columns (other than the shared
``ticker``), each with the comment of its published schema, so a catalog
browser or ``DESCRIBE`` shows what every column means and in which unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickerlake import schemas

DICTIONARY_SCHEMA = T.StructType(
    list(schemas.REGISTRY.fields) + [f for f in schemas.PRICES.fields if f.name != "ticker"]
)

COLUMN_SCHEMA = "column_name string, data_type string, nullable boolean, description string"


def create_documented_table(spark: SparkSession, name: str, path: str) -> None:
    """Create the empty documented table ``name`` stored at ``path``.

    Fails if a table of that name already exists, so a published dictionary
    is never silently replaced.
    """
    spark.catalog.createTable(
        name,
        path=path,
        source="parquet",
        schema=DICTIONARY_SCHEMA,
        description="Columns of the company registry and the daily price table",
    )


def data_dictionary(spark: SparkSession, name: str) -> DataFrame:
    """The columns of catalog table ``name`` with their types and descriptions."""
    columns = [
        (c.name, c.dataType, c.nullable, c.description) for c in spark.catalog.listColumns(name)
    ]
    return spark.createDataFrame(columns, COLUMN_SCHEMA)
