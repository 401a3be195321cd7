"""Headed CSV staging datasets that read back exactly what was written.

Each dataset is a folder ``df_<name>.csv`` of part files written by Spark,
replaced whole on every run. The CSV dialect is fixed on both sides so text
survives unchanged: quotes are doubled (``escape='"'``), leading and trailing
spaces are kept, and NULL is an empty unquoted field while an empty string is
``""``. Line breaks, NUL characters and backslashes in text are written as
``\\n``, ``\\r``, ``\\0`` and ``\\s``, so each row is one line and several tasks can
share a large file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}

# On read, Spark turns a quoted empty field into ``emptyValue`` and then into
# NULL when that equals ``nullValue``; a character that staged text never holds
# keeps empty strings apart from NULLs, and is mapped back to "" below.
EMPTY_MARK = "\u0000"

#: How characters that would break up a line, or end its text, are written. The backslash
#: comes first, so that it is the last to be read back.
ESCAPES = {"\\": "\\s", "\n": "\\n", "\r": "\\r", "\u0000": "\\0"}

READ_OPTIONS = {
    **CSV_OPTIONS,
    "emptyValue": EMPTY_MARK,
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def dataset_path(root: str, name: str) -> str:
    """Location of staged dataset ``name`` under the staging root."""
    return f"{root.rstrip('/')}/df_{name}.csv"


def _escaped(text: Column) -> Column:
    for character, written in ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(written))
    return text


def _unescaped(text: Column) -> Column:
    for character, written in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(written), F.lit(character))
    return text


def _texts(schema: T.StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, T.StringType)]


def stage_dataset(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as headed CSV to ``df_<name>.csv`` under ``root``, replacing any copy.

    Returns the dataset location. The write is a whole-folder overwrite, so a
    rerun after a failure leaves exactly one copy of the rows.
    """
    path = dataset_path(root, name)
    written = df.withColumns({c: _escaped(F.col(c)) for c in _texts(df.schema)})
    written.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def read_staged(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """Read staged dataset ``name`` back with its declared schema.

    The header must name the declared columns; a malformed record fails the
    read instead of turning into NULLs.
    """
    raw = spark.read.schema(schema).options(**READ_OPTIONS).csv(dataset_path(root, name))
    return raw.withColumns(
        {c: F.when(F.col(c) == F.lit(EMPTY_MARK), F.lit("")).otherwise(_unescaped(F.col(c))) for c in _texts(schema)}
    )
