"""Row-set comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LANDED_TABLES = ("rate_records", "stock_listings", "company_profiles", "price_history", "dividend_events")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, result.fetchall()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f")
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((2, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{round(v, 6):+.6e}"))
        else:
            key.append((0, str(v)))
    floats_last = [k for k, v in zip(key, row) if not isinstance(v, float)] + [
        k for k, v in zip(key, row) if isinstance(v, float)
    ]
    return floats_last


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, rel: float = 1e-9) -> int:
    """Assert the Spark rows equal the DuckDB rows as multisets, floats within ``rel``."""
    columns, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == columns, f"columns differ: {spark_df.columns} != {columns}"
    actual = [tuple(_norm(v) for v in row) for row in spark_df.collect()]
    expected = [tuple(_norm(v) for v in row) for row in expected]
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} != {len(expected)}"
    actual.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        if not all(_same(x, y, rel) for x, y in zip(a, e)):
            raise AssertionError(f"row {i} differs:\n spark  {a}\n duckdb {e}")
    return len(actual)
