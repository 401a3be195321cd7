"""Declared schemas of the landed inputs and of the published tables.

Every input is read with one of these schemas instead of inferring types; the
whole ETL also checks the declared columns against the files before it scans
them, so a changed upstream file fails instead of producing silently different
columns. The published schemas carry a ``comment`` per column, which the data
dictionary exposes and the writers keep.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _field(name: str, dtype: T.DataType, comment: str, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable, {"comment": comment})


# Landed inputs. All columns are nullable as landed; required ones are checked
# where the jobs need them.
RATE_RECORDS = T.StructType(
    [
        T.StructField("series_code", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("valor", T.StringType()),
    ]
)

STOCK_LISTINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("isin", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)

COMPANY_PROFILES = T.StructType(
    [
        T.StructField("requested_ticker", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

PRICE_HISTORY = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("Date", T.DateType()),
        T.StructField("Ticker", T.StringType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.DoubleType()),
    ]
)

DIVIDEND_EVENTS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 6)),
    ]
)

# Shapes of the scanned (normalised) datasets, which are also the staged CSV schemas.
RATES = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("daily_variation", T.DoubleType()),
    ]
)

LISTINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("isin", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("ticker", T.StringType()),
    ]
)

PROFILES = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("ticker", T.StringType()),
    ]
)

HISTORY = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

# Published tables.
REGISTRY = T.StructType(
    [
        _field("country", T.StringType(), "Country of the listing, as listed (lower case)"),
        _field("name", T.StringType(), "Short company name from the listing"),
        _field("full_name", T.StringType(), "Legal company name from the listing"),
        _field("isin", T.StringType(), "ISIN code of the listed security"),
        _field("currency", T.StringType(), "Trading currency of the listing"),
        _field("ticker", T.StringType(), "Exchange ticker with market suffix, e.g. ABCD3.SA", False),
        _field("city", T.StringType(), "Head-office city from the company profile"),
        _field("state", T.StringType(), "Head-office state from the company profile"),
        _field("industry", T.StringType(), "Industry from the company profile"),
        _field("sector", T.StringType(), "Sector from the company profile"),
    ]
)

PRICES = T.StructType(
    [
        _field("date", T.StringType(), "Trading day as yyyy-MM-dd text", False),
        _field("ticker", T.StringType(), "Asset ticker, or the benchmark ticker", False),
        _field("close", T.DoubleType(), "Closing price in BRL; null on benchmark rows"),
        _field("volume", T.DoubleType(), "Shares traded; null on benchmark rows"),
        _field(
            "daily_variation",
            T.DoubleType(),
            "Fractional change from the previous row of the ticker; the daily rate on benchmark rows",
        ),
        _field("prev_close", T.DoubleType(), "Close of the previous row of the same ticker"),
        _field(
            "daily_factor",
            T.DoubleType(),
            "close / prev_close, or 1 where missing; always 1 on benchmark rows",
        ),
        _field("year", T.LongType(), "Calendar year of date"),
        _field("month", T.LongType(), "Calendar month of date, 1-12"),
        _field("day", T.LongType(), "Day of month of date"),
        _field(
            "month_accumulated_variation",
            T.DoubleType(),
            "Month-to-date compounded return of the ticker, in percent",
        ),
        _field(
            "year_accumulated_variation",
            T.DoubleType(),
            "Year-to-date compounded return of the ticker, in percent",
        ),
    ]
)

DIVIDENDS = T.StructType(
    [
        _field("ticker", T.StringType(), "Ticker of the asset that paid", False),
        _field("date", T.DateType(), "Payment date", False),
        _field("amount", T.DecimalType(18, 6), "Amount paid per share, in BRL"),
    ]
)

# Schema the load step of the original job declared for the prices table. It
# differs from what the transform computes; ``schema_violations`` reports how.
DECLARED_LOAD_PRICES = T.StructType(
    [
        T.StructField("date", T.StringType(), False),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("day", T.LongType()),
        T.StructField("ticker", T.StringType(), False),
        T.StructField("close", T.DoubleType(), False),
        T.StructField("volume", T.DoubleType()),
        T.StructField("daily_factor", T.DoubleType()),
        T.StructField("month_accumulated_factor", T.DoubleType()),
        T.StructField("year_accumulated_factor", T.DoubleType()),
    ]
)


def required_columns(schema: T.StructType) -> list[str]:
    """Names of the fields declared non-nullable."""
    return [f.name for f in schema.fields if not f.nullable]
