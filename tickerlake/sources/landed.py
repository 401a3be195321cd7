"""Scans of the landed tables, each read with a declared schema.

The landed data is what the collectors fetched: rate records of published
interest-rate series, exchange listings of many countries, raw profile payloads
per requested ticker and daily price bars in arrival order. Every scan here is a
plain DataFrame transformation, so Catalyst pushes the date and series filters
into the Parquet reader and prunes the columns a job does not use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.columns import nan_to_null, parse_day_first_date, with_suffix

# Declared schema of each landed table, by table name.
LANDED_SCHEMAS = {
    "rate_records": schemas.RATE_RECORDS,
    "stock_listings": schemas.STOCK_LISTINGS,
    "company_profiles": schemas.COMPANY_PROFILES,
    "price_history": schemas.PRICE_HISTORY,
    "dividend_events": schemas.DIVIDEND_EVENTS,
}

# Defaults of the collection job: the benchmark is series 12 (the daily
# interbank rate) under ticker CDI, rates count from 2022 and bars from the
# first trading day of 2022; listings are Brazilian, with the exchange suffix.
BENCHMARK_SERIES = 12
BENCHMARK_TICKER = "CDI"
MIN_YEAR = 2022
START_DATE = dt.date(2022, 1, 3)
COUNTRY = "brazil"
SUFFIX = ".SA"

PROFILE_FIELDS = ("city", "state", "country", "industry", "sector")


class LandedSchemaError(ValueError):
    """A landed table lacks a declared column or stores it with another type."""


def read_landed(spark: SparkSession, root: str, name: str, check: bool = False) -> DataFrame:
    """Read landed table ``name`` (``<root>/<name>.parquet``) with its declared schema.

    Spark fills a declared column that a Parquet file lacks with NULLs. With
    ``check`` the stored schema (from a Parquet footer; no data is read, but
    Spark runs a small job for it) must first contain every declared column
    with its declared type, otherwise the job stops here; the whole ETL reads
    its sources this way. Extra columns are ignored and pruned from the scan.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    declared = LANDED_SCHEMAS[name]
    if not check:
        return spark.read.schema(declared).parquet(path)
    table = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in table.schema.fields}
    problems = [
        f"{f.name} missing" if f.name not in stored else f"{f.name} is {stored[f.name].simpleString()}"
        for f in declared.fields
        if stored.get(f.name) != f.dataType
    ]
    if problems:
        raise LandedSchemaError(f"{path} does not match its declared schema: {', '.join(problems)}")
    return table.select(*declared.fieldNames())


def _as_date(value: dt.date | str) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def scan_rate_series(rate_records: DataFrame, series_code: int = BENCHMARK_SERIES) -> DataFrame:
    """One rate series, all years: ``date`` (parsed day-first) and ``rate`` in percent.

    The series filter runs before the date is parsed, so malformed dates of
    other series are ignored, while an impossible date in this series stops
    the job.
    """
    return rate_records.where(F.col("series_code") == F.lit(series_code)).select(
        parse_day_first_date("data").alias("date"),
        F.col("valor").cast("double").alias("rate"),
    )


def normalize_rates(
    rate_records: DataFrame,
    series_code: int = BENCHMARK_SERIES,
    min_year: int = MIN_YEAR,
    ticker: str = BENCHMARK_TICKER,
) -> DataFrame:
    """Benchmark rows ``(date, ticker, daily_variation)`` from ``min_year`` on.

    ``valor`` is percent per day, so it is divided by 100 into a fraction.
    """
    series = scan_rate_series(rate_records, series_code)
    return series.where(F.col("date") >= F.lit(dt.date(min_year, 1, 1))).select(
        "date",
        F.lit(ticker).alias("ticker"),
        (F.col("rate") / F.lit(100.0)).alias("daily_variation"),
    )


def scan_listings(
    stock_listings: DataFrame, country: str = COUNTRY, suffix: str = SUFFIX
) -> DataFrame:
    """Listings of one country with ``ticker`` = symbol + market suffix.

    Rows of other countries and rows without a country are dropped; repeated
    symbols are kept, and text is passed through unchanged.
    """
    return stock_listings.where(F.col("country") == F.lit(country)).select(
        "seq",
        "country",
        "name",
        "full_name",
        "isin",
        "currency",
        with_suffix("symbol", suffix).alias("ticker"),
    )


def listed_tickers(listings: DataFrame) -> DataFrame:
    """The ``ticker`` column of scanned listings, for semi and anti joins."""
    return listings.select("ticker")


def with_parsed_profile(profiles: DataFrame) -> DataFrame:
    """Add ``profile``, the payload as a VARIANT, or NULL where it is unusable.

    Usable is a JSON object whose ``symbol`` is a JSON string. Truncated text,
    text after the object, non-objects and missing, null or non-text symbols
    are not. The parser reads one value and ignores what follows, so the
    payload is parsed as the first element of an array with a known end. An
    object that no VARIANT can hold, because a key repeats or it is too large,
    is read field by field; of a repeated key the last value counts.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(',"end"]')))
    # Generated as a row of its own, so that later filters and fields share one parse.
    parsed = profiles.select("*", F.inline(F.array(F.struct(wrapped.alias("_wrapped")))))
    kind = lambda path: F.schema_of_variant(F.try_variant_get(F.col("_wrapped"), path, "variant"))
    whole = (F.try_variant_get(F.col("_wrapped"), "$[1]", "string") == "end") & (kind("$[1]") == "STRING") & kind("$[2]").isNull()
    usable = F.coalesce(whole & (kind("$[0].symbol") == "STRING"), F.lit(False))
    profile = F.when(usable, F.try_variant_get(F.col("_wrapped"), "$[0]", "variant")).when(F.col("_wrapped").isNull(), _field_by_field("payload"))
    return parsed.withColumn("profile", profile).drop("_wrapped")


def _field_by_field(payload: str) -> Column:
    """The profile fields of a whole JSON object with a text symbol, as a VARIANT; else NULL."""
    parts = F.from_json(F.concat(F.lit("["), payload, F.lit(',"end"]')), "array<string>")
    whole = F.col(payload).rlike(r"^\s*\{") & (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == "end")
    fields = F.from_json(payload, ", ".join(f"`{name}` variant" for name in dict.fromkeys((*PROFILE_FIELDS, "symbol"))))
    return F.when(whole & (F.schema_of_variant(fields["symbol"]) == "STRING"), F.to_variant_object(fields))


def parse_profiles(profiles: DataFrame, *keep: str) -> DataFrame:
    """Flatten usable payloads into the profile fields and ``ticker`` (the payload's symbol).

    JSON escapes are decoded; a key that is absent or JSON null gives NULL.
    Columns of ``profiles`` named in ``keep`` come after them.
    """
    fields = [F.try_variant_get(F.col("profile"), f"$.{name}", "string").alias(name) for name in PROFILE_FIELDS]
    ticker = F.try_variant_get(F.col("profile"), "$.symbol", "string").alias("ticker")
    return with_parsed_profile(profiles).where("profile IS NOT NULL").select(*fields, ticker, *keep)


def scan_profiles(company_profiles: DataFrame, listings: DataFrame, *keep: str) -> DataFrame:
    """Parsed profiles of the requested tickers that are listed, with the landed columns in ``keep``.

    Repeated fetches of a ticker are all kept. The listed side is only a key
    set; Spark broadcasts it when its size is under the broadcast threshold and
    shuffles both sides otherwise.
    """
    requested = company_profiles.join(
        listed_tickers(listings).withColumnRenamed("ticker", "requested_ticker"),
        "requested_ticker",
        "left_semi",
    )
    return parse_profiles(requested, *keep)


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case (``Date`` -> ``date``)."""
    return df.toDF(*[c.lower() for c in df.columns])


def landed_bars(price_history: DataFrame, start: dt.date | str = START_DATE) -> DataFrame:
    """Bars from ``start`` on, of every ticker, with lower-case names and NaN as NULL.

    Jobs that aggregate bars per key or per ticker start from this and join
    the (much smaller) aggregate to the listed tickers afterwards, so repeated
    deliveries are combined map-side before any shuffle by ticker.
    """
    since = price_history.where(F.col("Date") >= _as_date(start))
    named = lower_case_columns(since.select("seq", "Date", "Ticker", "Close", "Volume"))
    return named.select(
        "seq", "date", "ticker", nan_to_null("close").alias("close"), nan_to_null("volume").alias("volume")
    )


def scan_history(
    price_history: DataFrame, listings: DataFrame, start: dt.date | str = START_DATE
) -> DataFrame:
    """Daily bars of listed tickers from ``start`` on, with lower-case names.

    ``Open``, ``High``, ``Low`` and ``fetched_at`` are dropped, NaN prices and
    volumes become NULL, and repeated ``(date, ticker)`` deliveries are kept.
    The date filter compares the stored column, so Parquet statistics prune
    row groups.
    """
    return landed_bars(price_history, start).join(listed_tickers(listings), "ticker", "left_semi").select(
        "seq", "date", "ticker", "close", "volume"
    )


RATE_JSON_SCHEMA = "data string, valor string"


def read_rate_json(spark: SparkSession, path: str, series_code: int = BENCHMARK_SERIES) -> DataFrame:
    """Read a saved rate-series extract (a JSON array of ``{"data", "valor"}`` records).

    ``valor`` is read as text: the series publishes numbers as quoted strings,
    and a quoted number read as a double would silently become NULL. The
    records are tagged with ``series_code`` so they feed ``normalize_rates``
    and ``scan_rate_series`` like the landed table.
    """
    records = spark.read.schema(RATE_JSON_SCHEMA).option("multiLine", True).json(path)
    return records.select(F.lit(series_code).cast("bigint").alias("series_code"), "data", "valor")
