"""tickerlake: daily market-return analytics on Spark.

The library turns landed market data (a benchmark interest-rate series, exchange
listings, company profile payloads, daily price bars and dividend events) into two
published tables, a company registry and a daily price table with compounded
returns, and answers questions over them: best and worst assets, how many beat the
benchmark, top dividend payers and sector rankings.

Everything is expressed as DataFrame transformations over built-in Spark
expressions, so Catalyst prunes columns, pushes filters into the Parquet scans and
plans the shuffles.

Layout:

- ``schemas``: declared schemas of the landed inputs and published tables.
- ``functions``: column expressions (date parsing, price ratios, compounding).
- ``sources``: scans of the landed tables with declared schemas, CSV staging.
- ``operators``: reusable DataFrame operators (keep-first, duplicate reports,
  skew-safe top-k and exact distributed ranking).
- ``plans``: the jobs' logical plans, one function per question, and the same
  results stated in DuckDB SQL for cross-checking.
- ``sinks``: schema validation, table replacement, the documented table.
- ``streaming``: Structured Streaming versions of the bar-ingest jobs.
- ``session``: the shared folder for checkpoints and written intermediates.
- ``jobs``: every job as a function of ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
