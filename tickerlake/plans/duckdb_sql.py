"""The jobs' results stated as DuckDB SQL, for checking them against a second engine.

Each constant is one self-contained DuckDB query over the landed tables,
registered as views under their own names (``rate_records``,
``stock_listings``, ``company_profiles``, ``price_history``,
``dividend_events``), and states the rows the job of the same name returns
with the library defaults. They are written independently of the DataFrame
code: windows with ``row_number`` where the jobs aggregate, and so on. The
running products use a left fold over the frame, which multiplies in the same
order as Spark's ``product`` window.
"""

from __future__ import annotations

# Building blocks, combined into WITH clauses below.
_LISTINGS = """listings AS (
  SELECT seq, country, name, full_name, isin, currency, symbol || '.SA' AS ticker
  FROM stock_listings WHERE country = 'brazil')"""

_FIRST_LISTINGS = """first_listings AS (
  SELECT seq, country, name, full_name, isin, currency, ticker FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY seq) AS rn FROM listings)
  WHERE rn = 1)"""

_PROFILES = """profiles AS (
  SELECT json_extract_string(p, '$.city') AS city,
         json_extract_string(p, '$.state') AS state,
         json_extract_string(p, '$.country') AS country,
         json_extract_string(p, '$.industry') AS industry,
         json_extract_string(p, '$.sector') AS sector,
         json_extract_string(p, '$.symbol') AS ticker
  FROM (SELECT requested_ticker, CASE WHEN json_valid(payload) THEN payload END AS p FROM company_profiles)
  WHERE requested_ticker IN (SELECT ticker FROM listings)
    AND p IS NOT NULL AND json_type(p) = 'OBJECT' AND coalesce(json_type(p, '$.symbol') = 'VARCHAR', false))"""

_HISTORY = """history AS (
  SELECT seq, "Date" AS date, "Ticker" AS ticker,
         CASE WHEN isnan("Close") THEN NULL ELSE "Close" END AS close,
         CASE WHEN isnan("Volume") THEN NULL ELSE "Volume" END AS volume
  FROM price_history
  WHERE "Date" >= DATE '2022-01-03' AND "Ticker" IN (SELECT ticker FROM listings))"""

_RATES = """rates AS (
  SELECT d AS date, 'CDI' AS ticker, CAST(valor AS DOUBLE) / 100 AS daily_variation
  FROM (SELECT CAST(strptime(data, '%d/%m/%Y') AS DATE) AS d, valor FROM rate_records WHERE series_code = 12)
  WHERE d >= DATE '2022-01-01')"""

_STACKED = """stacked AS (
  SELECT date, ticker, close, volume, CAST(NULL AS DOUBLE) AS daily_variation, seq, 'history' AS source
  FROM history
  UNION ALL
  SELECT date, ticker, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), daily_variation, CAST(NULL AS BIGINT), 'rates'
  FROM rates)"""

_KEPT = """kept AS (
  SELECT date, ticker, close, volume, daily_variation, seq FROM (
    SELECT *, row_number() OVER (
      PARTITION BY date, ticker ORDER BY CASE WHEN source = 'history' THEN 0 ELSE 1 END, seq) AS rn
    FROM stacked)
  WHERE rn = 1)"""

_PRICES = """stepped AS (
  SELECT *, CASE WHEN close IS NULL OR prev_close IS NULL THEN NULL
                 WHEN prev_close = 0 THEN CASE WHEN close > 0 THEN CAST('Infinity' AS DOUBLE)
                                               WHEN close < 0 THEN CAST('-Infinity' AS DOUBLE) END
                 ELSE close / prev_close END AS ratio
  FROM (SELECT date, ticker, close, volume, daily_variation AS given,
               lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close
        FROM kept)),
factored AS (
  SELECT date, ticker, close, volume,
         CASE WHEN ticker = 'CDI' THEN given ELSE ratio - 1 END AS daily_variation,
         prev_close,
         CASE WHEN ticker = 'CDI' THEN 1.0 ELSE coalesce(ratio, 1.0) END AS daily_factor,
         CAST(year(date) AS BIGINT) AS year, CAST(month(date) AS BIGINT) AS month,
         CAST(day(date) AS BIGINT) AS day
  FROM stepped),
compounded AS (
  SELECT *,
    list_reduce(list(coalesce(daily_variation + 1, 1)) OVER (
      PARTITION BY ticker, year, month ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      lambda a, b: a * b) AS month_growth,
    list_reduce(list(coalesce(daily_variation + 1, 1)) OVER (
      PARTITION BY ticker, year ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      lambda a, b: a * b) AS year_growth
  FROM factored),
prices AS (
  SELECT date, ticker, close, volume, daily_variation, prev_close, daily_factor, year, month, day,
         CASE WHEN daily_variation IS NULL OR isnan(month_growth) THEN NULL
              ELSE (month_growth - 1) * 100 END AS month_accumulated_variation,
         CASE WHEN daily_variation IS NULL OR isnan(year_growth) THEN NULL
              ELSE (year_growth - 1) * 100 END AS year_accumulated_variation
  FROM compounded)"""

_REGISTRY = """registry AS (
  SELECT l.country, l.name, l.full_name, l.isin, l.currency, l.ticker, p.city, p.state, p.industry, p.sector
  FROM first_listings l LEFT JOIN profiles p ON l.ticker = p.ticker),
members AS (SELECT DISTINCT sector, ticker FROM registry)"""

_PERIOD_RETURNS = """period_returns AS (
  SELECT ticker, year, arg_max(year_accumulated_variation, date) AS period_return, max(date) AS as_of
  FROM prices WHERE year_accumulated_variation IS NOT NULL GROUP BY ticker, year)"""

_MONTHLY_RETURNS = """monthly_returns AS (
  SELECT ticker, year, month,
         arg_max(month_accumulated_variation, CASE WHEN month_accumulated_variation IS NOT NULL THEN date END)
           AS month_return,
         count(*) AS trading_days
  FROM prices GROUP BY ticker, year, month
  HAVING count(month_accumulated_variation) > 0)"""

_EXCESS = """excess_returns AS (
  SELECT a.ticker, a.year, a.period_return, b.period_return AS benchmark_return,
         a.period_return - b.period_return AS excess_return, a.period_return > b.period_return AS beats
  FROM period_returns a JOIN period_returns b ON a.year = b.year AND b.ticker = 'CDI'
  WHERE a.ticker <> 'CDI')"""

_DIVIDEND_TOTALS = """dividend_totals AS (
  SELECT ticker, CAST(year(date) AS BIGINT) AS year, CAST(sum(amount) AS DECIMAL(28, 6)) AS total_amount,
         count(*) AS payments, count(DISTINCT date) AS payment_dates
  FROM dividend_events WHERE amount IS NOT NULL GROUP BY ticker, year(date))"""

_TICKER_DIVIDENDS = """ticker_dividends AS (
  SELECT ticker, CAST(sum(amount) AS DECIMAL(28, 6)) AS total_amount, count(*) AS payments
  FROM dividend_events WHERE amount IS NOT NULL GROUP BY ticker)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


_PRICE_PARTS = (_LISTINGS, _HISTORY, _RATES, _STACKED, _KEPT, _PRICES)
_PRICE_SQL = _with(*_PRICE_PARTS)
_RETURNS_SQL = _with(*_PRICE_PARTS, _PERIOD_RETURNS)
_SECTOR_SQL = _with(_LISTINGS, _FIRST_LISTINGS, _PROFILES, _HISTORY, _RATES, _STACKED, _KEPT, _PRICES,
                    _REGISTRY, _PERIOD_RETURNS, _EXCESS)

SCAN_LISTINGS_SQL = _with(_LISTINGS) + "SELECT * FROM listings"
SCAN_PROFILES_SQL = _with(_LISTINGS, _PROFILES) + "SELECT * FROM profiles"
SCAN_HISTORY_SQL = _with(_LISTINGS, _HISTORY) + "SELECT * FROM history"
SCAN_RATE_SERIES_SQL = """SELECT CAST(strptime(data, '%d/%m/%Y') AS DATE) AS date, CAST(valor AS DOUBLE) AS rate
FROM rate_records WHERE series_code = 12"""
NORMALIZE_RATES_SQL = _with(_RATES) + "SELECT * FROM rates"
STAGE_CSV_ROUND_TRIP_SQL = SCAN_LISTINGS_SQL

DUPLICATE_LISTINGS_SQL = _with(_LISTINGS) + """SELECT seq, ticker, name, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY ticker) AS copies FROM listings) WHERE copies > 1"""
DEDUPE_LISTINGS_SQL = _with(_LISTINGS, _FIRST_LISTINGS) + "SELECT * FROM first_listings"
BUILD_REGISTRY_SQL = _with(_LISTINGS, _FIRST_LISTINGS, _PROFILES, _REGISTRY) + "SELECT * FROM registry"
REPEATED_PROFILES_SQL = _with(_LISTINGS, _PROFILES) + """SELECT ticker, count(*) AS profiles,
  count(DISTINCT coalesce(sector, chr(0) || 'null')) AS distinct_sectors
FROM profiles GROUP BY ticker HAVING count(*) >= 2"""

FAILED_PROFILE_TICKERS_SQL = _with(_LISTINGS, _PROFILES) + """SELECT t.ticker,
  CASE WHEN NOT EXISTS (SELECT 1 FROM company_profiles c WHERE c.requested_ticker = t.ticker) THEN 'not_fetched'
       WHEN EXISTS (SELECT 1 FROM company_profiles c WHERE c.requested_ticker = t.ticker AND c.payload IS NOT NULL)
         THEN 'invalid'
       ELSE 'failed' END AS reason
FROM (SELECT DISTINCT ticker FROM listings) t
WHERE NOT EXISTS (
  SELECT 1 FROM company_profiles c WHERE c.requested_ticker = t.ticker
    AND coalesce(json_type(CASE WHEN json_valid(c.payload) THEN c.payload END) = 'OBJECT'
                 AND json_type(CASE WHEN json_valid(c.payload) THEN c.payload END, '$.symbol') = 'VARCHAR', false))"""

MALFORMED_PROFILES_SQL = """SELECT requested_ticker, fetched_at, CAST(length(payload) AS BIGINT) AS payload_chars
FROM company_profiles
WHERE payload IS NOT NULL
  AND NOT coalesce(json_type(CASE WHEN json_valid(payload) THEN payload END) = 'OBJECT'
                   AND json_type(CASE WHEN json_valid(payload) THEN payload END, '$.symbol') = 'VARCHAR', false)"""

EXTRACT_AND_STAGE_SQL = _with(_LISTINGS, _PROFILES, _HISTORY, _RATES) + """SELECT 'get_cdi' AS dataset, count(*) AS row_count FROM rates
UNION ALL SELECT 'get_stocks', count(*) FROM listings
UNION ALL SELECT 'get_stocks_info', count(*) FROM profiles
UNION ALL SELECT 'get_stocks_historic', count(*) FROM history"""

UNION_PRICES_SQL = _with(_LISTINGS, _HISTORY, _RATES, _STACKED) + "SELECT * FROM stacked"
DUPLICATE_PRICES_SQL = _with(_LISTINGS, _HISTORY, _RATES, _STACKED) + """SELECT date, ticker, seq, copies FROM (
  SELECT *, count(*) OVER (PARTITION BY date, ticker) AS copies FROM stacked) WHERE copies > 1"""
DEDUPE_PRICES_SQL = _with(_LISTINGS, _HISTORY, _RATES, _STACKED, _KEPT) + "SELECT * FROM kept"

_ISO = "strftime(date, '%Y-%m-%d') AS date"
BUILD_PRICES_SQL = _PRICE_SQL + f"""SELECT {_ISO}, ticker, close, volume, daily_variation, prev_close, daily_factor,
  year, month, day, month_accumulated_variation, year_accumulated_variation FROM prices"""
REPLACE_TABLE_SQL = BUILD_PRICES_SQL
PREV_CLOSE_SQL = _PRICE_SQL + f"SELECT {_ISO}, ticker, close, prev_close FROM prices"
DAILY_FACTOR_SQL = _PRICE_SQL + f"SELECT {_ISO}, ticker, close, prev_close, daily_factor FROM prices"
DAILY_VARIATION_SQL = _PRICE_SQL + f"SELECT {_ISO}, ticker, daily_variation FROM prices"
CALENDAR_PARTS_SQL = _PRICE_SQL + f"SELECT {_ISO}, ticker, year, month, day FROM prices"
MONTH_TO_DATE_RETURNS_SQL = _PRICE_SQL + f"""SELECT {_ISO}, ticker, year, month, daily_variation,
  month_accumulated_variation FROM prices"""
YEAR_TO_DATE_RETURNS_SQL = _PRICE_SQL + f"""SELECT {_ISO}, ticker, year, daily_variation,
  year_accumulated_variation FROM prices"""

SCHEMA_VIOLATIONS_SQL = _PRICE_SQL + """SELECT column_name, problem, CAST(NULL AS BIGINT) AS null_count FROM (VALUES
  ('month_accumulated_factor', 'missing'), ('year_accumulated_factor', 'missing'),
  ('daily_variation', 'undeclared'), ('prev_close', 'undeclared'),
  ('month_accumulated_variation', 'undeclared'), ('year_accumulated_variation', 'undeclared')) v(column_name, problem)
UNION ALL
SELECT 'close', 'nulls', count(*) FROM prices WHERE close IS NULL"""

PUBLISH_TABLES_SQL = _with(_LISTINGS, _FIRST_LISTINGS, _PROFILES, _HISTORY, _RATES, _STACKED, _KEPT, _PRICES,
                           _REGISTRY) + """SELECT 'registry' AS table_name, count(*) AS row_count, CAST(0 AS BIGINT) AS required_nulls FROM registry
UNION ALL SELECT 'prices', count(*), CAST(0 AS BIGINT) FROM prices"""
FULL_ETL_SQL = _with(_LISTINGS, _FIRST_LISTINGS, _PROFILES, _HISTORY, _RATES, _STACKED, _KEPT, _PRICES,
                     _REGISTRY) + """SELECT 'registry' AS table_name, count(*) AS row_count FROM registry
UNION ALL SELECT 'prices', count(*) FROM prices"""

QUOTE_REVISIONS_SQL = _with(_LISTINGS, _HISTORY) + """SELECT date, ticker, count(*) AS copies,
  count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) AS distinct_closes,
  arg_min_null(close, seq) AS first_close, arg_max_null(close, seq) AS last_close
FROM history GROUP BY date, ticker
HAVING count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) >= 2"""

PRICE_QUALITY_REPORT_SQL = _with(_LISTINGS, _HISTORY, _RATES, _STACKED, _KEPT) + """SELECT ticker, count(*) AS rows,
  count(*) FILTER (WHERE close IS NULL) AS null_closes, count(*) FILTER (WHERE close = 0) AS zero_closes,
  count(*) FILTER (WHERE volume IS NULL) AS null_volumes, count(*) FILTER (WHERE volume = 0) AS zero_volumes,
  min(date) AS first_date, max(date) AS last_date
FROM kept WHERE ticker <> 'CDI' GROUP BY ticker"""

LISTINGS_WITHOUT_HISTORY_SQL = _with(_LISTINGS, _FIRST_LISTINGS, _HISTORY) + """SELECT ticker, name FROM first_listings
WHERE ticker NOT IN (SELECT ticker FROM history)"""

HISTORY_ORPHANS_SQL = _with(_LISTINGS) + """SELECT "Ticker" AS ticker, count(*) AS rows, min("Date") AS first_date,
  max("Date") AS last_date
FROM price_history WHERE "Date" >= DATE '2022-01-03' AND "Ticker" NOT IN (SELECT ticker FROM listings)
GROUP BY "Ticker" """

REGISTRY_COVERAGE_SQL = _with(_LISTINGS, _FIRST_LISTINGS, _PROFILES, _HISTORY) + """SELECT l.ticker,
  (SELECT count(*) FROM profiles p WHERE p.ticker = l.ticker) AS profiles,
  (SELECT count(DISTINCT date) FROM history h WHERE h.ticker = l.ticker) AS history_days,
  (SELECT min(date) FROM history h WHERE h.ticker = l.ticker) AS first_date,
  (SELECT max(date) FROM history h WHERE h.ticker = l.ticker) AS last_date,
  (SELECT count(*) FROM dividend_events d WHERE d.ticker = l.ticker) AS dividend_rows
FROM first_listings l"""

BENCHMARK_CALENDAR_GAPS_SQL = _with(_LISTINGS, _HISTORY, _RATES, _STACKED, _KEPT) + """SELECT s.date, s.stock_tickers,
  CASE WHEN b.date IS NULL THEN 'no_row' ELSE 'null_rate' END AS benchmark
FROM (SELECT date, count(*) AS stock_tickers FROM kept WHERE ticker <> 'CDI' GROUP BY date) s
LEFT JOIN (SELECT date, daily_variation FROM kept WHERE ticker = 'CDI') b ON s.date = b.date
WHERE b.date IS NULL OR b.daily_variation IS NULL"""

RATE_REGIMES_SQL = _with(_RATES) + """, marked AS (
  SELECT date, daily_variation,
         CASE WHEN lag(daily_variation) OVER (ORDER BY date) = daily_variation THEN 0 ELSE 1 END AS starts
  FROM rates WHERE daily_variation IS NOT NULL),
runs AS (SELECT *, sum(starts) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT min(date) AS start_date, max(date) AS end_date, any_value(daily_variation) AS daily_variation,
       count(*) AS days
FROM runs GROUP BY run"""

PERIOD_RETURNS_SQL = _RETURNS_SQL + "SELECT * FROM period_returns"
MONTHLY_RETURNS_SQL = _with(*_PRICE_PARTS, _MONTHLY_RETURNS) + "SELECT * FROM monthly_returns"
EXCESS_RETURNS_SQL = _with(*_PRICE_PARTS, _PERIOD_RETURNS, _EXCESS) + "SELECT * FROM excess_returns"

COUNT_OUTPERFORMERS_SQL = _RETURNS_SQL + """SELECT CAST(2022 AS BIGINT) AS year,
  (SELECT period_return FROM period_returns WHERE ticker = 'CDI' AND year = 2022) AS benchmark_return,
  (SELECT count(*) FROM period_returns WHERE ticker <> 'CDI' AND year = 2022) AS assets,
  CASE WHEN (SELECT period_return FROM period_returns WHERE ticker = 'CDI' AND year = 2022) IS NULL THEN NULL
       ELSE (SELECT count(*) FROM period_returns a WHERE a.ticker <> 'CDI' AND a.year = 2022
               AND a.period_return > (SELECT period_return FROM period_returns WHERE ticker = 'CDI' AND year = 2022))
  END AS outperformers"""

OUTPERFORMERS_SQL = _with(*_PRICE_PARTS, _PERIOD_RETURNS, _EXCESS) + """SELECT ticker, period_return,
  benchmark_return, excess_return FROM excess_returns WHERE year = 2022 AND beats"""

OUTPERFORMERS_BY_YEAR_SQL = _RETURNS_SQL + """SELECT b.year, b.period_return AS benchmark_return,
  count(a.ticker) AS assets, count(a.ticker) FILTER (WHERE a.period_return > b.period_return) AS outperformers,
  CASE WHEN count(a.ticker) > 0
       THEN CAST(count(a.ticker) FILTER (WHERE a.period_return > b.period_return) AS DOUBLE) / count(a.ticker)
  END AS share
FROM (SELECT * FROM period_returns WHERE ticker = 'CDI') b
LEFT JOIN (SELECT * FROM period_returns WHERE ticker <> 'CDI') a ON a.year = b.year
GROUP BY b.year, b.period_return"""

MONTHLY_OUTPERFORMERS_SQL = _with(*_PRICE_PARTS, _MONTHLY_RETURNS) + """SELECT b.year, b.month,
  b.month_return AS benchmark_return, count(a.ticker) AS assets,
  count(a.ticker) FILTER (WHERE a.month_return > b.month_return) AS outperformers
FROM (SELECT * FROM monthly_returns WHERE ticker = 'CDI') b
LEFT JOIN (SELECT * FROM monthly_returns WHERE ticker <> 'CDI') a ON a.year = b.year AND a.month = b.month
GROUP BY b.year, b.month, b.month_return"""

RETURN_EXTREMES_SQL = _RETURNS_SQL + """, candidates AS (
  SELECT ticker, period_return FROM period_returns WHERE year = 2022 AND ticker <> 'CDI')
SELECT 'best' AS direction, CAST(rn AS INTEGER) AS rank, ticker, period_return FROM (
  SELECT *, row_number() OVER (ORDER BY period_return DESC, ticker) AS rn FROM candidates) WHERE rn <= 1
UNION ALL
SELECT 'worst', CAST(rn AS INTEGER), ticker, period_return FROM (
  SELECT *, row_number() OVER (ORDER BY period_return ASC, ticker) AS rn FROM candidates) WHERE rn <= 1"""

RETURN_EXTREMES_BY_YEAR_SQL = _RETURNS_SQL + """, candidates AS (
  SELECT ticker, year, period_return FROM period_returns WHERE ticker <> 'CDI')
SELECT year, 'best' AS direction, ticker, period_return FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY period_return DESC, ticker) AS rn FROM candidates)
WHERE rn = 1
UNION ALL
SELECT year, 'worst', ticker, period_return FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY period_return ASC, ticker) AS rn FROM candidates)
WHERE rn = 1"""

LATEST_QUOTES_SQL = _PRICE_SQL + """SELECT ticker, strftime(date, '%Y-%m-%d') AS date, close, volume,
  year_accumulated_variation FROM (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
  FROM prices WHERE ticker <> 'CDI' AND close IS NOT NULL) WHERE rn = 1"""

DAILY_MARKET_BREADTH_SQL = _PRICE_SQL + """SELECT strftime(date, '%Y-%m-%d') AS date,
  count(*) FILTER (WHERE daily_variation > 0) AS advancers,
  count(*) FILTER (WHERE daily_variation < 0) AS decliners,
  count(*) FILTER (WHERE daily_variation = 0) AS unchanged,
  count(*) FILTER (WHERE daily_variation IS NULL) AS missing
FROM prices WHERE ticker <> 'CDI' GROUP BY date"""

DIVIDEND_TOTALS_SQL = _with(_DIVIDEND_TOTALS) + "SELECT * FROM dividend_totals"

TOP_DIVIDEND_PAYERS_SQL = _with(_TICKER_DIVIDENDS) + """SELECT CAST(rn AS INTEGER) AS rank, ticker, total_amount,
  payments FROM (SELECT *, row_number() OVER (ORDER BY total_amount DESC, ticker) AS rn FROM ticker_dividends)
WHERE rn <= 1"""

TOP_DIVIDEND_PAYERS_BY_YEAR_SQL = _with(_DIVIDEND_TOTALS) + """SELECT year, CAST(rn AS INTEGER) AS rank, ticker,
  total_amount, payments FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY total_amount DESC, ticker) AS rn FROM dividend_totals)
WHERE rn <= 1"""

DIVIDEND_YIELD_SQL = _with(*_PRICE_PARTS, _DIVIDEND_TOTALS) + """, closes AS (
  SELECT ticker, year, arg_max(close, date) AS year_end_close
  FROM prices WHERE ticker <> 'CDI' AND close IS NOT NULL GROUP BY ticker, year)
SELECT t.ticker, t.year, t.total_amount AS dividends, c.year_end_close,
  CASE WHEN c.year_end_close = 0 THEN CAST('Infinity' AS DOUBLE)
       ELSE CAST(t.total_amount AS DOUBLE) / c.year_end_close * 100 END AS yield_percent
FROM dividend_totals t JOIN closes c ON t.ticker = c.ticker AND t.year = c.year"""

RANK_SECTORS_BY_ASSET_COUNT_SQL = _with(_LISTINGS, _FIRST_LISTINGS, _PROFILES, _REGISTRY) + """SELECT
  CAST(row_number() OVER (ORDER BY assets DESC, sector ASC NULLS LAST) AS INTEGER) AS rank, sector, assets
FROM (SELECT sector, count(*) AS assets FROM members GROUP BY sector)"""

RANK_SECTORS_BY_MEAN_RETURN_SQL = _SECTOR_SQL + """SELECT
  CAST(row_number() OVER (ORDER BY mean_return DESC, sector ASC NULLS LAST) AS INTEGER) AS rank, sector, assets,
  mean_return
FROM (SELECT m.sector, count(*) AS assets, avg(r.period_return) AS mean_return
      FROM members m JOIN period_returns r ON m.ticker = r.ticker AND r.year = 2022 GROUP BY m.sector)"""

RANK_SECTORS_BY_OUTPERFORMERS_SQL = _SECTOR_SQL + """SELECT
  CAST(row_number() OVER (ORDER BY outperformers DESC, assets DESC, sector ASC NULLS LAST) AS INTEGER) AS rank,
  sector, assets, outperformers
FROM (SELECT m.sector, count(r.ticker) AS assets, count(*) FILTER (WHERE e.beats) AS outperformers
      FROM members m
      LEFT JOIN period_returns r ON m.ticker = r.ticker AND r.year = 2022
      LEFT JOIN excess_returns e ON m.ticker = e.ticker AND e.year = 2022
      GROUP BY m.sector)"""

SECTOR_RETURN_EXTREMES_SQL = _SECTOR_SQL + """, joined AS (
  SELECT m.sector, m.ticker, r.period_return FROM members m
  JOIN period_returns r ON m.ticker = r.ticker AND r.year = 2022),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY period_return DESC, ticker) rn
                        FROM joined) WHERE rn = 1),
worst AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sector ORDER BY period_return ASC, ticker) rn
                         FROM joined) WHERE rn = 1)
SELECT b.sector, b.ticker AS best_ticker, b.period_return AS best_return, w.ticker AS worst_ticker,
       w.period_return AS worst_return
FROM best b JOIN worst w ON b.sector IS NOT DISTINCT FROM w.sector"""

RETURN_RANK_WITHIN_SECTOR_SQL = _SECTOR_SQL + """SELECT m.sector, m.ticker, r.period_return,
  CAST(row_number() OVER (PARTITION BY m.sector ORDER BY r.period_return DESC, m.ticker) AS INTEGER) AS rank,
  count(*) OVER (PARTITION BY m.sector) AS sector_size
FROM members m JOIN period_returns r ON m.ticker = r.ticker AND r.year = 2022"""

SECTOR_DIVIDEND_TOTALS_SQL = _with(_LISTINGS, _FIRST_LISTINGS, _PROFILES, _REGISTRY, _TICKER_DIVIDENDS) + """SELECT
  m.sector, CAST(sum(d.total_amount) AS DECIMAL(28, 6)) AS total_amount, count(d.ticker) AS payers
FROM members m LEFT JOIN ticker_dividends d ON m.ticker = d.ticker GROUP BY m.sector"""

SECTOR_MONTHLY_RETURNS_SQL = _with(_LISTINGS, _FIRST_LISTINGS, _PROFILES, _HISTORY, _RATES, _STACKED, _KEPT,
                                   _PRICES, _REGISTRY, _MONTHLY_RETURNS) + """SELECT m.sector, r.year, r.month,
  count(*) AS assets, avg(r.month_return) AS mean_return
FROM members m JOIN monthly_returns r ON m.ticker = r.ticker GROUP BY m.sector, r.year, r.month"""

STREAM_HISTORY_DEDUPE_SQL = _with(_LISTINGS, _HISTORY) + """SELECT seq, date, ticker, close, volume FROM (
  SELECT *, row_number() OVER (PARTITION BY date, ticker ORDER BY seq) AS rn FROM history) WHERE rn = 1"""

STREAM_DUPLICATE_PRICES_SQL = _with(_LISTINGS, _HISTORY) + """SELECT date, ticker, count(*) AS copies,
  min(seq) AS first_seq, max(seq) AS last_seq
FROM history GROUP BY date, ticker HAVING count(*) >= 2"""

STREAM_BUILD_PRICES_SQL = BUILD_PRICES_SQL

MAX_DRAWDOWN_BY_YEAR_SQL = _PRICE_SQL + """, peaked AS (
  SELECT ticker, year, date, close,
         max(close) OVER (PARTITION BY ticker, year ORDER BY date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM prices WHERE ticker <> 'CDI' AND close IS NOT NULL),
falls AS (SELECT *, (close / peak - 1) * 100 AS drawdown FROM peaked WHERE peak > 0)
SELECT ticker, year, drawdown AS max_drawdown, date AS trough_date, peak AS peak_close, close AS trough_close
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, year ORDER BY drawdown, date) AS rn FROM falls)
WHERE rn = 1"""

SECTOR_MEMBER_RETURNS_SQL = _SECTOR_SQL + """SELECT m.sector, r.period_return
FROM members m JOIN period_returns r ON m.ticker = r.ticker AND r.year = 2022"""

ROLLING_VOLATILITY_SQL = _PRICE_SQL + """, measured AS (
  SELECT date, ticker, daily_variation,
         count(CASE WHEN abs(daily_variation) <> CAST('Infinity' AS DOUBLE) THEN daily_variation END) OVER w AS known,
         stddev_samp(CASE WHEN abs(daily_variation) <> CAST('Infinity' AS DOUBLE) THEN daily_variation END) OVER w
           AS spread
  FROM prices WHERE ticker <> 'CDI'
  WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW))
SELECT strftime(date, '%Y-%m-%d') AS date, ticker, daily_variation,
       CASE WHEN known = 21 THEN spread * sqrt(252) * 100 END AS volatility
FROM measured"""

SECTOR_LEADERS_SQL = _with(_LISTINGS, _FIRST_LISTINGS, _PROFILES, _HISTORY, _RATES, _STACKED, _KEPT, _PRICES,
                           _REGISTRY, _PERIOD_RETURNS, _EXCESS, _TICKER_DIVIDENDS) + """, counted AS (
  SELECT sector, count(*) AS assets FROM members GROUP BY sector),
beating AS (
  SELECT m.sector, count(r.ticker) AS assets, count(*) FILTER (WHERE e.beats) AS outperformers
  FROM members m
  LEFT JOIN period_returns r ON m.ticker = r.ticker AND r.year = 2022
  LEFT JOIN excess_returns e ON m.ticker = e.ticker AND e.year = 2022
  GROUP BY m.sector),
averaged AS (
  SELECT m.sector, avg(r.period_return) AS mean_return
  FROM members m JOIN period_returns r ON m.ticker = r.ticker AND r.year = 2022 GROUP BY m.sector),
paid AS (
  SELECT m.sector, sum(d.total_amount) AS total_amount
  FROM members m JOIN ticker_dividends d ON m.ticker = d.ticker GROUP BY m.sector),
leaders AS (
  SELECT 'assets' AS measure, sector, CAST(assets AS DOUBLE) AS value,
         row_number() OVER (ORDER BY assets DESC, sector ASC NULLS LAST) AS rn FROM counted
  UNION ALL
  SELECT 'outperformers', sector, CAST(outperformers AS DOUBLE),
         row_number() OVER (ORDER BY outperformers DESC, assets DESC, sector ASC NULLS LAST) FROM beating
  UNION ALL
  SELECT 'mean_return', sector, mean_return,
         row_number() OVER (ORDER BY mean_return DESC, sector ASC NULLS LAST) FROM averaged
  UNION ALL
  SELECT 'dividends', sector, CAST(total_amount AS DOUBLE),
         row_number() OVER (ORDER BY total_amount DESC, sector ASC NULLS LAST) FROM paid)
SELECT measure, sector, value, CAST(2022 AS BIGINT) AS year FROM leaders WHERE rn = 1"""

_EARLIER_HISTORY = _HISTORY.replace(
    "FROM price_history", "FROM (SELECT * FROM price_history WHERE fetched_at < TIMESTAMPTZ '2024-01-01 00:00:00+00') p"
)
_NEAR = "({a} IS NOT DISTINCT FROM {b} OR coalesce(isfinite({a}) AND isfinite({b}) AND abs({a} - {b}) <= 1e-9 * (1 + greatest(abs({a}), abs({b}))), false))"
REPUBLISH_CHANGES_SQL = (
    f"WITH earlier AS ({_with(_LISTINGS, _EARLIER_HISTORY, _RATES, _STACKED, _KEPT, _PRICES)} SELECT * FROM prices),\n"
    f"later AS ({_PRICE_SQL} SELECT * FROM prices)\n"
    """SELECT ticker, strftime(date, '%Y-%m-%d') AS date,
  CASE WHEN o.year IS NULL THEN 'added' WHEN n.year IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.close AS old_close, n.close AS new_close,
  o.month_accumulated_variation AS old_month_variation, n.month_accumulated_variation AS new_month_variation,
  o.year_accumulated_variation AS old_year_variation, n.year_accumulated_variation AS new_year_variation
FROM earlier o FULL JOIN later n USING (ticker, date)
WHERE o.year IS NULL OR n.year IS NULL OR NOT ("""
    + " AND ".join(
        _NEAR.format(a=f"o.{c}", b=f"n.{c}")
        for c in (
            "close",
            "volume",
            "daily_variation",
            "prev_close",
            "daily_factor",
            "month_accumulated_variation",
            "year_accumulated_variation",
        )
    )
    + ")"
)


def _filled(table: str, position: int, column: str, kind: str) -> str:
    distinct = "CAST(NULL AS BIGINT)" if kind == "double" else f"count(DISTINCT {column})"
    return f"""SELECT '{table}' AS table_name, CAST({position} AS BIGINT) AS position, '{column}' AS column_name, '{kind}' AS column_type,
  {column in ("ticker", "date")} AS required, count(*) AS row_count, count(*) - count({column}) AS null_count, {distinct} AS distinct_count FROM {table}"""


_REGISTRY_TEXTS = ("country", "name", "full_name", "isin", "currency", "ticker", "city", "state", "industry", "sector")
_PRICE_TYPES = {
    "date": "string",
    "ticker": "string",
    "close": "double",
    "volume": "double",
    "daily_variation": "double",
    "prev_close": "double",
    "daily_factor": "double",
    "year": "bigint",
    "month": "bigint",
    "day": "bigint",
    "month_accumulated_variation": "double",
    "year_accumulated_variation": "double",
}
#: ``describe_published_tables`` without its descriptions.
PUBLISHED_COLUMNS_SQL = _SECTOR_SQL + "\nUNION ALL\n".join(
    [_filled("registry", i + 1, c, "string") for i, c in enumerate(_REGISTRY_TEXTS)]
    + [_filled("prices", i + 1, c, kind) for i, (c, kind) in enumerate(_PRICE_TYPES.items())]
)

ANSWER_STATED_QUESTIONS_SQL = _with(_LISTINGS, _FIRST_LISTINGS, _PROFILES, _HISTORY, _RATES, _STACKED, _KEPT, _PRICES,
                                    _REGISTRY, _PERIOD_RETURNS, _TICKER_DIVIDENDS) + """, candidates AS (
  SELECT ticker, period_return FROM period_returns WHERE year = 2022 AND ticker <> 'CDI'),
benchmark AS (SELECT period_return FROM period_returns WHERE year = 2022 AND ticker = 'CDI'),
sectors AS (SELECT sector, count(*) AS assets FROM members GROUP BY sector),
answers AS (
  (SELECT 'best_return' AS question, ticker AS answer, period_return AS value FROM candidates ORDER BY period_return DESC, ticker LIMIT 1)
  UNION ALL (SELECT 'worst_return', ticker, period_return FROM candidates ORDER BY period_return, ticker LIMIT 1)
  UNION ALL (SELECT 'outperformers', NULL, CAST(count(*) AS DOUBLE) FROM candidates c, benchmark b
             WHERE c.period_return > b.period_return HAVING (SELECT count(*) FROM benchmark) > 0)
  UNION ALL (SELECT 'top_dividend_payer', ticker, CAST(total_amount AS DOUBLE) FROM ticker_dividends ORDER BY total_amount DESC, ticker LIMIT 1)
  UNION ALL (SELECT 'top_sector', sector, CAST(assets AS DOUBLE) FROM sectors ORDER BY assets DESC, sector ASC NULLS LAST LIMIT 1))
SELECT question, answer, value FROM (VALUES ('best_return'), ('worst_return'), ('outperformers'), ('top_dividend_payer'),
  ('top_sector')) q(question) LEFT JOIN answers USING (question)"""

STREAM_LATEST_QUOTES_SQL = _PRICE_SQL + """SELECT ticker, strftime(date, '%Y-%m-%d') AS date, close, year_accumulated_variation
FROM (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM prices WHERE ticker <> 'CDI' AND close IS NOT NULL)
WHERE rn = 1"""
