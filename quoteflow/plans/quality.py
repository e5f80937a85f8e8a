"""Jobs that audit the landed bars: copies, conflicts, late deliveries, gaps and revisions."""

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import bars as ops
from quoteflow.operators.mart import unnamed_tickers
from quoteflow.plans.oracle import with_counted
from quoteflow.sources import read_bars, read_tickers


def bar_dedupe_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bars that count: the newest fetch of each minute, exact copies once."""
    return ops.bar_dedupe(read_bars(spark, tables_dir))


def exact_duplicate_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows delivered more than once, identical in every column."""
    return ops.exact_duplicate_bars(read_bars(spark, tables_dir))


def conflicting_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes whose newest fetch holds several different bars."""
    return ops.conflicting_bars(ops.counted_bars(read_bars(spark, tables_dir)))


def bar_faults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted bars with missing or impossible values, before they distort a day's summary."""
    return ops.bar_faults(ops.counted_bars(read_bars(spark, tables_dir)))


def late_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticker-days that received rows two or more days after their midnight."""
    return ops.late_bars(read_bars(spark, tables_dir))


def ticker_day_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trading days inside a ticker's range on which it has no bar."""
    return ops.ticker_day_gaps(read_bars(spark, tables_dir))


def bar_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes re-delivered by later fetches and whether the last fetch revised them."""
    return ops.bar_revisions(read_bars(spark, tables_dir))


def unnamed_tickers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers trading in the bars without a company name in the dimension."""
    return unnamed_tickers(read_bars(spark, tables_dir), read_tickers(spark, tables_dir))


BAR_DEDUPE_SQL = with_counted("SELECT * FROM counted")

EXACT_DUPLICATE_BARS_SQL = """
SELECT ticker, ts, open, high, low, close, volume, fetched_at, count(*) AS copies
FROM bars GROUP BY ALL HAVING count(*) > 1"""

CONFLICTING_BARS_SQL = with_counted("""
SELECT ticker, ts, count(*) AS versions, CAST(sum(volume) AS BIGINT) AS total_volume,
       min(close) AS min_close, max(close) AS max_close
FROM counted GROUP BY ticker, ts HAVING count(*) > 1""")

BAR_FAULTS_SQL = with_counted("""
judged AS (
  SELECT *, CASE
    WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'missing_value'
    WHEN NOT (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)) THEN 'impossible_value'
    WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR volume < 0 THEN 'impossible_value'
    WHEN low > high OR open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high
      THEN 'impossible_range' END AS fault
  FROM counted
)
SELECT * FROM judged WHERE fault IS NOT NULL""")

LATE_BARS_SQL = """
SELECT ticker, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS date, count(*) AS late_rows,
       max(fetched_at) AS last_fetched_at
FROM bars
WHERE fetched_at >= CAST(CAST(ts AS DATE) AS TIMESTAMP) + INTERVAL 2 DAY
GROUP BY 1, 2"""

TICKER_DAY_GAPS_SQL = with_counted("""
ticker_days AS (SELECT DISTINCT ticker, CAST(ts AS DATE) AS d FROM counted),
trading AS (SELECT DISTINCT d FROM ticker_days),
spans AS (SELECT ticker, min(d) AS lo, max(d) AS hi FROM ticker_days GROUP BY ticker)
SELECT s.ticker, CAST(t.d AS TIMESTAMP) AS date
FROM spans s JOIN trading t ON t.d > s.lo AND t.d < s.hi
WHERE NOT EXISTS (SELECT 1 FROM ticker_days x WHERE x.ticker = s.ticker AND x.d = t.d)""")

BAR_REVISIONS_SQL = """
WITH fetches AS (
  SELECT ticker, ts, fetched_at,
         list_sort(list_distinct(list([open, high, low, close, CAST(volume AS DOUBLE)]))) AS bars
  FROM bars WHERE fetched_at IS NOT NULL GROUP BY ticker, ts, fetched_at
), spans AS (
  SELECT ticker, ts, count(*) AS n_fetches, min(fetched_at) AS first_fetched_at,
         max(fetched_at) AS last_fetched_at
  FROM fetches GROUP BY ticker, ts HAVING count(*) > 1
)
SELECT s.ticker, s.ts, s.n_fetches, s.first_fetched_at, s.last_fetched_at,
       f.bars IS DISTINCT FROM l.bars AS revised
FROM spans s
JOIN fetches f ON f.ticker = s.ticker AND f.ts = s.ts AND f.fetched_at = s.first_fetched_at
JOIN fetches l ON l.ticker = s.ticker AND l.ts = s.ts AND l.fetched_at = s.last_fetched_at"""

UNNAMED_TICKERS_SQL = """
SELECT ticker, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts
FROM bars
WHERE ticker NOT IN (SELECT ticker FROM tickers WHERE company IS NOT NULL)
GROUP BY ticker"""

BAR_DAY_STATS_SQL = with_counted("""
days AS (
  SELECT ticker, CAST(ts AS DATE) AS d, CAST(sum(volume) AS BIGINT) AS day_volume,
         min(ts) AS date_start, max(ts) AS date_end, max(volume) AS day_max_volume,
         max(high) AS day_high, min(low) AS day_low
  FROM counted GROUP BY 1, 2
)
SELECT c.ticker, c.ts, c.open, c.high, c.low, c.close, c.volume, CAST(d.d AS TIMESTAMP) AS date,
       d.day_volume, d.date_start,
       (SELECT min(x.open) FROM counted x WHERE x.ticker = c.ticker AND x.ts = d.date_start)
         AS day_open,
       d.date_end,
       (SELECT max(x.close) FROM counted x WHERE x.ticker = c.ticker AND x.ts = d.date_end)
         AS day_close,
       d.day_max_volume, d.day_high, d.day_low
FROM counted c JOIN days d ON d.ticker = c.ticker AND d.d = CAST(c.ts AS DATE)""")
