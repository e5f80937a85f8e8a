"""Jobs over the landed bars: the daily summary in its three tie modes and its parts."""

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import daily
from quoteflow.operators.bars import counted_bars
from quoteflow.operators.mart import latest_mart
from quoteflow.plans.oracle import with_summary
from quoteflow.sources import read_bars, read_tickers

# Delta day of the daily load: the day before the run date.
RUN_DATE = "2026-03-28"


def daily_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary per ticker-day of the counted bars, earliest time of each extreme."""
    return daily.daily_summary(counted_bars(read_bars(spark, tables_dir)))


def daily_summary_all_ties_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries with one row per combination of same-day tied extreme times."""
    return daily.daily_summary(counted_bars(read_bars(spark, tables_dir)), ties="all")


def daily_summary_legacy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summaries reproducing the historical SQL, peak volumes matched across days."""
    return daily.daily_summary(counted_bars(read_bars(spark, tables_dir)), ties="legacy")


def latest_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each ticker's latest trading day: volume, open, close, percent difference and the
    times of the peak volume, high and low, labelled with the listed company name."""
    summary = daily.daily_summary(counted_bars(daily.last_days(read_bars(spark, tables_dir))))
    return latest_mart(summary, read_tickers(spark, tables_dir))


def bar_day_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every counted bar with its day's totals, first and last prices and extremes."""
    return daily.bar_day_stats(counted_bars(read_bars(spark, tables_dir)))


def _extreme_job(spark, tables_dir, measure):
    stats = daily.bar_day_stats(counted_bars(read_bars(spark, tables_dir)))
    times = daily.extreme_times(stats, measure)
    return times.select("ticker", "date", "ts", times.columns[-1])


def peak_volume_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time of each ticker-day at which the day's peak one-minute volume occurred."""
    return _extreme_job(spark, tables_dir, "volume")


def high_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time of each ticker-day at which the day's high was reached."""
    return _extreme_job(spark, tables_dir, "high")


def low_times_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every time of each ticker-day at which the day's low was reached."""
    return _extreme_job(spark, tables_dir, "low")


def tie_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tied extreme times per ticker-day and the rows each tie mode would produce."""
    return daily.tie_counts(counted_bars(read_bars(spark, tables_dir)))


def open_close_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening and closing price of each ticker-day and the percent difference."""
    return daily.open_close_diff(daily_summary_job(spark, tables_dir))


def daily_delta_job(spark: SparkSession, tables_dir: str, as_of: str = RUN_DATE) -> DataFrame:
    """Summaries of the day before ``as_of`` only, as the daily load computes them."""
    return daily.daily_delta(read_bars(spark, tables_dir), as_of)


def daily_movers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's five strongest falls and rises between open and close."""
    return daily.daily_movers(daily_summary_job(spark, tables_dir), read_tickers(spark, tables_dir))


DAILY_SUMMARY_SQL = with_summary("SELECT * FROM summary")

LATEST_DAY_SQL = with_summary("""
SELECT s.date, s.ticker, t.company, s.day_volume, s.day_open, s.day_close, s.diff_exchange,
       s.max_volume_interval, s.high_interval, s.low_interval
FROM summary s LEFT JOIN tickers t ON t.ticker = s.ticker
WHERE s.date = (SELECT max(x.date) FROM summary x WHERE x.ticker = s.ticker)""")

DAILY_MOVERS_SQL = with_summary(""",
moves AS (
  SELECT *, 'fall' AS side, row_number() OVER (PARTITION BY date ORDER BY diff_exchange DESC, ticker) AS place
  FROM summary WHERE diff_exchange > 0
  UNION ALL
  SELECT *, 'rise', row_number() OVER (PARTITION BY date ORDER BY diff_exchange, ticker)
  FROM summary WHERE diff_exchange < 0
)
SELECT m.date, m.side, m.place, m.ticker, t.company, m.day_open, m.day_close, m.diff_exchange,
       m.day_volume
FROM moves m LEFT JOIN tickers t ON t.ticker = m.ticker WHERE m.place <= 5""")

OPEN_CLOSE_DIFF_SQL = with_summary(
    "SELECT ticker, date, date_start, day_open, date_end, day_close, diff_exchange FROM summary"
)

DAILY_DELTA_SQL = with_summary(
    f"SELECT * FROM summary WHERE date = TIMESTAMP '{RUN_DATE}' - INTERVAL 1 DAY"
)

_TIES_BODY = """,
peak_all AS (SELECT DISTINCT x.ticker, d.date, x.ts FROM counted x JOIN days d
  ON d.ticker = x.ticker AND d.date = CAST(CAST(x.ts AS DATE) AS TIMESTAMP) AND x.volume = d.max_volume),
peak_legacy AS (SELECT DISTINCT x.ticker, CAST(CAST(x.ts AS DATE) AS TIMESTAMP) AS date, x.ts
  FROM counted x WHERE x.volume IN (SELECT d.max_volume FROM days d WHERE d.ticker = x.ticker)),
high_all AS (SELECT DISTINCT x.ticker, d.date, x.ts FROM counted x JOIN days d
  ON d.ticker = x.ticker AND d.date = CAST(CAST(x.ts AS DATE) AS TIMESTAMP) AND x.high = d.high),
low_all AS (SELECT DISTINCT x.ticker, d.date, x.ts FROM counted x JOIN days d
  ON d.ticker = x.ticker AND d.date = CAST(CAST(x.ts AS DATE) AS TIMESTAMP) AND x.low = d.low)
"""


def _ties_sql(peaks: str) -> str:
    return with_summary(_TIES_BODY + f"""
SELECT s.date, s.day_volume, s.date_start, s.day_open, s.date_end, s.day_close, s.diff_exchange,
       s.max_volume, p.ts AS max_volume_interval, s.high, h.ts AS high_interval, s.low,
       l.ts AS low_interval, s.ticker
FROM summary s
JOIN {peaks} p ON p.ticker = s.ticker AND p.date = s.date
JOIN high_all h ON h.ticker = s.ticker AND h.date = s.date
JOIN low_all l ON l.ticker = s.ticker AND l.date = s.date""")


DAILY_SUMMARY_ALL_TIES_SQL = _ties_sql("peak_all")
DAILY_SUMMARY_LEGACY_SQL = _ties_sql("peak_legacy")

PEAK_VOLUME_TIMES_SQL = with_summary(_TIES_BODY + """
SELECT p.ticker, p.date, p.ts, d.max_volume FROM peak_all p JOIN days d USING (ticker, date)""")
HIGH_TIMES_SQL = with_summary(_TIES_BODY + """
SELECT p.ticker, p.date, p.ts, d.high FROM high_all p JOIN days d USING (ticker, date)""")
LOW_TIMES_SQL = with_summary(_TIES_BODY + """
SELECT p.ticker, p.date, p.ts, d.low FROM low_all p JOIN days d USING (ticker, date)""")

TIE_COUNTS_SQL = with_summary(_TIES_BODY + """,
n AS (
  SELECT d.ticker, d.date,
    (SELECT count(*) FROM peak_all x WHERE x.ticker = d.ticker AND x.date = d.date) AS n_peak,
    (SELECT count(*) FROM high_all x WHERE x.ticker = d.ticker AND x.date = d.date) AS n_high,
    (SELECT count(*) FROM low_all x WHERE x.ticker = d.ticker AND x.date = d.date) AS n_low,
    (SELECT count(*) FROM peak_legacy x WHERE x.ticker = d.ticker AND x.date = d.date)
      AS n_legacy_peak
  FROM days d)
SELECT ticker, date, n_peak, n_high, n_low, n_legacy_peak, n_peak * n_high * n_low AS rows_all,
       n_legacy_peak * n_high * n_low AS rows_legacy FROM n""")
