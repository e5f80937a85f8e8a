"""Jobs that resample the counted one-minute bars to coarser resolutions."""

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators.bars import counted_bars
from quoteflow.operators.resample import gapless_minutes, resample
from quoteflow.plans.oracle import with_counted
from quoteflow.sources import read_bars


def _job(spark, tables_dir, resolution):
    return resample(counted_bars(read_bars(spark, tables_dir)), resolution)


def bars_5min_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-minute bars per ticker."""
    return _job(spark, tables_dir, "5min")


def bars_15min_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifteen-minute bars per ticker."""
    return _job(spark, tables_dir, "15min")


def bars_30min_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Thirty-minute bars per ticker."""
    return _job(spark, tables_dir, "30min")


def bars_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly bars per ticker."""
    return _job(spark, tables_dir, "hourly")


def bars_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars per ticker."""
    return _job(spark, tables_dir, "daily")


def bars_weekly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly bars (Monday to Sunday) per ticker."""
    return _job(spark, tables_dir, "weekly")


def bars_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month bars per ticker."""
    return _job(spark, tables_dir, "monthly")


def bars_gapless_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-minute bars with the minutes between trades filled in, for charts and models."""
    return gapless_minutes(counted_bars(read_bars(spark, tables_dir)))


def resample_sql(bucket: str) -> str:
    """Reference statement for one resolution; ``bucket`` is a DuckDB expression over ``ts``."""
    return with_counted(f"""
b AS (SELECT *, {bucket} AS bucket_start FROM counted),
edges AS (SELECT ticker, bucket_start, min(ts) AS t0, max(ts) AS t1 FROM b GROUP BY 1, 2)
SELECT e.ticker, e.bucket_start,
       (SELECT min(open) FROM b x WHERE x.ticker = e.ticker AND x.ts = e.t0) AS open,
       max(b.high) AS high, min(b.low) AS low,
       (SELECT max(close) FROM b x WHERE x.ticker = e.ticker AND x.ts = e.t1) AS close,
       CAST(sum(b.volume) AS BIGINT) AS volume, count(*) AS n_bars
FROM edges e JOIN b ON b.ticker = e.ticker AND b.bucket_start = e.bucket_start
GROUP BY e.ticker, e.bucket_start, e.t0, e.t1""")


BARS_5MIN_SQL = resample_sql("time_bucket(INTERVAL 5 MINUTE, ts)")
BARS_15MIN_SQL = resample_sql("time_bucket(INTERVAL 15 MINUTE, ts)")
BARS_30MIN_SQL = resample_sql("time_bucket(INTERVAL 30 MINUTE, ts)")
BARS_HOURLY_SQL = resample_sql("date_trunc('hour', ts)")
BARS_DAILY_SQL = resample_sql("date_trunc('day', ts)")
BARS_WEEKLY_SQL = resample_sql("date_trunc('week', ts)")
BARS_MONTHLY_SQL = resample_sql("date_trunc('month', ts)")

BARS_GAPLESS_SQL = f"""
WITH traded AS ({resample_sql("date_trunc('minute', ts)")}),
days AS (
  SELECT ticker, CAST(bucket_start AS DATE) AS d, min(bucket_start) AS a, max(bucket_start) AS b
  FROM traded GROUP BY 1, 2
),
minutes AS (SELECT ticker, d, unnest(generate_series(a, b, INTERVAL 1 MINUTE)) AS minute FROM days),
priced AS (
  SELECT m.ticker, m.minute, t.* EXCLUDE (ticker), last_value(t.close IGNORE NULLS) OVER (
    PARTITION BY m.ticker, m.d ORDER BY m.minute ROWS UNBOUNDED PRECEDING) AS carried
  FROM minutes m LEFT JOIN traded t ON t.ticker = m.ticker AND t.bucket_start = m.minute
)
SELECT ticker, minute,
       CASE WHEN n_bars IS NULL THEN carried ELSE open END AS open,
       CASE WHEN n_bars IS NULL THEN carried ELSE high END AS high,
       CASE WHEN n_bars IS NULL THEN carried ELSE low END AS low,
       CASE WHEN n_bars IS NULL THEN carried ELSE close END AS close,
       CASE WHEN n_bars IS NULL THEN 0 ELSE volume END AS volume,
       n_bars IS NOT NULL AS traded
FROM priced"""
