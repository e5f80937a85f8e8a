"""Jobs that publish from stored core history: the mart, its point-in-time and keyed forms,
the ticker dimension and company labels."""

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import mart as ops
from quoteflow.plans.warehouse import Warehouse
from quoteflow.plans.workspace import fresh_root
from quoteflow.sources import read_day_summaries, read_ticker_updates, read_tickers

MART_AS_OF = "2026-02-13 00:00:00"


def latest_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish each ticker's latest stored day, with its listed company name, and read it back."""
    warehouse = Warehouse(spark, fresh_root(spark, "latest-mart"))
    warehouse.mart.replace(
        ops.latest_mart(read_day_summaries(spark, tables_dir), read_tickers(spark, tables_dir))
    )
    return warehouse.mart.read()


def mart_as_of_job(spark: SparkSession, tables_dir: str, as_of: str = MART_AS_OF) -> DataFrame:
    """The mart as it looked at ``as_of``: each ticker's latest stored day on or before it."""
    return ops.latest_mart(
        read_day_summaries(spark, tables_dir), read_tickers(spark, tables_dir), as_of=as_of
    )


def mart_surrogate_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart with a stable surrogate key per ticker."""
    return ops.with_ticker_key(latest_mart_job(spark, tables_dir))


def ticker_dimension_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ticker-to-company dimension from the listing and the later name changes."""
    return ops.ticker_dimension(read_tickers(spark, tables_dir), read_ticker_updates(spark, tables_dir))


def summary_with_company_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history labelled with the listed company name instead of the stored label."""
    return ops.with_company(read_day_summaries(spark, tables_dir), read_tickers(spark, tables_dir))


def mart_sql(core: str, where: str = "") -> str:
    """The mart of ``core``: the name of a table, or a statement in brackets."""
    return f"""
SELECT date, ticker, company, day_volume, day_open, day_close, diff_exchange,
       max_volume_interval, high_interval, low_interval FROM (
  SELECT h.* EXCLUDE (company), t.company, row_number() OVER (PARTITION BY h.ticker ORDER BY
    h.date DESC, h.max_volume_interval NULLS LAST, h.high_interval NULLS LAST,
    h.low_interval NULLS LAST, h.day_volume NULLS LAST, h.day_open NULLS LAST,
    h.day_close NULLS LAST, h.diff_exchange NULLS LAST) AS rn
  FROM {core} h LEFT JOIN tickers t ON t.ticker = h.ticker {where})
WHERE rn = 1"""


LATEST_MART_SQL = mart_sql("day_summaries")
MART_AS_OF_SQL = mart_sql("day_summaries", f"WHERE h.date <= TIMESTAMP '{MART_AS_OF}'")
MART_SURROGATE_KEY_SQL = f"SELECT *, md5(ticker) AS ticker_key FROM ({LATEST_MART_SQL})"

CURRENT_NAMES_SQL = """
WITH renames AS (
  SELECT ticker, company, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY updated_at DESC, update_id DESC) rn
    FROM ticker_updates WHERE company IS NOT NULL) WHERE rn = 1
), known AS (SELECT ticker FROM tickers UNION SELECT ticker FROM ticker_updates)
SELECT k.ticker, CASE WHEN r.ticker IS NOT NULL THEN r.company ELSE t.company END AS company,
       r.updated_at
FROM known k LEFT JOIN renames r ON r.ticker = k.ticker LEFT JOIN tickers t ON t.ticker = k.ticker"""

TICKER_DIMENSION_SQL = CURRENT_NAMES_SQL

SUMMARY_WITH_COMPANY_SQL = """
SELECT h.* EXCLUDE (company), t.company
FROM day_summaries h LEFT JOIN tickers t ON t.ticker = h.ticker"""
