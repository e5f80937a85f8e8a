"""Load jobs over the landed tables, each run into a fresh warehouse root.

Each job takes ``(spark, tables_dir)`` and an optional ``root``; without one the warehouse
is a new folder under the session's checkpoint directory. It returns the layer the load is
about, read back from storage.
"""

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators.daily import daily_delta
from quoteflow.operators.mart import latest_mart, ticker_dimension
from quoteflow.plans import loads
from quoteflow.plans.oracle import with_summary, with_summary_of
from quoteflow.plans.payloads import _ENTRIES_SQL, _GOOD_SQL, _LATEST_BODY_SQL, PAYLOAD_PARSE_SQL
from quoteflow.plans.marts import CURRENT_NAMES_SQL, mart_sql
from quoteflow.plans.summaries import DAILY_SUMMARY_ALL_TIES_SQL, DAILY_SUMMARY_LEGACY_SQL
from quoteflow.plans.warehouse import Warehouse
from quoteflow.plans.workspace import fresh_root, stored_once
from quoteflow.schemas import BARS, CORE_COLUMNS
from quoteflow.sources import (
    read_bars, read_day_summaries, read_payloads, read_ticker_updates, read_tickers,
)

RUN_DATE = "2026-03-28"
BACKFILL_FROM = "2026-03-02"


def _warehouse(spark, root, purpose):
    return Warehouse(spark, root or fresh_root(spark, purpose))


def _full(spark, tables_dir, root, ties):
    wh = _warehouse(spark, root, f"full-load-{ties}")
    return loads.full_load(read_bars(spark, tables_dir), read_tickers(spark, tables_dir), wh,
                           ties=ties, overwrite=True)


def full_load_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Full load of the bar snapshot; returns the rebuilt core."""
    return _full(spark, tables_dir, root, "earliest")


def full_load_all_ties_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Full load keeping every same-day tie of the extremes as separate core rows."""
    return _full(spark, tables_dir, root, "all")


def full_load_legacy_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Full load reproducing the historical rows, peak volumes matched across days."""
    return _full(spark, tables_dir, root, "legacy")


def _incremental(spark, tables_dir, root, mode, since):
    wh = _warehouse(spark, root, f"incremental-{mode}")
    wh.core.replace(read_day_summaries(spark, tables_dir))
    return loads.incremental_load(read_bars(spark, tables_dir), read_tickers(spark, tables_dir), wh,
                                  as_of=RUN_DATE, since=since, mode=mode)


def incremental_load_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Daily load upserting yesterday into the stored history."""
    return _incremental(spark, tables_dir, root, "upsert", None)


def incremental_load_append_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Daily load appending yesterday to the stored history, as the historical job did."""
    return _incremental(spark, tables_dir, root, "append", None)


def incremental_backfill_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Backfill upserting every day from the start date through yesterday."""
    return _incremental(spark, tables_dir, root, "upsert", BACKFILL_FROM)


def mart_refresh_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """The published mart brought up to date from yesterday's summaries, without the rest of core."""
    wh = _warehouse(spark, root, "mart-refresh")
    names = read_tickers(spark, tables_dir)
    wh.names.replace(names)
    wh.mart.replace(latest_mart(read_day_summaries(spark, tables_dir), names))
    yesterday = stored_once(daily_delta(read_bars(spark, tables_dir), RUN_DATE), "yesterday")
    return loads.refresh_mart(wh, yesterday)


def layer_history_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """What a backfill, a daily append and a full load, run one after the other, did to each layer."""
    wh = Warehouse(spark, root or fresh_root(spark, "layer-history"), record_loads=True)
    wh.core.replace(read_day_summaries(spark, tables_dir))
    bars, names = read_bars(spark, tables_dir), read_tickers(spark, tables_dir)
    loads.incremental_load(bars, names, wh, as_of=RUN_DATE, since=BACKFILL_FROM)
    loads.incremental_load(bars, names, wh, as_of=RUN_DATE, mode="append")
    loads.full_load(bars, names, wh, overwrite=True)
    return wh.load_history.read()


def payload_full_load_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Full load from the landed responses; returns the rebuilt core."""
    wh = _warehouse(spark, root, "payload-full-load")
    return loads.payload_full_load(read_payloads(spark, tables_dir), read_tickers(spark, tables_dir),
                                   wh, overwrite=True)


def archive_load_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Landed responses merged into the stored minute bars; returns core with their days renewed."""
    wh = _warehouse(spark, root, "archive-load")
    wh.raw.replace(read_bars(spark, tables_dir), gather=False)
    wh.core.replace(read_day_summaries(spark, tables_dir))
    return loads.archive_load(read_payloads(spark, tables_dir), read_tickers(spark, tables_dir), wh)


def nightly_load_replay_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Core history as the scheduled nightly loads would have built it from what had landed."""
    wh = _warehouse(spark, root, "nightly-replay")
    return loads.replay_nightly_loads(read_payloads(spark, tables_dir), read_tickers(spark, tables_dir), wh)


def payload_load_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Strict raw load: the raw layer when every payload is valid; otherwise it fails, unwritten."""
    wh = _warehouse(spark, root, "payload-load")
    return loads.load_payloads(read_payloads(spark, tables_dir), wh, on_error="fail")


def payload_load_quarantine_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Tolerant raw load: bars of the valid payloads, rejects set aside in quarantine."""
    wh = _warehouse(spark, root, "payload-quarantine")
    return loads.load_payloads(read_payloads(spark, tables_dir), wh, on_error="quarantine")


def raw_snapshot_write_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Replace the raw layer with the bars, split by day, and read it back."""
    wh = _warehouse(spark, root, "raw-snapshot")
    wh.raw.replace(read_bars(spark, tables_dir), gather=False)
    return wh.raw.read().select(*BARS.fieldNames())


def company_relabel_job(spark: SparkSession, tables_dir: str, root: str = None) -> DataFrame:
    """Apply the later name changes to all stored history and republish the mart."""
    wh = _warehouse(spark, root, "relabel")
    wh.core.replace(read_day_summaries(spark, tables_dir))
    wh.names.replace(read_tickers(spark, tables_dir))
    names = ticker_dimension(read_tickers(spark, tables_dir), read_ticker_updates(spark, tables_dir))
    return loads.relabel(names.select("ticker", "company"), wh)


_SUMMARY_COLS = ", ".join(f"s.{c}" for c in CORE_COLUMNS if c != "company")
_LABELLED = f"SELECT {_SUMMARY_COLS}, t.company FROM summary s LEFT JOIN tickers t ON t.ticker = s.ticker"

FULL_LOAD_SQL = with_summary(_LABELLED)


def _labelled(sql: str) -> str:
    return f"SELECT x.*, t.company FROM ({sql}) x LEFT JOIN tickers t ON t.ticker = x.ticker"


FULL_LOAD_ALL_TIES_SQL = _labelled(DAILY_SUMMARY_ALL_TIES_SQL)
FULL_LOAD_LEGACY_SQL = _labelled(DAILY_SUMMARY_LEGACY_SQL)


def _incremental_sql(start: str, keep_keys: bool) -> str:
    stored = "SELECT h.* EXCLUDE (company) FROM day_summaries h"
    if not keep_keys:
        stored += " WHERE NOT EXISTS (SELECT 1 FROM delta d WHERE d.ticker = h.ticker AND d.date = h.date)"
    return with_summary(f""",
delta AS (SELECT * FROM summary WHERE date >= {start} AND date < TIMESTAMP '{RUN_DATE}'),
merged AS ({stored} UNION ALL SELECT * FROM delta)
SELECT m.*, t.company FROM merged m LEFT JOIN tickers t ON t.ticker = m.ticker""")


_YESTERDAY = f"TIMESTAMP '{RUN_DATE}' - INTERVAL 1 DAY"
INCREMENTAL_LOAD_SQL = _incremental_sql(_YESTERDAY, keep_keys=False)
INCREMENTAL_LOAD_APPEND_SQL = _incremental_sql(_YESTERDAY, keep_keys=True)
INCREMENTAL_BACKFILL_SQL = _incremental_sql(f"TIMESTAMP '{BACKFILL_FROM}'", keep_keys=False)

# The refreshed mart equals the one rebuilt from all of the new core.
MART_REFRESH_SQL = mart_sql(f"({INCREMENTAL_LOAD_SQL})")

LAYER_HISTORY_SQL = with_summary(f""",
backfill AS (SELECT ticker, date FROM summary
             WHERE date >= TIMESTAMP '{BACKFILL_FROM}' AND date < TIMESTAMP '{RUN_DATE}'),
yesterday AS (SELECT ticker, date FROM summary WHERE date >= {_YESTERDAY} AND date < TIMESTAMP '{RUN_DATE}'),
replaced AS (SELECT ticker, date FROM day_summaries WHERE (ticker, date) IN (SELECT (ticker, date) FROM backfill)),
core_1 AS (SELECT ticker, date FROM day_summaries WHERE (ticker, date) NOT IN (SELECT (ticker, date) FROM backfill)
           UNION ALL SELECT * FROM backfill),
core_2 AS (SELECT * FROM core_1 UNION ALL SELECT * FROM yesterday),
mart_1 AS (SELECT ticker, max(date) AS date FROM core_1 GROUP BY ticker),
mart_2 AS (SELECT ticker, max(date) AS date FROM core_2 GROUP BY ticker),
mart_3 AS (SELECT ticker, max(date) AS date FROM summary GROUP BY ticker),
landed AS (SELECT date_trunc('day', ts) AS date FROM bars),
rows AS (
  SELECT v AS version, 'raw' AS layer, date, 'replace' AS kind, CAST(v > 1 AS INT) AS gone, 1 AS come
  FROM landed, range(1, 4) r(v)
  UNION ALL SELECT 1, 'core', date, 'upsert', 1, 0 FROM replaced
  UNION ALL SELECT 1, 'core', date, 'upsert', 0, 1 FROM backfill
  UNION ALL SELECT 1, 'mart', date, 'replace', 0, 1 FROM mart_1
  UNION ALL SELECT 2, 'core', date, 'append', 0, 1 FROM yesterday
  UNION ALL SELECT 2, 'mart', date, 'replace', 1, 0 FROM mart_1
  UNION ALL SELECT 2, 'mart', date, 'replace', 0, 1 FROM mart_2
  UNION ALL SELECT 3, 'core', date, 'replace', 1, 0 FROM core_2
  UNION ALL SELECT 3, 'core', date, 'replace', 0, 1 FROM summary
  UNION ALL SELECT 3, 'mart', date, 'replace', 1, 0 FROM mart_2
  UNION ALL SELECT 3, 'mart', date, 'replace', 0, 1 FROM mart_3
)
SELECT version, layer, CAST(date AS TIMESTAMP) AS date, kind, CAST(sum(gone) AS BIGINT) AS rows_removed,
       CAST(sum(come) AS BIGINT) AS rows_added
FROM rows GROUP BY version, layer, date, kind""")

PAYLOAD_LOAD_QUARANTINE_SQL = PAYLOAD_PARSE_SQL

PAYLOAD_FULL_LOAD_SQL = with_summary_of(
    f"""{_ENTRIES_SQL},{_GOOD_SQL},
latest AS ({_LATEST_BODY_SQL}),
counted AS (SELECT ticker, ts, open, high, low, close, volume FROM latest)""",
    _LABELLED,
)

ARCHIVE_LOAD_SQL = with_summary_of(
    f"""{_ENTRIES_SQL},{_GOOD_SQL},
landed AS ({_LATEST_BODY_SQL}),
archive AS (
  SELECT ticker, ts, open, high, low, close, volume, fetched_at FROM bars
  UNION ALL SELECT ticker, ts, open, high, low, close, volume, fetched_at FROM landed
),
counted AS (
  SELECT DISTINCT ticker, ts, open, high, low, close, volume
  FROM (SELECT *, rank() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC NULLS LAST) AS age FROM archive)
  WHERE age = 1
)""",
    """,
touched AS (SELECT DISTINCT ticker, date_trunc('day', ts) AS date FROM landed),
core AS (
  SELECT * FROM summary WHERE (ticker, date) IN (SELECT (ticker, date) FROM touched)
  UNION ALL
  SELECT * EXCLUDE (company) FROM day_summaries WHERE (ticker, date) NOT IN (SELECT (ticker, date) FROM touched)
)
SELECT c.*, t.company FROM core c LEFT JOIN tickers t ON t.ticker = c.ticker""",
)

NIGHTLY_LOAD_REPLAY_SQL = with_summary_of(
    f"""{_ENTRIES_SQL},{_GOOD_SQL},
landings AS (SELECT fetch_id, min(landed_at) AS landed_at FROM payloads GROUP BY fetch_id),
counted AS (
  SELECT g.ticker, g.ts, g.open, g.high, g.low, g.close, g.volume
  FROM good g JOIN landings l ON l.fetch_id = g.fetch_id
  WHERE l.landed_at < date_trunc('day', g.ts) + INTERVAL 25 HOUR
  QUALIFY row_number() OVER (PARTITION BY g.ticker, g.ts ORDER BY g.fetched_at DESC, g.fetch_id DESC) = 1
)""",
    _LABELLED,
)

RAW_SNAPSHOT_WRITE_SQL = "SELECT * FROM bars"

COMPANY_RELABEL_SQL = f"""
WITH names AS ({CURRENT_NAMES_SQL})
SELECT h.* EXCLUDE (company), n.company FROM day_summaries h LEFT JOIN names n ON n.ticker = h.ticker"""

