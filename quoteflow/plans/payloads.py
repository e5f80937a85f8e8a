"""Jobs over landed quote-service payloads: flatten, reject, merge snapshots, audit keys."""

from pyspark.sql import DataFrame, SparkSession

from quoteflow.operators import payloads as ops
from quoteflow.plans.workspace import stored_once
from quoteflow.sources import read_payloads, read_tickers


def payload_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed one-minute bars, one row per series entry of each valid payload."""
    bars, _ = ops.parse_payloads(read_payloads(spark, tables_dir))
    return bars


def payload_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid payload, once per fetch, with the reason it was rejected."""
    _, rejects = ops.parse_payloads(read_payloads(spark, tables_dir))
    return rejects


def payload_latest_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current bar per ticker and minute, newer fetches revising older ones."""
    bars, _ = ops.parse_payloads(read_payloads(spark, tables_dir))
    return ops.latest_payload_bars(bars)


def payload_duplicate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry keys written more than once in one response."""
    return ops.duplicate_keys(read_payloads(spark, tables_dir))


def feed_health_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the quote service delivers each ticker, to find those that go stale."""
    fetches = ops.fetch_outcomes(ops.judge_payloads(read_payloads(spark, tables_dir)))
    return ops.feed_health(stored_once(fetches, "fetch-outcomes"), read_tickers(spark, tables_dir))


_SERIES = "'$.\"Time Series (1min)\"'"

# Payload rows with their outer structure checked and, where sound, the series object.
_ENTRIES_SQL = f"""
p AS (SELECT DISTINCT fetch_id, ticker, fetched_at, payload FROM payloads),
outer_checked AS (
  SELECT fetch_id, ticker, fetched_at,
    CASE WHEN payload IS NULL OR NOT json_valid(payload) THEN 'not_json'
         WHEN json_type(payload) <> 'OBJECT'
           OR coalesce(json_type(json_extract(payload, {_SERIES})), '') <> 'OBJECT' THEN 'no_series'
    END AS outer_reason,
    CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
      THEN json_extract(payload, {_SERIES}) END AS series
  FROM p
),
entries AS (
  SELECT o.fetch_id, o.ticker, o.fetched_at, j.key, j.value, j.id AS pos
  FROM outer_checked o, json_each(o.series) j
  WHERE o.outer_reason IS NULL
),
last_entries AS (
  SELECT * FROM entries
  QUALIFY row_number() OVER (PARTITION BY fetch_id, key ORDER BY pos DESC) = 1
),
typed AS (
  SELECT fetch_id, ticker, fetched_at, key,
    CASE WHEN regexp_full_match(key, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN try_cast(key AS TIMESTAMP) END AS ts,
    {", ".join(
        f"CASE WHEN regexp_full_match(json_extract_string(value, '$.\"{f}\"'), "
        f"'-?[0-9]+(\\.[0-9]+)?([eE][-+]?[0-9]+)?') AND isfinite(try_cast(json_extract_string("
        f"value, '$.\"{f}\"') AS DOUBLE)) THEN try_cast(json_extract_string(value, '$.\"{f}\"') "
        f"AS DOUBLE) END AS {c}"
        for c, f in ops.PRICE_FIELDS)},
    CASE WHEN regexp_full_match(json_extract_string(value, '$."5. volume"'), '-?[0-9]+')
      THEN try_cast(json_extract_string(value, '$."5. volume"') AS BIGINT) END AS volume
  FROM last_entries
),
fetch_status AS (
  SELECT o.fetch_id, o.ticker, o.fetched_at,
    coalesce(o.outer_reason,
      CASE WHEN (SELECT count(*) FROM entries e WHERE e.fetch_id = o.fetch_id) = 0
             THEN 'empty_series'
           WHEN EXISTS (SELECT 1 FROM typed t WHERE t.fetch_id = o.fetch_id AND (t.ts IS NULL
             OR t.open IS NULL OR t.high IS NULL OR t.low IS NULL OR t.close IS NULL
             OR t.volume IS NULL)) THEN 'invalid_bar' END) AS reason
  FROM outer_checked o
)"""

PAYLOAD_PARSE_SQL = f"""WITH {_ENTRIES_SQL}
SELECT t.fetch_id, t.ticker, t.ts, t.open, t.high, t.low, t.close, t.volume, t.fetched_at
FROM typed t JOIN fetch_status s ON s.fetch_id = t.fetch_id WHERE s.reason IS NULL"""

PAYLOAD_REJECTS_SQL = f"""WITH {_ENTRIES_SQL}
SELECT fetch_id, ticker, fetched_at, reason FROM fetch_status WHERE reason IS NOT NULL"""

_GOOD_SQL = """
good AS (
  SELECT t.* FROM typed t JOIN fetch_status s ON s.fetch_id = t.fetch_id WHERE s.reason IS NULL)"""

_LATEST_BODY_SQL = """
SELECT fetch_id, ticker, ts, open, high, low, close, volume, fetched_at FROM good
QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

PAYLOAD_LATEST_BARS_SQL = f"WITH {_ENTRIES_SQL},{_GOOD_SQL}{_LATEST_BODY_SQL}"

PAYLOAD_DUPLICATE_KEYS_SQL = f"""WITH {_ENTRIES_SQL}
SELECT fetch_id, any_value(ticker) AS ticker, key AS key_text, count(*) AS occurrences
FROM entries GROUP BY fetch_id, key HAVING count(*) > 1"""

FEED_HEALTH_SQL = f"""WITH {_ENTRIES_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY fetched_at, fetch_id) AS n FROM fetch_status
),
last_valid AS (SELECT ticker, max(n) AS n FROM ranked WHERE reason IS NULL GROUP BY ticker),
names AS (SELECT ticker FROM tickers UNION SELECT ticker FROM payloads)
SELECT a.ticker, count(r.n) AS fetches, count(r.reason) AS rejected,
       max(r.fetched_at) FILTER (r.reason IS NULL) AS last_valid_at,
       (SELECT max(t.ts) FROM typed t JOIN fetch_status s ON s.fetch_id = t.fetch_id
        WHERE s.reason IS NULL AND t.ticker = a.ticker) AS last_bar_ts,
       count(r.reason) FILTER (r.n > coalesce(v.n, 0)) AS failing,
       arg_max(r.reason, r.n) FILTER (r.reason IS NOT NULL) AS last_reason
FROM names a LEFT JOIN ranked r ON r.ticker = a.ticker LEFT JOIN last_valid v ON v.ticker = a.ticker
GROUP BY a.ticker"""
