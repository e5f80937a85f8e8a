"""Building blocks of the reference SQL that states, independently of the Spark code, what
several jobs return. The SQL runs in DuckDB over the landed tables registered as views under
their own names; tests compare each job with its statement.
"""

# The bars that count: per ticker and minute the rows of the newest fetch (a null fetch time
# is the oldest), exact copies once.
COUNTED_BARS_SQL = """
counted AS (
  SELECT DISTINCT b.ticker, b.ts, b.open, b.high, b.low, b.close, b.volume
  FROM bars b
  JOIN (SELECT ticker, ts, max(fetched_at) AS newest FROM bars GROUP BY ticker, ts) n
    ON b.ticker = n.ticker AND b.ts = n.ts AND b.fetched_at IS NOT DISTINCT FROM n.newest
)"""

# One summary per ticker-day of ``counted``, earliest time of each extreme.
SUMMARY_SQL = """
days AS (
  SELECT ticker, CAST(CAST(ts AS DATE) AS TIMESTAMP) AS date,
         CAST(sum(volume) AS BIGINT) AS day_volume, min(ts) AS date_start, max(ts) AS date_end,
         max(volume) AS max_volume, max(high) AS high, min(low) AS low
  FROM counted GROUP BY 1, 2
),
summary AS (
  SELECT d.date, d.day_volume, d.date_start, o.day_open, d.date_end, c.day_close,
         CASE WHEN o.day_open <> 0 THEN (o.day_open - c.day_close) * 100 / o.day_open END
           AS diff_exchange,
         d.max_volume,
         (SELECT min(x.ts) FROM counted x WHERE x.ticker = d.ticker
            AND CAST(x.ts AS DATE) = CAST(d.date AS DATE) AND x.volume = d.max_volume)
           AS max_volume_interval,
         d.high,
         (SELECT min(x.ts) FROM counted x WHERE x.ticker = d.ticker
            AND CAST(x.ts AS DATE) = CAST(d.date AS DATE) AND x.high = d.high) AS high_interval,
         d.low,
         (SELECT min(x.ts) FROM counted x WHERE x.ticker = d.ticker
            AND CAST(x.ts AS DATE) = CAST(d.date AS DATE) AND x.low = d.low) AS low_interval,
         d.ticker
  FROM days d
  LEFT JOIN (SELECT x.ticker, x.ts, min(x.open) AS day_open FROM counted x GROUP BY 1, 2) o
    ON o.ticker = d.ticker AND o.ts = d.date_start
  LEFT JOIN (SELECT x.ticker, x.ts, max(x.close) AS day_close FROM counted x GROUP BY 1, 2) c
    ON c.ticker = d.ticker AND c.ts = d.date_end
)"""


def with_counted(body: str) -> str:
    return f"WITH {COUNTED_BARS_SQL},\n{body}"


def with_summary(body: str) -> str:
    return f"WITH {COUNTED_BARS_SQL},\n{SUMMARY_SQL}\n{body}"


def with_summary_of(counted_body: str, body: str) -> str:
    """The summary over another definition of ``counted`` (a list of CTEs ending in it)."""
    return f"WITH {counted_body},\n{SUMMARY_SQL}\n{body}"
