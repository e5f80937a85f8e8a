"""Operators over stored core history: merging deltas, repairing and auditing it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.prices import pct_open_close
from quoteflow.schemas import CORE_COLUMNS, INTERVAL_COLUMNS

KEY = ["ticker", "date"]

# Values that must agree for a stored day to match the same day recomputed from bars.
RECONCILED = ["day_volume", "day_open", "day_close", "max_volume", "high", "low"]


def _columns(history: DataFrame):
    """Core columns present in ``history`` (stored core may carry no company label)."""
    return [c for c in CORE_COLUMNS if c in history.columns]


def append_history(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Plain union: every stored row stays, delta rows are added even when their key exists."""
    cols = _columns(history)
    return history.select(*cols).unionByName(delta.select(*cols))


def upsert_history(history: DataFrame, delta: DataFrame) -> DataFrame:
    """Replace the stored rows of every (ticker, date) in ``delta``; keep all other rows as stored.

    Applying the same delta twice gives the same result.
    """
    cols = _columns(history)
    keys = delta.select(*KEY).distinct()
    kept = history.join(keys, KEY, "left_anti")
    return kept.select(*cols).unionByName(delta.select(*cols))


def dedupe_history(history: DataFrame) -> DataFrame:
    """One row per (ticker, date): the first by the interval columns, then the other columns.

    Undoes retried appends (exact repeats) and tie-multiplied days. Each key holds a handful
    of rows, and the top-1 runs as a group limit before the shuffle.
    """
    rest = [c for c in CORE_COLUMNS if c not in KEY + INTERVAL_COLUMNS]
    order = [F.col(c).asc_nulls_last() for c in INTERVAL_COLUMNS + rest]
    rank = F.row_number().over(Window.partitionBy(*KEY).orderBy(*order))
    return (
        history.withColumn("_rank", rank).where(F.col("_rank") == 1).select(*CORE_COLUMNS)
    )


def history_duplicates(history: DataFrame) -> DataFrame:
    """Keys stored more than once, with the number of rows and of distinct rows (nulls equal)."""
    exact = history.groupBy(*CORE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        exact.groupBy(*KEY)
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
        .where(F.col("n_rows") > 1)
        .select("ticker", "date", F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"))
    )


def price_changes(history: DataFrame) -> DataFrame:
    """Each day's close against that of the ticker's previous day in the history.

    ``close_diff`` is a percentage of the previous close and positive when the price fell. The
    history has one row per ticker and day, so a ticker's window is as long as its calendar.
    """
    before = Window.partitionBy("ticker").orderBy("date")
    return history.select(
        "ticker", "date", "company", "day_close",
        F.lag("date").over(before).alias("previous_date"),
        F.lag("day_close").over(before).alias("previous_close"),
    ).withColumn("close_diff", pct_open_close("previous_close", "day_close"))


def reconcile_history(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Compare stored days with the same days recomputed; ``matches`` is a null-safe equality."""
    s = stored.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in RECONCILED])
    c = computed.select(*KEY, *[F.col(c).alias(f"c_{c}") for c in RECONCILED])
    same = None
    for name in RECONCILED:
        eq = F.col(f"s_{name}").eqNullSafe(F.col(f"c_{name}"))
        same = eq if same is None else same & eq
    return s.join(c, KEY).select(
        "ticker", "date",
        F.col("s_day_volume").alias("stored_day_volume"),
        F.col("c_day_volume").alias("computed_day_volume"),
        F.col("s_day_close").alias("stored_day_close"),
        F.col("c_day_close").alias("computed_day_close"),
        same.alias("matches"),
    )
