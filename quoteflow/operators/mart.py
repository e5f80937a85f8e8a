"""Publishing operators: the ticker dimension, company labels and the latest-day mart.

Company names are data, not part of the stored summaries: core history is labelled by
joining the current dimension on read, so a rename reaches every past day at once and names
with apostrophes or non-Latin text pass through unchanged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.time import ntz
from quoteflow.schemas import CORE_COLUMNS, MART_COLUMNS

# Order that picks one row per ticker for the mart: newest day first, then the earliest
# extreme times, then the smallest values, nulls last.
MART_TIE_BREAK = [
    "max_volume_interval", "high_interval", "low_interval", "day_volume", "day_open", "day_close",
    "diff_exchange",
]


def ticker_dimension(tickers: DataFrame, updates: DataFrame) -> DataFrame:
    """Current ``ticker, company, updated_at`` from the listing and the later name changes.

    The newest update with a name wins (latest ``updated_at``, then highest ``update_id``);
    without one the listed name stays and ``updated_at`` is null. Tickers known only from
    updates are included.
    """
    newest = Window.partitionBy("ticker").orderBy(F.desc("updated_at"), F.desc("update_id"))
    renamed = (
        updates.where(F.col("company").isNotNull())
        .withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .select("ticker", F.col("company").alias("_renamed"), "updated_at")
    )
    known = updates.select("ticker").union(tickers.select("ticker")).distinct()
    return (
        known.join(tickers, "ticker", "left")
        .join(renamed, "ticker", "left")
        .select(
            "ticker",
            F.coalesce(F.col("_renamed"), F.col("company")).alias("company"),
            "updated_at",
        )
    )


def with_company(core: DataFrame, names: DataFrame) -> DataFrame:
    """Replace the stored ``company`` with the ticker's name in ``names`` (null when absent).

    ``names`` has one row per ticker, so the join never multiplies rows; Spark broadcasts it
    when its measured size is below the broadcast threshold and shuffles otherwise.
    """
    labels = names.select("ticker", "company")
    body = core.drop("company") if "company" in core.columns else core
    return body.join(labels, "ticker", "left").select(*CORE_COLUMNS)


def latest_rows(core: DataFrame, as_of=None) -> DataFrame:
    """Each ticker's row with the latest ``date`` (on or before ``as_of`` when given).

    Top-1 per ticker by ``row_number``; Spark runs it as a group limit on both sides of the
    shuffle, so at most one row per ticker and task crosses the network.
    """
    if as_of is not None:
        core = core.where(F.col("date") <= ntz(as_of))
    order = [F.col("date").desc()] + [F.col(c).asc_nulls_last() for c in MART_TIE_BREAK]
    rank = F.row_number().over(Window.partitionBy("ticker").orderBy(*order))
    return core.withColumn("_rank", rank).where(F.col("_rank") == 1).drop("_rank")


def latest_mart(core: DataFrame, names: DataFrame = None, as_of=None) -> DataFrame:
    """The mart: each ticker's latest day, labelled from ``names`` when given."""
    latest = latest_rows(core, as_of)
    if names is not None:
        latest = with_company(latest.select(*[c for c in CORE_COLUMNS if c in latest.columns]), names)
    return latest.select(*MART_COLUMNS)


def refreshed_mart(published: DataFrame, changed: DataFrame, names: DataFrame, replaced: bool = True) -> DataFrame:
    """The mart after the days in ``changed`` were written to core, without reading core.

    A published row gives way to a later day of its ticker and, if ``changed`` ``replaced`` the
    stored rows of its days, to a changed row of the same day. Where core only gained rows, the
    published row competes with those of its day. Either way the result is what ``latest_mart``
    gives for the new core. Every row is labelled anew from ``names``.
    """
    values = [c for c in MART_COLUMNS if c != "company"]
    standing = published.select(*values)
    if replaced:
        standing = standing.join(changed.select("ticker", "date").distinct(), ["ticker", "date"], "left_anti")
    latest = latest_rows(standing.unionByName(latest_rows(changed).select(*values)))
    return latest.join(names.select("ticker", "company"), "ticker", "left").select(*MART_COLUMNS)


def with_ticker_key(df: DataFrame) -> DataFrame:
    """Add ``ticker_key``: the MD5 digest of the ticker's UTF-8 bytes in lower-case hex.

    It depends on the ticker alone, so it is identical across runs and partitionings.
    """
    return df.withColumn("ticker_key", F.md5(F.col("ticker")))


def unnamed_tickers(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Tickers trading in ``bars`` that have no company name, with their row count and span."""
    named = tickers.where(F.col("company").isNotNull()).select("ticker")
    return (
        bars.groupBy("ticker")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .join(named, "ticker", "left_anti")
    )
