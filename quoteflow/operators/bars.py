"""Operators over landed one-minute bars.

The central rule is which landed rows *count*. Each fetch re-delivers a ticker's series, so
one minute usually arrives many times. Per ticker and minute only the rows of the newest
fetch count (a null ``fetched_at`` is older than any time), and rows equal in ticker, time,
prices and volume count once. Different bars of the newest fetch all count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.time import day_of, midnight
from quoteflow.schemas import BAR_COLUMNS, BAR_VALUES

DAY_KEY = ["ticker", "date"]
MINUTE_KEY = ["ticker", "date", "ts"]


def with_date(df: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``date``: midnight of the calendar day of ``ts``, zone-less."""
    return df.withColumn("date", midnight(day_of(F.col(ts))))


def counted_bars(bars: DataFrame) -> DataFrame:
    """The bars that count, one row per distinct bar, with its ``date``.

    Plan: the only shuffle moves the landed rows by ticker and day, as they are: few of them are
    copies, and neighbouring rows compress well together. All that follows reuses this partitioning:
    the newest fetch time of each distinct bar, the newest fetch of each minute, and every per-day or
    per-minute operator downstream. A ticker's rows are spread over its days, so even a ticker that
    fills a large share of the landed rows gives bounded partitions.
    """
    versions = (
        with_date(bars.select(*BAR_COLUMNS, "fetched_at"))
        .repartition(*DAY_KEY)
        .groupBy(*DAY_KEY, "ts", *BAR_VALUES)
        .agg(F.max("fetched_at").alias("_fetched"))
    )
    newest = F.max("_fetched").over(Window.partitionBy(*MINUTE_KEY))
    return (
        versions.withColumn("_newest", newest)
        .where(F.col("_fetched").eqNullSafe(F.col("_newest")))
        .select(*BAR_COLUMNS, "date")
    )


def bar_dedupe(bars: DataFrame) -> DataFrame:
    """Counted bars with the raw-bar columns only."""
    return counted_bars(bars).select(*BAR_COLUMNS)


def exact_duplicate_bars(bars: DataFrame) -> DataFrame:
    """Landed rows repeated identically in every column (nulls equal), with their copy count."""
    cols = BAR_COLUMNS + ["fetched_at"]
    return (
        bars.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def conflicting_bars(counted: DataFrame) -> DataFrame:
    """Minutes whose newest fetch holds several different bars; all of them count."""
    return (
        counted.groupBy(*MINUTE_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("volume").alias("total_volume"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(F.col("versions") > 1)
        .select("ticker", "ts", "versions", "total_volume", "min_close", "max_close")
    )


def bar_faults(counted: DataFrame) -> DataFrame:
    """Counted bars whose values cannot be right, with the first ``fault`` that applies.

    ``missing_value``: a price or the volume is null. ``impossible_value``: a price is not a positive
    finite number, or the volume is negative. ``impossible_range``: the low is above the high, or the
    open or close lies outside them.
    """
    prices = [F.col(c) for c in BAR_VALUES if c != "volume"]
    missing = F.greatest(*[F.col(c).isNull() for c in BAR_VALUES])
    impossible = F.greatest(F.col("volume") < 0, *[(p <= 0) | (p >= float("inf")) for p in prices])
    outside = (F.least("open", "close") < F.col("low")) | (F.greatest("open", "close") > F.col("high"))
    fault = (
        F.when(missing, "missing_value").when(impossible, "impossible_value")
        .when((F.col("low") > F.col("high")) | outside, "impossible_range")
    )
    return counted.select(*BAR_COLUMNS, fault.alias("fault")).where(F.col("fault").isNotNull())


def late_bars(bars: DataFrame, lag_days: int = 2) -> DataFrame:
    """Ticker-days that received rows fetched ``lag_days`` or more after the day's midnight.

    A daily load that only looks at yesterday never sees such rows.
    """
    dated = with_date(bars.select("ticker", "ts", "fetched_at"))
    late = F.col("fetched_at") >= F.col("date") + F.make_dt_interval(days=F.lit(lag_days))
    return (
        dated.where(late)
        .groupBy(*DAY_KEY)
        .agg(F.count(F.lit(1)).alias("late_rows"), F.max("fetched_at").alias("last_fetched_at"))
        .select("ticker", "date", "late_rows", "last_fetched_at")
    )


def ticker_day_gaps(bars: DataFrame) -> DataFrame:
    """Trading days strictly inside a ticker's first and last day on which it has no bar.

    A trading day is a day on which any ticker has a bar; copies and revisions of bars do not
    matter here, so the landed rows serve as they are. Each ticker's calendar is
    generated from its own range with ``sequence``, so only equi-joins are needed; the set of
    trading days is bounded by the calendar, not by the data volume.
    """
    ticker_days = with_date(bars.select("ticker", "ts")).select(*DAY_KEY).distinct()
    trading_days = ticker_days.select("date").distinct()
    inside = (
        ticker_days.groupBy("ticker")
        .agg(F.min("date").alias("first"), F.max("date").alias("last"))
        .where(F.datediff(F.col("last"), F.col("first")) > 1)
        .select(
            "ticker",
            F.explode(
                F.sequence(F.date_add(F.to_date("first"), 1), F.date_sub(F.to_date("last"), 1))
            ).alias("day"),
        )
        .select("ticker", midnight(F.col("day")).alias("date"))
    )
    return (
        inside.join(trading_days, "date", "left_semi")
        .join(ticker_days, DAY_KEY, "left_anti")
        .select("ticker", "date")
    )


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Minutes delivered by more than one fetch, and whether the last fetch changed them.

    ``revised`` compares the set of distinct bars of the first and of the last fetch of the
    minute. Each set is small (one fetch holds one or two bars per minute), so it is formed
    with ``collect_set`` per fetch and minute and compared null-safely.
    """
    per_fetch = (
        bars.where(F.col("fetched_at").isNotNull())
        .groupBy("ticker", "ts", "fetched_at")
        .agg(F.array_sort(F.collect_set(F.struct(*BAR_VALUES))).alias("_bars"))
    )
    return (
        per_fetch.groupBy("ticker", "ts")
        .agg(
            F.count(F.lit(1)).alias("n_fetches"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.min_by("_bars", "fetched_at").alias("_first"),
            F.max_by("_bars", "fetched_at").alias("_last"),
        )
        .where(F.col("n_fetches") > 1)
        .select(
            "ticker", "ts", "n_fetches", "first_fetched_at", "last_fetched_at",
            (~F.col("_first").eqNullSafe(F.col("_last"))).alias("revised"),
        )
    )
