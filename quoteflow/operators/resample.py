"""Resample counted one-minute bars to the quote service's other resolutions.

A bucket's open is the lowest open among the bars at its first time, its close the highest
close at its last time; high, low and volume are the extremes and the sum. Buckets within a
day group on the ticker-day partitioning of the counted bars and need no shuffle. Weeks and
months are built from daily bars, so only one row per ticker and day is shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.time import RESOLUTIONS, bucket_start
from quoteflow.operators.bars import DAY_KEY

_OHLC = ["open", "high", "low", "close", "volume", "n_bars"]


def _roll(df: DataFrame, keys, first, last, open_col, close_col, count) -> DataFrame:
    """Aggregate rows into buckets; ``first``/``last`` are the times that pick open and close."""
    opening = F.min(
        F.struct(F.col(first).alias("t"), F.col(open_col).isNull().alias("n"), F.col(open_col).alias("v"))
    )
    closing = F.max(
        F.struct(F.col(last).alias("t"), F.col(close_col).isNotNull().alias("n"), F.col(close_col).alias("v"))
    )
    return df.groupBy(*keys).agg(
        opening["v"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        closing["v"].alias("close"),
        F.sum("volume").alias("volume"),
        count.alias("n_bars"),
    )


def resample(counted: DataFrame, resolution: str) -> DataFrame:
    """Bars of ``resolution`` (``5min``, ``15min``, ``30min``, ``hourly``, ``daily``,
    ``weekly`` or ``monthly``) per ticker: ``ticker, bucket_start, open, high, low, close,
    volume, n_bars``."""
    every = RESOLUTIONS.get(resolution, resolution)
    if every in ("week", "month"):
        days = resample(counted, "daily")
        buckets = days.withColumn("date", F.col("bucket_start")).withColumn(
            "bucket_start", bucket_start(F.col("date"), resolution)
        )
        out = _roll(buckets, ["ticker", "bucket_start"], "date", "date", "open", "close",
                    F.sum("n_bars"))
    else:
        minutes = counted.withColumn("bucket_start", bucket_start(F.col("ts"), resolution))
        out = _roll(minutes, DAY_KEY + ["bucket_start"], "ts", "ts", "open", "close",
                    F.count(F.lit(1)))
    return out.select("ticker", "bucket_start", *_OHLC)


def gapless_minutes(counted: DataFrame) -> DataFrame:
    """One-minute bars without gaps from a ticker's first to its last traded minute of each day.

    A minute without trades has volume 0 and, as all its prices, the last close before it on that
    day. Each traded minute brings forth the empty ones up to the next, so nothing is joined and
    the ticker-day partitioning of the counted bars serves throughout.
    """
    day = Window.partitionBy(*DAY_KEY).orderBy("bucket_start")
    minute = F.expr("INTERVAL 1 MINUTE")
    traded = _roll(
        counted.withColumn("bucket_start", bucket_start(F.col("ts"), "1 minute")),
        DAY_KEY + ["bucket_start"], "ts", "ts", "open", "close", F.count(F.lit(1)),
    )
    up_to_next = F.sequence(
        F.col("bucket_start"),
        F.coalesce(F.lead("bucket_start").over(day) - minute, F.col("bucket_start")),
        minute,
    )
    filled = traded.select(
        "*",
        F.last("close", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, 0)).alias("_last"),
        up_to_next.alias("_minutes"),
    ).select("*", F.posexplode("_minutes").alias("_pos", "minute"))
    is_traded = F.col("_pos") == 0
    return filled.select(
        "ticker", "minute",
        *[F.when(is_traded, F.col(c)).otherwise(F.col("_last")).alias(c)
          for c in ("open", "high", "low", "close")],
        F.when(is_traded, F.col("volume")).otherwise(F.lit(0)).alias("volume"),
        is_traded.alias("traded"),
    )
