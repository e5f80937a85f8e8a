"""Daily summaries: one row per ticker and day of counted bars.

``daily_summary`` takes a ``ties`` argument for the times of the day's peak volume, high and
low:

* ``"earliest"`` (default): exactly one row per ticker-day, with the earliest time of each
  extreme.
* ``"all"``: one row per combination of tied times (peak x high x low) of the day.
* ``"legacy"``: as ``"all"``, except that a time counts as a peak when its volume equals the
  peak volume of *any* day of the ticker. This reproduces the historical SQL row for row.

The default plan has no join at all: a window over the ticker-day partitioning that
``counted_bars`` already established, then a hash aggregate, with no shuffle of its own.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.functions.prices import pct_open_close
from quoteflow.operators.bars import DAY_KEY, counted_bars, with_date
from quoteflow.functions.time import ntz
from quoteflow.schemas import BAR_COLUMNS

TIES = ("earliest", "all", "legacy")

# Measures whose extreme and time of extreme the summary reports.
EXTREMES = {
    "volume": ("day_max_volume", "max_volume", "max_volume_interval"),
    "high": ("day_high", "high", "high_interval"),
    "low": ("day_low", "low", "low_interval"),
}

_DAY_STATS = [
    "date", "day_volume", "date_start", "day_open", "date_end", "day_close",
    "day_max_volume", "day_high", "day_low",
]


def bar_day_stats(counted: DataFrame) -> DataFrame:
    """Every counted bar annotated with its ticker-day's totals, first and last prices and extremes.

    The open is the lowest non-null open among the bars at the day's first time, the close the
    highest non-null close among the bars at its last time; both come from struct minima and
    maxima over the whole day, so the order in which bars arrive does not matter.
    """
    w = Window.partitionBy(*DAY_KEY)
    first_open = F.min(
        F.struct(F.col("ts").alias("t"), F.col("open").isNull().alias("n"), F.col("open").alias("v"))
    ).over(w)
    last_close = F.max(
        F.struct(F.col("ts").alias("t"), F.col("close").isNotNull().alias("n"), F.col("close").alias("v"))
    ).over(w)
    return counted.select(
        *BAR_COLUMNS,
        "date",
        F.sum("volume").over(w).alias("day_volume"),
        F.min("ts").over(w).alias("date_start"),
        first_open["v"].alias("day_open"),
        F.max("ts").over(w).alias("date_end"),
        last_close["v"].alias("day_close"),
        F.max("volume").over(w).alias("day_max_volume"),
        F.max("high").over(w).alias("day_high"),
        F.min("low").over(w).alias("day_low"),
    )


def _summary_row():
    """Summary columns, in order, from aggregated day statistics and interval columns."""
    return [
        "date", "day_volume", "date_start", "day_open", "date_end", "day_close",
        pct_open_close("day_open", "day_close").alias("diff_exchange"),
        F.col("day_max_volume").alias("max_volume"), "max_volume_interval",
        F.col("day_high").alias("high"), "high_interval",
        F.col("day_low").alias("low"), "low_interval",
        "ticker",
    ]


def extreme_times(stats: DataFrame, measure: str) -> DataFrame:
    """Every distinct time of a ticker-day at which ``measure`` reaches the day's extreme.

    Returns ``ticker, date, ts`` and the extreme value. Nulls never match, so a day whose
    values are all null has no row.
    """
    day_col, value_name, _ = EXTREMES[measure]
    return (
        stats.where(F.col(measure) == F.col(day_col))
        .select(*DAY_KEY, "ts", F.col(day_col).alias(value_name))
        .distinct()
    )


def _days_with_ties(stats: DataFrame, legacy: bool = False) -> DataFrame:
    """One row per ticker-day with its statistics and, in each interval column, the set of all
    times of that extreme. A set holds at most the minutes of one day.

    ``legacy`` adds ``legacy_interval``: the day's times whose volume equals the peak volume of any
    day of the ticker. The bars are read once for it: each day brings its volumes along to the
    window that knows the peaks of all days.
    """
    traded = F.col("ticker").isNotNull() & F.col("ts").isNotNull() & F.col("volume").isNotNull()
    volumes = [F.collect_set(F.when(traded, F.struct("volume", "ts"))).alias("_volumes")] if legacy else []
    days = stats.groupBy(*DAY_KEY).agg(
        *[F.any_value(c).alias(c) for c in _DAY_STATS if c != "date"],
        *[
            F.collect_set(F.when(F.col(m) == F.col(day_col), F.col("ts"))).alias(name)
            for m, (day_col, _, name) in EXTREMES.items()
        ],
        *volumes,
    )
    if not legacy:
        return days
    peaks = F.collect_set("day_max_volume").over(Window.partitionBy("ticker"))
    reached = F.array_intersect(F.col("_volumes")["volume"], "_peaks")
    # As an argument of `transform` the volumes reached are found once a day, not once a bar.
    times = F.transform(F.array(reached), lambda found: F.filter(
        "_volumes", lambda bar: F.array_contains(found, bar["volume"])))[0]["ts"]
    return days.withColumn("_peaks", peaks).withColumn("legacy_interval", F.array_distinct(times)).drop(
        "_volumes", "_peaks")


def daily_summary(counted: DataFrame, ties: str = "earliest") -> DataFrame:
    """Daily summaries of counted bars (see the module docstring for ``ties``)."""
    if ties not in TIES:
        raise ValueError(f"ties must be one of {TIES}, got {ties!r}")
    stats = bar_day_stats(counted)
    if ties == "earliest":
        first_time = {
            name: F.min(F.when(F.col(m) == F.col(day_col), F.col("ts"))).alias(name)
            for m, (day_col, _, name) in EXTREMES.items()
        }
        days = stats.groupBy(*DAY_KEY).agg(
            *[F.any_value(c).alias(c) for c in _DAY_STATS if c != "date"],
            *first_time.values(),
        )
        return days.select(*_summary_row())

    days = _days_with_ties(stats, legacy=ties == "legacy")
    if ties == "legacy":
        days = days.withColumn("max_volume_interval", F.col("legacy_interval"))
    for _, _, name in EXTREMES.values():
        days = days.withColumn(name, F.explode(name))
    return days.select(*_summary_row())


def tie_counts(counted: DataFrame) -> DataFrame:
    """Per ticker-day, how many tied extreme times there are and how many rows the tie modes give."""
    names = {"n_peak": "max_volume_interval", "n_high": "high_interval", "n_low": "low_interval",
             "n_legacy_peak": "legacy_interval"}
    counts = _days_with_ties(bar_day_stats(counted), legacy=True).select(
        *DAY_KEY, *[F.size(times).cast("bigint").alias(n) for n, times in names.items()])
    return counts.select(
        "ticker", "date", "n_peak", "n_high", "n_low", "n_legacy_peak",
        (F.col("n_peak") * F.col("n_high") * F.col("n_low")).alias("rows_all"),
        (F.col("n_legacy_peak") * F.col("n_high") * F.col("n_low")).alias("rows_legacy"),
    )


def last_days(bars: DataFrame) -> DataFrame:
    """The landed bars of each ticker's last day only."""
    dated = with_date(bars)
    last = dated.groupBy("ticker").agg(F.max("date").alias("date"))
    return dated.join(last, DAY_KEY, "left_semi").select(*bars.columns)


def daily_movers(summary: DataFrame, names: DataFrame, places: int = 5) -> DataFrame:
    """Per day the tickers that fell most and those that rose most between open and close.

    ``diff_exchange`` is positive when the price fell. Equal moves go by ticker. Spark limits each
    day's rows before the shuffle, so a day's other tickers never meet in one task.
    """
    move = F.col("diff_exchange")
    strongest = Window.partitionBy("date", "side").orderBy(F.abs(move).desc(), "ticker")
    return (
        summary.where(move != 0)
        .withColumn("side", F.when(move > 0, "fall").otherwise("rise"))
        .withColumn("place", F.row_number().over(strongest))
        .where(F.col("place") <= places)
        .join(names.select("ticker", "company"), "ticker", "left")
        .select("date", "side", F.col("place").cast("bigint"), "ticker", "company", "day_open",
                "day_close", "diff_exchange", "day_volume")
    )


def open_close_diff(summary: DataFrame) -> DataFrame:
    """Opening and closing price of each ticker-day and their percent difference."""
    return summary.select(
        "ticker", "date", "date_start", "day_open", "date_end", "day_close", "diff_exchange"
    )


def delta_window(bars: DataFrame, as_of, since=None, ts: str = "ts") -> DataFrame:
    """Bars of the delta days: from ``since`` (default: the day before ``as_of``) up to ``as_of``.

    A time of day in either bound is cut off. The bounds are literal timestamps on ``ts`` so the
    filter reaches the Parquet scan; when the bars carry the ``day`` partition column of a stored
    layer, the same bounds on ``day`` prune the partitions so other days are never listed or
    opened. Filtering whole days first does not change which bars count, because the
    newest-fetch rule works within one minute.
    """
    midnight = lambda time: ntz(time).cast("date").cast("timestamp_ntz")
    end = midnight(as_of)
    start = midnight(since) if since is not None else end - F.expr("INTERVAL 1 DAY")
    window = (F.col(ts) >= start) & (F.col(ts) < end)
    if "day" in bars.columns:
        window = window & (F.col("day") >= F.to_date(start)) & (F.col("day") < F.to_date(end))
    return bars.where(window)


def daily_delta(bars: DataFrame, as_of, since=None, ties: str = "earliest") -> DataFrame:
    """Summaries of the delta days only, as a daily or backfill load computes them."""
    return daily_summary(counted_bars(delta_window(bars, as_of, since)), ties)
