"""Zone-free time buckets.

All timestamps are ``timestamp_ntz``: the wall-clock time the quote service stamped, with no
time zone. ``date_trunc`` would route the value through the session time zone, so buckets are
built from ``to_date``, ``trunc`` and tumbling ``window`` instead, which keep the value as is.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Resolutions the quote service offers besides one minute, mapped to how a bucket is formed.
RESOLUTIONS = {
    "5min": "5 minutes",
    "15min": "15 minutes",
    "30min": "30 minutes",
    "hourly": "60 minutes",
    "daily": "day",
    "weekly": "week",
    "monthly": "month",
}


def day_of(ts) -> Column:
    """Calendar date of a zone-less timestamp, as a ``date``."""
    return F.to_date(ts)


def midnight(day) -> Column:
    """Midnight of a ``date`` as a zone-less timestamp."""
    day = F.col(day) if isinstance(day, str) else day
    return day.cast("timestamp_ntz")


def bucket_start(ts, resolution: str) -> Column:
    """First instant of the resampling bucket holding ``ts``.

    Minute and hour buckets are tumbling windows aligned to midnight; days, weeks (Monday)
    and months start at midnight of their first day.
    """
    every = RESOLUTIONS.get(resolution, resolution)
    ts = F.col(ts) if isinstance(ts, str) else ts
    if every == "day":
        return midnight(F.to_date(ts))
    if every == "week":
        return midnight(F.trunc(F.to_date(ts), "week"))
    if every == "month":
        return midnight(F.trunc(F.to_date(ts), "month"))
    return F.window(ts, every).start


def ntz(value) -> Column:
    """A zone-less timestamp literal from a date, datetime or ``YYYY-MM-DD[ HH:MM:SS]`` text."""
    return F.lit(str(value)).cast("timestamp_ntz")
