"""Price arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pct_open_close(day_open, day_close) -> Column:
    """Open-to-close difference in percent of the open: ``(open - close) * 100 / open``.

    Positive when the price fell. Null when either price is null or the open is zero, so one
    bad bar cannot fail a whole load. Not rounded.
    """
    o = F.col(day_open) if isinstance(day_open, str) else day_open
    c = F.col(day_close) if isinstance(day_close, str) else day_close
    return F.when(o != 0, (o - c) * 100 / o)
