"""Column expressions shared by the operators: day buckets, resampling buckets, prices, keys."""

from quoteflow.functions.prices import pct_open_close
from quoteflow.functions.time import bucket_start, day_of, midnight, ntz, RESOLUTIONS

__all__ = ["pct_open_close", "bucket_start", "day_of", "midnight", "ntz", "RESOLUTIONS"]
