"""Declared schemas of every table the library reads or writes.

Schemas are always declared, never inferred: a reader that infers types would turn a
zone-less timestamp into a zoned one or a 64-bit volume into a double.
"""

from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


TICKERS = _struct(("ticker", _S), ("company", _S))

TICKER_UPDATES = _struct(("update_id", _L), ("ticker", _S), ("company", _S), ("updated_at", _TS))

PAYLOADS = _struct(
    ("fetch_id", _L), ("ticker", _S), ("fetched_at", _TS), ("landed_at", _TS), ("payload", _S)
)

# Raw one-minute bars as landed; several fetches of one minute may be present.
BARS = _struct(
    ("ticker", _S), ("ts", _TS), ("open", _D), ("high", _D), ("low", _D), ("close", _D),
    ("volume", _L), ("fetched_at", _TS),
)

# Bars flattened from payloads, still tied to the fetch that delivered them.
PAYLOAD_BARS = _struct(
    ("fetch_id", _L), ("ticker", _S), ("ts", _TS), ("open", _D), ("high", _D), ("low", _D),
    ("close", _D), ("volume", _L), ("fetched_at", _TS),
)

QUARANTINE = _struct(("fetch_id", _L), ("ticker", _S), ("fetched_at", _TS), ("reason", _S))

LOAD_HISTORY = _struct(
    ("version", _L), ("layer", _S), ("date", _TS), ("kind", _S), ("rows_removed", _L), ("rows_added", _L),
)

FETCH_FAILURES = _struct(
    ("fetch_id", _L), ("ticker", _S), ("failed_at", _TS), ("attempts", T.IntegerType()), ("cause", _S)
)

SUMMARY = _struct(
    ("date", _TS), ("day_volume", _L), ("date_start", _TS), ("day_open", _D), ("date_end", _TS),
    ("day_close", _D), ("diff_exchange", _D), ("max_volume", _L), ("max_volume_interval", _TS),
    ("high", _D), ("high_interval", _TS), ("low", _D), ("low_interval", _TS), ("ticker", _S),
)

CORE = T.StructType(SUMMARY.fields + [T.StructField("company", _S, True)])

MART = _struct(
    ("date", _TS), ("ticker", _S), ("company", _S), ("day_volume", _L), ("day_open", _D),
    ("day_close", _D), ("diff_exchange", _D), ("max_volume_interval", _TS),
    ("high_interval", _TS), ("low_interval", _TS),
)

BAR_VALUES = ["open", "high", "low", "close", "volume"]
BAR_COLUMNS = ["ticker", "ts"] + BAR_VALUES
SUMMARY_COLUMNS = SUMMARY.fieldNames()
CORE_COLUMNS = CORE.fieldNames()
MART_COLUMNS = MART.fieldNames()
INTERVAL_COLUMNS = ["max_volume_interval", "high_interval", "low_interval"]
