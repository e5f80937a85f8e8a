"""The recurring refresh over small landing files written here."""

import datetime as dt
import json
import os

from quoteflow import schemas
from quoteflow.streaming.refresh import StreamWarehouse, stream_core, stream_load


def _body(volume, close):
    # A made-up quote-service response with one bar.
    bar = {"1. open": "10.0", "2. high": "12.0", "3. low": "9.0", "4. close": str(close),
           "5. volume": str(volume)}
    return json.dumps({"Time Series (1min)": {"2024-01-02 09:30:00": bar}})


def _land(spark, landing, name, rows):
    frame = spark.createDataFrame(rows, schemas.PAYLOADS).coalesce(1)
    frame.write.parquet(os.path.join(landing, name))


def _run(spark, landing, wh, checkpoint, names):
    query = stream_load(spark, landing, names, wh, checkpoint, files_per_batch=1)
    query.awaitTermination()
    return query


def test_refresh_keeps_the_newest_fetch_and_resumes(spark, tmp_path):
    root = str(tmp_path)
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    wh = StreamWarehouse(spark, os.path.join(root, "wh"), buckets=4)
    names = spark.createDataFrame([("AAA", "Alpha")], schemas.TICKERS)
    t1, t2 = dt.datetime(2024, 1, 2, 9, 31), dt.datetime(2024, 1, 2, 9, 45)

    _land(spark, landing, "a", [(2, "AAA", t2, t2, _body(200, 11.5))])
    _run(spark, landing, wh, checkpoint, names)
    # an older fetch lands late, a bad body lands, and the newer file lands a second time
    _land(spark, landing, "b", [(1, "AAA", t1, t2, _body(100, 10.5)), (3, "BBB", t1, t2, "<html>")])
    _land(spark, landing, "c", [(2, "AAA", t2, t2, _body(200, 11.5))])
    _run(spark, landing, wh, checkpoint, names)

    core = stream_core(wh).collect()
    assert [(r.ticker, r.day_volume, r.day_close, r.company) for r in core] == [("AAA", 200, 11.5, "Alpha")]
    assert [(r.fetch_id, r.reason) for r in wh.quarantine.read().collect()] == [(3, "not_json")]
    assert [r.ticker for r in wh.mart.read().collect()] == ["AAA"]

    idle = _run(spark, landing, wh, checkpoint, names)
    assert not any(p.get("numInputRows", 0) for p in idle.recentProgress)
    assert [(r.ticker, r.day_volume) for r in stream_core(wh).collect()] == [("AAA", 200)]
