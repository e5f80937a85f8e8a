"""Small tables with results worked out by hand; all bars, names and fetches are made up."""

import datetime as dt
import json

from quoteflow import schemas
from quoteflow.operators import bars as ops
from quoteflow.operators.bars import counted_bars
from quoteflow.operators.daily import daily_movers
from quoteflow.operators.history import price_changes
from quoteflow.operators.mart import refreshed_mart
from quoteflow.operators.resample import gapless_minutes
from quoteflow.plans.loads import archive_load
from quoteflow.plans.warehouse import Warehouse


def at(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def bar(ticker, ts, price, volume=1, fetched_at=None):
    return (ticker, ts, price, price, price, price, volume, fetched_at)


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_minutes_without_trades_carry_the_last_close_of_the_day(spark):
    bars = spark.createDataFrame([
        bar("A", at(2, 9, 30), 5.0), bar("A", at(2, 9, 31), None, None), bar("A", at(2, 9, 33), 7.0),
        bar("A", at(3, 9, 30), None, 2), bar("A", at(3, 9, 32), 8.0),
    ], schemas.BARS)
    got = gapless_minutes(counted_bars(bars)).select("minute", "open", "close", "volume", "traded")
    assert rows(got, "minute") == [
        (at(2, 9, 30), 5.0, 5.0, 1, True), (at(2, 9, 31), None, None, None, True),
        (at(2, 9, 32), 5.0, 5.0, 0, False), (at(2, 9, 33), 7.0, 7.0, 1, True),
        (at(3, 9, 30), None, None, 2, True), (at(3, 9, 31), None, None, 0, False),
        (at(3, 9, 32), 8.0, 8.0, 1, True),
    ]


def test_movers_rank_each_side_and_leave_out_unmoved_tickers(spark):
    moves = {"A": 5.0, "B": 9.0, "C": 5.0, "D": -1.0, "E": 0.0, "F": None}
    summary = spark.createDataFrame(
        [(at(2), t, 1.0, 1.0, move, 10) for t, move in moves.items()],
        "date timestamp_ntz, ticker string, day_open double, day_close double, "
        "diff_exchange double, day_volume bigint")
    names = spark.createDataFrame([("A", "Alpha")], schemas.TICKERS)
    got = daily_movers(summary, names, places=2).select("side", "place", "ticker", "company")
    assert rows(got, "side", "place") == [
        ("fall", 1, "B", None), ("fall", 2, "A", "Alpha"), ("rise", 1, "D", None)]


def test_price_changes_compare_with_the_previous_trading_day(spark):
    history = spark.createDataFrame(
        [("A", at(2), None, 10.0), ("A", at(5), None, 8.0), ("A", at(6), None, None),
         ("A", at(7), None, 9.0), ("B", at(5), None, 1.0)],
        "ticker string, date timestamp_ntz, company string, day_close double")
    got = price_changes(history).select("ticker", "date", "previous_date", "previous_close", "close_diff")
    assert rows(got, "ticker", "date") == [
        ("A", at(2), None, None, None), ("A", at(5), at(2), 10.0, 20.0),
        ("A", at(6), at(5), 8.0, None), ("A", at(7), at(6), None, None), ("B", at(5), None, None, None)]


def test_copies_conflicts_late_rows_gaps_and_revisions(spark):
    bars = spark.createDataFrame([
        bar("A", at(2, 9), 1.0, 1, at(2, 10)), bar("A", at(2, 9), 1.0, 1, at(2, 10)),
        bar("A", at(2, 9), 2.0, 3, at(4)), bar("A", at(2, 9), 4.0, None, at(4)),
        bar("A", at(5, 9), 1.0, 1, None), bar("B", at(3, 9), 1.0, 1, at(3, 10)),
    ], schemas.BARS)
    assert rows(ops.exact_duplicate_bars(bars).select("ticker", "ts", "fetched_at", "copies"), "ts") == [
        ("A", at(2, 9), at(2, 10), 2)]
    assert rows(ops.conflicting_bars(counted_bars(bars)), "ts") == [("A", at(2, 9), 2, 3, 2.0, 4.0)]
    assert rows(ops.late_bars(bars), "date") == [("A", at(2), 2, at(4))]
    assert rows(ops.ticker_day_gaps(bars), "date") == [("A", at(3))]
    assert rows(ops.bar_revisions(bars), "ts") == [("A", at(2, 9), 2, at(2, 10), at(4), True)]


def test_the_mart_follows_changed_days(spark):
    def days(*rows):
        filled = [(t, at(d), "old", v, 1.0, 1.0, 0.0, peak, None, None) for t, d, v, peak in rows]
        return spark.createDataFrame(
            filled, "ticker string, date timestamp_ntz, company string, day_volume bigint, day_open double, "
            "day_close double, diff_exchange double, max_volume_interval timestamp_ntz, "
            "high_interval timestamp_ntz, low_interval timestamp_ntz")
    published = days(("A", 2, 10, at(2, 9)), ("B", 5, 20, None), ("C", 3, 30, at(3, 9)), ("D", 2, 40, None))
    changed = days(("A", 3, 11, None), ("B", 4, 21, None), ("C", 3, 31, at(3, 11)), ("E", 1, 50, None))
    names = spark.createDataFrame([("A", "Alpha"), ("D", "Delta")], schemas.TICKERS)
    pick = lambda df: rows(df.select("ticker", "date", "company", "day_volume"), "ticker")
    new = [("A", at(3), "Alpha", 11), ("B", at(5), None, 20), ("C", at(3), None, 31), ("D", at(2), "Delta", 40),
           ("E", at(1), None, 50)]
    assert pick(refreshed_mart(published, changed, names)) == new
    # Added beside the stored row of its day, C's later peak loses to the earlier one.
    new[2] = ("C", at(3), None, 30)
    assert pick(refreshed_mart(published, changed, names, replaced=False)) == new


def closes(spark, *days):
    return spark.createDataFrame(list(days), "ticker string, date timestamp_ntz, day_close double")


def test_faults_name_the_first_reason(spark):
    bars = spark.createDataFrame([
        ("A", at(1, 1), 1.0, None, 1.0, 1.0, -1, None), ("A", at(1, 2), 1.0, float("nan"), 1.0, 1.0, 1, None),
        ("A", at(1, 3), 3.0, 2.0, 1.0, 1.0, 1, None), ("A", at(1, 4), 1.0, 2.0, 1.0, 2.0, 0, None),
        ("A", at(1, 5), 1.0, 1.0, 1.0, 1.0, -1, None), ("A", at(1, 6), 0.0, 1.0, 0.0, 1.0, 1, None),
    ], schemas.BARS)
    assert [(r.ts.minute + r.ts.hour, r.fault) for r in ops.bar_faults(counted_bars(bars)).orderBy("ts").collect()] == [
        (1, "missing_value"), (2, "impossible_value"), (3, "impossible_range"), (5, "impossible_value"),
        (6, "impossible_value")]


def test_the_archive_keeps_old_minutes_and_takes_each_delivery_once(spark, tmp_path):
    def payload(number, fetched, **closes_by_minute):
        series = {f"2024-01-02 09:{m[1:]}:00": {
            "1. open": c, "2. high": c, "3. low": c, "4. close": c, "5. volume": 1} for m, c in closes_by_minute.items()}
        return (number, "A", fetched, fetched, json.dumps({"Time Series (1min)": series}))
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    wh.raw.replace(spark.createDataFrame(
        [bar("A", at(2, 9, 30), 5.0, 1, at(2, 10)), bar("A", at(2, 9, 31), 6.0, 1, at(2, 12))], schemas.BARS))
    landed = spark.createDataFrame([
        payload(1, at(2, 11), m31=9, m32=7), payload(2, at(2, 10), m32=99), (3, "A", at(2, 11), at(2, 11), "oops"),
    ], schemas.PAYLOADS)
    names = spark.createDataFrame([("A", "Alpha")], schemas.TICKERS)
    layers = [wh.raw, wh.core, wh.mart, wh.quarantine]
    got = archive_load(landed, names, wh).select("day_volume", "day_open", "day_close", "high", "company").collect()
    assert [tuple(r) for r in got] == [(3, 5.0, 7.0, 7.0, "Alpha")]
    before = [sorted(map(repr, layer.read().collect())) for layer in layers]
    archive_load(landed, names, wh)
    assert [sorted(map(repr, layer.read().collect())) for layer in layers] == before
    assert [len(x) for x in before] == [4, 1, 1, 1]
