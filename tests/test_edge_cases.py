"""Hand-built bars covering ties, copies, conflicts, nulls, zero opens, 64-bit sums and
midnight, checked against values worked out by hand."""

import datetime as dt

import pytest

from quoteflow import schemas
from quoteflow.operators.bars import counted_bars
from quoteflow.operators.daily import daily_summary, tie_counts
from quoteflow.operators.mart import latest_mart
from quoteflow.operators.resample import resample

ROWS = """
AAA,2024-01-02 09:32:00,102,103,98,99,200
AAA,2024-01-02 09:31:00,101,105,100,102,500
AAA,2024-01-02 09:30:00,100,102,99,101,300
AAA,2024-01-03 09:31:00,50.5,56,50,55,100
AAA,2024-01-03 09:30:00,50,51,49,50.5,700
TIE,2024-01-02 09:30:00,10,12,9,11,100
TIE,2024-01-02 09:31:00,11,12,10,11,100
TIE,2024-01-02 09:32:00,11,11,9,10,50
LEK,2024-01-02 09:30:00,20,21,19,20,400
LEK,2024-01-03 09:30:00,20,22,20,21,400
LEK,2024-01-03 09:31:00,21,23,18,22,900
DUP,2024-01-02 09:30:00,5,6,4,5,10
DUP,2024-01-02 09:30:00,5,6,4,5,10
DUP,2024-01-02 09:31:00,5,7,3,4,30
CON,2024-01-02 09:30:00,40,41,29,30,10
CON,2024-01-02 09:30:00,42,43,28,31,15
NUL,2024-01-02 09:30:00,,,,,
NUL,2024-01-02 09:31:00,8,9,7,8,20
NOV,2024-01-02 09:30:00,4,5,3,5,
ZER,2024-01-02 09:30:00,0,1,0,1,5
BIG,2024-01-02 23:58:00,1,2,1,2,2000000000
BIG,2024-01-02 23:59:00,2,4,2,3,1999999999
BIG,2024-01-03 00:00:00,3,3,3,3,1
"""

# ticker, day, volume, open, close, diff, peak at, high at, low at, rows "all", rows "legacy"
EXPECTED = [
    ("AAA", 2, 1000, 100, 99, 1, "09:31", "09:31", "09:32", 1, 1),
    ("AAA", 3, 800, 50, 55, -10, "09:30", "09:31", "09:30", 1, 1),
    ("TIE", 2, 250, 10, 10, 0, "09:30", "09:30", "09:30", 8, 8),
    ("LEK", 2, 400, 20, 20, 0, "09:30", "09:30", "09:30", 1, 1),
    ("LEK", 3, 1300, 20, 22, -10, "09:31", "09:31", "09:31", 1, 2),
    ("DUP", 2, 40, 5, 4, 20, "09:31", "09:31", "09:31", 1, 1),
    ("CON", 2, 25, 40, 31, 22.5, "09:30", "09:30", "09:30", 1, 1),
    ("NUL", 2, 20, None, 8, None, "09:31", "09:31", "09:31", 1, 1),
    ("NOV", 2, None, 4, 5, -25, None, "09:30", "09:30", 0, 0),
    ("ZER", 2, 5, 0, 1, None, "09:30", "09:30", "09:30", 1, 1),
    ("BIG", 2, 3999999999, 1, 3, -200, "23:58", "23:59", "23:58", 1, 1),
    ("BIG", 3, 1, 3, 3, 0, "00:00", "00:00", "00:00", 1, 1),
]


def _num(text, kind):
    return None if text == "" else kind(text)


def edge_bars(spark, fetched_at=None):
    rows = []
    for line in ROWS.strip().splitlines():
        t, ts, o, h, lo, c, v = line.split(",")
        rows.append((t, dt.datetime.fromisoformat(ts), _num(o, float), _num(h, float),
                     _num(lo, float), _num(c, float), _num(v, int), fetched_at))
    return spark.createDataFrame(rows, schemas.BARS)


def _at(day, hhmm):
    if hhmm is None:
        return None
    h, m = hhmm.split(":")
    return dt.datetime(2024, 1, day, int(h), int(m))


@pytest.fixture(scope="module")
def bars(spark):
    return edge_bars(spark)


def test_earliest_summary(bars):
    got = {(r.ticker, r.date.day): r for r in daily_summary(counted_bars(bars)).collect()}
    assert len(got) == len(EXPECTED)
    for t, d, vol, o, c, diff, pv, hi, lo, _, _ in EXPECTED:
        r = got[(t, d)]
        assert r.date == dt.datetime(2024, 1, d)
        assert (r.day_volume, r.day_open, r.day_close) == (vol, o, c), t
        assert (r.diff_exchange is None) == (diff is None), t
        if diff is not None:
            assert r.diff_exchange == pytest.approx(diff), t
        assert (r.max_volume_interval, r.high_interval, r.low_interval) == (
            _at(d, pv), _at(d, hi), _at(d, lo)), t


@pytest.mark.parametrize("ties,column", [("all", 9), ("legacy", 10)])
def test_tie_mode_row_counts(bars, ties, column):
    rows = daily_summary(counted_bars(bars), ties=ties).groupBy("ticker", "date").count().collect()
    got = {(r.ticker, r.date.day): r["count"] for r in rows}
    want = {(e[0], e[1]): e[column] for e in EXPECTED if e[column]}
    assert got == want


def test_tie_counts_agree_with_tie_modes(bars):
    got = {(r.ticker, r.date.day): (r.rows_all, r.rows_legacy)
           for r in tie_counts(counted_bars(bars)).collect()}
    assert got == {(e[0], e[1]): (e[9], e[10]) for e in EXPECTED}


def test_earliest_rows_are_a_subset_of_all_and_legacy(bars):
    counted = counted_bars(bars).where("ticker NOT IN ('NUL', 'NOV')")
    earliest, every, legacy = (daily_summary(counted, t) for t in ("earliest", "all", "legacy"))
    assert earliest.subtract(every).count() == 0
    assert every.subtract(legacy).count() == 0


def test_row_order_repeats_and_partitioning_do_not_matter(bars):
    base = sorted(map(tuple, daily_summary(counted_bars(bars)).collect()), key=repr)
    shuffled = bars.unionByName(bars).repartition(5).orderBy("volume")
    again = sorted(map(tuple, daily_summary(counted_bars(shuffled)).collect()), key=repr)
    assert again == base


def test_only_the_newest_fetch_counts(spark, bars):
    old = edge_bars(spark, dt.datetime(2024, 1, 1, 12))
    revised = spark.createDataFrame(
        [("AAA", dt.datetime(2024, 1, 2, 9, 30), 100.0, 110.0, 99.0, 101.0, 9999, dt.datetime(2024, 1, 5))],
        schemas.BARS)
    rows = daily_summary(counted_bars(old.unionByName(bars).unionByName(revised))).collect()
    aaa = {r.date.day: r for r in rows if r.ticker == "AAA"}
    assert aaa[2].day_volume == 9999 + 500 + 200
    assert aaa[2].high == 110.0 and aaa[2].high_interval == dt.datetime(2024, 1, 2, 9, 30)


def test_mart_takes_each_tickers_latest_day(spark, bars):
    names = spark.createDataFrame([("AAA", "O'Hare Ltd"), ("LEK", "ソリカ")], schemas.TICKERS)
    mart = {r.ticker: r for r in latest_mart(daily_summary(counted_bars(bars)), names).collect()}
    assert len(mart) == 9
    assert {t for t, r in mart.items() if r.date.day == 3} == {"AAA", "LEK", "BIG"}
    assert mart["AAA"].company == "O'Hare Ltd" and mart["LEK"].company == "ソリカ"
    assert mart["TIE"].company is None


def test_daily_bars_equal_summary_prices(bars):
    counted = counted_bars(bars)
    daily = {(r.ticker, r.bucket_start): r for r in resample(counted, "daily").collect()}
    for s in daily_summary(counted).collect():
        d = daily[(s.ticker, s.date)]
        assert (d.open, d.close, d.high, d.low, d.volume) == (
            s.day_open, s.day_close, s.high, s.low, s.day_volume)
