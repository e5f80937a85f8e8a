"""Payload validation variants and load scenarios over small inputs built here."""

import datetime as dt
import json
import os
from types import SimpleNamespace

import pytest

from quoteflow import schemas
from quoteflow.operators.daily import daily_delta
from quoteflow.plans import loads
from quoteflow.plans.warehouse import Warehouse
from quoteflow.plans.workspace import checkpoint_root, runs_in_one_process
from tests.test_edge_cases import edge_bars

FETCHED = dt.datetime(2024, 1, 2, 10)
GOOD = {"Time Series (1min)": {
    "2024-01-02 09:31:00": {"1. open": "101.0", "2. high": "105.0", "3. low": "100.0",
                            "4. close": "102.0", "5. volume": "500"},
    "2024-01-02 09:30:00": {"1. open": "100.0", "2. high": "102.0", "3. low": "99.0",
                            "4. close": "101.0", "5. volume": "300"},
}, "request": {"symbol": "AAA"}}


def _bar(o="1.0", v="5"):
    return {"1. open": o, "2. high": "2.0", "3. low": "0.5", "4. close": "1.5", "5. volume": v}


# Response bodies made up for the test, one per validation outcome.
VARIANTS = {
    1: (json.dumps(GOOD), None),
    2: ('{"Time Series (1min)": {"2024-01-02 09:30:00": ' + json.dumps(_bar(v="7"))
        + ', "2024-01-02 09:30:00": ' + json.dumps(_bar(v="9")) + "}}", None),
    3: ('{"Time Series (1min)": {"2024-01-02 09:30:00": {"1. open": 1.25, "2. high": 2, '
        '"3. low": 0.5, "4. close": 1.5, "5. volume": 12345678901}}}', None),
    4: ("<html><body>Bad gateway</body></html>", "not_json"),
    5: ('{"Note": "try later"}', "no_series"),
    6: ('{"Time Series (1min)": {}}', "empty_series"),
    7: (json.dumps(GOOD)[:-20], "not_json"),
    8: ("", "not_json"),
    9: (None, "not_json"),
    10: ('[1, 2]', "no_series"),
    11: ('{"Time Series (1min)": "none"}', "no_series"),
    12: (json.dumps({"Time Series (1min)": {"2024-02-30 09:30:00": _bar()}}), "invalid_bar"),
    13: (json.dumps({"Time Series (1min)": {"2024-01-02 09:30:00": _bar(o="abc")}}), "invalid_bar"),
    14: (json.dumps({"Time Series (1min)": {"2024-01-02 09:30:00": _bar(o="NaN")}}), "invalid_bar"),
    15: (json.dumps({"Time Series (1min)": {"2024-01-02 09:30:00": _bar(v="1.5")}}), "invalid_bar"),
    16: (json.dumps({"Time Series (1min)": {"2024-01-02 09:30:00": {"1. open": "1"}}}), "invalid_bar"),
    17: (json.dumps(GOOD) + " trailing", "not_json"),
    18: (json.dumps(GOOD) + "] junk", "not_json"),
    19: (str(GOOD), "not_json"),
    20: (json.dumps(GOOD)[:-1] + ', "other": NaN}', "not_json"),
    21: (json.dumps({"Time Series (1min)": json.dumps(GOOD["Time Series (1min)"])}), "no_series"),
    22: (json.dumps({"Time Series (1min)": {"2024-01-02 09:30:00": json.dumps(_bar())}}), "invalid_bar"),
    23: (json.dumps({"Time Series (1min)": {"2024-01-02 09:30:00": _bar(v="10\n")}}), "invalid_bar"),
    24: (json.dumps({"Time Series (1min)": {"2024-01-02 09:30:00\n": _bar()}}), "invalid_bar"),
    25: (json.dumps({"Time Series (1min)": {"2024-01-02 09:30:00": _bar(v="7")}})
         .replace('"5. volume": "7"', '"5. volume": "7", "5. volume": "8"'), None),
    **{fid: ("quota reached", "not_json") for fid in range(100, 130)},
}


@pytest.fixture(scope="module")
def payloads(spark):
    rows = [(fid, f"T{fid}", FETCHED, FETCHED, body) for fid, (body, _) in VARIANTS.items()]
    rows.append(rows[0])  # the same landed row twice
    return spark.createDataFrame(rows, schemas.PAYLOADS)


@pytest.fixture()
def warehouse(spark, tmp_path):
    return Warehouse(spark, os.path.join(str(tmp_path), "wh"))


def _day(df, day):
    return df.where(f"date = TIMESTAMP '2024-01-0{day} 00:00:00'")


def _loaded(spark, warehouse):
    names = spark.createDataFrame([("AAA", "Alpha"), ("LEK", "Lek")], schemas.TICKERS)
    bars = edge_bars(spark)
    loads.full_load(bars.where("ts < '2024-01-03'"), names, warehouse)
    return bars, names


def test_full_load_refuses_to_discard_core(spark, warehouse):
    bars, names = _loaded(spark, warehouse)
    assert warehouse.core.read().count() == 9
    with pytest.raises(loads.CoreExistsError):
        loads.full_load(bars, names, warehouse)
    assert warehouse.core.read().count() == 9


def test_incremental_upsert_is_idempotent_and_append_is_not(spark, warehouse, tmp_path):
    bars, names = _loaded(spark, warehouse)
    core = loads.incremental_load(bars, names, warehouse, as_of="2024-01-04")
    assert core.count() == 12 and _day(core, 3).count() == 3
    assert loads.incremental_load(bars, names, warehouse, as_of="2024-01-04").count() == 12
    loads.incremental_load(bars.where("ticker = 'AAA'"), names, warehouse, as_of="2024-01-04")
    assert sorted(r.ticker for r in _day(warehouse.core.read(), 3).collect()) == ["AAA", "BIG", "LEK"]
    other = Warehouse(spark, os.path.join(str(tmp_path), "append"))
    _loaded(spark, other)
    loads.incremental_load(bars, names, other, as_of="2024-01-04", mode="append")
    assert loads.incremental_load(bars, names, other, as_of="2024-01-04", mode="append").count() == 15


def test_empty_delta_changes_nothing_and_since_backfills(spark, warehouse):
    bars, names = _loaded(spark, warehouse)
    mart_before = sorted(map(tuple, warehouse.mart.read().collect()))
    assert loads.incremental_load(bars, names, warehouse, as_of="2024-01-07").count() == 9
    assert sorted(map(tuple, warehouse.mart.read().collect())) == mart_before
    core = loads.incremental_load(bars, names, warehouse, as_of="2024-01-07", since="2024-01-03")
    assert core.count() == 12
    mart = {r.ticker: r.date.day for r in warehouse.mart.read().collect()}
    assert mart["AAA"] == 3 and mart["TIE"] == 2


def test_rename_reaches_all_history_and_the_mart(spark, warehouse):
    _loaded(spark, warehouse)
    renamed = spark.createDataFrame([("AAA", "O'Hare Ltd")], schemas.TICKERS)
    core = loads.relabel(renamed, warehouse)
    assert {r.company for r in core.where("ticker = 'AAA'").collect()} == {"O'Hare Ltd"}
    assert [r.company for r in warehouse.mart.read().where("ticker = 'AAA'").collect()] == ["O'Hare Ltd"]


def test_strict_payload_load_writes_nothing_on_a_bad_payload(spark, warehouse, payloads):
    before = warehouse.raw.read().count()
    with pytest.raises(loads.RejectedPayloadsError) as err:
        loads.load_payloads(payloads, warehouse, on_error="fail")
    bad = {fid for fid, (_, reason) in VARIANTS.items() if reason}
    assert err.value.total == len(bad) == err.value.rejects.count()
    assert {r.fetch_id for r in err.value.rejects.collect()} == bad
    assert warehouse.raw.read().count() == before == 0
    raw = loads.load_payloads(payloads, warehouse, on_error="quarantine")
    assert raw.count() == 5
    loads.load_payloads(payloads, warehouse, on_error="quarantine")
    assert warehouse.quarantine.read().count() == err.value.total


def test_raw_snapshot_replaces_every_earlier_day(spark, warehouse):
    bars = edge_bars(spark)
    warehouse.raw.replace(bars.where("ts >= '2024-01-03'"))
    warehouse.raw.replace(bars.where("ts < '2024-01-03'"))
    days = {r.ts.day for r in warehouse.raw.read().collect()}
    assert days == {2} and warehouse.raw.read().count() == bars.where("ts < '2024-01-03'").count()


def test_raw_snapshot_leaves_one_file_a_day_and_no_earlier_files(spark, warehouse):
    bars = edge_bars(spark)
    reader = Warehouse(spark, warehouse.root)
    for _ in range(2):
        warehouse.raw.replace(bars)
    files = [os.path.join(d, f) for d, _, names in os.walk(f"{warehouse.root}/raw") for f in names
             if f.endswith(".parquet")]
    assert len(files) == bars.selectExpr("to_date(ts) AS day").distinct().count()
    assert reader.raw.read().count() == bars.count()
    warehouse.raw.replace(bars.where("ticker = 'AAA'"))
    assert {r.ticker for r in reader.raw.read().collect()} == {"AAA"}


def test_stored_core_carries_company_names_and_relabel_rewrites_them(spark, warehouse):
    _loaded(spark, warehouse)
    stored = lambda: {r.company for r in warehouse.core.read().where("ticker = 'AAA'").collect()}
    assert stored() == {"Alpha"}
    loads.relabel(spark.createDataFrame([("AAA", "New")], schemas.TICKERS), warehouse)
    assert stored() == {"New"} and warehouse.core.read().count() == 9


def test_a_time_of_day_in_the_run_date_gives_the_whole_day(spark):
    bars = edge_bars(spark)
    plain, timed = (daily_delta(bars, as_of) for as_of in ("2024-01-04", "2024-01-04 13:00:00"))
    assert sorted(plain.collect()) == sorted(timed.collect()) and plain.count() == 3


def test_a_cluster_without_a_shared_folder_is_refused():
    assert runs_in_one_process("local[8]") and not runs_in_one_process("local-cluster[3,2,1024]")
    session = SimpleNamespace(sparkContext=SimpleNamespace(
        master="spark://host:7077", getCheckpointDir=lambda: None, getConf=dict))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)
