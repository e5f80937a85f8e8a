"""Physical plans: the default summary needs no join or Python, the daily load prunes days."""

import os

from quoteflow.operators.bars import counted_bars
from quoteflow.operators.daily import daily_delta, daily_summary, delta_window, tie_counts
from quoteflow.operators.mart import latest_mart
from quoteflow.plans.loads import full_load, refresh_mart
from quoteflow.plans.warehouse import Warehouse
from quoteflow.sources import read_bars, read_day_summaries, read_tickers
from quoteflow.streaming.refresh import StreamWarehouse


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_default_summary_has_no_join_or_python(spark, sf):
    plan = _plan(daily_summary(counted_bars(read_bars(spark, sf))))
    assert "Join" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("Exchange") == 1


def test_bars_are_counted_as_rows_not_gathered_into_arrays(spark, sf):
    plan = _plan(counted_bars(read_bars(spark, sf)))
    assert "collect_set" not in plan and plan.count("Exchange") == 1


def test_tie_counts_read_the_bars_once(spark, sf):
    plan = _plan(tie_counts(counted_bars(read_bars(spark, sf))))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_legacy_summary_reads_the_bars_once(spark, sf):
    plan = _plan(daily_summary(counted_bars(read_bars(spark, sf)), ties="legacy"))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_delta_reads_only_its_days_of_a_stored_layer(spark, sf, tmp_path):
    wh = Warehouse(spark, os.path.join(str(tmp_path), "wh"))
    wh.raw.replace(read_bars(spark, sf))
    delta = delta_window(wh.raw.read(with_partitions=True), "2026-03-28")
    plan = _plan(delta)
    assert "PartitionFilters: [isnotnull(day" in plan and "2026-03-27" in plan
    assert "PushedFilters" in plan
    days = {r.day.isoformat() for r in delta.select("day").distinct().collect()}
    assert days == {"2026-03-27"}


def test_a_snapshot_is_stored_without_moving_its_bars(spark, tmp_path):
    bars = spark.range(0, 30, numPartitions=3).selectExpr(
        "'AAA' AS ticker", "timestamp_ntz '2026-03-02 09:00:00' + make_dt_interval(id % 2, 0, id) AS ts",
        "1D AS open", "1D AS high", "1D AS low", "1D AS close", "id AS volume",
        "timestamp_ntz '2026-03-05 01:00:00' AS fetched_at")
    names = spark.createDataFrame([("AAA", "A Co")], "ticker string, company string")
    wh = Warehouse(spark, os.path.join(str(tmp_path), "wh"))
    full_load(bars, names, wh)
    # Each of the three tasks that read the bars wrote what it had of both days.
    assert len(wh.raw.read().inputFiles()) == 6
    assert sorted(r.volume for r in wh.raw.read().collect()) == list(range(30))
    assert sorted(r.day_volume for r in wh.core.read().collect()) == [210, 225]


def test_a_batch_reads_only_its_partitions(spark, sf, tmp_path):
    wh = StreamWarehouse(spark, os.path.join(str(tmp_path), "wh"), buckets=4)
    bars = read_bars(spark, sf)
    wh.raw.replace(bars)
    batch = bars.where("ts >= '2026-03-10' AND ts < '2026-03-11' AND ticker = 'KQZ'")
    around = wh.raw.read_around(batch)
    filters = _plan(around).split("PartitionFilters: ")[1].split("PushedFilters")[0]
    assert "day#" in filters and "2026-03-10" in filters
    parts = around.select("day", "bucket").distinct().collect()
    assert [p.day.isoformat() for p in parts] == ["2026-03-10"]
    assert len(around.inputFiles()) < len(wh.raw.read().inputFiles())
    assert wh.raw.read_around(bars.limit(0)).isEmpty()


def test_refreshed_mart_reads_no_core(spark, sf, tmp_path):
    wh = Warehouse(spark, os.path.join(str(tmp_path), "wh"))
    names = read_tickers(spark, sf)
    wh.names.replace(names)
    wh.mart.replace(latest_mart(read_day_summaries(spark, sf), names))
    refresh_mart(wh, daily_delta(read_bars(spark, sf), "2026-03-28"))
    assert not wh.core.exists() and wh.mart.read().count() > 0
