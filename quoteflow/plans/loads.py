"""The loads that keep the warehouse layers current.

* ``full_load``: replace raw with a bar snapshot, rebuild all core history from it, publish
  the mart.
* ``incremental_load``: replace raw with a fresh snapshot, summarise the delta days (yesterday,
  or ``since`` .. yesterday for a backfill) and upsert or append them into core, then publish.
* ``payload_full_load``, ``payload_load``: the same from raw quote-service responses, with
  strict or quarantining validation.
* ``archive_load``: add the bars of responses to raw instead of replacing it, and refresh the days
  they belong to.

Every summary is computed from the raw layer as stored, so lineage is cut at each layer and
a retried stage re-reads committed files rather than recomputing the upstream plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.operators.bars import counted_bars
from quoteflow.operators.daily import daily_summary, delta_window
from quoteflow.operators.history import KEY, upsert_history
from quoteflow.operators.mart import latest_mart, refreshed_mart, with_company
from quoteflow.operators.payloads import (
    accepted_bars, judge_payloads, latest_payload_bars, rejected_fetches,
)
from quoteflow.plans.load_history import LoadRecord
from quoteflow.plans.warehouse import Warehouse
from quoteflow.plans.workspace import fresh_root, stored_once
from quoteflow.schemas import BARS, CORE, PAYLOAD_BARS, QUARANTINE


class CoreExistsError(RuntimeError):
    """A full load would discard existing core history and was not allowed to."""


class RejectedPayloadsError(RuntimeError):
    """A strict load found invalid payloads and wrote nothing.

    ``rejects`` names every one of them: ``fetch_id, ticker, fetched_at, reason``. ``folder`` holds
    the same rows for whoever looks into the failure after the session has ended.
    """

    def __init__(self, rejects: DataFrame, total: int, folder: str):
        self.rejects, self.total, self.folder = rejects, total, folder
        super().__init__(f"{total} payload(s) rejected; the Parquet folder {folder} names each with its reason")


def labelled_core(warehouse: Warehouse) -> DataFrame:
    """Core history as stored, labelled with the warehouse's current names."""
    return with_company(warehouse.core.read(), warehouse.names.read())


def publish_mart(warehouse: Warehouse) -> DataFrame:
    """Replace the mart as a whole with each ticker's latest core day; return it as stored."""
    warehouse.mart.replace(latest_mart(warehouse.core.read(), warehouse.names.read()))
    return warehouse.mart.read()


def refresh_mart(warehouse: Warehouse, changed: DataFrame, replaced: bool = True) -> DataFrame:
    """Bring the mart up to date after ``changed`` days were written to core; return it as stored.

    Reads the published mart, which has one row per ticker, and the changed days; only a warehouse
    without a mart has its whole core read. ``replaced`` as for ``refreshed_mart``.
    """
    if not warehouse.mart.exists():
        return publish_mart(warehouse)
    fresh = refreshed_mart(warehouse.mart.read(), changed, warehouse.names.read(), replaced)
    warehouse.mart.replace(stored_once(fresh, "mart"))
    return warehouse.mart.read()


def _raw_bars(warehouse: Warehouse) -> DataFrame:
    return warehouse.raw.read().select(*BARS.fieldNames())


def full_load(bars: DataFrame, names: DataFrame, warehouse: Warehouse, ties: str = "earliest",
              overwrite: bool = False) -> DataFrame:
    """Replace raw with ``bars``, rebuild core from it and publish; returns labelled core.

    Without ``overwrite`` an existing core makes the load fail before anything is written.
    """
    if warehouse.core.exists() and not overwrite:
        raise CoreExistsError(f"core history exists under {warehouse.root}; pass overwrite=True")
    with LoadRecord(warehouse) as record:
        with record.replacing("raw"):
            warehouse.raw.replace(bars, gather=False)
        warehouse.names.replace(names)
        summary = daily_summary(counted_bars(_raw_bars(warehouse)), ties)
        with record.replacing("core"):
            warehouse.core.replace(with_company(summary, names))
        with record.replacing("mart"):
            publish_mart(warehouse)
    return labelled_core(warehouse)


def incremental_load(bars: DataFrame, names: DataFrame, warehouse: Warehouse, as_of, since=None,
                     mode: str = "upsert", ties: str = "earliest") -> DataFrame:
    """Daily (or backfill) load; returns labelled core.

    ``mode="upsert"`` replaces the stored rows of every delta ticker-day and rewrites only the
    days touched, so rerunning it changes nothing; ``mode="append"`` adds the delta rows as
    the historical job did, duplicates included. An empty delta changes neither core nor mart.
    """
    if mode not in ("upsert", "append"):
        raise ValueError(f"mode must be 'upsert' or 'append', got {mode!r}")
    with LoadRecord(warehouse) as record:
        with record.replacing("raw"):
            warehouse.raw.replace(bars, gather=False)
        warehouse.names.replace(names)
        raw = delta_window(warehouse.raw.read(with_partitions=True), as_of, since)
        summary = daily_summary(counted_bars(raw.select(*BARS.fieldNames())), ties)
        delta = stored_once(with_company(summary, names), "delta")
        if delta.isEmpty():
            return labelled_core(warehouse)
        if mode == "append":
            record.merged(mode, None, delta)
            warehouse.core.append(delta)
        else:
            stored = delta_window(warehouse.core.read(with_partitions=True), as_of, since, ts="date").drop("day")
            record.merged(mode, stored.join(delta, KEY, "left_semi"), delta)
            warehouse.core.replace_partitions(upsert_history(stored, delta))
        with record.replacing("mart"):
            refresh_mart(warehouse, delta, replaced=mode == "upsert")
    return labelled_core(warehouse)


def load_payloads(payloads: DataFrame, warehouse: Warehouse, on_error: str = "fail") -> DataFrame:
    """Validate payloads and replace raw with their bars; returns raw as stored.

    ``on_error="fail"``: any rejected payload raises ``RejectedPayloadsError`` naming all
    of them, and no layer is written. ``on_error="quarantine"``: the rejects are appended to
    the quarantine layer, once per fetch, with their reason and the valid payloads still load.
    """
    if on_error not in ("fail", "quarantine"):
        raise ValueError(f"on_error must be 'fail' or 'quarantine', got {on_error!r}")
    judged = stored_once(judge_payloads(payloads), "judged-payloads")
    rejects = rejected_fetches(judged)
    if on_error == "quarantine":
        quarantine(rejects, warehouse)
    elif not rejects.isEmpty():
        folder = fresh_root(warehouse.spark, "rejected-payloads")
        rejects.write.parquet(folder)
        rejects = warehouse.spark.read.schema(QUARANTINE).parquet(folder)
        raise RejectedPayloadsError(rejects, rejects.count(), folder)
    warehouse.raw.replace(accepted_bars(judged))
    return warehouse.raw.read()


def quarantine(rejects: DataFrame, warehouse: Warehouse) -> None:
    """Set rejected fetches aside, each once however often it is loaded."""
    known = warehouse.quarantine.read().select("fetch_id")
    warehouse.quarantine.append(rejects.join(known, "fetch_id", "left_anti"))


def payload_full_load(payloads: DataFrame, names: DataFrame, warehouse: Warehouse,
                      overwrite: bool = False) -> DataFrame:
    """Full load from responses: quarantine bad payloads, load the good ones' bars to raw,
    keep the newest fetch of each minute, rebuild core and publish; returns labelled core."""
    if warehouse.core.exists() and not overwrite:
        raise CoreExistsError(f"core history exists under {warehouse.root}; pass overwrite=True")
    load_payloads(payloads, warehouse, on_error="quarantine")
    warehouse.names.replace(names)
    current = latest_payload_bars(warehouse.raw.read().select(*PAYLOAD_BARS.fieldNames()))
    warehouse.core.replace(with_company(daily_summary(counted_bars(current)), names))
    publish_mart(warehouse)
    return labelled_core(warehouse)


def refresh_days(bars: DataFrame, warehouse: Warehouse) -> None:
    """Summarise anew the ticker-days that ``bars``, now in raw, belong to; update core and mart.

    Reads and rewrites only the partitions that hold these days.
    """
    touched = bars.select("ticker", F.to_date("ts").alias("day")).distinct()
    day_bars = warehouse.raw.read_around(bars).join(touched, ["ticker", "day"], "left_semi")
    fresh = daily_summary(counted_bars(day_bars.select(*BARS.fieldNames())))
    changed = stored_once(with_company(fresh, warehouse.names.read()), "changed-days")
    stored = warehouse.core.read_around(changed).select(*CORE.fieldNames())
    warehouse.core.replace_partitions(upsert_history(stored, changed))
    refresh_mart(warehouse, changed)


def archive_load(payloads: DataFrame, names: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the bars of landed responses to the raw layer, which keeps all it has; returns labelled core.

    Of the bars that ``payloads`` hold for a minute only the newest is added, and none that an earlier
    load added, so a second load of the same responses changes nothing. Rejected fetches are set
    aside once. Minutes that the service no longer delivers stay in raw.
    """
    judged = stored_once(judge_payloads(payloads), "judged-payloads")
    quarantine(rejected_fetches(judged), warehouse)
    warehouse.names.replace(names)
    landed = stored_once(latest_payload_bars(accepted_bars(judged)), "landed-bars")
    if not landed.isEmpty():
        delivery = ["fetch_id", "ticker", "ts"]
        known = warehouse.raw.read_around(landed).select(*delivery)
        warehouse.raw.append(stored_once(landed.join(known, delivery, "left_anti"), "new-bars"))
        refresh_days(landed, warehouse)
    return labelled_core(warehouse)


def replay_nightly_loads(payloads: DataFrame, names: DataFrame, warehouse: Warehouse,
                         run_hour: int = 1) -> DataFrame:
    """Core as nightly loads leave it that each add only the day before; returns it as stored.

    The run for a day starts at ``run_hour`` on the next day and sees what has landed before. Which
    responses a run sees depends only on a bar's day, so all runs are one filter and one summary.
    """
    judged = stored_once(judge_payloads(payloads), "judged-payloads")
    quarantine(rejected_fetches(judged), warehouse)
    run_at = F.to_date("ts").cast("timestamp_ntz") + F.make_dt_interval(F.lit(1), F.lit(run_hour))
    seen = latest_payload_bars(accepted_bars(judged.where(F.col("landed_at") < run_at)))
    warehouse.names.replace(names)
    warehouse.core.replace(with_company(daily_summary(counted_bars(seen)), names))
    publish_mart(warehouse)
    return warehouse.core.read()


def relabel(names: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Make ``names`` the warehouse's company names, in all stored history and in the mart.

    Returns labelled core."""
    warehouse.names.replace(names)
    warehouse.core.replace_partitions(labelled_core(warehouse))
    publish_mart(warehouse)
    return labelled_core(warehouse)
