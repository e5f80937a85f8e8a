"""A record of what each load did to the warehouse: which days of which layer, and how many rows.

Loads of a warehouse with ``record_loads`` count rows by day around each write and append the counts
to the warehouse's ``load_history`` layer, one version per load. Layers split by day are counted
from their files' metadata. The counts that pass through Spark's driver are one number per day.
"""

from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.functions.time import midnight
from quoteflow.plans.warehouse import Layer, Warehouse
from quoteflow.schemas import LOAD_HISTORY

_DAY = {"raw": "day", "core": "day", "mart": "to_date(date)"}


def _by_day(rows: DataFrame, day: str = "to_date(date)") -> dict:
    return {r.day: r.n for r in rows.groupBy(F.expr(day).alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()}


class LoadRecord:
    """Collects what one load does and stores it at the end, also when the load fails half-way."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.changes = warehouse, []

    def __enter__(self):
        return self

    def __exit__(self, *_):
        if not self.changes:
            return
        history = self.warehouse.load_history
        version = (history.read().agg(F.max("version")).first()[0] or 0) + 1
        counted = self.warehouse.spark.createDataFrame(
            [(layer, day, kind, gone, come) for layer, kind, removed, added in self.changes
             for day in removed.keys() | added.keys()
             for gone, come in [(removed.get(day, 0), added.get(day, 0))]],
            "layer string, day date, kind string, rows_removed bigint, rows_added bigint",
        )
        history.append(counted.select("*", F.lit(version).alias("version"), midnight("day").alias("date")))

    def _stored(self, layer: str) -> dict:
        stored: Layer = getattr(self.warehouse, layer)
        return _by_day(stored.read(with_partitions=True), _DAY[layer])

    @contextmanager
    def replacing(self, layer: str):
        """Around a write that replaces all rows of ``layer``."""
        if not self.warehouse.record_loads:
            yield
            return
        removed = self._stored(layer)
        yield
        self.changes.append((layer, "replace", removed, self._stored(layer)))

    def merged(self, kind: str, removed: DataFrame | None, added: DataFrame) -> None:
        """Core is about to lose the rows ``removed`` and to gain the rows ``added``."""
        if self.warehouse.record_loads:
            self.changes.append(("core", kind, _by_day(removed) if removed else {}, _by_day(added)))
