"""Keep core and mart current as payload files land, with Structured Streaming.

The landing folder is read as a file stream (oldest files first) and each micro-batch runs
``refresh_batch`` through ``foreachBatch``:

1. parse and validate the batch's payloads; rejects not yet quarantined are added there;
2. merge the accepted bars into the stream's current bars, where per ticker and minute the
   newest fetch wins (then the highest fetch id), so a late file never displaces newer bars;
3. recompute the summaries of exactly the ticker-days the batch touched and upsert them into core;
4. bring the mart up to date from these summaries and replace it as a whole.

Bars and core are split by day and ticker bucket. A batch reads and rewrites only the partitions it
has bars for: their names are literals in the filter, so the cost of a batch follows from what
landed and not from what is stored.

Every step is a deterministic function of the landed files, so a batch re-run after a
failure, or a file landing twice, leaves the same state. Progress lives in the stream's
checkpoint, so a restarted stream processes only files it has not seen, and with
``availableNow`` a restart with nothing new runs no batch at all.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.operators.payloads import (
    accepted_bars, judge_payloads, latest_payload_bars, rejected_fetches,
)
from quoteflow.plans.loads import labelled_core, quarantine, refresh_days
from quoteflow.plans.warehouse import Layer, Warehouse, by_day
from quoteflow.schemas import CORE, PAYLOAD_BARS, PAYLOADS

# Tickers are spread over this many buckets inside each day of bars and core, so a batch rewrites
# the tickers around those it touched rather than whole days.
BUCKETS = 16


class StreamWarehouse(Warehouse):
    """A warehouse whose raw layer holds the current bar of every ticker and minute."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        super().__init__(spark, root)
        bucket = F.pmod(F.xxhash64("ticker"), F.lit(buckets)).cast("int"), T.IntegerType()
        self.raw = Layer(spark, f"{self.root}/current_bars", PAYLOAD_BARS, {**by_day("ts"), "bucket": bucket})
        self.core = Layer(spark, f"{self.root}/core", CORE, {**by_day("date"), "bucket": bucket})


def refresh_batch(batch: DataFrame, warehouse: StreamWarehouse) -> None:
    """Fold one micro-batch of landed payload rows into the warehouse."""
    judged = judge_payloads(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine(rejected_fetches(judged), warehouse)
        bars = accepted_bars(judged)
        if bars.isEmpty():
            return
        stored = warehouse.raw.read_around(bars).select(*PAYLOAD_BARS.fieldNames())
        warehouse.raw.replace_partitions(latest_payload_bars(stored.unionByName(bars)))
        refresh_days(bars, warehouse)
    finally:
        judged.unpersist()


def stream_load(spark: SparkSession, landing: str, names: DataFrame, warehouse: StreamWarehouse,
                checkpoint: str, files_per_batch: int = None, available_now: bool = True):
    """Start the refresh over the landing folder; returns the ``StreamingQuery``.

    ``names`` becomes the warehouse's ticker names. With ``available_now`` the query
    processes what has landed and stops; otherwise it keeps polling.
    """
    warehouse.names.replace(names)
    reader = spark.readStream.schema(PAYLOADS).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(landing)
        .writeStream.foreachBatch(lambda df, _epoch: refresh_batch(df, warehouse))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_core(warehouse: StreamWarehouse) -> DataFrame:
    """Core as the refresh keeps it, labelled with the warehouse's names."""
    return labelled_core(warehouse)
