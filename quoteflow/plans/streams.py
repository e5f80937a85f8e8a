"""Jobs that run the recurring refresh over landed payloads.

The payloads table is written as landing files, split by the day they landed, and the refresh
then reads these as a stream. Its result does not depend on how the files fall into batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.plans.payloads import PAYLOAD_REJECTS_SQL
from quoteflow.plans.runs import PAYLOAD_FULL_LOAD_SQL
from quoteflow.plans.workspace import fresh_root
from quoteflow.sources import read_payloads, read_tickers
from quoteflow.streaming.refresh import StreamWarehouse, stream_core, stream_load

RESTART_AT = "2026-03-15 00:00:00"
FILES_PER_BATCH = 64


def land_files(payloads: DataFrame, landing: str) -> None:
    """Add payload rows to the landing folder, the rows of a landed day together."""
    payloads.withColumn("landed_on", F.to_date("landed_at")).hint("rebalance", "landed_on").write.mode(
        "append").partitionBy("landed_on").parquet(landing)


def _refreshed(spark: SparkSession, tables_dir: str, parts: list[DataFrame]) -> StreamWarehouse:
    """The warehouse after the refresh ran once for each part, resuming from its checkpoint."""
    root = fresh_root(spark, "stream")
    warehouse = StreamWarehouse(spark, f"{root}/warehouse")
    names = read_tickers(spark, tables_dir)
    for part in parts:
        land_files(part, f"{root}/landing")
        stream_load(
            spark, f"{root}/landing", names, warehouse, f"{root}/checkpoint", FILES_PER_BATCH
        ).awaitTermination()
    return warehouse


def stream_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Core as the refresh leaves it once every landed file is processed."""
    return stream_core(_refreshed(spark, tables_dir, [read_payloads(spark, tables_dir)]))


def stream_restart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same core when the refresh stops half-way and resumes with the files landed since."""
    payloads = read_payloads(spark, tables_dir)
    early = F.coalesce(F.col("landed_at") < F.lit(RESTART_AT).cast("timestamp_ntz"), F.lit(False))
    return stream_core(_refreshed(spark, tables_dir, [payloads.where(early), payloads.where(~early)]))


def stream_mart_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart that the refresh keeps: each ticker's latest day."""
    return _refreshed(spark, tables_dir, [read_payloads(spark, tables_dir)]).mart.read()


def stream_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected payloads that the refresh set aside, once per fetch."""
    return _refreshed(spark, tables_dir, [read_payloads(spark, tables_dir)]).quarantine.read()


STREAM_LOAD_SQL = PAYLOAD_FULL_LOAD_SQL
STREAM_MART_SQL = f"""
SELECT date, ticker, company, day_volume, day_open, day_close, diff_exchange,
       max_volume_interval, high_interval, low_interval
FROM ({STREAM_LOAD_SQL}) c
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1"""
STREAM_QUARANTINE_SQL = PAYLOAD_REJECTS_SQL
