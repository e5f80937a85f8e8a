"""Where jobs that write layers put them when the caller names no warehouse root.

Output goes under the session's checkpoint directory, the shared folder a cluster names in
``spark.checkpoint.dir`` and that every executor can reach. A cluster session without one is
an error, because executors cannot read each other's temporary folders. Only a local session
(one process, as in tests) gets a temporary folder of its own.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not base:
        if not runs_in_one_process(sc.master):
            raise RuntimeError(
                f"The session on {sc.master} has no shared folder: set spark.checkpoint.dir "
                "to a path that the driver and every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quoteflow-checkpoints-"))
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def runs_in_one_process(master: str) -> bool:
    return master == "local" or master.startswith("local[")


def stored_once(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for rows that several steps use."""
    path = fresh_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_root(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of a job."""
    return f"{checkpoint_root(spark)}/quoteflow/{purpose}-{uuid.uuid4().hex[:12]}"
