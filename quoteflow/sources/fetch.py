"""Request series from the quote service, many at a time, and keep answers and failures apart.

The request is the one step that must run Python: it is network I/O. Requests are spread over a
bounded number of tasks, and each task keeps several of them under way. A request that fails is
repeated after a growing pause; one that fails for good is recorded with its cause and never lands
as a response. The transport is an argument, so endpoint, credentials, timeouts and rate limits
stay with the caller, and tests need no network.
"""

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.schemas import FETCH_FAILURES, PAYLOADS

#: Requests of a task that are prepared together; answers of one such group are in memory at a time.
_GROUP = 64

_OUTCOMES = T.StructType(PAYLOADS.fields + [
    T.StructField("attempts", T.IntegerType()), T.StructField("cause", T.StringType()),
    T.StructField("failed", T.BooleanType()),
])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class Answer:
    """What the service answered, character for character, and when."""

    body: str | None
    answered_at: dt.datetime = field(default_factory=_now)


@dataclass(frozen=True)
class Retries:
    """How often a request is tried, and the pause before the second attempt; it doubles each time."""

    attempts: int = 3
    first_pause: float = 1.0


def requests_for(tickers: DataFrame) -> DataFrame:
    """One request, ``fetch_id, ticker``, for each distinct ticker. Ids are new in every run."""
    return tickers.select("ticker").where(F.col("ticker").isNotNull()).distinct().select(
        F.shiftrightunsigned(F.xxhash64(F.uuid()), 1).alias("fetch_id"), "ticker")


def _ask(request: dict, transport: Callable[[dict], Answer], retries: Retries) -> tuple:
    """The outcome row of one request, after as many attempts as it takes and is allowed."""
    known = request["fetch_id"], request["ticker"]
    for attempt in range(1, retries.attempts + 1):
        try:
            answer = transport(request)
            return *known, answer.answered_at, answer.answered_at, answer.body, attempt, None, False
        except Exception as error:
            cause = f"{type(error).__name__}: {error}"
        if attempt < retries.attempts:
            time.sleep(retries.first_pause * 2 ** (attempt - 1))
    return *known, _now(), None, None, retries.attempts, cause, True


def fetch(requests: DataFrame, transport: Callable[[dict], Answer], folder: str, tasks: int = 8,
          at_once: int = 8, retries: Retries = Retries()) -> tuple[DataFrame, DataFrame]:
    """Send every request once and store what came of it; returns ``(answers, failures)`` of this run.

    ``transport`` takes a request, a row of ``requests`` as a dictionary, and returns an ``Answer``
    or raises. Up to ``tasks * at_once`` requests are under way together. Answers land as payload
    rows under ``answers_folder(folder)``, which a stream can read; failures go to a folder beside
    it. Nothing repeats a request that has been stored: every later step reads the stored rows.
    """
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(at_once) as threads:
            for batch in batches:
                for start in range(0, len(batch), _GROUP):
                    group = batch.iloc[start : start + _GROUP].astype(object).to_dict("records")
                    rows = list(threads.map(lambda request: _ask(request, transport, retries), group))
                    yield pd.DataFrame(rows, columns=_OUTCOMES.fieldNames(), dtype=object).astype(
                        {"fetched_at": "datetime64[us]", "landed_at": "datetime64[us]"})

    spark, run = requests.sparkSession, uuid.uuid4().hex[:12]
    requests.repartition(tasks).mapInPandas(send, _OUTCOMES).withColumn("run", F.lit(run)).write.mode(
        "append").partitionBy("failed", "run").parquet(folder)
    stored = spark.read.schema(T.StructType(_OUTCOMES.fields + [T.StructField("run", T.StringType())])).option(
        "basePath", folder).parquet(folder).where(F.col("run") == run)
    answers = stored.where(~F.col("failed")).select(*PAYLOADS.fieldNames())
    failures = stored.where("failed").withColumnRenamed("fetched_at", "failed_at").select(*FETCH_FAILURES.fieldNames())
    return answers, failures


def answers_folder(folder: str) -> str:
    """Where ``fetch`` lands the responses of all runs into ``folder``."""
    return f"{folder.rstrip('/')}/failed=false"
