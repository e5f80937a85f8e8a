"""Warehouse layers as plain Parquet folders: raw bars, core summaries, the mart, names, quarantine.

Each layer is one folder that Spark writes and reads. A full replacement overwrites the folder; an
upsert overwrites only the days it holds, with Spark's dynamic partition overwrite, and may read
the layer it writes. Every read lists the folder anew, so readers see the last finished write.
"""

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow import schemas
from quoteflow.functions.time import day_of


@dataclass(frozen=True)
class Layer:
    """``schema`` columns, optionally partitioned by ``partitions`` (name -> (expression, type))."""

    spark: SparkSession
    path: str
    schema: T.StructType
    partitions: dict = field(default_factory=dict)
    sort_by: tuple = ("ticker",)

    def _stored_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [
            T.StructField(name, kind) for name, (_, kind) in self.partitions.items()
        ])

    def _files(self, folders: list[str] | None = None) -> DataFrame | None:
        """The stored files, of the named partition folders only if any are given; None without files."""
        reader, path = self.spark.read.schema(self._stored_schema()), self.path
        if folders:
            reader, path = reader.option("basePath", path), f"{path}/{{{','.join(folders)}}}"
        try:
            return reader.parquet(path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def exists(self) -> bool:
        return self._files() is not None

    def read(self, with_partitions: bool = False, folders: list[str] | None = None) -> DataFrame:
        """The rows of the layer with the declared schema; none when it was never written."""
        stored = self._files(folders)
        if stored is None:
            stored = self.spark.createDataFrame([], self._stored_schema())
        return stored if with_partitions else stored.select(*self.schema.fieldNames())

    def read_around(self, df: DataFrame) -> DataFrame:
        """The stored rows of the partitions that ``df`` has rows in, with the partition columns.

        Spark lists and opens only their folders. There are at most as many as the layer has folders
        for the days of ``df``.
        """
        names = list(self.partitions)
        values = df.select(*[e.alias(n) for n, (e, _) in self.partitions.items()]).distinct().collect()
        folder = F.concat_ws("/", *[F.col(n).cast("string") for n in names])
        found = F.col(names[0]).isin(sorted({v[0] for v in values}))
        if len(names) > 1:
            found = found & folder.isin(sorted("/".join(map(str, v)) for v in values))
        folders = sorted("/".join(f"{n}={value}" for n, value in zip(names, v)) for v in values)
        return self.read(with_partitions=True, folders=folders).where(found)

    def _writer(self, df: DataFrame, gather: bool = True):
        """Rows shaped for the layer and sorted within files; with ``gather`` those of a partition together."""
        rows = df.select(*[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in self.schema.fields
        ])
        names = list(self.partitions)
        if names:
            rows = rows.select("*", *[e.alias(n) for n, (e, _) in self.partitions.items()])
            rows = rows.hint("rebalance", *names) if gather else rows
        writer = rows.sortWithinPartitions(*names, *self.sort_by).write
        return writer.partitionBy(*names) if names else writer

    def replace(self, df: DataFrame, gather: bool = True) -> None:
        """Make ``df`` the whole content of the layer. ``df`` must not read the layer itself.

        Without ``gather`` no row is shuffled: each task writes a file for every partition it has rows
        of. That suits rows read from large files, whose tasks are few.
        """
        self._writer(df, gather).option("partitionOverwriteMode", "static").mode("overwrite").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Make ``df`` the whole content of every partition it holds; others stay as they are."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Add ``df`` to the layer."""
        self._writer(df).mode("append").parquet(self.path)


def by_day(column: str) -> dict:
    return {"day": (day_of(F.col(column)), T.DateType())}


class Warehouse:
    """The layers of one warehouse root.

    * ``raw``: landed bars (the superset schema of snapshot and payload bars), by day of ``ts``.
    * ``core``: daily summaries with the company names of the load that wrote them, by day.
    * ``names``: the current ticker-to-company dimension, which labels core and mart on read.
    * ``mart``: each ticker's latest day, replaced as a whole.
    * ``quarantine``: rejected payloads with their reason, once per fetch.
    * ``load_history``: what each load removed and added, kept when ``record_loads`` is set.
    """

    def __init__(self, spark: SparkSession, root: str, record_loads: bool = False):
        self.spark = spark
        self.record_loads = record_loads
        self.root = root.rstrip("/")
        self.raw = Layer(spark, f"{self.root}/raw", schemas.PAYLOAD_BARS, by_day("ts"), ("ticker", "ts"))
        self.core = Layer(spark, f"{self.root}/core", schemas.CORE, by_day("date"))
        self.names = Layer(spark, f"{self.root}/names", schemas.TICKERS)
        self.mart = Layer(spark, f"{self.root}/mart", schemas.MART)
        self.quarantine = Layer(spark, f"{self.root}/quarantine", schemas.QUARANTINE)
        self.load_history = Layer(
            spark, f"{self.root}/load_history", schemas.LOAD_HISTORY, sort_by=("version", "layer", "date"))
