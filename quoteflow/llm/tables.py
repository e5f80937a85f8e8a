"""Reading the corpus tables, and keeping intermediate results where all executors see them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.plans.workspace import fresh_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet in the session's shared folder and read it back.

    Cuts the lineage: a lost executor costs a reread, not the work before it. The folder lies
    under ``spark.checkpoint.dir`` and goes when the cluster cleans that up, since the caller
    may still read the result after this returns.
    """
    path = fresh_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(id_column: str | Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to a fold, by the checksum of its id written as text."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.coalesce(F.crc32(column.cast("string")) % folds == fold, F.lit(False))


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def without_ids(documents: DataFrame, dropped: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Documents whose id is not in the one column of `dropped`; a null id always stays."""
    dropped = dropped.toDF("_dropped_id")
    return documents.join(dropped, documents[id_column] == dropped["_dropped_id"], "left_anti")
