"""Readers for the landed Parquet tables, always with a declared schema.

A table ``name`` lives at ``{tables_dir}/{name}.parquet`` (a file or a folder of files).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quoteflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read one landed table with ``schema``; columns the schema lacks are not read."""
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bars", schemas.BARS)


def read_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "payloads", schemas.PAYLOADS)


def read_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tickers", schemas.TICKERS)


def read_ticker_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticker_updates", schemas.TICKER_UPDATES)


def read_day_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored core history written by earlier loads, company label included."""
    return read_table(spark, tables_dir, "day_summaries", schemas.CORE)
