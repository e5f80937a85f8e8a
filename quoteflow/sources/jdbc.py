"""Publish layers to a relational database and read them back in parallel, over JDBC.

Timestamps are read back zone-less (``preferTimestampNTZ``), so the values users see in the database
are the values in the warehouse. Databases differ in how they name text of any length: pass the name
as ``text_type`` (``TEXT``, ``CLOB``), or names longer than the default allows are refused on writing.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteflow.schemas import CORE


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict = None,
               text_type: str = "VARCHAR(32672)") -> None:
    """Replace ``table`` with ``df``, keeping the table's definition when it exists."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    writer = df.write.mode("overwrite").option("truncate", "true")
    if strings:
        writer = writer.option("createTableColumnTypes", ", ".join(f"{c} {text_type}" for c in strings))
    writer.jdbc(url, table, properties=properties or {})


def day_ranges(column: str, first: dt.date, last: dt.date, parts: int) -> list[str]:
    """SQL conditions that split a table by days into ``parts`` or fewer; each row meets exactly one.

    Rows outside the given days go to the first or the last part, and so do rows without a day.
    """
    days = (last - first).days + 1
    parts = max(1, min(parts, days))
    cuts = [f"TIMESTAMP '{first + dt.timedelta(days * i // parts)} 00:00:00'" for i in range(1, parts)]
    if not cuts:
        return ["1 = 1"]
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(cuts, cuts[1:])]
    return [f"{column} < {cuts[0]} OR {column} IS NULL", *inner, f"{column} >= {cuts[-1]}"]


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict = None,
              day_column: str = None, parts: int = 32) -> DataFrame:
    """Read ``table`` with zone-less timestamps.

    With ``day_column`` the table is read by ``parts`` tasks, each over a range of days, and a lost
    task repeats only its own range. Without it one task reads the table.
    """
    reader, properties = spark.read.option("preferTimestampNTZ", "true"), properties or {}
    if day_column is None:
        return reader.jdbc(url, table, properties=properties)
    span = f"(SELECT MIN({day_column}) AS first_day, MAX({day_column}) AS last_day FROM {table}) span"
    first, last = reader.jdbc(url, span, properties=properties).select(
        *[F.to_date(c) for c in ("first_day", "last_day")]).first()
    if first is None:
        return reader.jdbc(url, table, properties=properties)
    return reader.jdbc(url, table, predicates=day_ranges(day_column, first, last, parts), properties=properties)


def import_history(spark: SparkSession, url: str, tables: dict[str, str], properties: dict = None) -> DataFrame:
    """Core history from a database that keeps one summary table for each ticker.

    ``tables`` maps tickers to their tables. Each is read by day ranges; columns that a table lacks
    are null, and the ticker comes from the mapping, as the tables need not store it.
    """
    history = spark.createDataFrame([], CORE)
    for ticker, table in tables.items():
        stored = read_jdbc(spark, url, table, properties, day_column="date")
        history = history.unionByName(_as_core(stored, ticker))
    return history


def _as_core(stored: DataFrame, ticker: str) -> DataFrame:
    names = {c.lower(): c for c in stored.columns}
    return stored.select(*[
        (F.lit(ticker) if f.name == "ticker" else F.col(names[f.name]) if f.name in names else F.lit(None))
        .cast(f.dataType).alias(f.name) for f in CORE.fields
    ])
