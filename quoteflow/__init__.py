"""Intraday market-data warehouse on Spark.

Quote-service payloads are flattened into one-minute bars (raw layer), rolled up into one
summary per ticker and day (core layer), and published as each ticker's latest day (mart).
Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own relational
operators, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
