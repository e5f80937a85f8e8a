"""Readers of the landed tables and connectors to outside systems."""

from quoteflow.sources.tables import (
    read_bars, read_day_summaries, read_payloads, read_table, read_ticker_updates, read_tickers,
)

__all__ = [
    "read_bars", "read_day_summaries", "read_payloads", "read_table", "read_ticker_updates",
    "read_tickers",
]
