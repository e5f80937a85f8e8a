"""Recurring refresh: landed payload files processed as a stream."""

from quoteflow.streaming.refresh import StreamWarehouse, refresh_batch, stream_load

__all__ = ["StreamWarehouse", "refresh_batch", "stream_load"]
