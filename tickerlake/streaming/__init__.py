"""Incremental versions of the bar-ingest jobs on Structured Streaming."""

from tickerlake.streaming.bars import (
    StreamTables,
    bar_stream,
    read_duplicate_keys,
    read_kept_bars,
    read_latest_quotes,
    read_stream_prices,
    run_bar_streams,
)

__all__ = [
    "StreamTables",
    "bar_stream",
    "read_duplicate_keys",
    "read_kept_bars",
    "read_latest_quotes",
    "read_stream_prices",
    "run_bar_streams",
]
