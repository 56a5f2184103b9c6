"""Readers for the job's inputs, always with declared schemas."""

from tickbars.sources.tables import (
    BAR_STORE_SCHEMA,
    CATALOG_SCHEMA,
    FEED_SCHEMA,
    read_bar_store,
    read_catalog,
    read_feed,
    stream_feed,
    table_path,
)

__all__ = [
    "BAR_STORE_SCHEMA",
    "CATALOG_SCHEMA",
    "FEED_SCHEMA",
    "read_bar_store",
    "read_catalog",
    "read_feed",
    "stream_feed",
    "table_path",
]
