"""Continuous jobs: staging landed files as they arrive, counting fetches per day, and keeping
the warehouse current with every staged run. Each keeps its progress in a checkpoint folder,
so a stopped job resumes where it left off."""

from marquee.streaming.jobs import (
    FEED_SCHEMA,
    PAYLOAD_SCHEMA,
    daily_fetch_counts,
    feed_table_counts,
    incremental_refresh,
    refresh_from_staging,
    stream_feed_table,
    stream_ingest_feed,
    stream_ingest_payloads,
    stream_payload_table,
)

__all__ = [
    "FEED_SCHEMA",
    "PAYLOAD_SCHEMA",
    "daily_fetch_counts",
    "feed_table_counts",
    "incremental_refresh",
    "refresh_from_staging",
    "stream_feed_table",
    "stream_ingest_feed",
    "stream_ingest_payloads",
    "stream_payload_table",
]
