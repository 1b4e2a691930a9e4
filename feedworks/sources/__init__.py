"""Feed sources: the envelope schema and batch/stream readers."""

from feedworks.sources.feeds import (
    ENVELOPE,
    ENVELOPE_COLUMNS,
    FEEDS,
    feed_path,
    read_feed,
    read_feed_stream,
)

__all__ = ["ENVELOPE", "ENVELOPE_COLUMNS", "FEEDS", "feed_path", "read_feed", "read_feed_stream"]
