"""Where data comes from and where results go: feed, archive, subscriptions, sinks."""

from postlens.sources.feed import (
    ARCHIVE_TABLE,
    FEED_TABLE,
    RAW_SCHEMA,
    SUBSCRIPTIONS_TABLE,
    read_archive,
    read_feed,
    read_feed_stream,
    read_subscriptions,
    table_path,
)
from postlens.sources.sinks import (
    latest_version,
    new_output_dir,
    read_latest,
    work_root,
    write_ordered_text,
    write_version,
)

__all__ = [
    "ARCHIVE_TABLE",
    "FEED_TABLE",
    "RAW_SCHEMA",
    "SUBSCRIPTIONS_TABLE",
    "latest_version",
    "new_output_dir",
    "read_archive",
    "read_feed",
    "read_feed_stream",
    "read_latest",
    "read_subscriptions",
    "table_path",
    "work_root",
    "write_ordered_text",
    "write_version",
]
