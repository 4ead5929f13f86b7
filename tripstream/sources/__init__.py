"""Typed readers for the feeds and the sinks that write job results."""

from tripstream.sources.feeds import (
    feed_path,
    read_block_words,
    read_fares,
    read_feed,
    read_keyed_events,
    read_rides,
    read_text_lines,
    read_word_events,
    split_valid,
)
from tripstream.sources.sinks import read_table, replace_table, write_growing_texts, write_lines, write_table

__all__ = [
    "feed_path",
    "read_block_words",
    "read_fares",
    "read_feed",
    "read_keyed_events",
    "read_rides",
    "read_text_lines",
    "read_word_events",
    "split_valid",
    "read_table",
    "replace_table",
    "write_growing_texts",
    "write_lines",
    "write_table",
]
