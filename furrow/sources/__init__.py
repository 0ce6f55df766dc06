"""Raw-layer access and daily dump loaders."""

from furrow.sources.raw import (
    FEED_TABLES,
    RawLayer,
    dumps_up_to,
    lookback_window,
    read_table,
    scan_all_dumps,
    scan_recent_dumps,
    table_path,
)

__all__ = [
    "FEED_TABLES",
    "RawLayer",
    "dumps_up_to",
    "lookback_window",
    "read_table",
    "scan_all_dumps",
    "scan_recent_dumps",
    "table_path",
]
