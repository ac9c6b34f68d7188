"""Incremental and streaming forms of the counting and extremes jobs.

Both keep their result in a :mod:`keyed table <linetally.streaming.keyed_table>`
folder: each update writes its own aggregate and then publishes it with a
small commit file, so readers see either the old or the new table and a rerun
of a failed update changes nothing twice.
"""

from linetally.streaming.incremental import (
    daily_access_count_incremental,
    merge_count_tables_incremental,
    yearly_extremes_incremental,
)
from linetally.streaming.keyed_table import latest_commit, read_current
from linetally.streaming.continuous import (
    daily_access_count_stream,
    read_line_stream,
    word_count_stream,
    yearly_extremes_stream,
)

__all__ = [
    "daily_access_count_incremental",
    "daily_access_count_stream",
    "latest_commit",
    "merge_count_tables_incremental",
    "read_current",
    "read_line_stream",
    "word_count_stream",
    "yearly_extremes_incremental",
    "yearly_extremes_stream",
]
