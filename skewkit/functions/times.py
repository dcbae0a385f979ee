"""Timestamps of the cluster history listing.

Times are text such as ``2026-03-09T07:19:17.927GMT``: UTC with milliseconds.
An unfinished attempt reports the end ``1969-12-31T23:59:59.999GMT`` (one
millisecond before the epoch), which means "no end".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GMT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSz"

# The end time the listing reports for an attempt that has not ended.
NO_END_TEXT = "1969-12-31T23:59:59.999GMT"


def parse_gmt_time(text: Column) -> Column:
    """Listing time text -> timestamp; null for null or unreadable text.

    The zone is part of the text, so the result does not depend on the
    session time zone.
    """
    return F.try_to_timestamp(text, F.lit(GMT_TIME_FORMAT))


def parse_end_time(text: Column) -> Column:
    """Like :func:`parse_gmt_time`, but the "no end" marker gives null."""
    return F.when(text != F.lit(NO_END_TEXT), parse_gmt_time(text))


def duration_sec(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` at millisecond precision; null if either is null."""
    return (F.unix_millis(end) - F.unix_millis(start)) / F.lit(1000.0)
