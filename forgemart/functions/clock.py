"""Date and time arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone,
which shifts timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    lit,
    substring_index,
    trunc,
    try_subtract,
    unix_date,
)

TimestampLike = date | datetime | str

HOURS_PER_WEEK = 168


def timestamp_literal(ts: TimestampLike) -> Column:
    """Return the wall-clock time of ``ts`` as a ``timestamp_ntz`` literal; dates use midnight."""
    return lit(str(ts)).cast("timestamp_ntz")


def day_of(ts: Column | str) -> Column:
    """Cast a timestamp to its calendar date."""
    return (col(ts) if isinstance(ts, str) else ts).cast("date")


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(day_of(ts), "week")


def month_start(ts: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(ts), "month")


def month_label(ts: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return substring_index(day_of(ts).cast("string"), "-", 2)


def to_epoch_hour(ts: Column | str) -> Column:
    """Return the number of whole hours since 1970-01-01 00:00."""
    return unix_date(day_of(ts)).cast("bigint") * 24 + hour(ts)


def ceil_epoch_hour(ts: Column) -> Column:
    """Return the first epoch hour that starts at or after ``ts``."""
    return to_epoch_hour(ts - expr("INTERVAL 1 MICROSECOND")) + 1


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a ``to_epoch_hour`` value to the timestamp at the start of that hour."""
    return timestamp_literal("1970-01-01") + epoch_hour * expr("INTERVAL 1 HOUR")


def hour_bucket(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return from_epoch_hour(to_epoch_hour(ts))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating fractional seconds."""
    return try_subtract(end, start).cast("bigint")
