"""Time conversions and epoch-aligned bucketing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracecraft.functions.text import ColumnLike, _col

DISPLAY_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# ISO-8601 date and time that names its zone: ``Z`` or a numeric offset.
_ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)\z"
_MICROS_PER_SECOND = 1_000_000


def to_micros(delta: dt.timedelta) -> int:
    return int(delta / dt.timedelta(microseconds=1))


def parse_event_time(raw: ColumnLike) -> Column:
    """Event time from text: epoch milliseconds when all digits, else ISO-8601 with zone.

    Anything else is null; a bad time never fails the query.
    """
    c = _col(raw)
    millis = F.when(c.rlike(r"^[0-9]+\z"), F.timestamp_millis(c.try_cast("bigint")))
    iso = F.when(c.rlike(_ISO_WITH_ZONE), F.try_to_timestamp(c))
    return F.coalesce(millis, iso)


def display_time(ts: ColumnLike) -> Column:
    """Render a timestamp in UTC the way the dashboard shows it, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), DISPLAY_FORMAT)


def parse_utc_text(text: ColumnLike, pattern: str = DISPLAY_FORMAT) -> Column:
    """Timestamp from zone-less text known to be UTC; unreadable text gives null."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit(" +0000")), F.lit(pattern + " Z"))


def add_interval(ts: ColumnLike, delta: dt.timedelta) -> Column:
    """Timestamp plus a fixed interval, as a native expression."""
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delta.total_seconds()))


def bucket_index(ts: ColumnLike, width: dt.timedelta) -> Column:
    """Number of the epoch-aligned bucket ``[k*width, (k+1)*width)`` holding ``ts``."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(to_micros(width))).cast("bigint")


def bucket_start(ts: ColumnLike, width: dt.timedelta) -> Column:
    """Start of the epoch-aligned bucket holding ``ts``."""
    return F.timestamp_micros(bucket_index(ts, width) * F.lit(to_micros(width)))


def index_start(index: ColumnLike, width: dt.timedelta) -> Column:
    """Start time of bucket number ``index``."""
    return F.timestamp_micros(_col(index) * F.lit(to_micros(width)))


def utc_date(ts: ColumnLike) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400 * _MICROS_PER_SECOND)).cast("int"))


SLICE_WIDTH = dt.timedelta(minutes=30)
HOUR = dt.timedelta(hours=1)
