"""Time parsing and derived time columns.

Feed timestamps are text in the layout ``year-month-day hour:minute:second``
with a four-digit year and one or two digits in every other field. Parsing
builds a zone-less timestamp from the parts, so the session time zone never
changes a value, and anything else -- other layouts, fractions, impossible
dates or hours -- becomes null.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_TIMESTAMP_PATTERN = (
    r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
)

# Shift of the day by the hour of the incident: (shift_key, name, first hour, last hour).
FEED_TIMESTAMP_FORMAT = "yyyy-M-d H:m:s"

SHIFTS = [(1, "Night", 0, 7), (2, "Day", 8, 15), (3, "Evening", 16, 23)]

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_timestamp(text) -> Column:
    """Zone-less timestamp of a feed time text, or null when the text breaks the layout.

    The layout check is a regular expression; whether the text names a real
    date and time is decided by the lenient parser (which returns null rather
    than failing); the value itself comes from the zone-less parser, which
    only ever sees texts already known to be valid.
    """
    text = _col(text)
    valid = text.rlike(FEED_TIMESTAMP_PATTERN) & F.try_to_timestamp(text, F.lit(FEED_TIMESTAMP_FORMAT)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(FEED_TIMESTAMP_FORMAT)))


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-less timestamp, without any zone."""
    ts = _col(ts)
    return (
        F.unix_date(ts.cast("date")).cast("long") * SECONDS_PER_DAY
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def as_instant(ts) -> Column:
    """The instant whose UTC wall clock equals a zone-less timestamp (for watermarks)."""
    return F.timestamp_seconds(epoch_seconds(ts))


def as_wall_clock(instant) -> Column:
    """Inverse of :func:`as_instant`: the UTC wall clock of an instant, zone-less."""
    secs = F.unix_seconds(_col(instant))
    days = F.floor(secs / SECONDS_PER_DAY).cast("int")
    of_day = secs - days.cast("long") * SECONDS_PER_DAY
    day = F.date_from_unix_date(days)
    return F.make_timestamp_ntz(
        F.year(day),
        F.month(day),
        F.dayofmonth(day),
        (of_day / 3600).cast("int"),
        ((of_day % 3600) / 60).cast("int"),
        (of_day % 60).cast("int"),
    )


def local_time(value: datetime.datetime) -> Column:
    """A date and time as a zone-less timestamp, the same in every session time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_key(ts) -> Column:
    """``yyyyMMdd`` as an integer."""
    ts = _col(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def date_of_key(key) -> Column:
    """The date of a ``yyyyMMdd`` integer key."""
    key = _col(key)
    return F.make_date((key / 10000).cast("int"), ((key % 10000) / 100).cast("int"), key % 100)


def shift_key(ts) -> Column:
    """Hour 0-7 gives 1 (Night), 8-15 gives 2 (Day), otherwise 3 (Evening)."""
    hour = F.hour(_col(ts))
    return F.when(hour <= 7, 1).when(hour <= 15, 2).when(hour.isNotNull(), 3).cast("int")


def response_minutes(start, end) -> Column:
    """Whole minutes from start to end, truncated toward zero (-90 s gives -1)."""
    seconds = epoch_seconds(end) - epoch_seconds(start)
    return (seconds / 60).cast("int")


def is_breach(minutes, threshold_minutes: int = 40) -> Column:
    """SLA breach: strictly more whole minutes than the threshold."""
    return _col(minutes) > F.lit(threshold_minutes)


def month_key(ts) -> Column:
    """``yyyyMM`` as an integer: the half-open calendar month of a timestamp."""
    ts = _col(ts)
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def calendar_columns(day) -> list[Column]:
    """Date dimension columns of a date: key, weekday and month names, month, quarter, year."""
    day = _col(day)
    return [
        date_key(day).alias("date_key"),
        day.alias("full_date"),
        F.date_format(day, "EEEE").alias("day_of_week"),
        F.month(day).alias("month_number"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.quarter(day).alias("quarter_number"),
        F.year(day).alias("year_number"),
    ]
