"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc`` and ``timestampdiff`` use the session time zone and shift timestamps that fall into a
daylight-saving gap. These expressions do not.
"""

import datetime
import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, make_dt_interval, to_date, unix_date

MICROS_PER_MINUTE = 60_000_000

# The cutoff for each day is 01:00 on the next day.
_CUTOFF_HOUR = 25


def date_literal(date: datetime.date) -> Column:
    """Build a date literal. Unlike ``lit``, this supports years before 1000, which a faulty clock may report."""
    return lit(date.isoformat()).cast("date")


def date_array(dates: Iterable[datetime.date]) -> Column:
    """Build a sorted constant array of dates, passed to Spark as a single literal regardless of its size."""
    return from_json(
        lit(json.dumps([date.isoformat() for date in sorted(dates)])), "array<date>"
    )


def minutes(count: Column | int) -> Column:
    return make_dt_interval(mins=lit(count))


def at_hour(date: Column, hour: Column | int) -> Column:
    """Return the timestamp ``hour`` hours after the start of ``date``."""
    return date.cast("timestamp_ntz") + make_dt_interval(hours=lit(hour))


def cutoff_time(date: Column) -> Column:
    """Return the cutoff for ``date``. Readings received at or after it are too late for that day's load."""
    return at_hour(date, _CUTOFF_HOUR)


def last_closed_date(now: Column) -> Column:
    """Return the latest date whose :func:`cutoff_time` is at or before ``now``."""
    return to_date(now - minutes(60 * _CUTOFF_HOUR))


def utc_time(instant: Column) -> Column:
    """Convert an instant, such as a file's modification time, to a timezone-naive UTC timestamp."""
    return lit("1970-01-01").cast("timestamp_ntz") + make_dt_interval(
        secs=instant.cast("decimal(18, 6)")
    )


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(20, 6)") * 1_000_000).cast("bigint")


def hours_since_epoch(timestamp: Column) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return unix_date(to_date(timestamp)) * 24 + F.hour(timestamp)
