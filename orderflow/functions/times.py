"""Date and time arithmetic on timezone-naive timestamps (`TIMESTAMP_NTZ`).

`date_trunc` and `timestampdiff` convert through the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def moment(timestamp: datetime) -> Column:
    """Return a `TIMESTAMP_NTZ` literal for a naive datetime."""
    if timestamp.tzinfo is not None:
        raise ValueError(f"times carry no zone, but got {timestamp}")
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Count whole `unit`s from `start` to `end`, computed exactly and truncated towards zero."""
    start, end = (
        F.col(column) if isinstance(column, str) else column for column in (start, end)
    )
    return F.call_function("div", end - start, F.lit(unit))


def period_index(timestamp: Column | str, unit: timedelta) -> Column:
    """Return the index of the `unit`-long period containing `timestamp`, counted from year 1."""
    return elapsed(moment(datetime.min), timestamp, unit)


def period_start(index: Column | str, unit: timedelta) -> Column:
    """Return the start timestamp of a period, given its index from `period_index`."""
    index = F.col(index) if isinstance(index, str) else index
    return moment(datetime.min) + F.lit(unit) * index


def day_of(timestamp: str) -> Column:
    """Return the date part of a timestamp."""
    return F.col(timestamp).cast("date")


def month_of(timestamp: str) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def quarter_of(timestamp: str) -> Column:
    """Return the first day of a timestamp's quarter."""
    return F.trunc(day_of(timestamp), "quarter")
