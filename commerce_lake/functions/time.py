"""Calendar helpers on TIMESTAMP_NTZ columns, free of session time zone effects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_key(ts: Column) -> Column:
    """Integer yyyyMM of a timestamp; NULL stays NULL."""
    return (F.year(ts) * 100 + F.month(ts)).cast("int")


def day_diff(start: Column, end: Column) -> Column:
    """Calendar days from the date of `start` to the date of `end`."""
    return F.datediff(F.to_date(end), F.to_date(start))


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from `start` to `end`, for TIMESTAMP_NTZ inputs."""
    return epoch_micros(end) - epoch_micros(start)


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from `start` to `end`."""
    return micros_between(start, end).cast("double") / F.lit(3_600_000_000.0)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock timestamp.

    Built from the calendar fields alone (day number, hour, minute, seconds
    with their fraction), so no session time zone or daylight-saving rule can
    change it; `timestamp_diff` would convert through the session zone.
    """
    day = F.unix_date(F.to_date(ts)).cast("long")
    seconds = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return (day * F.lit(86_400_000_000) + F.hour(ts).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts).cast("long") * F.lit(60_000_000) + seconds)


def ntz(value: str) -> Column:
    """A TIMESTAMP_NTZ literal from ISO text."""
    return F.lit(value).cast("timestamp_ntz")


def as_instant(ts: Column) -> Column:
    """A wall-clock TIMESTAMP_NTZ as the TIMESTAMP with the same digits in UTC.

    Event-time watermarks need TIMESTAMP; going through epoch microseconds
    avoids the session time zone, so no daylight-saving shift can move a row.
    """
    return F.timestamp_micros(epoch_micros(ts))


def as_wall_clock(instant: Column) -> Column:
    """Inverse of `as_instant`: the UTC digits of a TIMESTAMP as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
