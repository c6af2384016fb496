"""Time helpers for UTC wall-clock TIMESTAMP_NTZ columns.

Bounds are built from strings or Python values and cast to TIMESTAMP_NTZ, so
no session time zone enters any comparison. Streaming windows need an instant;
``instant`` maps a wall-clock value to the instant it names in UTC and
``wall_clock`` maps back, both exactly and independent of the session zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def epoch() -> Column:
    """1970-01-01 00:00:00 as TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_datetime(value) -> _dt.datetime | None:
    if value is None or isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def as_date(value) -> _dt.date | None:
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value)[:10])


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal; None gives NULL, with which no comparison holds."""
    return F.lit(None if value is None else as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def day_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def midnight(day) -> _dt.datetime:
    d = as_date(day)
    return _dt.datetime(d.year, d.month, d.day)


def day_of(ts: Column) -> Column:
    return F.to_date(ts)


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock value, from its date and time parts."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (days * 86_400_000_000 + F.hour(ts).cast("bigint") * 3_600_000_000
            + F.minute(ts).cast("bigint") * 60_000_000 + (seconds * 1_000_000).cast("bigint"))


def instant(ts: Column) -> Column:
    """The TIMESTAMP instant named by a UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_micros(epoch_micros(ts))


def wall_clock(ts: Column) -> Column:
    """The UTC wall-clock TIMESTAMP_NTZ of a TIMESTAMP instant."""
    seconds = (F.unix_micros(ts) / F.lit(1_000_000)).cast("decimal(18,6)")
    return epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def epoch_seconds(ts: Column) -> Column:
    return F.floor(epoch_micros(ts) / 1_000_000)


def in_days(ts: Column, first_day, last_day) -> Column:
    """first_day <= date(ts) <= last_day, written as a range on ts so it reaches the scan; no row has a NULL bound's days."""
    if first_day is None or last_day is None:
        return F.lit(False)
    start = midnight(first_day)
    end = midnight(last_day) + _dt.timedelta(days=1)
    return (ts >= ntz(start)) & (ts < ntz(end))
