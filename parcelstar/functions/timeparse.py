"""Validation and parsing of the event feed's date and time-of-day text.

The feed's ``event_time`` is text ``HH:mm:ss`` with an optional fraction of one to six digits.
Anything else -- blanks, ``24:00:00``, ``7:5``, ``12.30.00``, the word ``null``, an empty text --
is invalid and yields NULL keys and timestamps; nothing here raises on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A valid time of day: hour 00-23, minute and second 00-59, optional '.' and 1-6 digits, nothing
#: else (``\A``/``\z`` so that a trailing newline does not pass).
VALID_TIME_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?\z"

#: Microseconds per hour, the divisor that turns exact timestamp gaps into fractional hours.
MICROS_PER_HOUR = 3_600_000_000


def is_valid_time(text: Column) -> Column:
    """True for a valid time of day, false for anything else including NULL."""
    return F.coalesce(text.rlike(VALID_TIME_PATTERN), F.lit(False))


def is_whole_minute(text: Column) -> Column:
    """A valid time whose seconds are zero and whose fraction, if any, is all zeros."""
    return is_valid_time(text) & text.rlike(r"\A..:..:00(\.0{1,6})?\z")


def minute_of_day_key(text: Column, whole_minute_only: bool = False) -> Column:
    """Time-of-day key ``hour * 60 + minute + 1`` of a valid time, seconds dropped; else NULL.

    With ``whole_minute_only`` only times exactly on a minute get a key, which is how an exact
    match against a per-minute dimension behaves.
    """
    ok = is_whole_minute(text) if whole_minute_only else is_valid_time(text)
    key = (F.substring(text, 1, 2).cast("int") * 60 + F.substring(text, 4, 2).cast("int") + 1)
    return F.when(ok, key.cast("long"))


def combine_date_time(date: Column, text: Column) -> Column:
    """Naive timestamp of a date plus a valid time, fraction kept; NULL otherwise."""
    stamp = F.concat(date.cast("string"), F.lit(" "), text).cast("timestamp_ntz")
    return F.when(is_valid_time(text) & date.isNotNull(), stamp)


def micros_between(start: Column, end: Column) -> Column:
    """Exact signed microseconds from ``start`` to ``end`` (NULL if either is NULL)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Signed fractional hours from ``start`` to ``end``, exact to the microsecond."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def epoch_hour(ts: Column) -> Column:
    """A monotone whole-hour bucket number of a timestamp (NULL for NULL)."""
    return F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def truncate_to_hour(ts: Column) -> Column:
    """The naive timestamp at the start of ``ts``'s hour (``date_trunc`` would return a zoned
    timestamp)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))
