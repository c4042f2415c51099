"""Clock arithmetic on zone-less event times.

Event times are ``timestamp_ntz``: wall-clock readings with no zone.  These
helpers compute epoch offsets from the calendar fields directly, so results
never depend on the session time zone or its daylight-saving rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from questline.config import TIME_FORMAT


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock time, truncated."""
    t = _c(ts)
    return (
        F.unix_date(F.to_date(t)).cast("long") * 86400
        + F.hour(t).cast("long") * 3600
        + F.minute(t).cast("long") * 60
        + F.second(t).cast("long")
    )


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock time."""
    t = _c(ts)
    second_fraction = (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    return (
        F.unix_date(F.to_date(t)).cast("long") * 86_400_000_000
        + F.hour(t).cast("long") * 3_600_000_000
        + F.minute(t).cast("long") * 60_000_000
        + second_fraction
    )


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end`` minus ``start``, each truncated to whole seconds first (0.9 s to 2.1 s is 2)."""
    return epoch_seconds(end) - epoch_seconds(start)


def hour_bucket(ts: Column | str) -> Column:
    """Hours since the epoch; equal-width buckets used to spread a character's events."""
    t = _c(ts)
    return F.unix_date(F.to_date(t)).cast("long") * 24 + F.hour(t).cast("long")


def format_time(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, the saved-record form of a login time."""
    return F.date_format(_c(ts), TIME_FORMAT)


def parse_time(text: Column | str) -> Column:
    """The inverse of :func:`format_time`; text that does not fit gives null."""
    t = _c(text)
    parses = F.try_to_timestamp(t, F.lit(TIME_FORMAT)).isNotNull()
    return F.when(parses, F.to_timestamp_ntz(t, F.lit(TIME_FORMAT)))
