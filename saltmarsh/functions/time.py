"""Time expressions that never depend on the session time zone.

Timestamps are instants. Calendar dates, deadlines and text parsing are done
in UTC with integer arithmetic on epoch microseconds, so results are the same
whatever ``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_SECOND = 1_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp; NULL stays NULL."""
    micros = F.unix_micros(_c(ts))
    whole_days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(whole_days.cast("int"))


def due_at(date: Column | str, days_after: int = 1, hour: int = 1) -> Column:
    """Instant ``date + days_after`` at ``hour``:00 UTC, e.g. the D+1 01:00 deadline."""
    micros = (F.unix_date(_c(date)).cast("long") + F.lit(days_after)) * F.lit(MICROS_PER_DAY) + F.lit(
        hour * MICROS_PER_HOUR
    )
    return F.timestamp_micros(micros)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double (negative when end is earlier)."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(float(MICROS_PER_SECOND))


def parse_utc_text(text: Column | str) -> Column:
    """Parse run-log timestamp text as a UTC instant; NULL when unreadable.

    Accepts ISO 8601 with an explicit offset (``2025-09-24T00:25:03.621684+00:00``)
    and the offset-less ``2025-09-24 00:25:03.621684``, which is read as UTC.
    Fractions of 0 to 6 digits are accepted.
    """
    t = F.trim(_c(text))
    iso = F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]XXX"))
    plain = F.try_to_timestamp(
        F.concat(t, F.lit("+00:00")),
        F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]XXX"),
    )
    return F.coalesce(iso, plain)


def days_before(as_of: Column | str, days: Column | str | int) -> Column:
    """``as_of`` minus a per-row number of days."""
    days = F.lit(days) if isinstance(days, int) else _c(days)
    return F.date_sub(_c(as_of), days.cast("int"))


def offset_timestamp(base: Column | str, seconds: Column | str | int) -> Column:
    """``base`` plus a number of seconds."""
    seconds = F.lit(seconds) if isinstance(seconds, int) else _c(seconds)
    return F.timestamp_micros(F.unix_micros(_c(base)) + seconds.cast("long") * F.lit(MICROS_PER_SECOND))


def iso_utc_text(ts: Column | str) -> Column:
    """ISO 8601 text of an instant in UTC, e.g. ``2025-10-08T06:01:02.123456+00:00``."""
    micros = F.unix_micros(_c(ts))
    in_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(((micros - in_day) / F.lit(MICROS_PER_DAY)).cast("int"))
    secs = (in_day / F.lit(MICROS_PER_SECOND)).cast("long")
    text = F.format_string(
        "%sT%02d:%02d:%02d.%06d+00:00",
        F.date_format(day, "yyyy-MM-dd"),
        (secs / 3600).cast("int"),
        F.pmod(secs / 60, F.lit(60)).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"),
        F.pmod(in_day, F.lit(MICROS_PER_SECOND)).cast("int"),
    )
    return F.when(micros.isNotNull(), text)
