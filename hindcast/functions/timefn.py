"""Calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hindcast.config import LOCAL_UTC_OFFSET_HOURS

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(instant: Column | str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Calendar date of an instant in a fixed-offset zone (UTC+8 by default).

    Works on epoch microseconds with integer arithmetic, so the result is the
    same whatever ``spark.sql.session.timeZone`` is, and stays inside codegen.
    """
    micros = F.unix_micros(_col(instant))
    shifted = micros + F.lit(offset_hours * 3_600_000_000)
    days = (shifted - F.pmod(shifted, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def local_hour(instant: Column | str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Hour of the day (0-23) of an instant in a fixed-offset zone, independent of the session zone."""
    seconds = F.unix_seconds(_col(instant)) + F.lit(offset_hours * 3600)
    return ((F.pmod(seconds, F.lit(86_400)) - F.pmod(seconds, F.lit(3_600))) / F.lit(3_600)).cast("int")


def lead_time_days(target: Column | str, issue: Column | str) -> Column:
    """Target date minus issue date in calendar days, as a long."""
    return F.datediff(_col(target), _col(issue)).cast("long")


def month_start(day: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(day), "month")


def clock_seconds(text: Column | str) -> Column:
    """Seconds of a timetable time ``H:MM:SS`` or ``HH:MM:SS``, whose hours may pass 23; null for any other text."""
    part = lambda k: F.regexp_extract(_col(text), "^([0-9]{1,2}):([0-9]{2}):([0-9]{2})$", k).try_cast("long")
    return part(1) * 3600 + part(2) * 60 + part(3)


def service_instant(day: Column | str, seconds: Column | str, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """The instant so many seconds after local midnight of ``day``, independent of the session zone."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * 86_400 - offset_hours * 3600 + _col(seconds))
