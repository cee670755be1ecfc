"""Time expressions that do not depend on the session time zone.

Stored keys are UTC instants (``timestamp``); landed files carry local wall
times (``timestamp_ntz``).  Every helper here states its zone explicitly, so a
job gives the same answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BERLIN = "Europe/Berlin"
UTC = "UTC"
SECONDS_PER_DAY = 86400

# Day-first wall time with one or more spaces between date and time: "27.10.2023  02:15".
LOCAL_DATETIME_PATTERN = r"^(\d{1,2})\.(\d{1,2})\.(\d{4}) +(\d{1,2}):(\d{2})$"
# Calendar days written YYYY-MM-DD or YYYY.MM.DD.
CALENDAR_DAY_PATTERN = r"^\d{4}-\d{2}-\d{2}$|^\d{4}\.\d{2}\.\d{2}$"


def instant_from_utc_wall(wall: Column) -> Column:
    """A ``timestamp_ntz`` holding UTC wall time -> the ``timestamp`` instant."""
    return F.timestamp_seconds(F.unix_timestamp(wall))


def utc_wall(instant: Column) -> Column:
    """A ``timestamp`` instant -> its UTC wall time as ``timestamp_ntz``."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        secs=F.unix_micros(instant).cast("decimal(20,0)") / F.lit(1000000))


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.floor(F.pmod(F.unix_seconds(instant), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def floor_to_step(instant: Column, step_seconds: int) -> Column:
    """Start of the ``step_seconds`` bucket (aligned to the epoch) holding an instant."""
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(step_seconds)))


def add_seconds(instant: Column, seconds: int | Column) -> Column:
    step = seconds if isinstance(seconds, Column) else F.lit(seconds)
    return F.timestamp_seconds(F.unix_seconds(instant) + step)


def local_midnight(day: Column, zone: str) -> Column:
    """The instant at which ``day`` (a date) begins in ``zone``."""
    wall = F.convert_timezone(F.lit(zone), F.lit(UTC), day.cast("timestamp_ntz"))
    return instant_from_utc_wall(wall)


def epoch_millis(instant: Column) -> Column:
    return F.unix_seconds(instant) * 1000


def parse_calendar_day(text: Column) -> Column:
    """``YYYY-MM-DD`` or ``YYYY.MM.DD`` -> date; any other text -> NULL."""
    valid = text.rlike(CALENDAR_DAY_PATTERN)
    return F.when(valid, F.try_to_date(F.translate(text, ".", "-"), "yyyy-MM-dd"))


def parse_local_datetime(text: Column) -> Column:
    """Day-first wall time ``dd.MM.yyyy HH:mm`` (one or more spaces) -> ``timestamp_ntz``.

    Text that does not match, or names no real time (31.02.), gives NULL.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, LOCAL_DATETIME_PATTERN, i).cast("int")

    return F.when(
        text.rlike(LOCAL_DATETIME_PATTERN),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), F.lit(0)),
    )


def utc_literal(moment) -> Column:
    """A literal instant; naive ``datetime`` values are read as UTC, not session time."""
    import datetime as _dt
    if isinstance(moment, str):
        moment = _dt.datetime.fromisoformat(moment)
    if isinstance(moment, _dt.date) and not isinstance(moment, _dt.datetime):
        moment = _dt.datetime(moment.year, moment.month, moment.day)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    return F.lit(moment).cast("timestamp")
