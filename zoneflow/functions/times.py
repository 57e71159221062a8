"""Conversions between timestamps, local times and dates.

Spark's built-in casts between these types depend on ``spark.sql.session.timeZone``. These expressions use
an explicit time zone, so results are independent of the session setting.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from zoneflow.functions.expressions import ColumnOrName, column

DANISH_TIME_ZONE = "Europe/Copenhagen"

QUARTER_HOUR_SECONDS = 900
HOUR_SECONDS = 3600
DAY_SECONDS = 86400

_ISO_DATETIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
)
_ISO_OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def as_utc(moment: datetime | date | str) -> datetime:
    """Convert to a timezone-aware UTC datetime. Dates and naive datetimes are assumed to be in UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    elif not isinstance(moment, datetime):
        moment = datetime(moment.year, moment.month, moment.day)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """Convert ``unix_micros`` to a UTC datetime. Collecting a timestamp directly would use the driver's time zone."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=micros)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / DAY_SECONDS).cast("int")
    )


def local_date(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Return the date of a timestamp in ``time_zone``."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def local_hour(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Return the hour (0-23) of a timestamp in ``time_zone``."""
    seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, time_zone))
    return (F.pmod(seconds, F.lit(DAY_SECONDS)) / HOUR_SECONDS).cast("int")


def utc_midnight(day: ColumnOrName) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def ntz_to_utc_timestamp(timestamp_ntz: ColumnOrName) -> Column:
    """Interpret a ``TIMESTAMP_NTZ`` as a UTC timestamp. Dates become midnight UTC."""
    return F.concat(
        column(timestamp_ntz).cast("timestamp_ntz").cast("string"), F.lit("Z")
    ).cast("timestamp_ltz")


def local_midnight(day: ColumnOrName, time_zone: str) -> Column:
    """Return the timestamp at the start of ``day`` in ``time_zone``."""
    return F.to_utc_timestamp(utc_midnight(day), time_zone)


def hours_between(
    start_date: ColumnOrName, end_date: ColumnOrName, time_zone: str
) -> Column:
    """Return the elapsed hours between two midnights in ``time_zone``, accounting for DST transitions."""
    start, end = (
        F.unix_seconds(local_midnight(day, time_zone)) for day in (start_date, end_date)
    )
    return ((end - start) / HOUR_SECONDS).cast("int")


def floor_timestamp(timestamp: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` in UTC."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, F.lit(seconds)))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, floored to an integer."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.unix_seconds(F.timestamp_micros(micros))


def local_timestamp_sql(timestamp: str, time_zone: str = "UTC") -> str:
    """Return SQL that converts the SQL expression ``timestamp`` to a ``TIMESTAMP_NTZ`` in ``time_zone``."""
    micros = f"unix_micros(from_utc_timestamp({timestamp}, '{time_zone}'))"
    return f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def utc_date_sql(timestamp: str) -> str:
    """Return the SQL equivalent of :func:`utc_date`, for use in a generated column definition."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / {DAY_SECONDS}) AS INT))"


def local_date_sql(timestamp: str, time_zone: str) -> str:
    """Return the SQL equivalent of :func:`local_date`, for use in a generated column definition."""
    return utc_date_sql(f"from_utc_timestamp({timestamp}, '{time_zone}')")


def format_timestamp_ntz(value: ColumnOrName, pattern: str) -> Column:
    """Format a date or ``TIMESTAMP_NTZ`` as a string. ``pattern`` supports yyyy, MM, dd, HH, mm and ss.

    ``date_format`` would convert the value through the session time zone, shifting times that fall
    within a DST transition.
    """
    replacement = pattern
    for group, field in enumerate(("yyyy", "MM", "dd", "HH", "mm", "ss"), start=1):
        replacement = replacement.replace(field, f"${group}")
    text = column(value).cast("timestamp_ntz").cast("string")
    return F.regexp_replace(
        text, r"^(.+)-(\d\d)-(\d\d) (\d\d):(\d\d):(\d\d).*$", replacement
    )


def parse_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse a string such as ``2023-09-01T21:00:00`` as a ``TIMESTAMP_NTZ``. Return null if invalid."""
    text = column(text)
    return F.when(
        text.rlike(rf"{_ISO_DATETIME_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def parse_offset_timestamp(text: ColumnOrName) -> Column:
    """Parse a timestamp ending in ``Z`` or a UTC offset, such as ``2023-09-01T21:00:00Z``. Return null if invalid."""
    text = column(text)
    return F.when(
        text.rlike(rf"{_ISO_DATETIME_PATTERN}{_ISO_OFFSET_PATTERN}\z"),
        text.try_cast("timestamp_ltz"),
    )


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a string such as ``2023-09-01T21:00:00`` as a timestamp, assuming UTC. Return null if invalid."""
    return parse_offset_timestamp(F.concat(column(text), F.lit("Z")))
