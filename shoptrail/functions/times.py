"""Column expressions for parsing client timestamps and deriving UTC dates.

Every expression uses an explicit time zone, so results do not depend on the session time zone.
"""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    trim,
    trunc,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

STRICT_TIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_LENIENT_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_LENIENT_TIME_OF_DAY_PATTERN = r"[ T]\d\d?:\d\d?:\d\d?(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def strict_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp; return null for anything else."""
    is_well_formed = text.rlike(rf"^{STRICT_TIME_PATTERN}\z")
    return when(is_well_formed, concat(text, lit("Z")).try_cast("timestamp"))


def lenient_time(text: Column) -> Column:
    """Parse like :func:`strict_time`, also accepting ISO 8601, fractional seconds, offsets and plain dates."""
    trimmed = trim(text)
    missing_suffix = (
        when(
            trimmed.rlike(rf"^{_LENIENT_DATE_PATTERN}{_LENIENT_TIME_OF_DAY_PATTERN}\z"),
            "Z",
        )
        .when(
            trimmed.rlike(
                rf"^{_LENIENT_DATE_PATTERN}{_LENIENT_TIME_OF_DAY_PATTERN}{_UTC_OFFSET_PATTERN}\z"
            ),
            "",
        )
        .when(trimmed.rlike(rf"^{_LENIENT_DATE_PATTERN}\z"), " 00:00:00Z")
    )
    return concat(trimmed, missing_suffix).try_cast("timestamp")


def parse_timestamp(
    column: Column, data_type: DataType, lenient: bool = False
) -> Column:
    """Convert a column to a timestamp if needed. Dates and times without a zone are treated as UTC."""
    if isinstance(data_type, TimestampType):
        return column
    if lenient or isinstance(data_type, (DateType, TimestampNTZType)):
        return lenient_time(column.cast("string"))
    return strict_time(column.cast("string"))


def time_bucket(instant: Column | str, seconds: int) -> Column:
    """Return the index of the ``seconds``-wide bucket containing a timestamp, counted from the epoch."""
    return floor(unix_seconds(instant) / seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday that starts a timestamp's UTC week."""
    return trunc(utc_date(instant), "week")


def utc_month(instant: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start``, after truncating each to whole seconds."""
    return unix_seconds(end) - unix_seconds(start)


def utc_midnight(day: date) -> Column:
    """Return the start of ``day`` in UTC as a timestamp literal, which allows predicate pushdown."""
    return lit(datetime.combine(day, time.min, timezone.utc))


def utc_today() -> date:
    """Return today's date in UTC."""
    return datetime.now(timezone.utc).date()
