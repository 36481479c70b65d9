"""Timestamp and UTC date helpers that do not depend on the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
    timestamp_micros,
    trim,
    unix_seconds,
    when,
    year,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
SECONDS_PER_DAY = 86_400

_MONTH = r"(?!0000)\d{4}-\d\d?"
_DAY = r"-\d\d?"
_TIME = r"[ T]\d\d?:\d\d?(?::\d\d?(?:\.\d+)?)?"
_OFFSET = r"(Z|[+-]\d\d:\d\d)"


def parse_instant(text: Column | str) -> Column:
    """Parse an ISO 8601 string into a timestamp, returning null if it is invalid.

    Surrounding spaces are ignored. The day, time and seconds are optional, and the offset
    defaults to UTC. The format is validated first because Spark's cast also accepts strings
    such as ``12:30`` as a time on the current date.
    """
    text = trim(text)
    is_naive = text.rlike(rf"\A{_MONTH}(?:{_DAY}(?:{_TIME})?)?\z")
    has_offset = text.rlike(rf"\A{_MONTH}{_DAY}{_TIME}{_OFFSET}\z")
    # The cast accepts an offset only after seconds.
    with_seconds = regexp_replace(text, rf"([ T]\d+:\d+){_OFFSET}\z", "$1:00$2")
    return when(is_naive, as_utc(text.try_cast("timestamp_ntz"))).when(
        has_offset, with_seconds.try_cast("timestamp")
    )


def as_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    elapsed = timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_micros(
        call_function("div", elapsed, expr("INTERVAL '0.000001' SECOND"))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the date of a timestamp in UTC."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column | str) -> Column:
    """Return the year of a timestamp in UTC."""
    return year(utc_date(timestamp))


def resolve_load_time(now: datetime | None = None) -> datetime:
    """Return the load timestamp in UTC, defaulting to the current time. Call once per load."""
    return (now or datetime.now(timezone.utc)).astimezone(timezone.utc)


def to_micros(timestamp: datetime) -> int:
    """Convert a datetime to epoch microseconds. Naive values are local time, as in PySpark."""
    return (timestamp.astimezone(timezone.utc) - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def instant(timestamp: datetime) -> Column:
    """Return a timestamp literal with microsecond precision."""
    return timestamp_micros(lit(to_micros(timestamp)))
