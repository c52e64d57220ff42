"""Time arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Components of the ISO-8601 extended format. Year 0000 indicates an unset clock and is rejected.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"[T ]\d\d:\d\d"
_SECOND_PATTERN = r":\d\d(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_event_time(column: str, strict: bool = False) -> Column:
    """Parse a column of ISO-8601 strings as timestamps, assuming UTC if no time zone is given.

    Unparseable values become null, so one faulty device clock cannot fail a load. With `strict`,
    they raise an error instead.
    """
    value = F.col(column)
    naive_timestamp = value.try_cast("timestamp_ntz").cast("string")
    parsed = (
        F.when(
            value.rlike(
                rf"^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_SECOND_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            value,
        )
        .when(
            value.rlike(
                rf"^{_DATE_PATTERN}(?:{_HOUR_MINUTE_PATTERN}(?:{_SECOND_PATTERN})?)?\z"
            ),
            F.concat(naive_timestamp, F.lit("Z")),
        )
        .when(
            value.rlike(
                rf"^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z"
            ),
            F.regexp_replace(value, f"^{_DATE_PATTERN}{_HOUR_MINUTE_PATTERN}", "$0:00"),
        )
        .try_cast("timestamp")
    )
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("Unreadable event time: "), value))
    return F.when(value.isNotNull() & parsed.isNull(), parse_error).otherwise(parsed)


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return a timestamp's bucket index, counting intervals of `seconds` from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def bucket_start(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of `seconds`."""
    return F.timestamp_seconds(time_bucket(timestamp, seconds) * seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(time_bucket(timestamp, HOUR_SECONDS), F.lit(24)).cast("int")


def utc_midnight(date: Column | str) -> Column:
    """Return the timestamp of the start of a date in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * DAY_SECONDS)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, including the fractional part."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds after truncating both timestamps to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def active_hours(timestamp: Column | str) -> Column:
    """Compute the hours between a group's earliest and latest timestamps, at second precision."""
    return whole_seconds_between(F.min(timestamp), F.max(timestamp)) / HOUR_SECONDS
