"""UTC date and time parts of a timestamp.

Spark's built-in `to_date` and `hour` depend on the session time zone. These functions use epoch time,
so jobs and the views they publish return the same result in any session. They take column names
because the `_sql` variants are also used in view definitions.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _time_bucket_sql(timestamp: str, bucket_micros: int) -> str:
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {bucket_micros}L)) div {bucket_micros}L)"


def utc_date_sql(timestamp: str) -> str:
    return f"date_from_unix_date(CAST({_time_bucket_sql(timestamp, MICROS_PER_DAY)} AS INT))"


def utc_hour_sql(timestamp: str) -> str:
    return f"(pmod(unix_micros({timestamp}), {MICROS_PER_DAY}L) div {MICROS_PER_HOUR}L)"


def utc_weekday_sql(timestamp: str) -> str:
    """Return SQL for the UTC weekday, from 1 (Sunday) to 7 (Saturday). Epoch day 0 was a Thursday."""
    return f"(pmod({_time_bucket_sql(timestamp, MICROS_PER_DAY)} + 4, 7) + 1)"


def utc_date(timestamp: str) -> Column:
    return F.expr(utc_date_sql(timestamp))


def time_bucket(timestamp: str, bucket_micros: int) -> Column:
    """Return the index, counted from the epoch, of the fixed-width bucket containing the timestamp."""
    return F.expr(_time_bucket_sql(timestamp, bucket_micros))


def time_bucket_start(bucket: Column, bucket_micros: int) -> Column:
    return F.timestamp_micros(bucket.cast("long") * bucket_micros)


def week_start(date_column: str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_column, "week")


def month_start(date_column: str) -> Column:
    return F.trunc(date_column, "month")


def hours_between(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def count_distinct_hours(hour_column: str) -> Column:
    """Count the distinct hours of the day in a group, using a bitmask to avoid the shuffle of a distinct count."""
    return F.bit_count(
        F.bit_or(F.expr(f"shiftleft(1, CAST({hour_column} AS INT))"))
    ).cast("long")


def days_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The range ends on {end_date}, before it starts on {start_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with `Z` or a UTC offset, returning null for any other string.

    A plain cast would also accept bare dates, local times and special values such as `epoch`.
    """
    with_seconds = F.regexp_replace(text, r"(?<=T\d\d:\d\d)(?=[Z+-])", ":00")
    normalized = F.replace(with_seconds, F.lit(","), F.lit("."))
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.coalesce(text.try_cast("timestamp"), normalized.try_cast("timestamp")),
    )
