"""Helpers for timezone-naive UTC timestamps. None of them depend on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, make_dt_interval, unix_micros

_EPOCH = datetime(1970, 1, 1)


def format_utc_timestamp(timestamp: datetime | None = None) -> str:
    """Format a timestamp (default: now) as an ISO string in UTC. Naive datetimes are assumed to be UTC."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return timestamp.isoformat(timespec="microseconds")


def timestamp_literal(timestamp: datetime) -> Column:
    return lit(format_utc_timestamp(timestamp)).cast("timestamp_ntz")


def within(timestamp_col: str, start: datetime | None, end: datetime | None) -> Column:
    """Check whether a timestamp is in the half-open interval [start, end). None leaves that side unbounded."""
    meets_lower_bound = (
        col(timestamp_col) >= timestamp_literal(start) if start else lit(True)
    )
    return (
        meets_lower_bound & (col(timestamp_col) < timestamp_literal(end))
        if end
        else meets_lower_bound
    )


def as_utc(timestamp: Column) -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC. A plain cast would use the session time zone."""
    seconds = unix_micros(timestamp).cast("decimal(20, 0)") / 1_000_000
    return timestamp_literal(_EPOCH) + make_dt_interval(secs=seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds with microsecond precision."""
    return (end - start).cast("decimal(18, 6)")


def epoch_seconds(timestamp: Column) -> Column:
    return seconds_between(timestamp_literal(_EPOCH), timestamp)


def utc_date(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")
