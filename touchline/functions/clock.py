"""Event time parsing, formatting and ranges.

Tables store UTC dates and times as strings. Internally, times are integer epoch seconds, so
results do not depend on the system or Spark session time zone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR_SECONDS = 3_600
DAY_SECONDS = 24 * HOUR_SECONDS
WEEK_SECONDS = 7 * DAY_SECONDS

# Partition column for stored tables; rows without a valid date go to the UNDATED partition.
DAY = "day"
UNDATED = "undated"

Instant = str | datetime | int

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_PATTERN = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?\z"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MIN_TIMESTAMP = "0001-01-01 00:00:00"
_MAX_TIMESTAMP = "9999-12-31 23:59:59"


def parse_date(date_column: str) -> Column:
    """Parse a ``yyyy-MM-dd`` string column as a date, returning null for invalid values."""
    return F.expr(_date_sql(date_column))


def epoch_seconds(date_column: str, time_column: str) -> Column:
    """Convert a date and an ``HH:mm:ss`` time to epoch seconds, or null if either is invalid.

    Fractional seconds are truncated. Spark's built-in cast is too lenient here: it parses an empty
    time as midnight and applies the session time zone.
    """
    return F.expr(f"""
        CASE WHEN `{time_column}` RLIKE r'{_TIME_PATTERN}' THEN
            unix_date({_date_sql(date_column)}) * {DAY_SECONDS}L
            + try_cast(substr(`{time_column}`, 1, 2) AS INT) * {HOUR_SECONDS}
            + try_cast(substr(`{time_column}`, 4, 2) AS INT) * 60
            + try_cast(substr(`{time_column}`, 7, 2) AS INT)
        END
    """)


def session_seconds() -> Column:
    """Return a session's event time in epoch seconds."""
    return epoch_seconds("event_date", "event_time")


def conversion_seconds() -> Column:
    """Return a conversion's event time in epoch seconds."""
    return epoch_seconds("conv_date", "conv_time")


def event_timestamp(date_column: str, time_column: str) -> Column:
    """Return the result of :func:`epoch_seconds` as a timestamp."""
    return F.timestamp_seconds(epoch_seconds(date_column, time_column))


def utc_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / DAY_SECONDS).cast("int"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def format_seconds(seconds: Column) -> Column:
    """Format epoch seconds as a UTC ``yyyy-MM-dd HH:mm:ss`` string."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", seconds, epoch).cast("string")


def date_partition(date: Column) -> Column:
    """Return the partition value for a date, or ``UNDATED`` if it is null."""
    return F.coalesce(date.cast("string"), F.lit(UNDATED))


def report_partition(date_column: str) -> Column:
    """Return the report partition value for a date string column."""
    return date_partition(parse_date(date_column))


def timestamp_partition(timestamp_column: str) -> Column:
    """Return the partition value for a timestamp, based on its UTC date."""
    return date_partition(utc_date(F.unix_seconds(timestamp_column)))


def to_datetime(instant: Instant) -> datetime:
    """Convert an ISO string, datetime or epoch seconds to a UTC datetime. Naive values are UTC."""
    if isinstance(instant, int):
        return _EPOCH + timedelta(seconds=instant)
    try:
        parsed = (
            instant
            if isinstance(instant, datetime)
            else datetime.fromisoformat(instant)
        )
    except (TypeError, ValueError):
        raise ValueError(
            f"unreadable time {instant!r}: expected yyyy-MM-dd HH:mm:ss"
        ) from None
    if parsed.tzinfo is None:
        return parsed.replace(tzinfo=timezone.utc)
    return parsed.astimezone(timezone.utc)


def to_seconds(instant: Instant) -> int:
    """Convert an instant to epoch seconds, rounding down."""
    return math.floor(to_datetime(instant).timestamp())


@dataclass(frozen=True)
class Period:
    """A half-open interval ``[start, end)`` in epoch seconds."""

    start: int
    end: int

    def __post_init__(self) -> None:
        if self.end < self.start:
            start = to_datetime(self.start)
            end = to_datetime(self.end)
            raise ValueError(f"reversed time range: {end} lies before {start}")

    @classmethod
    def half_open(cls, start: Instant, end: Instant) -> Period:
        """Create a period that includes ``start`` and excludes ``end``."""
        return cls(to_seconds(start), to_seconds(end))

    @classmethod
    def closed(cls, start: Instant, end: Instant) -> Period:
        """Create a period that includes both endpoints."""
        period = cls.half_open(start, end)
        return cls(period.start, period.end + 1)

    @classmethod
    def since(cls, start: int) -> Period:
        """Create a period covering all times at or after ``start``."""
        return cls.closed(start, _MAX_TIMESTAMP)

    @classmethod
    def until(cls, end: int) -> Period:
        """Create a period covering all times before ``end``."""
        return cls(to_seconds(_MIN_TIMESTAMP), end)

    @property
    def dates(self) -> tuple[str, str]:
        """The first and last dates that overlap the period."""
        first = to_datetime(self.start)
        last = to_datetime(min(self.end - 1, to_seconds(_MAX_TIMESTAMP)))
        return first.date().isoformat(), last.date().isoformat()

    def holds(self, seconds: Column) -> Column:
        """Return a predicate that checks whether ``seconds`` falls within the period."""
        return (seconds >= self.start) & (seconds < self.end)

    def prune(self, df: DataFrame) -> DataFrame:
        """Filter rows to the period's dates, allowing predicate pushdown and partition pruning."""
        for column in ("event_date", "conv_date", DAY):
            if column in df.columns:
                df = df.where(F.col(column).between(*self.dates))
        return df


def _date_sql(column: str) -> str:
    return f"CASE WHEN `{column}` RLIKE r'{_DATE_PATTERN}' THEN try_cast(`{column}` AS DATE) END"
