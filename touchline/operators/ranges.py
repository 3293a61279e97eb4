"""Split event time into ranges for incremental runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import HOUR_SECONDS, Period
from touchline.functions.expressions import integer_divide
from touchline.operators.journeys import journey_summaries
from touchline.operators.timeline import (
    filter_time_range,
    timed_sessions,
    with_conversion_time,
    with_session_time,
)

DEFAULT_RANGE_HOURS = 12


def range_seconds(hours: int) -> int:
    """Return the nominal duration of a range in seconds."""
    if hours <= 0:
        raise ValueError(f"a range must last at least one hour, not {hours}")
    return hours * HOUR_SECONDS


def event_time_bounds(sessions: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest session timestamps, or nulls if none is valid."""
    return with_session_time(sessions).agg(
        F.timestamp_seconds(F.min("ts")).alias("earliest"),
        F.timestamp_seconds(F.max("ts")).alias("latest"),
    )


def time_bounds(df: DataFrame) -> tuple[int, int] | None:
    """Return the minimum and maximum ``ts``, or ``None`` if there are no non-null values."""
    earliest, latest = df.agg(F.min("ts"), F.max("ts")).first()
    return None if earliest is None else (earliest, latest)


def split_time_ranges(
    sessions: DataFrame, conversions: DataFrame, hours: int = DEFAULT_RANGE_HOURS
) -> DataFrame:
    """Count conversions and journey rows in half-open ranges of ``hours`` spanning all orders."""
    duration = range_seconds(hours)
    bounds = time_bounds(with_conversion_time(conversions))
    earliest, latest = bounds or (0, -1)
    range_counts = (
        journey_summaries(sessions, conversions)
        .groupBy(integer_divide(F.col("ts") - earliest, duration).alias("range_id"))
        .agg(F.count("*").alias("conversions"), F.sum("sessions").alias("journey_rows"))
    )
    start = F.col("id") * duration + earliest
    ranges = _ranges(
        sessions,
        (latest - earliest) // duration + 1,
        start,
        start + duration,
        1_000_000,
    )
    return ranges.join(range_counts, "range_id", "left").fillna(0)


def split_time_ranges_coded(
    sessions: DataFrame, hours: int = DEFAULT_RANGE_HOURS
) -> DataFrame:
    """Split the sessions' span into equal, closed ranges of at least ``hours`` and count sessions.

    Boundaries are rounded to the microsecond. A session on a boundary counts in both ranges.
    """
    earliest, latest = time_bounds(with_session_time(sessions)) or (0, 0)
    span = latest - earliest
    num_ranges = span // range_seconds(hours)
    divisor = max(num_ranges, 1)
    duration_micros, remainder = divmod(span * 1_000_000, divisor)

    def compute_boundary(index: Column) -> Column:
        rounded_remainder = integer_divide(
            index * (2 * remainder) + divisor, 2 * divisor
        )
        return index * duration_micros + rounded_remainder + earliest * 1_000_000

    range_id = F.col("range_id")
    estimated_id = integer_divide((F.col("ts") - earliest) * num_ranges, max(span, 1))
    range_counts = (
        timed_sessions(sessions)
        .withColumn(
            "range_id",
            F.explode(F.array(estimated_id - 1, estimated_id, estimated_id + 1)),
        )
        .where(
            (F.col("ts") * 1_000_000).between(
                compute_boundary(range_id), compute_boundary(range_id + 1)
            )
        )
        .groupBy(range_id)
        .agg(F.count("*").alias("sessions"))
    )
    ranges = _ranges(
        sessions,
        num_ranges,
        compute_boundary(F.col("id")),
        compute_boundary(F.col("id") + 1),
        1,
    )
    return ranges.join(range_counts, "range_id", "left").fillna(0)


@dataclass(frozen=True)
class Backlog:
    """The pending closed ranges from ``cursor`` to ``newest`` under ``Semantics.CODED``.

    Each run splits the remaining span into as many equal ranges of at least ``hours`` as fit,
    processes the first, and advances the cursor to its end, truncated to whole seconds. That leaves
    one range fewer and the same remainder, so all ranges can be computed up front: they have equal
    duration, except that the last ones each get one extra second from the remainder.
    """

    cursor: int
    newest: int
    hours: int = DEFAULT_RANGE_HOURS

    @classmethod
    def of(
        cls, sessions: DataFrame, cursor: int | None, hours: int = DEFAULT_RANGE_HOURS
    ) -> Backlog:
        """Build the backlog from ``cursor``, or from the earliest session if there is no cursor."""
        pending = sessions if cursor is None else Period.since(cursor).prune(sessions)
        bounds = time_bounds(with_session_time(pending))
        if bounds is None:
            return cls(0, 0, hours)
        return cls(bounds[0] if cursor is None else cursor, bounds[1], hours)

    @property
    def runs(self) -> int:
        """The number of pending ranges."""
        return max(0, (self.newest - self.cursor) // range_seconds(self.hours))

    def cursor_after(self, num_runs: int) -> int:
        """Return the cursor position after ``num_runs`` runs."""
        duration, num_short_runs = self._widths()
        return self.cursor + num_runs * duration + max(0, num_runs - num_short_runs)

    def period(self, first_run: int, last_run: int) -> Period:
        """Return the period covered by ``first_run`` through ``last_run``. The next run is 0."""
        return Period.closed(
            self.cursor_after(first_run), self.cursor_after(last_run + 1)
        )

    def run_at(self, ts: Column) -> Column:
        """Return the index of the last run starting at or before ``ts``; -1 before the cursor."""
        duration, num_short_runs = self._widths()
        long_runs_start = self.cursor_after(num_short_runs)
        return (
            F.when(ts < self.cursor, -1)
            .when(ts < long_runs_start, integer_divide(ts - self.cursor, duration))
            .otherwise(
                integer_divide(ts - long_runs_start, duration + 1) + num_short_runs
            )
        )

    def _widths(self) -> tuple[int, int]:
        duration, num_long_runs = divmod(self.newest - self.cursor, max(self.runs, 1))
        return duration, self.runs - num_long_runs


def next_batch(
    sessions: DataFrame,
    cursor: int | None,
    hours: int = DEFAULT_RANGE_HOURS,
    max_ranges: int = 1,
) -> DataFrame:
    """Return the sessions in the earliest :class:`Backlog` ranges, with the next cursor value."""
    backlog = Backlog.of(sessions, cursor, hours)
    num_runs = min(backlog.runs, max_ranges)
    batch = (
        filter_time_range(sessions, backlog.period(0, num_runs - 1))
        if num_runs
        else sessions.limit(0)
    )
    return with_session_time(batch).select(
        "session_id",
        "user_id",
        F.timestamp_seconds("ts").alias("event_ts"),
        F.timestamp_seconds(F.lit(backlog.cursor_after(num_runs))).alias("next_cursor"),
    )


def _ranges(
    df: DataFrame, num_ranges: int, start: Column, end: Column, unit_micros: int
) -> DataFrame:
    """Generate ``num_ranges`` ranges whose boundaries are expressions over the index ``id``."""
    return df.sparkSession.range(num_ranges).select(
        F.col("id").alias("range_id"),
        F.timestamp_micros(start * unit_micros).alias("range_start"),
        F.timestamp_micros(end * unit_micros).alias("range_end"),
    )
