from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from tests.support import collect_rows
from touchline.functions.clock import HOUR_SECONDS, to_seconds
from touchline.operators.bounded import create_local_dataframe
from touchline.operators.ranges import (
    Backlog,
    next_batch,
    split_time_ranges,
    split_time_ranges_coded,
)
from touchline.schemas import CONVERSIONS, SESSIONS

START = datetime(2023, 9, 1)


def events(spark, *hour_offsets):
    """Create one session and one conversion for a single user at each hour offset from START."""
    times = [str(START + timedelta(hours=offset)).split() for offset in hour_offsets]
    sessions = [(f"s{n}", "u", *time, "Paid", 0, 0, 0) for n, time in enumerate(times)]
    conversions = [(f"c{n}", "u", *time, 1.0) for n, time in enumerate(times)]
    return create_local_dataframe(
        spark, sessions, SESSIONS.ddl
    ), create_local_dataframe(spark, conversions, CONVERSIONS.ddl)


def get_range_hours(ranges):
    return [
        (end - start) / timedelta(hours=1)
        for _, start, end, *_ in sorted(collect_rows(ranges))
    ]


@pytest.mark.parametrize(
    ("span", "coded", "fixed"),
    [(36, [12] * 3, 4), (30, [15] * 2, 3), (23, [23], 2), (11, [], 1)],
)
def test_coded_ranges_divide_span_evenly_and_default_ranges_are_fixed(
    spark, span, coded, fixed
):
    sessions, conversions = events(spark, 0, span)
    assert get_range_hours(split_time_ranges_coded(sessions)) == coded
    assert get_range_hours(split_time_ranges(sessions, conversions)) == [12] * fixed


def test_boundary_session_is_counted_in_both_coded_ranges(spark):
    sessions, _ = events(spark, 0, 15, 30)
    assert [row[-1] for row in collect_rows(split_time_ranges_coded(sessions))] == [
        2,
        2,
    ]


@settings(database=None, deadline=None)
@given(span=strategies.integers(-10, 3_000_000), hours=strategies.integers(1, 30))
def test_backlog_cursors_match_iterative_calculation(span, hours):
    cursors = [1_000]
    while (num_ranges := (1_000 + span - cursors[-1]) // (hours * HOUR_SECONDS)) > 0:
        cursors.append(cursors[-1] + (1_000 + span - cursors[-1]) // num_ranges)
    backlog = Backlog(1_000, 1_000 + span, hours)
    assert [backlog.cursor_after(run) for run in range(backlog.runs + 1)] == cursors


def test_every_run_starts_at_its_cursor(spark):
    backlog = Backlog(100, 100 + 5 * HOUR_SECONDS + 13, hours=1)
    seconds = spark.range(backlog.newest + 1)
    starts = seconds.groupBy(backlog.run_at(F.col("id"))).agg(F.min("id"))
    assert dict(collect_rows(starts)) == {-1: 0} | {
        run: backlog.cursor_after(run) for run in range(6)
    }


def test_next_batch_starts_at_earliest_session_and_requires_full_range(spark):
    sessions, _ = events(spark, 0, 15, 16, 30)
    assert sorted(row[0] for row in collect_rows(next_batch(sessions, None))) == [
        "s0",
        "s1",
    ]
    assert next_batch(sessions, to_seconds(START + timedelta(hours=19))).count() == 0
