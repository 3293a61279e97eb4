from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_rows
from touchline.functions.clock import (
    Period,
    epoch_seconds,
    event_timestamp,
    format_seconds,
    to_seconds,
)
from touchline.operators.bounded import create_local_dataframe

TIMESTAMP_CASES = [
    ("2023-09-01", "10:15:07", "2023-09-01 10:15:07"),
    ("2023-09-01", "10:15:07.950", "2023-09-01 10:15:07"),
    ("2023-09-30", "23:59:59.9999999999", "2023-09-30 23:59:59"),
    ("2023-10-01", "02:30:00", "2023-10-01 02:30:00"),
    ("2024-02-29", "00:00:00", "2024-02-29 00:00:00"),
    ("1969-12-31", "23:59:59.5", "1969-12-31 23:59:59"),
    ("9999-12-31", "23:59:59", "9999-12-31 23:59:59"),
    ("2023-02-29", "00:00:00", None),
    ("0000-00-00", "00:00:00", None),
    ("2023-9-1", "10:15:07", None),
    ("14.09.2023", "10:15:07", None),
    ("2023-09-01\n", "10:15:07", None),
    ("2023-09-01", "", None),
    ("2023-09-01", "10:15", None),
    ("2023-09-01", "24:00:00", None),
    ("2023-09-01", "10:15:60", None),
    ("2023-09-01", "10:15:07+02:00", None),
    ("2023-09-01", None, None),
    (None, "10:15:07", None),
]


def test_parses_only_valid_dates_and_times(spark):
    raw_df = create_local_dataframe(
        spark, [case[:2] for case in TIMESTAMP_CASES], "d string, t string"
    )
    parsed_df = raw_df.select(
        "*", format_seconds(epoch_seconds("d", "t")), event_timestamp("d", "t")
    )
    assert_rows(
        parsed_df,
        [(*row, row[2] and datetime.fromisoformat(row[2])) for row in TIMESTAMP_CASES],
    )


def test_timestamp_defaults_to_utc_unless_timezone_is_specified():
    assert to_seconds("1970-01-02") == to_seconds(datetime(1970, 1, 2)) == 86_400
    assert to_seconds("1970-01-01 02:00:01.900+02:00") == 1


def test_closed_period_includes_end(spark):
    def get_included_seconds(period):
        return [
            second
            for (second,) in collect_rows(
                spark.range(5).where(period.holds(F.col("id")))
            )
        ]

    assert get_included_seconds(Period.half_open(1, 3)) == [1, 2]
    assert get_included_seconds(Period.closed(1, 3)) == [1, 2, 3]


def test_half_open_period_ending_at_midnight_excludes_end_date():
    assert Period.half_open("2023-09-01", "2023-10-01").dates == (
        "2023-09-01",
        "2023-09-30",
    )


def test_unbounded_periods_cover_all_valid_dates():
    assert Period.until(Period.since(0).end + 100).dates == ("0001-01-01", "9999-12-31")


@pytest.mark.parametrize("between", [Period.half_open, Period.closed])
def test_rejects_unparseable_and_reversed_periods(between):
    with pytest.raises(ValueError, match="unreadable"):
        between("yesterday", "2023-09-01")
    with pytest.raises(ValueError, match="reversed"):
        between("2023-09-01 00:00:01", "2023-09-01")
