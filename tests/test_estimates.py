"""Tests that sketch and bootstrap estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pytest

from tests.support import assert_rows, collect_rows, sql_rows
from touchline.analytics.sketches import channel_reach, store_daily_reach
from touchline.learning.bootstrap import roas_confidence_intervals
from touchline.queries import behaviour, learning


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_folder, sample_root):
    return odd_folder if request.param == "odd" else f"{sample_root}/sf0.1"


def test_reach_is_within_five_percent(spark, folder):
    exact = sql_rows(
        folder,
        """SELECT channel_name, date_trunc('week', ts)::DATE AS week, count(*),
                  count(DISTINCT user_id)
           FROM visits WHERE ts IS NOT NULL GROUP BY ROLLUP (channel_name, week)""",
    )
    estimates = {
        row[1:3]: row
        for row in collect_rows(behaviour.approx_channel_reach(spark, folder))
    }
    assert len(estimates) == len(exact)
    for channel, week, num_sessions, num_users in exact:
        level = "channel_week" if week else "total" if channel is None else "channel"
        approx_users = pytest.approx(num_users, rel=0.05, abs=2)
        assert estimates[channel, week] == (
            level,
            channel,
            week,
            num_sessions,
            approx_users,
        )


def test_merges_separately_stored_daily_sketches(warehouse, shop):
    for date in ("2023-09-01", "2023-09-02", "2023-09-02"):
        daily_reach = store_daily_reach(
            warehouse, shop.sessions.where(f"event_date = '{date}'")
        )
    assert_rows(
        channel_reach(daily_reach.read()).where("level = 'total'"),
        [("total", None, None, 7, 4)],
    )


def test_overlap_error_is_within_five_percent_of_union_size(spark, folder):
    reach_rows = sql_rows(
        folder, "SELECT channel_name, list(user_id) FROM visits GROUP BY ALL"
    )
    users = {channel: set(user_ids) for channel, user_ids in reach_rows}
    estimates = sorted(collect_rows(behaviour.approx_channel_overlap(spark, folder)))
    assert [row[:2] for row in estimates] == list(combinations(sorted(users), 2))
    for channel_a, channel_b, union_size, intersection_size in estimates:
        exact = len(users[channel_a] | users[channel_b]), len(
            users[channel_a] & users[channel_b]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )
        assert 0 <= intersection_size <= union_size


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    statement = (
        "SELECT channel_name, list_sort(list(lag_seconds)) FROM journeys GROUP BY ALL"
    )
    lags = dict(sql_rows(folder, statement))
    estimates = collect_rows(behaviour.approx_conversion_lag(spark, folder))
    assert {row[0]: row[1] for row in estimates} == {
        name: len(lags[name]) for name in lags
    }
    for channel, count, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            lower_rank = bisect_left(lags[channel], value)
            upper_rank = bisect_right(lags[channel], value)
            assert lower_rank < upper_rank
            assert lower_rank / count - 0.005 <= quantile <= upper_rank / count + 0.005


def test_intervals_match_classic_bootstrap(spark, sample_root):
    folder = f"{sample_root}/sf0.1"
    revenue_rows = sql_rows(
        folder,
        "SELECT channel_name, conv_id, sum(credit * revenue) FROM counted GROUP BY ALL",
    )
    costs = dict(
        sql_rows(folder, "SELECT channel_name, sum(cost) FROM spend GROUP BY ALL")
    )
    num_orders = len({conv_id for _, conv_id, _ in revenue_rows})
    sample_indices = np.random.default_rng(0).integers(
        num_orders, size=(2_000, num_orders)
    )
    intervals = collect_rows(learning.roas_confidence_intervals(spark, folder))
    assert {row[0] for row in intervals} == {
        name for name, cost in costs.items() if cost > 0
    }
    for channel, num_conversions, cost, roas, low, high in intervals:
        revenues = [amount for name, _, amount in revenue_rows if name == channel]
        assert (num_conversions, cost) == (len(revenues), pytest.approx(costs[channel]))
        assert roas == pytest.approx(sum(revenues) / cost)
        assert low <= high
        if num_conversions >= 200:
            resampled_roas = (
                np.pad(revenues, (0, num_orders - num_conversions))[sample_indices].sum(
                    axis=1
                )
                / cost
            )
            expected_interval = np.percentile(resampled_roas, [2.5, 97.5])
            assert (low, high) == pytest.approx(
                expected_interval, abs=0.4 * resampled_roas.std()
            )


def test_intervals_do_not_depend_on_partitioning(odd):
    expected = collect_rows(
        roas_confidence_intervals(odd.credits, odd.inputs, resamples=50)
    )
    actual = roas_confidence_intervals(
        odd.credits.repartition(7), odd.inputs, resamples=50
    )
    assert_rows(actual, expected)
