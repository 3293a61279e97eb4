"""Test how lookback window processing is distributed across tasks."""

from tests.support import (
    assert_rows,
    make_uniform_inputs,
    settings,
    collect_task_metrics,
)
from touchline.analytics.models import lookback_sensitivity
from touchline.operators.skew import SMALL_GROUP_SETTING


def test_shuffle_read_per_task_stays_below_twice_small_group_threshold(spark, tmp_path):
    inputs = make_uniform_inputs(spark, 400, 1)
    lookbacks = range(1, 31)

    def run_and_verify():
        credit = lookback_sensitivity(inputs.sessions, inputs.conversions, lookbacks)
        assert_rows(credit, [(days, "Paid", 400, 400.0, 800.0) for days in lookbacks])

    with settings(spark, {SMALL_GROUP_SETTING: "1000"}):
        tasks = collect_task_metrics(spark, tmp_path, run_and_verify)
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        < 2_000
    )
