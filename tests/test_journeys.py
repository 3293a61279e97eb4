"""Test journey building and scoring on data small enough to verify by hand."""

import math

import pytest
from pyspark.sql import functions as F

from tests import small_shop
from tests.support import assert_rows, make_hot_key_inputs, get_physical_plan
from touchline.functions.clock import Period
from touchline.operators.bounded import create_local_dataframe
from touchline.operators.journeys import (
    build_journeys,
    converting_sessions,
    customer_journeys,
)
from touchline.operators.redistribution import redistribute_credit
from touchline.operators.scoring import (
    PhaseWeights,
    project_attribution,
    score_journeys,
)
from touchline.operators.timeline import filter_time_range
from touchline.schemas import REDISTRIBUTION_RULES


def summarize_journeys(shop, *args):
    """Map each conversion ID to a string of its session IDs, marking the converting one with *."""
    journeys = {}
    for row in sorted(
        customer_journeys(shop.sessions, shop.conversions, *args).collect()
    ):
        journeys.setdefault(row.conversion_id, []).append(
            row.session_id + "*" * row.conversion
        )
    return {conv_id: " ".join(sessions) for conv_id, sessions in journeys.items()}


def test_journey_includes_only_sessions_strictly_before_conversion(shop):
    assert summarize_journeys(shop) == {
        "c1": "s1 s2*",
        "c2": "s1 s2 s3*",
        "c4": "s6 s7*",
    }


def test_coded_journey_includes_sessions_after_conversion(shop):
    expected = {"c1": "s1 s2* s3", "c2": "s1 s2 s3*", "c3": "s4*", "c4": "s6 s7*"}
    assert summarize_journeys(shop, None, "coded") == expected


def test_period_filters_conversions_by_default_and_sessions_when_coded(shop):
    period = Period.closed("2023-09-01 10:00:00", "2023-09-01 12:00:00")
    assert summarize_journeys(shop, period) == {"c1": "s1 s2*"}
    assert summarize_journeys(shop, period, "coded") == {"c1": "s2* s3", "c2": "s2 s3*"}


def test_rejects_unknown_semantics(shop):
    with pytest.raises(ValueError, match="legacy"):
        build_journeys(shop.sessions, shop.conversions, semantics="legacy")


def test_time_range_filter_is_pushed_down_to_parquet_scan(shop):
    period = Period.closed("2023-09-02", "2023-09-03")
    plan = get_physical_plan(filter_time_range(shop.sessions, period))
    assert "GreaterThanOrEqual(event_date,2023-09-02)" in plan


def test_hot_key_rows_are_distributed_across_partitions(spark):
    inputs = make_hot_key_inputs(spark, 2_000)
    journeys_df = build_journeys(inputs.sessions, inputs.conversions).rows()
    partition_sizes = [
        count
        for _, count in journeys_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2_000 * 2_001 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 2


def test_converting_session_is_null_without_prior_session(shop):
    assert_rows(
        converting_sessions(shop.sessions, shop.conversions).drop("revenue"),
        [
            ("c1", "s2", "Email", 7_200),
            ("c2", "s3", "Paid", 86_400),
            ("c3", None, None, None),
            ("c4", "s7", "Email", 3_600),
            ("c5", None, None, None),
        ],
    )


def test_credit_is_weighted_mean_of_phases(shop):
    journeys = build_journeys(shop.sessions, shop.conversions)
    assert_rows(project_attribution(score_journeys(journeys)), small_shop.CREDITS)
    weighted = score_journeys(journeys, PhaseWeights(0, 1, 3)).where("conv_id = 'c4'")
    assert_rows(
        project_attribution(weighted), [("c4", "s6", 0.125), ("c4", "s7", 0.875)]
    )


@pytest.mark.parametrize(
    "weights", [(-1, 1, 1), (0, 0, 0), (math.nan, 1, 1), (math.inf, 1, 1)]
)
def test_rejects_invalid_phase_weights(weights):
    with pytest.raises(ValueError, match="weight"):
        PhaseWeights(*weights)


def test_redistribution_preserves_total_credit_per_journey(spark):
    cases = [
        ("in proportion", "a", "Direct", 0.6, 0.3),
        ("in proportion", "b", "Paid", 0.1, 0.175),
        ("in proportion", "c", "Email", 0.3, 0.525),
        ("equally", "a", "Direct", 1.0, 0.5),
        ("equally", "b", "Paid", 0.0, 0.25),
        ("equally", "c", "Paid", 0.0, 0.25),
        ("nobody to receive", "a", "Direct", 1.0, 1.0),
    ]
    ddl = "conv_id string, session_id string, channel_name string, credit double"
    scores = create_local_dataframe(spark, [case[:4] for case in cases], ddl)
    rules = create_local_dataframe(
        spark, [("Direct", 0.5), ("Paid", 2.0)], REDISTRIBUTION_RULES.ddl
    )
    assert_rows(redistribute_credit(scores, rules), cases)
