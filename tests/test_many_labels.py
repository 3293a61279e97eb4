"""Test that fitted models return correct per-channel results for high-cardinality channel labels.

Each synthetic user visits a shared channel and then a unique one. Every third user converts.
"""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, collect_rows
from touchline.learning.budget import reallocate_budget
from touchline.learning.credit_model import CreditModel
from touchline.learning.markov import markov_removal_effects
from touchline.learning.odds import channel_conversion_odds
from touchline.learning.reweighting import reweighted_channel_credit
from touchline.learning.segments import segment_buyers
from touchline.operators.journeys import build_journeys
from touchline.schemas import CONVERSIONS, SESSIONS, STORED_CREDITS

USERS, BUYERS = 15_300, 5_100


def make_sessions_and_conversions(spark, num_users=USERS):
    sessions = spark.range(2 * num_users).selectExpr(
        "'s' || id",
        "'u' || id DIV 2",
        "'2023-09-01'",
        "'10:00:0' || id % 2",
        "if(id % 2 = 0, 'shared', 'own ' || id DIV 2)",
        *"000",
    )
    conversions = spark.range(0, num_users, 3).selectExpr(
        "'c' || id", "'u' || id", "'2023-09-02'", "'00:00:00'", "2D"
    )
    return sessions.toDF(*SESSIONS.columns), conversions.toDF(*CONVERSIONS.columns)


def test_removal_effects(spark):
    unique_channel_rows = [
        (f"own {n}", (n % 3 == 0) / BUYERS, (n % 3 == 0) / 2) for n in range(USERS)
    ]
    effects = markov_removal_effects(*make_sessions_and_conversions(spark))
    assert_rows(effects, [("shared", 1.0, BUYERS / 2), *unique_channel_rows])


def test_odds_model_converges_to_zero_gradient(spark):
    fitted = channel_conversion_odds(*make_sessions_and_conversions(spark)).select(
        "channel_name", "odds_ratio"
    )
    weights = {name: math.log(ratio) for name, ratio in collect_rows(fitted)}
    assert len(weights) == USERS + 1 and weights.pop("shared") == pytest.approx(
        0, abs=1e-7
    )
    assert sum(weights.values()) == pytest.approx(0, abs=1e-4)
    # At the optimum, a unique channel's weight is its user's residual, which gives the intercept.
    probs = {weight: (weight > 0) - weight for weight in weights.values()}
    intercepts = [
        math.log(prob / (1 - prob)) - weight for weight, prob in probs.items()
    ]
    assert max(intercepts) - min(intercepts) < 1e-6


def test_buyer_segmentation(spark):
    segmentation = segment_buyers(*make_sessions_and_conversions(spark))
    sizes = dict(collect_rows(segmentation.members.groupBy("segment").count()))
    assert len(sizes) == 5 and sum(sizes.values()) == BUYERS
    expected = [(segment, 0.25 * (1 - 1 / size)) for segment, size in sizes.items()]
    assert_rows(segmentation.members.groupBy("segment").max("distance"), expected)
    assert segmentation.profiles.count() == 5 * (BUYERS + 1)


def test_reweighting(spark):
    weighted = reweighted_channel_credit(
        *make_sessions_and_conversions(spark, 102_000), iterations=2
    )
    credit_counts = weighted.groupBy(F.round("credit", 6).cast("string")).count()
    assert_rows(credit_counts, [("8500.0", 1), ("0.75", 34_000), ("0.0", 68_000)])


def test_budget_reallocation(spark):
    daily = spark.range(1_020_000).selectExpr(
        "'own ' || id DIV 10 AS channel_name",
        "pow(id % 10 + 1, 2) AS cost",
        "(5D + id DIV 10 % 2) * (id % 10 + 1) AS credit_revenue",
    )
    plan = reallocate_budget(daily).groupBy(F.col("credit_revenue").cast("int"))
    expected = [(275, 51_000, 770 * 25 / 61), (330, 51_000, 770 * 36 / 61)]
    assert_rows(plan.agg(F.count("*"), F.max("proposed_cost")), expected)


def test_credit_model_learns_channel_labels_seen_once(spark, tmp_path):
    credits = spark.range(2 * USERS).selectExpr(
        "'c' || id DIV 2", "'s' || id", "double(id % 2 = id DIV 2 % 2)"
    )
    credits = credits.toDF(*STORED_CREDITS.columns)
    journeys = build_journeys(*make_sessions_and_conversions(spark))
    high_credit_df = CreditModel.train(journeys, credits, str(tmp_path))(
        journeys
    ).where("credit > 0.55")
    assert (
        high_credit_df.join(credits.where("credit = 1"), "session_id").count() == BUYERS
    )
