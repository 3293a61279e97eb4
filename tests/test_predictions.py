"""Test models without a unique solution for holdout accuracy, invariants and data leakage."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import odd_shop
from tests.support import assert_rows, collect_rows, sql_rows, write_tables
from touchline.functions.clock import conversion_seconds, session_seconds, to_seconds
from touchline.learning.budget import reallocate_budget, spend_response_curves
from touchline.learning.credit_model import CreditModel
from touchline.learning.forecast import forecast_week
from touchline.learning.propensity import build_session_examples
from touchline.learning.segments import segment_buyers
from touchline.operators.bounded import create_local_dataframe
from touchline.operators.journeys import build_journeys
from touchline.plans.gap_filling import fill_credit_gaps
from touchline.queries import learning
from touchline.sources.dataset import Dataset

TRAFFIC_DDL = "channel_name string, day date, sessions bigint, cost double"
DAILY_DDL = "channel_name string, cost double, credit_revenue double"

# Flag the journeys scored by the service and compute an equal-split baseline for the model.
MARKED_JOURNEYS_SQL = """
WITH scored AS (
    SELECT conv_id FROM journeys FULL JOIN stored_credits USING (conv_id, session_id)
    GROUP BY ALL HAVING bool_and(ts IS NOT NULL AND (credit BETWEEN 0 AND 1) IS TRUE)
), marked AS (
    SELECT *, conv_id IN (FROM scored) AS given
    FROM journeys LEFT JOIN stored_credits USING (conv_id, session_id)
), daily AS (
    SELECT channel_name, event_date, cost,
           sum(if(given, credit, 0)), sum(if(given, credit * revenue, 0)),
           sum(if(NOT given, 1 / steps, 0)) AS credit,
           sum(if(NOT given, revenue / steps, 0)) AS revenue,
           sum(if(given AND conv_ts >= '2023-09-25', 1 / steps - credit, 0)) AS error
    FROM spend LEFT JOIN marked USING (channel_name, event_date) GROUP BY ALL
)
"""


def test_learned_credit_beats_equal_split_on_holdout(spark, sample_root):
    pdf = (
        learning.learn_service_credit(spark, f"{sample_root}/sf0.01")
        .toArrow()
        .to_pandas()
    )
    credit_by_journey = pdf.groupby("conv_id").credit
    assert pdf.credit.between(0, 1).all()
    assert np.allclose(credit_by_journey.sum(), 1)
    labels = pdf.service_credit.where(pdf.service_credit.between(0, 1))
    equal_split = 1 / credit_by_journey.transform("size")
    assert (pdf.credit - labels).abs().mean() <= 0.6 * (
        equal_split - labels
    ).abs().mean()


def test_holdout_credits_do_not_leak_into_training(spark, odd_folder, tmp_path):
    holdout_keys = sql_rows(
        odd_folder,
        "SELECT conv_id, session_id FROM journeys WHERE conv_ts >= '2023-09-25'",
    )
    tables = odd_shop.tables()
    tables["stored_credits"] = [
        row for row in tables["stored_credits"] if row[:2] not in holdout_keys
    ]
    with_credits, without_credits = (
        collect_rows(
            learning.learn_service_credit(spark, folder).drop("service_credit")
        )
        for folder in (odd_folder, write_tables(tmp_path, tables))
    )
    assert sorted(row[:2] for row in with_credits) == sorted(holdout_keys)
    assert_rows(without_credits, with_credits, tolerance=1e-6)


def test_credit_model_trains_on_one_journey_and_logs_fallback_without_labels(
    shop, tmp_path, caplog
):
    journey = build_journeys(shop.sessions, shop.conversions.where("conv_id = 'c2'"))
    predictions = CreditModel.train(journey, shop.credits, str(tmp_path / "one"))(
        journey
    )
    assert (
        predictions.where("session_id = 's3'").first().credit < 0.05 and not caplog.text
    )
    fallback = CreditModel.train(
        journey, shop.credits.limit(0), str(tmp_path / "none")
    )(journey)
    assert_rows(fallback.select("credit"), [(1 / 3,)] * 3)
    assert "splits journeys equally" in caplog.text


def test_fills_credit_gaps_and_preserves_service_credits(spark, warehouse, sample_root):
    folder = f"{sample_root}/sf0.01"
    dataset = Dataset(spark, folder)
    report = fill_credit_gaps(warehouse, dataset.inputs, dataset.credits, "2023-09-25")
    observed_sql = "SELECT * EXCLUDE (credit, revenue, error) FROM daily"
    assert_rows(
        report.select(*report.columns[:5]),
        sql_rows(folder, MARKED_JOURNEYS_SQL + observed_sql),
    )
    totals_sql = "SELECT sum(credit), sum(revenue), sum(abs(error)) FROM daily"
    (baseline,) = sql_rows(folder, MARKED_JOURNEYS_SQL + totals_sql)
    agg_exprs = (
        F.sum("estimated_credit"),
        F.sum("estimated_revenue"),
        F.sum(F.abs("test_error")),
    )
    actual = report.agg(*agg_exprs).first()
    assert (
        actual[:2] == pytest.approx(baseline[:2]) and 0 < actual[2] <= 0.6 * baseline[2]
    )
    sources_sql = (
        "SELECT conv_id, session_id, if(given, 'service', 'estimated') FROM marked"
    )
    stored = warehouse.credits.read().select("conv_id", "session_id", "source")
    assert_rows(stored, sql_rows(folder, MARKED_JOURNEYS_SQL + sources_sql))


def test_propensity_auc_and_calibration_on_holdout(spark, sample_root):
    folder = f"{sample_root}/sf0.01"
    pdf = learning.conversion_propensity(spark, folder).toArrow().to_pandas()
    holdout_keys = sql_rows(
        folder, "SELECT session_id FROM visits WHERE ts >= '2023-10-09'"
    )
    assert sorted(zip(pdf.session_id)) == sorted(holdout_keys)
    positives = pdf.converted.sum()
    rank_sum = pdf.probability.rank()[pdf.converted == 1].sum()
    auc = (rank_sum / positives - (positives + 1) / 2) / (len(pdf) - positives)
    assert auc >= 0.62
    assert pdf.probability.mean() == pytest.approx(pdf.converted.mean(), abs=0.04)


def test_propensity_labels_use_one_day_horizon_and_features_do_not_leak(
    odd, odd_folder, splitting
):
    examples = build_session_examples(odd.sessions, odd.conversions)
    labels_sql = """SELECT session_id, (session_id IN (SELECT session_id FROM journeys
                                                    WHERE lag_seconds <= 86400))::INTEGER
                FROM visits WHERE ts IS NOT NULL"""
    assert_rows(
        examples.select("session_id", "converted"), sql_rows(odd_folder, labels_sql)
    )

    ((session_id, session_ts),) = sql_rows(
        odd_folder,
        """SELECT max(session_id), ts FROM pairs WHERE lag_seconds = 0 GROUP BY user_id, ts
           ORDER BY count(DISTINCT session_id) DESC, ts DESC LIMIT 1""",
    )
    session_filter = f"session_id = '{session_id}'"
    cutoff = to_seconds(session_ts)
    as_of_examples = build_session_examples(
        odd.sessions.where(session_seconds() < cutoff).union(
            odd.sessions.where(session_filter)
        ),
        odd.conversions.where(conversion_seconds() < cutoff),
    )
    assert_rows(
        *(
            collect_rows(df.where(session_filter).drop("converted"))
            for df in (as_of_examples, examples)
        )
    )


@pytest.mark.parametrize("source", ["odd", "sample"])
def test_segments_reduce_within_cluster_variance(
    spark, odd_folder, sample_root, source
):
    folder = odd_folder if source == "odd" else f"{sample_root}/sf0.01"
    members = learning.buyer_channel_segments(spark, folder).toArrow().to_pandas()
    members = members.set_index("user_id").sort_index()
    visits_sql = (
        "SELECT user_id, channel_name FROM visits SEMI JOIN purchases USING (user_id)"
    )
    counts = (
        pd.Series(Counter(sql_rows(folder, visits_sql)))
        .unstack(fill_value=0)
        .sort_index()
    )
    shares = counts.div(counts.sum(axis=1), axis=0)
    distances = ((shares - shares.groupby(members.segment).transform("mean")) ** 2).sum(
        axis=1
    )
    assert members.sessions.to_dict() == counts.sum(axis=1).to_dict()
    assert set(members.segment) == set(range(5))
    assert np.allclose(members.distance, distances)
    assert distances.sum() <= 0.8 * ((shares - shares.mean()) ** 2).to_numpy().sum()


def test_segments_do_not_depend_on_partitioning(odd, monkeypatch):
    monkeypatch.setattr("touchline.session._MIN_ROWS_PER_TASK", 5)
    expected = collect_rows(segment_buyers(odd.sessions, odd.conversions).members)
    assert_rows(
        segment_buyers(odd.sessions.repartition(7), odd.conversions).members, expected
    )


def test_few_distinct_channel_mixes_get_one_segment_each(shop):
    segmentation = segment_buyers(shop.sessions, shop.conversions)
    assert_rows(
        segmentation.members.select("segment", "distance"),
        [(0, 0.0), (1, 0.0), (2, 0.0)],
    )
    assert segmentation.profiles.count() == 3 * 3


@pytest.mark.parametrize("users", [["u1"], ["u1", "u4"]])
def test_segmentation_handles_one_or_two_buyers(shop, users):
    conversions = shop.conversions.where(F.col("user_id").isin(users))
    members = segment_buyers(shop.sessions, conversions).members
    assert_rows(members.select("segment"), zip(range(len(users))))


def test_forecast_error_against_trailing_mean_baseline(spark, sample_root):
    folder = f"{sample_root}/sf0.1"
    pdf = learning.forecast_channel_traffic(spark, folder).toArrow().to_pandas()
    start = pdf.day.min()
    means = sql_rows(
        folder,
        f"""SELECT channel_name, count(*) FILTER (ts >= DATE '{start}' - 28) / 28,
                   sum(if(ts >= DATE '{start}' - 28, cost, 0)) / 28
            FROM results WHERE ts < '{start}' GROUP BY ALL""",
    )
    pdf = pdf.merge(
        pd.DataFrame(means, columns=["channel_name", "sessions_mean", "cost_mean"])
    )
    assert len(pdf) == 7 * len(means)
    for metric, max_error_ratio in (("sessions", 1.0), ("cost", 1.25)):
        forecast = pdf[f"{metric}_forecast"]
        mean = pdf[f"{metric}_mean"]
        assert (forecast >= 0).all()
        assert (forecast - pdf[metric]).abs().sum() < max_error_ratio * (
            mean - pdf[metric]
        ).abs().sum()


def test_forecast_ignores_inactive_week_and_target_week(spark):
    monday = date(2023, 10, 2)

    def base_traffic(day):
        return 30 if day.weekday() == 6 else 10

    days = [monday + timedelta(days=n) for n in (*range(-28, -14), *range(-7, 7))]
    rows = [
        (
            "Paid",
            day,
            base_traffic(day) if day < monday else 999,
            2.0 * base_traffic(day),
        )
        for day in days
    ]
    traffic = create_local_dataframe(spark, rows, TRAFFIC_DDL)
    expected = [
        ("Paid", day, 1.0 * base_traffic(day), 2.0 * base_traffic(day))
        for day in days[-7:]
    ]
    assert_rows(forecast_week(traffic, monday), expected)


@pytest.fixture
def square_root_returns(spark):
    multipliers = {"Strong": 6.0, "Weak": 5.0}
    rows = [
        (name, n * n, m * n) for name, m in multipliers.items() for n in range(1, 11)
    ]
    return create_local_dataframe(
        spark, [*rows, ("New", 7.0, 70.0), ("Free", 0.0, 9.0)], DAILY_DDL
    )


def test_response_curves_recover_a_power_law(square_root_returns):
    expected = [("Strong", 10, 6.0, 0.5, 0.0), ("Weak", 10, 5.0, 0.5, 0.0)]
    assert_rows(spend_response_curves(square_root_returns), expected)


@pytest.mark.parametrize(
    ("shift", "strong"), [(0.5, 770 * 36 / 61), (0.1, 423.5), (0.0, 385.0)]
)
def test_budget_reallocation_maximizes_return_within_shift_limit(
    square_root_returns, shift, strong
):
    plan = reallocate_budget(square_root_returns, shift).select(
        "channel_name", "proposed_cost"
    )
    assert_rows(plan, [("Strong", strong), ("Weak", 770 - strong), ("New", 7.0)])


def test_budget_query_preserves_total_cost_and_increases_expected_revenue(
    spark, sample_root
):
    plan = (
        learning.reallocate_budget(spark, f"{sample_root}/sf0.01").toArrow().to_pandas()
    )
    assert plan.proposed_cost.sum() == pytest.approx(plan.cost.sum())
    assert (plan.proposed_cost / plan.cost).round(9).between(0.5, 1.5).all()
    assert plan.expected_revenue.sum() > plan.credit_revenue.sum()
