import pytest
from pyspark.sql import functions as F

from tests import small_shop
from tests.support import (
    assert_rows,
    make_hot_key_inputs,
    get_physical_plan,
    collect_rows,
    settings,
)
from touchline.analytics.models import build_direct_report, time_decay_attribution
from touchline.functions.kpis import with_kpis
from touchline.inputs import Inputs
from touchline.operators.bounded import create_local_dataframe
from touchline.operators.reporting import channel_report, channel_report_coded
from touchline.schemas import CONVERSIONS, COSTS, SESSIONS


def test_channel_report_counts_each_cost_once(shop):
    assert_rows(with_kpis(channel_report(shop.credits, shop.inputs)), small_shop.REPORT)


def test_coded_report_counts_cost_per_credit_and_ignores_revenue(shop):
    assert_rows(
        with_kpis(channel_report_coded(shop.credits, shop.inputs)),
        small_shop.CODED_REPORT,
    )


def test_kpis_return_null_for_zero_divisor_and_default_null_divisor_to_one(spark):
    cases = [
        (1, 3.0, 0.75, 6.0, 4.0, 2.0),
        (2, 0.0, 0.0, 6.0, None, None),
        (3, 3.0, None, 6.0, 3.0, 2.0),
        (4, None, 0.75, 6.0, None, 6.0),
    ]
    ddl = "id int, cost double, credit double, credit_revenue double"
    assert_rows(
        with_kpis(create_local_dataframe(spark, [case[:4] for case in cases], ddl)),
        cases,
    )


def test_channel_report_joins_use_single_column_keys(spark, shop):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(channel_report(shop.credits, shop.inputs))
    joins = [line for line in plan.splitlines() if line.startswith("Left keys")]
    assert len(joins) == 3
    assert all(line.startswith("Left keys [1]") for line in joins)


def test_direct_report_scales_to_hot_user_with_billions_of_pairs(spark):
    size = 100_000
    totals = build_direct_report(make_hot_key_inputs(spark, size)).agg(
        F.sum("credit"), F.sum("credit_revenue")
    )
    assert collect_rows(totals) == [pytest.approx((size, 2 * size))]


def test_time_decay_stays_finite_over_centuries(spark):
    sessions = [
        ("s1", "u", "1900-01-01", "00:00:00", "A", 0, 0, 0),
        ("s2", "u", "1900-01-08", "00:00:00", "B", 0, 0, 0),
        ("s3", "u", "1969-12-25", "00:00:00", "C", 0, 0, 0),
        ("s4", "u", "1970-01-08", "00:00:00", "D", 0, 0, 0),
    ]
    conversions = [
        ("c1", "u", "1960-01-01", "00:00:00", 1.0),
        ("c2", "u", "2999-01-01", "00:00:00", 1.0),
    ]
    tables = zip(
        (sessions, conversions, []), (SESSIONS, CONVERSIONS, COSTS), strict=True
    )
    report = time_decay_attribution(
        Inputs(
            *(create_local_dataframe(spark, rows, spec.ddl) for rows, spec in tables)
        )
    )
    expected = [("A", 1 / 3), ("B", 2 / 3), ("C", 0.2), ("D", 0.8)]
    assert_rows(report.select("channel_name", "credit"), expected)
