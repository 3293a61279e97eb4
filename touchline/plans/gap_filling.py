"""Impute credits for orders that the scoring service has not scored."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import Instant, to_seconds
from touchline.functions.kpis import sum_or_zero, with_kpis
from touchline.inputs import Inputs
from touchline.learning.credit_model import CreditModel
from touchline.operators.journeys import Journeys, build_journeys
from touchline.operators.reporting import session_spend
from touchline.operators.scoring import SCORED_COLUMNS, project_attribution
from touchline.operators.skew import join_orders
from touchline.plans.attribution import credit_rows
from touchline.plans.reports import export_report, publish_snapshot
from touchline.schemas import CREDITS, REPORT
from touchline.scratch import new_scratch_path, materialize
from touchline.sources.warehouse import Warehouse

SERVICE, ESTIMATED = "service", "estimated"


def fill_credit_gaps(
    warehouse: Warehouse,
    inputs: Inputs,
    service_credits: DataFrame,
    train_before: Instant,
    *,
    model_path: str | None = None,
    publish_to: str | None = None,
    run_time: Instant | None = None,
) -> DataFrame:
    """Write credits for every journey, tagged with their ``source``, and publish the report.

    An order counts as scored if its service credits all lie in [0, 1] and cover exactly the
    sessions in its journey. A model is trained on the scored orders before ``train_before``, saved
    to ``model_path`` (which must be a new path) and used to estimate all unscored orders.

    The returned report has separate columns for each source. Its ``test_error`` is predicted
    credit minus service credit on the later, held-out scored orders, and indicates how reliable
    the estimates are.
    """
    join_keys = list(CREDITS.key)
    is_scored = F.col("scored")
    journeys = build_journeys(inputs.sessions, inputs.conversions)
    journey_rows = journeys.rows().select(*SCORED_COLUMNS)
    labels = materialize(
        project_attribution(service_credits).join(journey_rows, join_keys, "left")
    )
    journeys = _mark_scored(journeys, labels)
    is_train = is_scored & (F.col("conv_ts") < to_seconds(train_before))
    path = model_path or new_scratch_path(warehouse.spark, "model")
    predicted = CreditModel.train(journeys.where(is_train), labels, path)(
        journeys.where(~is_train)
    )

    order_flags = journeys.orders.select("conv_id", is_scored, is_train.alias("trains"))
    combined = _credits_with_source(SERVICE, labels).unionByName(
        _credits_with_source(ESTIMATED, predicted)
    )
    from_service = F.col("source") == SERVICE
    credits = materialize(
        join_orders(combined, order_flags).where(is_scored | ~from_service)
    )
    warehouse.credits.replace(credits.where(is_scored == from_service), journeys.orders)

    report = materialize(_build_report(credits, inputs))
    warehouse.report.replace(report)
    publish_snapshot(warehouse, export_report(warehouse), publish_to, run_time)
    return with_kpis(report).drop("credit", "credit_revenue")


def _mark_scored(journeys: Journeys, labels: DataFrame) -> Journeys:
    is_valid = F.col("conv_ts").isNotNull() & F.col("credit").between(0, 1)
    counts = labels.groupBy("conv_id").agg(
        F.when(F.every(is_valid), F.count("*")).alias("sound")
    )
    orders = journeys.orders.join(counts, "conv_id", "left")
    flagged_orders = orders.withColumn(
        "scored", F.col("sound").eqNullSafe(F.col("sessions"))
    )
    return replace(journeys, orders=materialize(flagged_orders.drop("sound")))


def _credits_with_source(source: str, scores: DataFrame) -> DataFrame:
    return credit_rows(scores).withColumn("source", F.lit(source))


def _build_report(credits: DataFrame, inputs: Inputs) -> DataFrame:
    is_scored = F.col("scored")
    from_service = F.col("source") == SERVICE
    credit = F.col("credit")

    def sum_if(value: Column, condition: Column) -> Column:
        return sum_or_zero(F.when(condition, value))

    signed_credit = F.when(from_service, -credit).otherwise(credit)
    return (
        session_spend(inputs)
        .unionByName(credits, allowMissingColumns=True)
        .groupBy(*REPORT.key)
        .agg(
            sum_or_zero("cost").alias("cost"),
            sum_if(credit, from_service).alias("service_credit"),
            sum_if(F.col("credit_revenue"), from_service).alias("service_revenue"),
            sum_if(credit, ~is_scored).alias("estimated_credit"),
            sum_if(F.col("credit_revenue"), ~is_scored).alias("estimated_revenue"),
            sum_if(signed_credit, is_scored & ~F.col("trains")).alias("test_error"),
        )
        .withColumn("credit", F.col("service_credit") + F.col("estimated_credit"))
        .withColumn(
            "credit_revenue", F.col("service_revenue") + F.col("estimated_revenue")
        )
    )
