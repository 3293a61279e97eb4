"""Streaming attribution of incoming orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.inputs import Inputs
from touchline.operators.scoring import Scorer, score_journeys
from touchline.plans.attribution import history_of, rescore
from touchline.plans.reports import refresh_report_days, report_days
from touchline.schemas import CONVERSIONS
from touchline.scratch import materialize
from touchline.sources.warehouse import Warehouse
from touchline.streaming.runner import ChangedDayTracker, Landing, drain

JOB_NAME = "stream_attribution"


def attribute_arriving_orders(
    warehouse: Warehouse,
    orders: Landing,
    sessions: DataFrame,
    costs: DataFrame,
    scorer: Scorer = score_journeys,
) -> None:
    """Score each micro-batch of orders against stored sessions and refresh affected report days.

    Duplicate and arbitrarily late orders are supported, since no state store is used. An updated
    order replaces the version from the older file. Days with new sessions since the last run are
    also refreshed, even if no orders have arrived.
    """
    spark = warehouse.spark
    tracker = ChangedDayTracker(warehouse, JOB_NAME, sessions)

    def refresh_report(credit_days: set[str]) -> None:
        conversions = _latest(_with_source_file(orders.read(spark, CONVERSIONS)))
        refresh_report_days(
            warehouse, Inputs(sessions, conversions, costs), credit_days, tracker.days
        )
        tracker.settle()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_orders = materialize(_latest(batch_df))
        journeys = rescore(
            warehouse, history_of(sessions, latest_orders), latest_orders, scorer
        )
        refresh_report(report_days(journeys.visits))

    drain(
        warehouse,
        JOB_NAME,
        _with_source_file(orders.stream(spark, CONVERSIONS)),
        process_batch,
    )
    if tracker.days:
        refresh_report(set())


def _with_source_file(orders: DataFrame) -> DataFrame:
    source_file = F.struct("_metadata.file_modification_time", "_metadata.file_path")
    return orders.select(*CONVERSIONS.columns, source_file.alias("file"))


def _latest(orders: DataFrame) -> DataFrame:
    latest_record = F.max(F.struct("file", *CONVERSIONS.columns)).alias("newest")
    return orders.groupBy("conv_id").agg(latest_record).select("newest.*").drop("file")
