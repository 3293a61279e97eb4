"""Incrementally update daily channel spend as cost corrections arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.clock import DAY, UNDATED, report_partition
from touchline.functions.kpis import sum_or_zero
from touchline.inputs import Inputs
from touchline.operators.arrivals import latest_arrivals
from touchline.operators.bounded import distinct_keys
from touchline.operators.reporting import channel_day, join_session_costs
from touchline.plans.corrections import quarantine_arrivals
from touchline.schemas import COST_ARRIVALS, COSTS, TableSpec
from touchline.scratch import materialize
from touchline.sources.table import Table
from touchline.sources.warehouse import Warehouse
from touchline.streaming.runner import (
    ChangedDayTracker,
    Landing,
    collect_distinct_days,
    drain,
)

JOB_NAME = "channel_spend"

CHANNEL_SPEND = TableSpec(
    "channel_spend",
    {
        "channel_name": "string",
        "date": "string",
        "cost": "double",
        "costed_sessions": "bigint",
    },
    key=("channel_name", "date"),
)

# The latest correction for each session, partitioned by the session's report day.
LATEST_CORRECTIONS = replace(COST_ARRIVALS, name="latest_cost_corrections")


def track_channel_spend(
    warehouse: Warehouse, corrections: Landing, inputs: Inputs
) -> Table:
    """Maintain and return a table of spend per channel and date.

    A session's latest correction overrides its cost. Affected days are fully recomputed instead
    of adjusted by deltas, so replays are idempotent and rounding errors do not accumulate.
    """
    spend_table = warehouse.table(CHANNEL_SPEND, report_partition("date"))
    corrections_table = warehouse.table(LATEST_CORRECTIONS)
    tracker = ChangedDayTracker(warehouse, JOB_NAME, inputs.sessions)

    def refresh_spend(corrected_days: set[str]) -> None:
        if days := corrected_days | tracker.days:
            totals = compute_corrected_spend(
                inputs.on_report_days(days), corrections_table.read_by_day(days)
            )
            spend_table.replace(totals, days)
            tracker.settle()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days, _ = run_concurrently(
            warehouse.spark,
            lambda: _upsert_latest_corrections(
                corrections_table, batch_df, inputs.sessions
            ),
            lambda: quarantine_arrivals(warehouse, batch_df, COST_ARRIVALS),
        )
        refresh_spend(days)

    if tracker.days and corrections_table.days():
        _sync_correction_days(
            corrections_table, inputs.on_report_days(tracker.days).sessions
        )
    drain(
        warehouse,
        JOB_NAME,
        corrections.stream(warehouse.spark, COST_ARRIVALS),
        process_batch,
    )
    refresh_spend(set())
    return spend_table


def compute_corrected_spend(inputs: Inputs, arrivals: DataFrame) -> DataFrame:
    """Apply the latest corrections, then sum cost and count costed sessions per channel and day."""
    latest_corrections = latest_arrivals(arrivals, COSTS).select(
        "session_id", F.struct("cost").alias("latest")
    )
    cost = F.when(F.col("latest").isNull(), F.col("cost")).otherwise(
        F.col("latest.cost")
    )
    return (
        join_session_costs(inputs.sessions, inputs.costs)
        .join(latest_corrections, "session_id", "left")
        .groupBy(*channel_day())
        .agg(sum_or_zero(cost).alias("cost"), F.count(cost).alias("costed_sessions"))
    )


def _upsert_latest_corrections(
    corrections_table: Table, batch_df: DataFrame, sessions: DataFrame
) -> set[str]:
    """Upsert the latest correction for each session in the batch and return the affected days."""
    session_ids = distinct_keys(batch_df.select("session_id"))
    versions = (
        corrections_table.read()
        .join(session_ids, "session_id", "left_semi")
        .unionByName(batch_df)
    )
    session_days = _get_session_report_days(
        sessions.join(session_ids, "session_id", "left_semi")
    )
    latest_with_day = latest_arrivals(versions, LATEST_CORRECTIONS).join(
        session_days, "session_id", "left"
    )
    updates = materialize(latest_with_day.fillna({DAY: UNDATED}))
    corrections_table.upsert(updates, COSTS.key)
    return collect_distinct_days(updates)


def _sync_correction_days(corrections_table: Table, sessions: DataFrame) -> None:
    """Move corrections to their session's partition if the session arrived late or changed day."""
    stored_corrections = corrections_table.read_by_day().withColumnRenamed(
        DAY, "filed_under"
    )
    joined = stored_corrections.join(_get_session_report_days(sessions), "session_id")
    corrections_table.upsert(
        joined.where(F.col("filed_under") != F.col(DAY)), COSTS.key
    )


def _get_session_report_days(sessions: DataFrame) -> DataFrame:
    return sessions.select("session_id", report_partition("event_date").alias(DAY))
