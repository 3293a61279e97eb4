"""Delete inactive users from a warehouse while preserving their totals in the report.

A run archives the totals of expired rows, checkpoints that deletion is in progress, deletes the
rows, and checkpoints completion. A run that finds an in-progress checkpoint finishes that deletion
before starting its own, so no total is lost or archived twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.clock import Instant, Period, to_seconds
from touchline.functions.kpis import amounts
from touchline.inputs import Inputs
from touchline.operators.membership import KeyFilter
from touchline.operators.reporting import AMOUNTS, channel_day, session_results
from touchline.operators.timeline import filter_conversions_by_period, filter_time_range
from touchline.schemas import ARCHIVED_TOTALS, REPORT
from touchline.scratch import materialize
from touchline.sources.warehouse import Warehouse

CURSOR = "retention"

_FINISHED_RUNS = "finished runs"
_DELETING = "deleting"


def expire_inactive_users(warehouse: Warehouse, cutoff: Instant) -> None:
    """Delete users who have no session or order with a valid timestamp at or after ``cutoff``.

    Their sessions and orders are deleted, along with every cost and credit that references them.
    Their channel-day totals are archived without identifiers and included in later reports.
    """
    cursor = warehouse.cursor(CURSOR)
    checkpoint = cursor.read()
    run_id = checkpoint.seen.get(_FINISHED_RUNS, 0)
    if _DELETING in checkpoint.seen:
        _delete_expired_rows(
            warehouse, *_find_expired_rows(warehouse, checkpoint.position)
        )
        run_id += 1
        cursor.move(checkpoint.position, {_FINISHED_RUNS: run_id})

    expired, session_ids = _find_expired_rows(warehouse, to_seconds(cutoff))
    warehouse.log(ARCHIVED_TOTALS).write(
        _channel_day_totals(warehouse, expired), run_id
    )
    cursor.move(cutoff, {_FINISHED_RUNS: run_id, _DELETING: 1})
    _delete_expired_rows(warehouse, expired, session_ids)
    cursor.move(cutoff, {_FINISHED_RUNS: run_id + 1})


def archived_and_live_totals(warehouse: Warehouse) -> DataFrame:
    """Return sessions, cost, credit and revenue by ``part`` (archived or live) and channel-day."""
    archive = warehouse.log(ARCHIVED_TOTALS).read().groupBy(*REPORT.key)
    archived = archive.agg(F.sum("sessions").alias("sessions"), *amounts(*AMOUNTS))
    live = _channel_day_totals(warehouse, warehouse.inputs).select(F.lit("live"), "*")
    return archived.select(F.lit("archived").alias("part"), "*").union(live)


def _channel_day_totals(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    grouped = session_results(warehouse.credits.read(), inputs).groupBy(*channel_day())
    return grouped.agg(F.count("*").alias("sessions"), *amounts(*AMOUNTS))


def _find_expired_rows(warehouse: Warehouse, cutoff: int) -> tuple[Inputs, KeyFilter]:
    """Return inactive users' rows and session IDs. Deleting them makes no other user inactive."""
    inputs = warehouse.inputs
    retention_period = Period.since(cutoff)
    visitors = filter_time_range(inputs.sessions, retention_period).select("user_id")
    buyers = filter_conversions_by_period(inputs.conversions, retention_period).select(
        "user_id"
    )
    active = KeyFilter.of(visitors.union(buyers), inputs.sessions, inputs.conversions)
    sessions = active.outside(inputs.sessions)
    conversions = active.outside(inputs.conversions)
    target_dfs = (inputs.sessions, inputs.costs, warehouse.credits.read())
    session_ids = KeyFilter.of(sessions.select("session_id"), *target_dfs)
    return (
        Inputs(sessions, materialize(conversions), session_ids.inside(inputs.costs)),
        session_ids,
    )


def _delete_expired_rows(
    warehouse: Warehouse, expired: Inputs, session_ids: KeyFilter
) -> None:
    """Delete costs and credits first, as a rerun can only find them through sessions and orders."""
    credits = warehouse.credits
    target_dfs = (warehouse.conversions.read(), credits.read())
    order_ids = KeyFilter.of(expired.conversions.select("conv_id"), *target_dfs)

    def delete_credits() -> None:
        affected_orders = materialize(
            order_ids.outside(session_ids.inside(credits.read())).select("conv_id")
        )
        credits.upsert(
            session_ids.outside(credits.read_orders(affected_orders)),
            affected_orders.union(order_ids.keys),
        )

    run_concurrently(
        warehouse.spark, delete_credits, lambda: warehouse.costs.delete(session_ids)
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.sessions.delete(session_ids),
        lambda: warehouse.conversions.delete(order_ids),
    )
