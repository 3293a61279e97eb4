"""Jobs that use CODED semantics to reproduce previously delivered reports.

These jobs keep only the latest credits and never update an existing (channel, date) report row.
Run them against a dedicated warehouse.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import Instant, Period
from touchline.inputs import Inputs
from touchline.operators.backlog import (
    backlog_journeys,
    backlog_report,
    scored_backlog_report,
)
from touchline.operators.journeys import build_journeys
from touchline.operators.ranges import DEFAULT_RANGE_HOURS, Backlog, next_batch
from touchline.operators.reporting import channel_report_coded
from touchline.operators.scoring import (
    SCORED_COLUMNS,
    Scorer,
    project_attribution,
    score_journeys,
)
from touchline.plans.remote import RemoteScorer
from touchline.plans.reports import export_report, insert_unreported, publish_snapshot
from touchline.scratch import materialize
from touchline.semantics import Semantics
from touchline.service.client import ScoringService
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CURSOR = "coded"


def attribute_coded(
    warehouse: Warehouse,
    inputs: Inputs,
    period: Period | None = None,
    scorer: Scorer = score_journeys,
) -> None:
    """Score a period's sessions, overwrite the credit table and insert missing report rows."""
    warehouse.create_tables()
    _replace_credits(warehouse, inputs, period, scorer)
    period_inputs = inputs.during(period) if period else inputs
    insert_unreported(
        warehouse, channel_report_coded(warehouse.credits.read(), period_inputs)
    )


def daily_run(
    warehouse: Warehouse,
    inputs: Inputs,
    *,
    hours: int = DEFAULT_RANGE_HOURS,
    scorer: Scorer = score_journeys,
    publish_to: str | None = None,
    run_time: Instant | None = None,
) -> DataFrame:
    """Process the next time range and publish the report, and only then advance the cursor."""
    cursor = warehouse.cursor(CURSOR)
    backlog = Backlog.of(inputs.sessions, cursor.read().position, hours)
    if not backlog.runs:
        log.info("less than %d hours are pending", hours)
        return export_report(warehouse)
    attribute_coded(warehouse, inputs, backlog.period(0, 0), scorer)
    report = export_report(warehouse)
    publish_snapshot(warehouse, report, publish_to, run_time)
    cursor.move(backlog.cursor_after(1))
    return report


def preview_next_run(
    warehouse: Warehouse, sessions: DataFrame, hours: int = DEFAULT_RANGE_HOURS
) -> DataFrame:
    """Return the sessions the next daily run will process, without advancing the cursor."""
    return next_batch(sessions, warehouse.cursor(CURSOR).read().position, hours)


def catch_up(
    warehouse: Warehouse,
    inputs: Inputs,
    *,
    hours: int = DEFAULT_RANGE_HOURS,
    max_runs: int | None = None,
    scorer: Scorer = score_journeys,
) -> int:
    """Backfill pending daily runs, up to ``max_runs``, and return the number of runs covered.

    The resulting tables and cursor match those of sequential daily runs. All ranges go through
    ``scorer`` in one pass; the built-in model does this without building journey rows. Each run
    would overwrite the previous run's credits, so only the last range's credits are written.
    """
    cursor = warehouse.cursor(CURSOR)
    backlog = Backlog.of(inputs.sessions, cursor.read().position, hours)
    num_runs = backlog.runs if max_runs is None else min(backlog.runs, max_runs)
    if not num_runs:
        return 0
    if scorer is score_journeys:
        _replace_credits(
            warehouse,
            inputs,
            backlog.period(num_runs - 1, num_runs - 1),
            score_journeys,
        )
        report = backlog_report(inputs, backlog, num_runs)
    else:
        journeys = backlog_journeys(inputs, backlog, num_runs)
        id_cols = {"run": journeys.run, "conv_id": journeys.order_id}
        scores = materialize(
            scorer(journeys).select(*SCORED_COLUMNS, "credit").withColumns(id_cols)
        )
        warehouse.credits.replace(
            project_attribution(scores.where(F.col("run") == num_runs - 1))
        )
        report = scored_backlog_report(
            scores, backlog.period(0, num_runs - 1).prune(inputs.costs)
        )
    insert_unreported(warehouse, report)
    cursor.move(backlog.cursor_after(num_runs))
    return num_runs


def catch_up_with_service(
    warehouse: Warehouse,
    inputs: Inputs,
    service: ScoringService,
    *,
    hours: int = DEFAULT_RANGE_HOURS,
    publish_to: str | None = None,
    run_time: Instant | None = None,
) -> DataFrame:
    """Score every journey in the pending ranges with ``service`` and publish the report."""
    scorer = RemoteScorer(warehouse, service, Semantics.CODED, send_oversize=True)
    catch_up(warehouse, inputs, hours=hours, scorer=scorer)
    report = export_report(warehouse)
    publish_snapshot(warehouse, report, publish_to, run_time)
    return report


def _replace_credits(
    warehouse: Warehouse, inputs: Inputs, period: Period | None, scorer: Scorer
) -> None:
    journeys = build_journeys(
        inputs.sessions, inputs.conversions, period, Semantics.CODED
    )
    warehouse.credits.replace(project_attribution(scorer(journeys)), journeys.orders)
