"""Incrementally update credits and the report from a stored cursor.

Each run plans its work, writes the results, and only then advances the cursor. Writes overwrite
rows rather than appending, so a run that fails at any point is safe to retry.
"""

from __future__ import annotations

import logging
import re
import zlib
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.clock import DAY, UNDATED, Period, report_partition
from touchline.inputs import Inputs
from touchline.operators.ranges import DEFAULT_RANGE_HOURS, range_seconds
from touchline.operators.scoring import Scorer, score_journeys
from touchline.operators.timeline import filter_conversions_by_period, timed_conversions
from touchline.plans.attribution import score_period
from touchline.plans.reports import refresh_report_days, report_days
from touchline.sources.cursor import CursorState
from touchline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CURSOR = "incremental"

# State key for the number of orders already processed at the cursor's exact second.
# It is stored alongside the per-day session fingerprints.
_ORDERS_AT_CURSOR = "orders at cursor"


@dataclass(frozen=True)
class PendingWork:
    """The period of orders to score, report days with new sessions, and the next cursor state."""

    period: Period | None
    session_days: set[str]
    progress: CursorState

    def __bool__(self) -> bool:
        return self.period is not None or bool(self.session_days)


def incremental_run(
    warehouse: Warehouse,
    inputs: Inputs,
    *,
    hours: int = DEFAULT_RANGE_HOURS,
    max_ranges: int | None = None,
    scorer: Scorer = score_journeys,
) -> PendingWork:
    """Process pending ranges of length ``hours``, up to ``max_ranges``, and return the work done.

    Late-arriving data is handled by :mod:`touchline.plans.corrections`: orders older than the
    cursor, sessions that change scored journeys, and costs that arrive after their sessions.
    """
    work = plan_work(warehouse, inputs, hours, max_ranges)
    if work:
        store_work(warehouse, inputs, work, scorer)
        warehouse.cursor(CURSOR).move(work.progress.position, work.progress.seen)
    else:
        log.info("nothing is pending")
    return work


def plan_work(
    warehouse: Warehouse,
    inputs: Inputs,
    hours: int = DEFAULT_RANGE_HOURS,
    max_ranges: int | None = None,
) -> PendingWork:
    """Find the work pending since the stored cursor, or from the earliest order if it is unset."""
    state = warehouse.cursor(CURSOR).read()
    stored_fingerprints = dict(state.seen)
    cursor_ts, count_at_cursor = state.position, stored_fingerprints.pop(
        _ORDERS_AT_CURSOR, 0
    )
    (min_ts, count_at_min, max_ts, count_at_max), fingerprints = run_concurrently(
        warehouse.spark,
        lambda: _order_bounds_since(inputs.conversions, cursor_ts),
        lambda: session_fingerprints(warehouse, inputs.sessions),
    )
    period = None
    if max_ts is not None and (max_ts, count_at_max) != (cursor_ts, count_at_cursor):
        start = min_ts if cursor_ts is None else cursor_ts
        num_ranges = (max_ts - start) // range_seconds(hours) + 1
        end = start + min(num_ranges, max_ranges or num_ranges) * range_seconds(hours)
        first_second_is_done = (min_ts, count_at_min) == (cursor_ts, count_at_cursor)
        period = Period(start + 1 if first_second_is_done else start, end)
        cursor_ts, count_at_cursor = (
            (max_ts, count_at_max) if period.end > max_ts else (period.end, 0)
        )
    next_state = CursorState(
        cursor_ts, {**fingerprints, _ORDERS_AT_CURSOR: count_at_cursor}
    )
    return PendingWork(
        period, changed_days(stored_fingerprints, fingerprints), next_state
    )


def store_work(
    warehouse: Warehouse,
    inputs: Inputs,
    work: PendingWork,
    scorer: Scorer = score_journeys,
) -> None:
    """Write credits for the pending orders and refresh the affected report partitions."""
    credit_days = set()
    if work.period is not None:
        journeys = score_period(warehouse, inputs, work.period, scorer)
        credit_days = report_days(journeys.visits)
    refresh_report_days(warehouse, inputs, credit_days, work.session_days)


def session_fingerprints(warehouse: Warehouse, sessions: DataFrame) -> dict[str, int]:
    """Return a fingerprint per report day that detects new sessions, regardless of timestamp.

    By default the fingerprint is the session count. For the warehouse's staged table, it is a
    checksum of the partition's file names, which change on every write, so only the few undated
    sessions need to be scanned.
    """
    fingerprints: Counter[str] = Counter()
    if DAY in sessions.columns and sessions.sameSemantics(
        warehouse.sessions.read_by_day()
    ):
        for path in sessions.inputFiles():
            day, file_name = re.search(f"{DAY}=([^/]+)/([^/]+)$", path).groups()
            fingerprints[day] += zlib.crc32(file_name.encode())
        sessions = sessions.where(F.col(DAY) == UNDATED)
    counts = sessions.groupBy("event_date").count()
    fingerprints.update(
        dict(counts.groupBy(report_partition("event_date")).sum("count").collect())
    )
    return dict(fingerprints)


def changed_days(before: Mapping[str, int], after: Mapping[str, int]) -> set[str]:
    """Return the days whose fingerprint was added, removed or changed."""
    return {day for day, _ in before.items() ^ after.items()}


def _order_bounds_since(conversions: DataFrame, start_ts: int | None) -> Row:
    """Return the min and max order timestamps from ``start_ts`` on, each with its order count."""
    if start_ts is not None:
        conversions = filter_conversions_by_period(conversions, Period.since(start_ts))
    counts_by_ts = timed_conversions(conversions).groupBy("ts").count()
    aggregates = (
        F.min("ts"),
        F.min_by("count", "ts"),
        F.max("ts"),
        F.max_by("count", "ts"),
    )
    return counts_by_ts.agg(*aggregates).first()
