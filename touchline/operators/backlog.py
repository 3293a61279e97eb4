"""Single-pass backfill that produces the same report as many consecutive ``CODED`` runs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.inputs import Inputs
from touchline.operators.journeys import Journeys, build_journeys
from touchline.operators.membership import KeyFilter
from touchline.operators.ordered import count, minimum, nearest
from touchline.operators.ranges import Backlog
from touchline.operators.reporting import (
    AMOUNTS,
    channel_day,
    coded_amounts,
    join_session_costs,
)
from touchline.operators.scoring import EQUAL_WEIGHTS, PhaseWeights, phase_shares
from touchline.operators.skew import salted_join
from touchline.operators.timeline import (
    find_hot_users,
    filter_conversions_by_period,
    engagement_counts,
    filter_time_range,
    is_order,
    is_session,
    merge_timeline,
    with_conversion_time,
    with_session_time,
)
from touchline.schemas import REPORT
from touchline.scratch import materialize
from touchline.semantics import Semantics


def backlog_report(
    inputs: Inputs,
    backlog: Backlog,
    num_runs: int,
    weights: PhaseWeights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Report the next ``num_runs`` ``CODED`` runs, keeping the earliest result per channel-day."""
    run_credits = _credit_per_run(inputs, backlog, num_runs, weights)
    return _first_report_per_channel_day(
        run_credits, backlog.period(0, num_runs - 1).prune(inputs.costs)
    )


def backlog_journeys(inputs: Inputs, backlog: Backlog, num_runs: int) -> Journeys:
    """Build the journeys of the next ``num_runs`` ``CODED`` runs as one batch for any scorer."""
    period = backlog.period(0, num_runs - 1)
    sessions = with_session_time(filter_time_range(inputs.sessions, period))
    conversions = inputs.conversions
    buyer_filter = KeyFilter.of(
        conversions.select("user_id"), period.prune(inputs.sessions)
    )
    run_sessions = _assign_runs(buyer_filter.inside(sessions), backlog, num_runs)
    user_runs = run_sessions.select("user_id", "run").distinct()
    orders = salted_join(
        conversions, user_runs, find_hot_users(conversions), salt_by="conv_id"
    )

    def prefix_with_run(df: DataFrame, *id_cols: str) -> DataFrame:
        return df.withColumns({name: F.concat_ws(":", "run", name) for name in id_cols})

    journeys = build_journeys(
        prefix_with_run(run_sessions, "user_id"),
        materialize(prefix_with_run(orders, "user_id", "conv_id")),
        semantics=Semantics.CODED,
    )
    return replace(journeys, by_run=True)


def scored_backlog_report(scores: DataFrame, costs: DataFrame) -> DataFrame:
    """Build the :func:`backlog_report` output from scored journey rows with a ``run`` column."""
    per_session = scores.groupBy("session_id", "run", "channel_name", "event_date")
    run_credits = per_session.agg(
        F.count("*").alias("credits"), F.sum("credit").alias("credit")
    )
    return _first_report_per_channel_day(run_credits, costs)


def _assign_runs(sessions: DataFrame, backlog: Backlog, num_runs: int) -> DataFrame:
    """Return one row per session and ``run``. A session on a run boundary belongs to both runs."""
    ts = F.col("ts")
    runs = F.array_distinct(F.array(backlog.run_at(ts - 1), backlog.run_at(ts)))
    return sessions.withColumn("run", F.explode(runs)).where(
        F.col("run").between(0, num_runs - 1)
    )


def _first_report_per_channel_day(
    run_credits: DataFrame, costs: DataFrame
) -> DataFrame:
    return (
        join_session_costs(run_credits, costs, Semantics.CODED)
        .groupBy(*channel_day(), "run")
        .agg(*coded_amounts())
        .groupBy(*REPORT.key)
        .agg(*(F.min_by(name, "run").alias(name) for name in AMOUNTS))
    )


def _credit_per_run(
    inputs: Inputs, backlog: Backlog, num_runs: int, weights: PhaseWeights
) -> DataFrame:
    """Compute the credit count (``credits``) and sum (``credit``) per run and buyer session.

    Within a run, all of a user's orders share the same journey and differ only in the converting
    session. It is therefore enough to count the orders each session converts: those that directly
    follow it and, for the last session, also any that no other session converts.
    """
    period = backlog.period(0, num_runs - 1)
    ts = F.col("ts")
    hot_users = find_hot_users(inputs.sessions, inputs.conversions)
    buyers = inputs.conversions.groupBy("user_id").agg(F.count("*").alias("credits"))
    sessions = with_session_time(filter_time_range(inputs.sessions, period))
    run_sessions = _assign_runs(
        salted_join(sessions, buyers, hot_users, salt_by="session_id"),
        backlog,
        num_runs,
    )
    orders = with_conversion_time(
        filter_conversions_by_period(inputs.conversions, period)
    )
    orders = orders.withColumn("run", backlog.run_at(ts - 1))

    prior_orders = F.col("orders_passed")
    session_stats = (
        merge_timeline(run_sessions, orders, hot_users, keys=("user_id", "run"))
        .before(passed=count(is_session()), orders_passed=count(is_order()))
        .where(is_session())
        .overall(**engagement_counts(), orders_at_first=minimum(prior_orders))
        .after(orders_at_next=nearest(prior_orders))
        .with_columns(position=F.col("passed") + 1, converting=F.lit(None))
        .rows
    )
    cumulative_orders = F.coalesce(
        "orders_at_next", F.col("credits") + F.col("orders_at_first")
    )
    mean_closer = F.coalesce(
        "closer", (cumulative_orders - prior_orders) / F.col("credits")
    )
    return (
        session_stats.withColumns(phase_shares())
        .withColumn("closer", mean_closer)
        .withColumn("credit", weights.blend() * F.col("credits"))
    )
