"""Queries that run each step of the attribution job in isolation, to trace a metric's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions import clock, kpis
from touchline.operators import journeys, ranges, reporting, scoring
from touchline.plans.credit_loads import replace_with_responses
from touchline.schemas import INPUT_TABLES, SESSIONS
from touchline.semantics import Semantics
from touchline.sources.dataset import Dataset
from touchline.sources.warehouse import Warehouse

_PAIR_KEY = ("conv_id", "session_id")


def scan_table(
    spark: SparkSession, folder: str, table: str = SESSIONS.name
) -> DataFrame:
    """Read an input table with its declared schema; raise if a column is missing."""
    specs = {spec.name: spec for spec in INPUT_TABLES}
    return Dataset(spark, folder).table(specs[table])


def event_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each session's date and time strings with the parsed timestamp (null if invalid)."""
    event_ts = clock.event_timestamp("event_date", "event_time").alias("event_ts")
    sessions = Dataset(spark, folder).sessions
    return sessions.select("session_id", "event_date", "event_time", event_ts)


def event_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the earliest and latest session timestamps."""
    return ranges.event_time_bounds(Dataset(spark, folder).sessions)


def join_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to all of its user's sessions, flagging those before the conversion."""
    dataset = Dataset(spark, folder)
    pairs = journeys.join_user_sessions(dataset.sessions, dataset.conversions)
    flagged = journeys.flag_before_conversion(pairs)
    return flagged.select(*_PAIR_KEY, "user_id", "channel_name", "before_conversion")


def join_prior_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Join each order to its user's prior sessions, number them and flag the converting one."""
    dataset = Dataset(spark, folder)
    pairs = journeys.join_prior_sessions(dataset.sessions, dataset.conversions)
    flagged = journeys.flag_converting_session(pairs)
    return flagged.select(*_PAIR_KEY, "user_id", "position", "conversion")


def project_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credit rows produced by the built-in model."""
    dataset = Dataset(spark, folder)
    order_journeys = journeys.build_journeys(dataset.sessions, dataset.conversions)
    return scoring.project_attribution(scoring.score_journeys(order_journeys))


def project_attribution_coded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the credit rows produced by the built-in model under ``CODED`` semantics."""
    dataset = Dataset(spark, folder)
    order_journeys = journeys.build_journeys(
        dataset.sessions, dataset.conversions, semantics=Semantics.CODED
    )
    return scoring.project_attribution(scoring.score_journeys(order_journeys))


def replace_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the stored credits with the responses' scores and return the credit table."""
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.fresh(spark)
    warehouse.create_tables()
    warehouse.credits.append(dataset.credits)
    replace_with_responses(warehouse, dataset.responses)
    return scoring.project_attribution(warehouse.credits.read())


def join_credit_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored credits that match an order, with the order's user and revenue."""
    dataset = Dataset(spark, folder)
    return reporting.join_credit_conversions(dataset.credits, dataset.conversions).drop(
        "conv_ts"
    )


def join_credit_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored credits whose session belongs to the order's user, with channel and date."""
    dataset = Dataset(spark, folder)
    valid_credits = reporting.valid_credits(
        dataset.credits, dataset.sessions, dataset.conversions
    )
    return valid_credits.select(*_PAIR_KEY, "credit", *reporting.channel_day())


def join_session_costs(
    spark: SparkSession, folder: str, semantics: Semantics | str = Semantics.SPEC
) -> DataFrame:
    """Join each session to its cost, if it has one."""
    dataset = Dataset(spark, folder)
    sessions_with_costs = reporting.join_session_costs(
        dataset.sessions, dataset.costs, semantics
    )
    return sessions_with_costs.select(
        "session_id", "channel_name", "has_cost_row", "cost"
    )


def join_session_costs_coded(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions with a cost row, the only ones reported under ``CODED`` semantics."""
    return join_session_costs(spark, folder, Semantics.CODED)


def default_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return costs with the ``CODED`` defaults applied for charging and for weighting credit."""
    return Dataset(spark, folder).costs.withColumns(
        {
            "charged_cost": kpis.cost_or_default(reporting.CODED_DEFAULT_COST),
            "weighting_cost": kpis.cost_or_default(0.0),
        }
    )


def unreported_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return channel-days in the default report that are missing from the ``CODED`` report."""
    dataset = Dataset(spark, folder)
    return reporting.unreported_rows(
        reporting.channel_report(dataset.credits, dataset.inputs),
        reporting.channel_report_coded(dataset.credits, dataset.inputs),
    )
