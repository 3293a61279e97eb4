"""Queries on journeys, their scores, and the time ranges in which they are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.clock import Instant, Period, event_timestamp
from touchline.operators import journeys, ranges, redistribution, scoring
from touchline.operators.scoring import EQUAL_WEIGHTS, PHASES, PhaseWeights
from touchline.operators.timeline import filter_time_range
from touchline.plans import coded
from touchline.schemas import REDISTRIBUTION_RULES
from touchline.semantics import Semantics
from touchline.sources.dataset import Dataset
from touchline.sources.warehouse import Warehouse

DEFAULT_START = "2023-09-01 00:00:00"
DEFAULT_END = "2023-10-01 00:00:00"
DEFAULT_CURSOR = "2023-08-29 08:00:02.100"


def customer_journeys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sessions preceding each order, in the scoring service's input format."""
    data = Dataset(spark, folder)
    return journeys.customer_journeys(data.sessions, data.conversions)


def customer_journeys_coded(
    spark: SparkSession,
    folder: str,
    start: Instant = DEFAULT_START,
    end: Instant = DEFAULT_END,
) -> DataFrame:
    """Join sessions in an inclusive time range to their users' orders (``CODED`` semantics)."""
    data = Dataset(spark, folder)
    period = Period.closed(start, end)
    return journeys.customer_journeys(
        data.sessions, data.conversions, period, Semantics.CODED
    )


def rank_journey_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all of a user's sessions per order: pre-conversion first, then most recent first."""
    data = Dataset(spark, folder)
    order_sessions = journeys.join_user_sessions(data.sessions, data.conversions)
    return journeys.rank_journey_sessions(order_sessions).select(
        "conv_id", "session_id", "user_id", "before_conversion", "session_rank"
    )


def converting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order with its latest preceding session, if any."""
    data = Dataset(spark, folder)
    return journeys.converting_sessions(data.sessions, data.conversions)


def score_journeys(
    spark: SparkSession, folder: str, weights: PhaseWeights = EQUAL_WEIGHTS
) -> DataFrame:
    """Compute each journey session's three phase shares and credit using the built-in model."""
    data = Dataset(spark, folder)
    all_journeys = journeys.build_journeys(data.sessions, data.conversions)
    return scoring.score_journeys(all_journeys, weights).select(
        "conv_id", "session_id", *PHASES, "credit"
    )


def redistribute_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Return model credit before and after redistribution.

    Credit moves from the channels in the rules table to the rest of each journey.
    """
    data = Dataset(spark, folder)
    scores = scoring.score_journeys(
        journeys.build_journeys(data.sessions, data.conversions)
    )
    credits = scores.select("conv_id", "session_id", "channel_name", "credit")
    return redistribution.redistribute_credit(credits, data.table(REDISTRIBUTION_RULES))


def sessions_in_range(
    spark: SparkSession,
    folder: str,
    start: Instant = DEFAULT_START,
    end: Instant = DEFAULT_END,
) -> DataFrame:
    """Return sessions from ``start`` to ``end`` inclusive, with their event timestamp."""
    event_ts = event_timestamp("event_date", "event_time").alias("event_ts")
    sessions = filter_time_range(
        Dataset(spark, folder).sessions, Period.closed(start, end)
    )
    return sessions.select("session_id", "user_id", event_ts, "channel_name")


def split_time_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Plan a backfill as fixed ranges over the orders' span, with order and journey row counts."""
    data = Dataset(spark, folder)
    return ranges.split_time_ranges(data.sessions, data.conversions)


def split_time_ranges_coded(spark: SparkSession, folder: str) -> DataFrame:
    """Split the sessions' time span into equal inclusive ranges and count the sessions in each."""
    return ranges.split_time_ranges_coded(Dataset(spark, folder).sessions)


def next_batch(
    spark: SparkSession, folder: str, cursor: Instant | None = DEFAULT_CURSOR
) -> DataFrame:
    """Return the sessions that the next ``CODED`` run would process, resuming from ``cursor``."""
    warehouse = Warehouse.fresh(spark)
    warehouse.cursor(coded.CURSOR).move(cursor)
    return coded.preview_next_run(warehouse, Dataset(spark, folder).sessions)
