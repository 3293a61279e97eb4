"""Build journeys from the session and order streams, regardless of arrival order.

Journeys have no lookback limit, so a stream-stream join could never evict state, and it would
keep a shared device's entire history in one state partition. History is stored as Parquet
instead, and each micro-batch reprocesses only the users it contains.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.clock import DAY, date_partition, timestamp_partition, utc_date
from touchline.operators.bounded import prefilter_by_keys
from touchline.operators.journeys import join_prior_sessions
from touchline.operators.membership import KeyFilter
from touchline.operators.ordered import OrderedGroups, maximum
from touchline.operators.timeline import (
    find_hot_users,
    is_closer,
    is_order,
    is_session,
    timed_conversions,
    timed_sessions,
)
from touchline.plans.attribution import history_of
from touchline.schemas import CONVERSIONS, SESSIONS, TableSpec
from touchline.scratch import materialize
from touchline.sources.batch_log import BATCH_COLUMN
from touchline.sources.table import Table
from touchline.sources.warehouse import Warehouse
from touchline.streaming.runner import (
    Landing,
    collect_distinct_days,
    drain,
    append_new_records,
)

JOURNEY_ROWS = TableSpec(
    "journey_rows",
    {
        "conv_id": "string",
        "session_id": "string",
        "user_id": "string",
        "channel_name": "string",
        "lag_seconds": "bigint",
    },
    key=("conv_id", "session_id"),
)

OPEN_JOURNEYS = TableSpec(
    "open_journeys",
    {
        "user_id": "string",
        "open_sessions": "bigint",
        "closer_sessions": "bigint",
        "first_channel": "string",
        "last_channel": "string",
        "last_seen": "timestamp",
    },
    key=("user_id",),
)

# The state needed to compute open journeys. A null session_id marks the user's latest order.
OPEN_EVENTS = TableSpec(
    "open_events",
    {
        "user_id": "string",
        "ts": "bigint",
        "session_id": "string",
        "channel_name": "string",
        "closer_engagement": "int",
    },
    optional=("session_id", "channel_name", "closer_engagement"),
)


def join_arriving_journeys(
    warehouse: Warehouse, sessions: Landing, orders: Landing
) -> DataFrame:
    """Append each journey row once, when both its session and order have arrived. Return all rows."""
    journey_log = warehouse.log(JOURNEY_ROWS)
    session_log, order_log = (
        warehouse.daily_log(replace(spec, name=f"journeys_{spec.name}"))
        for spec in (SESSIONS, CONVERSIONS)
    )

    def join_new_sessions(new_df: DataFrame) -> DataFrame:
        min_day = min(collect_distinct_days(new_df), default=None)
        later_orders = order_log.read(
            [day for day in order_log.days() if min_day and day >= min_day]
        )
        return join_prior_sessions(
            new_df, prefilter_by_keys(later_orders, new_df.select("user_id"))
        )

    def join_new_orders(new_df: DataFrame, batch_id: int) -> DataFrame:
        max_day = max(collect_distinct_days(new_df), default="")
        prior_sessions = session_log.read(
            [day for day in session_log.days() if day <= max_day]
        )
        return join_prior_sessions(
            history_of(prior_sessions.where(F.col(BATCH_COLUMN) < batch_id), new_df),
            new_df,
        )

    def process_batch(events: DataFrame, batch_id: int) -> None:
        events = events.withColumn(DAY, date_partition(utc_date(F.col("ts"))))
        new_sessions, new_orders = run_concurrently(
            warehouse.spark,
            lambda: append_new_records(
                session_log, events.where(is_session()), batch_id
            ),
            lambda: append_new_records(order_log, events.where(is_order()), batch_id),
        )
        session_matches, order_matches = run_concurrently(
            warehouse.spark,
            lambda: join_new_sessions(new_sessions),
            lambda: join_new_orders(new_orders, batch_id),
        )
        lag = F.col("conv_ts") - F.col("ts")
        journey_log.write(
            session_matches.union(order_matches).withColumn("lag_seconds", lag),
            batch_id,
        )

    drain(
        warehouse,
        "journeys",
        _read_event_stream(warehouse, sessions, orders),
        process_batch,
    )
    return journey_log.read().drop(BATCH_COLUMN)


def track_open_journeys(
    warehouse: Warehouse, sessions: Landing, orders: Landing, compact_every: int = 16
) -> Table:
    """Maintain and return a table of users who have sessions with no subsequent order.

    State consists of open sessions and each user's latest order. It is compacted every
    ``compact_every`` batches, and events closed before a compaction are never read again.
    """
    table = warehouse.table(OPEN_JOURNEYS, timestamp_partition("last_seen"))
    state_log = warehouse.log(OPEN_EVENTS)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        compacted_at = (batch_id - 1) // compact_every * compact_every
        known = (
            state_log.read()
            .where(F.col(BATCH_COLUMN).between(compacted_at, batch_id - 1))
            .drop(BATCH_COLUMN)
        )
        user_filter = KeyFilter.of(events.select("user_id"), known)
        if batch_id and batch_id % compact_every == 0:
            state_to_write = materialize(_compute_open_events(known, events))
            open_events = user_filter.marked(state_to_write, "mentioned").where(
                "mentioned OR delivered"
            )
        else:
            open_events = materialize(
                _compute_open_events(user_filter.inside(known), events)
            )
            state_to_write = open_events.where("delivered")
        state_log.write(state_to_write, batch_id)
        # Only users with an order can end up with no open sessions. All others get a new row.
        latest_orders = open_events.where(~is_session())
        table.upsert(
            _aggregate_open_journeys(open_events),
            OPEN_JOURNEYS.key,
            also_remove=latest_orders,
        )

    drain(
        warehouse,
        "open_journeys",
        _read_event_stream(warehouse, sessions, orders),
        process_batch,
    )
    return table


def _compute_open_events(known: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return each user's latest order and the sessions with no strictly later order, deduplicated.

    ``delivered`` flags the rows present in ``batch_df``. All steps share a single shuffle by user.
    """
    events = known.withColumn("delivered", F.lit(False)).unionByName(
        batch_df.select(*OPEN_EVENTS.columns, F.lit(True).alias("delivered"))
    )
    order_time = F.when(~is_session() & F.col("user_id").isNotNull(), F.col("ts"))
    return (
        OrderedGroups.of(
            events, ["user_id"], ["ts", "session_id"], find_hot_users(events)
        )
        .overall(ordered=maximum(order_time))
        .where(F.col("ordered").isNull() | (F.col("ts") >= F.col("ordered")))
        .aggregated(OPEN_EVENTS.columns, F.max("delivered").alias("delivered"))
    )


def _aggregate_open_journeys(open_events: DataFrame) -> DataFrame:
    sort_key = F.struct("ts", "session_id")
    return (
        open_events.where(is_session())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("open_sessions"),
            F.count_if(is_closer()).alias("closer_sessions"),
            F.min_by("channel_name", sort_key).alias("first_channel"),
            F.max_by("channel_name", sort_key).alias("last_channel"),
            F.timestamp_seconds(F.max("ts")).alias("last_seen"),
        )
    )


def _read_event_stream(
    warehouse: Warehouse, sessions: Landing, orders: Landing
) -> DataFrame:
    """Union both landing zones into one stream of events with valid timestamps."""
    session_stream = timed_sessions(sessions.stream(warehouse.spark, SESSIONS))
    order_stream = timed_conversions(orders.stream(warehouse.spark, CONVERSIONS))
    return session_stream.unionByName(order_stream, allowMissingColumns=True)
