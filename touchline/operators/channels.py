"""Channel-level views of journeys, whose size does not grow with journey length."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ordered import OrderedGroups
from touchline.operators.skew import salted_join
from touchline.operators.timeline import (
    find_hot_users,
    merge_timeline,
    drop_non_buyers,
    timed_conversions,
    timed_sessions,
)
from touchline.schemas import CONVERSIONS


def journey_channels(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return conversions that have a journey, with ``ts`` and the sorted, distinct ``channels``.

    Only a user's first touch per channel matters, so sessions are aggregated before the join.
    """
    contacts = first_contacts(sessions)
    orders = timed_conversions(conversions)
    return (
        salted_join(orders, contacts, find_hot_users(conversions), salt_by="conv_id")
        .select(
            *CONVERSIONS.columns, "ts", channels_before(F.col("ts")).alias("channels")
        )
        .where(F.size("channels") > 0)
    )


def channel_timeline(
    sessions: DataFrame,
    conversions: DataFrame,
    orders: DataFrame,
    num_partitions: int | None = None,
) -> OrderedGroups:
    """Build a timeline per user and channel, adding each order to those of its ``channels``.

    Non-skewed users are repartitioned into ``num_partitions`` if given; otherwise Spark decides.
    """
    channel_orders = orders.withColumn("channel_name", F.explode("channels")).drop(
        "channels"
    )
    hot_users = find_hot_users(sessions, conversions)
    timeline = merge_timeline(
        timed_sessions(sessions), channel_orders, hot_users, ("user_id", "channel_name")
    )
    if num_partitions:
        timeline = replace(
            timeline, whole=timeline.whole.repartition(num_partitions, "user_id")
        )
    return drop_non_buyers(timeline, conversions)


def first_contacts(sessions: DataFrame) -> DataFrame:
    """Return each user's first touches as ``contacts``, a sorted array of (channel_name, since)."""
    return (
        timed_sessions(sessions)
        .groupBy("user_id", "channel_name")
        .agg(F.min("ts").alias("since"))
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("channel_name", "since"))).alias(
                "contacts"
            )
        )
    )


def channels_before(cutoff_ts: Column) -> Column:
    """Return the channels in ``contacts`` first seen before ``cutoff_ts``, or all if it is null."""
    prior_contacts = F.filter(
        "contacts", lambda contact: cutoff_ts.isNull() | (contact["since"] < cutoff_ts)
    )
    return prior_contacts["channel_name"]
