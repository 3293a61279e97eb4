"""Merge each user's sessions and orders into a single timeline.

An order's journey consists of the sessions that precede it in the timeline. Running aggregates
can therefore summarize all journeys in linear time, without joining sessions to orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import Period, conversion_seconds, session_seconds
from touchline.functions.expressions import with_pushdown_barrier
from touchline.operators.ordered import MergeableAggregate, OrderedGroups, count
from touchline.operators.skew import HotKeys, find_hot_keys
from touchline.schemas import CONVERSIONS, SESSIONS

# Orders have a null session_id and nulls sort first, so they precede sessions in the same second.
TIMELINE_ORDER = ("ts", "session_id", "conv_id")


def is_session() -> Column:
    """Return whether a timeline row is a session."""
    return F.col("session_id").isNotNull()


def is_order() -> Column:
    """Return whether a timeline row is an order."""
    return F.col("conv_id").isNotNull()


def is_holder() -> Column:
    """Return whether a session's holder engagement flag is set. Only the value 1 counts as set."""
    return F.col("holder_engagement").eqNullSafe(1)


def is_closer() -> Column:
    """Return whether a session's closer engagement flag is set."""
    return F.col("closer_engagement").eqNullSafe(1)


def engagement_counts() -> dict[str, MergeableAggregate]:
    """Return aggregates that count ``sessions`` and, among them, ``holders`` and ``closers``."""
    return {
        "sessions": count(is_session()),
        "holders": count(is_holder()),
        "closers": count(is_closer()),
    }


def filter_time_range(sessions: DataFrame, period: Period) -> DataFrame:
    """Return the sessions whose timestamp falls within ``period``."""
    return period.prune(sessions).where(period.holds(session_seconds()))


def filter_conversions_by_period(conversions: DataFrame, period: Period) -> DataFrame:
    """Return the conversions whose timestamp falls within ``period``."""
    return period.prune(conversions).where(period.holds(conversion_seconds()))


def with_session_time(sessions: DataFrame) -> DataFrame:
    """Return all sessions with their timestamp as ``ts``, which is null if unparseable."""
    return sessions.select(*SESSIONS.columns, session_seconds().alias("ts"))


def with_conversion_time(conversions: DataFrame) -> DataFrame:
    """Return all conversions with their timestamp as ``ts``, which is null if unparseable."""
    return conversions.select(*CONVERSIONS.columns, conversion_seconds().alias("ts"))


def timed_sessions(sessions: DataFrame) -> DataFrame:
    """Return the sessions that have a valid timestamp, adding it as ``ts``."""
    ts = with_pushdown_barrier(session_seconds()).alias("ts")
    return sessions.select(*SESSIONS.columns, ts).where(F.col("ts").isNotNull())


def timed_conversions(conversions: DataFrame) -> DataFrame:
    """Return the conversions that have a valid timestamp, adding it as ``ts``."""
    ts = with_pushdown_barrier(conversion_seconds()).alias("ts")
    return conversions.select(*CONVERSIONS.columns, ts).where(F.col("ts").isNotNull())


def find_hot_users(df: DataFrame, *other_dfs: DataFrame) -> HotKeys:
    """Find users with too many rows across the given DataFrames for a single task."""
    user_ids = df.select("user_id")
    for other_df in other_dfs:
        user_ids = user_ids.union(other_df.select("user_id"))
    return find_hot_keys(user_ids, ["user_id"])


def merge_timeline(
    sessions: DataFrame,
    orders: DataFrame,
    hot_keys: HotKeys,
    keys: Sequence[str] = ("user_id",),
) -> OrderedGroups:
    """Union sessions and orders into one timeline per key. Both must have a ``ts`` column."""
    events = sessions.unionByName(orders, allowMissingColumns=True)
    return OrderedGroups.of(events, keys, TIMELINE_ORDER, hot_keys)


def drop_non_buyers(timeline: OrderedGroups, orders: DataFrame) -> OrderedGroups:
    """Drop users with no orders to avoid sorting their rows. Hot users are always kept.

    The join reuses the timeline's shuffle. Hot users bypass it, as it would reintroduce skew.
    """
    buyers = orders.select("user_id").distinct()
    return replace(timeline, whole=timeline.whole.join(buyers, "user_id"))


def buyer_timeline(
    sessions: DataFrame,
    conversions: DataFrame,
    hot_users: HotKeys | None = None,
    *,
    keep_untimed: bool = False,
) -> OrderedGroups:
    """Build a timeline of all orders, plus their users' sessions that have a valid timestamp.

    Orders with an unparseable timestamp sort first, so their journeys are empty. If
    ``keep_untimed`` is set, sessions with an unparseable timestamp are kept and sort next.
    """
    timeline = merge_timeline(
        with_session_time(sessions) if keep_untimed else timed_sessions(sessions),
        with_conversion_time(conversions),
        find_hot_users(sessions, conversions) if hot_users is None else hot_users,
    )
    return drop_non_buyers(timeline, conversions)
