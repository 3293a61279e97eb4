"""Customer journeys: the sessions that lead to each order."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import Period, format_seconds
from touchline.functions.expressions import integer_divide
from touchline.operators.ordered import OrderedGroups, count, nearest
from touchline.operators.skew import HotKeys, small_group_rows
from touchline.operators.timeline import (
    buyer_timeline,
    filter_conversions_by_period,
    engagement_counts,
    filter_time_range,
    is_order,
    is_session,
)
from touchline.schemas import CONVERSIONS, SESSIONS
from touchline.scratch import materialize
from touchline.semantics import Semantics
from touchline.session import partitions_for

# Cap the join output at about two million journey rows per tile.
_MAX_VISITS_PER_TILE = 16_384
_MAX_ORDERS_PER_TILE = 128


@dataclass(frozen=True)
class Journeys:
    """Journeys stored as numbered sessions and order summaries, linear in the input size.

    ``visits`` has the session columns, ``ts`` and ``position``, the 1-based session number per
    user. ``orders`` has the conversion columns, ``conv_ts``, the journey's ``sessions``,
    ``holders`` and ``closers`` counts, and the position of its ``converting`` session.
    A journey is the user's visits up to position ``sessions``. Empty journeys are excluded.

    For the join, ``order_index`` is the 0-based order number per user. Each visit matches the
    orders from ``first_order`` (inclusive) to ``user_orders`` (exclusive).

    ``by_run`` is set when multiple runs are scored together. Each user_id and conv_id is then
    prefixed with the run number and a colon, so an order has a separate journey in each run.
    """

    visits: DataFrame
    orders: DataFrame
    by_run: bool = False

    @property
    def run(self) -> Column:
        """The run number parsed from the conv_id prefix, or 0 if not ``by_run``."""
        return (
            F.substring_index("conv_id", ":", 1).cast("bigint")
            if self.by_run
            else F.lit(0)
        )

    @property
    def order_id(self) -> Column:
        """The original conv_id, without the run prefix."""
        return (
            F.substr("conv_id", F.instr("conv_id", ":") + 1)
            if self.by_run
            else F.col("conv_id")
        )

    def where(self, condition: Column) -> Journeys:
        """Filter to journeys whose order summary satisfies ``condition``."""
        return replace(self, orders=self.orders.where(condition))

    def up_to(self, max_sessions: int) -> Journeys:
        """Filter to journeys of at most ``max_sessions`` sessions and drop later visits."""
        visits = self.visits.where(F.col("position") <= max_sessions)
        return replace(self, visits=visits).where(F.col("sessions") <= max_sessions)

    def rows(self) -> DataFrame:
        """Return one row per order and session in its journey, with the columns of both.

        Each user's session-by-order matrix is split into bounded tiles that form the join key.
        Nearly all users fit in one tile; a hot user's tiles are spread across tasks to limit skew.
        """
        spark = self.visits.sparkSession
        visits_per_tile = min(small_group_rows(spark) // 4 + 1, _MAX_VISITS_PER_TILE)
        orders_per_tile = min(visits_per_tile, _MAX_ORDERS_PER_TILE)
        join_keys = ["user_id", "_visit_tile", "_order_tile"]
        visits = self.visits.select(
            "*",
            integer_divide(F.col("position") - 1, visits_per_tile).alias("_visit_tile"),
            _explode_tiles(
                F.col("first_order"), F.col("user_orders") - 1, orders_per_tile
            ).alias("_order_tile"),
        )
        orders = self.orders.select(
            "*",
            _explode_tiles(F.lit(0), F.col("sessions") - 1, visits_per_tile).alias(
                "_visit_tile"
            ),
            integer_divide(F.col("order_index"), orders_per_tile).alias("_order_tile"),
        )
        # Partition by output size; by default Spark would broadcast or coalesce by input size.
        output_rows = self.orders.agg(F.sum("sessions")).first()[0] or 0
        return (
            visits.repartition(partitions_for(spark, output_rows), *join_keys)
            .join(orders.hint("merge"), join_keys)
            .where(F.col("position") <= F.col("sessions"))
            .drop(
                "_visit_tile",
                "_order_tile",
                "first_order",
                "user_orders",
                "order_index",
            )
        )


def build_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    period: Period | None = None,
    semantics: Semantics | str = Semantics.SPEC,
    hot_users: HotKeys | None = None,
) -> Journeys:
    """Build each order's journey from its user's sessions that have a valid timestamp.

    By default a journey contains all sessions strictly before the order, and ``period`` filters
    orders. With ``Semantics.CODED``, ``period`` filters sessions and each of the user's orders gets
    all of them; if none precedes the order, the latest is the converting session. Pass
    ``hot_users`` if already known to skip hot key detection.
    """
    if Semantics(semantics) is Semantics.CODED:
        sessions = filter_time_range(sessions, period) if period else sessions
        return _full_history_journeys(buyer_timeline(sessions, conversions, hot_users))
    if period:
        sessions = Period.until(period.end).prune(sessions)
        conversions = filter_conversions_by_period(conversions, period)
    return _split_timeline(
        buyer_timeline(sessions, conversions, hot_users)
        .before(**engagement_counts(), order_index=count(is_order()))
        .overall(user_orders=count(is_order()))
        .with_columns(
            position=F.col("sessions") + 1,
            converting=F.col("sessions"),
            first_order=F.col("order_index"),
        )
    )


def join_prior_sessions(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Join each order to all of its user's strictly earlier sessions."""
    return build_journeys(sessions, conversions).rows()


def join_user_sessions(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Join each order to all of its user's sessions, regardless of timestamp.

    Sessions without a valid timestamp sort first. ``untimed`` counts them, and ``passed``
    counts them together with the sessions before the order.
    """
    null_ts_count = count(is_session() & F.col("ts").isNull())
    timeline = buyer_timeline(sessions, conversions, keep_untimed=True).overall(
        untimed=null_ts_count
    )
    pairs = _full_history_journeys(timeline, "untimed", "passed").rows()
    return pairs.withColumn("passed", F.greatest("passed", "untimed"))


def flag_before_conversion(pairs: DataFrame) -> DataFrame:
    """Add ``before_conversion``: 1 if the session is known to be strictly earlier, else 0."""
    is_prior = F.col("ts") < F.col("conv_ts")
    return pairs.withColumn("before_conversion", F.when(is_prior, 1).otherwise(0))


def flag_converting_session(df: DataFrame) -> DataFrame:
    """Add ``conversion``: 1 on each journey's converting session, else 0."""
    return df.withColumn(
        "conversion", (F.col("position") == F.col("converting")).cast("int")
    )


def rank_journey_sessions(pairs: DataFrame) -> DataFrame:
    """Add ``session_rank`` to the output of :func:`join_user_sessions`.

    Sessions before the order rank first, then other timestamped sessions, then null timestamps,
    newest first within each group. Deriving the rank from positions avoids a per-order sort.
    """
    position = F.col("position")
    preceding_count = F.col("passed")
    null_ts_count = F.col("untimed")
    reverse_position = F.col("sessions") - position + 1
    rank = (
        F.when(position <= null_ts_count, reverse_position)
        .when(position <= preceding_count, preceding_count - position + 1)
        .otherwise(preceding_count - null_ts_count + reverse_position)
    )
    return flag_before_conversion(pairs).withColumn("session_rank", rank)


def journey_fields(semantics: Semantics | str = Semantics.SPEC) -> list[Column]:
    """Return the session fields a scoring service expects. ``Semantics.CODED`` omits impressions."""
    fields = [
        F.col("conv_id").alias("conversion_id"),
        F.col("session_id"),
        format_seconds(F.col("ts")).alias("timestamp"),
        F.col("channel_name").alias("channel_label"),
        F.col("holder_engagement"),
        F.col("closer_engagement"),
        F.col("conversion"),
    ]
    if Semantics(semantics) is Semantics.SPEC:
        fields.append(F.col("impression_interaction"))
    return fields


def project_journey(
    df: DataFrame, semantics: Semantics | str = Semantics.SPEC
) -> DataFrame:
    """Select :func:`journey_fields` from journey rows."""
    return flag_converting_session(df).select(*journey_fields(semantics))


def customer_journeys(
    sessions: DataFrame,
    conversions: DataFrame,
    period: Period | None = None,
    semantics: Semantics | str = Semantics.SPEC,
) -> DataFrame:
    """Return the output of :func:`build_journeys` in the scoring service's input schema."""
    journeys = build_journeys(sessions, conversions, period, semantics)
    return project_journey(journeys.rows(), semantics)


def journey_summaries(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return every conversion with ``ts``, its journey's ``sessions`` count and ``last`` session.

    ``last`` is a struct of session_id, channel_name and ts. Catalyst prunes unused columns.
    """
    session_struct = F.when(is_session(), F.struct("session_id", "channel_name", "ts"))
    timeline = buyer_timeline(sessions, conversions).before(
        sessions=count(is_session()),
        last=nearest(session_struct),
    )
    orders = timeline.rows.where(is_order())
    return orders.select(*CONVERSIONS.columns, "ts", "sessions", "last")


def converting_sessions(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Match every order to the last session before it: a backward as-of join."""
    return journey_summaries(sessions, conversions).select(
        "conv_id",
        "revenue",
        "last.session_id",
        "last.channel_name",
        (F.col("ts") - F.col("last.ts")).alias("lag_seconds"),
    )


def _full_history_journeys(timeline: OrderedGroups, *extra_columns: str) -> Journeys:
    """Build journeys in which every order includes all sessions in its user's timeline."""
    preceding_count = F.col("passed")
    return _split_timeline(
        timeline.before(passed=count(is_session()), order_index=count(is_order()))
        .overall(**engagement_counts(), user_orders=count(is_order()))
        .with_columns(
            position=preceding_count + 1,
            converting=F.when(preceding_count > 0, preceding_count).otherwise(
                F.col("sessions")
            ),
            first_order=F.lit(0),
        ),
        *extra_columns,
    )


def _split_timeline(timeline: OrderedGroups, *extra_columns: str) -> Journeys:
    """Materialize a numbered timeline and split it into sessions and orders."""
    in_journey = is_session() & (F.col("first_order") < F.col("user_orders"))
    events = materialize(
        timeline.rows.where(in_journey | (is_order() & (F.col("sessions") > 0)))
    )
    index_columns = ["position", "first_order", "user_orders"]
    summary_columns = [
        "sessions",
        "holders",
        "closers",
        "converting",
        "order_index",
        *extra_columns,
    ]
    conv_ts = F.col("ts").alias("conv_ts")
    return Journeys(
        visits=events.where(is_session()).select(
            *SESSIONS.columns, "ts", *index_columns
        ),
        orders=events.where(is_order()).select(
            *CONVERSIONS.columns, conv_ts, *summary_columns
        ),
    )


def _explode_tiles(first_index: Column, last_index: Column, tile_size: int) -> Column:
    """Explode to one row per tile overlapping ``first_index`` to ``last_index``, inclusive."""
    return F.explode(
        F.sequence(
            integer_divide(first_index, tile_size),
            integer_divide(last_index, tile_size),
        )
    )
