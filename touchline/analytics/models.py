"""Rule-based attribution models, rolled up by channel.

No model expands journeys into rows, so the work stays linear however many orders a user has.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.analytics.spreading import (
    Rule,
    WeightedAllocation,
    SingleTouchAllocation,
    latest_session,
    allocate_credit,
)
from touchline.functions.clock import DAY_SECONDS
from touchline.functions.kpis import amounts, cost_or_default, with_kpis
from touchline.inputs import Inputs
from touchline.operators.channels import channel_timeline, journey_channels
from touchline.operators.ordered import count, nearest, total
from touchline.operators.reporting import add_spend, channel_day, join_session_costs
from touchline.operators.scoring import EQUAL_WEIGHTS, PhaseWeights, score_rows
from touchline.operators.skew import required_task_count
from touchline.operators.timeline import (
    find_hot_users,
    buyer_timeline,
    engagement_counts,
    is_closer,
    is_holder,
    is_order,
    is_session,
    merge_timeline,
    drop_non_buyers,
    timed_sessions,
    with_conversion_time,
)
from touchline.scratch import materialize

DIRECT_CHANNEL = "Typed Address"

# Share of credit that the position-based model gives to each of the first and last sessions.
END_SHARE = 0.4

# Time decay resets its exponent in each time bucket (era) to avoid overflow. These are the era
# length and its overlap with the previous era.
_ERA_HALF_LIVES = 512
_OVERLAP_HALF_LIVES = 256


def phase_credit(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute the built-in model's credit by phase (in the ``rule`` column), channel and date."""
    timeline = buyer_timeline(sessions, conversions).before(
        **engagement_counts(), last=latest_session(is_session())
    )
    one, session_count = F.lit(1.0), F.col("sessions")
    phases: dict[str, Rule] = {
        "initializer": [WeightedAllocation(one, session_count == 0)],
        "holder": [
            WeightedAllocation(F.try_divide(one, "holders"), is_holder()),
            WeightedAllocation(F.when(F.col("holders") == 0, 1 / session_count), one),
        ],
        "closer": [
            WeightedAllocation(F.try_divide(one, "closers"), is_closer()),
            SingleTouchAllocation(F.when(F.col("closers") == 0, one), F.col("last")),
        ],
    }
    return allocate_credit(timeline, phases)


def build_direct_report(
    inputs: Inputs, weights: PhaseWeights = EQUAL_WEIGHTS
) -> DataFrame:
    """Build the built-in model's daily channel report as one lazy plan, without a credit table."""
    by_phase = asdict(weights)
    phase_share = F.coalesce(
        *(
            F.when(F.col("rule") == phase, w / sum(by_phase.values()))
            for phase, w in by_phase.items()
        )
    )
    credits = phase_credit(inputs.sessions, inputs.conversions).withColumns(
        {name: F.col(name) * phase_share for name in ("credit", "credit_revenue")}
    )
    return with_kpis(add_spend(credits, inputs))


def phase_report(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Report each channel's credit and share in the initializer, holder and closer phases."""
    journey_count = F.sum("credit").over(Window.partitionBy("phase"))
    return (
        phase_credit(sessions, conversions)
        .groupBy("channel_name", F.col("rule").alias("phase"))
        .agg(*amounts("credit", "credit_revenue"))
        .withColumn("phase_share", F.col("credit") / F.round(journey_count))
    )


def rule_based_attribution(
    sessions: DataFrame, conversions: DataFrame, direct_channel: str = DIRECT_CHANNEL
) -> DataFrame:
    """Compute first-touch, last-touch, last non-direct, linear and position credit per channel."""
    timeline = buyer_timeline(sessions, conversions).before(
        sessions=count(is_session()),
        last=latest_session(is_session()),
        last_non_direct=latest_session(F.col("channel_name") != direct_channel),
    )
    one = F.lit(1.0)
    length = F.col("sessions")
    last_session = F.col("last")
    middle_share = F.when(length > 2, (1 - 2 * END_SHARE) / (length - 2)).otherwise(
        1 / length
    )
    end_bonus = F.when(length > 2, END_SHARE - middle_share)
    models: dict[str, Rule] = {
        "first": [WeightedAllocation(one, length == 0)],
        "last": [SingleTouchAllocation(one, last_session)],
        "last_non_direct": [
            SingleTouchAllocation(one, F.coalesce("last_non_direct", last_session))
        ],
        "linear": [WeightedAllocation(1 / length, one)],
        "position": [
            WeightedAllocation(middle_share, one),
            WeightedAllocation(end_bonus, length == 0),
            SingleTouchAllocation(end_bonus, last_session),
        ],
    }
    return (
        allocate_credit(timeline, models)
        .groupBy(F.col("rule").alias("model"), "channel_name")
        .agg(*amounts("credit", "credit_revenue"))
    )


def time_decay_attribution(inputs: Inputs, half_life_days: float = 7.0) -> DataFrame:
    """Build the daily channel report with session weights that halve every ``half_life_days``.

    The order's timestamp cancels out of a session's share, so the weight can be computed as
    ``2 ** (ts / half_life)``. To avoid overflow, time is bucketed into overlapping eras and each
    order is scored in the era of its last session. Sessions older than the overlap are ignored;
    their relative weight is below 2^-256.
    """
    half_life = round(half_life_days * DAY_SECONDS)
    if half_life < 1:
        raise ValueError(
            f"the half-life must be at least a second, not {half_life_days} days"
        )
    era_seconds = _ERA_HALF_LIVES * half_life
    ts = F.col("ts")
    timestamps = F.when(is_order(), F.array("last_ts")).otherwise(
        F.array(ts, ts + _OVERLAP_HALF_LIVES * half_life)
    )
    eras = F.array_distinct(
        F.transform(timestamps, lambda time: F.floor(time / era_seconds))
    )
    weight = F.when(
        is_session(), F.pow(2.0, (ts - F.col("era") * era_seconds) / half_life)
    )
    timeline = (
        buyer_timeline(inputs.sessions, inputs.conversions)
        .before(last_ts=nearest(F.when(is_session(), ts)))
        .where(is_session() | F.col("last_ts").isNotNull())
        .with_columns(era=F.explode(eras))
        .within("era")
        .before(sessions=count(is_session()), journey_weight=total(weight))
    )
    credits = allocate_credit(
        timeline, {"decay": [WeightedAllocation(1 / F.col("journey_weight"), weight)]}
    )
    return with_kpis(add_spend(credits, inputs))


def attribution_since_last_order(
    inputs: Inputs, weights: PhaseWeights = EQUAL_WEIGHTS
) -> DataFrame:
    """Build the daily channel report, crediting each session only for its user's next order."""
    journey_rows = (
        buyer_timeline(inputs.sessions, inputs.conversions)
        .after(
            next_order=nearest(F.col("conv_id")), next_revenue=nearest(F.col("revenue"))
        )
        .where(is_session() & F.col("next_order").isNotNull())
        .within("next_order")
        .before(passed=count(is_session()))
        .overall(**engagement_counts())
        .with_columns(position=F.col("passed") + 1, converting=F.col("sessions"))
        .rows
    )
    credit_revenue = (F.col("credit") * F.col("next_revenue")).alias("credit_revenue")
    credits = score_rows(journey_rows, weights).select(
        *channel_day(), "credit", credit_revenue
    )
    return with_kpis(add_spend(credits, inputs))


def shapley_attribution(inputs: Inputs) -> DataFrame:
    """Compute each channel's Shapley value for orders and revenue, alongside its spend.

    A coalition's value is the orders whose journeys use only its channels. This gives the Shapley
    value a closed form: each journey's credit is split equally among its distinct channels.
    """
    share = 1 / F.size("channels")
    credits = journey_channels(inputs.sessions, inputs.conversions).select(
        F.explode("channels").alias("channel_name"),
        share.alias("credit"),
        (share * F.col("revenue")).alias("credit_revenue"),
    )
    return with_kpis(add_spend(credits, inputs, daily=False))


def lookback_sensitivity(
    sessions: DataFrame,
    conversions: DataFrame,
    lookback_days: Sequence[int] = (1, 7, 14, 30),
    weights: PhaseWeights = EQUAL_WEIGHTS,
) -> DataFrame:
    """Compute the built-in model's channel credit for each lookback window."""
    if min(lookback_days, default=0) < 1:
        raise ValueError(f"look-backs must be at least one day: {lookback_days}")
    journey_window = Window.partitionBy("conv_id", "lookback_days")

    def journey_share(col_name: str) -> Column:
        return F.try_divide(col_name, F.sum(col_name).over(journey_window))

    is_first = F.col("first") == F.min("first").over(journey_window)
    is_last = F.col("last") == F.max("last").over(journey_window)
    phases = {
        "initializer": is_first.cast("double"),
        "holder": F.coalesce(journey_share("holders"), journey_share("sessions")),
        "closer": F.coalesce(journey_share("closers"), is_last.cast("double")),
    }
    return (
        _aggregate_channels_by_lookback(
            sessions, conversions, sorted(set(lookback_days))
        )
        .withColumns(phases)
        .groupBy("lookback_days", "channel_name")
        .agg(
            F.count("*").alias("conversions"),
            F.sum(weights.blend()).alias("credit"),
            F.sum(weights.blend() * F.col("revenue")).alias("credit_revenue"),
        )
    )


def order_marketing_cost(inputs: Inputs) -> DataFrame:
    """Compute spend per order, splitting each session's cost across its user's later orders."""
    sessions = join_session_costs(timed_sessions(inputs.sessions), inputs.costs)
    hot_users = find_hot_users(inputs.sessions, inputs.conversions)
    timeline = merge_timeline(
        sessions, with_conversion_time(inputs.conversions), hot_users
    )
    allocated_cost = F.try_divide(cost_or_default(0.0), "later_orders")
    return (
        drop_non_buyers(timeline, inputs.conversions)
        .after(later_orders=count(is_order()))
        .before(sessions=count(is_session()), marketing_cost=total(allocated_cost))
        .rows.where(is_order())
        .select("conv_id", "revenue", "sessions", "marketing_cost")
        .withColumn("roas", F.try_divide("revenue", "marketing_cost"))
    )


def _aggregate_channels_by_lookback(
    sessions: DataFrame, conversions: DataFrame, lookback_days: Sequence[int]
) -> DataFrame:
    """Return engagement counts and the first and last session per order, lookback and channel.

    Marker rows at the order and at the start of each lookback window capture the channel's running
    counts. Subtracting them gives the counts within the window.

    Partitions are sized by row count. Marker rows compress well and are sorted several times, so
    Spark's sizing by compressed bytes would make each task use far more memory than intended.
    """
    spark = sessions.sparkSession
    days = F.col("lookback_days")
    offsets = [0, *lookback_days]
    orders = materialize(
        journey_channels(sessions, conversions).drop("conv_date", "conv_time")
    )
    marker_count = len(offsets) * (
        orders.agg(F.sum(F.size("channels"))).first()[0] or 0
    )
    markers = orders.withColumn("lookback_days", F.explode(F.lit(offsets))).withColumn(
        "ts", F.col("ts") - days.cast("bigint") * DAY_SECONDS
    )
    task_count = required_task_count(spark, marker_count + sessions.count())
    nearest_session = nearest(F.when(is_session(), F.struct("ts", "session_id")))
    running_counts = (
        channel_timeline(sessions, conversions, markers, task_count)
        .before(**engagement_counts(), last=nearest_session)
        .after(first=nearest_session)
        .rows.where(is_order())
        .repartition(required_task_count(spark, marker_count), "conv_id")
    )
    window = Window.partitionBy("conv_id", "channel_name").orderBy(days)
    deltas = {
        name: F.first(name).over(window) - F.col(name) for name in engagement_counts()
    }
    return running_counts.withColumns(
        {**deltas, "last": F.first("last").over(window)}
    ).where(F.col("sessions") > 0)
