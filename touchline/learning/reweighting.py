"""Estimate channel weights iteratively from the order credit they allocate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.bounded import fits_broadcast
from touchline.operators.channels import channel_timeline, journey_channels
from touchline.operators.ordered import count
from touchline.operators.timeline import is_order, is_session, timed_sessions
from touchline.scratch import materialize


def reweighted_channel_credit(
    sessions: DataFrame, conversions: DataFrame, iterations: int = 10
) -> DataFrame:
    """Alternately allocate order credit by channel weight and set weight = credit / sessions.

    Allocation depends only on a journey's session count per channel, so the iterations run over
    the distinct channel mixes without rescanning the sessions.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    per_channel = timed_sessions(sessions).groupBy("channel_name")
    traffic = materialize(per_channel.agg(F.count("*").alias("sessions")))
    mixes = _journey_mixes(sessions, conversions)
    mixes = materialize(mixes.withColumn("mix_id", F.monotonically_increasing_id()))
    mix_channels = mixes.select("mix_id", "orders", "revenue", F.inline("mix"))
    channels = traffic.withColumn("weight", F.lit(1.0))
    can_broadcast = fits_broadcast(traffic)
    for _ in range(iterations):
        weights = channels.select("channel_name", "weight")
        credit = _allocate_order_credit(
            mix_channels, F.broadcast(weights) if can_broadcast else weights
        )
        channels = materialize(
            traffic.join(credit, "channel_name", "left")
            .fillna(0)
            .withColumn("weight", F.col("credit") / F.col("sessions"))
        )
    return channels


def _journey_mixes(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by ``mix``, a sorted array of (channel_name, sessions)."""
    return (
        channel_timeline(sessions, conversions, journey_channels(sessions, conversions))
        .before(sessions=count(is_session()))
        .rows.where(is_order())
        .groupBy("conv_id", "revenue")
        .agg(
            F.sort_array(F.collect_list(F.struct("channel_name", "sessions"))).alias(
                "mix"
            )
        )
        .groupBy("mix")
        .agg(F.count("*").alias("orders"), F.sum("revenue").alias("revenue"))
    )


def _allocate_order_credit(mix_channels: DataFrame, weights: DataFrame) -> DataFrame:
    """Each channel's credit and revenue when sessions earn in proportion to ``weights``."""
    weighted_sessions = F.col("sessions") * F.col("weight")
    share = F.col("share")
    return (
        mix_channels.join(weights, "channel_name")
        .withColumn(
            "share",
            weighted_sessions
            / F.sum(weighted_sessions).over(Window.partitionBy("mix_id")),
        )
        .groupBy("channel_name")
        .agg(
            F.sum(share * F.col("orders")).alias("credit"),
            F.sum(share * F.col("revenue")).alias("credit_revenue"),
        )
    )
