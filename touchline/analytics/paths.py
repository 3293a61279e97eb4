"""Path analysis of the channel sequences and combinations in user journeys."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.kpis import sum_or_zero
from touchline.operators.bounded import distinct_keys, create_local_dataframe
from touchline.operators.channels import journey_channels
from touchline.operators.ordered import (
    MergeableAggregate,
    OrderedGroups,
    checksum,
    count,
    nearest,
    total,
)
from touchline.operators.timeline import (
    find_hot_users,
    buyer_timeline,
    is_order,
    is_session,
    timed_sessions,
)
from touchline.scratch import materialize


def top_conversion_paths(
    sessions: DataFrame, conversions: DataFrame, top: int = 50
) -> DataFrame:
    """Return the most frequent conversion paths, collapsing consecutive repeats of a channel.

    Paths are grouped by length and a 128-bit running hash. Only top-N candidates are expanded into
    arrays, so a very long path from a shared device is not built unless it could rank.
    """
    steps = materialize(_build_path_steps(sessions, conversions))
    counts = materialize(
        steps.where(F.col("channel_name").isNull())
        .groupBy("length", "low_bits", "high_bits")
        .agg(
            F.count("*").alias("conversions"),
            F.sum("revenue").alias("revenue"),
            F.min("user_id").alias("user_id"),
        )
    )
    top_paths = counts.orderBy(F.desc("conversions"), "length").limit(top).collect()
    cutoff, max_length = (
        (top_paths[-1].conversions, top_paths[-1].length) if top_paths else (0, 0)
    )
    orders = F.col("conversions")
    length = F.col("length")
    candidates = counts.where(
        (orders > cutoff) | ((orders == cutoff) & (length <= max_length))
    )

    labels = steps.where(F.col("channel_name").isNotNull()).select(
        "user_id", F.struct(length.alias("step"), "channel_name").alias("label")
    )
    sort_order = [F.desc("conversions"), "length", "path"]
    return (
        labels.join(distinct_keys(candidates), "user_id")
        .where(F.col("label.step") <= length)
        .groupBy("user_id", "length", "conversions", "revenue")
        .agg(F.sort_array(F.collect_list("label"))["channel_name"].alias("path"))
        .orderBy(*sort_order)
        .limit(top)
        .withColumn("path_rank", F.row_number().over(Window.orderBy(*sort_order)))
        .select("path_rank", "path", "conversions", "revenue")
    )


def channel_transitions(sessions: DataFrame) -> DataFrame:
    """Compute the count, distinct users, mean gap and probability of each channel transition."""
    by_user = OrderedGroups.of(
        timed_sessions(sessions),
        ["user_id"],
        ["ts", "session_id"],
        find_hot_users(sessions),
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_channel"))
    return (
        by_user.before(
            from_channel=nearest(F.col("channel_name")), from_ts=nearest(F.col("ts"))
        )
        .rows.where(F.col("from_ts").isNotNull())
        .groupBy("from_channel", F.col("channel_name").alias("to_channel"))
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("user_id").alias("users"),
            F.avg(F.col("ts") - F.col("from_ts")).alias("mean_gap_seconds"),
        )
        .withColumn("probability", F.col("transitions") / outgoing_total)
    )


def frequent_channel_sets(
    sessions: DataFrame,
    conversions: DataFrame,
    min_support: float = 0.02,
    min_journeys: int = 5,
) -> DataFrame:
    """Mine frequent channel itemsets from journeys, with their support and lift."""
    baskets = materialize(journey_channels(sessions, conversions).select("channels"))
    journey_count = baskets.count()
    min_count = max(
        min_journeys, math.ceil(Fraction(str(min_support)) * journey_count), 1
    )
    if journey_count < min_count:
        ddl = "channels array<string>, conversions bigint, support double, lift double"
        return create_local_dataframe(sessions.sparkSession, [], ddl)
    # FP-growth rounds its count threshold up, so subtract 0.5 to get exactly min_count.
    fp_growth = FPGrowth(
        itemsCol="channels", minSupport=(min_count - 0.5) / journey_count
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array("items").alias("channels"),
        F.col("freq").alias("conversions"),
        (F.col("freq") / journey_count).alias("support"),
    )
    # Among the itemsets containing a channel, the singleton has the highest support.
    channel_support = F.max("support").over(Window.partitionBy("member"))
    return (
        itemsets.withColumn("member", F.explode("channels"))
        .withColumn("own_support", channel_support)
        .groupBy(*itemsets.columns)
        .agg((F.col("support") / F.product("own_support")).alias("lift"))
    )


def assisted_conversions(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute last-touch (closed) and assisted conversions and revenue per channel.

    A channel assists an order if it appears in the journey before the last session. Rows are
    therefore grouped by user and previous channel, and the orders after each group's earliest
    session count as assisted.
    """
    assists = F.when(is_session(), F.col("later_orders"))
    user_channel_totals = (
        buyer_timeline(sessions, conversions)
        .before(previous=nearest(F.col("channel_name")))
        .after(later_orders=count(is_order()), later_revenue=total(F.col("revenue")))
        .rows.where(F.col("previous").isNotNull() & (is_order() | (assists > 0)))
        .groupBy("user_id", "previous")
        .agg(
            F.count("conv_id").alias("closed"),
            F.sum("revenue").alias("closed_revenue"),
            F.coalesce(F.max(assists), F.lit(0)).alias("assisted"),
            F.max_by("later_revenue", assists).alias("assisted_revenue"),
        )
    )
    return (
        user_channel_totals.groupBy(F.col("previous").alias("channel_name"))
        .agg(
            F.sum("closed").alias("closed"),
            F.sum("assisted").alias("assisted"),
            sum_or_zero("closed_revenue").alias("closed_revenue"),
            sum_or_zero("assisted_revenue").alias("assisted_revenue"),
        )
        .withColumn("assist_ratio", F.try_divide("assisted", "closed"))
    )


def _build_path_steps(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Return channel changes with their running path ``length`` and orders with their path hash."""
    channel = F.col("channel_name")
    length = F.col("length")

    def hash_path(seed: int) -> MergeableAggregate:
        return checksum(F.when(is_session(), F.xxhash64(F.lit(seed), length, channel)))

    return (
        buyer_timeline(sessions, conversions)
        .before(previous=nearest(channel))
        .where(~channel.eqNullSafe(F.col("previous")))
        .before(length=count(is_session()))
        .with_columns(length=length + is_session().cast("bigint"))
        .before(low_bits=hash_path(1), high_bits=hash_path(2))
        .rows.select(
            "user_id", "channel_name", "revenue", "length", "low_bits", "high_bits"
        )
    )
