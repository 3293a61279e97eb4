"""Approximate reach, overlap and conversion lag using mergeable, bounded-size sketches.

User ids are hashed before being added to a sketch, because the sketches skip empty strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import date_partition, utc_date, week_start
from touchline.operators.journeys import join_prior_sessions
from touchline.operators.ordered import with_row_number
from touchline.operators.timeline import timed_sessions
from touchline.schemas import TableSpec
from touchline.scratch import materialize
from touchline.sources.table import Table
from touchline.sources.warehouse import Warehouse

# Sketches of 2^14 entries have a standard error of about 0.8%.
SKETCH_SIZE_LOG2 = 14

# Approximate percentiles have a relative rank error of at most 1/10,000.
PERCENTILE_ACCURACY = 10_000
LAG_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

DAILY_REACH = TableSpec(
    "daily_reach",
    {"channel_name": "string", "date": "date", "sessions": "bigint", "users": "binary"},
    key=("channel_name", "date"),
)


def store_daily_reach(warehouse: Warehouse, sessions: DataFrame) -> Table:
    """Upsert a HyperLogLog user sketch per channel-day in ``sessions``, keeping all other rows."""
    sketches = (
        timed_sessions(sessions)
        .groupBy("channel_name", utc_date(F.col("ts")).alias("date"))
        .agg(
            F.count("*").alias("sessions"),
            F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_SIZE_LOG2).alias("users"),
        )
    )
    table = warehouse.table(DAILY_REACH, date_partition(F.col("date")))
    table.upsert(sketches, DAILY_REACH.key, same_day=True)
    return table


def channel_reach(daily_reach: DataFrame) -> DataFrame:
    """Roll up sessions and estimated distinct users by channel and week, by channel and overall."""
    level = (
        F.when(F.grouping("channel_name") == 1, "total")
        .when(F.grouping("week") == 1, "channel")
        .otherwise("channel_week")
    )
    return (
        daily_reach.withColumn("week", week_start(F.col("date")))
        .rollup("channel_name", "week")
        .agg(
            level.alias("level"),
            F.sum("sessions").alias("sessions"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users"),
        )
        .select("level", "channel_name", "week", "sessions", "users")
    )


def channel_overlap(sessions: DataFrame) -> DataFrame:
    """Estimate the size of the union and intersection of users for each pair of channels.

    Sessions are first aggregated to one theta sketch per channel, which keeps the self-join small.
    """
    user_sketch = F.theta_sketch_agg(F.xxhash64("user_id"), SKETCH_SIZE_LOG2).alias(
        "users"
    )
    channel_sketches = materialize(sessions.groupBy("channel_name").agg(user_sketch))
    channel_index = with_row_number(
        channel_sketches.select("channel_name"), "channel_name"
    )
    indexed_sketches = channel_sketches.join(channel_index, "channel_name")
    left = indexed_sketches.toDF("channel_a", "users_a", "number")
    right = indexed_sketches.where(F.col("number") > 0).select(
        F.col("channel_name").alias("channel_b"),
        F.col("users").alias("users_b"),
        F.explode(F.sequence(F.lit(0), F.col("number") - 1)).alias("number"),
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", SKETCH_SIZE_LOG2)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users_a", "users_b")
    )
    return left.join(right, "number").select(
        "channel_a",
        "channel_b",
        union_size.alias("either_users"),
        F.least(intersection_size, union_size).alias("shared_users"),
    )


def conversion_lag(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Estimate percentiles of the session-to-order lag in seconds for each channel."""
    lag = F.col("conv_ts") - F.col("ts")
    percentiles = F.percentile_approx(
        lag, list(LAG_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        join_prior_sessions(sessions, conversions)
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("journey_rows"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(LAG_PERCENTILES)
            ),
        )
    )
