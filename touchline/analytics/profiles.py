"""Journey length statistics and acquisition cohort analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.clock import WEEK_SECONDS, utc_date, week_start
from touchline.functions.expressions import integer_divide
from touchline.operators.ordered import OrderedGroups, count, minimum
from touchline.operators.skew import find_hot_keys, salted_join
from touchline.operators.timeline import (
    find_hot_users,
    buyer_timeline,
    is_order,
    is_session,
    timed_conversions,
    timed_sessions,
)
from touchline.scratch import materialize


def journey_length_profile(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Compute orders, revenue, mean channel count and exact median duration per journey length."""
    is_first_in_channel = is_session() & (F.col("same_channel_before") == 0)
    journeys = materialize(
        buyer_timeline(sessions, conversions)
        .with_columns(channel=F.coalesce("channel_name", F.lit("")))
        .within("channel")
        .before(same_channel_before=count(is_session()))
        .across("channel")
        .before(
            sessions=count(is_session()),
            channels=count(is_first_in_channel),
            first_ts=minimum(F.when(is_session(), F.col("ts"))),
        )
        .rows.where(is_order())
        .select(
            "sessions",
            "channels",
            "revenue",
            (F.col("ts") - F.col("first_ts")).alias("span"),
        )
    )
    # Derive the median from ranks, as Spark's exact percentile buffers a whole group in one task.
    row_count = count(F.lit(True))
    is_median_row = F.abs(2 * F.col("rank") - (F.col("size") - 1)) <= 1
    return (
        OrderedGroups.of(
            journeys, ["sessions"], ["span"], find_hot_keys(journeys, ["sessions"])
        )
        .before(rank=row_count)
        .overall(size=row_count)
        .rows.groupBy("sessions")
        .agg(
            F.count("*").alias("conversions"),
            F.sum("revenue").alias("revenue"),
            F.avg(F.nullif("channels", F.lit(0))).alias("mean_channels"),
            F.avg(F.when(is_median_row, F.col("span"))).alias("median_seconds"),
        )
    )


def acquisition_cohorts(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Aggregate buyers and revenue by first-session week and channel, and weeks since then."""
    cohort_keys = ["cohort_week", "channel_name"]
    user_cohorts = materialize(
        timed_sessions(sessions)
        .groupBy("user_id")
        .agg(F.min(F.struct("ts", "session_id", "channel_name")).alias("first"))
        .select(
            "user_id",
            week_start(utc_date(F.col("first.ts"))).alias("cohort_week"),
            "first.channel_name",
            F.col("first.ts").alias("first_ts"),
        )
    )
    cohort_sizes = user_cohorts.groupBy(*cohort_keys).agg(
        F.count("*").alias("cohort_users")
    )
    age = F.col("ts") - F.col("first_ts")
    running_revenue = F.sum("revenue").over(
        Window.partitionBy(*cohort_keys).orderBy("age_weeks")
    )
    orders = timed_conversions(conversions)
    return (
        salted_join(
            orders, user_cohorts, find_hot_users(conversions), salt_by="conv_id"
        )
        .where(age > 0)
        .groupBy(
            *cohort_keys,
            integer_divide(age, WEEK_SECONDS).cast("int").alias("age_weeks"),
        )
        .agg(
            F.count_distinct("user_id").alias("buyers"),
            F.sum("revenue").alias("revenue"),
        )
        .join(cohort_sizes, cohort_keys)
        .select(*cohort_keys, "age_weeks", "cohort_users", "buyers", "revenue")
        .withColumn("revenue_per_user", running_revenue / F.col("cohort_users"))
    )
