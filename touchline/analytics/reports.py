"""Credit and spend reports that supplement the daily channel report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.clock import session_seconds, utc_date, week_start
from touchline.functions.kpis import amounts, with_kpis
from touchline.inputs import Inputs
from touchline.operators.reporting import AMOUNTS, valid_credits, session_results
from touchline.operators.timeline import timed_conversions, timed_sessions


def aggregate_daily_results(credits: DataFrame, inputs: Inputs) -> DataFrame:
    """Sum cost, credit and attributed revenue by channel and day, skipping invalid timestamps."""
    return (
        session_results(credits, inputs)
        .groupBy("channel_name", utc_date(session_seconds()).alias("day"))
        .agg(*amounts(*AMOUNTS))
        .where(F.col("day").isNotNull())
    )


def report_rollup(credits: DataFrame, inputs: Inputs) -> DataFrame:
    """Compute totals and KPIs by channel and week, by channel, by week and overall."""
    level = F.lit(["channel_week", "channel", "week", "total"])[
        F.grouping_id().cast("int")
    ]
    totals = (
        aggregate_daily_results(credits, inputs)
        .withColumn("week", week_start(F.col("day")))
        .cube("channel_name", "week")
        .agg(level.alias("level"), *amounts(*AMOUNTS))
    )
    return with_kpis(totals.select("level", "channel_name", "week", *AMOUNTS))


def rolling_channel_kpis(
    credits: DataFrame, inputs: Inputs, days: int = 7
) -> DataFrame:
    """Compute totals and KPIs per channel-day over the trailing ``days`` calendar days."""
    trailing_window = _channel_day_window().rangeBetween(1 - days, 0)
    totals = aggregate_daily_results(credits, inputs).select(
        "channel_name",
        "day",
        F.count("*").over(trailing_window).alias("active_days"),
        *(F.sum(name).over(trailing_window).alias(name) for name in AMOUNTS),
    )
    return with_kpis(totals)


def view_through_report(credits: DataFrame, inputs: Inputs) -> DataFrame:
    """Report each channel's totals and KPIs separately for impressions and visits."""
    interaction = F.when(F.col("impression_interaction") == 1, "impression").otherwise(
        "visit"
    )
    return with_kpis(
        session_results(credits, inputs)
        .groupBy("channel_name", interaction.alias("interaction"))
        .agg(F.count("*").alias("sessions"), *amounts(*AMOUNTS))
    )


def new_and_returning_credit(
    credits: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Split channel credit among first orders, repeat orders and orders with no valid timestamp."""
    first_orders = (
        timed_conversions(conversions)
        .groupBy("user_id")
        .agg(F.min(F.struct("ts", "conv_id"))["conv_id"].alias("conv_id"))
        .select("conv_id", F.lit(True).alias("is_first"))
    )
    order_type = (
        F.when(F.col("conv_ts").isNull(), "unknown")
        .when(F.col("is_first"), "new")
        .otherwise("returning")
    )
    return (
        valid_credits(credits, sessions, conversions)
        .groupBy("conv_id", "user_id", "conv_ts", "channel_name")
        .agg(*amounts("credit", "credit_revenue"))
        .join(first_orders, "conv_id", "left")
        .groupBy("channel_name", order_type.alias("order_type"))
        .agg(
            F.count("*").alias("conversions"),
            F.count_distinct("user_id").alias("users"),
            *amounts("credit", "credit_revenue"),
        )
    )


def credit_maturity(
    credits: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Compute each channel's credit and its cumulative share by conversion lag in days."""
    lag_days = F.datediff(utc_date(F.col("conv_ts")), utc_date(F.col("ts")))
    by_lag = Window.partitionBy("channel_name").orderBy("lag_days")
    all_lags = by_lag.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cumulative_share = F.try_divide(
        F.sum("credit").over(by_lag), F.sum("credit").over(all_lags)
    )
    return (
        valid_credits(credits, sessions, conversions)
        .where(F.col("ts") < F.col("conv_ts"))
        .groupBy("channel_name", lag_days.alias("lag_days"))
        .agg(*amounts("credit", "credit_revenue"))
        .withColumn("matured_share", cumulative_share)
    )


def spend_anomalies(
    sessions: DataFrame,
    costs: DataFrame,
    *,
    baseline_days: int = 14,
    min_days: int = 7,
    factor: float = 3.0,
) -> DataFrame:
    """Flag channel-days whose mean paid session cost exceeds ``factor`` times its recent median."""
    window = _channel_day_window().rangeBetween(-baseline_days, -1)
    median = F.percentile("mean_cost", 0.5).over(window)
    return (
        timed_sessions(sessions)
        .join(costs.where(F.col("cost") > 0).select("session_id", "cost"), "session_id")
        .groupBy("channel_name", utc_date(F.col("ts")).alias("day"))
        .agg(F.count("*").alias("paid_sessions"), F.avg("cost").alias("mean_cost"))
        .withColumn("baseline", F.when(F.count("*").over(window) >= min_days, median))
        .withColumn(
            "anomaly",
            (F.col("mean_cost") > F.col("baseline") * factor).eqNullSafe(True),
        )
    )


def _channel_day_window() -> WindowSpec:
    """Return a per-channel window ordered by day. One row per day keeps partitions small."""
    return Window.partitionBy("channel_name").orderBy(F.unix_date("day"))
