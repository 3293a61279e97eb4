"""A one-week forecast of each channel's sessions and spend."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.clock import utc_date
from touchline.functions.expressions import integer_divide
from touchline.functions.kpis import amounts
from touchline.operators.reporting import join_session_costs
from touchline.operators.timeline import timed_sessions
from touchline.scratch import materialize

WEEK_DAYS = 7


def daily_traffic(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Aggregate session count and cost by channel and ``day``."""
    return (
        join_session_costs(timed_sessions(sessions), costs)
        .groupBy("channel_name", utc_date(F.col("ts")).alias("day"))
        .agg(F.count("*").alias("sessions"), *amounts("cost"))
    )


def forecast_week(
    traffic: DataFrame, start_date: date, lookback_weeks: int = 4
) -> DataFrame:
    """Forecast seven days from ``start_date`` using the preceding :func:`daily_traffic`.

    A channel's baseline level is the median of its recent weekly totals, which is robust to
    promotions and pauses. The level is distributed over the week using day-of-week seasonality
    pooled across channels. Spend is forecast from the channel's median daily cost per session.
    """
    age_days = F.datediff(F.lit(start_date), "day") - 1
    history = traffic.where(age_days >= 0).withColumn(
        "week", integer_divide(age_days, WEEK_DAYS)
    )
    is_recent = F.col("week") < lookback_weeks

    weekly_totals = F.array(
        *(
            F.sum(F.when(F.col("week") == week, F.col("sessions")).otherwise(0))
            for week in range(lookback_weeks)
        )
    )
    available_weeks = F.least(F.max("week") + 1, F.lit(lookback_weeks)).cast("int")
    weeks, size = F.col("weeks"), F.size("weeks")
    level = (
        weeks[integer_divide(size - 1, 2).cast("int")]
        + weeks[integer_divide(size, 2).cast("int")]
    ) / 2
    channel_stats = history.groupBy("channel_name").agg(
        F.sort_array(F.slice(weekly_totals, 1, available_weeks)).alias("weeks"),
        F.median(F.when(is_recent, F.col("cost") / F.col("sessions"))).alias("price"),
    )
    forecast_dates = F.lit(
        [start_date + timedelta(days=offset) for offset in range(WEEK_DAYS)]
    )
    sessions = level / WEEK_DAYS * F.coalesce("weekday_factor", F.lit(1.0))
    return (
        channel_stats.withColumn("day", F.explode(forecast_dates))
        .withColumn("weekday", F.weekday("day"))
        .join(F.broadcast(_weekday_factors(history)), "weekday", "left")
        .select(
            "channel_name",
            "day",
            sessions.alias("sessions_forecast"),
            (sessions * F.greatest("price", F.lit(0.0))).alias("cost_forecast"),
        )
    )


def backtest_last_week(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Forecast the latest seven days from earlier data and return forecasts alongside actuals."""
    traffic = materialize(daily_traffic(sessions, costs))
    latest_date = traffic.agg(F.max("day")).first()[0] or date.max
    forecast = forecast_week(traffic, latest_date - timedelta(days=WEEK_DAYS - 1))
    return (
        forecast.join(traffic, ["channel_name", "day"], "left")
        .fillna(0, ["sessions", "cost"])
        .select(*traffic.columns, "sessions_forecast", "cost_forecast")
    )


def _weekday_factors(history: DataFrame) -> DataFrame:
    """Return each weekday's median traffic divided by the mean of those medians (up to 7 rows)."""
    return (
        history.groupBy("day")
        .agg(F.sum("sessions").alias("sessions"))
        .groupBy(F.weekday("day").alias("weekday"))
        .agg(F.median("sessions").alias("usual"))
        .select(
            "weekday",
            (F.col("usual") / F.avg("usual").over(Window.partitionBy())).alias(
                "weekday_factor"
            ),
        )
    )
