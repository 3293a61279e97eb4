"""Data quality and reconciliation audits for credit, revenue, spend and unscored conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.clock import session_seconds, utc_date
from touchline.functions.kpis import (
    sum_or_zero,
    amounts,
    cost_or_default,
    return_on_ad_spend,
)
from touchline.inputs import Inputs
from touchline.operators.journeys import build_journeys, journey_summaries
from touchline.operators.ordered import count
from touchline.operators.reporting import (
    AMOUNTS,
    CODED_DEFAULT_COST,
    valid_credits,
    join_session_costs,
    session_results,
)
from touchline.operators.scoring import score_journeys
from touchline.operators.skew import find_hot_keys, join_orders, salted_join
from touchline.operators.timeline import (
    find_hot_users,
    buyer_timeline,
    is_order,
    is_session,
    with_conversion_time,
    with_session_time,
)
from touchline.schemas import STORED_CREDITS


def check_credit_sums(credits: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Check that each order's credits are in [0, 1] and sum to 1 within ``tolerance``."""
    return (
        credits.groupBy("conv_id")
        .agg(
            F.count("*").alias("sessions"),
            F.round(F.sum("credit"), 6).alias("total"),
            F.min("credit").alias("min_credit"),
            F.max("credit").alias("max_credit"),
        )
        .withColumn("in_range", (F.col("min_credit") >= 0) & (F.col("max_credit") <= 1))
        .withColumn("sums_to_one", F.col("total").between(1 - tolerance, 1 + tolerance))
        .withColumn("passed", F.col("in_range") & F.col("sums_to_one"))
    )


def check_credit_links(credits: DataFrame, inputs: Inputs) -> DataFrame:
    """Return credits that are outside their order's journey or lack a cost row, with the reason."""
    sessions_with_costs = join_session_costs(
        with_session_time(inputs.sessions), inputs.costs
    )
    reason = F.coalesce("fault", F.when(~F.col("has_cost_row"), "no_cost_row"))
    return (
        _with_link_error(credits, sessions_with_costs, inputs.conversions)
        .select(*STORED_CREDITS.columns, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def find_conversions_to_rescore(
    credits: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return orders whose credited sessions do not match the sessions in their journey.

    Credit keys are unique, so comparing counts is enough and avoids expanding journeys into rows.
    """
    stored_counts = (
        _with_link_error(credits, with_session_time(sessions), conversions)
        .groupBy("conv_id")
        .agg(F.count("*").alias("stored"), F.count("fault").alias("extra_sessions"))
    )
    missing_count = F.col("sessions") - (F.col("stored") - F.col("extra_sessions"))
    return (
        journey_summaries(sessions, conversions)
        .join(stored_counts, "conv_id", "left")
        .fillna(0, ["stored", "extra_sessions"])
        .where((missing_count > 0) | (F.col("extra_sessions") > 0))
        .select(
            "conv_id",
            F.when(F.col("stored") == 0, "unscored").otherwise("stale").alias("reason"),
            F.col("sessions").alias("journey_sessions"),
            missing_count.alias("missing_sessions"),
            "extra_sessions",
        )
    )


def reconcile_revenue(
    credits: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Break down revenue by order date and status: credited, or the reason it is uncredited."""
    credited_revenue = (
        valid_credits(credits, sessions, conversions)
        .groupBy("conv_id")
        .agg(*amounts("credit_revenue"))
    )
    user_stats = (
        with_session_time(sessions)
        .groupBy("user_id")
        .agg(F.min("ts").alias("first_ts"), F.count("*").alias("visits"))
    )
    status = (
        F.when(F.col("credit_revenue").isNotNull(), "credited")
        .when(F.col("ts").isNull(), "invalid_time")
        .when(F.col("visits").isNull(), "no_sessions")
        .when(F.col("first_ts") < F.col("ts"), "unscored")
        .otherwise("no_earlier_session")
    )
    orders = with_conversion_time(conversions).join(credited_revenue, "conv_id", "left")
    return (
        salted_join(
            orders,
            user_stats,
            find_hot_users(conversions),
            salt_by="conv_id",
            how="left",
        )
        .groupBy("conv_date", status.alias("status"))
        .agg(F.count("*").alias("conversions"), *amounts("revenue", "credit_revenue"))
    )


def reconcile_costs(credits: DataFrame, inputs: Inputs) -> DataFrame:
    """Break down channel spend by status: credited, uncredited, missing cost or unknown session."""
    status = (
        F.when(~F.col("has_cost_row"), "no_cost_row")
        .when(F.col("cost").isNull(), "null_cost")
        .when(F.col("top_credit") > 0, "credited")
        .otherwise("uncredited")
    )
    spend = session_results(credits, inputs).select(
        "channel_name", status.alias("status"), "cost"
    )
    orphaned_costs = inputs.costs.join(
        inputs.sessions, "session_id", "left_anti"
    ).select(F.lit("unknown_session").alias("status"), "cost")
    return (
        spend.unionByName(orphaned_costs, allowMissingColumns=True)
        .groupBy("channel_name", "status")
        .agg(F.count("*").alias("sessions"), *amounts("cost"))
    )


def compare_report_rules(credits: DataFrame, inputs: Inputs) -> DataFrame:
    """Compare channel metrics under the default and coded rules, and count affected sessions."""
    charge_count = F.when(F.col("has_cost_row"), F.col("credits"))
    coded_credit = F.when(F.col("has_cost_row"), F.col("credit"))
    return (
        session_results(credits, inputs)
        .groupBy("channel_name")
        .agg(
            *amounts(*AMOUNTS),
            sum_or_zero(cost_or_default(CODED_DEFAULT_COST) * charge_count).alias(
                "coded_cost"
            ),
            sum_or_zero(cost_or_default(0.0) * coded_credit).alias("coded_revenue"),
            F.count_if(charge_count.isNull()).alias("dropped_sessions"),
            F.count_if(charge_count > 1).alias("recharged_sessions"),
        )
        .select(
            "channel_name",
            *AMOUNTS,
            return_on_ad_spend().alias("roas"),
            "coded_cost",
            "coded_revenue",
            F.try_divide("coded_revenue", "coded_cost").alias("coded_roas"),
            "dropped_sessions",
            "recharged_sessions",
        )
    )


def compare_service_credits(
    credits: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Compare built-in model and service credit per channel, for orders the service scored."""
    scored_conversions = conversions.join(
        credits.select("conv_id").distinct(), "conv_id"
    )
    service_scores = credits.select(
        "conv_id", "session_id", F.col("credit").alias("service")
    )
    service_credit = F.coalesce("service", F.lit(0.0))
    return (
        score_journeys(build_journeys(sessions, scored_conversions))
        .join(service_scores, ["conv_id", "session_id"], "left")
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("journey_rows"),
            F.sum("credit").alias("model_credit"),
            F.sum(service_credit).alias("service_credit"),
            F.avg(F.abs(F.col("credit") - service_credit)).alias("mean_gap"),
        )
    )


def count_late_arriving_sessions(arrivals: DataFrame) -> DataFrame:
    """Count sessions per arrival day that are behind the previous days' high-water mark."""
    ts, watermark = F.col("ts"), F.col("cursor")
    arrival_day = utc_date(F.unix_seconds("arrived_at")).alias("arrival_day")
    deduped = arrivals.select(
        "arrival_id", arrival_day, session_seconds().alias("ts")
    ).distinct()
    prior_days = Window.orderBy("arrival_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One row per calendar day, so both the unpartitioned window and the broadcast are bounded.
    daily_watermarks = (
        deduped.groupBy("arrival_day")
        .agg(F.max(ts).alias("newest"))
        .select("arrival_day", F.max("newest").over(prior_days).alias("cursor"))
    )
    return (
        deduped.join(F.broadcast(daily_watermarks), "arrival_day")
        .groupBy("arrival_day", F.timestamp_seconds(watermark).alias("cursor_ts"))
        .agg(
            F.count("*").alias("arrivals"),
            F.count_if(ts.isNull()).alias("invalid_times"),
            F.count_if(ts < watermark).alias("behind"),
            F.max(F.when(ts < watermark, watermark - ts)).alias("max_seconds_behind"),
        )
    )


def top_journey_users(
    sessions: DataFrame, conversions: DataFrame, top: int = 100
) -> DataFrame:
    """Return the users with the most journey rows, typically bots and shared devices."""
    timed_session_count = count(is_session() & F.col("ts").isNotNull())
    sort_order = [F.desc("journey_rows"), "user_id"]
    return (
        buyer_timeline(sessions, conversions, keep_untimed=True)
        .before(earlier=timed_session_count)
        .rows.groupBy("user_id")
        .agg(
            F.count("session_id").alias("sessions"),
            F.count("conv_id").alias("conversions"),
            F.sum(F.when(is_order(), F.col("earlier"))).alias("journey_rows"),
        )
        .withColumn("pairs", F.col("sessions") * F.col("conversions"))
        .where(F.col("pairs") > 0)
        .orderBy(*sort_order)
        .limit(top)
        .withColumn("user_rank", F.row_number().over(Window.orderBy(*sort_order)))
        .select(
            "user_id", "user_rank", "sessions", "conversions", "pairs", "journey_rows"
        )
    )


def _with_link_error(
    credits: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Join credits to their orders and sessions. ``sessions`` must have a ``ts`` column.

    ``fault`` gives the reason a credit is outside its journey, or null if the link is valid.
    """
    orders = with_conversion_time(conversions).select(
        "conv_id", F.col("user_id").alias("buyer"), F.col("ts").alias("conv_ts")
    )
    link_error = (
        F.when(F.col("buyer").isNull(), "unknown_conversion")
        .when(F.col("user_id").isNull(), "unknown_session")
        .when(F.col("buyer") != F.col("user_id"), "other_user")
        .when(F.col("ts").isNull() | F.col("conv_ts").isNull(), "invalid_time")
        .when(F.col("ts") >= F.col("conv_ts"), "not_before")
    )
    credits_with_orders = join_orders(
        credits.select(*STORED_CREDITS.columns), orders, "left"
    )
    hot_sessions = find_hot_keys(credits, ["session_id"])
    joined = salted_join(
        credits_with_orders, sessions, hot_sessions, salt_by="conv_id", how="left"
    )
    return joined.withColumn("fault", link_error)
