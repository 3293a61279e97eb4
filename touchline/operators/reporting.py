"""Aggregate credit, revenue and spend by channel and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import conversion_seconds
from touchline.functions.kpis import amounts, cost_or_default
from touchline.inputs import Inputs
from touchline.operators.skew import join_orders
from touchline.operators.timeline import with_session_time
from touchline.schemas import COSTS, REPORT, SESSIONS, STORED_CREDITS
from touchline.semantics import Semantics

AMOUNTS = ("cost", "credit", "credit_revenue")

# Under CODED semantics, a null session cost defaults to one currency unit.
CODED_DEFAULT_COST = 1.0


def channel_day() -> list[Column]:
    """Return the report's grouping key for session rows. The date is the raw, unparsed string."""
    return [F.col("channel_name"), F.col("event_date").alias("date")]


def join_credit_conversions(credits: DataFrame, conversions: DataFrame) -> DataFrame:
    """Add the order's user, timestamp, revenue and ``credit_revenue``; drop unmatched credits."""
    conv_ts = conversion_seconds().alias("conv_ts")
    orders = conversions.select("conv_id", "user_id", conv_ts, "revenue")
    joined = join_orders(credits.select(*STORED_CREDITS.columns), orders)
    return joined.withColumn("credit_revenue", F.col("credit") * F.col("revenue"))


def join_credit_sessions(credits: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add session columns, dropping credits whose session is missing or belongs to another user."""
    return credits.join(with_session_time(sessions), ["session_id", "user_id"])


def join_session_costs(
    df: DataFrame, costs: DataFrame, semantics: Semantics | str = Semantics.SPEC
) -> DataFrame:
    """Add ``cost`` and ``has_cost_row``. CODED semantics drop sessions without a cost row."""
    how = "inner" if Semantics(semantics) is Semantics.CODED else "left"
    flagged_costs = costs.select(*COSTS.columns, F.lit(True).alias("has_cost_row"))
    joined = df.join(flagged_costs, "session_id", how)
    return joined.withColumn("has_cost_row", F.col("has_cost_row").isNotNull())


def valid_credits(
    credits: DataFrame, sessions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Inner-join credits to their order and session, which must belong to the same user."""
    return join_credit_sessions(join_credit_conversions(credits, conversions), sessions)


def session_results(credits: DataFrame, inputs: Inputs) -> DataFrame:
    """Return one row per session with its cost and its credit totals across all orders.

    Adds cost, has_cost_row, credit, credit_revenue, ``credits`` (count) and ``top_credit``
    (maximum). The last four are null for sessions with no valid credit.
    """
    credit_totals = (
        join_credit_conversions(credits, inputs.conversions)
        .groupBy(F.col("session_id").alias("credited"), F.col("user_id").alias("buyer"))
        .agg(
            *amounts("credit", "credit_revenue"),
            F.count("*").alias("credits"),
            F.max("credit").alias("top_credit"),
        )
    )
    # A range predicate keeps user_id out of the join key, so both joins share one shuffle.
    same_user = F.col("buyer").between(F.col("user_id"), F.col("user_id"))
    return (
        join_session_costs(inputs.sessions.select(*SESSIONS.columns), inputs.costs)
        .join(
            credit_totals,
            (F.col("session_id") == F.col("credited")) & same_user,
            "left",
        )
        .drop("credited", "buyer")
    )


def channel_report(credits: DataFrame, inputs: Inputs) -> DataFrame:
    """Sum cost, credit and attributed revenue by channel and date, counting each cost once."""
    return (
        session_results(credits, inputs).groupBy(*channel_day()).agg(*amounts(*AMOUNTS))
    )


def coded_amounts() -> list[Column]:
    """Return CODED aggregates for sessions with a cost row, ``credits`` and total ``credit``."""
    return [
        F.sum(cost_or_default(CODED_DEFAULT_COST) * F.col("credits")).alias("cost"),
        (F.sum("credit") / F.sum("credits")).alias("credit"),
        F.sum(cost_or_default(0.0) * F.col("credit")).alias("credit_revenue"),
    ]


def channel_report_coded(credits: DataFrame, inputs: Inputs) -> DataFrame:
    """Build the CODED report: cost counted once per credit, mean credit, and cost times credit."""
    return (
        session_results(credits, inputs)
        .where(F.col("has_cost_row") & F.col("credits").isNotNull())
        .groupBy(*channel_day())
        .agg(*coded_amounts())
    )


def session_spend(inputs: Inputs, *extra_cols: Column) -> DataFrame:
    """Return each session's channel, date and cost, plus any ``extra_cols``."""
    return join_session_costs(inputs.sessions, inputs.costs).select(
        *channel_day(), "cost", *extra_cols
    )


def add_spend(credits: DataFrame, inputs: Inputs, *, daily: bool = True) -> DataFrame:
    """Aggregate credits and all session costs by channel, and also by date if ``daily``."""
    keys = REPORT.key if daily else ["channel_name"]
    combined = session_spend(inputs).unionByName(credits, allowMissingColumns=True)
    return combined.groupBy(*keys).agg(*amounts(*AMOUNTS))


def unreported_rows(df: DataFrame, report: DataFrame) -> DataFrame:
    """Return the rows whose (channel, date) key is not yet in ``report``."""
    return df.join(report.select(*REPORT.key), list(REPORT.key), "left_anti")


def credit_ledger(credits: DataFrame, inputs: Inputs) -> DataFrame:
    """Return each valid credit with its order, session and cost, for report drill-down."""
    matched_credits = valid_credits(credits, inputs.sessions, inputs.conversions)
    return join_session_costs(matched_credits, inputs.costs).select(
        "conv_id",
        "session_id",
        "user_id",
        *channel_day(),
        "revenue",
        "credit",
        "credit_revenue",
        "has_cost_row",
        cost_or_default(0.0).alias("cost"),
    )
