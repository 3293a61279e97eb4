"""Data quality and report reconciliation queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.analytics import audits, hygiene
from touchline.operators import constraints
from touchline.sources.dataset import Dataset

CHECKED_TABLES = (
    *schemas.SOURCE_TABLES,
    schemas.STORED_CREDITS,
    schemas.SESSION_ARRIVALS,
    schemas.CONVERSION_ARRIVALS,
    schemas.COST_ARRIVALS,
)


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Check the stored and arrival tables for missing values, duplicate keys and invalid flags."""
    data = Dataset(spark, folder)
    checks = (
        constraints.check_constraints(data.table(spec), spec) for spec in CHECKED_TABLES
    )
    return reduce(DataFrame.union, checks)


def check_credit_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each order's stored credits are between 0 and 1 and sum to 1."""
    return audits.check_credit_sums(Dataset(spark, folder).credits)


def check_credit_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored credits excluded from the report or outside their journey, with the reason."""
    data = Dataset(spark, folder)
    return audits.check_credit_links(data.credits, data.inputs)


def conversions_to_rescore(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose stored credits are missing or do not match their journey."""
    data = Dataset(spark, folder)
    return audits.find_conversions_to_rescore(
        data.credits, data.sessions, data.conversions
    )


def reconcile_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile daily revenue with the report, breaking down unreported revenue by reason."""
    data = Dataset(spark, folder)
    return audits.reconcile_revenue(data.credits, data.sessions, data.conversions)


def reconcile_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Break down channel spend as credited, uncredited, missing or orphaned (no session)."""
    data = Dataset(spark, folder)
    return audits.reconcile_costs(data.credits, data.inputs)


def compare_report_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's metrics under ``CODED`` and default semantics."""
    data = Dataset(spark, folder)
    return audits.compare_report_rules(data.credits, data.inputs)


def compare_service_credits(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the built-in model's credits with the service's stored credits, by channel."""
    data = Dataset(spark, folder)
    return audits.compare_service_credits(data.credits, data.sessions, data.conversions)


def sessions_behind_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Count the late-arriving sessions per day that an event-time cursor would miss."""
    return audits.count_late_arriving_sessions(
        Dataset(spark, folder).table(schemas.SESSION_ARRIVALS)
    )


def top_journey_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 users by journey row count."""
    data = Dataset(spark, folder)
    return audits.top_journey_users(data.sessions, data.conversions)


def duplicate_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate orders recorded under a different ID."""
    return hygiene.find_duplicate_conversions(Dataset(spark, folder).conversions)


def duplicate_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate sessions recorded under a different ID."""
    data = Dataset(spark, folder)
    return hygiene.find_duplicate_sessions(data.sessions, data.costs)


def channel_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find channel labels that are spelling variants of a more common label."""
    data = Dataset(spark, folder)
    return hygiene.find_channel_label_variants(data.sessions, data.costs)
