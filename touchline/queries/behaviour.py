"""User behaviour queries: channel paths, time to conversion and channel reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import paths, profiles, sketches
from touchline.sources.dataset import Dataset
from touchline.sources.warehouse import Warehouse


def top_conversion_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 most frequent channel sequences leading to an order."""
    data = Dataset(spark, folder)
    return paths.top_conversion_paths(data.sessions, data.conversions)


def channel_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate channel transitions between each user's consecutive sessions."""
    return paths.channel_transitions(Dataset(spark, folder).sessions)


def frequent_channel_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find sets of channels that frequently co-occur in an order's journey."""
    data = Dataset(spark, folder)
    return paths.frequent_channel_sets(data.sessions, data.conversions)


def assisted_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare assisted and last-touch conversion counts for each channel."""
    data = Dataset(spark, folder)
    return paths.assisted_conversions(data.sessions, data.conversions)


def journey_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile journeys by session count, channel count and time to conversion."""
    data = Dataset(spark, folder)
    return profiles.journey_length_profile(data.sessions, data.conversions)


def acquisition_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly revenue for user cohorts defined by first-session week and channel."""
    data = Dataset(spark, folder)
    return profiles.acquisition_cohorts(data.sessions, data.conversions)


def approx_channel_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct users per channel and week, with rollups, from stored daily sketches."""
    daily_sketches = sketches.store_daily_reach(
        Warehouse.fresh(spark), Dataset(spark, folder).sessions
    )
    return sketches.channel_reach(daily_sketches.read())


def approx_channel_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of users shared by each pair of channels."""
    return sketches.channel_overlap(Dataset(spark, folder).sessions)


def approx_conversion_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of session-to-order lag to help choose a lookback window."""
    data = Dataset(spark, folder)
    return sketches.conversion_lag(data.sessions, data.conversions)
