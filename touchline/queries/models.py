"""Queries that attribute orders to channels under different models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.analytics import models
from touchline.learning import markov, reweighting
from touchline.sources.dataset import Dataset


def direct_attribution_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the built-in model's daily channel report from the inputs without writing tables."""
    return models.build_direct_report(Dataset(spark, folder).inputs)


def phase_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report attributed orders and revenue by channel and journey phase."""
    data = Dataset(spark, folder)
    return models.phase_report(data.sessions, data.conversions)


def rule_based_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compare channel credit across five common rule-based attribution models."""
    data = Dataset(spark, folder)
    return models.rule_based_attribution(data.sessions, data.conversions)


def time_decay_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily channel report using time-decay attribution with a seven-day half-life."""
    return models.time_decay_attribution(Dataset(spark, folder).inputs)


def attribution_since_last_order(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily channel report with journeys that reset after each order."""
    return models.attribution_since_last_order(Dataset(spark, folder).inputs)


def shapley_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each channel's Shapley value for orders and revenue, alongside its spend."""
    return models.shapley_attribution(Dataset(spark, folder).inputs)


def lookback_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare channel credit across lookback windows of 1, 7, 14 and 30 days."""
    data = Dataset(spark, folder)
    return models.lookback_sensitivity(data.sessions, data.conversions)


def order_marketing_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate journey spend to each order without double-counting session costs."""
    return models.order_marketing_cost(Dataset(spark, folder).inputs)


def markov_removal_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Credit each channel by its removal effect, the drop in conversion probability without it."""
    data = Dataset(spark, folder)
    return markov.markov_removal_effects(data.sessions, data.conversions)


def reweighted_channel_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute channel credit, re-estimating weights from that credit over ten iterations."""
    data = Dataset(spark, folder)
    return reweighting.reweighted_channel_credit(data.sessions, data.conversions)
