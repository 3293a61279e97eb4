"""Queries that fit a model to the tables and return its estimates or predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.analytics.reports import aggregate_daily_results
from touchline.functions.clock import DAY_SECONDS, Instant, to_seconds
from touchline.learning import bootstrap, budget, forecast, odds, phase_weights
from touchline.learning.credit_model import CreditModel
from touchline.learning.propensity import PropensityModel, build_session_examples
from touchline.learning.segments import SEGMENT_PROFILES, segment_buyers
from touchline.operators.journeys import build_journeys
from touchline.scratch import new_scratch_path, materialize
from touchline.service.responses import decode_responses, parse_responses
from touchline.sources.dataset import Dataset
from touchline.sources.warehouse import Warehouse


def roas_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each paid channel's return on ad spend."""
    data = Dataset(spark, folder)
    return bootstrap.roas_confidence_intervals(data.credits, data.inputs)


def fit_phase_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit phase weights to the credits in the service's responses."""
    scores = decode_responses(parse_responses(Dataset(spark, folder).responses))
    return phase_weights.fit_phase_weights(scores)


def learn_service_credit(
    spark: SparkSession, folder: str, train_before: Instant = "2023-09-25"
) -> DataFrame:
    """Train on earlier orders and return predicted and service credits for the later ones."""
    data = Dataset(spark, folder)
    journeys = build_journeys(data.sessions, data.conversions)
    is_train = F.col("conv_ts") < to_seconds(train_before)
    model = CreditModel.train(
        journeys.where(is_train), data.credits, new_scratch_path(spark, "model")
    )
    service_credits = data.credits.withColumnRenamed("credit", "service_credit")
    return (
        model(journeys.where(~is_train))
        .join(service_credits, ["conv_id", "session_id"], "left")
        .select("conv_id", "session_id", "service_credit", "credit")
    )


def channel_conversion_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how channel exposure relates to conversion odds across buyers and non-buyers."""
    data = Dataset(spark, folder)
    return odds.channel_conversion_odds(data.sessions, data.conversions)


def conversion_propensity(
    spark: SparkSession, folder: str, predict_from: Instant = "2023-10-09"
) -> DataFrame:
    """Predict each session's probability of converting within a day, from ``predict_from`` on.

    Training ends a day earlier to prevent label leakage from the prediction period.
    """
    data = Dataset(spark, folder)
    start = to_seconds(predict_from)
    examples = materialize(build_session_examples(data.sessions, data.conversions))
    training = examples.where(F.col("ts") < start - DAY_SECONDS)
    model = PropensityModel.train(training, new_scratch_path(spark, "model"))
    predictions = model.predict(examples.where(F.col("ts") >= start))
    return predictions.select("session_id", "converted", "probability")


def buyer_channel_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster buyers into five segments by channel mix and store the segment profiles."""
    data = Dataset(spark, folder)
    segmentation = segment_buyers(data.sessions, data.conversions)
    Warehouse.fresh(spark).table(SEGMENT_PROFILES).replace(segmentation.profiles)
    return segmentation.members


def spend_response_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each channel's response curve of attributed revenue against daily spend."""
    data = Dataset(spark, folder)
    return budget.spend_response_curves(
        aggregate_daily_results(data.credits, data.inputs)
    )


def reallocate_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Reallocate a fixed budget across channels to raise revenue predicted by response curves."""
    data = Dataset(spark, folder)
    return budget.reallocate_budget(
        materialize(aggregate_daily_results(data.credits, data.inputs))
    )


def forecast_channel_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each channel's session and spend forecast, holding out the latest week."""
    data = Dataset(spark, folder)
    return forecast.backtest_last_week(data.sessions, data.costs)
