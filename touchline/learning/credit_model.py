"""A surrogate model trained on credits from an external scoring service.

A Poisson regression estimates the multiplicative effects of position, age and engagement on a
session's credit. Training alternates between fitting the regression and estimating per-channel
factors, which are shrunk towards 1 for rare channels. Predictions are normalized to sum to 1 per
journey.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import HOUR_SECONDS
from touchline.operators.bounded import broadcast_if_small
from touchline.operators.journeys import Journeys
from touchline.operators.scoring import (
    SCORED_COLUMNS,
    phase_shares,
    project_attribution,
)
from touchline.operators.skew import join_orders
from touchline.operators.timeline import is_closer, is_holder
from touchline.scratch import materialize

log = logging.getLogger(__name__)

# Smoothing prior added to each channel's observed and predicted credit.
_PRIOR_CREDIT = 0.5

_FIT_ITERATIONS = 2
_MIN_WEIGHT = 1e-12


@dataclass(frozen=True)
class CreditModel:
    """A scorer backed by the trained model stored at ``path``."""

    path: str

    @classmethod
    def train(cls, journeys: Journeys, credits: DataFrame, path: str) -> CreditModel:
        """Train on the ``credits`` in [0, 1] that match ``journeys``, and save the model.

        If none are positive, log a warning and fall back to equal credit within each journey.
        """
        labels = project_attribution(credits).where(F.col("credit").between(0, 1))
        labelled = _build_features(journeys).join(labels, ["conv_id", "session_id"])
        training_df = materialize(
            labelled.select("credit", "channel_name", *_numeric_features())
        )
        effects = training_df.select("channel_name", F.lit(0.0).alias("effect")).limit(
            0
        )
        if training_df.where(F.col("credit") > 0).isEmpty():
            log.warning(
                "no credit to learn from: the model at %s splits journeys equally", path
            )
            model = PipelineModel(
                [SQLTransformer(statement="SELECT *, 1D weight FROM __THIS__")]
            )
        else:
            for _ in range(_FIT_ITERATIONS):
                with_offsets = _with_effects(training_df, effects)
                model = _build_regression_pipeline().fit(with_offsets)
                effects = broadcast_if_small(
                    _channel_effects(model.transform(with_offsets))
                )
        model.save(f"{path}/regression")
        effects.write.parquet(f"{path}/channels")
        return cls(path)

    def __call__(self, journeys: Journeys) -> DataFrame:
        """Predict ``credit`` for every session in each journey."""
        weight = F.greatest("weight", F.lit(_MIN_WEIGHT)).alias("weight")
        effects = journeys.orders.sparkSession.read.parquet(f"{self.path}/channels")
        features = _with_effects(_build_features(journeys), broadcast_if_small(effects))
        predictions = PipelineModel.load(f"{self.path}/regression").transform(features)
        session_weights = materialize(predictions.select(*SCORED_COLUMNS, weight))
        totals = session_weights.groupBy("conv_id").agg(F.sum("weight").alias("total"))
        credit = (F.col("weight") / F.col("total")).alias("credit")
        return join_orders(session_weights, totals).select(*SCORED_COLUMNS, credit)


def _numeric_features() -> dict[str, Column]:
    """Return session features, pairwise interaction terms and journey-level features."""
    position = F.col("position")
    length = F.col("sessions")
    hours = (F.col("conv_ts") - F.col("ts")) / HOUR_SECONDS
    shares = phase_shares()
    base_features = {
        "opens": shares["initializer"],
        "ends": (position == length).cast("double"),
        "holds": is_holder().cast("double"),
        "closes": is_closer().cast("double"),
        "log_days": F.log1p(hours / 24),
    }
    return {
        **base_features,
        **{
            f"{a}_{b}": base_features[a] * base_features[b]
            for a, b in combinations(base_features, 2)
        },
        "is_impression": F.col("impression_interaction") == 1,
        "log_hours": F.log1p(hours),
        "holder_share": shares["holder"],
        "closer_share": shares["closer"],
        "log_length": F.log(length),
        "inverse_length": 1 / length,
        "holder_rate": F.col("holders") / length,
        "closer_rate": F.col("closers") / length,
    }


def _build_features(journeys: Journeys) -> DataFrame:
    features = [
        expr.cast("double").alias(name) for name, expr in _numeric_features().items()
    ]
    return journeys.rows().select(*SCORED_COLUMNS, *features)


def _with_effects(df: DataFrame, effects: DataFrame) -> DataFrame:
    return df.join(effects, "channel_name", "left").fillna({"effect": 0.0})


def _channel_effects(predictions: DataFrame) -> DataFrame:
    """Compute each channel's smoothed log ratio of actual credit to regression-only predictions."""
    expected = F.sum(F.col("weight") / F.exp("effect"))
    ratio = (F.sum("credit") + _PRIOR_CREDIT) / (expected + _PRIOR_CREDIT)
    return predictions.groupBy("channel_name").agg(F.log(ratio).alias("effect"))


def _build_regression_pipeline() -> Pipeline:
    poisson = GeneralizedLinearRegression(
        family="poisson",
        labelCol="credit",
        offsetCol="effect",
        predictionCol="weight",
        regParam=1e-3,
        tol=1e-3,
    )
    assembler = VectorAssembler(inputCols=[*_numeric_features()], outputCol="features")
    return Pipeline(stages=[assembler, poisson])
