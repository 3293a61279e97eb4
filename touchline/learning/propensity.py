"""Predict the probability that a session is followed by an order within a day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import DAY_SECONDS
from touchline.operators.ordered import count, minimum, nearest
from touchline.operators.timeline import (
    find_hot_users,
    engagement_counts,
    is_closer,
    is_holder,
    is_order,
    is_session,
    merge_timeline,
    timed_conversions,
    timed_sessions,
)

_CATEGORICAL_FEATURES = ("channel_name", "depth", "pause", "since_order")
_NUMERIC_FEATURES = (
    "holder",
    "closer",
    "impression",
    "holder_rate",
    "closer_rate",
    "order_rate",
)
_HASHED_FEATURES = 4_096

# Sentinel timestamp used when there is no earlier event.
_SENTINEL_PAST_TS = -(2**40)


def build_session_examples(
    sessions: DataFrame, conversions: DataFrame, horizon_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Return ``ts``, features and the ``converted`` label for each timestamped session.

    Historical features use only events strictly before the session.
    """
    ts = F.col("ts")
    order_time = F.when(is_order(), ts)
    history_aggs = {
        **engagement_counts(),
        "orders": count(is_order()),
        "last_session": nearest(F.when(is_session(), ts)),
        "last_order": nearest(order_time),
    }
    # These aggregates never decrease, so their minimum within a second excludes same-second events.
    before_this_second = {
        name: minimum(F.coalesce(name, F.lit(_SENTINEL_PAST_TS)))
        for name in history_aggs
    }
    timeline = merge_timeline(
        timed_sessions(sessions),
        timed_conversions(conversions),
        find_hot_users(sessions, conversions),
    )
    visits = F.col("sessions") + 1
    converted = (F.col("next_order") - ts <= horizon_seconds).eqNullSafe(True)
    return (
        timeline.after(next_order=nearest(order_time))
        .before(**history_aggs)
        .within("ts")
        .overall(**before_this_second)
        .rows.where(is_session())
        .select(
            "session_id",
            "ts",
            converted.cast("int").alias("converted"),
            "channel_name",
            _log_bucket(visits, 1.5).alias("depth"),
            _log_bucket(ts - F.col("last_session"), 4.0).alias("pause"),
            _log_bucket(ts - F.col("last_order"), 8.0).alias("since_order"),
            is_holder().cast("int").alias("holder"),
            is_closer().cast("int").alias("closer"),
            (F.col("impression_interaction") == 1).cast("int").alias("impression"),
            (F.col("holders") / visits).alias("holder_rate"),
            (F.col("closers") / visits).alias("closer_rate"),
            F.least(F.col("orders") / visits, F.lit(1.0)).alias("order_rate"),
        )
    )


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression trained on :func:`build_session_examples`, stored at ``path``."""

    path: str

    @classmethod
    def train(cls, examples: DataFrame, path: str) -> PropensityModel:
        """Fit and save the model. Fall back to a smoothed base rate if either class is missing."""
        num_examples, num_positives = examples.agg(
            F.count("*"), F.count_if(F.col("converted") == 1)
        ).first()
        if 0 < num_positives < num_examples:
            hasher = FeatureHasher(
                inputCols=[*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
                categoricalCols=list(_CATEGORICAL_FEATURES),
                outputCol="features",
                numFeatures=_HASHED_FEATURES,
            )
            regression = LogisticRegression(
                labelCol="converted",
                probabilityCol="chances",
                regParam=1e-3,
                maxIter=30,
                tol=1e-4,
            )
            stages = [hasher, regression]
        else:
            rate = (num_positives + 1) / (num_examples + 2)
            stages = [
                SQLTransformer(
                    statement=f"SELECT *, {rate}D AS probability FROM __THIS__"
                )
            ]
        Pipeline(stages=stages).fit(examples).save(path)
        return cls(path)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``probability``. Features are hashed, so unseen channels need no special case."""
        scored = PipelineModel.load(self.path).transform(examples)
        if "chances" in scored.columns:
            scored = scored.withColumn(
                "probability", vector_to_array(F.col("chances"))[1]
            )
        return scored.select(*examples.columns, "probability")


def _log_bucket(value: Column, base: float) -> Column:
    """Bucket a value of at least 1 on a log scale, capping large values at the top bucket."""
    return F.least(F.floor(F.log(base, value)), F.lit(12)).cast("int")
