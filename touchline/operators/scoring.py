"""Built-in attribution model that splits credit across initializer, holder and closer phases."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.journeys import Journeys
from touchline.operators.timeline import is_closer, is_holder
from touchline.schemas import STORED_CREDITS

PHASES = ("initializer", "holder", "closer")

# A scorer adds ``credit`` to journey rows and must preserve at least these columns.
SCORED_COLUMNS = (
    "conv_id",
    "conv_ts",
    "revenue",
    "session_id",
    "channel_name",
    "event_date",
)
Scorer = Callable[[Journeys], DataFrame]


@dataclass(frozen=True)
class PhaseWeights:
    """Relative weight of each phase. The weights need not sum to 1."""

    initializer: float = 1.0
    holder: float = 1.0
    closer: float = 1.0

    def __post_init__(self) -> None:
        weights = astuple(self)
        if not all(math.isfinite(weight) and weight >= 0 for weight in weights):
            raise ValueError(
                f"phase weights must be finite and not negative: {weights}"
            )
        if not any(weights):
            raise ValueError("at least one phase weight must be positive")

    def blend(self) -> Column:
        """Return the weighted mean of the three phase columns."""
        weighted_sum = (
            F.col("initializer") * self.initializer
            + F.col("holder") * self.holder
            + F.col("closer") * self.closer
        )
        return weighted_sum / (self.initializer + self.holder + self.closer)


EQUAL_WEIGHTS = PhaseWeights()


def phase_shares() -> dict[str, Column]:
    """Return expressions for a row's share of each phase. Each phase sums to 1 per journey.

    The first session gets the full initializer share. The holder share is split evenly across
    holder sessions, or across all sessions if there are none. The closer share is split evenly
    across closer sessions, or goes to the converting session if there are none.
    """
    position = F.col("position")
    holders = F.col("holders")
    closers = F.col("closers")
    converting_flag = (position == F.col("converting")).cast("double")
    holder_flag = is_holder().cast("double")
    closer_flag = is_closer().cast("double")
    return {
        "initializer": (position == 1).cast("double"),
        "holder": F.coalesce(F.try_divide(holder_flag, holders), 1 / F.col("sessions")),
        "closer": F.coalesce(F.try_divide(closer_flag, closers), converting_flag),
    }


def score_rows(df: DataFrame, weights: PhaseWeights = EQUAL_WEIGHTS) -> DataFrame:
    """Add phase shares and ``credit`` to rows that already have the journey summary columns."""
    return df.withColumns(phase_shares()).withColumn("credit", weights.blend())


def score_journeys(
    journeys: Journeys, weights: PhaseWeights = EQUAL_WEIGHTS
) -> DataFrame:
    """Attribute orders to sessions, returning journey rows with phase shares and ``credit``."""
    return score_rows(journeys.rows(), weights)


def project_attribution(scores: DataFrame) -> DataFrame:
    """Select conv_id, session_id and credit. Accepts ``conversion_id`` as an alias for conv_id."""
    return scores.withColumnRenamed("conversion_id", "conv_id").select(
        *STORED_CREDITS.columns
    )
