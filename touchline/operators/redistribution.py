"""Redistribute attribution credit away from over-credited channels, such as direct traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.kpis import sum_or_zero
from touchline.operators.bounded import distinct_keys
from touchline.operators.journeys import Journeys
from touchline.operators.scoring import SCORED_COLUMNS, Scorer
from touchline.operators.skew import join_orders
from touchline.scratch import materialize


def valid_rules(rules: DataFrame) -> DataFrame:
    """Return the largest ``fraction`` in (0, 1] for each non-null channel."""
    fraction = F.col("fraction")
    return (
        rules.where(
            F.col("channel_name").isNotNull() & (fraction > 0) & (fraction <= 1)
        )
        .groupBy("channel_name")
        .agg(F.max(fraction).alias("fraction"))
    )


def redistribute_credit(scores: DataFrame, rules: DataFrame) -> DataFrame:
    """Move a fraction of credit from the channels in ``rules`` to each journey's other sessions.

    Credit is allocated in proportion to the recipients' own credit, or equally if they have none.
    A journey without recipients is unchanged, so every journey's total credit is preserved.
    """
    credit_before = F.col("credit_before")
    fraction = F.col("fraction")
    is_recipient = fraction.isNull()
    channel_fractions = distinct_keys(valid_rules(rules))
    scores_with_rules = materialize(
        scores.withColumnRenamed("credit", "credit_before").join(
            channel_fractions, "channel_name", "left"
        )
    )
    credit_pools = (
        scores_with_rules.groupBy("conv_id")
        .agg(
            sum_or_zero(credit_before * fraction).alias("pool"),
            sum_or_zero(F.when(is_recipient, credit_before)).alias("receivers_credit"),
            F.count_if(is_recipient).alias("receivers"),
        )
        .where((F.col("receivers") > 0) & (F.col("pool") != 0))
    )
    share = F.coalesce(
        F.try_divide(credit_before, "receivers_credit"), 1 / F.col("receivers")
    )
    credit = (
        F.when(F.col("pool").isNull(), credit_before)
        .when(is_recipient, credit_before + F.col("pool") * share)
        .otherwise(credit_before * (1 - fraction))
    )
    passthrough_columns = scores.drop("credit").columns
    return join_orders(scores_with_rules, credit_pools, "left").select(
        *passthrough_columns, credit_before, credit.alias("credit")
    )


def with_redistribution(scorer: Scorer, rules: DataFrame) -> Scorer:
    """Wrap ``scorer`` to apply the redistribution ``rules`` to its output."""

    def score(journeys: Journeys) -> DataFrame:
        return redistribute_credit(
            scorer(journeys).select(*SCORED_COLUMNS, "credit"), rules
        )

    return score
