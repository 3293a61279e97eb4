"""Removal-effect attribution using a first-order Markov chain of channels.

Removing a channel loses the conversions that pass through it: the probability of reaching it times
the probability of converting from there. Both are derived from expected visit counts, which are
sums of powers of the transition matrix. Matrices are stored as sparse DataFrames of ``origin``,
``target`` and ``value``. Paths through the long tail of rare channels are summed with joins. Only
the reduced chain over a fixed number of high-traffic channels (hubs) is collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.bounded import create_local_dataframe
from touchline.operators.ordered import nearest
from touchline.operators.timeline import (
    find_hot_users,
    merge_timeline,
    timed_conversions,
    timed_sessions,
)
from touchline.scratch import materialize

# State names. A channel's state is its name prefixed with _CHANNEL.
_START = "start"
_ORDER = "order"
_CHANNEL = "channel "

# Path probabilities below this threshold are too small to affect a double-precision sum.
_NEGLIGIBLE_PROBABILITY = 1e-20


def count_path_transitions(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count transitions from ``origin`` to ``target`` across all user paths.

    A null origin marks the start of a path and a null target marks an order. Drop-offs are
    implicit and have no rows of their own.
    """
    timeline = merge_timeline(
        timed_sessions(sessions),
        timed_conversions(conversions),
        find_hot_users(sessions, conversions),
    )
    return (
        timeline.before(previous=nearest(F.struct("channel_name")))
        .rows.select(
            F.col("previous.channel_name").alias("origin"),
            F.col("channel_name").alias("target"),
        )
        .dropna(how="all")
        .groupBy("origin", "target")
        .count()
    )


def markov_removal_effects(
    sessions: DataFrame, conversions: DataFrame, hubs: int = 256
) -> DataFrame:
    """Compute each channel's removal effect (relative drop in conversion probability) and credit.

    The number of ``hubs`` affects performance but not the result.
    """
    counts = materialize(
        count_path_transitions(sessions, conversions).select(
            F.coalesce(F.concat(F.lit(_CHANNEL), "origin"), F.lit(_START)).alias(
                "origin"
            ),
            F.coalesce(F.concat(F.lit(_CHANNEL), "target"), F.lit(_ORDER)).alias(
                "target"
            ),
            "count",
        )
    )
    visits = counts.groupBy(F.col("target").alias("origin")).agg(
        F.sum("count").alias("visits")
    )
    top_states = visits.orderBy(
        F.col("origin") != _ORDER, F.desc("visits"), "origin"
    ).head(hubs + 1)
    transitions = counts.join(visits, "origin").selectExpr(
        "origin", "target", "count / visits AS value"
    )

    # A path that reaches a channel averages "stays" visits to it, so visits / stays paths reach it.
    num_orders = dict(top_states).get(_ORDER, 0)
    effect = F.least(
        F.expr("visits / stays * converts") / max(num_orders, 1), F.lit(1.0)
    )
    effects = materialize(
        _compute_expected_visits(
            materialize(transitions), sorted({_ORDER, *dict(top_states)})
        )
        .join(visits, "origin", "right")
        .fillna({"stays": 1.0, "converts": 0.0})
        .where(F.col("origin").startswith(_CHANNEL) & F.lit(num_orders > 0))
        .select(F.substr("origin", F.lit(len(_CHANNEL) + 1)), effect)
        .toDF("channel_name", "removal_effect")
    )
    total_effect = effects.agg(F.sum("removal_effect")).first()[0] or 1
    return effects.withColumn(
        "credit", F.col("removal_effect") * (num_orders / total_effect)
    )


def _compute_expected_visits(transitions: DataFrame, hubs: list[str]) -> DataFrame:
    """Return expected visits per ``origin`` to itself (``stays``) and an order (``converts``)."""
    spark = transitions.sparkSession
    ddl = "origin string, target string, value double"
    from_hub = F.col("origin").isin(hubs)
    to_hub = F.col("target").isin(hubs)
    non_hubs = (
        transitions.where(~to_hub)
        .select("target")
        .union(transitions.where(~from_hub).select("origin"))
    )
    non_hub_visits = _sum_matrix_powers(
        transitions.where(~from_hub & ~to_hub), non_hubs.distinct()
    )
    hub_identity = create_local_dataframe(spark, [(hub, hub, 1.0) for hub in hubs], ddl)
    next_hub = hub_identity.union(
        _multiply_matrices(non_hub_visits, transitions.where(to_hub))
    )
    before_next_hub = hub_identity.union(
        _multiply_matrices(transitions.where(from_hub), non_hub_visits)
    )

    hub_index = {hub: index for index, hub in enumerate(hubs)}
    chain, power_sum = np.zeros((len(hubs), len(hubs))), np.eye(len(hubs))
    for origin, target, prob in _multiply_matrices(
        transitions.where(from_hub), next_hub
    ).collect():
        chain[hub_index[origin], hub_index[target]] = prob
    while chain.max() > _NEGLIGIBLE_PROBABILITY:
        power_sum, chain = power_sum + power_sum @ chain, chain @ chain
    visits = [(hubs[i], hubs[j], power_sum[i, j]) for i, j in np.argwhere(power_sum)]
    hub_visits = _multiply_matrices(
        next_hub, F.broadcast(create_local_dataframe(spark, visits, ddl))
    )

    return_visits = before_next_hub.toDF("target", "origin", "back")
    through_hubs = hub_visits.join(return_visits, ["origin", "target"], "left").select(
        "origin",
        F.expr("value * back").alias("stays"),
        F.when(F.col("target") == _ORDER, F.col("value"))
        .otherwise(0.0)
        .alias("converts"),
    )
    bypassing_hubs = non_hub_visits.where("origin = target").select(
        "origin", "value", F.lit(0.0)
    )
    return (
        through_hubs.union(bypassing_hubs)
        .groupBy("origin")
        .sum()
        .toDF(*through_hubs.columns)
    )


def _sum_matrix_powers(matrix: DataFrame, states: DataFrame) -> DataFrame:
    """Sum all powers of ``matrix``. Each iteration doubles the path length covered."""
    power_sum = states.toDF("origin").selectExpr(
        "origin", "origin AS target", "1D AS value"
    )
    while not matrix.isEmpty():
        power_sum = materialize(
            _sum_entries(power_sum.union(_multiply_matrices(power_sum, matrix)))
        )
        matrix = materialize(
            _multiply_matrices(matrix, matrix).where(
                F.col("value") > _NEGLIGIBLE_PROBABILITY
            )
        )
    return power_sum


def _multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    joined = left.toDF("origin", "via", "first").join(
        right.toDF("via", "target", "second"), "via"
    )
    return _sum_entries(
        joined.selectExpr("origin", "target", "first * second AS value")
    )


def _sum_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("origin", "target").agg(F.sum("value").alias("value"))
