"""Estimate the association between channel exposure and conversion odds."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.expressions import collection_literal, with_pushdown_barrier
from touchline.operators.bounded import create_local_dataframe
from touchline.operators.channels import channels_before, first_contacts
from touchline.operators.ordered import with_row_number
from touchline.operators.timeline import timed_conversions
from touchline.scratch import materialize

_RESULT_DDL = "channel_name string, users bigint, buyers bigint, odds_ratio double"

_MAX_STEPS = 100
_MAX_STEP_SIZE = 3.0
_TOLERANCE = 1e-6
_STEP_TOLERANCE = 3e-3


def count_exposure_patterns(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Count ``users`` by the set of ``channels`` seen before any order and by ``bought``."""
    first_orders = (
        timed_conversions(conversions).groupBy("user_id").agg(F.min("ts").alias("ts"))
    )
    return (
        first_contacts(sessions)
        .join(first_orders, "user_id", "left")
        .select(
            channels_before(F.col("ts")).alias("channels"),
            F.col("ts").isNotNull().cast("int").alias("bought"),
        )
        .where(F.size("channels") > 0)
        .groupBy("channels", "bought")
        .agg(F.count("*").alias("users"))
    )


def channel_conversion_odds(
    sessions: DataFrame,
    conversions: DataFrame,
    penalty: float = 1.0,
    dense_channels: int = 128,
) -> DataFrame:
    """Compute odds ratios from a logistic regression of conversion on channel exposure.

    The loss is the summed log loss plus ``penalty`` times half the squared coefficients (L2).
    Users with identical exposures are aggregated into one weighted row. The Hessian is computed
    in full for the ``dense_channels`` most frequent channels, which speeds up the fit without
    changing the result.
    """
    patterns = count_exposure_patterns(sessions, conversions)
    patterns = materialize(
        patterns.withColumn("pattern", F.monotonically_increasing_id())
    )
    if patterns.select("bought").distinct().count() < 2:
        return create_local_dataframe(sessions.sparkSession, [], _RESULT_DDL)
    exposures = patterns.withColumn("channel_name", F.explode("channels"))
    counts = exposures.groupBy("channel_name").agg(
        F.sum("users").alias("users"),
        F.sum(F.col("users") * F.col("bought")).alias("buyers"),
    )
    channels = with_row_number(
        counts.withColumn("rarity", -F.col("users")), "rarity", "channel_name"
    )
    feature_index = (F.col("number") + 1).cast("int")
    examples = materialize(
        exposures.join(channels.select("channel_name", "number"), "channel_name")
        .groupBy("pattern", "users", "bought")
        .agg(
            F.array_prepend(F.sort_array(F.collect_list(feature_index)), 0).alias(
                "inputs"
            )
        )
    )
    coefs = _fit(
        examples, np.append(0.0, np.full(channels.count(), penalty)), dense_channels + 1
    )
    odds_ratio = collection_literal(np.exp(coefs).tolist(), "array<double>")[
        feature_index
    ]
    return channels.select(
        "channel_name", "users", "buyers", odds_ratio.alias("odds_ratio")
    )


def _fit(examples: DataFrame, ridge: np.ndarray, block_size: int) -> np.ndarray:
    """Fit the intercept and one coefficient per channel using Newton's method.

    This reaches full precision in a few iterations, whereas MLlib's L-BFGS takes dozens and stalls
    on rare channels. As in MLlib, only per-feature aggregates are collected from the executors.
    """
    coefs = np.zeros(len(ridge))
    for _ in range(_MAX_STEPS):
        step = _newton_step(examples, coefs, ridge, min(block_size, len(ridge)))
        step_size = np.abs(step).max()
        coefs -= step / max(1.0, step_size / _MAX_STEP_SIZE)
        if step_size < _TOLERANCE:
            return coefs
    raise ArithmeticError(f"the regression did not converge in {_MAX_STEPS} steps")


def _newton_step(
    examples: DataFrame, coefs: np.ndarray, ridge: np.ndarray, block_size: int
) -> np.ndarray:
    """Solve Hessian * step = gradient using Hessian-vector products instead of the full matrix.

    The preconditioner uses the first ``block_size`` rows and columns plus the remaining diagonal.
    """
    prob = F.col("chance")
    users = F.col("users")
    row = F.col("row")
    scored = examples.withColumn(
        "chance", with_pushdown_barrier(1 / (1 + F.exp(-_margin(coefs))))
    )
    variance = users * prob * (1 - prob)
    column_indices = F.when(row < block_size, F.col("leading")).otherwise(F.array(row))
    rows, columns, residuals, variances = _collect_as_numpy(
        scored.withColumn(
            "leading", F.filter("inputs", lambda index: index < block_size)
        )
        .withColumn("row", F.explode("inputs"))
        .withColumn("column", F.explode(column_indices))
        .groupBy("row", "column")
        .agg(F.sum(users * (prob - F.col("bought"))), F.sum(variance))
    )
    gradient = ridge * coefs + np.bincount(rows, residuals * (rows == columns))
    diagonal = ridge + np.bincount(rows, variances * (rows == columns))
    block = np.diag(ridge[:block_size])
    in_block = rows < block_size
    block[rows[in_block], columns[in_block]] += variances[in_block]
    inverse = np.linalg.pinv(block, hermitian=True)

    def precondition(vector: np.ndarray) -> np.ndarray:
        return np.append(
            inverse @ vector[:block_size], (vector / diagonal)[block_size:]
        )

    def apply_hessian(vector: np.ndarray) -> np.ndarray:
        weighted = scored.withColumn("value", variance * _margin(vector))
        per_feature = (
            weighted.withColumn("row", F.explode("inputs")).groupBy("row").sum("value")
        )
        return ridge * vector + np.bincount(*_collect_as_numpy(per_feature))

    return _conjugate_gradients(apply_hessian, precondition, gradient)


def _conjugate_gradients(
    matvec: Callable, precondition: Callable, rhs: np.ndarray
) -> np.ndarray:
    solution, residual = np.zeros_like(rhs), rhs
    direction = precondition(residual)
    error = residual @ direction
    threshold = error * _STEP_TOLERANCE**2
    while error > threshold:
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        preconditioned = precondition(residual)
        previous_error = error
        error = residual @ preconditioned
        direction = preconditioned + error / previous_error * direction
    return solution


def _margin(coefs: np.ndarray) -> Column:
    values = collection_literal(coefs.tolist(), "array<double>")
    return F.aggregate("inputs", F.lit(0.0), lambda acc, index: acc + values[index])


def _collect_as_numpy(totals: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in totals.toArrow().columns]
