"""Spend response curves and budget optimization based on attributed revenue."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.scratch import materialize

# Amounts and differences below this threshold, in currency units, are treated as zero.
MIN_AMOUNT = 0.00001

# Clamp elasticity so that returns stay positive and diminishing even when the fit is noisy.
ELASTICITY_BOUNDS = (0.05, 0.95)

# Each pass shrinks the search interval by a factor of _GRID_STEPS, ending at double precision.
_GRID_STEPS = 256
_SEARCH_PASSES = 7


def spend_response_curves(daily_report: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit revenue = multiplier * cost ^ elasticity for each channel by log-log regression.

    ``daily_report`` has one row per channel and day, with cost and credit_revenue.
    """
    log_cost = F.log("cost")
    log_revenue = F.log("credit_revenue")
    channel_window = Window.partitionBy("channel_name")
    coefficients = {
        "intercept": F.regr_intercept(log_revenue, log_cost).over(channel_window),
        "elasticity": F.regr_slope(log_revenue, log_cost).over(channel_window),
    }
    residual = log_revenue - F.col("intercept") - F.col("elasticity") * log_cost
    return (
        daily_report.where(F.least("cost", "credit_revenue") >= MIN_AMOUNT)
        .withColumns(coefficients)
        .groupBy("channel_name")
        .agg(
            F.count("*").alias("days"),
            F.exp(F.max("intercept")).alias("multiplier"),
            F.max("elasticity").alias("elasticity"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
            (F.max("cost") - F.min("cost")).alias("spread"),
        )
        .where((F.col("days") >= min_days) & (F.col("spread") > MIN_AMOUNT))
        .drop("spread")
    )


def reallocate_budget(daily_report: DataFrame, max_shift: float = 0.5) -> DataFrame:
    """Reallocate spend across paid channels to equalize marginal returns, keeping the total fixed.

    Each response curve is anchored at the channel's actual cost and revenue, and ``max_shift`` caps
    the relative change in its spend. Channels without a curve are unchanged. The curves reflect
    historical correlation, so the proposed budget should be validated by experiment.
    """
    if not 0 <= max_shift < 1:
        raise ValueError(f"max_shift must lie in [0, 1), not {max_shift}")
    curves = spend_response_curves(daily_report).select("channel_name", "elasticity")
    lower, upper = map(F.lit, ELASTICITY_BOUNDS)
    is_adjustable = F.col("elasticity").isNotNull() & (F.col("credit_revenue") > 0)
    paid_channels = materialize(
        daily_report.groupBy("channel_name")
        .agg(
            F.sum("cost").alias("cost"), F.sum("credit_revenue").alias("credit_revenue")
        )
        .where(F.col("cost") > 0)
        .join(curves, "channel_name", "left")
        .withColumn(
            "elasticity",
            F.when(is_adjustable, F.least(F.greatest("elasticity", lower), upper)),
        )
    )
    target_log_return = _solve_marginal_return(
        paid_channels.where(is_adjustable), max_shift
    )
    spend_factor = F.when(
        is_adjustable, _spend_factor(F.lit(target_log_return), max_shift)
    ).otherwise(1.0)
    revenue_factor = F.coalesce(F.pow(spend_factor, "elasticity"), F.lit(1.0))
    return paid_channels.select(
        "*",
        (F.col("cost") * spend_factor).alias("proposed_cost"),
        (F.col("credit_revenue") * revenue_factor).alias("expected_revenue"),
    )


def _log_marginal_return() -> Column:
    return F.expr("ln(elasticity * credit_revenue / cost)")


def _spend_factor(target: Column, max_shift: float) -> Column:
    """Return the spend multiplier for a ``target`` log marginal return, clamped by ``max_shift``."""
    unclamped = F.exp((_log_marginal_return() - target) / (1 - F.col("elasticity")))
    return F.least(
        F.greatest(unclamped, F.lit(1.0 - max_shift)), F.lit(1.0 + max_shift)
    )


def _solve_marginal_return(channels: DataFrame, max_shift: float) -> float:
    """Find the log marginal return that preserves total spend, using iterative grid refinement."""
    low, high = channels.agg(
        F.min(_log_marginal_return()), F.max(_log_marginal_return())
    ).first()
    if low is None:
        return 0.0
    low = low - math.log1p(max_shift)
    high = high - math.log1p(-max_shift)
    grid = channels.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(_GRID_STEPS - 1)))
    )
    for _ in range(_SEARCH_PASSES):
        step_size = (high - low) / _GRID_STEPS
        cost_delta = F.col("cost") * (
            _spend_factor(low + step_size * F.col("step"), max_shift) - 1
        )
        over_budget = (
            grid.groupBy("step")
            .agg(F.sum(cost_delta).alias("extra"))
            .where("extra > 0")
        )
        low += step_size * over_budget.count()
        high = low + step_size
    return high
