"""Bootstrap confidence intervals for return on ad spend, resampled at the order level."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.hashing import splitmix64
from touchline.functions.kpis import amounts
from touchline.inputs import Inputs
from touchline.operators.reporting import valid_credits, join_session_costs

_ORDER_BATCH_SIZE = 256

# Inverse CDF lookup table that maps each 16-bit integer to a Poisson(1) draw.
_POISSON_DRAWS = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(count) for count in range(12)]),
    np.arange(2**16) + 0.5,
).astype(float)


def roas_confidence_intervals(
    credits: DataFrame,
    inputs: Inputs,
    resamples: int = 1_000,
    confidence: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute ROAS and a bootstrap percentile interval per paid channel, holding cost fixed.

    Uses a Poisson bootstrap: weights are derived by hashing the order ID and resample index, so
    tasks are independent and the result does not depend on partitioning. Each resample is rescaled
    to the original order count.
    """
    scaled_revenue = F.when(F.col("resample") > 0, F.col("revenue") * F.col("scale"))
    tail_probability = (1 - confidence) / 2
    revenue_stats = (
        _resample_revenue(_build_seeded_orders(credits, inputs, seed), resamples)
        .groupBy("channel_name")
        .agg(
            F.max("conversions").alias("conversions"),
            F.min_by("revenue", "resample").alias("roas"),
            F.percentile(scaled_revenue, tail_probability).alias("roas_low"),
            F.percentile(scaled_revenue, 1 - tail_probability).alias("roas_high"),
        )
    )
    roas_columns = ("roas", "roas_low", "roas_high")
    return (
        join_session_costs(inputs.sessions, inputs.costs)
        .groupBy("channel_name")
        .agg(*amounts("cost"))
        .where(F.col("cost") > 0)
        .join(revenue_stats, "channel_name", "left")
        .fillna(0)
        .withColumns({name: F.col(name) / F.col("cost") for name in roas_columns})
        .select("channel_name", "conversions", "cost", *roas_columns)
    )


def _build_seeded_orders(credits: DataFrame, inputs: Inputs, seed: int) -> DataFrame:
    """Return each credited order's ``seed`` and parallel arrays of channels and revenue."""
    return (
        valid_credits(credits, inputs.sessions, inputs.conversions)
        .groupBy("conv_id", "channel_name")
        .agg(*amounts("credit_revenue"))
        .groupBy("conv_id")
        .agg(F.collect_list(F.struct("channel_name", "credit_revenue")).alias("parts"))
        .select(
            F.shiftrightunsigned(F.xxhash64("conv_id", F.lit(seed)), 1).alias("seed"),
            "parts.channel_name",
            "parts.credit_revenue",
        )
    )


def _resample_revenue(orders: DataFrame, resamples: int) -> DataFrame:
    """Compute revenue and ``scale`` per channel and ``resample``; resample 0 is the original data.

    A null sentinel channel, with an amount of 1 for every order, tracks the size of each resample.
    """

    def resample_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_weighted_sums(batch, resamples + 1) for batch in batches)

    with_sentinel = orders.select(
        "seed",
        F.array_append("channel_name", F.lit(None).cast("string")).alias("channels"),
        F.array_append("credit_revenue", 1.0).alias("amounts"),
    )
    size_ratio = F.when(
        F.col("channel_name").isNull(), F.try_divide("conversions", "revenue")
    )
    return (
        with_sentinel.mapInArrow(
            resample_batches,
            "channel_name string, conversions bigint, sums array<double>",
        )
        .select(
            "channel_name",
            "conversions",
            F.posexplode("sums").alias("resample", "revenue"),
        )
        .groupBy("channel_name", "resample")
        .agg(
            F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue")
        )
        .withColumn("scale", F.max(size_ratio).over(Window.partitionBy("resample")))
    )


def _weighted_sums(orders: pa.RecordBatch, num_samples: int) -> pa.RecordBatch:
    """Return the order count and ``num_samples`` weighted sums for each channel.

    The sums are the matrix product of (channels x orders) revenue and (orders x samples) weights.
    """
    channels = orders["channels"].flatten().dictionary_encode(null_encoding="encode")
    channel_idx = channels.indices.to_numpy()
    values = orders["amounts"].flatten().to_numpy()
    order_idx = orders["channels"].value_parent_indices().to_numpy()
    seeds = orders["seed"].to_numpy()
    sums = np.zeros((len(channels.dictionary), num_samples))
    for start in range(0, len(orders), _ORDER_BATCH_SIZE):
        hashes = splitmix64(
            seeds[start : start + _ORDER_BATCH_SIZE, None]
            + np.arange(-(-num_samples // 4))
        )
        weights = _POISSON_DRAWS[hashes.view(np.uint16)[:, :num_samples]]
        weights[:, 0] = 1
        batch_slice = slice(
            *np.searchsorted(order_idx, [start, start + _ORDER_BATCH_SIZE])
        )
        batch_channels, row_idx = np.unique(
            channel_idx[batch_slice], return_inverse=True
        )
        revenue_matrix = np.zeros((len(batch_channels), len(weights)))
        revenue_matrix[row_idx, order_idx[batch_slice] - start] = values[batch_slice]
        sums[batch_channels] += revenue_matrix @ weights
    columns = [channels.dictionary, np.bincount(channel_idx), pa.array(list(sums))]
    return pa.record_batch(columns, ["channel_name", "conversions", "sums"])
