"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import partitions_for, get_shuffle_partitions

SMALL_GROUP_SETTING = "spark.touchline.smallGroupRows"
DEFAULT_SMALL_GROUP_ROWS = 200_000

_SAMPLED_ROWS_PER_GROUP = 64
_SALT_BUCKETS_PER_PARTITION = 4

# Minimum compressed size of a row's random 64-digit ID, used to bound a small file's row count.
_MIN_ROW_BYTES = 32


def small_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is not worth splitting. Does not affect results."""
    return int(spark.conf.get(SMALL_GROUP_SETTING, str(DEFAULT_SMALL_GROUP_ROWS)))


def required_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that limits rows per task to roughly :func:`small_group_rows`."""
    return max(
        partitions_for(spark, row_count), math.ceil(row_count / small_group_rows(spark))
    )


@dataclass(frozen=True)
class HotKeys:
    """Hot keys of ``columns``. ``pieces`` maps each key's hash to its salt bucket count."""

    columns: tuple[str, ...]
    pieces: Mapping[int, int]

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def holds_row(self) -> Column:
        """Return whether a row's key is hot."""
        return F.xxhash64(*self.columns).isin(list(self.pieces))

    def pieces_of_row(self) -> Column:
        """Return the salt bucket count for a row's key, or 1 if the key is not hot."""
        result = F.lit(1)
        for bucket_count in set(self.pieces.values()):
            keys = [key for key, count in self.pieces.items() if count == bucket_count]
            result = F.when(
                F.xxhash64(*self.columns).isin(keys), bucket_count
            ).otherwise(result)
        return result


def find_hot_keys(df: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Estimate from a sample which keys would each fill more than one shuffle partition.

    There are fewer hot keys than partitions, which bounds the data collected to the driver. The
    estimate only affects how rows are distributed across tasks; every row is still processed.
    """
    if is_small(df):
        return HotKeys(tuple(columns), {})
    return hot_keys_from_sample(
        df.select(*columns).sample(hot_key_sample_fraction(df.sparkSession), seed=0)
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the inputs of ``df`` are too small to contain a hot key."""
    return _input_bytes(df) <= small_group_rows(df.sparkSession) * _MIN_ROW_BYTES


def hot_key_sample_fraction(spark: SparkSession) -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(1.0, _SAMPLED_ROWS_PER_GROUP / small_group_rows(spark))


def hot_keys_from_sample(sample: DataFrame) -> HotKeys:
    """Detect hot keys from a table's key columns, sampled at :func:`hot_key_sample_fraction`."""
    spark = sample.sparkSession
    columns = sample.columns
    min_threshold = small_group_rows(spark)
    num_partitions = get_shuffle_partitions(spark)
    estimated_counts = dict(
        sample.select(F.xxhash64(*columns).alias("key"))
        .rollup("key")
        .agg((F.count("*") / hot_key_sample_fraction(spark)).alias("rows"))
        .orderBy(F.desc("rows"))
        .limit(num_partitions + 1)
        .collect()
    )
    threshold = max(min_threshold, estimated_counts.pop(None, 0) / num_partitions)
    # Rounding up to powers of two limits distinct bucket counts, keeping the generated code small.
    bucket_counts = {
        key: 2
        ** math.ceil(math.log2(_SALT_BUCKETS_PER_PARTITION * row_count / threshold))
        for key, row_count in estimated_counts.items()
        if row_count > threshold
    }
    return HotKeys(tuple(columns), bucket_counts)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    hot_keys: HotKeys,
    *,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` (many rows per key) to ``lookup`` (few rows per key), salting hot keys.

    The join key is ``hot_keys.columns``. For hot keys, fact rows are bucketed by the hash of
    ``salt_by`` and lookup rows are replicated to every bucket, so ``how`` must be inner or any
    left join type.
    """
    join_keys = list(hot_keys.columns)
    if not hot_keys:
        return facts.join(lookup, join_keys, how)
    bucket_count = hot_keys.pieces_of_row()
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), bucket_count).cast("int")
    )
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    return salted_facts.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def join_orders(credits: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Join (order, session) rows to one row per order, salting very long journeys."""
    hot_orders = find_hot_keys(credits, ["conv_id"])
    return salted_join(credits, orders, hot_orders, salt_by="session_id", how=how)


def _input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from plan statistics, without running a job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
