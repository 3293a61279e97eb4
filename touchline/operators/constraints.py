"""Unique-key and not-null constraint checks, since Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import DAY, date_partition
from touchline.schemas import TableSpec


class ConstraintError(ValueError):
    """Raised before any write when rows violate a table's unique-key or not-null constraints."""


def any_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true when any of ``columns`` is null."""
    return _any(F.col(name).isNull() for name in columns)


def check_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row counting not-null violations, duplicate keys and flags other than 0 or 1."""
    has_invalid_flag = _any(~F.col(flag).isin(0, 1) for flag in spec.flags)
    key_counts = df.groupBy(*spec.key).agg(
        F.count("*").alias("copies"),
        F.count_if(any_null(spec.required)).alias("nulls"),
        F.count_if(has_invalid_flag).alias("bad_flags"),
    )
    summary_df = key_counts.agg(
        F.lit(spec.name).alias("table_name"),
        F.sum("copies").alias("row_count"),
        F.sum("nulls").alias("null_rows"),
        F.count_if((F.col("copies") > 1) & ~any_null(spec.key)).alias("repeated_keys"),
        F.sum("bad_flags").alias("bad_flag_rows"),
    ).fillna(0)
    violation_count = (
        F.col("null_rows") + F.col("repeated_keys") + F.col("bad_flag_rows")
    )
    return summary_df.withColumn("passed", violation_count == 0)


def validate_and_count_rows(df: DataFrame, spec: TableSpec) -> dict[str, int]:
    """Validate not-null and unique-key constraints and return the row count per ``day``.

    Raises :class:`ConstraintError` on a violation. To keep shuffle rows small and the aggregation
    hash-based, the key is replaced by a 128-bit fingerprint and the day string by a date.
    """
    date = F.col(DAY).try_cast("date")
    missing_required = any_null(spec.required)
    group_keys = (
        [F.xxhash64(F.lit(seed), *spec.key) for seed in (1, 2)] if spec.key else [date]
    )
    daily_counts = (
        df.groupBy(*group_keys)
        .agg(
            F.min(date).alias("date"),
            F.count("*").alias("n"),
            F.count_if(missing_required).alias("nulls"),
        )
        .groupBy(date_partition(F.col("date")).alias(DAY))
        .agg(
            F.sum("n").alias("size"),
            F.sum("nulls").alias("nulls"),
            F.count("*").alias("unique"),
        )
        .collect()
    )
    null_count = sum(row.nulls for row in daily_counts)
    duplicate_count = (
        sum(row.size - row.unique for row in daily_counts) if spec.key else 0
    )
    if duplicate_count or null_count:
        raise ConstraintError(
            f"{spec.name}: {null_count} row(s) lack a required value, {duplicate_count} row(s) repeat a key"
        )
    return {row[DAY]: row.size for row in daily_counts}


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
