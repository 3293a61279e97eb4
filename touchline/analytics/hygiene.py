"""Checks for duplicates and label variants, which violate no constraint but distort reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.kpis import amounts
from touchline.operators.reporting import channel_day, join_session_costs
from touchline.operators.skew import find_hot_keys, salted_join
from touchline.schemas import CONVERSIONS, SESSIONS, TableSpec
from touchline.scratch import materialize


def find_duplicate_conversions(conversions: DataFrame) -> DataFrame:
    """Return orders that duplicate another under a different id and so double-count revenue."""
    duplicates = _find_duplicates(conversions, CONVERSIONS)
    return duplicates.select("conv_id", "original_id", "conv_date", "revenue")


def find_duplicate_sessions(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Return sessions that duplicate another under a different id, with their cost."""
    return join_session_costs(_find_duplicates(sessions, SESSIONS), costs).select(
        "session_id", "original_id", *channel_day(), "cost"
    )


def find_channel_label_variants(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Return labels that differ from a more common one only in case, whitespace or Unicode form.

    Reports group these variants separately, so the usual label omits their sessions and cost.
    """
    normalized_label = F.trim(F.regexp_replace("channel_name", r"[\s\p{Z}]+", " "))
    frequency_window = Window.partitionBy(
        F.collate(normalized_label, "UNICODE_CI")
    ).orderBy(F.desc("sessions"), "channel_name")
    return (
        join_session_costs(sessions, costs)
        .groupBy("channel_name")
        .agg(F.count("*").alias("sessions"), *amounts("cost"))
        .withColumn("usual_label", F.first("channel_name").over(frequency_window))
        .where(F.col("channel_name") != F.col("usual_label"))
    )


def _find_duplicates(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return duplicates on all non-key columns, with each group's lowest id as ``original_id``."""
    (key,) = spec.key
    value_cols = [name for name in spec.columns if name != key]
    # Count row hashes first to keep unique rows out of the wide groupBy.
    hashed = df.withColumn("_fingerprint", F.xxhash64(*value_cols))
    dup_hashes = hashed.groupBy("_fingerprint").count().where(F.col("count") > 1)
    hot_keys = find_hot_keys(hashed, ["_fingerprint"])
    candidates = materialize(
        salted_join(hashed, dup_hashes, hot_keys, salt_by=key, how="left_semi")
    )
    originals = candidates.groupBy(*value_cols).agg(F.min(key).alias("original_id"))
    matched = salted_join(
        candidates, originals, find_hot_keys(candidates, value_cols), salt_by=key
    )
    return matched.where(F.col(key) != F.col("original_id"))
