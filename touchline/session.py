"""SparkSession setup with the recommended settings for the jobs."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

# None of these settings affects results: the library works in any session and any time zone.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MIN_ROWS_PER_TASK = 10_000
_MAX_ROWS_PER_TASK = 5_000_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the recommended settings."""
    builder = SparkSession.builder.appName("touchline")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return the shuffle partition count, clamped to keep the rows per task within bounds."""
    upper, lower = (
        math.ceil(row_count / n) for n in (_MIN_ROWS_PER_TASK, _MAX_ROWS_PER_TASK)
    )
    return max(1, lower, min(get_shuffle_partitions(spark), upper))
