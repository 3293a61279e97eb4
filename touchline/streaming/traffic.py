"""Count incoming traffic and engagement per channel in tumbling windows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.clock import DAY, event_timestamp, timestamp_partition
from touchline.operators.arrivals import missing_value_reason
from touchline.schemas import SESSION_ARRIVALS, TableSpec
from touchline.sources.table import Table
from touchline.sources.warehouse import Warehouse
from touchline.streaming.runner import (
    Landing,
    collect_distinct_days,
    drain,
    append_new_records,
)

TRAFFIC_WINDOWS = TableSpec(
    "traffic_windows",
    {
        "window_start": "timestamp",
        "channel_name": "string",
        "arrivals": "bigint",
        "holders": "bigint",
        "closers": "bigint",
        "impressions": "bigint",
    },
    key=("window_start", "channel_name"),
)

COUNTED_ARRIVALS = replace(
    SESSION_ARRIVALS, name="counted_arrivals", key=("arrival_id",)
)


def count_arriving_traffic(
    warehouse: Warehouse, arrivals: Landing, hours: int = 12
) -> Table:
    """Maintain and return a table of arrival counts per channel and event-time window.

    Redelivered arrivals are deduplicated, and late data is never dropped. Counted arrivals are
    kept in a log partitioned by session date instead of a state store. Each micro-batch reads and
    re-aggregates only its own partitions, so ``hours`` must divide 24 evenly.
    """
    if hours < 1 or 24 % hours:
        raise ValueError(f"windows of {hours} hours do not divide a day")
    traffic_table = warehouse.table(
        TRAFFIC_WINDOWS, timestamp_partition("window_start")
    )
    quarantine = warehouse.quarantine(
        SESSION_ARRIVALS, timestamp_partition("arrived_at")
    )
    arrival_log = warehouse.daily_log(COUNTED_ARRIVALS)
    invalid_time_reason = F.when(
        event_timestamp("event_date", "event_time").isNull(), "invalid_time"
    )
    reason = F.coalesce(missing_value_reason(SESSION_ARRIVALS), invalid_time_reason)

    def update_counts(valid_df: DataFrame, batch_id: int) -> None:
        new_arrivals = append_new_records(
            arrival_log, valid_df.withColumn(DAY, F.col("event_date")), batch_id
        )
        days = collect_distinct_days(new_arrivals)
        traffic_table.replace(
            _count_arrivals_by_window(arrival_log.read(days), hours), days
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = (
            batch_df.withColumn("reason", reason).where(reason.isNotNull()).distinct()
        )
        run_concurrently(
            warehouse.spark,
            lambda: quarantine.upsert(rejected_df, ["arrival_id"], same_day=True),
            lambda: update_counts(batch_df.where(reason.isNull()), batch_id),
        )

    drain(
        warehouse,
        "traffic",
        arrivals.stream(warehouse.spark, SESSION_ARRIVALS),
        process_batch,
    )
    return traffic_table


def _count_arrivals_by_window(arrivals: DataFrame, hours: int) -> DataFrame:
    window = F.window(event_timestamp("event_date", "event_time"), f"{hours} hours")
    return (
        arrivals.groupBy(window, "channel_name")
        .agg(
            F.count("*").alias("arrivals"),
            F.count_if(F.col("holder_engagement") == 1).alias("holders"),
            F.count_if(F.col("closer_engagement") == 1).alias("closers"),
            F.count_if(F.col("impression_interaction") == 1).alias("impressions"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
