"""Read landing zones as streams and process each micro-batch with regular batch code."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import DAY
from touchline.operators.bounded import prefilter_by_keys
from touchline.plans.incremental import changed_days, session_fingerprints
from touchline.schemas import TableSpec
from touchline.scratch import materialize
from touchline.sources.batch_log import BATCH_COLUMN, DailyLog
from touchline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Landing:
    """A directory of incoming Parquet files, with an optional limit on files per micro-batch."""

    folder: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        reader = spark.readStream.schema(spec.ddl).option("recursiveFileLookup", True)
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read all files currently in the landing zone as a batch DataFrame."""
        return spark.read.schema(spec.ddl).parquet(
            self.folder, recursiveFileLookup=True
        )


class ChangedDayTracker:
    """Track the report days whose stored sessions have changed since a job last processed them."""

    def __init__(
        self, warehouse: Warehouse, job_name: str, sessions: DataFrame
    ) -> None:
        self._cursor = warehouse.cursor(job_name)
        self._marks = session_fingerprints(warehouse, sessions)
        self.days = changed_days(self._cursor.read().seen, self._marks)

    def settle(self) -> None:
        """Mark the changed days as processed by saving the fingerprints to the job's cursor."""
        if self.days:
            self._cursor.move(None, self._marks)
            self.days = set()


def append_new_records(
    history: DailyLog, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Deduplicate by key against earlier batches, append the new rows to ``history`` and return them.

    Only the ``day`` partitions present in ``batch_df`` are checked for existing keys.
    """
    key_columns = list(history.spec.key)
    new_records = batch_df.select(*history.spec.columns, DAY).distinct()
    if batch_id > 0:
        existing_keys = (
            history.read(collect_distinct_days(batch_df))
            .where(F.col(BATCH_COLUMN) < batch_id)
            .select(*key_columns)
        )
        new_records = new_records.join(
            prefilter_by_keys(existing_keys, batch_df.select(*key_columns)),
            key_columns,
            "left_anti",
        )
    new_records = materialize(new_records)
    history.write(new_records, batch_id)
    return new_records


def collect_distinct_days(df: DataFrame) -> set[str]:
    """Collect the distinct values of the ``day`` column to the driver."""
    return {day for (day,) in df.select(DAY).distinct().collect()}


def drain(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler`` on each available micro-batch the job has not yet completed, then stop.

    Spark replays interrupted batches, so ``handler`` must be idempotent.
    """
    spark = warehouse.spark

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Streaming queries run in a cloned SparkSession where adaptive query execution may be off.
        # Materialize the batch once and pass it to the caller's session via a global temp view.
        view_name = f"delivery_{uuid.uuid4().hex}"
        materialize(batch_df).createGlobalTempView(view_name)
        try:
            database = spark.conf.get("spark.sql.globalTempDatabase")
            handler(spark.table(f"{database}.{view_name}"), batch_id)
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    query = (
        stream.writeStream.foreachBatch(dispatch_batch)
        .option("checkpointLocation", warehouse.folder(f"checkpoints/{job_name}"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
