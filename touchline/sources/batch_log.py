"""Append-only Parquet tables partitioned by batch ID."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import DAY
from touchline.operators.bounded import create_local_dataframe
from touchline.schemas import TableSpec
from touchline.sources import files

BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class BatchLog:
    """A log with one partition per batch, so appends rewrite nothing and replays are idempotent."""

    spark: SparkSession
    path: str
    spec: TableSpec

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch`` column."""
        ddl = f"{self.spec.ddl}, {BATCH_COLUMN} bigint"
        if not files.exists(self.spark, self.path):
            return create_local_dataframe(self.spark, [], ddl)
        return self.spark.read.schema(ddl).parquet(self.path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the partition for ``batch_id``."""
        batch_df = df.select(*self.spec.columns, F.lit(batch_id).alias(BATCH_COLUMN))
        files.overwrite_partitions(batch_df, self.path, BATCH_COLUMN)

    def append(self, df: DataFrame) -> None:
        """Write ``df`` with the next batch ID."""
        batch_ids = files.list_partition_values(self.spark, self.path, BATCH_COLUMN)
        self.write(df, max(map(int, batch_ids), default=-1) + 1)


@dataclass(frozen=True)
class DailyLog:
    """Like :class:`BatchLog`, but partitioned by ``day`` first so reads can prune by day."""

    spark: SparkSession
    path: str
    spec: TableSpec

    def days(self) -> set[str]:
        return files.list_partition_values(self.spark, self.path, DAY)

    def read(self, days: Collection[str]) -> DataFrame:
        """Read the given days, including the ``day`` and ``batch`` columns."""
        ddl = f"{self.spec.ddl}, {BATCH_COLUMN} bigint"
        return files.read_partitions(
            self.spark, self.path, ddl, DAY, self.days() & set(days)
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df``, which must have a ``day`` column, as batch ``batch_id``."""
        batch_df = df.select(
            *self.spec.columns, DAY, F.lit(batch_id).alias(BATCH_COLUMN)
        )
        files.overwrite_partitions(
            batch_df.hint("rebalance", DAY), self.path, DAY, BATCH_COLUMN
        )
