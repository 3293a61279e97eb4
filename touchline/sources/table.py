"""A Parquet table that is partitioned by day and enforces its constraints on every write.

Rows are materialized and validated before the table is modified. They are written with Spark's
dynamic partition overwrite, which commits only after all tasks have succeeded and leaves other
partitions unchanged. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.clock import DAY, UNDATED
from touchline.operators.bounded import distinct_keys, create_local_dataframe
from touchline.operators.constraints import ConstraintError, validate_and_count_rows
from touchline.operators.membership import KeyFilter
from touchline.operators.skew import small_group_rows
from touchline.schemas import TableSpec
from touchline.scratch import materialize
from touchline.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Table:
    """A table defined by ``spec`` and stored at ``path``.

    Rows are partitioned by their ``day`` column if present, falling back to ``default_day`` and
    then to the undated partition.
    """

    spark: SparkSession
    path: str
    spec: TableSpec
    default_day: Column | None = None

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def create(self) -> None:
        """Create the table if it does not exist. Existing rows are preserved."""
        if not self.exists():
            self._blank_rows([]).write.partitionBy(DAY).parquet(self.path)

    def days(self) -> set[str]:
        """Return the days that have a partition."""
        return files.list_partition_values(self.spark, self.path, DAY)

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if nothing has been written yet."""
        return self.read_by_day().drop(DAY)

    def read_by_day(self, days: Collection[str] | None = None) -> DataFrame:
        """Read all days or only the given ones, including the partition column."""
        selected_days = self.days() if days is None else self.days() & set(days)
        df = files.read_partitions(
            self.spark, self.path, self.spec.ddl, DAY, selected_days
        )
        return df.where(F.col(self.spec.required[0]).isNotNull())

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return its row count. A constraint violation rejects all rows."""
        staged, row_counts = self._stage(df)
        if row_counts and self.spec.key and self.days():
            keys = distinct_keys(staged.select(*self.spec.key))
            if conflicts := self.read().join(keys, keys.columns, "left_semi").count():
                raise ConstraintError(
                    f"{self.spec.name}: {conflicts} key(s) are already stored"
                )
        # Avoid Spark's append mode, which would also commit files left by an earlier crashed run.
        df, total_counts = staged, Counter(row_counts)
        if overlapping_days := self.days() & set(row_counts):
            existing = self.read_by_day(overlapping_days)
            df = df.unionByName(existing)
            total_counts.update(dict(existing.groupBy(DAY).count().collect()))
        self._write(df, total_counts)
        return sum(row_counts.values())

    def replace(self, df: DataFrame, days: Collection[str] | None = None) -> int:
        """Overwrite the whole table, or the given days, with ``df`` and return its row count."""
        staged, row_counts = self._stage(df)
        days_to_clear = self.days() if days is None else self.days() & set(days)
        if days is not None and not set(row_counts) <= set(days):
            raise ValueError(f"{self.spec.name}: rows lie outside the days to replace")
        self._write(staged, dict.fromkeys(days_to_clear, 0) | row_counts)
        return sum(row_counts.values())

    def upsert(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        *,
        also_remove: DataFrame | None = None,
        same_day: bool = False,
    ) -> int:
        """Upsert ``df``, replacing all existing rows that match on ``key_columns``.

        Existing rows that match ``also_remove`` are also deleted. Only affected partitions are
        rewritten. With ``same_day``, the caller guarantees that no row moves to another day, so
        other partitions are not scanned. Returns the row count of ``df``.
        """
        staged, row_counts = self._stage(df)
        df, total_counts = staged, Counter(row_counts)
        days_to_scan = self.days() & set(row_counts) if same_day else self.days()
        if days_to_scan:
            delete_keys = staged.select(*key_columns)
            if also_remove is not None:
                delete_keys = delete_keys.union(also_remove.select(*key_columns))
            existing = self.read_by_day(days_to_scan)
            retained, retained_counts = self._survivors(
                existing, KeyFilter.of(delete_keys, existing), set(row_counts)
            )
            df = df.unionByName(retained)
            total_counts.update(retained_counts)
        self._write(df, total_counts)
        return sum(row_counts.values())

    def delete(self, keys: DataFrame | KeyFilter) -> None:
        """Delete the rows that match ``keys``, rewriting only the affected partitions.

        Retained rows come from files already partitioned by day, so writing them needs no shuffle.
        """
        existing = self.read_by_day()
        delete_filter = (
            keys if isinstance(keys, KeyFilter) else KeyFilter.of(keys, existing)
        )
        self._overwrite(*self._survivors(existing, delete_filter, set()))

    def _stage(self, df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Cast ``df`` to the table schema, materialize and validate it, and count rows per day."""
        types, input_columns = self.spec.types, df.columns
        missing = [name for name in self.spec.optional if name not in input_columns]
        df = df.withColumns({name: F.lit(None).cast(types[name]) for name in missing})
        if DAY not in input_columns:
            day = F.lit(UNDATED) if self.default_day is None else self.default_day
            df = df.withColumn(DAY, day)
        columns = [F.col(name).cast(dtype) for name, dtype in types.items()]
        staged = materialize(df.select(*columns, DAY))
        return staged, validate_and_count_rows(staged, self.spec)

    def _survivors(
        self, existing: DataFrame, delete_filter: KeyFilter, incoming_days: set[str]
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return the rows to retain in the affected partitions, and their counts per day."""
        day_stats = (
            delete_filter.marked(existing, "_outdated")
            .groupBy(DAY)
            .agg(F.count("*"), F.count_if("_outdated"))
            .collect()
        )
        row_counts = {
            day: total - deleted
            for day, total, deleted in day_stats
            if deleted or day in incoming_days
        }
        return (
            delete_filter.outside(existing.where(F.col(DAY).isin(list(row_counts)))),
            row_counts,
        )

    def _write(self, df: DataFrame, row_counts: dict[str, int]) -> None:
        """Repartition ``df`` by day and :meth:`_overwrite` those partitions."""
        # Small partitions get one file each. Rebalancing splits large ones by size.
        if max(row_counts.values(), default=0) > small_group_rows(self.spark):
            df = df.hint("rebalance", DAY)
        elif row_counts:
            num_partitions = min(
                len(row_counts), self.spark.sparkContext.defaultParallelism
            )
            df = df.repartition(num_partitions, DAY)
        self._overwrite(df, row_counts)

    def _overwrite(self, df: DataFrame, row_counts: dict[str, int]) -> None:
        """Overwrite the partitions listed in ``row_counts`` (rows per day) with ``df``."""
        if not row_counts:
            self.create()
            return
        # Spark only overwrites partitions that receive rows, so add placeholders that reads skip.
        empty_days = [day for day, count in row_counts.items() if count == 0]
        if empty_days:
            df = df.unionByName(self._blank_rows(empty_days))
        files.overwrite_partitions(df, self.path, DAY)
        log.info(
            "%s: wrote %d rows in %d day(s)",
            self.spec.name,
            sum(row_counts.values()),
            len(row_counts),
        )

    def _blank_rows(self, days: Collection[str]) -> DataFrame:
        null_rows = [(*(None for _ in self.spec.columns), day) for day in days]
        return create_local_dataframe(
            self.spark, null_rows, f"{self.spec.ddl}, {DAY} string"
        )
