"""The credit table. Upserts replace all of an order's credits, regardless of which job wrote them.

Every write adds a batch of new partitions ("parts"). A batch is hash-bucketed by order, with enough
buckets to keep partitions small, so replacing one order rewrites one small partition. Each
partition has a summary of its order hashes and its totals by channel and date. Order lookups and
report refreshes use the summaries to avoid scanning unchanged partitions.

As with :class:`~touchline.sources.table.Table`, Spark commits partitions only after all tasks have
succeeded, and concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.clock import DAY
from touchline.functions.kpis import amounts
from touchline.operators.bounded import distinct_keys, create_local_dataframe
from touchline.operators.constraints import ConstraintError, any_null
from touchline.operators.membership import KeyFilter
from touchline.operators.skew import small_group_rows
from touchline.schemas import CREDITS, REPORT
from touchline.scratch import materialize
from touchline.session import partitions_for
from touchline.sources import files

log = logging.getLogger(__name__)

PART_COLUMN = "part"

_GROUPS_PER_PART = 5
_CONSTRAINT_ERROR_MESSAGE = (
    f"{CREDITS.name}: a row lacks a required value or repeats a key"
)
_SUMMARY_DDL = "order_hash bigint, channel_name string, date string, credit double, credit_revenue double"


@dataclass(frozen=True)
class CreditTable:
    """Credits in ``path/part=<batch>-<bucket>of<buckets>``, summarised in ``summary_path``.

    A write scans its input twice, first to size the batch. Callers can skip that scan by passing
    ``journey_lengths``, the approximate number of ``sessions`` per ``conv_id``.
    """

    spark: SparkSession
    path: str
    summary_path: str

    spec = CREDITS

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def create(self) -> None:
        """Create the table if it does not exist. Existing rows are preserved."""
        if not self.exists():
            self._blank_rows([]).write.partitionBy(PART_COLUMN).parquet(self.path)

    def parts(self) -> set[str]:
        if files.list_partition_values(self.spark, self.path, DAY):
            raise ValueError(
                f"{self.path} is laid out by day: append its rows to a new warehouse"
            )
        return files.list_partition_values(self.spark, self.path, PART_COLUMN)

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read all credits, or only those in the given partitions."""
        return self._read(self.parts() if parts is None else parts).drop(PART_COLUMN)

    def read_orders(self, orders: DataFrame) -> DataFrame:
        """Read the credits for ``orders``, scanning only the partitions that contain them."""
        if not self.parts():
            return self.read([])
        order_keys = distinct_keys(orders.select("conv_id"))
        return self.read(self._parts_with(order_keys)).join(
            order_keys, "conv_id", "left_semi"
        )

    def totals(self) -> DataFrame:
        """Return credit and revenue per ``part``, channel and date; missing values stay null."""
        return self._summaries("totals", self._summarised_parts()).drop("order_hash")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without rewriting files. A constraint violation rejects the whole batch."""
        if self.parts():
            conflicts = (
                self.read_orders(df).join(df, list(CREDITS.key), "left_semi").count()
            )
            if conflicts:
                raise ConstraintError(
                    f"{CREDITS.name}: {conflicts} key(s) are already stored"
                )
        self._write(df, None, set())

    def replace(self, df: DataFrame, journey_lengths: DataFrame | None = None) -> None:
        """Overwrite all credits with ``df``."""
        non_empty_parts = self._part_names(self.totals()) if self.parts() else set()
        self._write(df, journey_lengths, non_empty_parts)

    def upsert(
        self, df: DataFrame, orders: DataFrame, journey_lengths: DataFrame | None = None
    ) -> None:
        """Replace all credits for ``orders`` with ``df``, which must contain no other orders."""
        if not self.parts():
            self._write(df, journey_lengths, set())
            return
        order_keys = materialize(orders.select("conv_id"))
        affected_parts = self._parts_with(order_keys)
        existing = self._read(affected_parts)
        retained = (
            KeyFilter.of(order_keys, existing).outside(existing)
            if affected_parts
            else None
        )
        self._write(df, journey_lengths, affected_parts, retained)

    def _write(
        self,
        df: DataFrame,
        journey_lengths: DataFrame | None,
        affected_parts: set[str],
        retained: DataFrame | None = None,
    ) -> None:
        """Write ``df`` as the next batch, keeping only ``retained`` rows in ``affected_parts``."""
        existing_parts = self._summarised_parts() if affected_parts else self.parts()
        batch_id = (
            max(
                (_parse_partition_value(part)[0] for part in existing_parts), default=-1
            )
            + 1
        )
        output = self._checked_batch(df, journey_lengths, batch_id)
        if affected_parts:
            # Spark only overwrites partitions that receive rows, so add placeholders that reads
            # skip. The empty "0of0" partition marks this batch as having rewritten others.
            rewritten = self._blank_rows([*affected_parts, f"{batch_id}-0of0"])
            rewritten = (
                rewritten if retained is None else rewritten.unionByName(retained)
            )
            output = output.unionByName(rewritten.hint("rebalance", PART_COLUMN))
        try:
            files.overwrite_partitions(output, self.path, PART_COLUMN)
        except (PySparkException, Py4JJavaError) as error:
            if f"[USER_RAISED_EXCEPTION] {_CONSTRAINT_ERROR_MESSAGE}" in str(error):
                raise ConstraintError(_CONSTRAINT_ERROR_MESSAGE) from error
            raise
        written_parts = affected_parts | self.parts() - existing_parts
        if affected_parts:
            self._summarise(written_parts)
        log.info("%s: wrote %d part(s)", CREDITS.name, len(written_parts))

    def _checked_batch(
        self, df: DataFrame, journey_lengths: DataFrame | None, batch_id: int
    ) -> DataFrame:
        """Bucket and validate a batch. One shuffle partitions rows and co-locates duplicates."""
        null_columns = {
            name: F.lit(None) for name in CREDITS.optional if name not in df.columns
        }
        typed_columns = [
            F.col(name).cast(dtype) for name, dtype in CREDITS.types.items()
        ]
        df = df.withColumns(null_columns).select(*typed_columns)
        if journey_lengths is None:
            journey_lengths = df.groupBy("conv_id").agg(F.count("*").alias("sessions"))
        rows_per_group = small_group_rows(self.spark)
        rows_per_part = _GROUPS_PER_PART * rows_per_group
        skewed_expr = F.collect_list(
            F.when(F.col("sessions") > rows_per_part, _order_hash())
        )
        stats = journey_lengths.agg(F.sum("sessions"), F.max("sessions"), skewed_expr)
        total_rows, max_length, skewed_hashes = (
            stats.toDF("total", "longest", "overlong").fillna(0).first()
        )

        num_buckets = 1 << (total_rows // rows_per_part).bit_length()
        part = F.concat(
            F.lit(f"{batch_id}-"),
            F.pmod(_order_hash(), num_buckets),
            F.lit(f"of{num_buckets}"),
        )
        salt = F.pmod(F.xxhash64("session_id"), max_length // rows_per_group + 1)
        shuffle_keys = {
            PART_COLUMN: part,
            "_piece": F.when(_order_hash().isin(skewed_hashes), salt).otherwise(0),
        }
        window = Window.partitionBy(*shuffle_keys).orderBy(*CREDITS.key)
        same_order, same_session = (
            F.lag(key).over(window) == F.col(key) for key in CREDITS.key
        )
        is_invalid = any_null(CREDITS.required) | (same_order & same_session)
        raise_if_invalid = F.when(is_invalid, F.raise_error(_CONSTRAINT_ERROR_MESSAGE))
        return (
            df.withColumns(shuffle_keys)
            .repartition(partitions_for(self.spark, total_rows), *shuffle_keys)
            .withColumn("credit", raise_if_invalid.otherwise(F.col("credit")))
            .drop("_piece")
        )

    def _parts_with(self, orders: DataFrame) -> set[str]:
        """Find the partitions containing ``orders``, reading only matching buckets' summaries."""
        buckets = {
            part: _parse_partition_value(part)[1:] for part in self._summarised_parts()
        }
        max_buckets, bucket_ids = max(count for _, count in buckets.values()), [0]
        if max_buckets > 1:
            order_buckets = orders.select(F.pmod(_order_hash(), max_buckets)).distinct()
            bucket_ids = [bucket for (bucket,) in order_buckets.collect()]
        bucket_counts = {count for _, count in buckets.values()} - {0}
        candidates = {
            (bucket % count, count) for count in bucket_counts for bucket in bucket_ids
        }
        summaries = self._summaries(
            "orders", [part for part in buckets if buckets[part] in candidates]
        )
        hashes = orders.select(_order_hash().alias("order_hash")).distinct()
        return self._part_names(summaries.join(hashes, "order_hash", "semi"))

    def _summarised_parts(self) -> set[str]:
        """Build any missing summaries and return all partition names.

        If a write rewrote partitions but failed before updating their summaries, rebuild them all.
        """
        parts = self.parts()
        new_parts = parts - files.list_partition_values(
            self.spark, f"{self.summary_path}/kind=totals", PART_COLUMN
        )
        self._summarise(
            parts
            if any(_parse_partition_value(part)[2] == 0 for part in new_parts)
            else new_parts
        )
        return parts

    def _summarise(self, parts: set[str]) -> None:
        if not parts:
            return
        df = files.read_partitions(
            self.spark, self.path, CREDITS.ddl, PART_COLUMN, parts
        )
        hashed = df.withColumn("order_hash", _order_hash())
        grouping_sets = [[PART_COLUMN, "order_hash"], [PART_COLUMN, *REPORT.key]]
        summaries = hashed.groupingSets(
            grouping_sets, PART_COLUMN, "order_hash", *REPORT.key
        ).agg(
            F.sum("credit").alias("credit"),
            *amounts("credit_revenue"),
            F.when(F.grouping("order_hash") == 0, "orders")
            .otherwise("totals")
            .alias("kind"),
        )
        rebalanced = summaries.hint("rebalance", "kind", PART_COLUMN)
        files.overwrite_partitions(rebalanced, self.summary_path, "kind", PART_COLUMN)

    def _summaries(self, kind: str, parts: Collection[str]) -> DataFrame:
        folder = f"{self.summary_path}/kind={kind}"
        df = files.read_partitions(self.spark, folder, _SUMMARY_DDL, PART_COLUMN, parts)
        return df.where(F.col("credit").isNotNull())

    def _read(self, parts: Collection[str]) -> DataFrame:
        df = files.read_partitions(
            self.spark, self.path, CREDITS.ddl, PART_COLUMN, parts
        )
        return df.where(F.col("conv_id").isNotNull())

    def _blank_rows(self, parts: Collection[str]) -> DataFrame:
        null_rows = [(*(None for _ in CREDITS.columns), part) for part in parts]
        return create_local_dataframe(
            self.spark, null_rows, f"{CREDITS.ddl}, {PART_COLUMN} string"
        )

    @staticmethod
    def _part_names(df: DataFrame) -> set[str]:
        return {part for (part,) in df.select(PART_COLUMN).distinct().collect()}


def _order_hash() -> Column:
    return F.xxhash64("conv_id")


def _parse_partition_value(part: str) -> tuple[int, ...]:
    """Parse a partition value into ``(batch_id, bucket, num_buckets)``."""
    return tuple(map(int, re.findall(r"\d+", part)))
