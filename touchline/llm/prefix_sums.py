"""Global ranks and prefix sums of a sorted DataFrame, computed from per-partition totals."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.bounded import create_local_dataframe
from touchline.scratch import materialize


@dataclass(frozen=True)
class RankedRows:
    """Globally sorted rows, with the sum (``total``) and maximum (``largest``) of their amounts.

    Only one row per partition is collected to the driver.
    """

    placed: DataFrame
    total: int
    largest: int

    @classmethod
    def of(
        cls, df: DataFrame, order_by: Sequence[Column | str], amount: Column
    ) -> RankedRows:
        """Sort ``df``, whose column names must not start with an underscore."""
        sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        helper_cols = {
            "_amount": amount,
            "_part": F.spark_partition_id(),
            "_serial": F.monotonically_increasing_id(),
        }
        # Range boundaries are sampled, so partition and row ids are only stable once materialized.
        materialized = materialize(sorted_df.withColumns(helper_cols))
        stats = materialized.groupBy("_part").agg(
            F.min("_serial"), F.count("*"), F.sum("_amount"), F.max("_amount")
        )
        offsets, rank, total, largest = [], 0, 0, 0
        for partition_id, first_serial, count, subtotal, partition_max in sorted(
            stats.collect()
        ):
            offsets.append((partition_id, rank - first_serial, total))
            rank = rank + count
            total = total + subtotal
            largest = max(largest, partition_max)
        offsets_df = create_local_dataframe(
            df.sparkSession, offsets, "_part int, _shift bigint, _before bigint"
        )
        return cls(materialized.join(F.broadcast(offsets_df), "_part"), total, largest)

    @property
    def ranked(self) -> DataFrame:
        """The rows with their zero-based global ``rank``. Requires no shuffle."""
        return self._with(rank=F.col("_serial") + F.col("_shift"))

    @property
    def summed(self) -> DataFrame:
        """The rows with their ``rank`` and ``offset``, the exclusive prefix sum of the amounts."""
        window = Window.partitionBy("_part").orderBy("_serial")
        offset = F.col("_before") + F.sum("_amount").over(window) - F.col("_amount")
        return self._with(rank=F.col("_serial") + F.col("_shift"), offset=offset)

    def _with(self, **columns: Column) -> DataFrame:
        helper_cols = (name for name in self.placed.columns if name.startswith("_"))
        return self.placed.withColumns(columns).drop(*helper_cols)
