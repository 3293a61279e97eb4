"""Skew-resistant running aggregates over ordered groups.

A regular window sends an entire group to one task, which fails when a shared device has a third
of all sessions. Non-skewed groups still use a regular window. Hot groups are range-partitioned into
blocks: each block runs its own window, then merges in the aggregates of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.operators.skew import HotKeys, find_hot_keys
from touchline.scratch import materialize

_BLOCK = "_block"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results from adjacent blocks can be merged.

    ``merge`` takes the result closer to the current row first; either may be null.
    ``positional`` marks an order-sensitive aggregate.
    """

    value: Column
    reduce: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    positional: bool = False


def total(value: Column) -> MergeableAggregate:
    """Return an aggregate that sums ``value``, yielding 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: _coalesce_zero(left) + _coalesce_zero(right)
    )


def count(condition: Column) -> MergeableAggregate:
    """Return an aggregate that counts the rows satisfying ``condition``."""
    return total(condition.cast("bigint"))


def checksum(value: Column) -> MergeableAggregate:
    """Return an aggregate that XORs integer values, yielding 0 for empty input."""
    return MergeableAggregate(
        value,
        F.bit_xor,
        lambda left, right: _coalesce_zero(left).bitwiseXOR(_coalesce_zero(right)),
    )


def minimum(value: Column) -> MergeableAggregate:
    """Return an aggregate for the minimum of ``value``."""
    return MergeableAggregate(value, F.min, F.least)


def maximum(value: Column) -> MergeableAggregate:
    """Return an aggregate for the maximum of ``value``."""
    return MergeableAggregate(value, F.max, F.greatest)


def nearest(value: Column) -> MergeableAggregate:
    """Return an aggregate for the non-null value closest to the current row."""
    return MergeableAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        F.coalesce,
        positional=True,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted within each group by ``order``, nulls first.

    ``whole`` holds the non-skewed groups. ``blocked`` holds any ``hot`` groups, split into blocks.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot: HotKeys
    whole: DataFrame
    blocked: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot_keys: HotKeys,
    ) -> OrderedGroups:
        """Group ``df`` by ``keys``, range-partitioning the groups in ``hot_keys`` into blocks."""
        if not hot_keys:
            return cls(tuple(keys), tuple(order_by), hot_keys, df, None)
        # Range partitioning reads its input twice, so materialize the hot rows first.
        hot_df = materialize(df.where(hot_keys.holds_row()))
        partitioned_df = hot_df.repartitionByRange(
            sum(hot_keys.pieces.values()), *keys, *order_by
        )
        # Range boundaries are sampled, so block IDs are only stable once materialized.
        blocked = materialize(partitioned_df.withColumn(_BLOCK, F.spark_partition_id()))
        return cls(
            tuple(keys),
            tuple(order_by),
            hot_keys,
            df.where(~hot_keys.holds_row()),
            blocked,
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, with the columns added so far."""
        if self.blocked is None:
            return self.whole
        return self.whole.unionByName(self.blocked.drop(_BLOCK))

    def before(self, **aggregates: MergeableAggregate) -> OrderedGroups:
        """Add a column per aggregate, computed over the strictly preceding rows in the group."""
        return self._scan(aggregates, backwards=False)

    def after(self, **aggregates: MergeableAggregate) -> OrderedGroups:
        """Add a column per aggregate, computed over the strictly following rows in the group."""
        return self._scan(aggregates, backwards=True)

    def overall(self, **aggregates: MergeableAggregate) -> OrderedGroups:
        """Add a column per aggregate, computed over the entire group."""
        group_window = Window.partitionBy(*self.keys)
        whole = self.whole.withColumns(_aggregate_over_window(aggregates, group_window))
        if self.blocked is None:
            return replace(self, whole=whole)
        initial_df = self.blocked.withColumns(dict.fromkeys(aggregates, F.lit(None)))
        return replace(
            self,
            whole=whole,
            blocked=self._carry(initial_df, aggregates, group_window, F.max_by),
        )

    def within(self, column: str) -> OrderedGroups:
        """Add a non-null column to the grouping keys. This needs no additional shuffle."""
        return replace(self, keys=(*self.keys, column))

    def across(self, column: str) -> OrderedGroups:
        """Remove a column from the grouping keys, undoing :meth:`within`."""
        return replace(self, keys=tuple(key for key in self.keys if key != column))

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add or replace row-level columns."""
        return self._map(lambda df: df.withColumns(columns))

    def where(self, condition: Column) -> OrderedGroups:
        """Filter to rows that satisfy ``condition``."""
        return self._map(lambda df: df.where(condition))

    def aggregated(self, columns: Sequence[str], *aggregates: Column) -> DataFrame:
        """Aggregate by ``columns``, which must include the keys. Only hot groups are reshuffled."""
        return self._map(lambda df: df.groupBy(*columns).agg(*aggregates)).rows

    def _map(self, transform: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        blocked = None if self.blocked is None else transform(self.blocked)
        return replace(self, whole=transform(self.whole), blocked=blocked)

    def _scan(
        self, aggregates: dict[str, MergeableAggregate], backwards: bool
    ) -> OrderedGroups:
        whole = self.whole.withColumns(
            _aggregate_over_window(
                aggregates, _scan_window(self.keys, self.order, backwards)
            )
        )
        if self.blocked is None:
            return replace(self, whole=whole)
        block_window = _scan_window((*self.keys, _BLOCK), self.order, backwards)
        blocked = self._carry(
            self.blocked.withColumns(_aggregate_over_window(aggregates, block_window)),
            aggregates,
            _scan_window(self.keys, [_BLOCK], backwards),
            F.min_by if backwards else F.max_by,
        )
        return replace(self, whole=whole, blocked=blocked)

    def _carry(
        self,
        partial_df: DataFrame,
        aggregates: dict[str, MergeableAggregate],
        cross_block_window: WindowSpec,
        get_boundary_value: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Merge block totals over ``cross_block_window`` into each block's partial results."""

        def aggregate_block(agg: MergeableAggregate) -> Column:
            if not agg.positional:
                return agg.reduce(agg.value)
            return get_boundary_value(
                agg.value, F.when(agg.value.isNotNull(), F.struct(*self.order))
            )

        block_keys = [*self.keys, _BLOCK]
        block_totals = self.blocked.groupBy(*block_keys).agg(
            *(aggregate_block(agg).alias(name) for name, agg in aggregates.items())
        )
        carry_columns = {
            name: agg.reduce(F.col(name)).over(cross_block_window)
            for name, agg in aggregates.items()
        }
        carry_df = block_totals.withColumns(carry_columns).select(
            *block_keys, F.struct(*aggregates).alias("_carry")
        )
        if self.keys == self.hot.columns:
            # Safe to broadcast: blocks are key ranges, so at most one row per block plus one per hot key.
            carry_df = F.broadcast(carry_df)
        merged_columns = {
            name: agg.merge(F.col(name), F.col("_carry")[name])
            for name, agg in aggregates.items()
        }
        return (
            partial_df.join(carry_df, block_keys, "left")
            .withColumns(merged_columns)
            .drop("_carry")
        )


def with_row_number(df: DataFrame, *order_by: str) -> DataFrame:
    """Materialize ``df`` with a gapless, 0-based ``number``. Large inputs are numbered in parallel."""
    keyed_df = materialize(df.withColumn("_line", F.lit(0)))
    groups = OrderedGroups.of(
        keyed_df, ["_line"], order_by, find_hot_keys(keyed_df, ["_line"])
    )
    return materialize(groups.before(number=count(F.lit(True))).rows.drop("_line"))


def _scan_window(
    keys: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    """Return a window over all rows before the current one in scan order.

    A backward scan reverses the sort, because Spark evaluates an UNBOUNDED FOLLOWING frame in
    quadratic time.
    """
    direction = F.desc if backwards else F.asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _aggregate_over_window(
    aggregates: dict[str, MergeableAggregate], window: WindowSpec
) -> dict[str, Column]:
    return {
        name: agg.merge(agg.reduce(agg.value).over(window), F.lit(None))
        for name, agg in aggregates.items()
    }


def _coalesce_zero(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))
