"""Change detection between consecutive snapshots of a published report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.operators.bounded import broadcast_if_small
from touchline.operators.reporting import AMOUNTS
from touchline.schemas import REPORT

# Tolerance for floating-point differences caused by summation order.
ROUNDING_TOLERANCE = 0.000001


def report_revisions(
    snapshots: DataFrame, tolerance: float = ROUNDING_TOLERANCE
) -> DataFrame:
    """Return the channel-days each snapshot added, removed or revised, with old and new KPIs.

    Each row is exploded into the newer side of one comparison and the older side of the next. One
    aggregation pairs the sides and deduplicates rows, so the history is shuffled only once.
    """
    snapshot_key = ["report_id", "published_at"]
    history_window = Window.partitionBy("report_id").orderBy("published_at")
    adjacent_snapshots = (
        snapshots.select(*snapshot_key)
        .distinct()
        .select(
            "*",
            F.lag("published_at").over(history_window).alias("before"),
            F.lead("published_at").over(history_window).alias("after"),
        )
    )
    sides = F.array(
        _comparison_side("published_at", "before", True),
        _comparison_side("after", "published_at", False),
    )
    is_newer = F.col("newer")
    comparisons = (
        snapshots.join(broadcast_if_small(adjacent_snapshots), snapshot_key)
        .select("report_id", *REPORT.columns, F.inline(sides))
        .dropna(subset=["published_at", "previous_at"])
        .groupBy(*snapshot_key, *REPORT.key, "previous_at")
        .agg(
            *(F.max(F.when(is_newer, F.col(name))).alias(name) for name in AMOUNTS),
            *(
                F.max(F.when(~is_newer, F.col(name))).alias(f"old_{name}")
                for name in AMOUNTS
            ),
        )
    )

    def compute_delta(name: str) -> Column:
        delta = F.coalesce(name, F.lit(0.0)) - F.coalesce(f"old_{name}", F.lit(0.0))
        return F.when(F.abs(delta) > tolerance, delta).otherwise(0.0)

    change_type = (
        F.when(F.col("old_cost").isNull(), "added")
        .when(F.col("cost").isNull(), "removed")
        .when(F.greatest(*(compute_delta(name) != 0 for name in AMOUNTS)), "revised")
    )
    return comparisons.where(change_type.isNotNull()).select(
        *snapshot_key,
        *REPORT.key,
        "previous_at",
        change_type.alias("change"),
        *AMOUNTS,
        *(compute_delta(name).alias(f"{name}_change") for name in AMOUNTS),
        F.try_divide("cost", "credit").alias("cpo"),
        F.try_divide("credit_revenue", "cost").alias("roas"),
        F.try_divide("old_cost", "old_credit").alias("previous_cpo"),
        F.try_divide("old_credit_revenue", "old_cost").alias("previous_roas"),
    )


def _comparison_side(
    published_at_col: str, previous_at_col: str, is_newer: bool
) -> Column:
    return F.struct(
        F.col(published_at_col).alias("published_at"),
        F.col(previous_at_col).alias("previous_at"),
        F.lit(is_newer).alias("newer"),
    )
