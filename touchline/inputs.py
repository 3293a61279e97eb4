"""The three input tables for attribution."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import DAY, UNDATED, Period, report_partition


@dataclass(frozen=True)
class Inputs:
    """Sessions, conversions and costs, from any source."""

    sessions: DataFrame
    conversions: DataFrame
    costs: DataFrame

    def during(self, period: Period) -> Inputs:
        """Filter sessions to the period's dates and prune staged cost partitions to match."""
        return replace(
            self, sessions=period.prune(self.sessions), costs=period.prune(self.costs)
        )

    def on_report_days(self, days: Collection[str]) -> Inputs:
        """Filter sessions to the given report days, with partition pruning for staged tables."""
        sessions, costs = (
            df.where(F.col(DAY).isin([*days, UNDATED])) if DAY in df.columns else df
            for df in (self.sessions, self.costs)
        )
        day = report_partition("event_date") if UNDATED in days else F.col("event_date")
        return replace(self, sessions=sessions.where(day.isin(list(days))), costs=costs)
