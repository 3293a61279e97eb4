"""Channel credit for additive attribution rules, without joining sessions to orders.

Most rules credit each session in a journey with the order's rate times the session's weight. A
session's total credit is therefore its weight times the sum of the rates of the same user's later
orders, which can be computed in one backward scan of the timeline.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.kpis import amounts
from touchline.operators.ordered import (
    MergeableAggregate,
    OrderedGroups,
    count,
    nearest,
    total,
)
from touchline.operators.timeline import is_order, is_session


@dataclass(frozen=True)
class WeightedAllocation:
    """Allocates ``rate`` times the session's ``weight`` to each session in an order's journey."""

    rate: Column
    weight: Column


@dataclass(frozen=True)
class SingleTouchAllocation:
    """Allocates ``rate`` to one session, identified by a column from :func:`latest_session`."""

    rate: Column
    session: Column


Rule = Sequence[WeightedAllocation | SingleTouchAllocation]


def latest_session(condition: Column) -> MergeableAggregate:
    """Return an aggregate that finds the nearest session matching ``condition``."""
    return nearest(F.when(condition, _current_session()))


def allocate_credit(timeline: OrderedGroups, rules: Mapping[str, Rule]) -> DataFrame:
    """Aggregate journey sessions' credit and attributed revenue by ``rule``, channel_name and date.

    ``timeline`` must include ``sessions``, the count of sessions preceding each row. A null rate
    allocates no credit.
    """
    is_attributable_order = is_order() & (F.col("sessions") > 0)
    aggregates = {"later_orders": count(is_attributable_order)}
    session_entries, order_entries = [], []
    for name, rule in rules.items():
        credit = revenue = F.lit(0.0)
        for allocation in rule:
            if isinstance(allocation, SingleTouchAllocation):
                touch_revenue = allocation.rate * F.col("revenue")
                order_entries.append(
                    _credit_entry(
                        name, allocation.session, allocation.rate, touch_revenue
                    )
                )
                continue
            rate_col = f"_orders_{len(aggregates)}"
            revenue_col = f"_money_{len(aggregates)}"
            aggregates[rate_col] = total(F.when(is_attributable_order, allocation.rate))
            aggregates[revenue_col] = total(
                F.when(is_attributable_order, allocation.rate * F.col("revenue"))
            )
            credit = credit + allocation.weight.cast("double") * F.col(rate_col)
            revenue = revenue + allocation.weight.cast("double") * F.col(revenue_col)
        session_entries.append(_credit_entry(name, _current_session(), credit, revenue))

    in_journey = is_session() & (F.col("later_orders") > 0)
    entries = F.when(in_journey, F.array(*session_entries)).when(
        is_attributable_order, F.array(*order_entries)
    )
    return (
        timeline.after(**aggregates)
        .rows.select(F.inline(entries))
        .groupBy("rule", "channel_name", "date")
        .agg(*amounts("credit", "credit_revenue"))
    )


def _current_session() -> Column:
    return F.struct("channel_name", "event_date")


def _credit_entry(
    rule: str, session: Column, credit: Column, revenue: Column
) -> Column:
    return F.struct(
        F.lit(rule).alias("rule"),
        session["channel_name"].alias("channel_name"),
        session["event_date"].alias("date"),
        credit.alias("credit"),
        revenue.alias("credit_revenue"),
    )
