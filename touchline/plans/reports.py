"""Refresh, export and publish the stored channel report."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.clock import Instant, report_partition
from touchline.functions.kpis import amounts
from touchline.inputs import Inputs
from touchline.operators.bounded import prefilter_by_keys
from touchline.operators.reporting import (
    AMOUNTS,
    channel_day,
    channel_report,
    valid_credits,
    session_spend,
    unreported_rows,
)
from touchline.schemas import ARCHIVED_TOTALS, REPORT, STORED_CREDITS
from touchline.scratch import materialize
from touchline.sources.credits import PART_COLUMN
from touchline.sources.export import export_report_csv, publish_report, read_report_csv
from touchline.sources.warehouse import Warehouse

# Relative tolerance for floating-point differences caused by summation order.
_ROUNDING_TOLERANCE = 1e-12


def report_days(sessions: DataFrame) -> set[str]:
    """Return the report partitions for the rows' ``event_date``, at most one per valid date."""
    return {
        day
        for (day,) in sessions.select(report_partition("event_date"))
        .distinct()
        .collect()
    }


def store_report(
    warehouse: Warehouse,
    inputs: Inputs,
    days: Collection[str] | None = None,
    credits: DataFrame | None = None,
) -> None:
    """Rebuild the full report, or only the ``days`` partitions, by joining credits to the inputs.

    ``credits`` defaults to the stored credit table.
    """
    credits = warehouse.credits.read() if credits is None else credits
    if days is not None:
        if not days:
            return
        inputs = inputs.on_report_days(days)
        sessions = inputs.sessions
        credits = prefilter_by_keys(
            credits.select(*STORED_CREDITS.columns), sessions.select("session_id")
        )
        orders = prefilter_by_keys(inputs.conversions, sessions.select("user_id"))
        inputs = replace(inputs, conversions=orders)
    rebuilt = _sum_by_channel_day(
        channel_report(credits, inputs), _read_archived_totals(warehouse)
    )
    warehouse.report.replace(_filter_days(rebuilt, days), days)


def refresh_report(
    warehouse: Warehouse, inputs: Inputs, spend: DataFrame | None = None
) -> None:
    """Like :func:`store_report`, but reuse the credit table's totals and ``spend``, if given."""
    spend = session_spend(inputs) if spend is None else spend
    credit_totals = _stored_earnings(warehouse, inputs)
    warehouse.report.replace(
        _sum_by_channel_day(spend, credit_totals, _read_archived_totals(warehouse))
    )


def refresh_report_days(
    warehouse: Warehouse, inputs: Inputs, credit_days: set[str], spend_days: set[str]
) -> None:
    """Overwrite the report partitions whose credits, sessions or costs have changed.

    In addition to ``credit_days``, this refreshes partitions that no longer match the credit table,
    such as days previously credited by a replaced order. New orders affect nearly every earlier
    day, so sessions and costs are joined only for ``spend_days`` and days not yet in the report.
    All other days reuse their stored cost.
    """
    archive = _read_archived_totals(warehouse)
    existing_days = warehouse.report.days()
    credit_totals = _sum_by_channel_day(
        _stored_earnings(warehouse, inputs), archive.withColumn("cost", F.lit(0.0))
    )
    days = credit_days | spend_days
    stored = materialize(warehouse.report.read())
    if existing_days:
        credit_totals = materialize(credit_totals)
        days |= _find_stale_days(credit_totals, stored) & existing_days
    if not days:
        return
    stored_cost_days = (days - spend_days) & existing_days
    parts = [
        _filter_days(credit_totals, days),
        _filter_days(stored.select(*REPORT.key, "cost"), stored_cost_days),
    ]
    if recompute_cost_days := days - stored_cost_days:
        archived_costs = _filter_days(
            archive.select(*REPORT.key, "cost"), recompute_cost_days
        )
        parts += [
            session_spend(inputs.on_report_days(recompute_cost_days)),
            archived_costs,
        ]
    warehouse.report.replace(_sum_by_channel_day(*parts), days)


def merge_report(
    warehouse: Warehouse,
    inputs: Inputs,
    new_credits: DataFrame,
    credits: DataFrame | None = None,
) -> DataFrame:
    """Recompute the dates affected by ``new_credits`` and return them in a ``date`` column.

    ``credits`` defaults to the credit table and must include ``new_credits``.
    """
    credited = valid_credits(new_credits, inputs.sessions, inputs.conversions)
    affected_dates = materialize(credited.select("event_date").distinct())
    store_report(warehouse, inputs, report_days(affected_dates), credits)
    return affected_dates.select(F.col("event_date").alias("date"))


def insert_unreported(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Run an insert-only merge of channel-days (``CODED`` semantics) and return the new rows."""
    warehouse.report.create()
    new_rows = materialize(unreported_rows(df, warehouse.report.read()))
    warehouse.report.append(new_rows)
    return new_rows


def export_report(warehouse: Warehouse) -> DataFrame:
    """Export the stored report with its ratios as CSV, then read back and return the export."""
    path = export_report_csv(warehouse.report.read(), warehouse.folder("export"))
    return read_report_csv(warehouse.spark, path)


def publish_snapshot(
    warehouse: Warehouse,
    report: DataFrame,
    location: str | None = None,
    run_time: Instant | None = None,
) -> str:
    """Publish a timestamped report snapshot, defaulting to the current time and the warehouse."""
    run_time = datetime.now(timezone.utc) if run_time is None else run_time
    return publish_report(report, location or warehouse.folder("published"), run_time)


def _stored_earnings(warehouse: Warehouse, inputs: Inputs) -> DataFrame:
    """Return stored credit and revenue by channel-day, joining only undated credits to inputs."""
    totals = warehouse.credits.totals()
    missing_date = F.col("date").isNull()
    dated_totals = totals.where(~missing_date).drop(PART_COLUMN)
    if partitions := [
        part for (part,) in totals.where(missing_date).select(PART_COLUMN).collect()
    ]:
        credits = warehouse.credits.read(set(partitions)).where(missing_date)
        enriched = valid_credits(credits, inputs.sessions, inputs.conversions)
        return dated_totals.union(
            enriched.select(*channel_day(), "credit", "credit_revenue")
        )
    return dated_totals


def _find_stale_days(totals: DataFrame, report: DataFrame) -> set[str]:
    def exceeds_tolerance(col_name: str) -> Column:
        abs_diff = F.abs(F.sum(F.col(col_name) * F.col("sign")))
        return abs_diff > _ROUNDING_TOLERANCE * F.sum(F.abs(col_name))

    signed = totals.withColumn("sign", F.lit(1)).unionByName(
        report.withColumn("sign", F.lit(-1))
    )
    is_stale = (
        exceeds_tolerance("credit") | exceeds_tolerance("credit_revenue")
    ).alias("stale")
    compared = signed.groupBy("channel_name", F.col("date").alias("event_date")).agg(
        is_stale
    )
    return report_days(compared.where("stale"))


def _read_archived_totals(warehouse: Warehouse) -> DataFrame:
    return warehouse.log(ARCHIVED_TOTALS).read().select(*REPORT.columns)


def _filter_days(df: DataFrame, days: Collection[str] | None) -> DataFrame:
    return df if days is None else df.where(report_partition("date").isin(list(days)))


def _sum_by_channel_day(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union DataFrames that each hold a subset of the amount columns and sum by channel-day."""
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df.groupBy(*REPORT.key).agg(*amounts(*AMOUNTS))
