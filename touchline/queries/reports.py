"""Queries that aggregate stored credits into reports, and persist and export those reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.analytics import reports as views
from touchline.analytics import revisions
from touchline.functions.clock import Instant, to_datetime
from touchline.functions.kpis import with_kpis
from touchline.operators import reporting
from touchline.plans import reports as stored
from touchline.schemas import REPORT, REPORT_SNAPSHOTS
from touchline.scratch import new_scratch_path
from touchline.sources import export, files
from touchline.sources.dataset import Dataset
from touchline.sources.sql import get_dataset_tables, run_select
from touchline.sources.warehouse import Warehouse

SPEND_ON_LARGE_BUYERS = """
WITH per_user AS (
    SELECT user_id, channel_name, count(*) AS sessions, coalesce(sum(cost), 0) AS cost
    FROM session_sources LEFT JOIN session_costs USING (session_id)
    GROUP BY user_id, channel_name
), large_buyers AS (
    SELECT DISTINCT user_id FROM conversions WHERE revenue >= :min_revenue
)
SELECT channel_name, sum(sessions) AS sessions, count(*) AS users, sum(cost) AS cost
FROM per_user JOIN large_buyers USING (user_id)
GROUP BY channel_name
"""


def channel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return cost, credit, attributed revenue and both KPIs per channel and session date."""
    dataset = Dataset(spark, folder)
    return with_kpis(reporting.channel_report(dataset.credits, dataset.inputs))


def channel_report_coded(spark: SparkSession, folder: str) -> DataFrame:
    """Return the channel report under ``CODED`` semantics, to match reports already delivered."""
    dataset = Dataset(spark, folder)
    return with_kpis(reporting.channel_report_coded(dataset.credits, dataset.inputs))


def credit_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return every credit included in the report, with its order, session and cost."""
    dataset = Dataset(spark, folder)
    return reporting.credit_ledger(dataset.credits, dataset.inputs)


def report_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return report totals by channel and week, by channel, by week and overall."""
    dataset = Dataset(spark, folder)
    return views.report_rollup(dataset.credits, dataset.inputs)


def rolling_channel_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's daily KPIs over a trailing seven-day window."""
    dataset = Dataset(spark, folder)
    return views.rolling_channel_kpis(dataset.credits, dataset.inputs)


def view_through_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report cost and return per channel, separating ad impressions from visits."""
    dataset = Dataset(spark, folder)
    return views.view_through_report(dataset.credits, dataset.inputs)


def new_and_returning_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's credit, split between first orders and repeat orders."""
    dataset = Dataset(spark, folder)
    return views.new_and_returning_credit(
        dataset.credits, dataset.sessions, dataset.conversions
    )


def credit_maturity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's attribution lag in days, showing how incomplete recent dates are."""
    dataset = Dataset(spark, folder)
    return views.credit_maturity(dataset.credits, dataset.sessions, dataset.conversions)


def spend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean session cost per paid channel-day, flagging spikes above the recent baseline."""
    dataset = Dataset(spark, folder)
    return views.spend_anomalies(dataset.sessions, dataset.costs)


def sql_query(
    spark: SparkSession,
    folder: str,
    statement: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run a SELECT over the folder's tables; defaults to spend on users with high-value orders."""
    if statement is None:
        statement = SPEND_ON_LARGE_BUYERS
        parameters = parameters or {"min_revenue": 100}
    return run_select(
        spark, get_dataset_tables(Dataset(spark, folder)), statement, parameters
    )


def merge_report(
    spark: SparkSession, folder: str, cutoff: str = "2023-10-01"
) -> DataFrame:
    """Store the report for orders before ``cutoff``, then merge the remaining credits.

    ``refreshed`` marks the dates that the merge had to recompute.
    """
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.fresh(spark)
    initial_credits, remaining_credits = _split_credits(dataset, cutoff)
    stored.store_report(warehouse, dataset.inputs, credits=initial_credits)
    refreshed = stored.merge_report(
        warehouse, dataset.inputs, remaining_credits, dataset.credits
    )
    return (
        warehouse.report.read()
        .join(refreshed.withColumn("refreshed", F.lit(True)), "date", "left")
        .select(*REPORT.columns, F.col("refreshed").isNotNull().alias("refreshed"))
    )


def merge_report_coded(
    spark: SparkSession, folder: str, cutoff: str = "2023-09-15"
) -> DataFrame:
    """Load credits for orders before ``cutoff``, then the rest, under ``CODED`` semantics.

    Loads are insert-only: the first write of a channel-day wins. ``load_no`` identifies that load.
    """
    dataset = Dataset(spark, folder)
    warehouse = Warehouse.fresh(spark)
    first_load, second_load = (
        stored.insert_unreported(
            warehouse, reporting.channel_report_coded(credits, dataset.inputs)
        )
        .select(*REPORT.key)
        .withColumn("load_no", F.lit(load_no))
        for load_no, credits in enumerate(_split_credits(dataset, cutoff), start=1)
    )
    return warehouse.report.read().join(first_load.union(second_load), list(REPORT.key))


def export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the channel report as CSV and read it back."""
    dataset = Dataset(spark, folder)
    report = reporting.channel_report(dataset.credits, dataset.inputs)
    path = export.export_report_csv(report, new_scratch_path(spark, "export"))
    return export.read_report_csv(spark, path)


def publish_report_snapshots(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    first_run: Instant = "2023-10-01 06:00:00",
    last_run: Instant = "2023-10-30 06:00:00",
) -> DataFrame:
    """Publish the report as of ``first_run`` and the current report, then read the snapshots."""
    dataset = Dataset(spark, folder)
    location = location or new_scratch_path(spark, "published")
    initial_credits, _ = _split_credits(
        dataset, to_datetime(first_run).date().isoformat()
    )
    for credits, run_time in (
        (initial_credits, first_run),
        (dataset.credits, last_run),
    ):
        export.publish_report(
            reporting.channel_report(credits, dataset.inputs), location, run_time
        )
    return export.read_snapshots(spark, location)


def report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the channel-days added, removed or revised between consecutive snapshots.

    The folder contains either the ``report_snapshots`` table or one report's published CSV
    snapshots.
    """
    if any(
        name.startswith(f"{REPORT.name}_") for name in files.list_names(spark, folder)
    ):
        return revisions.report_revisions(export.read_history(spark, folder))
    return revisions.report_revisions(Dataset(spark, folder).table(REPORT_SNAPSHOTS))


def _split_credits(dataset: Dataset, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Split credits into those for orders before ``cutoff`` (compared as strings) and the rest."""
    orders_before_cutoff = dataset.conversions.where(F.col("conv_date") < cutoff)
    return (
        dataset.credits.join(orders_before_cutoff, "conv_id", "left_semi"),
        dataset.credits.join(orders_before_cutoff, "conv_id", "left_anti"),
    )
