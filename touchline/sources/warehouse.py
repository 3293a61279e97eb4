"""Storage layout for the jobs' tables, cursors and exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, SparkSession

from touchline import schemas
from touchline.functions.clock import (
    conversion_seconds,
    date_partition,
    report_partition,
    session_seconds,
    utc_date,
)
from touchline.inputs import Inputs
from touchline.schemas import TableSpec
from touchline.scratch import new_scratch_path
from touchline.sources.batch_log import BatchLog, DailyLog
from touchline.sources.credits import CreditTable
from touchline.sources.cursor import Cursor
from touchline.sources.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Tables under ``root``, which may be any path or URI accessible to all executors."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def table(self, spec: TableSpec, default_day: Column | None = None) -> Table:
        return Table(self.spark, self.folder(spec.name), spec, default_day)

    def quarantine(self, spec: TableSpec, default_day: Column | None = None) -> Table:
        """Return the quarantine table for rejected rows of ``spec``."""
        return self.table(spec.quarantine(), default_day)

    def log(self, spec: TableSpec) -> BatchLog:
        return BatchLog(self.spark, self.folder(spec.name), spec)

    def daily_log(self, spec: TableSpec) -> DailyLog:
        return DailyLog(self.spark, self.folder(spec.name), spec)

    def cursor(self, job_name: str) -> Cursor:
        return Cursor(self.spark, self.folder(f"cursors/{job_name}"))

    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def credits(self) -> CreditTable:
        """Credit per order and session."""
        path = self.folder(schemas.CREDITS.name)
        return CreditTable(self.spark, path, self.folder("credit_summaries"))

    @property
    def report(self) -> Table:
        """Cost, credit and attributed revenue per channel, by session date."""
        return self.table(schemas.REPORT, report_partition("date"))

    @property
    def sessions(self) -> Table:
        return self.table(schemas.SESSIONS, date_partition(utc_date(session_seconds())))

    @property
    def conversions(self) -> Table:
        return self.table(
            schemas.CONVERSIONS, date_partition(utc_date(conversion_seconds()))
        )

    @property
    def costs(self) -> Table:
        """Cost per session, partitioned by the same day as the session."""
        return self.table(schemas.COSTS)

    @property
    def inputs(self) -> Inputs:
        """The staged source tables, including the ``day`` column for partition pruning."""
        tables = (self.sessions, self.conversions, self.costs)
        return Inputs(*(table.read_by_day() for table in tables))

    def create_tables(self) -> None:
        """Create the credit and report tables if they do not exist. Existing rows are preserved."""
        self.credits.create()
        self.report.create()
